"""Declared schemas of the input tables and of the JSON payloads they carry.

Reading with a declared schema skips inference passes and keeps types
stable from run to run.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("followers_count", T.LongType()),
])

POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("retweeted_status_id", T.LongType()),
    T.StructField("user", USER),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("urls", T.ArrayType(T.StringType())),
    T.StructField("delete", T.StructType([
        T.StructField("status", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("user_id", T.LongType()),
        ])),
    ])),
    T.StructField("limit", T.StructType([T.StructField("track", T.LongType())])),
])

STREAM_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

CATALOG_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

CATALOG_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BOXOFFICE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

PAGE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("lookup", T.StringType()),
    T.StructField("view", T.StringType()),
])

SERVING = T.StructType([
    T.StructField("moviename", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("totaltweets", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("voteaverage", T.DoubleType()),
    T.StructField("votecount", T.LongType()),
])

TABLES = {
    "posts": POSTS,
    "stream_messages": STREAM_MESSAGES,
    "catalog_snapshots": CATALOG_SNAPSHOTS,
    "catalog_responses": CATALOG_RESPONSES,
    "boxoffice_pages": BOXOFFICE_PAGES,
    "page_requests": PAGE_REQUESTS,
    "title_days": SERVING,
}

# One film element of a catalog snapshot array; the sentinel element
# carries only ``date``.
SNAPSHOT_ELEMENT = T.StructType([
    T.StructField("original_title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("date", T.StringType()),
])

# Status fields read from a raw post payload.
STATUS_PAYLOAD = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("followers_count", T.LongType())])),
])
