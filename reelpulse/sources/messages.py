"""Raw payloads of the post topic: routing by kind, notice extraction and
typed reading of statuses.

Routing reads the raw text only - the first marker substring decides - so
it costs one scan and no JSON parse.  Notices and statuses are parsed with
declared schemas (no inference pass) by Spark's JSON reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions.dates import post_day, post_time
from reelpulse.schemas import STATUS_PAYLOAD

# Marker substrings tested in this order; the first found decides the kind.
KIND_MARKERS = [("in_reply_to_status", "status"), ("delete", "delete"),
                ("limit", "limit"), ("warning", "warning")]

DELETE_NOTICE = T.StructType([T.StructField("delete", T.StructType([
    T.StructField("status", T.StructType([
        T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType())]))]))])
LIMIT_NOTICE = T.StructType([T.StructField("limit", T.StructType([
    T.StructField("track", T.LongType())]))])
WARNING_NOTICE = T.StructType([
    T.StructField("warning", T.StructType([T.StructField("message", T.StringType())])),
    T.StructField("warnings", T.StructType([T.StructField("message", T.StringType())])),
])


def message_kind(value: Column) -> Column:
    """status, delete, limit, warning or other, by the first marker found."""
    expr = None
    for marker, kind in KIND_MARKERS:
        test = value.contains(marker)
        expr = F.when(test, F.lit(kind)) if expr is None else expr.when(test, F.lit(kind))
    return expr.otherwise(F.lit("other"))


def classify_messages(messages: DataFrame) -> DataFrame:
    return messages.withColumn("kind", message_kind(F.col("value")))


def delete_notices(messages: DataFrame) -> DataFrame:
    """Status and user id of every deletion notice; never applied here."""
    parsed = F.from_json("value", DELETE_NOTICE)
    return (classify_messages(messages).where(F.col("kind") == "delete")
            .select("msg_id", parsed.getField("delete").getField("status").getField("id")
                    .alias("status_id"),
                    parsed.getField("delete").getField("status").getField("user_id")
                    .alias("user_id")))


def limit_notices(messages: DataFrame) -> DataFrame:
    """The rate-limit counter of every limit notice; null when not an integer."""
    parsed = F.from_json("value", LIMIT_NOTICE)
    return (classify_messages(messages).where(F.col("kind") == "limit")
            .select("msg_id", parsed.getField("limit").getField("track").alias("track")))


def warning_notices(messages: DataFrame) -> DataFrame:
    """The text of every warning notice, under either spelling."""
    parsed = F.from_json("value", WARNING_NOTICE)
    return (classify_messages(messages).where(F.col("kind") == "warning")
            .select("msg_id", F.coalesce(parsed.getField("warnings").getField("message"),
                                         parsed.getField("warning").getField("message"))
                    .alias("message")))


def is_json_object(value: Column) -> Column:
    """Whether the text is one complete JSON object and nothing else.

    Put into an array before another element, it must leave an array of two:
    text after the object, or an object left open, would not.
    """
    length = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]")))
    return value.rlike(r"^\s*\{") & F.coalesce(length == 2, F.lit(False))


def with_payload(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Messages that are not blank, with ``payload``: the fields of ``schema``.

    A field of another type than declared is null.  ``payload`` is null for a
    value that is not one complete JSON object.
    """
    return (messages.where(~F.col("value").rlike(r"^\s*$"))
            .withColumn("payload", F.when(is_json_object(F.col("value")), F.from_json("value", schema))))


def read_posts(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Status fields of every non-blank payload, with a declared schema.

    Notices give rows whose status fields are null; so is a field of another
    type than declared.  A payload that is not one complete JSON object keeps
    its text in ``corrupt_record`` instead.  ``keep`` names the columns of
    ``messages`` that stay.
    """
    return with_payload(messages, STATUS_PAYLOAD).select(
        *keep, *(F.col(f"payload.{name}") for name in (
            "created_at", "id", "text", "favorite_count", "retweet_count", "in_reply_to_status_id", "lang")),
        F.col("payload.user.followers_count"),
        F.when(F.col("payload").isNull(), F.col("value")).alias("corrupt_record"))


#: Fields of the status table that a payload holds beside those of ``read_posts``.
ARCHIVED = T.StructType([f for f in STATUS_PAYLOAD.fields if f.name != "user"] + [
    T.StructField("user", T.StructType([T.StructField("id", T.LongType()), T.StructField("followers_count", T.LongType())])),
    T.StructField("coordinates", T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))]))])


def current_statuses(messages: DataFrame) -> DataFrame:
    """One row per status: its latest delivery, unless a notice deletes it.

    It does not matter whether the notice came before or after the status.
    ``posted_at`` and ``post_day`` are null where the post time cannot be read.
    """
    payload = F.col("payload")
    place = payload.getField("coordinates").getField("coordinates")
    row = F.struct(
        post_time(payload.getField("created_at")).alias("posted_at"), payload.getField("text").alias("text"),
        payload.getField("lang").alias("lang"), payload.getField("user").getField("id").alias("user_id"),
        payload.getField("user").getField("followers_count").alias("followers_count"),
        *(payload.getField(c).alias(c) for c in ("favorite_count", "retweet_count", "in_reply_to_status_id")),
        F.get(place, 0).alias("lon"), F.get(place, 1).alias("lat"))
    latest = (with_payload(messages, ARCHIVED).where(payload.getField("id").isNotNull())
              .groupBy(payload.getField("id").alias("id"))
              .agg(F.max_by(row, F.struct("received_at", "msg_id")).alias("s")))
    deleted = delete_notices(messages).select(F.col("status_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return (latest.join(deleted, "id", "left_anti").select("id", "s.*")
            .withColumn("post_day", F.to_date("posted_at")))


SCRUB_NOTICE = T.StructType([T.StructField("scrub_geo", T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("up_to_status_id", T.LongType())]))])


def scrub_notices(messages: DataFrame) -> DataFrame:
    """Per account with a location-removal notice: ``user_id`` and ``up_to``, the last status id covered."""
    # A JSON key may be written with escapes; all other messages need no parse.
    likely = F.col("value").contains("scrub_geo") | F.col("value").contains("\\u")
    notice = F.col("payload.scrub_geo")
    return (with_payload(messages.where(likely), SCRUB_NOTICE)
            .select(notice.getField("user_id").alias("user_id"), notice.getField("up_to_status_id").alias("up_to"))
            .dropna().groupBy("user_id").agg(F.max("up_to").alias("up_to")))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset): replays are byte-identical copies."""
    return messages.dropDuplicates(["topic_partition", "msg_offset"])


def status_lateness(messages: DataFrame) -> DataFrame:
    """Days between a status's creation day and its arrival day, per status."""
    created = F.from_json("value", T.StructType([T.StructField("created_at", T.StringType())]))
    statuses = (distinct_messages(classify_messages(messages).where(F.col("kind") == "status"))
                .select("received_at", post_day(created.getField("created_at")).alias("_day")))
    return (statuses.where(F.col("_day").isNotNull())
            .groupBy(F.datediff(F.to_date("received_at"), F.col("_day")).cast("int")
                     .alias("days_late"))
            .agg(F.count("*").alias("statuses")))


def no_line_break(value: Column) -> Column:
    return ~value.contains("\n") & ~value.contains("\r")


def read_post_files(spark, path: str) -> DataFrame:
    """Landed status files (JSON lines) with the declared status schema.

    No inference pass; notices become rows with null status fields and
    unparsable lines keep their text in ``corrupt_record``.
    """
    schema = T.StructType(STATUS_PAYLOAD.fields
                          + [T.StructField("corrupt_record", T.StringType())])
    return (spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "corrupt_record")
            .json(path))


def project_posts(posts: DataFrame) -> DataFrame:
    """The status fields the jobs use, with the author's follower count flattened."""
    return posts.select("created_at", "id", "text", "favorite_count", "retweet_count",
                        F.col("user.followers_count").alias("followers_count"))
