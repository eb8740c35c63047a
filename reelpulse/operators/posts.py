"""Operators over the status archive itself: repeats, deletions, the
subscription filter, unreadable post times, reply threads and retweets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.dates import post_time_problem

# Link prefix of an account page in the retweet table.
USER_URL_PREFIX = "https://lnk.example/u/"
# Bounding box and languages of the stream subscription: the whole world, English.
WORLD_BOX = (-180.0, 180.0, -90.0, 90.0)
SUBSCRIBED_LANGUAGES = ("en",)


def dedupe_report(posts: DataFrame) -> DataFrame:
    """Per status id: number of rows carrying it and its highest counts."""
    return (posts.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count("*").alias("copies"), F.max("favorite_count").alias("favorite_count"),
                 F.max("retweet_count").alias("retweet_count")))


def apply_deletions(posts: DataFrame) -> DataFrame:
    """Statuses that no deletion notice names; repeated rows stay repeated."""
    deleted = (posts.where(F.col("delete.status.id").isNotNull())
               .select(F.col("delete.status.id").alias("id")).distinct())
    return (posts.where(F.col("id").isNotNull())
            .join(deleted, "id", "left_anti")
            .select("id", "created_at", "text", F.col("user.id").alias("user_id")))


def filter_posts(posts: DataFrame, languages=SUBSCRIBED_LANGUAGES, box=WORLD_BOX) -> DataFrame:
    """Posts in one of ``languages`` located inside ``box`` (west, east, south, north)."""
    west, east, south, north = box
    return (posts.where(F.col("lang").isin(*languages)
                        & F.col("lon").between(west, east)
                        & F.col("lat").between(south, north))
            .select("id", "lang", "lon", "lat", "text"))


def split_post_times(posts: DataFrame) -> DataFrame:
    """Statuses with ``reason``: null when the post time reads, else why not."""
    return (posts.where(F.col("id").isNotNull())
            .select("id", "created_at", post_time_problem(F.col("created_at")).alias("reason")))


def retweet_table(tagged: DataFrame) -> DataFrame:
    """Per (title, retweeting account): links of the account's latest retweet."""
    latest = F.max_by(F.struct("urls", "retweeted_status_id"), "id")
    return (tagged.where(F.col("retweeted_status_id").isNotNull() & F.col("user_id").isNotNull())
            .groupBy(F.col("title").alias("moviename"), F.col("user_id").alias("userid"))
            .agg(latest.alias("_rt"))
            .select("moviename", "userid",
                    F.concat(F.lit(USER_URL_PREFIX), F.col("userid").cast("string")).alias("userURL"),
                    F.get(F.col("_rt.urls"), 0).alias("RTURL1"),
                    F.get(F.col("_rt.urls"), 1).alias("RTURL2"),
                    F.col("_rt.retweeted_status_id").alias("RTURL2id")))


def cluster_retweets(table: DataFrame) -> DataFrame:
    """Rows of a title together, accounts in descending order, for lookups.

    Range partitioning on (title, account) keeps each title's rows
    contiguous and ordered across files while splitting a title with very
    many accounts over several tasks.
    """
    return (table.repartitionByRange("moviename", F.desc("userid"))
            .sortWithinPartitions("moviename", F.desc("userid")))


def reply_parents(posts: DataFrame) -> DataFrame:
    """Statuses (distinct ids) with their reply parent: the first non-null one."""
    ordered = posts.where(F.col("id").isNotNull()).select(
        "id", "in_reply_to_status_id", F.monotonically_increasing_id().alias("_pos"))
    return (ordered.groupBy("id")
            .agg(F.min_by("in_reply_to_status_id",
                          F.when(F.col("in_reply_to_status_id").isNotNull(), F.col("_pos")))
                 .alias("parent")))


def reply_thread_roots(posts: DataFrame) -> DataFrame:
    """For every reply: the first status of its thread found in the archive.

    Pointer jumping: each round replaces every status's pointer by its
    pointer's pointer, so a chain of length L resolves in log2(L) rounds of
    one shuffle join each.  Every round is checkpointed to the shared
    checkpoint folder so lineage stays short.  Statuses still unresolved
    once a round closes none of them sit on (or lead into) a cycle and are
    left out: on a chain, the open status nearest its end always closes.
    """
    statuses = reply_parents(posts)
    present = statuses.select(F.col("id").alias("parent"), F.lit(True).alias("parent_present"))
    # Most statuses are no replies; without a key they would all meet in one task of the join.
    first = statuses.where(F.col("parent").isNull()).withColumn("parent_present", F.lit(False))
    links = (statuses.where(F.col("parent").isNotNull()).join(present, "parent", "left").unionByName(first)
             .select("id", "parent",
                     F.coalesce("parent_present", F.lit(False)).alias("parent_present"),
                     F.when(F.col("parent_present"), F.col("parent")).alias("next"))
             .checkpoint())
    # ptr: the furthest status reached so far; dist: steps taken to reach it;
    # open: whether ptr itself still has a next status.
    state = links.select("id",
                         F.coalesce("next", "id").alias("ptr"),
                         F.when(F.col("next").isNotNull(), 1).otherwise(0).alias("dist"))
    state = _with_open(state, links).checkpoint()
    still_open = state.where("open").count()
    while still_open:
        hop = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("_ptr2"),
                           F.col("dist").alias("_d2"))
        state = (state.join(hop, "ptr", "left")
                 .select("id",
                         F.when(F.col("open"), F.col("_ptr2")).otherwise(F.col("ptr")).alias("ptr"),
                         (F.col("dist") + F.when(F.col("open"), F.col("_d2")).otherwise(0))
                         .alias("dist")))
        state = _with_open(state, links).checkpoint()
        now_open = state.where("open").count()
        if now_open == still_open:
            break
        still_open = now_open
    resolved = state.where(~F.col("open"))
    return (links.where(F.col("parent").isNotNull())
            .join(resolved, "id")
            .select("id", F.col("ptr").alias("root_id"),
                    F.greatest(F.col("dist"), F.lit(1)).cast("int").alias("depth"),
                    "parent_present"))


def _with_open(state: DataFrame, links: DataFrame) -> DataFrame:
    nexts = links.select(F.col("id").alias("ptr"), F.col("next").isNotNull().alias("open"))
    return state.join(nexts, "ptr", "left").fillna(False, ["open"])
