"""Catalog readings per title and day, and how the feeds change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["release_date", "popularity", "vote_average", "vote_count"]


def order_key() -> F.Column:
    """Write order of catalog elements: snapshot time, then feed, then position."""
    return F.struct("snapshot_ts", "feed", "pos")


def named_elements(elements: DataFrame) -> DataFrame:
    """Stamped film elements that carry a real (non-null, non-empty) title."""
    return elements.where(F.col("original_title").isNotNull() & (F.col("original_title") != ""))


def catalog_daily_metrics(elements: DataFrame, with_order: bool = False) -> DataFrame:
    """One reading per title and snapshot day: the last element seen that day.

    ``in_feeds`` lists the feeds the title appeared in that day.  With
    ``with_order`` the winning element's order key is kept as ``_order`` so
    later steps can break ties by write order.
    """
    last = F.max_by(F.struct(*METRICS, order_key().alias("_order")), order_key())
    out = (named_elements(elements)
           .where(F.col("snapshot_day").isNotNull())
           .groupBy(F.col("original_title").alias("title"), F.col("snapshot_day").alias("day"))
           .agg(last.alias("_last"), F.array_sort(F.collect_set("feed")).alias("in_feeds"))
           .select("title", "day", *[F.col("_last").getField(m).alias(m) for m in METRICS],
                   "in_feeds", F.col("_last").getField("_order").alias("_order")))
    return out if with_order else out.drop("_order")


def latest_reading(elements: DataFrame) -> DataFrame:
    """Each title's reading from its last element over the whole catalog."""
    last = F.max_by(F.struct("snapshot_ts", "feed", *METRICS, order_key().alias("_order")),
                    order_key())
    return (named_elements(elements)
            .groupBy(F.col("original_title").alias("title"))
            .agg(last.alias("_last"))
            .select("title", "_last.snapshot_ts", "_last.feed",
                    *[F.col("_last").getField(m).alias(m) for m in METRICS],
                    F.col("_last._order").alias("_order")))


def feed_title_sets(elements: DataFrame) -> DataFrame:
    """Distinct (feed, day, title) of named elements."""
    return (named_elements(elements)
            .where(F.col("snapshot_day").isNotNull())
            .select("feed", F.col("snapshot_day").alias("day"),
                    F.col("original_title").alias("title"))
            .distinct())


def feed_days(elements: DataFrame) -> DataFrame:
    """(feed, day) pairs that have any film element, named or not."""
    return (elements.where(F.col("snapshot_day").isNotNull())
            .select("feed", F.col("snapshot_day").alias("day")).distinct())


def catalog_churn(elements: DataFrame) -> DataFrame:
    """Titles entering and leaving each feed between consecutive snapshot days."""
    sets = feed_title_sets(elements)
    counts = sets.groupBy("feed", "day").agg(F.count("*").alias("titles"))
    days = (feed_days(elements).join(counts, ["feed", "day"], "left")
            .withColumn("titles", F.coalesce("titles", F.lit(0)))
            .withColumn("prev_day", F.lag("day").over(Window.partitionBy("feed").orderBy("day"))))
    today = sets.join(days.select("feed", "day", "prev_day"), ["feed", "day"])
    before = sets.select("feed", F.col("day").alias("prev_day"), "title")
    entered = (today.join(before, ["feed", "prev_day", "title"], "left_anti")
               .groupBy("feed", "day").agg(F.count("*").alias("entered")))
    left = (before.join(days.select("feed", "day", "prev_day"), ["feed", "prev_day"])
            .join(sets, ["feed", "day", "title"], "left_anti")
            .groupBy("feed", "day").agg(F.count("*").alias("left_count")))
    return (days.where(F.col("prev_day").isNotNull())
            .join(entered, ["feed", "day"], "left")
            .join(left, ["feed", "day"], "left")
            .select("feed", "day", F.col("titles").cast("long").alias("titles"),
                    F.coalesce("entered", F.lit(0)).cast("long").alias("entered"),
                    F.coalesce("left_count", F.lit(0)).cast("long").alias("left_count")))


def feed_overlap(elements: DataFrame) -> DataFrame:
    """Per day with both feeds present: set sizes and the size of their overlap."""
    sets = feed_title_sets(elements)
    present = (feed_days(elements).groupBy("day")
               .agg(F.count_if(F.col("feed") == "now_playing").alias("_np"),
                    F.count_if(F.col("feed") == "upcoming").alias("_up"))
               .where((F.col("_np") > 0) & (F.col("_up") > 0)).select("day"))
    sizes = present.join(
        sets.groupBy("day").agg(F.count_if(F.col("feed") == "now_playing").alias("now_playing"),
                                F.count_if(F.col("feed") == "upcoming").alias("upcoming")),
        "day", "left").fillna(0, ["now_playing", "upcoming"])
    both = (sets.where(F.col("feed") == "now_playing").select("day", "title")
            .join(sets.where(F.col("feed") == "upcoming").select("day", "title"), ["day", "title"])
            .groupBy("day").agg(F.count("*").alias("both")))
    return (sizes.join(both, "day", "left")
            .select("day", F.col("now_playing").cast("long"), F.col("upcoming").cast("long"),
                    F.coalesce("both", F.lit(0)).cast("long").alias("both")))
