"""The flagship job: daily mentions of each catalog title beside its catalog
metrics, kept in the keyed serving table - and its variants.

Plan shape: the post scan, tagging and the partial count run in one stage
with no shuffle of post text; only (day, title, partial count) rows cross
the shuffle.  The per-day catalog readings are bounded by titles x days and
join the daily counts after aggregation, where adaptive execution picks the
join strategy from the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import catalog as cat
from reelpulse.operators import mentions as men
from reelpulse.operators import serving as srv
from reelpulse.session import run_folder
from reelpulse.sources import snapshots as snap
from reelpulse.sources.tables import load


def catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "catalog_snapshots").select("snapshot_id", "feed", "value")


def catalog_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamped film elements of every accepted snapshot, both feeds."""
    return snap.stamp_snapshots(catalog_lines(spark, data_dir))


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return men.title_dictionary(catalog_elements(spark, data_dir))


def tagged_posts(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                 plan: str = "auto", keep_untagged: bool = False) -> DataFrame:
    """Posts naming a catalog title, with that title; only ``columns`` are read."""
    cols = columns or ["id", "created_at", "text"]
    if "text" not in cols:
        cols = cols + ["text"]
    posts = load(spark, data_dir, "posts").select(*cols)
    return men.tag_mentions(posts, dictionary(spark, data_dir), plan=plan,
                            keep_untagged=keep_untagged)


def daily_counts(spark: SparkSession, data_dir: str, plan: str = "auto") -> DataFrame:
    return men.daily_mentions(tagged_posts(spark, data_dir, ["created_at"], plan=plan))


def serving_rows(counts: DataFrame, elements: DataFrame, keep_order: bool = False) -> DataFrame:
    """Daily counts joined to the same day's last catalog reading of the title."""
    metrics = cat.catalog_daily_metrics(elements, with_order=True)
    joined = counts.join(metrics, ["title", "day"])
    return srv.to_serving(joined, keep_order=keep_order)


def mentions_vs_success_rows(spark: SparkSession, data_dir: str, keep_order: bool = False,
                             plan: str = "auto") -> DataFrame:
    return serving_rows(daily_counts(spark, data_dir, plan), catalog_elements(spark, data_dir),
                        keep_order=keep_order)


def publish(spark: SparkSession, rows: DataFrame, work: str, lines: DataFrame | None = None,
            table: str | None = None) -> DataFrame:
    """Quarantine rejected catalog lines, upsert ``rows`` and read the table back."""
    if lines is not None:
        snap.quarantine_snapshots(lines).write.mode("overwrite").json(f"{work}/quarantine")
    path = table or f"{work}/serving"
    srv.upsert(spark, rows, path, f"{work}/staging")
    return srv.read_serving(spark, path)


def mentions_vs_success(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Daily mentions per catalog title with that day's catalog metrics.

    Merges the rows into the serving table ``table``, by default a new one,
    and returns it as read back.  Rejected catalog lines go to a quarantine
    folder of the run.
    """
    work = run_folder(spark, "mentions_vs_success")
    rows = mentions_vs_success_rows(spark, data_dir)
    return publish(spark, rows, work, lines=catalog_lines(spark, data_dir), table=table)


def mentions_vs_success_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship as a nightly run dates it: every catalog element takes the
    day of the latest accepted snapshot, so only that day is produced."""
    elements = catalog_elements(spark, data_dir)
    # One scalar: the time of the latest accepted snapshot.
    latest = snap.latest_snapshot_time(catalog_lines(spark, data_dir)).first()[0]
    day = F.to_date(F.lit(latest)) if latest is not None else F.lit(None).cast("date")
    redated = elements.withColumn("snapshot_day", day)
    return serving_rows(daily_counts(spark, data_dir), redated)


def mentions_vs_success_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship in the legacy serving form (ASCII names, integer metrics)."""
    return srv.to_legacy(mentions_vs_success_rows(spark, data_dir, keep_order=True))


def upsert_title_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh flagship rows into the serving table left by an earlier run."""
    work = run_folder(spark, "upsert_title_days")
    table = f"{work}/serving"
    previous = load(spark, data_dir, "title_days")
    (srv.cluster_series(previous).write.partitionBy(*srv.PARTITION_COLUMNS)
     .mode("overwrite").parquet(table))
    srv.upsert(spark, mentions_vs_success_rows(spark, data_dir), table, f"{work}/staging")
    return srv.read_serving(spark, table)


# Title and range charted by the title_series job.
SERIES_TITLE = "Ember Falls"
SERIES_FIRST_DAY = "2024-03-01"
SERIES_LAST_DAY = "2024-05-30"


def title_series(spark: SparkSession, data_dir: str, title: str = SERIES_TITLE,
                 first_day: str = SERIES_FIRST_DAY, last_day: str = SERIES_LAST_DAY) -> DataFrame:
    """One title's daily mentions and metrics over a date range, for charting."""
    return srv.title_series(mentions_vs_success_rows(spark, data_dir), title, first_day, last_day)
