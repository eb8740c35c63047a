"""Jobs over the raw post topic and stored catalog responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.operators import serving as srv
from reelpulse.sources import landing
from reelpulse.sources import messages as msg
from reelpulse.sources import snapshots as snap
from reelpulse.session import run_folder
from reelpulse.sources.tables import load

LOG = logging.getLogger("reelpulse")


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stream_messages")


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every raw payload, decided by the first marker substring."""
    return (msg.classify_messages(stream_messages(spark, data_dir))
            .select("msg_id", "topic_partition", "msg_offset", "kind"))


def delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and user id of every deletion notice, appended to a deletion log."""
    notices = msg.delete_notices(stream_messages(spark, data_dir))
    path = f"{run_folder(spark, 'delete_notices')}/deletion_log"
    notices.write.mode("append").json(path)
    return spark.read.schema(notices.schema).json(path)


def limit_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit counter of every limit notice."""
    return msg.limit_notices(stream_messages(spark, data_dir))


def warning_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message text of every warning notice, under either spelling."""
    return msg.warning_notices(stream_messages(spark, data_dir))


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status fields of every non-blank payload; unparsable ones kept as corrupt."""
    return msg.read_posts(stream_messages(spark, data_dir))


def late_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many statuses arrived how many days after their creation day."""
    return msg.status_lateness(stream_messages(spark, data_dir))


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward all payloads but warnings to a folder; returns what was written."""
    path = f"{run_folder(spark, 'publish_messages')}/topic"
    landing.publish(stream_messages(spark, data_dir), path)
    return spark.read.schema("msg_id BIGINT, value STRING").json(path)


def archive_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-only archive, 1,000 records per file; returns the archive read back."""
    path = f"{run_folder(spark, 'archive_statuses')}/statuses"
    landing.archive_statuses(stream_messages(spark, data_dir), path)
    return spark.read.schema("topic_partition INT, msg_offset BIGINT, value STRING").json(path)


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-chunk landed payload lines into ~100 MB archive files; returns the lines."""
    path = f"{run_folder(spark, 'backfill_archive')}/archive"
    lines = stream_messages(spark, data_dir).where(msg.no_line_break(F.col("value")))
    landing.backfill(lines.select("value"), path)
    return spark.read.text(path)


def pack_catalog_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot messages built from stored catalog API responses."""
    return landing.pack_responses(load(spark, data_dir, "catalog_responses"))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed catalog lines as one row per array element, corrupt lines kept."""
    lines = load(spark, data_dir, "catalog_snapshots").select("snapshot_id", "feed", "value")
    return snap.read_snapshots(lines)


def stamp_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film elements of accepted snapshots, stamped with their own fetch time.

    Logs how many arrays were rejected for lacking a sentinel.
    """
    lines = load(spark, data_dir, "catalog_snapshots").select("snapshot_id", "feed", "value")
    rejected = (snap.quarantine_snapshots(lines).where(F.col("reason") == "no_sentinel")
                .count())
    LOG.warning("stamp_snapshots: %d arrays rejected for lacking a sentinel", rejected)
    return snap.stamp_snapshots(lines)


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected catalog lines and arrays with the reason; raw lines are kept
    in a quarantine folder."""
    lines = load(spark, data_dir, "catalog_snapshots").select("snapshot_id", "feed", "value")
    path = f"{run_folder(spark, 'catalog_quarantine')}/quarantine"
    snap.quarantine_snapshots(lines).write.mode("overwrite").json(path)
    return (spark.read.schema("snapshot_id BIGINT, array_no INT, reason STRING, value STRING")
            .json(path).select("snapshot_id", "array_no", "reason"))


#: Columns of the status table.
STATUS_COLUMNS = ["id", "posted_at", "post_day", "text", "lang", "user_id", "followers_count", "favorite_count",
                  "retweet_count", "in_reply_to_status_id", "lon", "lat"]


def curate_status_archive(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The clean status table that later jobs read: one row per status, by day.

    ``table`` is written anew from all messages, so a rerun leaves it as it
    is.  Payloads that are no complete JSON object go to a quarantine folder
    of the run.
    """
    work = run_folder(spark, "curate_status_archive")
    messages = load(spark, data_dir, "stream_messages")
    (msg.read_posts(messages, keep=("msg_id", "received_at")).where(F.col("corrupt_record").isNotNull())
     .select("msg_id", "received_at", "corrupt_record").write.json(f"{work}/quarantine"))
    rows = msg.current_statuses(messages).select(*STATUS_COLUMNS)
    table = table or f"{work}/statuses"
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("post_day").parquet(table))
    return spark.read.schema(rows.schema).parquet(table).select(*STATUS_COLUMNS)


def scrub_locations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The status table without the coordinates that location-removal notices cover.

    ``table`` is a status table; where there is none yet, it is made first.
    Only days with coordinates to erase are written anew.  ``scrubbed`` marks
    the erased ones for good, so a rerun changes nothing.
    """
    work = run_folder(spark, "scrub_locations")
    table = table or f"{work}/statuses"
    if not srv.table_exists(spark, table):
        curate_status_archive(spark, data_dir, table)
    statuses = msg.current_statuses(load(spark, data_dir, "stream_messages")).select(*STATUS_COLUMNS).schema
    schema = T.StructType([*statuses.fields, T.StructField("scrubbed", T.BooleanType())])
    located = (spark.read.schema(schema).parquet(table).select(*schema.names)
               .where(F.col("lon").isNotNull() | F.col("lat").isNotNull()))
    # Statuses without coordinates, most of them, are not moved.
    covered = (located.join(msg.scrub_notices(load(spark, data_dir, "stream_messages")), "user_id")
               .where(F.col("id") <= F.col("up_to")))
    erased = covered.select(*(F.lit(None).cast("double").alias(c) if c in ("lon", "lat") else
                              F.lit(True).alias(c) if c == "scrubbed" else F.col(c) for c in schema.names))
    srv.merge_by_key(spark, erased, table, ["id"], ["post_day"], f"{work}/staging")
    return (spark.read.schema(schema).parquet(table)
            .select("id", "user_id", "lon", "lat", F.coalesce("scrubbed", F.lit(False)).alias("scrubbed")))
