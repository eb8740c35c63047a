"""Structured Streaming jobs: landing raw topics, live counts and the
serving table kept current from the post stream.

Every query runs with a checkpoint, so a restart resumes where it stopped,
and every sink is idempotent per micro-batch: ``foreachBatch`` overwrites
the batch's own output (``batch_id=N``) or merges *totals* by key, so a
batch replayed after a failure changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse.operators import catalog as cat
from reelpulse.operators import mentions as men
from reelpulse.operators import serving as srv
from reelpulse.schemas import TABLES
from reelpulse.sources import messages as msg
from reelpulse.sources import snapshots as snap

# File sizes of the landing folders, as in the original consumers.
POST_FILE_BYTES = 60_000_000
SNAPSHOT_FILE_BYTES = 15_000
# Messages per micro-batch when reading a topic.
MESSAGES_PER_BATCH = 1000
# What identifies a message, however often it is delivered.
MESSAGE_KEY = ["topic_partition", "msg_offset"]
# Offsets of a topic partition whose keys are recorded in one folder.
KEY_BLOCK = 1_000_000


def _with_block(messages: DataFrame) -> DataFrame:
    return messages.withColumn("block", F.floor(F.col("msg_offset") / KEY_BLOCK))


def new_messages(batch: DataFrame, batch_id: int, keys: str) -> DataFrame:
    """The messages of a micro-batch that no other batch has landed, once each.

    ``keys`` is the record that :func:`remember_messages` keeps, so a replay
    is recognised after any delay.  Only the folders of the batch's own blocks
    of offsets are listed, however long the history is.  A batch that is run
    again after a failure does not count as landed.
    """
    spark = batch.sparkSession
    distinct = msg.distinct_messages(batch)
    blocks = _with_block(batch).select("topic_partition", "block").distinct().collect()
    folders = [f"{keys}/topic_partition={r['topic_partition']}/block={r['block']}" for r in blocks]
    folders = [folder for folder in folders if srv.table_exists(spark, folder)]
    if not folders:
        return distinct
    known = (spark.read.schema("msg_offset BIGINT, topic_partition INT, block BIGINT, batch_id BIGINT")
             .option("basePath", keys).parquet(*folders).where(F.col("batch_id") != batch_id))
    return distinct.join(known.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")


def remember_messages(landed: DataFrame, batch_id: int, keys: str) -> None:
    """Record the keys of a batch's messages, by topic partition and block of offsets."""
    (_with_block(landed.select(*MESSAGE_KEY)).withColumn("batch_id", F.lit(batch_id))
     .repartition("topic_partition", "block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic_partition", "block", "batch_id").parquet(keys))


def table_stream_path(data_dir: str, name: str) -> str:
    """Stream source path of a stored table: its folder, or a glob naming
    its single file (a file stream source needs a directory or a pattern)."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return path if os.path.isdir(path) else os.path.join(data_dir, f"{name}.parque[t]")


def file_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream, with the table's declared schema."""
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, options: dict,
                 max_per_batch: int = MESSAGES_PER_BATCH) -> DataFrame:
    """Raw messages from a Kafka topic in the ``stream_messages`` layout.

    Needs the Kafka connector on the classpath; not exercised here.
    """
    raw = (spark.readStream.format("kafka").options(**options)
           .option("maxOffsetsPerTrigger", max_per_batch).load())
    return raw.select(
        F.xxhash64("topic", "partition", "offset").alias("msg_id"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"))


def records_per_file(batch: DataFrame, target_bytes: int, value_col: str = "value") -> int:
    """Rows per output file so that files come out near ``target_bytes``."""
    row = batch.agg(F.count("*").alias("n"),
                    F.sum(F.octet_length(value_col)).alias("b")).first()
    if not row["n"]:
        return 1
    mean = max(1.0, (row["b"] or 0) / row["n"])
    return max(1, int(target_bytes // mean))


def in_files_of(rows: DataFrame, per_file: int) -> DataFrame:
    """``rows`` in no more partitions than files of ``per_file`` rows need."""
    return rows.coalesce(max(1, -(-rows.count() // per_file)))


def _land_twice(batch: DataFrame, batch_id: int, roots: list[str], fmt: str,
                target_bytes: int) -> None:
    """Write one micro-batch under each root as ``batch_id=N`` (overwrite, so a
    replayed batch lands once), in as few files as the target size allows."""
    per_file = records_per_file(batch, target_bytes)
    files = in_files_of(batch, per_file)
    for root in roots:
        (files.write.mode("overwrite").option("maxRecordsPerFile", per_file)
         .format(fmt).save(f"{root}/batch_id={batch_id}"))


def land_messages(messages: DataFrame, history: str, cache: str, checkpoint: str,
                  target_bytes: int = POST_FILE_BYTES, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Land every raw message once into a history and a cache folder.

    Replayed deliveries (same partition and offset) are told by the keys kept
    beside the history, in a folder of the same name with ``-keys`` added.
    Each micro-batch is flushed whole; the
    checkpoint records the source offsets after each flush.  Every landed
    message carries its ``kind`` so readers of statuses only can filter at
    the scan.
    """
    keys = f"{history.rstrip('/')}-keys"

    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = msg.classify_messages(new_messages(batch, batch_id, keys)).persist()
        try:
            _land_twice(fresh, batch_id, [history, cache], "parquet", target_bytes)
            remember_messages(fresh, batch_id, keys)
        finally:
            fresh.unpersist()

    writer = (messages.select(*MESSAGE_KEY, "msg_id", "received_at", "value").writeStream
              .foreachBatch(land).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "30 seconds"))
    return writer.start()


def drain_snapshots(lines: DataFrame, history: str, cache: str, checkpoint: str,
                    target_bytes: int = SNAPSHOT_FILE_BYTES) -> None:
    """Land every waiting snapshot line once, one JSON line per message, then stop."""
    query = (lines.select("snapshot_id", "feed", "value").writeStream
             .foreachBatch(lambda df, bid: _land_twice(df, bid, [history, cache], "json",
                                                       target_bytes))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _merge_totals(batch: DataFrame, batch_id: int, path: str, keys: list[str],
                  partition_cols: list[str], work: str) -> None:
    spark = batch.sparkSession
    srv.merge_by_key(spark, batch, path, keys, partition_cols,
                     f"{work}/staging/batch_id={batch_id}")


def daily_mention_totals(posts: DataFrame, dictionary: DataFrame, path: str, work: str,
                         checkpoint: str) -> StreamingQuery:
    """Running count of tagged posts per (day, title), late posts included.

    Each micro-batch is tagged as a batch of its own, so dictionaries of every
    size work, and its counts are kept under ``work`` by day and batch.  The
    *new totals* of the days it touched are then merged into the table by
    key.  The dictionary is read when the query starts; restart the query to
    pick up a new catalog.
    """
    dictionary = dictionary.checkpoint()
    partials = f"{work}/mention_counts"

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = men.daily_mentions(men.tag_mentions(batch, dictionary)).persist()
        try:
            # The calendar bounds the number of days.
            days = [r["day"] for r in counts.select("day").distinct().collect()]
            if not days:
                return
            (counts.withColumn("batch_id", F.lit(batch_id)).coalesce(1)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch_id").parquet(partials))
        finally:
            counts.unpersist()
        totals = (batch.sparkSession.read
                  .schema("title STRING, mentions BIGINT, day DATE, batch_id BIGINT").parquet(partials)
                  .where(F.col("day").isin(days))
                  .groupBy("day", "title").agg(F.sum("mentions").alias("mentions")))
        _merge_totals(totals, batch_id, path, ["day", "title"], ["day"], work)

    return (posts.select("created_at", "text").writeStream.foreachBatch(count)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _kind_partials(batch: DataFrame, batch_id: int, path: str, counted: str) -> None:
    fresh = new_messages(batch, batch_id, counted).persist()
    try:
        (msg.classify_messages(fresh).groupBy(F.to_date("received_at").alias("day"), "kind")
         .agg(F.count("*").alias("messages")).coalesce(1)
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))
        remember_messages(fresh, batch_id, counted)
    finally:
        fresh.unpersist()


def message_kind_counts(messages: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Distinct messages per arrival day and kind; replays counted once.

    The keys of counted messages are kept beside ``path``, in a folder of the
    same name with ``-keys`` added; each micro-batch's counts are written
    under its own ``batch_id`` (idempotent), and readers add them up with
    :func:`read_kind_counts`.
    """
    counted = f"{path.rstrip('/')}-keys"
    return (messages.select(*MESSAGE_KEY, "msg_id", "received_at", "value").writeStream
            .foreachBatch(lambda df, bid: _kind_partials(df, bid, path, counted))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_kind_counts(spark: SparkSession, path: str) -> DataFrame:
    """Message counts per (day, kind): the per-batch partials added up."""
    return (spark.read.schema("day DATE, kind STRING, messages BIGINT").parquet(path)
            .groupBy("day", "kind").agg(F.sum("messages").cast("long").alias("messages")))


def compact_kind_counts(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Fold the per-batch partials of a long-running count into one totals
    table at ``out`` (a new folder; the partials are left in place)."""
    read_kind_counts(spark, path).coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


def latest_catalog(lines: DataFrame, path: str, work: str, checkpoint: str) -> StreamingQuery:
    """Each title's latest catalog reading, whatever order lines land in.

    The maximum by (snapshot time, feed, position) is an ordinary streaming
    aggregate: a late line with a newer reading replaces the old one.
    """
    elements = cat.named_elements(snap.stamp_snapshots(lines.select("snapshot_id", "feed",
                                                                    "value")))
    latest = (elements.groupBy(F.col("original_title").alias("title"))
              .agg(F.max_by(F.struct("snapshot_ts", "feed", *cat.METRICS),
                            cat.order_key()).alias("_r"))
              .select("title", "_r.snapshot_ts", "_r.feed",
                      *[F.col("_r").getField(m).alias(m) for m in cat.METRICS],
                      F.substring(F.sha2("title", 256), 1, 2).alias("_bucket")))
    return (latest.writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: _merge_totals(df, bid, path, ["title"], ["_bucket"],
                                                        work))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


class MentionCounts:
    """Mention counts by day and batch, so that a batch reads no posts but its own.

    Counts depend on the catalog's titles and their ranks.  A new snapshot
    changes them from its day on; these days are counted anew from the
    archived posts, as a new ``version``, and older counts of them no longer
    hold.
    """

    SCHEMA = "title STRING, mentions BIGINT, version INT, day DATE, batch_id BIGINT"
    #: Stands for the batch in counts made from the archive.
    RECOUNT = -1

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.counts, self.log = spark, f"{path}/counts", f"{path}/versions"
        logged = (spark.read.schema("version INT, first DATE").parquet(f"{self.log}/*").collect()
                  if srv.table_exists(spark, self.log) else [])
        self.versions = sorted((r["version"], r["first"]) for r in logged)

    def add(self, posts: DataFrame, dictionary: DataFrame, batch_id: int, version: int | None = None) -> None:
        """Count tagged posts per day and title and keep the counts under ``batch_id``."""
        version = version if version is not None else len(self.versions)
        (men.daily_mentions(men.tag_mentions(posts, dictionary))
         .withColumn("version", F.lit(version)).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version", "day", "batch_id").parquet(self.counts))

    def recount(self, archived: DataFrame, dictionary: DataFrame, first) -> None:
        """Count ``archived``, all posts from the day ``first`` on, as a new version."""
        version = len(self.versions) + 1
        self.add(archived, dictionary, self.RECOUNT, version)
        (self.spark.createDataFrame([(version, first)], "version INT, first DATE").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.log}/{version}"))
        self.versions.append((version, first))

    def totals(self, days: list) -> DataFrame:
        """``day``, ``title`` and ``mentions`` of the given days."""
        if not srv.table_exists(self.spark, self.counts):
            return self.spark.createDataFrame([], "day DATE, title STRING, mentions BIGINT")
        since = [(day, max((v for v, first in self.versions if first <= day), default=0)) for day in days]
        holding = self.spark.createDataFrame(since, "day DATE, since INT")
        return (self.spark.read.schema(self.SCHEMA).parquet(self.counts).where(F.col("day").isin(days))
                .join(F.broadcast(holding), "day").where(F.col("version") >= F.col("since"))
                .groupBy("day", "title").agg(F.sum("mentions").alias("mentions")))


def replace_days(counts: MentionCounts, days: list, elements: DataFrame, table: str, staging: str) -> None:
    """Replace the serving rows of ``days`` by their counts so far (totals, never increments)."""
    if not days:
        return
    metrics = cat.catalog_daily_metrics(elements, with_order=True)
    rows = srv.to_serving(counts.totals(days).join(metrics, ["title", "day"]))
    replaced = counts.spark.createDataFrame([(d.year, d.month, d.day) for d in days], "year INT, month INT, day INT")
    srv.upsert(counts.spark, rows, table, staging, replace_days=replaced)


def _days_of(posts: DataFrame) -> list:
    """The days of posts; the calendar bounds them."""
    return sorted(r["day"] for r in posts.where(F.col("day").isNotNull()).select("day").distinct().collect())


def catch_up_catalog(counts: MentionCounts, elements: DataFrame, dictionary: DataFrame, archive: str,
                     table: str, work: str) -> None:
    """Count days anew that are touched by snapshots that landed since the last run.

    The snapshot ids already used are kept under ``work``; from the earliest
    day of any new accepted snapshot on - a back-dated one included - every
    day with landed posts is counted again and replaced.
    """
    spark = counts.spark
    seen_path = f"{work}/catalog_seen"
    current = elements.select("snapshot_id", "snapshot_day").distinct()
    if srv.table_exists(spark, seen_path):
        seen = spark.read.schema("snapshot_id BIGINT").parquet(f"{seen_path}/*")
        first = current.join(seen, "snapshot_id", "left_anti").agg(F.min("snapshot_day")).first()[0]
        if first is not None and srv.table_exists(spark, archive):
            archived = (spark.read.schema("created_at STRING, text STRING, day DATE, batch_id BIGINT").parquet(archive)
                        .where(F.col("day") >= F.lit(first)))
            counts.recount(archived.select("created_at", "text"), dictionary, first)
            replace_days(counts, _days_of(archived), elements, table, f"{work}/staging/catalog-{uuid.uuid4().hex}")
    # Append-only record of the snapshots used: one folder per run.
    current.select("snapshot_id").write.parquet(f"{seen_path}/run-{uuid.uuid4().hex}")


def refresh_daily(posts: DataFrame, lines: DataFrame, table: str, archive: str, work: str,
                  checkpoint: str) -> StreamingQuery:
    """Keep the serving table current from the post stream.

    ``lines`` (catalog snapshot lines) are read whole; the dictionary and
    daily catalog readings derive from them once per run.  Snapshots new
    since the previous run first trigger recomputation from their day on,
    which is what the landed posts in ``archive`` are kept for.
    """
    spark = posts.sparkSession
    elements = snap.stamp_snapshots(lines.select("snapshot_id", "feed", "value"))
    elements = elements.checkpoint()
    dictionary = men.title_dictionary(elements).checkpoint()
    counts = MentionCounts(spark, f"{work}/mentions")
    catch_up_catalog(counts, elements, dictionary, archive, table, work)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        dated = men.with_post_day(batch.select("created_at", "text"))
        (dated.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(archive))
        counts.add(batch.select("created_at", "text"), dictionary, batch_id)
        replace_days(counts, _days_of(dated), elements, table, f"{work}/staging/batch_id={batch_id}")

    return (posts.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
