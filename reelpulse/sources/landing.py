"""Sinks for raw payloads: forwarding, status archives, re-chunked backfills
and snapshot messages packed from stored catalog responses.

File sizes are steered with ``maxRecordsPerFile`` (derived from the mean
row size) or with the number of output partitions, so no sink ever needs
to count bytes on the driver row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.sources.messages import classify_messages, distinct_messages

# Records per file of the status archive.
ARCHIVE_RECORDS_PER_FILE = 1000
# Target size of a backfilled archive file.
BACKFILL_FILE_BYTES = 100_000_000


def publish(messages: DataFrame, target: str, fmt: str = "json",
            options: dict | None = None) -> None:
    """Forward every payload except warning notices, value unchanged.

    ``fmt="kafka"`` writes to the topic named in ``options`` (untested here:
    no broker is available); the default writes one JSON line per payload.
    """
    forwarded = (classify_messages(messages).where(F.col("kind") != "warning")
                 .select("msg_id", "value"))
    if fmt == "kafka":
        (forwarded.select(F.col("msg_id").cast("string").alias("key"), "value")
         .write.format("kafka").options(**(options or {})).save())
        return
    forwarded.write.mode("append").options(**(options or {})).format(fmt).save(target)


def archive_statuses(messages: DataFrame, path: str,
                     records_per_file: int = ARCHIVE_RECORDS_PER_FILE) -> None:
    """Each status payload once, in files of at most ``records_per_file`` lines."""
    statuses = distinct_messages(classify_messages(messages).where(F.col("kind") == "status"))
    (statuses.select("topic_partition", "msg_offset", "value")
     .write.mode("append").option("maxRecordsPerFile", records_per_file).json(path))


def backfill(lines: DataFrame, path: str, target_bytes: int = BACKFILL_FILE_BYTES) -> int:
    """Append ``lines`` (a ``value`` column without line breaks) to an archive
    folder in files of about ``target_bytes``; no line is split.

    Returns the number of files written.
    """
    total = lines.agg(F.coalesce(F.sum(F.octet_length("value") + 1), F.lit(0)).alias("b")).first()
    n_files = max(1, math.ceil(int(total["b"]) / target_bytes))
    lines.select("value").repartition(n_files).write.mode("append").text(path)
    return n_files


def pack_responses(responses: DataFrame) -> DataFrame:
    """Snapshot messages from stored API responses.

    The ``results`` array keeps its elements as written; a sentinel holding
    the fetch time is appended.  Bodies that do not parse, lack ``results``
    or hold a null one give no message.
    """
    parses = F.json_object_keys("body").isNotNull()
    results = F.get_json_object("body", "$.results")
    stamp = F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    sentinel = F.concat(F.lit('{"date": "'), stamp, F.lit('"}'))
    rows = (responses.where(parses)
            .select("response_id", "feed", results.alias("_results"), sentinel.alias("_sentinel"))
            .where(F.col("_results").startswith("["))
            .withColumn("n_films", F.json_array_length("_results")))
    value = F.when(F.col("n_films") == 0, F.concat(F.lit("["), F.col("_sentinel"), F.lit("]"))) \
        .otherwise(F.concat(F.regexp_replace("_results", r"\]\s*$", ""), F.lit(", "),
                            F.col("_sentinel"), F.lit("]")))
    return rows.select("response_id", "feed", F.col("n_films").cast("int"), value.alias("value"))
