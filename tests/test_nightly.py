"""The lasting serving table: every night by itself, starts that continue, and repeats."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from collections import Counter

from pyspark.sql import functions as F

from reelpulse.plans import flagship, stream_jobs
from reelpulse.schemas import TABLES
from reelpulse.sources import messages as msg


def night_by_night(spark, data_dir, folder):
    """Each run by itself: the flagship of the latest day, on what had arrived by then."""
    messages = spark.read.schema(TABLES["stream_messages"]).parquet(f"{data_dir}/stream_messages.parquet")
    lines = spark.read.schema(TABLES["catalog_snapshots"]).parquet(f"{data_dir}/catalog_snapshots.parquet")
    run = dt.datetime(2024, 3, 9, 1, 44)
    table = {}
    for n in range(4):
        at = F.lit(str(run + dt.timedelta(n))).cast("timestamp")
        seen = messages.where(F.col("received_at") < at)
        posts = msg.read_posts(seen.dropDuplicates(["topic_partition", "msg_offset"])).select("id", "created_at", "text")
        work = f"{folder}/night-{n}"
        posts.write.parquet(f"{work}/posts.parquet")
        lines.where(F.col("landed_at") < at).write.parquet(f"{work}/catalog_snapshots.parquet")
        for r in flagship.mentions_vs_success_latest(spark, work).collect():
            table[r.moviename, r.year, r.month, r.day] = tuple(r)
    return Counter(table.values())


def some_days(spark, data_dir, target, until):
    """The tables from 8 March, 02:00, to ``until``; times are those of the last message and line."""
    since = F.lit("2024-03-08 02:00:00").cast("timestamp")
    for name, time in (("stream_messages", "received_at"), ("catalog_snapshots", "landed_at")):
        rows = spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
        (rows.where((F.col(time) >= since) & (F.col(time) < F.lit(until).cast("timestamp")))
         .coalesce(1).write.parquet(f"{target}/{name}.parquet"))


def test_nights_see_only_what_had_arrived(spark, data_dir, tmp_path):
    source = str(tmp_path / "source")
    some_days(spark, data_dir, source, "2024-03-12 01:00:00")
    got = stream_jobs.nightly_serving_history(spark, source)
    want = night_by_night(spark, source, str(tmp_path))
    assert Counter(map(tuple, got.collect())) == want and len(want) > 5


def test_later_command_lines_continue_the_table(spark, data_dir, tmp_path):
    table, work = str(tmp_path / "table"), str(tmp_path / "work")
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    some_days(spark, data_dir, whole, "2024-03-12 01:00:00")
    want = Counter(map(tuple, stream_jobs.nightly_serving_history(spark, whole).collect()))
    later = F.col("received_at") >= F.lit("2024-03-10 12:00:00").cast("timestamp")
    messages = spark.read.parquet(f"{whole}/stream_messages.parquet")
    lines = spark.read.parquet(f"{whole}/catalog_snapshots.parquet")
    for late in (False, True):
        messages.where(later if late else ~later).coalesce(1).write.mode("append").parquet(f"{parts}/stream_messages.parquet")
        mine = F.col("landed_at") >= F.lit("2024-03-10 12:00:00").cast("timestamp")
        lines.where(mine if late else ~mine).coalesce(1).write.mode("append").parquet(f"{parts}/catalog_snapshots.parquet")
        subprocess.run([sys.executable, "-m", "reelpulse", "nightly_serving_history", parts, str(tmp_path / f"out-{late}"),
                        "--master", "local[2]", "--checkpoint-dir", str(tmp_path / "shared"), "--table", table,
                        "--work", work, "--conf", "spark.sql.shuffle.partitions=2"], check=True)
    assert Counter(map(tuple, spark.read.parquet(str(tmp_path / "out-True")).collect())) == want
    again = stream_jobs.nightly_serving_history(spark, parts, table, work)
    assert Counter(map(tuple, again.collect())) == want
