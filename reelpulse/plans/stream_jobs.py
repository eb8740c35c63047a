"""Streaming jobs run over the stored tables as file streams.

Each run consumes everything available and returns the resulting table as
read back.  Outputs and checkpoint go to ``work``: a start that is given the
folder of an earlier one resumes where that stopped.  By default it is a fresh
folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import serving as srv
from reelpulse.plans import flagship as fl
from reelpulse.session import run_folder
from reelpulse.sources.tables import load
from reelpulse.streaming import jobs as st
from reelpulse.streaming import nightly


def drain_catalog_snapshots(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Land the waiting catalog lines once into history and cache folders."""
    work = work or run_folder(spark, "drain_catalog_snapshots")
    lines = st.file_stream(spark, st.table_stream_path(data_dir, "catalog_snapshots"),
                           "catalog_snapshots")
    st.drain_snapshots(lines, f"{work}/history", f"{work}/cache", f"{work}/checkpoint")
    return (spark.read.schema("snapshot_id BIGINT, feed STRING, value STRING")
            .json(f"{work}/cache").select("snapshot_id", "feed", "value"))


def stream_daily_mentions(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming count of tagged posts per title and day."""
    work = work or run_folder(spark, "stream_daily_mentions")
    posts = st.file_stream(spark, st.table_stream_path(data_dir, "posts"), "posts")
    query = st.daily_mention_totals(posts, fl.dictionary(spark, data_dir), f"{work}/totals",
                                    work, f"{work}/checkpoint")
    query.awaitTermination()
    return (spark.read.schema("day DATE, title STRING, mentions BIGINT")
            .parquet(f"{work}/totals").select("day", "title", "mentions"))


def stream_message_kinds(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming count of distinct raw messages per arrival day and kind."""
    work = work or run_folder(spark, "stream_message_kinds")
    messages = st.file_stream(spark, st.table_stream_path(data_dir, "stream_messages"),
                              "stream_messages")
    st.message_kind_counts(messages, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return st.read_kind_counts(spark, f"{work}/counts")


def stream_latest_catalog(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming table of each title's latest catalog reading."""
    work = work or run_folder(spark, "stream_latest_catalog")
    lines = st.file_stream(spark, st.table_stream_path(data_dir, "catalog_snapshots"),
                           "catalog_snapshots")
    st.latest_catalog(lines, f"{work}/latest", work, f"{work}/checkpoint").awaitTermination()
    return (spark.read.parquet(f"{work}/latest")
            .select("title", "snapshot_ts", "feed", "release_date", "popularity",
                    "vote_average", "vote_count"))


def ingest_post_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Every raw message landed once, into a history and a cache folder."""
    work = work or run_folder(spark, "ingest_post_stream")
    messages = st.file_stream(spark, st.table_stream_path(data_dir, "stream_messages"), "stream_messages")
    st.land_messages(messages, f"{work}/history", f"{work}/cache", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/cache").select("topic_partition", "msg_offset", "msg_id", "value")


def refresh_daily_series(spark: SparkSession, data_dir: str, table: str | None = None,
                         work: str | None = None) -> DataFrame:
    """Serving table kept current from the post stream, late posts included."""
    work = work or run_folder(spark, "refresh_daily_series")
    posts = st.file_stream(spark, st.table_stream_path(data_dir, "posts"), "posts")
    lines = fl.catalog_lines(spark, data_dir)
    table = table or f"{work}/serving"
    st.refresh_daily(posts, lines, table, f"{work}/archive", work,
                     f"{work}/checkpoint").awaitTermination()
    return srv.read_serving(spark, table)


def nightly_serving_history(spark: SparkSession, data_dir: str, table: str | None = None,
                            work: str | None = None) -> DataFrame:
    """The lasting serving table after every nightly run that is due.

    Give ``table`` and ``work`` to continue the table of an earlier start;
    without them, a new one begins.
    """
    folder = run_folder(spark, "nightly_serving_history")
    table, work = table or f"{folder}/serving", work or f"{folder}/work"
    messages = st.file_stream(spark, st.table_stream_path(data_dir, "stream_messages"), "stream_messages")
    lines = load(spark, data_dir, "catalog_snapshots").select("snapshot_id", "feed", "value", "landed_at")
    nightly.start(messages, lines, table, work)
    return srv.read_serving(spark, table)
