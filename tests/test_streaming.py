"""Streaming jobs over several files and restarts equal their batch results."""

from __future__ import annotations

import datetime as dt
import os

from compare import rows_of, same_rows
from pyspark.sql import functions as F

from reelpulse.operators import catalog as cat
from reelpulse.operators import mentions as men
from reelpulse.operators import serving as srv
from reelpulse.plans import flagship as fl
from reelpulse.schemas import POSTS, STREAM_MESSAGES
from reelpulse.sources import messages as msg
from reelpulse.sources import snapshots as snap
from reelpulse.sources.tables import load
from reelpulse.streaming import jobs as st


def write_chunks(spark, df, folder, n_chunks, schema, only=None):
    """Write ``df`` in arrival order as ``n_chunks`` files, one folder each
    (only the chunks numbered in ``only`` when given)."""
    pdf = df.toPandas()
    size = -(-len(pdf) // n_chunks)
    paths = []
    for i in range(n_chunks):
        if only is not None and i not in only:
            continue
        part = pdf.iloc[i * size:(i + 1) * size]
        path = os.path.join(folder, f"chunk-{i:03d}")
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_daily_mentions_stream_with_restart(spark, data_dir, tmp_path):
    posts = load(spark, data_dir, "posts")
    source = str(tmp_path / "source")
    dictionary = fl.dictionary(spark, data_dir).checkpoint()
    out, work, ckpt = str(tmp_path / "totals"), str(tmp_path / "work"), str(tmp_path / "ckpt")
    for round_chunks in ([0, 1], [2, 3]):
        # New files arrive between two runs; the second run resumes.
        write_chunks(spark, posts, source, 4, POSTS, only=round_chunks)
        stream = st.file_stream(spark, f"{source}/chunk-*/*.parquet", "posts",
                                max_files_per_trigger=1)
        st.daily_mention_totals(stream, dictionary, out, work, ckpt).awaitTermination()
    got = spark.read.parquet(out).select("day", "title", "mentions")
    ok, why = same_rows(rows_of(got), rows_of(fl.daily_counts(spark, data_dir)))
    assert ok, why


def test_refresh_equals_flagship(spark, data_dir, tmp_path):
    posts = load(spark, data_dir, "posts")
    source = str(tmp_path / "source")
    write_chunks(spark, posts, source, 3, POSTS)
    table = str(tmp_path / "serving")
    stream = st.file_stream(spark, f"{source}/chunk-*/*.parquet", "posts", max_files_per_trigger=1)
    st.refresh_daily(stream, fl.catalog_lines(spark, data_dir), table, str(tmp_path / "archive"),
                     str(tmp_path / "work"), str(tmp_path / "ckpt")).awaitTermination()
    ok, why = same_rows(rows_of(srv.read_serving(spark, table)),
                        rows_of(fl.mentions_vs_success_rows(spark, data_dir)))
    assert ok, why


def test_ingest_lands_replays_once(spark, data_dir, tmp_path):
    messages = load(spark, data_dir, "stream_messages")
    # Made-up replay: the first 300 messages delivered again an hour later.
    replay = (messages.orderBy("msg_id").limit(300)
              .withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 HOUR")))
    source = str(tmp_path / "source")
    write_chunks(spark, messages.orderBy("msg_id"), source, 3, STREAM_MESSAGES)
    spark.createDataFrame(replay.toPandas(), STREAM_MESSAGES).coalesce(1) \
        .write.parquet(os.path.join(source, "chunk-999"))
    history, cache = str(tmp_path / "history"), str(tmp_path / "cache")
    stream = st.file_stream(spark, f"{source}/chunk-*/*.parquet", "stream_messages",
                            max_files_per_trigger=1)
    st.land_messages(stream, history, cache, str(tmp_path / "ckpt")).awaitTermination()
    cols = ["topic_partition", "msg_offset", "msg_id", "value"]
    landed = rows_of(spark.read.parquet(cache).select(*cols))
    assert len(landed) == messages.select("topic_partition", "msg_offset").distinct().count()
    ok, why = same_rows(landed, rows_of(spark.read.parquet(history).select(*cols)))
    assert ok, why


def test_message_kinds_and_latest_catalog(spark, data_dir, tmp_path):
    stream = st.file_stream(spark, st.table_stream_path(data_dir, "stream_messages"),
                            "stream_messages")
    st.message_kind_counts(stream, str(tmp_path / "kinds"), str(tmp_path / "c1")).awaitTermination()
    distinct = msg.distinct_messages(load(spark, data_dir, "stream_messages"))
    expected = (msg.classify_messages(distinct)
                .groupBy(F.to_date("received_at").alias("day"), "kind").count())
    ok, why = same_rows(rows_of(st.read_kind_counts(spark, str(tmp_path / "kinds"))),
                        rows_of(expected))
    assert ok, why

    lines = st.file_stream(spark, st.table_stream_path(data_dir, "catalog_snapshots"),
                           "catalog_snapshots")
    st.latest_catalog(lines, str(tmp_path / "latest"), str(tmp_path / "w"),
                      str(tmp_path / "c2")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "latest")).select(
        "title", "snapshot_ts", "feed", *cat.METRICS)
    batch = cat.latest_reading(snap.stamp_snapshots(fl.catalog_lines(spark, data_dir))) \
        .select("title", "snapshot_ts", "feed", *cat.METRICS)
    ok, why = same_rows(rows_of(got), rows_of(batch))
    assert ok, why


def test_stream_with_a_dictionary_too_large_to_ship(spark, data_dir, tmp_path, monkeypatch):
    expected = rows_of(fl.daily_counts(spark, data_dir))
    monkeypatch.setattr(men, "MAX_SHIPPED_TITLES", 10)
    stream = st.file_stream(spark, st.table_stream_path(data_dir, "posts"), "posts")
    st.daily_mention_totals(stream, fl.dictionary(spark, data_dir), str(tmp_path / "totals"),
                            str(tmp_path / "work"), str(tmp_path / "ckpt")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "totals")).select("day", "title", "mentions")
    ok, why = same_rows(rows_of(got), expected)
    assert ok, why


def test_a_later_run_recognises_replays_and_writes_one_small_file(spark, tmp_path):
    # Made-up messages; the second delivery comes a month later, with two new ones.
    start = dt.datetime(2024, 3, 1)
    for run, (first, last, days) in enumerate(((0, 500, 0), (200, 502, 30))):
        rows = [(i, 0, i, start + dt.timedelta(days=days), f'{{"id":{i},"text":"x"}}') for i in range(first, last)]
        (spark.createDataFrame(rows, "msg_id long, topic_partition int, msg_offset long, received_at timestamp, value string")
         .repartition(4).write.parquet(str(tmp_path / "source" / f"run-{run}")))
        stream = st.file_stream(spark, f"{tmp_path}/source/run-*/*.parquet", "stream_messages")
        st.land_messages(stream, str(tmp_path / "h"), str(tmp_path / "c"), str(tmp_path / "ckpt")).awaitTermination()
        st.message_kind_counts(stream, str(tmp_path / "kinds"), str(tmp_path / "ckpt-kinds")).awaitTermination()
        assert len(list((tmp_path / "h" / f"batch_id={run}").glob("*.parquet"))) == 1
    landed = spark.read.parquet(str(tmp_path / "c"))
    assert sorted(r.msg_offset for r in landed.select("msg_offset").collect()) == list(range(502))
    counts = {r.day: r.messages for r in st.read_kind_counts(spark, str(tmp_path / "kinds")).collect()}
    assert counts == {dt.date(2024, 3, 1): 500, dt.date(2024, 3, 31): 2}


def test_back_dated_snapshot_recomputes_later_days(spark, data_dir, tmp_path):
    posts = load(spark, data_dir, "posts")
    lines = fl.catalog_lines(spark, data_dir)
    source = str(tmp_path / "source")
    write_chunks(spark, posts, source, 2, POSTS)
    table, archive, work = str(tmp_path / "serving"), str(tmp_path / "archive"), str(tmp_path / "w")
    # First run without the last tenth of the catalog lines (by snapshot id),
    # second run with them all: the late lines must be folded in.
    cut = lines.approxQuantile("snapshot_id", [0.9], 0.0)[0]
    stream = st.file_stream(spark, f"{source}/chunk-*/*.parquet", "posts", max_files_per_trigger=1)
    st.refresh_daily(stream, lines.where(F.col("snapshot_id") < cut), table, archive, work,
                     str(tmp_path / "ckpt")).awaitTermination()
    stream = st.file_stream(spark, f"{source}/chunk-*/*.parquet", "posts", max_files_per_trigger=1)
    st.refresh_daily(stream, lines, table, archive, work, str(tmp_path / "ckpt")).awaitTermination()
    ok, why = same_rows(rows_of(srv.read_serving(spark, table)),
                        rows_of(fl.mentions_vs_success_rows(spark, data_dir)))
    assert ok, why


def test_landed_messages_carry_their_kind(spark, data_dir, tmp_path):
    stream = st.file_stream(spark, st.table_stream_path(data_dir, "stream_messages"),
                            "stream_messages")
    st.land_messages(stream, str(tmp_path / "h"), str(tmp_path / "c"),
                     str(tmp_path / "ckpt")).awaitTermination()
    statuses = spark.read.parquet(str(tmp_path / "c")).where(F.col("kind") == "status")
    expected = msg.classify_messages(msg.distinct_messages(load(spark, data_dir,
                                                                "stream_messages")))
    assert statuses.count() == expected.where(F.col("kind") == "status").count()


def test_compacted_kind_counts_equal_partials(spark, data_dir, tmp_path):
    stream = st.file_stream(spark, st.table_stream_path(data_dir, "stream_messages"),
                            "stream_messages")
    st.message_kind_counts(stream, str(tmp_path / "k"), str(tmp_path / "c")).awaitTermination()
    compacted = st.compact_kind_counts(spark, str(tmp_path / "k"), str(tmp_path / "totals"))
    ok, why = same_rows(rows_of(compacted), rows_of(st.read_kind_counts(spark, str(tmp_path / "k"))))
    assert ok, why
