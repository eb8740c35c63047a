"""Sinks keep their file-size and exactly-once promises; approximate
reports stay within their bounds; results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from compare import rows_of, same_rows
from pyspark.sql import functions as F

from reelpulse.operators import analytics as an
from reelpulse.operators import mentions as men
from reelpulse.plans import flagship as fl
from reelpulse.plans import mention_reports as mr
from reelpulse.plans import page_jobs, post_reports
from reelpulse.sources import landing
from reelpulse.sources import messages as msg
from reelpulse.sources.tables import load
from reelpulse.streaming import jobs as st


def data_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "**", "*"), recursive=True)
            if os.path.isfile(p) and not os.path.basename(p).startswith((".", "_"))]


def test_status_archive_files_hold_at_most_1000(spark, data_dir, tmp_path):
    path = str(tmp_path / "archive")
    landing.archive_statuses(load(spark, data_dir, "stream_messages"), path, records_per_file=100)
    counts = [sum(1 for _ in open(p)) for p in data_files(path)]
    assert counts and max(counts) <= 100


def test_backfill_keeps_every_line_whole(spark, data_dir, tmp_path):
    lines = (load(spark, data_dir, "stream_messages")
             .where(msg.no_line_break(F.col("value"))).select("value"))
    path = str(tmp_path / "archive")
    n_files = landing.backfill(lines, path, target_bytes=200_000)
    assert n_files > 1
    names = [os.path.basename(p) for p in data_files(path)]
    assert names and all(not n.startswith(("_", ".")) for n in names)
    ok, why = same_rows(rows_of(spark.read.text(path)), rows_of(lines))
    assert ok, why


def test_drain_twice_lands_nothing_new(spark, data_dir, tmp_path):
    args = [str(tmp_path / "h"), str(tmp_path / "c"), str(tmp_path / "ckpt")]
    for _ in range(2):
        lines = st.file_stream(spark, st.table_stream_path(data_dir, "catalog_snapshots"),
                               "catalog_snapshots")
        st.drain_snapshots(lines, *args)
    landed = spark.read.schema("snapshot_id BIGINT, feed STRING, value STRING").json(args[1])
    assert landed.count() == load(spark, data_dir, "catalog_snapshots").count()
    sizes = [os.path.getsize(p) for p in data_files(args[0])]
    assert max(sizes) < 3 * 15_000 + max(len(r.value) for r in landed.collect())


def test_export_documents_parse_back(spark, data_dir):
    rows = {r.title_id: r for r in page_jobs.box_office_summaries(spark, data_dir).collect()}
    docs = page_jobs.export_summaries_json(spark, data_dir).collect()
    assert len(docs) == len(rows)
    for d in docs:
        obj = json.loads(d.doc)
        assert list(obj) == sorted(obj)
        row = rows[d.title_id].asDict()
        row["release_date"] = str(row["release_date"]) if row["release_date"] else None
        assert obj == row
    weekly = page_jobs.export_weekly_json(spark, data_dir).collect()
    for d in weekly:
        obj = json.loads(d.doc)
        weeks = [w["week"] for w in obj["weeks"]]
        assert len(weeks) == d.n_weeks and weeks == sorted(weeks, key=lambda w: (w is None, w))


def test_approximate_reports_within_bounds(spark, data_dir):
    approx = {(r.title, r.day): r.authors for r in
              mr.approx_distinct_posters(spark, data_dir).collect()}
    exact = {(r.title, r.day): (r.authors, r.posts) for r in
             mr.engagement_by_title_day(spark, data_dir).collect()}
    close = sum(abs(approx[k] - exact[k][0]) <= 0.05 * exact[k][0] for k in approx)
    assert close >= 0.95 * len(approx)
    assert all(approx[k] <= 1.05 * exact[k][1] for k in approx)
    daily = fl.daily_counts(spark, data_dir)
    by_title = {}
    for r in daily.collect():
        by_title.setdefault(r.title, []).append(r.mentions)
    for r in an.approx_quantiles(daily).collect():
        values = sorted(by_title[r.title])
        n = len(values)
        assert r.n_days == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            slack = max(1, int(0.01 * n))
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - (q * n - 1)) for i in ranks) <= slack + 1


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, partitions):
    base = rows_of(fl.mentions_vs_success_rows(spark, data_dir))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        posts = load(spark, data_dir, "posts").repartition(int(partitions) + 2)
        dictionary = fl.dictionary(spark, data_dir)
        counts = men.daily_mentions(men.tag_mentions(posts.select("created_at", "text"),
                                                     dictionary))
        again = rows_of(fl.serving_rows(counts, fl.catalog_elements(spark, data_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    ok, why = same_rows(base, again)
    assert ok, why


def test_vote_model_scores_every_held_out_day(spark, data_dir):
    features = post_reports.vote_gain_features(spark, data_dir)
    scored = post_reports.predict_vote_gain(spark, data_dir)
    last = features.agg(F.max("day")).first()[0]
    first = features.agg(F.min("day")).first()[0]
    cut = first + dt.timedelta(days=int((last - first).days * post_reports.TRAIN_SHARE))
    assert scored.count() == features.where(F.col("day") > F.lit(cut)).count()
    assert scored.where(F.col("predicted").isNull()).count() == 0


def test_vote_model_beats_the_mean_on_held_out_days(spark, data_dir):
    import math

    features = post_reports.vote_gain_features(spark, data_dir).collect()
    scored = post_reports.predict_vote_gain(spark, data_dir).collect()
    held = {(r.title, r.day) for r in scored}
    train = [r.label for r in features if (r.title, r.day) not in held]
    mean = sum(train) / len(train)

    def rmse(pairs):
        pairs = list(pairs)
        return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))

    model = rmse((r.predicted, r.vote_gain_next) for r in scored)
    baseline = rmse((mean, r.vote_gain_next) for r in scored)
    assert model < 0.8 * baseline


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_counts_add_up_to_tagged_posts(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tagged = men.with_post_day(fl.tagged_posts(spark, data_dir, ["created_at"]))
    dated = tagged.where(F.col("day").isNotNull()).count()
    total = fl.daily_counts(spark, data_dir).agg(F.sum("mentions")).first()[0]
    assert total == dated
    shares = mr.mention_share_daily(spark, data_dir).groupBy("day").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares.collect())
