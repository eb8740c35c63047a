"""Reports over daily counts and posts, checked against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
from helpers import posts_df
from pyspark.sql import functions as F

from reelpulse.operators import analytics as an
from reelpulse.operators import posts as pst
from reelpulse.operators import serving as srv
from reelpulse.schemas import SERVING

D = dt.date(2024, 3, 1)


def daily(spark, rows):
    return spark.createDataFrame(rows, "day DATE, title STRING, mentions BIGINT")


def test_rolling_counts_absent_days_as_zero(spark):
    rows = [(D, "A", 1), (D + dt.timedelta(2), "A", 2), (D + dt.timedelta(7), "A", 4),
            (D, "B", 5)]
    got = {(r.title, r.day): (r.mentions_7d, r.days_active)
           for r in an.rolling_mentions(daily(spark, rows), 7).collect()}
    assert got[("A", D + dt.timedelta(7))] == (6, 2)
    assert got[("A", D + dt.timedelta(2))] == (3, 2)
    assert got[("B", D)] == (5, 1)


def test_top_k_ties_and_buckets(spark):
    rows = [(D, t, m) for t, m in [("b", 3), ("a", 3), ("c", 9), ("d", 1), ("e", 2), ("f", 2)]]
    got = [(r.rank, r.title) for r in an.top_titles_daily(daily(spark, rows), 5)
           .orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b"), (4, "e"), (5, "f")]
    # The bucketed path ranks the same way as a plain sort.
    tagged = spark.createDataFrame(
        [("t", u, i, f"u{u}") for i, u in enumerate([1, 1, 2, 2, 3, 4, 4, 4, 5, 5])],
        "title STRING, user_id BIGINT, id BIGINT, screen_name STRING")
    top = [(r.rank, r.user_id, r.posts) for r in an.top_posters(tagged, 3).orderBy("rank").collect()]
    assert top == [(1, 4, 3), (2, 1, 2), (3, 2, 2)]


def test_regression_and_pearson_match_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 20, 30).astype(float)
    y = 3 * x + rng.normal(0, 2, 30)
    rows = [("A", float(a), float(b)) for a, b in zip(x, y)] + [("C", 1.0, 2.0), ("C", 1.0, 3.0),
                                                                 ("C", 1.0, 4.0)]
    df = spark.createDataFrame(rows, "title STRING, x DOUBLE, y DOUBLE")
    fit = {r.title: r for r in an.regression(df, "title", "x", "y").collect()}
    slope, intercept = np.polyfit(x, y, 1)
    assert abs(fit["A"].slope - slope) < 1e-9 and abs(fit["A"].intercept - intercept) < 1e-9
    assert abs(fit["A"].r2 - np.corrcoef(x, y)[0, 1] ** 2) < 1e-9
    assert fit["C"].slope is None and fit["C"].r2 is None
    r = {row.title: row.r for row in an.pearson(df, "title", "x", "y").collect()}
    assert abs(r["A"] - np.corrcoef(x, y)[0, 1]) < 1e-9 and r["C"] is None


def test_vote_gain_uses_previous_calendar_day(spark):
    metrics = spark.createDataFrame(
        [("A", D, 10, 1.0), ("A", D + dt.timedelta(1), 15, 1.0), ("A", D + dt.timedelta(3), 20, 1.0)],
        "title STRING, day DATE, vote_count BIGINT, popularity DOUBLE")
    got = {r.day: (r.mentions, r.vote_gain) for r in
           an.vote_gain_vs_mentions(metrics, daily(spark, [(D, "A", 4)])).collect()}
    assert got == {D: (4, None), D + dt.timedelta(1): (0, 5), D + dt.timedelta(3): (0, None)}


def test_reply_roots(spark):
    # Made-up reply chains: 4 -> 3 -> 2 -> 1, 5 -> 99 (absent), and a cycle 7 <-> 8.
    posts = posts_df(spark, [{"id": 1}, {"id": 2, "in_reply_to_status_id": 1},
                             {"id": 3, "in_reply_to_status_id": 2},
                             {"id": 4, "in_reply_to_status_id": 3},
                             {"id": 4, "in_reply_to_status_id": 3},
                             {"id": 5, "in_reply_to_status_id": 99},
                             {"id": 7, "in_reply_to_status_id": 8},
                             {"id": 8, "in_reply_to_status_id": 7}])
    got = sorted(tuple(r) for r in pst.reply_thread_roots(posts.select(
        "id", "in_reply_to_status_id")).collect())
    assert got == [(2, 1, 1, True), (3, 1, 2, True), (4, 1, 3, True), (5, 5, 1, False)]


def test_apply_deletions_and_dedupe(spark):
    posts = posts_df(spark, [{"id": 1, "favorite_count": 2}, {"id": 1, "favorite_count": 5},
                             {"id": 2}, {"delete": {"status": {"id": 2, "user_id": 3}}}])
    kept = [r.id for r in pst.apply_deletions(posts).collect()]
    assert kept == [1, 1]
    report = {r.id: (r.copies, r.favorite_count) for r in pst.dedupe_report(posts).collect()}
    assert report == {1: (2, 5), 2: (1, None)}


def test_upsert_replaces_recomputed_days(spark, tmp_path):
    old = spark.createDataFrame([("A", None, 2024, 3, 1, 1, 1.0, 1.0, 1),
                                 ("B", "x", 2024, 3, 1, 2, 1.0, 1.0, 1),
                                 ("A", "x", 2024, 3, 2, 3, 1.0, 1.0, 1)], SERVING)
    table = str(tmp_path / "t")
    srv.upsert(spark, old, table, str(tmp_path / "s0"))
    new = spark.createDataFrame([("A", "y", 2024, 3, 1, 9, 2.0, 2.0, 2)], SERVING)
    day = spark.createDataFrame([(2024, 3, 1)], "year INT, month INT, day INT")
    srv.upsert(spark, new, table, str(tmp_path / "s1"), replace_days=day)
    got = sorted((r.moviename, r.day, r.totaltweets) for r in srv.read_serving(spark, table).collect())
    assert got == [("A", 1, 9), ("A", 2, 3)]
    srv.upsert(spark, new, table, str(tmp_path / "s2"))
    assert srv.read_serving(spark, table).where(F.col("day") == 1).count() == 1


def test_lag_correlation_matches_brute_force(spark, data_dir):
    from reelpulse.plans import mention_reports as mr

    gains = {(r.title, r.day): r for r in mr.vote_gain_vs_mentions(spark, data_dir).collect()}
    for r in mr.mention_lag_correlation(spark, data_dir).collect():
        pairs = [(v.mentions, w.vote_gain) for (t, d), v in gains.items() if t == r.title
                 for w in [gains.get((t, d + dt.timedelta(r.lag)))]
                 if w is not None and w.vote_gain is not None]
        assert len(pairs) == r.n
        xs, ys = zip(*pairs)
        if len(xs) >= 2 and np.std(xs) > 0 and np.std(ys) > 0:
            assert abs(np.corrcoef(xs, ys)[0, 1] - r.r) < 1e-9
        else:
            assert r.r is None


def test_ensure_table_creates_empty_serving_table(spark, tmp_path):
    path = str(tmp_path / "serving")
    srv.ensure_table(spark, path)
    srv.ensure_table(spark, path)
    assert srv.read_serving(spark, path).count() == 0


def test_sorted_rank_matches_python_sort(spark):
    from reelpulse.operators import mentions as men

    values = [(i * 7919 % 1000, f"t{i % 13}") for i in range(3000)]
    df = spark.createDataFrame(values, "a INT, b STRING").repartition(11)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        ranked = men.sorted_rank([F.col("a").asc(), F.col("b").asc()], df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    got = sorted((r._rank, r.a, r.b) for r in ranked)
    assert [r[0] for r in got] == list(range(1, len(values) + 1))
    assert [(r[1], r[2]) for r in got] == sorted(values)
