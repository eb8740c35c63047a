"""The flagship job on a worked example and against its SQL statement."""

from __future__ import annotations

import os

import pytest
from compare import assert_matches
from helpers import catalog_df, film, posts_df, snapshot_line

from pyspark.sql import functions as F

from reelpulse.operators import catalog as cat
from reelpulse.operators import mentions as men
from reelpulse.operators import serving as srv
from reelpulse.plans import flagship, flagship_sql
from reelpulse.sources import snapshots as snap

# Invented catalog: Max before Mad Max before Amélie, on two days.
DAY1 = [film("Max", "2015-06-26", 3.9, 6.8, 10), film("Mad Max", "2015-05-15", 20.5, 7.9, 900),
        film("Amélie", "2001-04-25", 1.2, 7.6, 50)]
DAY2 = [film("Max", "2015-06-26", 4.4, 6.9, 14), film("Mad Max", "2015-05-15", 19.0, 7.8, 930),
        film("Amélie", "2001-04-25", 1.3, 7.6, 51)]
# Invented posts covering ordering, case, accents, missing days and notices.
POSTS = [
    {"id": 1, "created_at": "Fri Jun 26 23:59:59 +0000 2015", "text": "Mad Max was great"},
    {"id": 2, "created_at": "Sat Jun 27 00:00:00 +0000 2015", "text": "Maximum fun"},
    {"id": 3, "created_at": "Sat Jun 27 10:00:00 +0000 2015", "text": "mad max"},
    {"id": 4, "created_at": "Sat Jun 27 11:00:00 +0000 2015", "text": "Amélie or Max?"},
    {"id": 5, "created_at": "Sat Jun 27 12:00:00 +0000 2015", "text": "Amélie again"},
    {"id": 6, "created_at": "Sun Jun 28 09:00:00 +0000 2015", "text": "Max"},
    {"id": None, "created_at": None, "text": None},
]


@pytest.fixture()
def example(spark):
    lines = catalog_df(spark, [
        (1, "now_playing", snapshot_line(DAY1, "2015-06-26 18:00:01.123456")),
        (2, "now_playing", snapshot_line(DAY2, "2015-06-27 18:00:01")),
    ])
    return posts_df(spark, POSTS), lines


def rows_for(spark, posts, lines, plan="auto"):
    elements = snap.stamp_snapshots(lines)
    tagged = men.tag_mentions(posts.select("created_at", "text"), men.title_dictionary(elements),
                              plan=plan)
    return flagship.serving_rows(men.daily_mentions(tagged), elements, keep_order=True)


@pytest.mark.parametrize("plan", ["array", "automaton", "grams"])
def test_worked_example(spark, example, plan):
    posts, lines = example
    got = sorted(tuple(r)[:9] for r in rows_for(spark, posts, lines, plan).collect())
    assert got == [
        ("Amélie", "2001-04-25", 2015, 6, 27, 1, 1.3, 7.6, 51),
        ("Max", "2015-06-26", 2015, 6, 26, 1, 3.9, 6.8, 10),
        ("Max", "2015-06-26", 2015, 6, 27, 2, 4.4, 6.9, 14),
    ]


def test_legacy_form(spark, example):
    posts, lines = example
    got = sorted(tuple(r) for r in srv.to_legacy(rows_for(spark, posts, lines)).collect())
    assert ("Amlie", "2001-04-25", 2015, 6, 27, 1, 1, 7, 51) in got


def test_latest_day_only(spark, example):
    posts, lines = example
    elements = snap.stamp_snapshots(lines)
    latest_day = elements.agg({"snapshot_ts": "max"}).first()[0].date()
    redated = elements.withColumn("snapshot_day", F.lit(latest_day))
    tagged = men.tag_mentions(posts.select("created_at", "text"), men.title_dictionary(elements))
    got = flagship.serving_rows(men.daily_mentions(tagged), redated).collect()
    assert {(r.moviename, r.day) for r in got} == {("Max", 27), ("Amélie", 27)}


def test_empty_catalog_gives_no_rows(spark, example):
    posts, _ = example
    lines = catalog_df(spark, [(1, "now_playing", "[]")])
    assert rows_for(spark, posts, lines).count() == 0


def test_title_left_catalog_still_claims_post(spark):
    # Made-up: "Echo" is listed on day 1 only, so day-2 posts naming it are
    # tagged but find no reading that day.
    lines = catalog_df(spark, [
        (1, "upcoming", snapshot_line([film("Echo")], "2015-01-01 18:00:00")),
        (2, "upcoming", snapshot_line([film("Echo Bay")], "2015-01-02 18:00:00")),
    ])
    posts = posts_df(spark, [{"created_at": "Fri Jan 02 10:00:00 +0000 2015",
                              "text": "Echo Bay tonight"}])
    assert rows_for(spark, posts, lines).count() == 0


def test_daily_metrics_take_last_element(spark):
    # Made-up: the same title in both feeds on one day; upcoming sorts last.
    lines = catalog_df(spark, [
        (1, "now_playing", snapshot_line([film("Run", vote_count=5)], "2015-01-01 18:00:00")),
        (2, "upcoming", snapshot_line([film("Run", vote_count=7)], "2015-01-01 18:00:00")),
    ])
    got = cat.catalog_daily_metrics(snap.stamp_snapshots(lines)).collect()
    assert [(r.vote_count, r.in_feeds) for r in got] == [(7, ["now_playing", "upcoming"])]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = flagship.mentions_vs_success_rows(spark, data_dir)
    assert_matches(rows, data_dir, flagship_sql.MENTIONS_VS_SUCCESS_SQL)


def test_stamp_and_dictionary_match_sql(spark, data_dir):
    assert_matches(flagship.catalog_elements(spark, data_dir), data_dir,
                   flagship_sql.STAMP_SNAPSHOTS_SQL)
    assert_matches(flagship.dictionary(spark, data_dir), data_dir,
                   flagship_sql.TITLE_DICTIONARY_SQL)


def test_written_table_rerun_is_unchanged(spark, data_dir, tmp_path):
    rows = flagship.mentions_vs_success_rows(spark, data_dir)
    table = str(tmp_path / "serving")
    srv.upsert(spark, rows, table, str(tmp_path / "s1"))
    first = sorted(tuple(r) for r in srv.read_serving(spark, table).collect())
    srv.upsert(spark, rows, table, str(tmp_path / "s2"))
    second = sorted(tuple(r) for r in srv.read_serving(spark, table).collect())
    assert first == second and len(first) == rows.count()
