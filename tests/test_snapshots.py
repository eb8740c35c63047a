"""Catalog lines: array splitting, stamping, quarantine and packing."""

from __future__ import annotations

import datetime as dt
import json

from helpers import catalog_df, film, snapshot_line
from pyspark.sql import functions as F

from reelpulse.schemas import CATALOG_RESPONSES
from reelpulse.sources import landing
from reelpulse.sources import snapshots as snap


def test_split_arrays_text():
    assert snap.split_arrays_text('[1][{"a": "]["}]') == ['[1]', '[{"a": "]["}]']
    assert snap.split_arrays_text(' [] \n') == ['[]']
    assert snap.split_arrays_text('[1') is None
    assert snap.split_arrays_text('{"a": 1}') is None
    assert snap.split_arrays_text('') is None
    assert snap.split_arrays_text(None) is None


def lines(spark):
    fused = (snapshot_line([film("A")], "2015-01-01 18:00:00")
             + snapshot_line([film("B")], "2015-01-02 18:00:00.5"))
    return catalog_df(spark, [
        (1, "now_playing", fused),
        (2, "upcoming", snapshot_line([film("C")], None)),
        (3, "upcoming", snapshot_line([film("D")], "2015-01-01 18:00:00")[:-5]),
        (4, "upcoming", "[]"),
        (5, "now_playing", snapshot_line([], "2015-01-03 18:00:00")),
    ])


def test_stamp_keeps_accepted_arrays(spark):
    got = sorted((r.snapshot_id, r.array_no, r.pos, r.original_title, str(r.snapshot_day))
                 for r in snap.stamp_snapshots(lines(spark)).collect())
    assert got == [(1, 0, 0, "A", "2015-01-01"), (1, 1, 0, "B", "2015-01-02")]


def test_quarantine_reasons(spark):
    got = sorted((r.snapshot_id, r.array_no, r.reason)
                 for r in snap.quarantine_snapshots(lines(spark)).collect())
    assert got == [(2, 0, "no_sentinel"), (3, None, "unparsable"), (4, 0, "no_sentinel")]


def test_read_snapshots_keeps_corrupt_line(spark):
    rows = snap.read_snapshots(lines(spark)).collect()
    corrupt = [r for r in rows if r.corrupt is not None]
    assert [(r.snapshot_id, r.array_no, r.pos) for r in corrupt] == [(3, None, None)]
    sentinels = [r for r in rows if r.date is not None]
    assert sorted(r.snapshot_id for r in sentinels) == [1, 1, 5]


def test_pack_then_read_round_trip(spark):
    # Made-up stored responses: two good ones, an error body and a truncated one.
    body = {"page": 1, "results": [film("A", vote_count=3), film("Zoë", popularity=None)],
            "total_pages": 1}
    rows = [(1, "now_playing", dt.datetime(2024, 3, 1, 18, 0, 1, 5), json.dumps(body)),
            (2, "upcoming", dt.datetime(2024, 3, 2, 18, 0), json.dumps({"page": 1, "results": []})),
            (3, "upcoming", dt.datetime(2024, 3, 2, 18, 0), '{"status_code": 7}'),
            (4, "upcoming", dt.datetime(2024, 3, 2, 18, 0), json.dumps(body)[:40]),
            (5, "upcoming", dt.datetime(2024, 3, 2, 18, 0), '{"results": null}')]
    packed = landing.pack_responses(spark.createDataFrame(rows, CATALOG_RESPONSES))
    got = {r.response_id: r for r in packed.collect()}
    assert sorted(got) == [1, 2]
    first = json.loads(got[1].value)
    assert first[:-1] == body["results"]
    assert first[-1] == {"date": "2024-03-01 18:00:01.000005"}
    assert got[1].n_films == 2 and got[2].n_films == 0
    stamped = snap.stamp_snapshots(packed.select(F.col("response_id").alias("snapshot_id"),
                                                 "feed", "value"))
    assert sorted(r.original_title for r in stamped.collect()) == ["A", "Zoë"]


def test_landed_files_round_trip(spark, tmp_path):
    original = lines(spark)
    original.write.json(str(tmp_path / "landed"))
    back = snap.read_snapshot_files(spark, str(tmp_path / "landed"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))
    both = snap.merge_feeds(back.where("feed = 'now_playing'"), back.where("feed = 'upcoming'"))
    assert both.count() == original.count()


def test_sentinel_rows_and_views(spark):
    from reelpulse.sources.tables import register_views

    elements = snap.read_snapshots(lines(spark))
    register_views(spark, catalog_elements=elements)
    dates = spark.sql("SELECT count(*) FROM catalog_elements WHERE date IS NOT NULL").first()[0]
    assert snap.sentinel_rows(elements).count() == dates == 3
