"""Cells and payloads as the web and the topic deliver them: line breaks, trailing text, repeated keys."""

from __future__ import annotations

import datetime as dt

from helpers import posts_df
from pyspark.sql import functions as F

from reelpulse.operators import mentions as men
from reelpulse.operators import pages as pg
from reelpulse.operators import serving as srv
from reelpulse.plans import page_jobs
from reelpulse.schemas import BOXOFFICE_PAGES, SERVING, STREAM_MESSAGES
from reelpulse.sources import messages as msg

# Made-up pages whose cells hold line breaks.
WEEKLY = """<html><head><title>Ash - Weekly Box Office Results</title></head><body><center>Weekly</center><center>
<font><b>
2001
</b></font><table class="chart-wide"><tr><td>Date</td></tr><tr><td>
Mar 2–8
</td><td>
1
</td><td>
$1,234
</td><td>\t-\t</td><td> 10 </td><td>
+2
</td><td>$4</td><td>
$1,234
</td><td>
1
</td></tr></table></center></body></html>"""
SUMMARY = """<html><head><title>Ash - Box Office Results</title></head><body><center><table><tr><td>Genre: x</td></tr>
</table></center><div class="mp_box"><div class="mp_box_tab">The Players</div><table>
<tr><td>
Actor:
</td><td>
Bo Ray*
<br>
<br>
(voice)
<br>
Cy Fox
</td></tr></table></div></body></html>"""


def test_line_breaks_around_cells_are_no_part_of_them(spark):
    page = pg.SITE + "?page=weekly&id=ash.htm", pg.SITE + "?id=ash.htm"
    pages = spark.createDataFrame([(i, url, dt.datetime(2024, 3, 1), 200, html) for i, (url, html) in
                                   enumerate(zip(page, (WEEKLY, SUMMARY)))], BOXOFFICE_PAGES)
    week = pg.weekly_rows(pg.parts(pg.ok_pages(pages, "weekly"))).first()
    assert (week.week, week.rank, week.gross, week.theaters, week.theatre_change, week.gross_to_date, week.week_number) == (
        dt.date(2001, 3, 2), 1, 1234.0, 10, 2, 1234.0, 1)
    credits = pg.credits(pg.parts(pg.ok_pages(pages, "summary"))).orderBy("pos").collect()
    assert [(r.role, r.pos, r.name) for r in credits] == [("Actors", 0, "Bo Ray"), ("Actors", 1, "Cy Fox")]


def test_only_one_complete_object_is_a_payload(spark):
    values = {'{"id":1} {"id":2}': None, '{"id":3,"text":"x"} junk}': None, '{"id":4,"id":5,"text":"x"}': 5,
              ' {"id":6}\n': 6, '{"id":7}],[{"id":8}': None, '{"id":9,"user":{"followers_count":1}': None,
              '[{"id":10}]': None, '{"id":11,"text":"a } b"}': 11, '{"id":12': None, "{}": "notice"}
    rows = [(i, 0, i, dt.datetime(2024, 3, 3), v) for i, v in enumerate(values)]
    got = {list(values)[r.msg_id]: r for r in msg.read_posts(spark.createDataFrame(rows, STREAM_MESSAGES)).collect()}
    for value, want in values.items():
        assert got[value].id == (want if isinstance(want, int) else None)
        assert got[value].corrupt_record == (value if want is None else None)


def test_equal_weeks_of_a_chart_keep_their_own_mentions(spark, tmp_path, data_dir, monkeypatch):
    twice = WEEKLY.replace("</table></center></body>", WEEKLY[WEEKLY.index("<tr><td>\nMar"):])
    page = [(1, pg.SITE + "?page=weekly&id=ash.htm", dt.datetime(2024, 3, 1), 200, twice)]
    spark.createDataFrame(page, BOXOFFICE_PAGES).write.parquet(str(tmp_path / "boxoffice_pages.parquet"))
    monkeypatch.setattr(page_jobs.fl, "dictionary", lambda spark, folder: spark.createDataFrame([(1, "Ash")], "priority int, title string"))
    monkeypatch.setattr(page_jobs.fl, "daily_counts", lambda spark, folder: spark.createDataFrame(
        [(dt.date(2001, 3, 4), "Ash", 5)], "day date, title string, mentions long"))
    assert [r.mentions for r in page_jobs.gross_vs_mentions(spark, str(tmp_path)).collect()] == [5, 5]


def test_a_page_that_cannot_be_parsed_has_no_page_count(spark, monkeypatch):
    parsed = spark.createDataFrame([(1, "u", [], None), (2, "v", None, "ValueError: broken")],
                                   "page_id long, url string, hrefs array<string>, error string")
    monkeypatch.setattr(page_jobs, "listing_parts", lambda spark, folder: parsed)
    counts = {r.page_id: r.n_pages for r in page_jobs.listing_page_counts(spark, "").collect()}
    assert counts == {1: 1, 2: None}


def test_replaced_days_leave_months_that_end_up_empty(spark, tmp_path):
    def row(month, day):
        return ("Ash", None, 2024, month, day, 1, 1.0, 1.0, 1)

    table = str(tmp_path / "table")
    srv.upsert(spark, spark.createDataFrame([row(1, 5), row(2, 5), row(2, 6)], SERVING), table, str(tmp_path / "a"))
    days = spark.createDataFrame([(2024, 1, 5), (2024, 2, 5)], "year int, month int, day int")
    srv.upsert(spark, spark.createDataFrame([], SERVING), table, str(tmp_path / "b"), replace_days=days)
    assert [(r.month, r.day) for r in srv.read_serving(spark, table).collect()] == [(2, 6)]
    srv.upsert(spark, spark.createDataFrame([row(1, 7)], SERVING), table, str(tmp_path / "c"))
    assert srv.read_serving(spark, table).count() == 2


def test_every_title_in_a_text_is_found_by_both_plans(spark):
    titles = ["Echo Bay", "Echo", "Run", "é", "Home Run"]
    dictionary = spark.createDataFrame(list(enumerate(titles, 1)), "priority long, title string")
    texts = ["Echo Bay, Echo", "a Home Run", "run", None, "", "Café Run Run", "cafe"]
    posts = posts_df(spark, [{"text": t} for t in texts]).select("text")
    want = sorted((t, [x for x in titles if x in t]) for t in texts if t and any(x in t for x in titles))
    for plan in ("auto", "grams"):
        found = men.with_all_titles(posts, dictionary, plan=plan)
        assert sorted((r.text, r.titles) for r in found.collect()) == want
        contested = {tuple(r) for r in men.contested_mentions(posts, dictionary, plan).collect()}
        assert contested == {("Echo Bay", "Echo", 1), ("Run", "Home Run", 1), ("Run", "é", 1)}
    nothing = dictionary.where(F.lit(False))
    assert men.with_all_titles(posts, nothing).count() == 0
