"""Structure extraction and typing of stored box-office pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelpulse.functions import html as h
from reelpulse.operators import pages as pg
from reelpulse.schemas import BOXOFFICE_PAGES

SITE = "https://boxoffice.example/movies/"
# Made-up pages in the stored layouts.
SUMMARY = """<html><head><title>Tom &amp; Ann (1997) - Box Office Results</title></head><body>
<script>var a = "<td>x: y</td>";</script><div id="hp_banner"><a href="/">Home: banner</a></div>
<center><table><tr><td>Distributor: <b><a href="/s">Para: mount</a></b></td></tr>
<tr><td>Release Date: <b><nobr>December 19, 1997</nobr></b></td></tr>
<tr><td>Runtime: <b>3 hrs. 14 min.</b></td></tr><tr><td>Genre: <b>N/A</b></td></tr>
<tr><td>No colon here</td></tr><tr><td>Genre: Drama</td></tr>
<tr><td>Production Budget: <b>$200 million</b></td></tr></table></center>
<div class="mp_box"><div class="mp_box_tab">Total Lifetime Grosses</div><table>
<tr><td><b>Domestic:</b></td><td>&nbsp;$658,672,302</td><td>30%</td></tr>
<tr><td><b>+ Foreign:</b></td><td>&nbsp;$1,528,100,000</td></tr><tr><td colspan="3"><hr></td></tr>
<tr><td><b>= Worldwide:</b></td><td>&nbsp;<b>$2,186,772,302</b></td></tr></table></div>
<div class="mp_box"><div class="mp_box_tab">The Players</div><table>
<tr><td><a>Actor:</a></td><td><font><a>Ann Lee*</a><br><a>Cy Dunn<br> (Voice)</a><br> <br><a>Bo Ray</a></font></td></tr>
<tr><td>Director:</td><td>Al Sharp</td></tr><tr><td>Director:</td><td>Di Vine</td></tr></table></div>
</body></html>"""
WEEKLY = """<html><head><title>Tom &amp; Ann (1997) - Weekly Box Office Results</title></head>
<body><center><b>Weekly</b></center><center>
<font><b>1997</b></font>
<table class="chart-wide"><tr><td>Date</td><td>Rank</td></tr>
<tr><td><a>Dec 19–25</a></td><td>1</td><td>$52,969,336</td><td>-</td><td>2,711</td><td>-</td><td>$19,539</td><td>$52,969,336</td><td>1</td></tr>
<tr><td>Dec 26–Jan 1</td><td>1</td><td>$71,183,357</td><td>+34.4%</td><td>2,711</td><td>n/a</td><td>$26,257</td><td>$124,152,693</td><td>2</td></tr></table>
<font><b>1998</b></font>
<table class="chart-wide"><tr><td>Date</td></tr>
<tr><td>Jan 2\u00968</td><td>1</td><td>N/A</td><td>x</td><td>2,600</td><td>-111</td><td>$1</td><td>$130,000,000</td><td>3</td></tr></table>
</center></body></html>"""
LISTING = """<html><head><title>Index</title></head><body>
<a href="/movies/alphabetical.htm?letter=T&page=2&p=.htm">2</a>
<table><tr><td><a href="/movies/?id=tomann97.htm"><b>Tom &amp; Ann</b> </a></td></tr>
<tr><td><a href="/movies/?id=tomann97.htm">Tom and Ann</a></td></tr></table>
<a href="/movies/?id=broken id!.htm">bad</a>
<a href="/movies/alphabetical.htm?letter=T&page=5&p=.htm">5</a>
<a href="/movies/alphabetical.htm?letter=T&page=3&p=.htm">3</a></body></html>"""


def pages_df(spark):
    rows = [
        (1, SITE + "?id=tomann97.htm", dt.datetime(2024, 3, 1), 200, SUMMARY),
        (2, SITE + "?page=weekly&id=tomann97.htm", dt.datetime(2024, 3, 1), 200, WEEKLY),
        (3, SITE + "alphabetical.htm?letter=T&p=.htm", dt.datetime(2024, 3, 1), 200, LISTING),
        (4, SITE + "?id=tomann97.htm", dt.datetime(2024, 2, 1), 200, "<html>old</html>"),
        (5, SITE + "?id=nocenter.htm", dt.datetime(2024, 2, 1), 200,
         "<html><head><title>X - Box Office Results</title></head><body></body></html>"),
    ]
    return spark.createDataFrame(rows, BOXOFFICE_PAGES)


def parts_of(spark, kind):
    pages = pg.ok_pages(pages_df(spark), kind).select("page_id", "url", "fetched_at", "html",
                                                      "kind")
    return pg.parts(pages).join(pg.latest_per_url(pages), "page_id", "left_semi")


def test_summary_facts_and_types(spark):
    parts = parts_of(spark, "summary")
    facts = {(r.page_id, r.fact_key): r.fact_value for r in pg.fact_rows(parts).collect()}
    assert facts[(1, "Distributor")] == "Para: mount"
    assert facts[(1, "Genre")] == "Drama"
    assert facts[(1, "Worldwide")] == "2186772302"
    typed = {r.page_id: r for r in pg.typed_summaries(parts).collect()}
    t = typed[1]
    assert (t.distributor, t.genre, str(t.release_date), t.runtime) == \
        ("Para: mount", "Drama", "1997-12-19", 194)
    assert (t.production_budget, t.domestic, t.foreign, t.worldwide) == \
        (200000000.0, 658672302.0, 1528100000.0, 2186772302.0)
    assert typed[5].error == "no facts" and typed[5].worldwide is None


def test_credits(spark):
    got = sorted((r.role, r.pos, r.name) for r in pg.credits(parts_of(spark, "summary")).collect())
    assert got == [("Actors", 0, "Ann Lee"), ("Actors", 1, "Cy Dunn"), ("Actors", 2, "Bo Ray"),
                   ("Directors", 0, "Di Vine")]


def test_titles(spark):
    parts = parts_of(spark, "summary").unionByName(parts_of(spark, "weekly"))
    got = {r.page_id: r.title for r in pg.page_titles(parts).collect()}
    assert got[1] == "Tom & Ann (1997)" and got[2] == "Tom & Ann (1997)" and got[5] == "X"


def test_weekly_rows(spark):
    rows = pg.weekly_rows(parts_of(spark, "weekly")).orderBy("week_number").collect()
    assert [(str(r.week), r.rank, r.gross, r.theaters, r.week_number) for r in rows] == [
        ("1997-12-19", 1, 52969336.0, 2711, 1), ("1997-12-26", 1, 71183357.0, 2711, 2),
        ("1998-01-02", 1, None, 2600, 3)]
    assert round(rows[1].week_over_week_change, 6) == 0.344
    assert rows[1].theatre_change is None and rows[2].week_over_week_change is None


def test_listing_links_and_pager(spark):
    parts = parts_of(spark, "listing")
    links = pg.title_links(parts).orderBy("link_pos").collect()
    assert [(r.link_pos, r.title_id, r.name) for r in links] == [
        (0, "tomann97", "Tom & Ann "), (1, "tomann97", "Tom and Ann"), (2, None, "bad")]
    assert [tuple(r) for r in pg.title_index(pg.title_links(parts)).collect()] == \
        [("tomann97", "Tom and Ann")]
    assert parts.select(pg.pager_count(F.col("hrefs"))).first()[0] == 3


def test_cleaning_profiles():
    root = h.parse(SUMMARY)
    detail = h.serialize(h.cleaned(root, "detail"))
    assert "<script" not in detail and "hp_banner" not in detail and "<b>" not in detail
    listing = h.serialize(h.cleaned(h.parse(LISTING), "listing"))
    assert "<a href" in listing and "<b>" not in listing


def test_typed_fact_map(spark):
    facts = pg.typed_fact_map(parts_of(spark, "summary")).where("page_id = 1").first().facts
    assert facts["production_budget"] == "$200 million" and facts["worldwide"] == "2186772302"
    assert all(" " not in k and k == k.lower() for k in facts)


def test_title_index_suffixes_equal_names_on_request(spark):
    links = spark.createDataFrame([(1, 0, "b1", "Echo"), (1, 1, "a1", "Echo"), (2, 0, "c1", "Run")],
                                  "page_id BIGINT, link_pos INT, title_id STRING, name STRING")
    plain = sorted(tuple(r) for r in pg.title_index(links).collect())
    assert plain == [("a1", "Echo"), ("b1", "Echo"), ("c1", "Run")]
    marked = sorted(tuple(r) for r in pg.title_index(links, suffix_duplicates=True).collect())
    assert marked == [("a1", "Echo"), ("b1", "Echo (2)"), ("c1", "Run")]


def test_sorted_json_pretty(spark):
    import json

    df = spark.createDataFrame([("x", None, 2)], "b STRING, a STRING, c INT")
    plain = df.select(pg.sorted_json(df, ["b", "a", "c"]).alias("d")).first().d
    pretty = df.select(pg.sorted_json(df, ["b", "a", "c"], pretty=True).alias("d")).first().d
    assert plain == '{"a":null,"b":"x","c":2}'
    assert "\n" in pretty and json.loads(pretty) == json.loads(plain)
