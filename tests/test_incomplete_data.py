"""Values that only show when data is spread over tasks, nested deeply or incomplete."""

from __future__ import annotations

import datetime as dt

from helpers import catalog_df, film, posts_df, snapshot_line
from reelpulse.functions.html import page_parts
from reelpulse.operators import analytics as an
from reelpulse.operators import mentions as men
from reelpulse.operators import pages as pg
from reelpulse.operators import posts as pst
from reelpulse.sources import snapshots as snap
from reelpulse.sources.messages import read_posts


def test_constant_series_have_no_correlation_and_no_slope(spark):
    rows = spark.createDataFrame([("a", 0.1, float(i)) for i in range(80)], "title string, x double, y double").repartition(8)
    assert an.pearson(rows, "title", "x", "y").first().r is None
    fit = an.regression(rows, "title", "x", "y").first()
    assert (fit.slope, fit.intercept, fit.r2) == (None, None, None)


def test_latest_snapshot_may_hold_no_film(spark):
    lines = catalog_df(spark, [(1, "upcoming", snapshot_line([film("A")], "2015-01-01 18:00:00")),
                               (2, "upcoming", snapshot_line([], "2015-01-03 18:00:00")),
                               (3, "upcoming", snapshot_line([film("B")], None))])
    assert snap.latest_snapshot_time(lines).first().snapshot_ts == dt.datetime(2015, 1, 3, 18)


def test_gram_plan_tags_deduplicated_posts_like_the_others(spark):
    posts = posts_df(spark, [{"id": i, "text": f"saw {t} {i}"} for i, t in enumerate(["Echo", "Echo Bay", "Home"] * 40)])
    posts = posts.select("id", "text").dropDuplicates(["id"]).repartition(7)
    titles = spark.createDataFrame([(1, "Echo Bay"), (2, "Echo"), (3, "Home")], "priority int, title string")
    got = {plan: sorted(map(tuple, men.tag_mentions(posts, titles, plan=plan).select("id", "title").collect()))
           for plan in ("array", "grams")}
    assert got["grams"] == got["array"] and len(got["array"]) == 120


def test_links_inside_deeply_nested_tags_are_found():
    html = "<div>" * 5000 + '<a href="/movies/?id=x.htm">X</a>' + "</div>" * 5000
    parts = page_parts(1, html, "listing", with_clean=True)
    assert parts.get("error") is None
    assert [link["text"] for link in parts["links"]] == ["X"]


def test_script_text_on_listing_pages_is_left_as_it_is():
    html = "<script>if (a<b && c) go();</script><p>x &amp; y</p>"
    assert page_parts(1, html, "listing", with_clean=True)["clean_html"] == html


def test_names_left_empty_and_charts_with_empty_rows(spark):
    players = ('<div class="mp_box"><div class="mp_box_tab">The Players</div><table><tr><td>Actor:</td>'
               '<td><a>Ann Lee</a>*<br>Bo <b>Ray</b><br>(voice)</td></tr></table></div>')
    chart = ('<center></center><center>2024<table class="chart-wide"><tr><td>Date</td></tr><tr></tr>'
             '<tr><td>Jan 5-11</td><td>1</td><td>$10</td></tr></table></center>')
    pages = spark.createDataFrame([(1, "?id=a.htm", players, "summary"), (2, "?page=weekly&id=a.htm", chart, "weekly")],
                                  "page_id long, url string, html string, kind string")
    parts = pg.parts(pages)
    names = pg.credits(parts.where("kind = 'summary'")).orderBy("pos").collect()
    assert [(r.role, r.pos, r.name) for r in names] == [("Actors", 0, "Ann Lee"), ("Actors", 1, "Bo"), ("Actors", 2, "Ray")]
    assert sorted((r.gross or 0) for r in pg.weekly_rows(parts.where("kind = 'weekly'")).collect()) == [0, 10]


def test_thread_of_replies_beside_many_first_posts(spark):
    posts = posts_df(spark, [{"id": i, "in_reply_to_status_id": None} for i in range(50)]
                     + [{"id": 100, "in_reply_to_status_id": 3}, {"id": 101, "in_reply_to_status_id": 100},
                        {"id": 102, "in_reply_to_status_id": 999}])
    got = {r.id: (r.root_id, r.depth) for r in pst.reply_thread_roots(posts.select("id", "in_reply_to_status_id")).collect()}
    assert got == {100: (3, 1), 101: (3, 2), 102: (102, 1)}


def test_one_field_of_another_type_does_not_cost_the_status(spark):
    values = ['{"id":1,"text":"x","favorite_count":"5"}', '{"id":2,"text":"y"} junk', '{"id":3,"text":"z"', '[1]',
              '{"id":4,"text":"w","user":7}']
    rows = spark.createDataFrame(list(enumerate(values)), "msg_id bigint, value string")
    got = {r.msg_id: (r.id, r.text, r.favorite_count, r.corrupt_record) for r in read_posts(rows).collect()}
    assert got == {0: (1, "x", None, None), 1: (None, None, None, values[1]), 2: (None, None, None, values[2]),
                   3: (None, None, None, values[3]), 4: (4, "w", None, None)}
