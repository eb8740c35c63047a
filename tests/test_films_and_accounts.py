"""Links between titles and films, opening buzz, the crawl's backlog, the status table and influence."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import numpy as np
import pytest

from reelpulse.operators import influence as inf
from reelpulse.operators import pages as pg
from reelpulse.operators import serving as srv
from reelpulse.plans import film_links, message_jobs, mention_reports
from reelpulse.plans import flagship as fl
from reelpulse.schemas import BOXOFFICE_PAGES, SERVING, STREAM_MESSAGES


def test_titles_meet_films_whatever_their_spelling(spark):
    titles = spark.createDataFrame([("Café: Nights", dt.date(2024, 3, 1)), ("RUN", None), ("!!!", None), ("Alone", None),
                                    ("Run", dt.date(2001, 1, 1))], "title string, released date")
    films = spark.createDataFrame([("a", "cafe nights", dt.date(2024, 2, 28)), ("b", "Run", dt.date(2001, 1, 3)), ("c", "run!", None),
                                   ("d", "???", None), ("e", None, None)], "title_id string, film_name string, opened date")
    assert {tuple(r) for r in film_links.link_titles(titles, films).collect()} == {
        ("Café: Nights", "a", "cafe nights", False, 2), ("RUN", "b", "Run", False, None), ("RUN", "c", "run!", False, None),
        ("Run", "b", "Run", True, 2), ("Run", "c", "run!", False, None), ("!!!", None, None, None, None),
        ("Alone", None, None, None, None)}


def test_buzz_is_that_of_the_seven_days_before(spark):
    day = dt.date(2024, 3, 1)
    daily = spark.createDataFrame([("Ash", day + dt.timedelta(n), 10 ** (n % 9)) for n in range(12)], "title string, day date, mentions long")
    weeks = [("a", "Ash", day + dt.timedelta(9)), ("b", "Ash", day + dt.timedelta(6)), ("c", "Oak", day + dt.timedelta(12)),
             ("d", "Oak", day + dt.timedelta(13))]
    openings = spark.createDataFrame(weeks, "title_id string, title string, opening_week date")
    got = {r.title_id: r.mentions_before for r in film_links.opening_buzz(openings, daily).collect()}
    assert got == {"a": 111111100, "c": 0}


def test_buzz_reports_its_figures_beside_the_table(spark, data_dir):
    rows = film_links.opening_buzz_vs_gross(spark, data_dir)
    folder = os.path.dirname(rows.inputFiles()[0]).removeprefix("file://")
    summary = spark.read.schema("n bigint, r double").json(os.path.join(os.path.dirname(folder), "summary")).first()
    pairs = [(r.mentions_before, r.opening_gross) for r in rows.collect() if r.opening_gross is not None]
    assert summary.n == len(pairs) > 2
    assert summary.r == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1])


def test_backlog_holds_what_was_never_fetched_well(spark):
    day = dt.datetime(2024, 3, 1)
    url = pg.SITE + "?id=a.htm"
    pages = [(1, url, day, 404, ""), (2, url, day, 500, ""), (3, url.replace("=a", "=b"), day, 200, ""),
             (4, url.replace("=a", "=b"), day + dt.timedelta(1), 404, "")]
    index = spark.createDataFrame([("a", "A"), ("b", "B")], "title_id string, name string")
    got = {tuple(r) for r in pg.page_backlog(index, spark.createDataFrame(pages, BOXOFFICE_PAGES)).collect()}
    weekly = pg.SITE + "?page=weekly&id={}.htm"
    assert got == {("a", "summary", url, 2, 500), ("a", "weekly", weekly.format("a"), 0, None), ("b", "weekly", weekly.format("b"), 0, None)}


def test_two_versions_of_the_table_are_compared(spark):
    def rows(*values):
        return spark.createDataFrame([(name, None, 2024, 1, 1, tweets, 1.0, None, 1) for name, tweets in values], SERVING)

    got = {(r.moviename, r.state, r.stored_tweets, r.expected_tweets) for r in srv.reconcile(
        rows(("same", 1), ("old", 1), ("gone", 1), ("null", None)), rows(("same", 1), ("old", 2), ("new", 3), ("null", 0))).collect()}
    assert got == {("same", "current", 1, 1), ("old", "stale", 1, 2), ("gone", "orphan", 1, None), ("new", "missing", None, 3),
                   ("null", "stale", None, 0)}


def test_charts_leave_out_days_that_do_not_exist(spark):
    rows = [("Ash", None, 2024, 2, 30, 9, 1.0, 1.0, 1), ("Ash", None, 2024, 3, 2, None, 1.0, 2.0, 4), ("Ash", None, 2024, 3, 1, 5, 1.0, None, 3),
            ("Oak", None, 2023, 2, 29, 9, 1.0, 1.0, 1), ("Elm", None, 2024, None, 3, 9, 1.0, 1.0, 1)]
    schema = "moviename string, release_date string, year int, month int, day int, totaltweets long, popularity double, voteaverage double, votecount long"
    got = [tuple(r) for r in srv.chart_series(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("Ash", [dt.date(2024, 3, 1), dt.date(2024, 3, 2)], [5, None], [3, 4], [None, 2.0])]


def test_deleted_statuses_stay_away_whichever_came_first(spark, tmp_path):
    # Made-up payloads: a status and its deletion in either order, an edit, a replay and a broken one.
    def status(i, text):
        return json.dumps({"id": i, "text": text, "created_at": "Sat Mar 02 23:59:59 +0000 2024", "in_reply_to_status_id": None})

    values = [status(1, "a"), '{"delete":{"status":{"id":1,"user_id":9}}}', '{"delete":{"status":{"id":2,"user_id":9}}}',
              status(2, "b"), status(3, "old"), status(3, "new"), status(3, "old"), '{"id": 4, "te', '{"id": 5}']
    rows = [(i, 0, i, dt.datetime(2024, 3, 3) + dt.timedelta(hours=0 if i == 6 else i), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, STREAM_MESSAGES).write.parquet(str(tmp_path / "stream_messages.parquet"))
    table = str(tmp_path / "table")
    for _ in range(2):
        got = message_jobs.curate_status_archive(spark, str(tmp_path), table)
        assert sorted((r.id, r.text, r.post_day) for r in got.collect()) == [(3, "new", dt.date(2024, 3, 2)), (5, None, None)]


def exact_scores(weights):
    accounts = sorted({a for pair in weights for a in pair})
    place = {a: i for i, a in enumerate(accounts)}
    n = len(accounts)
    flow = np.zeros((n, n))
    for (u, v), w in weights.items():
        flow[place[v], place[u]] = w
    totals = flow.sum(axis=0)
    flow = np.where(totals > 0, flow / np.where(totals > 0, totals, 1), 1 / n)
    return dict(zip(accounts, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("weights", [
    {(1, 2): 3, (2, 3): 1, (3, 1): 1, (4, 1): 2, (5, 1): 1, (5, 4): 9},  # a ring, which keeps its flow
    {(i, i // 2): i % 3 + 1 for i in range(2, 200)}])
def test_scores_equal_the_exact_solution(spark, weights):
    table = spark.createDataFrame([(u, v, w) for (u, v), w in weights.items()], "retweeter long, author long, weight long")
    got = {r.user_id: r for r in inf.influence(table).collect()}
    want = exact_scores(weights)
    assert got.keys() == want.keys() and sum(r.score for r in got.values()) == pytest.approx(1)
    assert all(abs(got[a].score / want[a] - 1) < 1e-3 for a in want)
    assert all(got[a].retweets == sum(w for (_, v), w in weights.items() if v == a) for a in want)
    assert inf.influence(table.limit(0)).count() == 0


def test_no_accounts_are_broadcast(spark):
    tagged = spark.createDataFrame([(i, i % 5, i - 7) for i in range(7, 60)], "id long, user_id long, retweeted_status_id long")
    posts = spark.createDataFrame([(i, i % 5) for i in range(60)], "id long, user_id long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        scores = {r.user_id: r.score for r in inf.influence(inf.retweet_weights(tagged, posts)).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert scores.keys() == set(range(5)) and sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accounts_of_the_stored_posts(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    posts = [r.asDict() for r in fl.load(spark, folder, "posts").selectExpr("id", "user.id user", "retweeted_status_id of", "text").collect()]
    titles = [r.title for r in fl.dictionary(spark, folder).collect()]
    authors = {}
    for p in posts:
        if p["id"] is not None and p["user"] is not None:
            authors[p["id"]] = min(p["user"], authors.get(p["id"], p["user"]))
    ids = defaultdict(set)
    for p in posts:
        if None not in (p["id"], p["user"], p["of"], p["text"]) and any(t in p["text"] for t in titles):
            author = authors.get(p["of"])
            if author not in (None, p["user"]):
                ids[p["user"], author].add(p["id"])
    want = exact_scores({pair: len(found) for pair, found in ids.items()})
    got = {r.user_id: r.score for r in mention_reports.influential_accounts(spark, folder).collect()}
    assert got.keys() == want.keys() and all(abs(got[a] / want[a] - 1) < 1e-3 for a in want)
