"""Reports over a small page store, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from reelpulse.operators.pages import SITE
from reelpulse.plans import page_jobs
from reelpulse.schemas import BOXOFFICE_PAGES, PAGE_REQUESTS

FETCHED = dt.datetime(2024, 3, 1)


def summary(title, distributor, budget, domestic, worldwide):
    """A made-up summary page in the stored layout."""
    return f"""<html><head><title>{title} - Box Office Results</title></head><body><center><table>
<tr><td>Distributor: <b>{distributor}</b></td></tr><tr><td>MPAA Rating: <b>PG</b></td></tr>
<tr><td>Production Budget: <b>{budget}</b></td></tr></table></center>
<div class="mp_box"><div class="mp_box_tab">Total Lifetime Grosses</div><table>
<tr><td><b>Domestic:</b></td><td>&nbsp;{domestic}</td></tr>
<tr><td><b>= Worldwide:</b></td><td>&nbsp;<b>{worldwide}</b></td></tr></table></div></body></html>"""


# Made-up chart and index pages.
WEEKLY = """<html><head><title>Ash - Weekly Box Office Results</title></head><body><center>Weekly</center><center>
<font><b>2001</b></font><table class="chart-wide"><tr><td>Date</td></tr>
<tr><td>Mar 2–8</td><td>1</td><td>$40</td><td>-</td><td>10</td><td>-</td><td>$4</td><td>$40</td><td>1</td></tr>
<tr><td>Mar 9–15</td><td>2</td><td>$25</td><td>-</td><td>10</td><td>-</td><td>$2</td><td>$65</td><td>2</td></tr>
</table></center></body></html>"""
LISTING = """<html><head><title>Index</title></head><body><a href="/movies/?id=ash.htm">Ash</a>
<a href="/movies/?id=birch.htm">Birch</a><a href="/movies/?id=cedar.htm">Cedar</a>
<a href="/movies/?id=ash.htm">Ash</a><a href="/movies/?id=no id!.htm">bad</a></body></html>"""


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    pages = [("?id=ash.htm", summary("Ash", "Oak", "$2 million", "$3,000,000", "$5,000,000")),
             ("?id=birch.htm", summary("Birch", "Oak", "N/A", "$1,000,000", "$9,000,000")),
             ("?id=cedar.htm", summary("Cedar", "Elm", "$4 million", "N/A", "N/A")),
             ("?page=weekly&id=ash.htm", WEEKLY),
             ("alphabetical.htm?letter=A&p=.htm", LISTING)]
    rows = [(i, SITE + path, FETCHED, 200, html) for i, (path, html) in enumerate(pages, 1)]
    spark.createDataFrame(rows, BOXOFFICE_PAGES).write.parquet(f"{folder}/boxoffice_pages.parquet")
    requests = [(1, "ash", "summary"), (2, "ash", "weekly"), (3, "ash", "summary"), (4, "birch", "weekly"),
                (5, None, "summary"), (6, "nothing", "summary"), (7, SITE + "?id=cedar.htm", None), (8, "ash", None)]
    asked = spark.createDataFrame(requests, "request_id long, lookup string, view string")
    (asked.select(*(asked[f.name].cast(f.dataType) for f in PAGE_REQUESTS))
     .write.parquet(f"{folder}/page_requests.parquet"))
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_links_are_counted_with_repeats_and_bad_ids(spark, store):
    assert rows(page_jobs.count_title_links(spark, store)) == [(5,)]


def test_fact_keys(spark, store):
    got = {k: (snake, noise) for k, snake, noise in rows(page_jobs.snake_case_fact_keys(spark, store))}
    assert got["MPAA Rating"] == ("mpaa_rating", False)
    assert got["Production Budget"] == ("production_budget", False)
    assert len(got) == 5


def test_leaders_have_a_worldwide_gross(spark, store):
    assert rows(page_jobs.box_office_leaders(spark, store)) == [
        (1, "birch", "Birch", 9e6, 1e6), (2, "ash", "Ash", 5e6, 3e6)]


def test_budget_multiple_needs_both_figures(spark, store):
    assert rows(page_jobs.budget_multiple(spark, store)) == [
        ("ash", 2e6, 5e6, 2.5), ("birch", None, 9e6, None), ("cedar", 4e6, None, None)]


def test_distributor_totals(spark, store):
    assert rows(page_jobs.distributor_totals(spark, store)) == [("Elm", 1, None), ("Oak", 2, 4e6)]


def test_requests_are_resolved(spark, store):
    got = {r.request_id: (r.status, r.page_id) for r in page_jobs.resolve_page_requests(spark, store).collect()}
    assert got == {1: ("ok", 1), 2: ("ok", 4), 3: ("ok", 1), 4: ("missing", None), 5: ("invalid", None),
                   6: ("invalid", None), 7: ("ok", 3), 8: ("invalid", None)}


def test_requests_get_their_summary_or_chart(spark, store):
    got = page_jobs.summaries_for_requests(spark, store).select("request_id", "title", "worldwide")
    assert rows(got) == [(1, "Ash", 5e6), (3, "Ash", 5e6), (7, "Cedar", None)]
    assert rows(page_jobs.weekly_for_requests(spark, store)) == [
        (2, "ash", 1, dt.date(2001, 3, 2), 40.0, 40.0), (2, "ash", 2, dt.date(2001, 3, 9), 25.0, 65.0)]


def test_gross_beside_mentions_correlates(spark, data_dir):
    weeks = defaultdict(list)
    for r in page_jobs.gross_vs_mentions(spark, data_dir).collect():
        if r.gross is not None:
            weeks[r.title_id, r.title].append((float(r.gross), r.mentions))
    rows = {(r.title_id, r.title): r for r in page_jobs.weekly_gross_correlation(spark, data_dir).collect()}
    assert rows.keys() == weeks.keys() and any(r.r is not None for r in rows.values())
    for key, pairs in weeks.items():
        gross, mentions = np.array(pairs).T
        varied = len(set(gross)) > 1 and len(set(mentions)) > 1
        assert rows[key].weeks == len(pairs)
        assert rows[key].r == (pytest.approx(np.corrcoef(gross, mentions)[0, 1]) if varied else None)
