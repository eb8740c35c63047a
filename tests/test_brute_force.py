"""Jobs without a SQL statement, checked against plain-Python recomputation
on the stored tables (or on made-up pages where the tables lack a case)."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import duckdb
from compare import rows_of, same_rows

from reelpulse.plans import flagship as fl
from reelpulse.plans import message_jobs, page_jobs
from reelpulse.schemas import BOXOFFICE_PAGES


def table(data_dir, name, columns="*"):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(f"SELECT {columns} FROM '{data_dir}/{name}.parquet'").fetchall()


def test_read_posts_matches_json_module(spark, data_dir):
    expected = []
    for msg_id, value in table(data_dir, "stream_messages", "msg_id, value"):
        if not value.strip():
            continue
        try:
            obj = json.loads(value)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            expected.append((msg_id,) + (None,) * 8 + (value,))
            continue

        def num(key, src=obj):
            v = src.get(key)
            return v if isinstance(v, int) and not isinstance(v, bool) else None

        user = obj.get("user") if isinstance(obj.get("user"), dict) else {}
        text = obj.get("created_at")
        expected.append((msg_id, text if isinstance(text, str) else None, num("id"),
                         obj.get("text") if isinstance(obj.get("text"), str) else None,
                         num("favorite_count"), num("retweet_count"),
                         num("in_reply_to_status_id"),
                         obj.get("lang") if isinstance(obj.get("lang"), str) else None,
                         num("followers_count", user), None))
    ok, why = same_rows(rows_of(message_jobs.read_posts(spark, data_dir)), expected)
    assert ok, why


def test_pack_responses_match_json_module(spark, data_dir):
    expected = {}
    for rid, feed, fetched, body in table(data_dir, "catalog_responses",
                                          "response_id, feed, fetched_at, body"):
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("results"), list):
            continue
        stamp = fetched.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        expected[rid] = (feed, len(obj["results"]), obj["results"] + [{"date": stamp}])
    got = {r.response_id: (r.feed, r.n_films, json.loads(r.value))
           for r in message_jobs.pack_catalog_responses(spark, data_dir).collect()}
    assert got == expected


def test_resolve_requests_brute_force(spark, data_dir):
    index = {r.title_id for r in page_jobs.title_index(spark, data_dir).collect()}
    latest = {}
    for pid, url, fetched, status in table(data_dir, "boxoffice_pages",
                                           "page_id, url, fetched_at, http_status"):
        if status == 200 and (url not in latest or (fetched, pid) > latest[url][:2]):
            latest[url] = (fetched, pid)
    site = "https://boxoffice.example/movies/"
    expected = []
    for rid, lookup, view in table(data_dir, "page_requests", "request_id, lookup, view"):
        url = None
        if lookup is not None and "http" in lookup.lower():
            url = lookup
        elif lookup in index and view == "summary":
            url = f"{site}?id={lookup}.htm"
        elif lookup in index and view == "weekly":
            url = f"{site}?page=weekly&id={lookup}.htm"
        if url is None:
            expected.append((rid, None, "invalid", None))
        elif url in latest:
            expected.append((rid, url, "ok", latest[url][1]))
        else:
            expected.append((rid, url, "missing", None))
    ok, why = same_rows(rows_of(page_jobs.resolve_page_requests(spark, data_dir)), expected)
    assert ok, why


def test_weekly_check_and_gross_vs_mentions(spark, data_dir):
    weekly = page_jobs.box_office_weekly(spark, data_dir).collect()
    by_title = defaultdict(list)
    for r in weekly:
        by_title[r.title_id].append(r)
    expected = []
    for title_id, rows in by_title.items():
        rows.sort(key=lambda r: (r.week is None, r.week or dt.date.min))
        numbering = [r.week_number for r in rows] == list(range(1, len(rows) + 1))
        bad = 0
        for r in rows:
            upto = [x for x in rows if x.week is not None and r.week is not None
                    and x.week <= r.week]
            if (r.gross_to_date is None or r.week is None
                    or any(x.gross is None for x in upto)):
                continue
            bad += r.gross_to_date != sum(x.gross for x in upto)
        expected.append((title_id, len(rows), numbering, bad))
    ok, why = same_rows(rows_of(page_jobs.weekly_chart_check(spark, data_dir)), expected)
    assert ok, why

    titles = {r.title for r in fl.dictionary(spark, data_dir).collect()}
    daily = Counter()
    for r in fl.daily_counts(spark, data_dir).collect():
        daily[(r.title, r.day)] += r.mentions
    names = {r.page_id: r.title for r in page_jobs.page_titles(spark, data_dir).collect()}
    latest = {}
    for pid, url, fetched, status in table(data_dir, "boxoffice_pages",
                                           "page_id, url, fetched_at, http_status"):
        if status == 200 and "page=weekly" in url and "id=" in url:
            if url not in latest or (fetched, pid) > latest[url]:
                latest[url] = (fetched, pid)
    pages = {re.search(r"[?&]id=(.*?)\.htm", url).group(1): pid
             for url, (_, pid) in latest.items()}
    expected = []
    for r in weekly:
        name = re.sub(r" \(\d{4}\)$", "", names.get(pages.get(r.title_id), "") or "")
        if r.week is None or name not in titles:
            continue
        mentions = sum(daily[(name, r.week + dt.timedelta(i))] for i in range(7))
        expected.append((r.title_id, name, r.week, r.gross, r.theaters, mentions))
    ok, why = same_rows(rows_of(page_jobs.gross_vs_mentions(spark, data_dir)), expected)
    assert ok, why


def test_listing_gaps_on_made_up_pages(spark, tmp_path):
    site = "https://boxoffice.example/movies/alphabetical.htm"
    # Made-up listing pages: bucket B claims 3 pages and page 2 is stored;
    # bucket C claims 2 pages, none stored; bucket D's first page is missing.
    pager_b = '<a href="?letter=B&page=2&p=.htm">2</a><a href="?letter=B&page=3&p=.htm">3</a>'
    rows = [(1, f"{site}?letter=B&p=.htm", dt.datetime(2024, 3, 1), 200, pager_b),
            (2, f"{site}?letter=B&page=2&p=.htm", dt.datetime(2024, 3, 1), 200, ""),
            (3, f"{site}?letter=C&p=.htm", dt.datetime(2024, 3, 1), 200,
             '<a href="?letter=C&page=2&p=.htm">2</a>'),
            (4, f"{site}?letter=D&page=2&p=.htm", dt.datetime(2024, 3, 1), 200, "")]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, BOXOFFICE_PAGES).write.parquet(
        str(folder / "boxoffice_pages.parquet"))
    got = sorted(tuple(r) for r in page_jobs.listing_gaps(spark, str(folder)).collect())
    assert got == [("B", 3, f"{site}?letter=B&page=3&p=.htm"),
                   ("C", 2, f"{site}?letter=C&page=2&p=.htm")]
