"""Page jobs on the stored pages against a regular-expression re-reading.

The stored pages are well formed, so plain patterns can re-read their cells
independently of the element-tree reader used by the jobs.
"""

from __future__ import annotations

import html as htmllib
import re
from collections import Counter

import duckdb
import pytest

from reelpulse.plans import page_jobs

TAG = re.compile(r"<[^>]+>")


def text_of(fragment: str) -> str:
    return htmllib.unescape(TAG.sub("", fragment))


def stored(data_dir):
    return duckdb.sql(f"SELECT page_id, url, fetched_at, http_status, html FROM "
                      f"'{data_dir}/boxoffice_pages.parquet'").fetchall()


def latest_weekly(data_dir):
    best = {}
    for pid, url, fetched, status, body in stored(data_dir):
        if status == 200 and "page=weekly" in url and "id=" in url:
            if url not in best or (fetched, pid) > best[url][:2]:
                best[url] = (fetched, pid, body)
    return best


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def scale_dir(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_weekly_rows_match_pattern_reading(spark, scale_dir):
    expected = Counter()
    for url, (_, _, body) in latest_weekly(scale_dir).items():
        title_id = re.search(r"[?&]id=(.*?)\.htm", url).group(1)
        for table in re.findall(r'<table class="chart-wide".*?</table>', body, re.S):
            rows = re.findall(r"<tr>(.*?)</tr>", table, re.S)[1:]
            for row in rows:
                cells = [text_of(c) for c in re.findall(r"<td[^>]*>(.*?)</td>", row, re.S)]
                expected[(title_id, cells[8].strip())] += 1
    got = Counter((r.title_id, str(r.week_number) if r.week_number is not None else None)
                  for r in page_jobs.box_office_weekly(spark, scale_dir).collect())
    numbered = Counter({k: v for k, v in expected.items() if re.fullmatch(r"[+-]?\d+",
                                                                          k[1].replace(",", ""))})
    assert sum(got.values()) == sum(expected.values())
    assert all(got[(t, str(int(n.replace(",", ""))))] >= c for (t, n), c in numbered.items())


def test_summary_facts_match_pattern_reading(spark, scale_dir):
    expected = {}
    for pid, url, _, status, body in stored(scale_dir):
        if status != 200 or "id=" not in url or "alphabetical" in url or "page=weekly" in url:
            continue
        center = re.search(r"<center>(.*?)</center>", body, re.S)
        if center is None:
            continue
        table = re.search(r"<table.*?</table>", center.group(1), re.S)
        facts = {}
        for cell in re.findall(r"<td[^>]*>(.*?)</td>", table.group(0) if table else "", re.S):
            key, sep, value = text_of(cell).partition(":")
            if sep:
                facts[key.strip()] = value.strip()
        expected[pid] = facts
    got = {}
    for r in page_jobs.summary_facts(spark, scale_dir).collect():
        got.setdefault(r.page_id, {})[r.fact_key] = r.fact_value
    assert set(got) == set(expected)
    for pid, facts in expected.items():
        for key, value in facts.items():
            if key not in ("Domestic", "Foreign", "Worldwide"):
                assert got[pid][key] == value, (pid, key)


def test_listing_links_and_pager_match_pattern_reading(spark, scale_dir):
    links, pagers = Counter(), {}
    for pid, url, _, status, body in stored(scale_dir):
        if status != 200 or "/alphabetical.htm" not in url:
            continue
        hrefs = re.findall(r'href="([^"]*)"', body)
        for href in hrefs:
            if "id=" in href:
                found = re.search(r"id=(.*?)\.htm", href)
                ok = found and re.fullmatch(r"[\w\s\-(),':.]+", found.group(1))
                links[(pid, found.group(1) if ok else None)] += 1
        paged = [h for h in hrefs if "page" in h]
        digits = re.search(r"\d+", paged[-1]) if paged else None
        pagers[pid] = int(digits.group(0)) if digits else 1
    got = Counter((r.page_id, r.title_id) for r in page_jobs.title_links(spark, scale_dir).collect())
    assert got == links
    counts = {r.page_id: r.n_pages for r in page_jobs.listing_page_counts(spark, scale_dir).collect()}
    assert counts == pagers


def test_cleaned_pages_keep_only_allowed_tags(spark, scale_dir):
    removed = ("<script", "<img", "<br", 'id="hp_banner"', 'id="leftnav"', "<font", "<b>",
               "<nobr", "<i>", "<u>")
    for r in page_jobs.clean_page_html(spark, scale_dir).collect():
        if r.profile == "detail":
            assert not any(tag in r.clean_html for tag in removed), r.page_id
            assert "<a " not in r.clean_html, r.page_id
        else:
            assert not any(tag in r.clean_html for tag in ("<font", "<b>", "<nobr")), r.page_id
