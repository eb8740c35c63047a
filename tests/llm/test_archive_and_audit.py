"""The web archive and the filter audit against plain restatements, on made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from reelpulse.llm import filter_audit, web_archive

PAGES = "page_id bigint, url string, html string, digest string, copies int"


@pytest.fixture(scope="module")
def pages(spark):
    """Equal, empty, null and long pages, a repeated id, a null id, and columns that the archive has names of."""
    rows = [(1, "https://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "https://c.example/\r\nWARC-Type: x", None),
            (4, "https://d.example/", ""), (5, "https://e.example/", "WARC/1.1\r\n\r\n" * 50_000), (6, "f", "one"),
            (6, "f", "one"), (None, "g", "one"), (None, "h", "alone")]
    return spark.createDataFrame([(*r, "x", 7) for r in rows], PAGES)


def test_records_are_read_back_as_written(spark, pages, tmp_path):
    web_archive.write_archive(pages, str(tmp_path / "archive"))
    records = web_archive.read_archive(spark, str(tmp_path / "archive"))
    got = records.select("record_id", web_archive.header_field("WARC-Type").alias("type"),
                         web_archive.header_field("WARC-Refers-To").alias("refers"),
                         web_archive.header_field("WARC-Payload-Digest").alias("digest"), "payload").collect()
    source = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    largest = {}
    for page_id, html in source:
        largest[html] = max(page_id or -1, largest.get(html, -1))
    want = Counter()
    for page_id, html in source:
        response = (page_id or -1) == largest[html]
        digest = "sha1:" + base64.b32encode(hashlib.sha1(html).digest()).decode()
        want[page_id, "response" if response else "revisit", None if response else f"<urn:page:{largest[html]}>",
             digest, html] += 1
    assert Counter((r.record_id, r.type, r.refers, r.digest, bytes(r.payload)) for r in got) == want
    payloads = spark.read.parquet(str(tmp_path / "archive" / "payloads"))
    assert payloads.count() == len(largest)


def test_exported_files_follow_the_lengths_in_their_headers(spark, pages, tmp_path):
    web_archive.write_archive(pages, str(tmp_path / "archive"))
    web_archive.export_files(web_archive.read_archive(spark, str(tmp_path / "archive")), str(tmp_path / "files"))
    found = Counter()
    for path in (tmp_path / "files").glob("part-*"):
        data = gzip.decompress(path.read_bytes())
        while data:
            header, rest = data.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert header.startswith(b"WARC/1.1\r\n") and rest[length:length + 4] == b"\r\n\r\n"
            found[rest[:length]] += 1
            data = rest[length + 4:]
    assert sum(found.values()) == pages.count() and found["<p>é</p>".encode()] == 1


def test_a_damaged_payload_stops_the_read(spark, pages, tmp_path):
    web_archive.write_archive(pages, str(tmp_path / "archive"))
    (spark.read.parquet(str(tmp_path / "archive" / "payloads")).withColumn("payload", F.lit("other").cast("binary"))
     .write.parquet(str(tmp_path / "damaged" / "payloads")))
    spark.read.parquet(str(tmp_path / "archive" / "headers")).write.parquet(str(tmp_path / "damaged" / "headers"))
    with pytest.raises(Exception, match="does not match its digest"):
        web_archive.read_archive(spark, str(tmp_path / "damaged")).collect()


def test_an_empty_table_makes_an_empty_archive(spark, pages, tmp_path):
    web_archive.write_archive(pages.limit(0), str(tmp_path / "archive"))
    assert web_archive.read_archive(spark, str(tmp_path / "archive")).count() == 0


def audited_plainly(docs, labels):
    """Every order run over every document, one by one."""
    first, seen = {}, set()
    for d in sorted(docs, key=lambda d: (d.doc_id is None, d.doc_id or 0)):
        first.setdefault(d.text or "", d)
    fails = {}
    for i, d in enumerate(docs):
        text = d.text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        original = (d.doc_id, text) == (first[text].doc_id, text) and text not in seen
        if original:
            seen.add(text)
        fails[i] = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                    "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                    "D": any(c in "#$%&*|" for c in text), "E": not original}
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, toxic in labels if toxic == 1}
    want = {}
    for part in {d.source or "" for d in docs}:
        rows = [i for i, d in enumerate(docs) if (d.source or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                shapley[f] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), sum(fails[i][f] for i in rows) - len(gone),
                    sum(fails[i][f] and sum(fails[i].values()) == 1 for i in rows),
                    sum(docs[i].doc_id in good for i in gone), sum(docs[i].doc_id in toxic for i in gone)]
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in want.items()}


def test_audit_equals_running_every_order(spark, odd_docs, no_docs, prose):
    more = [prose[4], prose[4], "A B " * 40, "UPPER CASE # TEXT", prose[5] + " 5%", prose[6].title(), prose[7] + " x", prose[4]]
    docs = odd_docs.union(spark.createDataFrame(
        [(100 + i, t, "en", [None, "", "s1"][i % 3], 1, "a", "b") for i, t in enumerate(more)], odd_docs.schema))
    marks = [(i, i % 2, int(i % 3 == 0)) for i in [*range(0, 11, 2), *range(100, 107)]] + [(3, None, None), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(docs, labels).collect()}
    assert got == audited_plainly(docs.collect(), marks)
    assert filter_audit.audit(no_docs, labels).count() == 0


def test_fields_hold_more_than_any_count():
    mask, n = 0b10110, (1 << 63) - 1
    assert filter_audit.unpacked(filter_audit.removals(mask) * n) == [n * x for x in filter_audit.unpacked(filter_audit.removals(mask))]
