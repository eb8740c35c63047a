"""Routing and notice extraction on raw post payloads."""

from __future__ import annotations

import datetime as dt
import json

from reelpulse.schemas import STREAM_MESSAGES
from reelpulse.sources import messages as msg

# Made-up payloads, one per routing case.
PAYLOADS = [
    json.dumps({"created_at": "Sat Mar 02 10:00:00 +0000 2024", "id": 7,
                "text": "please delete this limit", "in_reply_to_status_id": None,
                "user": {"followers_count": 3}}),
    '{"delete":{"status":{"id":5,"user_id":9}}}',
    '{"limit":{"track":12}}',
    '{"warning":{"message":"slow"}}',
    '{"warnings":{"message":"near limit"}}',
    '{"scrub_geo":{"user_id":1}}',
    '{"created_at": "Sat Mar 02 10:00:00 +0000 2024", "in_reply_to_status',
    "   ",
    '{"limit":{"track":1.5}}',
    "\t\n",
    '\n{"id": 8, "text": "x"}',
]


def messages_df(spark, payloads=PAYLOADS):
    rows = [(i, 0, i, dt.datetime(2024, 3, 3), v) for i, v in enumerate(payloads)]
    return spark.createDataFrame(rows, STREAM_MESSAGES)


def test_classify(spark):
    got = [r.kind for r in msg.classify_messages(messages_df(spark)).orderBy("msg_id").collect()]
    assert got == ["status", "delete", "limit", "warning", "limit", "other", "status", "other",
                   "limit", "other", "other"]


def test_notices(spark):
    df = messages_df(spark)
    assert [tuple(r) for r in msg.delete_notices(df).collect()] == [(1, 5, 9)]
    assert sorted(tuple(r) for r in msg.limit_notices(df).collect()) == \
        [(2, 12), (4, None), (8, None)]
    assert [tuple(r) for r in msg.warning_notices(df).collect()] == [(3, "slow")]


def test_read_posts(spark):
    rows = {r.msg_id: r for r in msg.read_posts(messages_df(spark)).collect()}
    assert 7 not in rows and 9 not in rows
    assert rows[10].id == 8 and rows[10].corrupt_record is None
    assert rows[0].id == 7 and rows[0].followers_count == 3 and rows[0].corrupt_record is None
    assert rows[1].id is None and rows[1].corrupt_record is None
    assert rows[6].corrupt_record == PAYLOADS[6] and rows[6].created_at is None


def test_lateness(spark):
    rows = msg.status_lateness(messages_df(spark)).collect()
    assert [tuple(r) for r in rows] == [(1, 1)]


def test_read_post_files(spark, tmp_path):
    path = tmp_path / "statuses.json"
    path.write_text("\n".join([PAYLOADS[0], PAYLOADS[1], PAYLOADS[6]]) + "\n")
    rows = msg.read_post_files(spark, str(path)).collect()
    assert rows[0].id == 7 and rows[0].corrupt_record is None
    assert rows[1].id is None and rows[1].corrupt_record is None
    assert rows[2].corrupt_record == PAYLOADS[6]


def test_project_posts(spark):
    from helpers import posts_df

    # Made-up status with an author record.
    posts = posts_df(spark, [{"id": 1, "text": "x", "user": {"id": 2, "screen_name": "a",
                                                              "followers_count": 9}}])
    assert msg.project_posts(posts).first().followers_count == 9
