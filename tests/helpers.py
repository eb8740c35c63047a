"""Builders of small made-up inputs shared by the tests."""

from __future__ import annotations

import json

from reelpulse.schemas import CATALOG_SNAPSHOTS, POSTS


def snapshot_line(films: list[dict], date: str | None) -> str:
    """A catalog array of ``films`` with a sentinel (omitted when ``date`` is None)."""
    items = list(films) + ([{"date": date}] if date is not None else [])
    return json.dumps(items, ensure_ascii=False)


def film(title, release="2015-01-01", popularity=1.0, vote_average=5.0, vote_count=1):
    return {"original_title": title, "release_date": release, "popularity": popularity,
            "vote_average": vote_average, "vote_count": vote_count}


def catalog_df(spark, lines: list[tuple]):
    """Rows of (snapshot_id, feed, value)."""
    import datetime as dt
    rows = [(sid, feed, dt.datetime(2015, 1, 1), value) for sid, feed, value in lines]
    return spark.createDataFrame(rows, CATALOG_SNAPSHOTS).select("snapshot_id", "feed", "value")


def posts_df(spark, posts: list[dict]):
    """Posts with only the given fields set."""
    names = POSTS.fieldNames()
    rows = [tuple(p.get(n) for n in names) for p in posts]
    return spark.createDataFrame(rows, POSTS)
