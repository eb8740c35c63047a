"""Catalog snapshot lines: parsing, stamping and quarantine.

A landed line holds one or more JSON arrays written back to back.  Each
array is one fetch of a feed; its last element is a sentinel ``{"date":
...}`` holding the fetch time.  Splitting a line into its arrays needs a
real JSON scanner (a title may contain ``][``), so a small Arrow-batched
Python helper finds the array boundaries; everything else - typing,
exploding, stamping - is native Spark.  The catalog stays small (tens of
lines per day), so this helper never sits on a hot path.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.schemas import SNAPSHOT_ELEMENT
from reelpulse.session import ship_package

ELEMENTS = T.ArrayType(SNAPSHOT_ELEMENT)
KEYED_ELEMENTS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
_WHITESPACE = " \t\r\n"


def split_arrays_text(text: str | None) -> list[str] | None:
    """The JSON array texts written back to back in ``text``.

    None when any part of the text is not a complete JSON array.
    """
    if text is None:
        return None
    decoder = json.JSONDecoder()
    out: list[str] = []
    i, n = 0, len(text)
    while True:
        while i < n and text[i] in _WHITESPACE:
            i += 1
        if i >= n:
            break
        if text[i] != "[":
            return None
        try:
            value, end = decoder.raw_decode(text, i)
        except ValueError:
            return None
        if not isinstance(value, list):
            return None
        out.append(text[i:end])
        i = end
    return out or None


def _split_arrays(lines: pd.Series) -> pd.Series:
    return lines.map(split_arrays_text)


# Marked non-deterministic only so that the optimizer evaluates it once:
# otherwise filters inferred from the explode that follows re-run it.
split_arrays = F.pandas_udf(_split_arrays, T.ArrayType(T.StringType())).asNondeterministic()


def _arrays(lines: DataFrame) -> DataFrame:
    """One row per line with its array texts (null when the line is unparsable)."""
    ship_package(lines.sparkSession)
    return lines.withColumn("_arrays", split_arrays(F.col("value")))


def parsed_arrays(lines: DataFrame) -> DataFrame:
    """One row per array of every parsable line.

    Adds ``array_no``, ``elements`` (typed) and ``has_sentinel`` (the last
    element carries a ``date`` key).
    """
    keep = [c for c in lines.columns if c != "value"]
    # posexplode of a null array (an unparsable line) yields no rows.
    exploded = _arrays(lines).select(*keep, F.posexplode("_arrays").alias("array_no", "_text"))
    keyed = F.from_json("_text", KEYED_ELEMENTS)
    return (exploded
            .withColumn("elements", F.from_json("_text", ELEMENTS))
            .withColumn("has_sentinel",
                        F.coalesce(
                            (F.size(keyed) > 0)
                            & F.map_contains_key(F.try_element_at(keyed, F.lit(-1)), "date"),
                            F.lit(False)))
            .withColumn("array_no", F.col("array_no").cast("int"))
            .drop("_text"))


def read_snapshots(lines: DataFrame) -> DataFrame:
    """One row per element of every parsable array, sentinel included.

    A line that fails to parse gives one row whose fields are null and whose
    ``corrupt`` column holds the line.
    """
    arrays = parsed_arrays(lines)
    elements = (arrays
                .select("snapshot_id", "feed", "array_no",
                        F.posexplode("elements").alias("pos", "e"))
                .select("snapshot_id", "feed", "array_no",
                        F.col("pos").cast("int").alias("pos"),
                        "e.original_title", "e.release_date", "e.popularity",
                        "e.vote_average", "e.vote_count", "e.date",
                        F.lit(None).cast("string").alias("corrupt")))
    bad = (_arrays(lines)
           .where(F.col("_arrays").isNull())
           .select("snapshot_id", "feed",
                   F.lit(None).cast("int").alias("array_no"),
                   F.lit(None).cast("int").alias("pos"),
                   *[F.lit(None).cast(f.dataType).alias(f.name) for f in SNAPSHOT_ELEMENT.fields],
                   F.col("value").alias("corrupt")))
    return elements.unionByName(bad)


def sentinel_time(date_text: Column) -> Column:
    """Sentinel text ``YYYY-MM-DD HH:MM:SS[.ffffff]`` as a UTC timestamp."""
    return F.try_to_timestamp(date_text)


def sentinel_day(date_text: Column) -> Column:
    """The day given by the sentinel's first ten characters."""
    return F.try_to_date(F.substring(date_text, 1, 10), "yyyy-MM-dd")


def latest_snapshot_time(lines: DataFrame) -> DataFrame:
    """One row, ``snapshot_ts``: the latest fetch time of all accepted arrays, those without films included."""
    date = F.element_at("elements", -1).getField("date")
    return parsed_arrays(lines).where("has_sentinel").agg(F.max(sentinel_time(date)).alias("snapshot_ts"))


def stamp_snapshots(lines: DataFrame) -> DataFrame:
    """Film elements of accepted arrays, each stamped with its own fetch time.

    Both feeds land in one table, so a film in both feeds appears twice.
    """
    accepted = (parsed_arrays(lines)
                .where("has_sentinel")
                .withColumn("_date", F.element_at("elements", -1).getField("date")))
    return (accepted
            .select("snapshot_id", "array_no", "feed", "_date",
                    F.posexplode("elements").alias("pos", "e"),
                    F.size("elements").alias("_n"))
            .where(F.col("pos") < F.col("_n") - 1)
            .select("snapshot_id", "array_no",
                    F.col("pos").cast("int").alias("pos"),
                    "feed",
                    sentinel_time(F.col("_date")).alias("snapshot_ts"),
                    sentinel_day(F.col("_date")).alias("snapshot_day"),
                    "e.original_title", "e.release_date", "e.popularity",
                    "e.vote_average", "e.vote_count"))


def quarantine_snapshots(lines: DataFrame) -> DataFrame:
    """Lines and arrays rejected before stamping, with the reason.

    Unparsable lines give one row with a null ``array_no``; parsable arrays
    that are empty or lack a sentinel give one row each.  ``value`` keeps the
    raw line so that a quarantine folder holds everything rejected.
    """
    unparsable = (_arrays(lines)
                  .where(F.col("_arrays").isNull())
                  .select("snapshot_id", F.lit(None).cast("int").alias("array_no"),
                          F.lit("unparsable").alias("reason"), "value"))
    no_sentinel = (parsed_arrays(lines.select("snapshot_id", "value",
                                              F.col("value").alias("_line")))
                   .where(~F.col("has_sentinel"))
                   .select("snapshot_id", "array_no",
                           F.lit("no_sentinel").alias("reason"),
                           F.col("_line").alias("value")))
    return unparsable.unionByName(no_sentinel)


def read_snapshot_files(spark, path: str) -> DataFrame:
    """Landed snapshot lines (one JSON line per message, as the drain job
    writes them) ready for :func:`stamp_snapshots`."""
    return (spark.read.schema("snapshot_id BIGINT, feed STRING, value STRING").json(path)
            .select("snapshot_id", "feed", "value"))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Both feeds as one table of lines (a film in both appears twice)."""
    out = feeds[0]
    for other in feeds[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def sentinel_rows(elements: DataFrame) -> DataFrame:
    """The sentinel elements of :func:`read_snapshots` output: one per array."""
    return elements.where(F.col("date").isNotNull())
