"""Value cleaning of scraped box-office text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelpulse.functions import cleaning as cl
from reelpulse.functions import dates
from reelpulse.operators import pages as pg


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_markers(spark):
    assert apply(spark, cl.null_marker, ["N/A", "n/a", "-", None, "x"]) == [None] * 4 + ["x"]


def test_money(spark):
    assert apply(spark, cl.clean_money, ["$658,672,302", "(1,000)", "", "1d", " $4,067,856"]) == \
        [658672302.0, 1000.0, None, None, 4067856.0]


def test_budget(spark):
    assert apply(spark, cl.clean_budget,
                 ["$200 million", "$1.5 million", "$500 thousand", "$60,000", "n/a"]) == \
        [200000000.0, 1500000.0, 500000.0, 60000.0, None]


def test_dates(spark):
    got = apply(spark, cl.clean_date, ["December 19, 1997", "Dec 19, 1997", "TBD", "2016",
                                       "Sept 4, 2015", "Feb 30, 2015"])
    assert [str(d) if d else None for d in got] == ["1997-12-19", "1997-12-19"] + [None] * 4


def test_runtime(spark):
    assert apply(spark, cl.clean_runtime, ["3 hrs. 14 min.", "45 min.", "2 hrs.",
                                           "1 hr. 30 min.", "unknown"]) == [194, 45, 120, 90, None]


def test_ints_and_percents(spark):
    assert apply(spark, cl.clean_int, ["2,711", "+16", "-120", "x"]) == [2711, 16, -120, None]
    got = apply(spark, cl.clean_percent, ["+34.4%", "-35.0%", "-"])
    assert [round(v, 6) if v is not None else None for v in got] == [0.344, -0.35, None]


def test_week_start(spark):
    df = spark.createDataFrame([("Dec 26–Jan 1", "1997"), ("Nov 17\u009623", "2023")],
                               "r STRING, y STRING")
    got = [str(r[0]) for r in df.select(cl.week_start(F.col("r"), F.col("y"))).collect()]
    assert got == ["1997-12-26", "2023-11-17"]


def test_snake_case(spark):
    assert apply(spark, pg.snake_case, ["MPAA Rating", "Week Over Week Change", "Domestic",
                                        "Gross-To-Date"]) == \
        ["mpaa_rating", "week_over_week_change", "domestic", "gross_to_date"]


@pytest.mark.parametrize("text,reason", [
    ("Sat Mar 02 23:59:59 +0000 2024", None), ("", "missing"), (None, "missing"),
    ("Sat Mar 02 23:59:59 +0200 2024", "format"), ("2024-03-02T23:59:59Z", "format"),
    ("Sat Feb 30 23:59:59 +0000 2024", "format")])
def test_post_time_problem(spark, text, reason):
    assert apply(spark, dates.post_time_problem, [text]) == [reason]
