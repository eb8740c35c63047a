"""Date handling for post times and snapshot times, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one post-time form the daily counts accept, e.g.
# ``Sat Mar 02 23:59:59 +0000 2024``: three-letter weekday and month,
# two-digit day, time, the literal offset +0000, four-digit year.
POST_TIME_PATTERN = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} "
                     r"\d{2}:\d{2}:\d{2} \+0000 \d{4}$")
# Parse pattern for the text after the weekday (a weekday field in a
# pattern raises even in try_ functions, so the weekday is cut off first).
POST_TIME_FORMAT = "MMM dd HH:mm:ss '+0000' yyyy"


def post_time(created_at: Column) -> Column:
    """UTC timestamp of a post time in the accepted form, else null."""
    return F.when(
        created_at.rlike(POST_TIME_PATTERN),
        F.try_to_timestamp(F.substring(created_at, 5, 1 << 20), F.lit(POST_TIME_FORMAT)))


def post_day(created_at: Column) -> Column:
    """UTC day of a post time in the accepted form, else null."""
    return F.to_date(post_time(created_at))


def post_time_problem(created_at: Column) -> Column:
    """Why a post time cannot be read: 'missing', 'format' or null when fine."""
    return (F.when(created_at.isNull() | (created_at == ""), F.lit("missing"))
            .when(post_time(created_at).isNull(), F.lit("format")))


def iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date; empty or invalid text gives null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))
