"""Column cleaning for scraped box-office values, as native expressions.

Every converter takes raw text and returns a typed value or null; nothing
raises on malformed input (``try_`` casts after a format check, because a
bare ``try_cast`` reads texts such as ``1d`` as numbers).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for a missing value (compared in upper case).
NULL_MARKERS = ("N/A", "-")
# Characters removed before reading money: $ , + = : ( ) | and no-break space.
MONEY_NOISE = "$,+=:()|\u00a0"
# Characters removed before reading weekly chart money: $ and commas.
CHART_MONEY_NOISE = "$,"
# Characters removed before reading integers and percentages.
INT_NOISE = "$,=:)|"
PERCENT_NOISE = "%,()|"
# Weekly chart cells: integers drop only thousands separators, percentages
# only the percent sign.
CHART_INT_NOISE = ","
CHART_PERCENT_NOISE = "%"
DECIMAL = r"^[+-]?\d+(\.\d+)?$"
INTEGER = r"^[+-]?\d+$"
# Week ranges are cut at an en dash or the C1 control U+0096.
RANGE_CUT = "(?s)[–\u0096].*$"
# White space around the text of a cell: spaces, tabs, line breaks and no-break spaces.
WHITE_SPACE = " \t\n\r\f\v\u00a0"


def strip(text: Column) -> Column:
    """The text without white space at its ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_marker(value: Column) -> Column:
    """Null for absent values and for ``N/A`` (any case) or ``-``."""
    return F.when(~F.upper(strip(value)).isin(*NULL_MARKERS), value)


def _strip(value: Column, noise: str) -> Column:
    return strip(F.translate(value, noise, ""))


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def clean_money(value: Column, noise: str = MONEY_NOISE) -> Column:
    """``$658,672,302`` -> 658672302.0; parentheses do not negate."""
    return _decimal(_strip(value, noise))


def clean_chart_money(value: Column) -> Column:
    return clean_money(value, CHART_MONEY_NOISE)


def clean_budget(value: Column) -> Column:
    """First number of the text, scaled for lower-case ``million``/``thousand``."""
    text = _strip(value, MONEY_NOISE)
    number = F.regexp_extract(text, r"(\d+(\.\d+)?)", 1)
    scale = (F.when(text.contains("million"), F.lit(1_000_000.0))
             .when(text.contains("thousand"), F.lit(1_000.0)).otherwise(F.lit(1.0)))
    return F.when(number != "", number.try_cast("double") * scale)


def clean_date(value: Column) -> Column:
    """``December 19, 1997`` or ``Dec 19, 1997``; anything else is null."""
    text = strip(value)
    return F.coalesce(F.try_to_date(text, "MMMM d, yyyy"), F.try_to_date(text, "MMM d, yyyy"))


def clean_runtime(value: Column) -> Column:
    """Minutes from ``h hr(s).`` and ``m min.`` parts: ``2 hrs. 5 min.`` -> 125."""
    hours = F.regexp_extract(value, r"(\d+)\s*hrs?\b", 1)
    minutes = F.regexp_extract(value, r"(\d+)\s*min", 1)
    total = (F.coalesce(F.nullif(hours, F.lit("")).try_cast("int"), F.lit(0)) * 60
             + F.coalesce(F.nullif(minutes, F.lit("")).try_cast("int"), F.lit(0)))
    return F.when((hours != "") | (minutes != ""), total)


def clean_int(value: Column, noise: str = INT_NOISE) -> Column:
    """Signed integer after dropping thousands separators: ``+16`` -> 16."""
    text = _strip(value, noise)
    return F.when(text.rlike(INTEGER), text.try_cast("int"))


def clean_percent(value: Column, noise: str = PERCENT_NOISE) -> Column:
    """``+34.4%`` -> 0.344."""
    number = _decimal(_strip(value, noise))
    return number * F.lit(0.01)


def clean_chart_int(value: Column) -> Column:
    return clean_int(value, CHART_INT_NOISE)


def clean_chart_percent(value: Column) -> Column:
    return clean_percent(value, CHART_PERCENT_NOISE)


def week_start(range_text: Column, year: Column) -> Column:
    """``Dec 26–Jan 1`` under the year label 1997 -> 1997-12-26."""
    start = strip(F.regexp_replace(range_text, RANGE_CUT, ""))
    text = F.concat(start, F.lit(" "), strip(year))
    return F.coalesce(F.try_to_date(text, "MMM d yyyy"), F.try_to_date(text, "MMMM d yyyy"))
