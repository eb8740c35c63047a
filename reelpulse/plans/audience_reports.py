"""Jobs on the people who talk about films: what they share, when talk surges, and what their tone does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import audience as aud
from reelpulse.plans import flagship as fl
from reelpulse.plans import mention_reports as mr

#: Words that mark praise and blame, unless the caller names others.
PRAISE = ("great", "loved", "best")
BLAME = ("bad", "hated", "worst")


def shared_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two films that the same accounts post about, with the size of the overlap."""
    return aud.shared_audience(mr.tagged(spark, data_dir, ["user_id"]), fl.dictionary(spark, data_dir))


def attention_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days in which talk about each film surged, and the votes gained then and just before."""
    # Written once: it is read for its span and for its rows.
    daily = fl.daily_counts(spark, data_dir).checkpoint()
    return aud.with_vote_gains(aud.surges(daily), mr.catalog_daily_metrics(spark, data_dir))


def tone_vs_votes(spark: SparkSession, data_dir: str, praise: tuple[str, ...] = PRAISE,
                  blame: tuple[str, ...] = BLAME) -> DataFrame:
    """Whether a film's votes follow praise and blame alike, by day."""
    posts = mr.tagged_days(spark, data_dir, [])
    return aud.tone_vs_votes(aud.with_tone(posts, praise, blame), mr.vote_gain_vs_mentions(spark, data_dir))
