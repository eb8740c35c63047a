"""Jobs on the stored serving table: its audit against the archive, and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import serving as srv
from reelpulse.plans import flagship as fl
from reelpulse.sources.tables import load


def reconcile_title_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of the stored table as current, stale, orphan or missing."""
    return srv.reconcile(load(spark, data_dir, "title_days"), fl.mentions_vs_success_rows(spark, data_dir))


def chart_stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title's stored mention and vote series, for charting."""
    return srv.chart_series(load(spark, data_dir, "title_days"))
