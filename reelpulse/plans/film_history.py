"""The lasting history of box-office facts, extended by every crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import film_history as fh
from reelpulse.operators import serving as srv
from reelpulse.session import run_folder
from reelpulse.sources.tables import load

#: Folders that the films are spread over; a crawl rewrites those of its films.
BUCKETS = 64


def _bucket() -> Column:
    return F.pmod(F.hash("title_id"), F.lit(BUCKETS)).alias("bucket")


def film_fact_history(spark: SparkSession, data_dir: str, table: str | None = None, work: str | None = None) -> DataFrame:
    """The values that each film's box-office facts had over time.

    ``table`` is the history; ``work`` keeps the facts of every fetch, so that
    pages of a later crawl, or of one that was missed, extend the same table.
    Pages that were read before change nothing.
    """
    run = run_folder(spark, "film_fact_history")
    table, work = table or f"{run}/history", work or f"{run}/work"
    facts = fh.film_facts(load(spark, data_dir, "boxoffice_pages")).select("*", _bucket()).checkpoint()
    srv.merge_by_key(spark, facts, f"{work}/facts", ["page_id", "fact_key"], ["bucket"], f"{run}/staging")
    films = facts.select("bucket", "title_id").distinct()
    known = spark.read.schema(facts.schema).parquet(f"{work}/facts").join(films, ["bucket", "title_id"], "left_semi")
    history = fh.fact_history(known)
    srv.merge_by_key(spark, history.select("*", _bucket()), table, ["title_id", "fact_key", "valid_from"], ["bucket"],
                     f"{run}/staging", replace=films)
    return spark.read.schema(history.schema).parquet(table).select(*history.columns)
