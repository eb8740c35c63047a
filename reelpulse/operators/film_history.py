"""What crawls overwrite: the values that each film's box-office facts had, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators import pages as pg


def film_facts(pages: DataFrame) -> DataFrame:
    """The facts of every good fetch of a film's own summary page.

    One row per ``page_id`` and ``fact_key``, with ``title_id``, ``fetched_at``
    and ``fact_value``.
    """
    title_id = F.regexp_extract("url", r"[?&]id=(.*)\.htm$", 1)
    own = (pg.ok_pages(pages, "summary").withColumn("title_id", title_id)
           .where(F.col("url") == pg.summary_url(F.col("title_id")))
           .select("title_id", "fetched_at", "page_id", "html", "kind"))
    return (pg.parts(own).where("has_center")
            .select("title_id", "fetched_at", "page_id",
                    F.explode(pg.last_value_map(pg.fact_entries())).alias("fact_key", "fact_value")))


def fact_history(facts: DataFrame) -> DataFrame:
    """Each value of a film's fact with the span of fetches that show it.

    ``valid_to`` is the time of the first fetch that no longer shows the
    value; it is null for what the film's last fetch shows.  Of fetches made at
    the same time, the one with the largest ``page_id`` counts.
    """
    by_time = Window.partitionBy("title_id").orderBy("fetched_at")
    fetches = (facts.groupBy("title_id", "fetched_at").agg(F.max("page_id").alias("page_id"))
               .select("title_id", "page_id", F.row_number().over(by_time).alias("n"),
                       F.lead("fetched_at").over(by_time).alias("next_at")))
    # In an unbroken run, the number of the fetch and the number of the showing grow alike.
    same = Window.partitionBy("title_id", "fact_key", "fact_value").orderBy("n")
    return (facts.join(fetches, ["title_id", "page_id"])
            .withColumn("run", F.col("n") - F.row_number().over(same))
            .groupBy("title_id", "fact_key", "fact_value", "run")
            .agg(F.min("fetched_at").alias("valid_from"), F.max_by("next_at", "n").alias("valid_to"))
            .select("title_id", "fact_key", "valid_from", "valid_to", "fact_value"))
