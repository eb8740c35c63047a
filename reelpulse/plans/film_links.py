"""Jobs that link catalog titles, and the talk about them, to box-office films."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.dates import iso_date
from reelpulse.operators import catalog as cat
from reelpulse.operators import pages as pg
from reelpulse.plans import flagship as fl
from reelpulse.plans import page_jobs as pj
from reelpulse.session import run_folder, ship_package


def plain_name(name: str | None) -> str | None:
    """The letters and decimal digits of a name, without accents and in lower case; null if it has none."""
    if name is None:
        return None
    bare = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
    return "".join(c for c in bare.lower() if c.isalpha() or c.isdecimal()) or None


def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def with_plain_names(table: DataFrame, column: str) -> DataFrame:
    """``table`` with ``plain``, worked out once for each distinct name."""
    ship_package(table.sparkSession)
    plain = F.pandas_udf(_plain_names, "string")
    names = table.select(column).where(F.col(column).isNotNull()).distinct().withColumn("plain", plain(column))
    return table.join(names, column, "left")


def link_titles(titles: DataFrame, films: DataFrame) -> DataFrame:
    """Each catalog title with every film whose name is the same but for spelling.

    ``titles`` has ``title`` and ``released`` (a date), ``films`` has
    ``title_id``, ``film_name`` and ``opened``.  A title without a film has
    one row with nulls.
    """
    named = with_plain_names(films, "film_name").where(F.col("plain").isNotNull())
    return (with_plain_names(titles, "title").join(named, "plain", "left")
            .select("title", "title_id", "film_name", (F.col("title") == F.col("film_name")).alias("exact"),
                    F.abs(F.datediff("opened", "released")).alias("days_apart")))


def link_catalog_to_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which box-office films each catalog title may stand for."""
    elements = fl.catalog_elements(spark, data_dir)
    titles = cat.latest_reading(elements).select("title", iso_date(F.col("release_date")).alias("released"))
    opened = pj.box_office_summaries(spark, data_dir).select("title_id", F.col("release_date").alias("opened"))
    films = pj.title_index(spark, data_dir).withColumnRenamed("name", "film_name").join(opened, "title_id", "left")
    return link_titles(titles, films)


#: Days before the opening whose mentions are counted.
BUZZ_DAYS = 7


def opening_buzz(openings: DataFrame, daily: DataFrame) -> DataFrame:
    """``openings`` (``title``, ``opening_week``, ...) with ``mentions_before``: those of the week before.

    ``daily`` has ``title``, ``day`` and ``mentions``.  Films whose week is
    not wholly within the days of ``daily`` are left out.
    """
    # Two dates; everything else stays distributed.
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    known = openings.where((F.date_sub("opening_week", BUZZ_DAYS) >= F.lit(span["first"]))
                           & (F.date_sub("opening_week", 1) <= F.lit(span["last"])))
    # A day's mentions count for the openings of the seven days after it.
    before = (daily.select("title", "mentions", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", BUZZ_DAYS)))
                           .alias("opening_week"))
              .groupBy("title", "opening_week").agg(F.sum("mentions").alias("mentions_before")))
    return known.join(before, ["title", "opening_week"], "left").fillna(0, ["mentions_before"])


def opening_buzz_vs_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions in the week before a film opened, beside its opening and worldwide gross.

    The table is written to a ``films`` folder of the run; the number of films
    with an opening gross and Pearson's r are observed in the same pass and
    written to ``summary`` beside it.
    """
    weekly = pg.weekly_rows(pj.detail_parts(spark, data_dir, "weekly", latest=True))
    openings = (weekly.where((F.col("week_number") == 1) & F.col("week").isNotNull())
                .select("title_id", F.regexp_replace("title", r" \(\d{4}\)$", "").alias("title"),
                        F.col("week").alias("opening_week"), F.col("gross").alias("opening_gross"))
                .join(fl.dictionary(spark, data_dir).select("title"), "title", "left_semi"))
    # Written once: its span is read before its rows.
    daily = fl.daily_counts(spark, data_dir).checkpoint()
    worldwide = pj.box_office_summaries(spark, data_dir).select("title_id", "worldwide")
    rows = (opening_buzz(openings, daily).join(worldwide, "title_id", "left")
            .select("title_id", "title", "opening_week", "mentions_before", "opening_gross", "worldwide"))
    folder = run_folder(spark, "opening_buzz_vs_gross")
    seen = Observation("opening_buzz")
    gross = F.col("opening_gross")
    talk = F.when(gross.isNotNull(), F.col("mentions_before")).cast("double")
    measured = rows.observe(seen, F.count("opening_gross").alias("n"), F.corr(talk, gross).alias("r"),
                            F.min(talk).alias("least"), F.max(talk).alias("most"),
                            F.min(gross).alias("lowest"), F.max(gross).alias("highest"))
    measured.write.parquet(f"{folder}/films")
    found = seen.get
    varied = found["n"] > 1 and found["least"] != found["most"] and found["lowest"] != found["highest"]
    (spark.createDataFrame([(found["n"], found["r"] if varied else None)], "n bigint, r double")
     .coalesce(1).write.json(f"{folder}/summary"))
    return spark.read.schema(rows.schema).parquet(f"{folder}/films")
