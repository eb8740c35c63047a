"""The nightly job: one lasting serving table, extended by every night's run.

A start of the job lands the messages that arrived since the last one, works
out which nights are due, and computes them together.  A night sees only the
messages and snapshot lines that had arrived by then, and gives the rows of the
latest snapshot day.  What each night gave is kept in the run log, a table by
night; the serving table holds, for every key, the row of the latest night.
So a repeated night replaces its own rows only, and a start that was broken off
is made good by the next.

Post text is read once per night that is due, and only that of the night's
day.  Whatever a night adds up is grouped by the set of titles that a post
names, since titles are ranked anew each night.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions.dates import post_day
from reelpulse.operators import catalog as cat
from reelpulse.operators import mentions as men
from reelpulse.operators import serving as srv
from reelpulse.schemas import SERVING
from reelpulse.sources import messages as msg
from reelpulse.sources import snapshots as snap
from reelpulse.streaming import jobs as st

#: Time of day of a run, UTC.
RUN_TIME = "01:44"


def night_of(arrived: Column) -> Column:
    """The date of the first run after a time."""
    return F.date_add(F.to_date(arrived - F.expr(f"INTERVAL '{RUN_TIME}' HOUR TO MINUTE")), 1)


def _land(batch: DataFrame, batch_id: int, archive: str, keys: str, arrivals: str) -> None:
    """Keep the batch's posts by day, each message once, and the nights its messages fall in."""
    nights = batch.agg(F.min(night_of(F.col("received_at"))).alias("first"), F.max(night_of(F.col("received_at"))).alias("last"))
    nights.write.mode("overwrite").parquet(f"{arrivals}/batch_id={batch_id}")
    # A replay may be in the same batch: the first delivery tells when the message was there.
    first = (batch.groupBy(*st.MESSAGE_KEY).agg(F.min(F.struct("received_at", "value")).alias("m"))
             .select(*st.MESSAGE_KEY, "m.*"))
    fresh = st.new_messages(first, batch_id, keys)
    (msg.read_posts(fresh, keep=(*st.MESSAGE_KEY, "received_at"))
     .select(*st.MESSAGE_KEY, night_of(F.col("received_at")).alias("night"), "text",
             post_day(F.col("created_at")).alias("day"), F.lit(batch_id).alias("batch_id"))
     .where(F.col("text").isNotNull() & F.col("day").isNotNull())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(archive))
    st.remember_messages(fresh, batch_id, keys)


def _days_by_night(lines: DataFrame, first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Each night from ``first`` to ``last`` with the day of the latest snapshot that had arrived.

    Nights before the first snapshot are left out.  One row per night with new
    snapshots comes to the driver, so the calendar bounds them.
    """
    taken = F.to_date(snap.sentinel_time(F.element_at("elements", -1).getField("date")))
    rows = (snap.parsed_arrays(lines).where("has_sentinel").groupBy("night").agg(F.max(taken).alias("day"))
            .where(F.col("day").isNotNull()).collect())
    nights = (first + dt.timedelta(n) for n in range((last - first).days + 1))
    found = [(night, max((r["day"] for r in rows if r["night"] <= night), default=None)) for night in nights]
    return [(night, day) for night, day in found if day]


def _catalog_by_night(elements: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per night and title: its ``priority`` and its latest metrics, as known that night."""
    # What had arrived before the first night is one reading.
    known = (cat.named_elements(elements)
             .groupBy(F.greatest("night", F.lit(first)).alias("seen"), F.col("original_title").alias("title"))
             .agg(F.min(cat.order_key()).alias("appeared"),
                  F.max_by(F.struct(cat.order_key().alias("order"), *cat.METRICS), cat.order_key()).alias("m"))
             .where(F.col("seen") <= F.lit(last)))
    return (known.withColumn("night", F.explode(F.sequence("seen", F.lit(last)))).groupBy("night", "title")
            .agg(F.min("appeared").alias("appeared"), F.max_by("m", "m.order").alias("m"))
            .select("night", "title", F.struct("appeared", "title").alias("priority"), *(f"m.{c}" for c in cat.METRICS)))


def _rows_of_nights(posts: DataFrame, elements: DataFrame, due: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """The serving rows of every due night, with ``night``."""
    spark = posts.sparkSession
    nights = spark.createDataFrame(due, "run date, day date")
    catalog = _catalog_by_night(elements, due[0][0], due[-1][0]).checkpoint()
    seen = posts.where(F.col("day").isin(sorted({day for _, day in due}))).select("day", "night", "text")
    sets = (men.with_all_titles(seen, men.title_dictionary(elements))
            .groupBy("day", "night", "titles").agg(F.count("*").alias("n")))
    # One row per set of titles and night; of each set, the title ranked first that night counts.
    asked = (sets.join(F.broadcast(nights), "day").where(F.col("night") <= F.col("run"))
             .groupBy("run", "day", "titles").agg(F.sum("n").alias("n")))
    counts = (asked.withColumn("title", F.explode("titles"))
              .join(catalog.select(F.col("night").alias("run"), "title", "priority"), ["run", "title"])
              .groupBy("run", "day", "titles", "n").agg(F.min_by("title", "priority").alias("title"))
              .groupBy("run", "day", "title").agg(F.sum("n").alias("mentions")))
    joined = counts.withColumnRenamed("run", "night").join(catalog.drop("priority"), ["night", "title"])
    return srv.to_serving(joined, keep=("night",))


def run_due_nights(spark: SparkSession, lines: DataFrame, table: str, work: str) -> None:
    """Run every night since the last one in the log, that one included, on what has landed.

    ``lines`` has ``snapshot_id``, ``feed``, ``value`` and ``landed_at``.
    """
    lines = lines.withColumn("night", night_of(F.col("landed_at"))).drop("landed_at")
    spans = lines.agg(F.min("night").alias("first"), F.max("night").alias("last"))
    if srv.table_exists(spark, f"{work}/arrivals"):
        spans = spans.union(spark.read.schema("first date, last date").parquet(f"{work}/arrivals").select("first", "last"))
    span = spans.agg(F.min("first").alias("first"), F.max("last").alias("last")).first()
    log, log_schema = f"{work}/runs", T.StructType([*SERVING.fields, T.StructField("night", T.DateType())])
    runs = spark.read.schema(log_schema)
    done = runs.parquet(log).agg(F.max("night")).first()[0] if srv.table_exists(spark, log) else None
    due = _days_by_night(lines, done or span["first"], span["last"]) if span["last"] else []
    if not due:
        srv.ensure_table(spark, table)
        return
    elements = (snap.stamp_snapshots(lines.select("snapshot_id", "feed", "value"))
                .join(lines.select("snapshot_id", "night"), "snapshot_id").checkpoint())
    archive = f"{work}/posts"
    posts = (spark.read.schema("night date, text string, day date, batch_id bigint").parquet(archive)
             if srv.table_exists(spark, archive) else spark.createDataFrame([], "night date, text string, day date"))
    # A row without a name says that the night was run, whatever it gave.
    marks = spark.createDataFrame([(night,) for night, _ in due], "night date")
    (_rows_of_nights(posts, elements, due).unionByName(marks, allowMissingColumns=True).repartition("night")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("night").parquet(log))
    days = spark.createDataFrame([(d.year, d.month, d.day) for d in sorted({day for _, day in due})],
                                 "year int, month int, day int")
    latest = (runs.parquet(log).where(F.col("moviename").isNotNull()).join(F.broadcast(days), ["year", "month", "day"], "left_semi")
              .groupBy(*srv.SERVING_KEY)
              .agg(F.max_by(F.struct(*(c for c in srv.SERVING_COLUMNS if c not in srv.SERVING_KEY)), "night").alias("row"))
              .select(*srv.SERVING_KEY, "row.*"))
    srv.upsert(spark, latest, table, f"{work}/staging", replace_days=days)


def start(messages: DataFrame, lines: DataFrame, table: str, work: str) -> None:
    """Land what is new of the stream ``messages`` and run the nights that are due.

    The serving table at ``table`` is created if missing.  ``work`` keeps the
    landed posts, the run log and the stream's checkpoint from one start to
    the next.
    """
    (messages.select(*st.MESSAGE_KEY, "received_at", "value").writeStream
     .foreachBatch(lambda batch, batch_id: _land(batch, batch_id, f"{work}/posts", f"{work}/keys", f"{work}/arrivals"))
     .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    run_due_nights(messages.sparkSession, lines, table, work)
