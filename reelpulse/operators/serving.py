"""The keyed daily serving table: one row per (moviename, year, month, day).

The table is Parquet, partitioned by (year, month).  An upsert never reads
and overwrites the same files in one step: the merged rows of the touched
partitions are first staged in a fresh folder, then written over exactly
those partitions with dynamic partition overwrite.  Spark's commit protocol
writes new files beside the old ones and swaps partitions only at job
commit, so a run that fails while computing leaves the old table readable.
Within each partition a title's rows sit together in date order, which is
what lookups by title read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.schemas import SERVING
from reelpulse.session import remove_own_folder

SERVING_KEY = ["moviename", "year", "month", "day"]
SERVING_COLUMNS = [f.name for f in SERVING.fields]
PARTITION_COLUMNS = ["year", "month"]


def to_serving(joined: DataFrame, keep_order: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename joined (title, day, metrics) rows to the serving columns; ``keep`` names others that stay."""
    cols = [F.col("title").alias("moviename"),
            F.col("release_date"),
            F.year("day").alias("year"),
            F.month("day").alias("month"),
            F.dayofmonth("day").alias("day"),
            F.col("mentions").cast("long").alias("totaltweets"),
            F.col("popularity").cast("double").alias("popularity"),
            F.col("vote_average").cast("double").alias("voteaverage"),
            F.col("vote_count").cast("long").alias("votecount")]
    if keep_order:
        cols.append(F.col("_order"))
    return joined.select(*cols, *keep)


def to_legacy(rows: DataFrame) -> DataFrame:
    """The legacy serving form: ASCII-only names and integer metrics.

    Stripping can make two titles collide on one key; the row whose catalog
    element was written last wins and counts are not added.  ``rows`` must
    carry the ``_order`` key of their catalog element.
    """
    stripped = (rows
                .withColumn("moviename", F.regexp_replace("moviename", r"[^\x00-\x7F]", ""))
                .withColumn("totaltweets", F.col("totaltweets").cast("int"))
                .withColumn("popularity", F.col("popularity").cast("int"))
                .withColumn("voteaverage", F.col("voteaverage").cast("int"))
                .withColumn("votecount", F.col("votecount").cast("int")))
    payload = [c for c in SERVING_COLUMNS if c not in SERVING_KEY]
    return (stripped
            .groupBy(*SERVING_KEY)
            .agg(F.max_by(F.struct(*payload), F.col("_order")).alias("_row"))
            .select("moviename", "_row.release_date", "year", "month", "day",
                    "_row.totaltweets", "_row.popularity", "_row.voteaverage", "_row.votecount"))


def cluster_series(rows: DataFrame) -> DataFrame:
    """Keep each title's rows together, in date order, for the write."""
    return (rows.repartition("moviename")
            .sortWithinPartitions("moviename", "year", "month", "day"))


def ensure_table(spark: SparkSession, path: str) -> None:
    """Create an empty serving table at ``path`` when none exists."""
    if not table_exists(spark, path):
        (spark.createDataFrame([], SERVING).write
         .partitionBy(*PARTITION_COLUMNS).mode("overwrite").parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SERVING).parquet(path).select(*SERVING_COLUMNS)


def _of_partitions(rows: DataFrame, partitions: DataFrame, how: str) -> DataFrame:
    """``rows`` joined to their partition values, where null equals null."""
    other = partitions.toDF(*(f"_of_{c}" for c in partitions.columns))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in partitions.columns]
    return rows.join(other, same, how)


def merge_by_key(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                 partition_cols: list[str], staging: str, replace: DataFrame | None = None,
                 cluster=None) -> None:
    """Merge ``rows`` into the Parquet table at ``path``, partitioned by
    ``partition_cols``: new rows replace old rows with the same ``keys``.

    With ``replace`` (a DataFrame of partition-column values or other
    columns of ``rows``), every old row matching it is dropped first, so
    recomputed slices are replaced whole even where rows disappeared.
    Only touched partitions are rewritten; one that loses its last row keeps
    an empty file.  The staged copies go to a new
    sub-folder of ``staging`` that this call creates and removes once the
    table write has committed.
    """
    schema = rows.schema
    own = f"{staging}/merge-{uuid.uuid4().hex}"
    # Materialise the new rows once: they feed several steps below.
    rows.write.parquet(f"{own}/new")
    new = spark.read.schema(schema).parquet(f"{own}/new")
    touched = new.select(*partition_cols).distinct()
    if replace is not None:
        touched = touched.unionByName(replace.select(*partition_cols)).distinct()
    if table_exists(spark, path):
        old = (spark.read.schema(schema).parquet(path).select(*schema.names)
               .transform(_of_partitions, touched, "left_semi")
               .join(new.select(*keys), keys, "left_anti"))
        if replace is not None:
            old = old.join(replace, replace.columns, "left_anti")
        merged = new.unionByName(old)
    else:
        merged = new
    merged.write.parquet(f"{own}/merged")
    staged = spark.read.schema(schema).parquet(f"{own}/merged").select(*schema.names)
    (cluster(staged) if cluster else staged).write \
        .mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_cols).parquet(path)
    # An overwrite of partitions passes over those without new rows.
    emptied = _of_partitions(touched, staged.select(*partition_cols).distinct(), "left_anti")
    payload = [f for f in schema.fields if f.name not in partition_cols]
    nothing = spark.createDataFrame([], T.StructType(payload))
    for row in emptied.collect():
        nothing.write.mode("overwrite").parquet("/".join([path, *(f"{c}={row[c]}" for c in partition_cols)]))
    remove_own_folder(spark, own)


def upsert(spark: SparkSession, rows: DataFrame, path: str, staging: str,
           replace_days: DataFrame | None = None) -> None:
    """Merge ``rows`` into the serving table at ``path`` by key.

    New rows replace old ones with the same key; old rows of other keys stay
    as they are; nothing is added up, so running it twice changes nothing.
    With ``replace_days`` (year, month, day rows), old rows of those days
    are dropped first.  ``staging`` must be a fresh folder of this run.
    """
    if not table_exists(spark, path):
        # A new table: nothing to merge with, so one clustered write suffices.
        (cluster_series(rows.select(*SERVING_COLUMNS)).write
         .partitionBy(*PARTITION_COLUMNS).mode("overwrite").parquet(path))
        return
    merge_by_key(spark, rows.select(*SERVING_COLUMNS), path, SERVING_KEY, PARTITION_COLUMNS,
                 staging, replace=replace_days, cluster=cluster_series)


def title_series(serving: DataFrame, title: str, first_day: str, last_day: str) -> DataFrame:
    """One title's daily rows over an inclusive date range, by day."""
    day_date = F.make_date("year", "month", "day")
    return (serving.where((F.col("moviename") == F.lit(title))
                          & day_date.between(F.lit(first_day).cast("date"),
                                             F.lit(last_day).cast("date")))
            .select(day_date.alias("day_date"), "totaltweets", "popularity",
                    "voteaverage", "votecount"))


def reconcile(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """How each key of two versions of the serving table compares.

    ``missing`` rows are only expected and ``orphan`` rows only stored;
    ``stale`` rows differ in some value, where null equals only null.
    """
    values = [c for c in SERVING_COLUMNS if c not in SERVING_KEY]
    sides = [rows.select(*SERVING_KEY, F.struct(*values).alias(name)) for rows, name in ((stored, "stored"), (expected, "expected"))]
    state = (F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "orphan")
             .when(F.col("stored").eqNullSafe(F.col("expected")), "current").otherwise("stale"))
    return (sides[0].join(sides[1], SERVING_KEY, "full")
            .select(*SERVING_KEY, state.alias("state"), F.col("stored.totaltweets").alias("stored_tweets"),
                    F.col("expected.totaltweets").alias("expected_tweets")))


def chart_series(serving: DataFrame) -> DataFrame:
    """Per title: its ``days`` in order, and its ``tweets``, ``votes`` and ``averages`` on them.

    Rows that are no calendar date are left out.  The calendar bounds the
    length of a series.
    """
    day = F.concat(F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("-"), F.col("month").cast("string"), F.lit("-"),
                   F.col("day").cast("string")).try_cast("date")
    rows = serving.select("moviename", F.struct(day.alias("day"), "totaltweets", "votecount", "voteaverage").alias("row"))
    return (rows.where(F.col("row.day").isNotNull()).groupBy("moviename")
            .agg(F.array_sort(F.collect_list("row")).alias("rows"))
            .select("moviename", F.col("rows.day").alias("days"), F.col("rows.totaltweets").alias("tweets"),
                    F.col("rows.votecount").alias("votes"), F.col("rows.voteaverage").alias("averages")))
