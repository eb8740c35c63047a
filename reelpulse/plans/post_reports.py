"""Jobs over the status archive: repeats, deletions, the subscription
filter, unreadable post times, reply threads and a next-day vote model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import posts as pst
from reelpulse.plans import flagship as fl
from reelpulse.plans import mention_reports as mr
from reelpulse.session import run_folder
from reelpulse.sources.tables import load


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status id: how many rows carry it and its highest engagement counts."""
    posts = load(spark, data_dir, "posts").select("id", "favorite_count", "retweet_count")
    return pst.dedupe_report(posts)


def apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status archive without every status a deletion notice names."""
    return pst.apply_deletions(load(spark, data_dir, "posts"))


def filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts located inside the subscription's bounding box."""
    return pst.filter_posts(load(spark, data_dir, "posts"))


def post_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses whose post time cannot be read, with the reason.

    Accepted and quarantined statuses are written side by side; the
    quarantined ones are returned as read back.
    """
    work = run_folder(spark, "post_time_quarantine")
    split = pst.split_post_times(load(spark, data_dir, "posts").select("id", "created_at"))
    (split.withColumn("accepted", F.col("reason").isNull())
     .write.partitionBy("accepted").mode("overwrite").parquet(work))
    return (spark.read.schema("id BIGINT, created_at STRING, reason STRING, accepted BOOLEAN")
            .parquet(work).where(~F.col("accepted"))
            .select("id", "created_at", "reason"))


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reply: its thread's first status in the archive, and the depth."""
    posts = load(spark, data_dir, "posts").select("id", "in_reply_to_status_id")
    return pst.reply_thread_roots(posts)


# Share of catalog days used for training; later days are held out.
TRAIN_SHARE = 0.75
FEATURES = ["mentions", "mentions_7d", "popularity", "vote_count", "vote_gain"]


def vote_gain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and catalog day: recent mentions and metrics, and the next
    day's vote gain as the label."""
    gains = mr.vote_gain_vs_mentions(spark, data_dir)
    # A day's posts count for it and the six days after, so days without posts have a sum too.
    rolling = (fl.daily_counts(spark, data_dir)
               .select("title", "mentions", F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"))
               .groupBy("title", "day").agg(F.sum("mentions").alias("mentions_7d")))
    label = gains.select("title", F.date_sub("day", 1).alias("day"),
                         F.col("vote_gain").alias("label"))
    return (gains.join(rolling.select("title", "day", "mentions_7d"), ["title", "day"], "left")
            .join(label, ["title", "day"])
            .fillna(0, ["mentions_7d"])
            .where(F.col("label").isNotNull() & F.col("vote_gain").isNotNull()
                   & F.col("popularity").isNotNull() & F.col("vote_count").isNotNull())
            .select("title", "day", *[F.col(c).cast("double") for c in FEATURES],
                    F.col("label").cast("double")))


def predict_vote_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model of next-day vote gain on past days, score later days.

    Days before the cut (the first ``TRAIN_SHARE`` of the catalog's day
    span) train the model; every later day is held out and scored.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = vote_gain_features(spark, data_dir).checkpoint()
    span = rows.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    cut = span.select(F.date_add("first", (F.datediff("last", "first") * TRAIN_SHARE)
                                 .cast("int")).alias("cut"))
    # One small aggregate decides the cut day; both sides then filter on it.
    cut_day = cut.first()["cut"]
    train = rows.where(F.col("day") <= F.lit(cut_day))
    held_out = rows.where(F.col("day") > F.lit(cut_day))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0),
    ]).fit(train)
    return (model.transform(held_out)
            .select("title", "day", F.col("label").alias("vote_gain_next"),
                    F.col("prediction").alias("predicted")))
