"""Jobs over tagged posts and daily mention counts: rankings, rolling and
share reports, engagement, vote-gain relations and approximate summaries.

Every job reads the whole posts and catalog tables; tagging runs once per
job inside the post scan stage, and only aggregated rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import analytics as an
from reelpulse.operators import catalog as cat
from reelpulse.operators import influence as inf
from reelpulse.operators import mentions as men
from reelpulse.operators import posts as pst
from reelpulse.plans import flagship as fl
from reelpulse.session import run_folder
from reelpulse.sources.tables import load

# Post columns by name, flattening the author fields the reports use.
POST_FIELDS = {
    "id": "id",
    "created_at": "created_at",
    "text": "text",
    "lang": "lang",
    "favorite_count": "favorite_count",
    "retweet_count": "retweet_count",
    "retweeted_status_id": "retweeted_status_id",
    "urls": "urls",
    "user_id": "user.id",
    "screen_name": "user.screen_name",
    "followers_count": "user.followers_count",
}


def tagged(spark: SparkSession, data_dir: str, fields: list[str],
           keep_untagged: bool = False) -> DataFrame:
    """Tagged posts with the named fields (text always included)."""
    names = list(dict.fromkeys(fields + ["text"]))
    posts = load(spark, data_dir, "posts").select(*[F.col(POST_FIELDS[n]).alias(n) for n in names])
    return men.tag_mentions(posts, fl.dictionary(spark, data_dir), keep_untagged=keep_untagged)


def tagged_days(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """Tagged posts whose post time gives a UTC day, with that ``day``."""
    rows = tagged(spark, data_dir, fields + ["created_at"])
    return men.with_post_day(rows).where(F.col("day").isNotNull())


def title_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles ranked by first appearance in the snapshot archive."""
    return fl.dictionary(spark, data_dir)


def tag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post naming a catalog title, with the best-ranked title it names."""
    return tagged(spark, data_dir, ["id", "created_at"]).select("id", "created_at", "title")


def daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged posts per title and UTC day, before any join to the catalog."""
    return fl.daily_counts(spark, data_dir).select("day", "title", "mentions")


def catalog_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog reading per title and day: the last element seen that day."""
    return cat.catalog_daily_metrics(fl.catalog_elements(spark, data_dir))


def top_titles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most-mentioned titles of each day."""
    return an.top_titles_daily(fl.daily_counts(spark, data_dir), 5)


def rolling_mentions_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and day, mentions over the seven days ending that day."""
    return an.rolling_mentions(fl.daily_counts(spark, data_dir), 7)


def mention_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's share of all tagged posts of the day."""
    return an.mention_share(fl.daily_counts(spark, data_dir))


def vote_gain_vs_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and catalog day: the vote-count gain beside the mention count."""
    metrics = cat.catalog_daily_metrics(fl.catalog_elements(spark, data_dir))
    return an.vote_gain_vs_mentions(metrics, fl.daily_counts(spark, data_dir))


def mention_vote_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: least-squares line of daily vote gain on daily mentions."""
    rows = vote_gain_vs_mentions(spark, data_dir).where(F.col("vote_gain").isNotNull())
    return an.regression(rows, "title", "mentions", "vote_gain", min_n=3)


def mention_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: Pearson correlation of daily mentions and daily vote count."""
    rows = fl.mentions_vs_success_rows(spark, data_dir).where(F.col("votecount").isNotNull())
    return an.pearson(rows.withColumnRenamed("moviename", "title"), "title",
                      "totaltweets", "votecount").withColumnRenamed("title", "moviename")


def release_window_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of each title by days before or after its release date."""
    release = cat.latest_reading(fl.catalog_elements(spark, data_dir))
    return an.release_window(fl.daily_counts(spark, data_dir), release)


def untagged_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: posts read, posts naming a catalog title, and the untagged share."""
    rows = men.with_post_day(tagged(spark, data_dir, ["created_at"], keep_untagged=True))
    return an.untagged_share(rows)


def engagement_by_title_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and day: posts, favourites, retweets, follower reach, authors."""
    rows = tagged_days(spark, data_dir, ["favorite_count", "retweet_count", "followers_count",
                                         "user_id"])
    return an.engagement(rows)


def top_posters_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, the three accounts that posted about it most."""
    return an.top_posters(tagged(spark, data_dir, ["id", "user_id", "screen_name"]), 3)


def mentions_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and day, tagged posts split by declared language."""
    return (tagged_days(spark, data_dir, ["lang"])
            .groupBy("title", "day", "lang").agg(F.count("*").alias("mentions")))


def approx_distinct_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct accounts posting about each title per day."""
    return an.approx_distinct_authors(tagged_days(spark, data_dir, ["user_id"]))


def approx_mention_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each title's daily mentions."""
    return an.approx_quantiles(fl.daily_counts(spark, data_dir))


def retweet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and retweeting account, its latest retweet's links.

    Written keyed by (moviename, userid) with a title's rows together and
    accounts descending; returns the table as read back.
    """
    rows = pst.retweet_table(tagged(spark, data_dir, ["id", "user_id", "retweeted_status_id",
                                                      "urls"]))
    path = f"{run_folder(spark, 'retweet_table')}/retweets"
    pst.cluster_retweets(rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles entering and leaving each feed between consecutive snapshot days."""
    return cat.catalog_churn(fl.catalog_elements(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, titles the now-playing and upcoming feeds share."""
    return cat.feed_overlap(fl.catalog_elements(spark, data_dir))


# Lags, in days, between mentions and the vote gain they may lead.
LAGS = range(1, 8)


def mention_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and lag of 1-7 days: Pearson correlation of a day's mentions
    with the vote gain ``lag`` days later - whether attention leads success."""
    gains = vote_gain_vs_mentions(spark, data_dir)
    later = gains.where(F.col("vote_gain").isNotNull()).select(
        "title", F.col("day").alias("_later"), F.col("vote_gain").alias("_gain"))
    lags = gains.select("title", "day", "mentions",
                        F.explode(F.array(*[F.lit(n) for n in LAGS])).alias("lag"))
    pairs = lags.join(later, (lags["title"] == later["title"])
                      & (F.date_add(lags["day"], lags["lag"]) == later["_later"])) \
        .select(lags["title"], "lag", "mentions", "_gain")
    return (an.pearson(pairs.withColumn("_key", F.struct("title", "lag")), "_key",
                       "mentions", "_gain")
            .select("_key.title", F.col("_key.lag").cast("int").alias("lag"),
                    F.col("n_days").alias("n"), "r"))


def contested_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a post counted for one title also names another."""
    return men.contested_mentions(load(spark, data_dir, "posts"), fl.dictionary(spark, data_dir))


def influential_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by how their posts about films are retweeted, and by whom."""
    posts = load(spark, data_dir, "posts").select("id", F.col("user.id").alias("user_id"), "retweeted_status_id", "text")
    retweets = posts.where(F.col("retweeted_status_id").isNotNull() & F.col("user_id").isNotNull())
    return inf.influence(inf.retweet_weights(men.tag_mentions(retweets, fl.dictionary(spark, data_dir)), posts))
