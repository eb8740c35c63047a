"""Reports over daily mention counts and tagged posts.

All inputs here are already aggregated to at most one row per title and day
(bounded by titles x days) except the tagged posts, which are aggregated
partially on the map side before any shuffle.  Per-group rankings over
unbounded groups (accounts per title) first keep a local top-k inside
hash buckets, so no single task ever sorts a hot title's whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.dates import iso_date

# Buckets used to split a hot group before a per-group top-k.
TOP_K_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread: Column | None = None, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties already broken).

    With ``spread``, each group is first cut to its local top-k inside
    hash buckets of ``spread``; the final ranking then sorts at most
    ``k * TOP_K_BUCKETS`` rows per group.
    """
    if spread is not None:
        local = Window.partitionBy(*group, "_b").orderBy(*order)
        df = (df.withColumn("_b", F.pmod(F.hash(spread), F.lit(TOP_K_BUCKETS)))
              .withColumn("_local", F.row_number().over(local))
              .where(F.col("_local") <= k).drop("_local", "_b"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(final).cast("int"))
            .where(F.col(rank_name) <= k))


def top_titles_daily(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-mentioned titles of each day (ties by title)."""
    ranked = top_k_per_group(daily, ["day"], [F.desc("mentions"), F.asc("title")], k)
    return ranked.select("day", "rank", "title", "mentions")


def day_number(day: Column) -> Column:
    return F.unix_date(day)


def rolling_mentions(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per title and day present: mentions over the ``days`` days ending that day."""
    w = (Window.partitionBy("title").orderBy(day_number(F.col("day")))
         .rangeBetween(-(days - 1), 0))
    return daily.select("title", "day",
                        F.sum("mentions").over(w).cast("long").alias(f"mentions_{days}d"),
                        F.count("*").over(w).cast("int").alias("days_active"))


def mention_share(daily: DataFrame) -> DataFrame:
    """Each title's share of the day's tagged posts."""
    total = F.sum("mentions").over(Window.partitionBy("day"))
    return daily.select("day", "title", "mentions",
                        (F.col("mentions") / total).cast("double").alias("share"))


def vote_gain_vs_mentions(metrics: DataFrame, daily: DataFrame) -> DataFrame:
    """Per catalog reading: the day's vote-count gain and mention count."""
    prev = metrics.select("title", F.date_add("day", 1).alias("day"),
                          F.col("vote_count").alias("_prev_votes"))
    return (metrics.join(daily, ["title", "day"], "left")
            .join(prev, ["title", "day"], "left")
            .select("title", "day",
                    F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"),
                    "vote_count",
                    (F.col("vote_count") - F.col("_prev_votes")).cast("long").alias("vote_gain"),
                    "popularity"))


def regression(rows: DataFrame, group: str, x: str, y: str, min_n: int = 3) -> DataFrame:
    """Per group: ordinary least squares of ``y`` on ``x``.

    Slope and intercept are null when ``x`` is constant; r2 is null when
    ``y`` is constant.
    """
    fit = (rows.groupBy(group)
           .agg(F.count("*").alias("n"), varies(x, y).alias("_x_varies"), varies(y, x).alias("_y_varies"),
                F.covar_samp(x, y).alias("_cxy"), F.var_samp(x).alias("_vx"),
                F.var_samp(y).alias("_vy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
           .where(F.col("n") >= min_n))
    slope = F.when(F.col("_x_varies"), F.col("_cxy") / F.col("_vx"))
    r2 = F.when(F.col("_x_varies") & F.col("_y_varies"),
                F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return fit.select(group, F.col("n").cast("long").alias("n"),
                      slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      r2.alias("r2"))


def varies(x: str, y: str) -> Column:
    """Aggregate: whether ``x`` takes two values where ``y`` is known.

    A variance cannot tell: rounding leaves a trace of one in constant values.
    """
    known = F.when(F.col(y).isNotNull(), F.col(x))
    return F.min(known) < F.max(known)


def correlation(x: str, y: str) -> Column:
    """Aggregate: sample Pearson correlation, null when either side is constant."""
    return F.when(varies(x, y) & varies(y, x), F.covar_samp(x, y) / (F.stddev_samp(x) * F.stddev_samp(y)))


def pearson(rows: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Per group: sample Pearson correlation; null below two rows or when constant."""
    return rows.groupBy(group).agg(F.count("*").cast("long").alias("n_days"), correlation(x, y).alias("r"))


def release_window(daily: DataFrame, release: DataFrame) -> DataFrame:
    """Mentions by days before (negative) or after each title's release date."""
    dated = release.select("title", iso_date(F.col("release_date")).alias("_release")) \
                   .where(F.col("_release").isNotNull())
    return (daily.join(dated, "title")
            .groupBy("title", F.datediff("day", "_release").cast("int").alias("offset_days"))
            .agg(F.sum("mentions").cast("long").alias("mentions")))


def untagged_share(posts_tagged: DataFrame) -> DataFrame:
    """Per day: posts read, posts tagged and the untagged share."""
    return (posts_tagged
            .where(F.col("text").isNotNull() & F.col("day").isNotNull())
            .groupBy("day")
            .agg(F.count("*").alias("posts"), F.count("title").alias("tagged"))
            .select("day", "posts", "tagged",
                    ((F.col("posts") - F.col("tagged")) / F.col("posts")).alias("untagged_share")))


def engagement(tagged_days: DataFrame) -> DataFrame:
    """Per title and day: posts, favourites, retweets, follower reach and authors."""
    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return (tagged_days.groupBy("title", "day")
            .agg(F.count("*").alias("posts"), total("favorite_count").alias("favorites"),
                 total("retweet_count").alias("retweets"),
                 total("followers_count").alias("reach"),
                 F.count_distinct("user_id").alias("authors")))


def top_posters(tagged: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` accounts that posted most about each title."""
    per_user = (tagged.where(F.col("user_id").isNotNull())
                .groupBy("title", "user_id")
                .agg(F.count("*").alias("posts"),
                     F.max_by("screen_name", "id").alias("screen_name")))
    ranked = top_k_per_group(per_user, ["title"], [F.desc("posts"), F.asc("user_id")], k,
                             spread=F.col("user_id"))
    return ranked.select("title", "rank", "user_id", "screen_name", "posts")


def approx_distinct_authors(tagged_days: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per title and day (HyperLogLog++)."""
    return (tagged_days.where(F.col("user_id").isNotNull())
            .groupBy("title", "day")
            .agg(F.least(F.approx_count_distinct("user_id", rsd), F.count("*"))
                 .cast("long").alias("authors")))


def approx_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each title's daily mentions."""
    q = F.percentile_approx("mentions", [0.5, 0.9], accuracy)
    return (daily.groupBy("title")
            .agg(F.count("*").cast("long").alias("n_days"), q.alias("_q"))
            .select("title", "n_days", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))
