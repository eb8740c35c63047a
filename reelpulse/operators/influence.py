"""Which accounts drive talk: scores that flow along retweets.

An account passes its score on to the authors it retweets, in proportion to how
often it does, and 15 percent of all score is spread evenly.  Accounts that
retweet nobody spread theirs evenly too.  Both even parts are the same for
everyone, so scores are in proportion to the sum of all flows that start with
one unit per account and lose 15 percent a step.  Flows end at accounts that
retweet nobody, so the sum is soon complete.

Accounts and retweets grow with the posts, and every step joins them again.
All joins are therefore merge joins: no table is gathered and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a score that is passed on.
PASSED_ON = 0.85
#: How far a score may be from the exact solution, as a share of it.
TOLERANCE = 5e-4
#: Flow steps between two written results.
STEPS = 4


def retweet_weights(tagged: DataFrame, posts: DataFrame) -> DataFrame:
    """``retweeter``, ``author`` and ``weight``: by how many statuses one retweets the other.

    ``tagged`` and ``posts`` have ``id`` and ``user_id``, ``tagged`` also has
    ``retweeted_status_id``.  Retweets of oneself and of statuses that are not
    in ``posts`` are left out; repeated rows count once.
    """
    retweets = (tagged.dropna(subset=["id", "user_id", "retweeted_status_id"])
                .select("id", F.col("user_id").alias("retweeter"), "retweeted_status_id").distinct())
    authors = (posts.dropna(subset=["id", "user_id"]).groupBy(F.col("id").alias("retweeted_status_id"))
               .agg(F.min("user_id").alias("author")))
    return (retweets.join(authors.hint("merge"), "retweeted_status_id").where(F.col("retweeter") != F.col("author"))
            .select("id", "retweeter", "author").distinct()
            .groupBy("retweeter", "author").agg(F.count("*").alias("weight")))


def influence(weights: DataFrame) -> DataFrame:
    """``user_id``, ``score`` and ``retweets`` of every account in ``weights``; scores add up to 1.

    The steps end when the flows still to come are proven to be below
    TOLERANCE of every score: by their total, since every account has one unit
    at least, or because every account's flow shrinks by some factor, which
    all later steps then share.
    """
    weights = weights.checkpoint()
    totals = weights.groupBy("retweeter").agg(F.sum("weight").alias("total"))
    shares = (weights.join(totals.hint("merge"), "retweeter")
              .select("retweeter", "author", (PASSED_ON * F.col("weight") / F.col("total")).alias("share")).checkpoint())
    accounts = (weights.select(F.col("retweeter").alias("user_id"), F.lit(0).cast("long").alias("weight"))
                .union(weights.select("author", "weight"))
                .groupBy("user_id").agg(F.sum("weight").alias("retweets")))
    state = accounts.select("user_id", "retweets", F.lit(1.0).alias("sum"), F.lit(1.0).alias("flow"),
                            F.lit(1.0).alias("before")).checkpoint()
    while True:
        for _ in range(STEPS):
            flows = state.where("flow > 0").select(F.col("user_id").alias("retweeter"), "flow")
            arriving = (shares.join(flows.hint("merge"), "retweeter")
                        .groupBy(F.col("author").alias("user_id")).agg(F.sum(F.col("share") * F.col("flow")).alias("next")))
            state = (state.join(arriving.hint("merge"), "user_id", "left")
                     .select("user_id", "retweets", (F.col("sum") + F.coalesce("next", F.lit(0.0))).alias("sum"),
                             F.coalesce("next", F.lit(0.0)).alias("flow"), F.col("flow").alias("before")))
        state = state.checkpoint()
        shrink = F.when(F.col("flow") > 0, F.when(F.col("before") > 0, F.col("flow") / F.col("before"))
                        .otherwise(float("inf"))).otherwise(0.0)
        now = state.agg(F.sum("flow").alias("flow"), F.max(shrink).alias("shrink"),
                        F.max(F.col("flow") / F.col("sum")).alias("part"), F.sum("sum").alias("sum")).first()
        to_come = (now["flow"] or 0) * PASSED_ON / (1 - PASSED_ON)
        by_account = now["part"] * now["shrink"] / (1 - now["shrink"]) if now["flow"] and now["shrink"] < 1 else to_come
        if min(to_come, by_account) <= TOLERANCE:
            return state.select("user_id", (F.col("sum") / F.lit(now["sum"] or 1.0)).alias("score"), "retweets")
