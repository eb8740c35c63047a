"""Who talks about films, when and how: shared audiences, surges of talk, praise and blame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators import analytics as an
from reelpulse.session import ship_package

#: Pairs of titles that a task counts before it adds them up.
PAIRS_AT_ONCE = 4_000_000


def pair_codes(titles: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """Each title of an account with itself and every later one, as ``first * base + second``.

    ``titles`` holds the accounts' titles one after the other, ``lengths`` how
    many each account has.
    """
    ends = np.repeat(np.cumsum(lengths), lengths)
    place = np.arange(len(titles))
    partners = ends - place
    first = np.repeat(place, partners)
    second = first + np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners)
    return titles[first] * base + titles[second]


def _count_pairs(batches, base: int):
    import pyarrow as pa

    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def table():
        return pa.RecordBatch.from_arrays([pa.array(codes // base), pa.array(codes % base), pa.array(counts)],
                                          names=["a", "b", "shared"])

    for batch in batches:
        lists = batch.column("titles")
        lengths = np.diff(lists.offsets.to_numpy())
        titles = lists.flatten().to_numpy()
        # Accounts are taken together up to a number of pairs; one account has at most that of the whole dictionary.
        part = np.cumsum(lengths * (lengths + 1) // 2) // PAIRS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        for low, high in zip(cuts, cuts[1:]):
            new, times = np.unique(pair_codes(titles[starts[low]:starts[high]], lengths[low:high], base), return_counts=True)
            codes, back = np.unique(np.concatenate([codes, new]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, times]), len(codes)).astype(np.int64)
            if len(codes) > PAIRS_AT_ONCE:
                yield table()
                codes, counts = codes[:0], counts[:0]
    yield table()


def shared_audience(tagged: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Pairs of titles that some account posts about both: ``shared`` accounts and Jaccard ``similarity``.

    An account's titles are bounded by the dictionary.  Tasks add up the pairs
    of their accounts, so no list of pairs is shuffled.
    """
    ship_package(tagged.sparkSession)
    named = tagged.where(F.col("user_id").isNotNull()).select("title", "user_id").distinct()
    # One number: ranks are below it.
    base = (dictionary.agg(F.max("priority")).first()[0] or 0) + 1
    accounts = (named.join(dictionary.select("title", F.col("priority").cast("long").alias("rank")), "title")
                .groupBy("user_id").agg(F.array_sort(F.collect_list("rank")).alias("titles")).select("titles"))
    # Read twice: for the pairs and for the size of each audience.
    pairs = (accounts.mapInArrow(lambda batches: _count_pairs(batches, base), "a long, b long, shared long")
             .groupBy("a", "b").agg(F.sum("shared").alias("shared")).checkpoint())
    sizes = (pairs.where("a = b").select(F.col("a").alias("priority"), F.col("shared").alias("size"))
             .join(dictionary.select("title", "priority"), "priority"))
    first, second = (sizes.select(F.col("priority").alias(c), F.col("title").alias(f"title_{c}"), F.col("size").alias(f"size_{c}"))
                     for c in ("a", "b"))
    return (pairs.where("a < b").join(first, "a").join(second, "b")
            .select("title_a", "title_b", "shared", (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("similarity")))


def surges(daily: DataFrame) -> DataFrame:
    """Per title: the run of days whose mentions exceed the title's mean the most in sum.

    ``daily`` has ``title``, ``day`` and ``mentions`` and is read several
    times.  Ties go to the earliest start, then to the shortest run.
    """
    # Two dates.  The calendar bounds the days of a title.
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["first"] is None:
        return daily.select("title", F.col("day").alias("start_day"), F.col("day").alias("end_day"), "mentions")
    days = (span["last"] - span["first"]).days + 1
    every = (daily.groupBy("title").agg(F.sum("mentions").alias("total"))
             .withColumn("day", F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]))))
             .join(daily, ["title", "day"], "left").fillna(0, ["mentions"]))
    so_far = Window.partitionBy("title").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # In whole numbers: each excess is taken times the number of days.
    excess = F.col("mentions") * days - F.col("total")
    sums = every.select("title", "day", F.sum(excess).over(so_far).alias("sum"), F.sum("mentions").over(so_far).alias("seen"),
                        excess.alias("excess"), "mentions")
    start = F.struct((F.col("sum") - F.col("excess")).alias("sum"), F.col("day"), (F.col("seen") - F.col("mentions")).alias("seen"))
    runs = sums.select("title", "day", "sum", "seen", F.min(start).over(so_far).alias("start"))
    rank = F.struct(F.col("sum") - F.col("start.sum"), -F.unix_date("start.day"), -F.unix_date("day"))
    best = F.max_by(F.struct(F.col("start.day").alias("start_day"), F.col("day").alias("end_day"),
                             (F.col("seen") - F.col("start.seen")).alias("mentions")), rank)
    return runs.groupBy("title").agg(best.alias("best")).select("title", "best.*")


def with_vote_gains(found: DataFrame, metrics: DataFrame) -> DataFrame:
    """Surges with the votes gained in them and in as many days before."""
    before = F.date_sub("start_day", 1)
    earlier = F.date_sub(before, F.datediff("end_day", "start_day") + 1)
    readings = metrics.where(F.col("vote_count").isNotNull()).select("title", F.col("day").alias("_day"), "vote_count")

    def votes_at(day: Column) -> Column:
        return F.max_by("vote_count", F.when(F.col("_day") <= day, F.col("_day")))

    return (found.join(readings, "title", "left").groupBy(*found.columns)
            .agg(votes_at(F.col("end_day")).alias("_end"), votes_at(before).alias("_start"), votes_at(earlier).alias("_earlier"))
            .select(*found.columns, (F.col("_end") - F.col("_start")).alias("votes_gained"),
                    (F.col("_start") - F.col("_earlier")).alias("votes_before")))


def with_tone(tagged: DataFrame, praise: tuple[str, ...], blame: tuple[str, ...]) -> DataFrame:
    """Tagged posts with ``tone``: praise, blame, or null if they hold words of both or none.

    The title itself doesn't count.
    """
    words = F.transform(F.regexp_extract_all(F.replace(F.col("text"), F.col("title"), F.lit(" ")), F.lit(r"\p{L}+"), F.lit(0)), F.lower)
    good, bad = (F.arrays_overlap(words, F.array(*(F.lit(w.lower()) for w in listed)).cast("array<string>")) for listed in (praise, blame))
    return tagged.withColumn("tone", F.when(good & ~bad, "praise").when(bad & ~good, "blame"))


def tone_vs_votes(toned: DataFrame, gains: DataFrame) -> DataFrame:
    """Per title: how its daily praise and blame go with its vote gains, over the days with a gain."""
    tones = (toned.where(F.col("tone").isNotNull()).groupBy("title", "day")
             .agg(F.count_if(F.col("tone") == "praise").alias("praise"), F.count_if(F.col("tone") == "blame").alias("blame")))
    days = (gains.where(F.col("vote_gain").isNotNull()).select("title", "day", "vote_gain")
            .join(tones, ["title", "day"], "left").fillna(0, ["praise", "blame"]))
    return days.groupBy("title").agg(
        F.count("*").alias("n"), F.sum("praise").alias("praise"), F.sum("blame").alias("blame"),
        an.correlation("praise", "vote_gain").alias("r_praise"), an.correlation("blame", "vote_gain").alias("r_blame"))
