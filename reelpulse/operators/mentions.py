"""Title dictionary, post tagging and daily mention counts.

Tagging is a theta join "post text contains title" that keeps, per post,
only the best-ranked title.  Three exact plans give the same rows:

``array``
    The ranked titles become one literal array; each post keeps the first
    title its text contains (JVM higher-order ``filter``).  No shuffle.
``automaton``
    An Aho-Corasick automaton over the ranked titles runs in Arrow batches
    and keeps the best rank over all hits.  Linear in text length, so it
    wins once the dictionary holds more than a few dozen titles.  No shuffle.
``grams``
    For dictionaries too large to ship to every task: posts and titles meet
    on shared leading character grams in a shuffle join, candidates are
    verified with ``contains`` and the best rank per post is kept.  Nothing
    is broadcast.

The first two ship the dictionary to every task, so ``tag_mentions`` first
collects at most one title more than a fixed bound and takes them only when
the dictionary fits within it.
"""

from __future__ import annotations

import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions.dates import post_day
from reelpulse.session import ship_package

# Dictionaries up to this many titles and bytes may be shipped to tasks.
MAX_SHIPPED_TITLES = 200_000
MAX_SHIPPED_BYTES = 32 << 20
# Below this many titles the literal-array plan is as fast as the automaton.
ARRAY_PLAN_MAX_TITLES = 16
# Leading gram length used by the shuffle plan.
GRAM = 3


def title_dictionary(elements: DataFrame) -> DataFrame:
    """Distinct catalog titles ranked by first appearance.

    ``elements`` are stamped film elements; order is (snapshot_ts, feed,
    pos).  Null and empty titles are left out; everything else - case,
    accents, white space, the text ``null`` - is a title of its own.
    """
    firsts = (elements
              .where(F.col("original_title").isNotNull() & (F.col("original_title") != ""))
              .groupBy(F.col("original_title").alias("title"))
              .agg(F.min(F.struct("snapshot_ts", "feed", "pos")).alias("_first")))
    ranked = sorted_rank([F.col("_first").asc_nulls_last(), F.col("title").asc()], firsts)
    return ranked.select(F.col("_rank").alias("priority"), "title")


def sorted_rank(order: list, df: DataFrame) -> DataFrame:
    """``df`` with ``_rank`` = 1, 2, ... in ``order``, computed without
    moving every row into one task.

    The rows are range-partitioned and sorted once (and checkpointed, so
    every later pass sees the same partitions); each row's rank is the
    number of rows in earlier partitions plus its position in its own.
    Only one small row per partition is ever gathered.
    """
    ids = F.monotonically_increasing_id()
    placed = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", ids.bitwiseAND(F.lit((1 << 33) - 1)))
              .checkpoint())
    offsets = (placed.groupBy("_part").agg(F.count("*").alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_part", "_before"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn("_rank", (F.col("_before") + F.col("_pos") + 1).cast("long"))
            .drop("_part", "_pos", "_before"))


def shippable_titles(dictionary: DataFrame) -> list[str] | None:
    """Titles in rank order when the dictionary is within the shipping bound.

    One bounded collect: at most ``MAX_SHIPPED_TITLES + 1`` titles ever reach
    the driver.  None when there are more titles or more bytes than allowed.
    """
    rows = (dictionary.orderBy("priority").select("title")
            .limit(MAX_SHIPPED_TITLES + 1).collect())
    titles = [r["title"] for r in rows]
    if len(titles) > MAX_SHIPPED_TITLES:
        return None
    if sum(len(t.encode("utf-8")) for t in titles) > MAX_SHIPPED_BYTES:
        return None
    return titles


def _tag_with_array(posts: DataFrame, titles: list[str], text_col: str,
                    keep_untagged: bool) -> DataFrame:
    text = F.col(text_col)
    hits = F.filter(F.array(*[F.lit(t) for t in titles]), lambda t: text.contains(t))
    if keep_untagged:
        return posts.withColumn("title", F.get(hits, 0))
    # explode(slice(..., 1, 1)) tags and drops untagged posts in one evaluation.
    return posts.select("*", F.explode(F.slice(hits, 1, 1)).alias("title"))


def best_title_per_text(texts: list, automaton, titles: list[str]) -> list:
    """Best-ranked contained title for each text (None when none is contained)."""
    out = []
    for s in texts:
        best = None
        if s:
            for _, rank in automaton.iter(s):
                if best is None or rank < best:
                    best = rank
                    if best == 0:
                        break
        out.append(None if best is None else titles[best])
    return out


def title_automaton(ranked: list[str]):
    """An automaton that finds every title in a text, with its place in ``ranked``."""
    try:
        import ahocorasick
    except ImportError as error:
        raise ImportError("finding titles in posts needs the pyahocorasick package on every executor") from error
    automaton = ahocorasick.Automaton()
    for rank, title in enumerate(ranked):
        automaton.add_word(title, rank)
    automaton.make_automaton()
    return automaton


def _tag_with_automaton(posts: DataFrame, titles: list[str], text_col: str,
                        keep_untagged: bool) -> DataFrame:
    spark = posts.sparkSession
    ship_package(spark)
    shipped = spark.sparkContext.broadcast(titles)
    schema = T.StructType(posts.schema.fields + [T.StructField("title", T.StringType())])

    def tag_batches(batches):
        import pyarrow as pa

        ranked = shipped.value
        automaton = title_automaton(ranked)
        for batch in batches:
            found = best_title_per_text(batch.column(text_col).to_pylist(), automaton, ranked)
            yield batch.append_column("title", pa.array(found, pa.string()))

    tagged = posts.mapInArrow(tag_batches, schema)
    return tagged if keep_untagged else tagged.where(F.col("title").isNotNull())


def leading_gram_lengths(dictionary: DataFrame) -> list[int]:
    """Distinct key lengths of the titles: min(title length, GRAM)."""
    lengths = dictionary.select(F.least(F.char_length("title"), F.lit(GRAM)).alias("n")).distinct()
    return sorted(r["n"] for r in lengths.collect())


def distinct_grams(text: str | None, lengths: list[int]) -> list[str]:
    """Every distinct substring of ``text`` with one of the given lengths."""
    if not text:
        return []
    return list({text[i:i + n] for n in lengths for i in range(len(text) - n + 1)})


def _titles_by_grams(posts: DataFrame, dictionary: DataFrame,
                     text_col: str) -> tuple[DataFrame, DataFrame]:
    """``posts`` with a ``_row`` each, and one row per post and title that it names."""
    ship_package(posts.sparkSession)
    lengths = leading_gram_lengths(dictionary)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def grams_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: distinct_grams(t, lengths))

    # Stored, so that all branches below see the same row numbers.
    keyed = posts.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    keys = (dictionary
            .withColumn("_glen", F.least(F.char_length("title"), F.lit(GRAM)))
            .withColumn("_gram", F.expr("substring(title, 1, _glen)")))
    text = F.col(text_col)
    post_grams = keyed.select("_row", F.explode(grams_of(text)).alias("_gram"))
    candidates = post_grams.join(keys.select("_gram", "priority", "title"), "_gram")
    texts = keyed.select("_row", text.alias("_text"))
    return keyed, candidates.join(texts, "_row").where(F.col("_text").contains(F.col("title")))


def _tag_with_grams(posts: DataFrame, dictionary: DataFrame, text_col: str,
                    keep_untagged: bool) -> DataFrame:
    keyed, found = _titles_by_grams(posts, dictionary, text_col)
    best = found.groupBy("_row").agg(F.min(F.struct("priority", "title")).getField("title").alias("title"))
    return keyed.join(best, "_row", "left" if keep_untagged else "inner").drop("_row")


def tag_mentions(posts: DataFrame, dictionary: DataFrame, text_col: str = "text",
                 plan: str = "auto", keep_untagged: bool = False) -> DataFrame:
    """Posts whose text contains a dictionary title, with the best-ranked one.

    The match is an exact, case-sensitive substring test with no word
    boundary; null text matches nothing.  Repeated posts stay repeated.
    With ``keep_untagged`` every post is kept and ``title`` is null where
    no title matched.
    """
    if plan == "grams":
        return _tag_with_grams(posts, dictionary, text_col, keep_untagged)
    titles = shippable_titles(dictionary)
    if titles is None:
        if plan == "auto":
            return _tag_with_grams(posts, dictionary, text_col, keep_untagged)
        raise ValueError("the dictionary is too large to ship to tasks; use plan='grams'")
    if not titles:
        untagged = posts.withColumn("title", F.lit(None).cast("string"))
        return untagged if keep_untagged else untagged.where(F.lit(False))
    if plan == "auto":
        plan = "array" if len(titles) <= ARRAY_PLAN_MAX_TITLES else "automaton"
    if plan == "array":
        return _tag_with_array(posts, titles, text_col, keep_untagged)
    if plan == "automaton":
        return _tag_with_automaton(posts, titles, text_col, keep_untagged)
    raise ValueError(f"unknown tagging plan {plan!r}")


def with_all_titles(posts: DataFrame, dictionary: DataFrame, text_col: str = "text",
                    plan: str = "auto") -> DataFrame:
    """Posts that name a dictionary title, with ``titles``: all they name, the best-ranked first.

    Matching is that of :func:`tag_mentions`, so a title inside a longer one
    counts too, and a title named several times is listed once.
    """
    titles = None if plan == "grams" else shippable_titles(dictionary)
    if titles is None:
        return _all_titles_with_grams(posts, dictionary, text_col)
    spark = posts.sparkSession
    ship_package(spark)
    shipped = spark.sparkContext.broadcast(titles)
    schema = T.StructType(posts.schema.fields + [T.StructField("titles", T.ArrayType(T.StringType()))])

    def find_in_batches(batches):
        import pyarrow as pa

        ranked = shipped.value
        automaton = title_automaton(ranked)
        for batch in batches:
            found = [None if not s else [ranked[r] for r in sorted({rank for _, rank in automaton.iter(s)})]
                     for s in batch.column(text_col).to_pylist()] if ranked else [None] * len(batch)
            yield batch.append_column("titles", pa.array(found, pa.list_(pa.string())))

    return posts.mapInArrow(find_in_batches, schema).where(F.size("titles") > 0)


def _all_titles_with_grams(posts: DataFrame, dictionary: DataFrame, text_col: str) -> DataFrame:
    keyed, found = _titles_by_grams(posts, dictionary, text_col)
    titles = (found.groupBy("_row").agg(F.array_sort(F.collect_set(F.struct("priority", "title"))).alias("_found"))
              .select("_row", F.col("_found.title").alias("titles")))
    return keyed.join(titles, "_row").drop("_row")


def contested_mentions(posts: DataFrame, dictionary: DataFrame, plan: str = "auto") -> DataFrame:
    """How many posts counted for ``title`` also name ``loser``, a title ranked below it."""
    return (with_all_titles(posts.select("text"), dictionary, plan=plan)
            .select(F.element_at("titles", 1).alias("title"),
                    F.explode(F.slice("titles", 2, F.size("titles"))).alias("loser"))
            .groupBy("title", "loser").agg(F.count("*").alias("posts")))


def with_post_day(posts: DataFrame, created_col: str = "created_at") -> DataFrame:
    """Adds ``day``: the UTC day of the post time, null when unreadable."""
    return posts.withColumn("day", post_day(F.col(created_col)))


def daily_mentions(tagged: DataFrame) -> DataFrame:
    """Tagged posts per UTC day and title; repeats and retweets count.

    Rows whose post time is not in the accepted form are left out.  The
    count is a partial (map-side) then final hash aggregate, so only one
    row per (day, title) and task crosses the shuffle.
    """
    return (with_post_day(tagged.select("created_at", "title"))
            .where(F.col("day").isNotNull())
            .groupBy("day", "title")
            .agg(F.count("*").alias("mentions")))
