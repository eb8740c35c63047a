"""Documents that contain passages of a benchmark, found by spaced-seed hashing.

A seed is a window of words of which a mask picks some; the others may differ.
Equal seeds of a benchmark item and a document align the two, and the
alignment is then compared word by word: the document leaks the item if some
stretch of it agrees in four words of five.  Items too short for a seed leak
where a document has all their words in a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.common import broadcast_if_small, documents

#: Masks over twelve consecutive words: 1 compares the word, 0 ignores it.
#: Whichever two words of a stretch of thirteen differ, one of the masks ignores both.
MASKS = ("111010011011", "110101100111", "101110101101", "010011111001", "100111010101", "101100111010")
SPAN = len(MASKS[0])
#: Words of the stretch that has to agree, or all words of a shorter item.
STRETCH = 13
#: Share of the stretch that has to agree.
AGREEMENT = 0.8
#: An item of fewer words is an everyday phrase, and leaks only as the whole text of a document.
PHRASE = 5
#: Seeds of items that are sent to every task (about 12,000 items), so that those of the documents stay where they are.
SENT_SEEDS = 2_000_000

_SPACE = " \t\n\x0b\f\r"


def _word_hashes(text: Column) -> Column:
    """One number per word; letters A-Z count as lower case."""
    plain = F.btrim(F.lower(text), F.lit(_SPACE))
    return F.transform(F.split(plain, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, key: str) -> DataFrame:
    """Rows of ``key``, ``place`` (of the window's first word), ``mask`` and ``seed``."""
    names = [f"w{i}" for i in range(SPAN)]
    n = F.size("words")
    shifted = [F.slice("words", F.lit(i + 1), n - (SPAN - 1)).alias(name) for i, name in enumerate(names)]
    # Equal lengths: every window is complete.
    windows = (rows.filter(n >= SPAN).select(key, F.posexplode(F.arrays_zip(*shifted)).alias("place", "w")))
    seeds = [F.xxhash64(*(F.col("w")[name] for name, bit in zip(names, mask) if bit == "1")) for mask in MASKS]
    return (windows.select(key, "place", *(s.alias(f"s{i}") for i, s in enumerate(seeds)))
            .select(key, "place", F.stack(*(F.lit(x) if isinstance(x, int) else F.col(x)
                                            for x in [len(MASKS), *(v for i in range(len(MASKS)) for v in (i, f"s{i}"))])
                                          ).alias("mask", "seed")))


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """Hashes of all runs of ``length`` words, or of whole texts if that is a phrase."""
    n = F.size("words")
    starts = F.sequence(F.lit(1), n - length + 1)
    hashes = F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, length))))
    return (texts.filter(n >= length if length >= PHRASE else n == length)
            .select("doc_id", F.lit(length).alias("length"), F.explode(hashes).alias("run")))


def _short_leaks(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` for items of fewer words than a seed spans."""
    short = (items.filter((F.size("words") < SPAN) & (F.element_at("words", 1) != F.xxhash64(F.lit(""))))
             .select("item_id", F.size("words").alias("length"), F.xxhash64("words").alias("run")).checkpoint())
    # At most SPAN - 1 lengths; windows are made of no others.
    lengths = [r["length"] for r in short.select("length").distinct().collect()]
    runs = [_runs(texts, length) for length in lengths]
    found = reduce(DataFrame.union, runs, texts.select("doc_id", F.lit(0).alias("length"), F.lit(0).cast("long").alias("run")).limit(0))
    return (found.join(broadcast_if_small(short, SENT_SEEDS), ["length", "run"])
            .select("doc_id", "item_id", F.col("length").alias("item_words"), F.col("length").alias("matched")))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``item_words`` and ``matched``, the words
    that agree where the two align best.  Null and empty texts match nothing;
    texts of any length are compared whole.  Rows that repeat an id give one pair, as if either had the other's
    text too.  Other columns are ignored; an empty table gives no pairs.
    """
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("words"))
    texts = docs.select("doc_id", _word_hashes(F.col("text")).alias("words"))
    item_seeds = _seeds(items, "item_id").withColumnRenamed("place", "item_place").checkpoint()
    hits = (_seeds(texts, "doc_id").join(broadcast_if_small(item_seeds, SENT_SEEDS), ["mask", "seed"])
            .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
            .distinct().checkpoint())

    length = F.size("item")
    agrees = F.transform(F.sequence(F.lit(0), length - 1),
                         lambda i: F.coalesce(F.get("words", i + F.col("shift")) == F.get("item", i), F.lit(False)))
    stretch = F.least(F.lit(STRETCH), length)
    found = F.exists(F.sequence(F.lit(0), length - stretch),
                     lambda i: F.size(F.filter(F.slice("agrees", i + 1, stretch), lambda x: x))
                     >= F.ceil(stretch * AGREEMENT))
    aligned = (texts.join(broadcast_if_small(hits), "doc_id")
               .join(items.withColumnRenamed("words", "item"), "item_id").withColumn("agrees", agrees))
    return (aligned.filter(found)
            .select("doc_id", "item_id", length.alias("item_words"),
                    F.size(F.filter("agrees", lambda x: x)).alias("matched"))
            .union(_short_leaks(texts, items))
            .groupBy("doc_id", "item_id").agg(F.max("item_words").alias("item_words"), F.max("matched").alias("matched")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    found = leaks(docs, benchmark).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(found), "doc_id", "left_anti").select(docs.columns)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items: how many, and the item they contain most of."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    best = F.struct((F.col("matched") / F.col("item_words")).alias("coverage"), "matched", -F.col("item_id"))
    return (leaks(documents(spark, data_dir), benchmark).groupBy("doc_id")
            .agg(F.count("*").alias("items"), F.max_by("item_id", best).alias("item_id"),
                 F.max(best)["coverage"].alias("coverage")))
