"""How quality filters interact, for every order in which they can run.

What happens to a document at each step of each order depends only on the set
of filters it fails.  Every such mask therefore has one big integer with a
field per order and step, which is 1 where that step removes the document.
The integers of all documents of a part are added up; a field is wider than
any count of rows, so none runs into the next.  The other figures follow from
these sums and from the number of documents per mask.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.common import documents, stored
from reelpulse.session import ship_package

#: A: too few words.  B: too few distinct words.  C: too many capitals.  D: characters of markup.  E: a copy.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
MARKUP = r"[#$%&*|]"
#: Bits of a field: no count of rows takes as many.
FIELD_BITS = 64

ORDERS = list(permutations(range(len(FILTERS))))


@cache
def removals(mask: int) -> int:
    """One field per order and step: 1 where a document that fails the filters of ``mask`` goes."""
    packed = 0
    for at, order in enumerate(ORDERS):
        failed = [step for step, which in enumerate(order) if mask >> which & 1]
        if failed:
            packed |= 1 << FIELD_BITS * (at * len(FILTERS) + failed[0])
    return packed


def unpacked(total: int) -> list[int]:
    """The fields of a sum of ``removals``."""
    size = FIELD_BITS // 8
    data = total.to_bytes(size * len(ORDERS) * len(FILTERS), "little")
    return [int.from_bytes(data[at:at + size], "little") for at in range(0, len(data), size)]


def _outcomes(part: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its number of documents per mask and label."""
    def packed(rows: pd.DataFrame) -> list[int]:
        return unpacked(sum(removals(mask) * n for mask, n in zip(rows["mask"].tolist(), rows["n"].tolist())))

    removed, good, toxic = packed(part), packed(part[part["good"]]), packed(part[part["toxic"]])
    per_mask = part.groupby("mask")["n"].sum().to_dict()
    failing = [sum(n for mask, n in per_mask.items() if mask >> f & 1) for f in range(len(FILTERS))]
    share = [0] * len(FILTERS)
    for at, order in enumerate(ORDERS):
        for step, which in enumerate(order):
            share[which] += removed[at * len(FILTERS) + step]
    rows = []
    for at, order in enumerate(ORDERS):
        kept = sum(per_mask.values())
        for step, which in enumerate(order):
            field = at * len(FILTERS) + step
            kept -= removed[field]
            rows.append((part["part"].iloc[0], "".join(FILTERS[f] for f in order), step + 1, kept, removed[field],
                         failing[which] - removed[field], per_mask.get(1 << which, 0), good[field], toxic[field],
                         share[which]))
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])


def _fails(text: Column) -> list[Column]:
    """Whether a text fails each of the filters that look at nothing else."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [F.size(words) < MIN_WORDS,
            100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
            100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.length(text),
            text.rlike(MARKUP)]


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, per source.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``.  One row per ``part`` (a source; a
    null one is the empty string), ``filter_order`` and ``step``: documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (failing, but already
    gone), ``unique_fails`` (failing this filter only), ``good_lost``,
    ``toxic_lost``, and ``shapley``, what the filter removes over all orders.

    A null text is the empty text, and texts are read whole.  Of equal texts,
    the one with the smallest id is no copy; a row that repeats it is, and a
    null id comes last.  A document is good or toxic if any of its label rows
    says so.  Other columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(failed, 1 << f).otherwise(0) for f, failed in enumerate(_fails(text))), F.lit(0))
    marked = (labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                           F.max(F.col("toxic") == 1).alias("toxic")))
    kind = ["part", "mask", "good", "toxic"]
    rows = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("mask"),
                        F.sha2(text, 256).alias("digest"))
            .join(marked, "doc_id", "left").fillna(False, ["good", "toxic"]))
    # One row per distinct text and kind: copies are combined before they are shuffled.
    texts = stored(rows.groupBy("digest", *kind).agg(F.count("*").alias("n"), F.min("doc_id").alias("first")))
    originals = (texts.groupBy("digest").agg(F.min_by(F.struct(*kind), F.struct(F.isnull("first"), "first")).alias("kind"))
                 .groupBy("kind").agg(F.count("*").alias("n")).select("kind.*", "n"))
    copy = 1 << FILTERS.index("E")
    # All rows count as copies, but for the originals, which are moved to the mask without that filter.
    counts = (texts.select(*kind[:1], (F.col("mask") + copy).alias("mask"), *kind[2:], "n")
              .union(originals.select(*kind, "n"))
              .union(originals.select(*kind[:1], (F.col("mask") + copy).alias("mask"), *kind[2:], -F.col("n")))
              .groupBy(*kind).agg(F.sum("n").alias("n")))
    return counts.groupBy("part").applyInPandas(
        _outcomes, "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
                   "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of five quality filters over all documents."""
    return audit(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
