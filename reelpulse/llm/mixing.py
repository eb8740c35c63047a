"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a token budget.  A budget above the source's size takes the
source in complete epochs first; the fraction that is left is filled by
sampling without replacement: each document draws an exponential key scaled by
its quality weight, and the documents with the smallest keys are taken until
their sizes add up to the budget.

The sum along the sorted keys is built in two steps.  Sums per key range find
the range in which a source's budget ends, and only that range is sorted.  The
result is one cut per source, so texts are never moved to decide about them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelpulse.llm.common import broadcast_if_small, documents, word_count

#: Key ranges whose sums are kept per source.
RANGES = 4096
#: A source is taken at most this many times.
MAX_EPOCHS = 3
#: Weights of the sources in code point order of their names, repeating.
WEIGHTS = (1, 2, 3)


def quality(text: Column) -> Column:
    """Sampling weight of a document, from 1 for plain prose down to 1/11 for bare symbols."""
    symbols = F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]"))
    return F.coalesce(1 / (1 + 10 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def _draw(seed: int) -> Column:
    """Size, key and key range of a document, the same in every run."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(uniform) / quality(F.col("text"))
    return F.struct(word_count(F.col("text")).alias("size"), key.alias("key"),
                    F.floor((1 - F.exp(-key)) * RANGES).alias("range"))


def _targets(sources: DataFrame) -> DataFrame:
    """Add ``target``: all sizes shared by weight, none above MAX_EPOCHS times its source's size.

    Sources are few beside documents, so they are ranked in one task.  Sorted
    by the share at which they reach their limit, those that do come first;
    ``level`` is what one unit of weight gets if all earlier ones are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                          ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    limits = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MAX_EPOCHS)
    full_at = F.col("limit") / F.col("weight")
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0)))
             / F.sum("weight").over(later))
    limits = limits.withColumn("full_at", full_at).withColumn("level", level)
    final = F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")),
                     F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(everything)
    return (limits.withColumn("final", final)
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("weight") * F.col("final")).alias("target")))


def budgets(draws: DataFrame) -> DataFrame:
    """One row per source: size, target, complete epochs, and where the fraction ends."""
    ranges = draws.groupBy("source", "range").agg(F.sum("size").alias("size"))
    sources = _targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (sources.withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")).checkpoint())
    sources = broadcast_if_small(sources)

    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (ranges.withColumn("before", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
            .join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest")))
            .select("of", F.col("range").alias("last"), "before", "rest"))
    in_order = (Window.partitionBy("of").orderBy("key", "doc_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    cuts = (draws.join(broadcast_if_small(ends.checkpoint()),
                       F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last")))
            .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)))
            .groupBy("of", "last")
            .agg(F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("rest"),
                              F.struct("key", "doc_id"))).alias("cut")))
    return (sources.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "epochs", "last", "cut").checkpoint())


def _with_budgets(rows: DataFrame, draws: DataFrame) -> DataFrame:
    """Add ``copies``, how often a document is taken, to rows of the structs ``doc`` and ``draw``."""
    fraction = ((F.col("draw.range") < F.col("last"))
                | ((F.col("draw.range") == F.col("last")) & (F.struct("draw.key", "doc.doc_id") <= F.col("cut"))))
    copies = F.col("epochs") + F.coalesce(fraction, F.lit(False)).cast("int")
    return (rows.join(broadcast_if_small(budgets(draws)), F.col("doc.source").eqNullSafe(F.col("source")))
            .withColumn("copies", copies.cast("int")))


def mix_plan(docs: DataFrame, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``taken``.  A null source is a source of its own, the last one; a null
    text has size 0.  Equal rows draw the same key: they are taken or left
    together.  Reruns agree.  Other columns are ignored; an empty table gives
    an empty result.
    """
    rows = docs.select(F.struct("doc_id", "source").alias("doc"), _draw(seed).alias("draw")).checkpoint()
    return (_with_budgets(rows, rows.select("doc.*", "draw.*"))
            .select("doc.doc_id", "draw.size", "source_size", "target",
                    (F.col("copies") * F.col("draw.size")).alias("taken")))


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with all their columns.

    Nulls, ties and repeated rows are handled as in ``mix_plan``; a document
    without words is kept once, as it costs no budget.
    """
    draws = docs.select("doc_id", "source", _draw(seed).alias("draw")).select("doc_id", "source", "draw.*")
    rows = docs.select(F.struct("*").alias("doc"), _draw(seed).alias("draw"))
    times = F.when(F.col("draw.size") == 0, 1).otherwise(F.col("copies"))
    return (_with_budgets(rows, draws.checkpoint())
            .withColumn("time", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))))
            .select("doc.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to weights 1, 2, 3 by source."""
    return mix_plan(documents(spark, data_dir))
