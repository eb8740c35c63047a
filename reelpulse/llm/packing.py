"""Shards with equal bytes, tokens and rows, by vector bin packing.

Each group of equal texts is a vector of three shares: of all bytes, of all
tokens and of all rows.  Vectors are placed largest first, each in the shard
where its dot product with the room that is left is highest.

Groups with a noticeable share of a total are placed first.  All others are
dealt to cells of at most a few thousand groups by their digest, and each cell
fills its even share of the room that is left, on its own.  Only a group that
alone would overfill a shard is split.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelpulse.llm.common import byte_length, documents, word_count
from reelpulse.session import ship_package

#: A group with more than one part in so many of a total is placed first, so there are at most three times as many.
NOTICEABLE = 4096
#: Groups of a cell, on average.
CELL_GROUPS = 10_000
#: Pieces per shard's worth of rows that an oversized group is dealt to.
PIECES = 16
#: Rows that are numbered in one task.
NUMBERED_ROWS = 50_000

DIMENSIONS = ("size", "tokens", "n")


def place(vectors: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Shard of each vector; ``left`` is the room of each shard, and is taken up."""
    chosen = np.zeros(len(vectors), dtype=np.int64)
    for i in np.lexsort((np.arange(len(vectors)), -vectors.max(axis=1, initial=0))):
        chosen[i] = int(np.argmax(left @ vectors[i]))
        left[chosen[i]] -= vectors[i]
    return chosen


def pack(docs: DataFrame, shards: int) -> DataFrame:
    """Assign every document to a shard from 0 to ``shards`` - 1.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``tokens`` (words),
    ``text_crc32``, ``shard`` and ``slot``, the document's gapless number in
    its shard.  Equal texts share a shard unless they alone
    outweigh one.  A null text has no bytes and no tokens and equals the
    empty text.  Repeated rows are separate documents.  Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (byte_length(text) + 1).alias("size"), word_count(text).alias("tokens"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.xxhash64("doc_id", F.lit(1)).alias("deal")).checkpoint()

    groups = (rows.groupBy("digest").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                         F.count("*").alias("n")).checkpoint())
    total = groups.agg(*(F.sum(c).alias(c) for c in DIMENSIONS), F.count("*").alias("groups")).first()
    totals = np.array([max(total[c] or 0, 1) for c in DIMENSIONS], dtype=float)
    share = F.greatest(*(F.col(c) / F.lit(t) for c, t in zip(DIMENSIONS, totals.tolist())))
    noticeable = groups.filter(share > 1 / NOTICEABLE)
    pieces = F.when(share > 1 / shards, F.ceil(share * shards * PIECES)).otherwise(1).cast("int")
    first = noticeable.withColumn("pieces", pieces).orderBy("digest").collect()
    units = [(bytes(g.digest), g.pieces, part, np.array([g[c] for c in DIMENSIONS]) / totals / g.pieces)
             for g in first for part in range(g.pieces)]
    left = np.full((shards, len(DIMENSIONS)), 1.0 / shards)
    chosen = place(np.array([u[3] for u in units]).reshape(-1, len(DIMENSIONS)), left)
    large = spark.createDataFrame([(d, k, part, int(s)) for (d, k, part, _), s in zip(units, chosen)],
                                  "digest binary, pieces int, part int, shard int")

    cells = ceil((total["groups"] or 0) / CELL_GROUPS) or 1
    names = list(DIMENSIONS)

    def fill(cell: pd.DataFrame) -> pd.DataFrame:
        room = np.maximum(left, 0)
        vectors = cell[names].to_numpy(dtype=float) / totals
        # The cell's share of the room, by what it holds itself.
        room = room * vectors.sum(axis=0) / np.maximum(room.sum(axis=0), 1e-300)
        order = np.argsort(cell["digest"].to_numpy())
        shard = np.empty(len(cell), dtype=np.int32)
        shard[order] = place(vectors[order], room)
        return pd.DataFrame({"digest": cell["digest"], "shard": shard})

    ship_package(spark)
    small = (groups.filter(share <= 1 / NOTICEABLE).groupBy(F.pmod(F.xxhash64("digest"), F.lit(cells)))
             .applyInPandas(fill, "digest binary, shard int"))
    counts = large.select("digest", "pieces").distinct()
    marked = rows.join(F.broadcast(counts), "digest", "left")
    columns = ["doc_id", "size", "tokens", "text_crc32", "shard", "deal"]
    rows = (marked.filter("pieces is null").join(small, "digest").select(columns)
            .union(marked.filter("pieces is not null").withColumn("part", F.pmod("deal", "pieces").cast("int"))
                   .join(F.broadcast(large.drop("pieces")), ["digest", "part"]).select(columns)))
    return numbered(rows.select("doc_id", "size", "tokens", "text_crc32", "shard", "deal"),
                    ceil((total["n"] or 0) / NUMBERED_ROWS))


def numbered(rows: DataFrame, cells: int) -> DataFrame:
    """Add each row's gapless ``slot`` in its shard.

    A shard is dealt to ``cells`` cells, so no task sorts a whole shard; a
    cell starts where the counts of those before it end.
    """
    rows = rows.withColumn("cell", F.pmod("deal", F.lit(max(cells, 1))))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
              .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(inside) - 1).join(starts, ["shard", "cell"])
            .select("doc_id", "size", "tokens", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).cast("long").alias("slot")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return (pack(documents(spark, data_dir), 8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "tokens"))
