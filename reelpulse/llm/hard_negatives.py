"""Hard negatives: vectors of another label that score close below an anchor's positives.

All vectors are searched for every anchor, but few are compared.  They lie in
buckets of similar length, and a bucket holds, for every coordinate, the list
of its vectors in the order of that coordinate.  To reach a score, a vector's
direction must lie within some angle of the anchor's, so each of its
coordinates must lie in a range.  The lists of the anchor's largest
coordinates give the vectors in range, and only those in all ranges are
compared exactly.  Where the ranges rule out too little, the whole bucket is
compared at once.

Buckets and blocks of anchors are rows of a few megabytes at most, so a join
of every block with every bucket is one row per pair of them, and Spark
spreads these over the cluster.  A first search among a fixed number of
vectors gives each anchor a score that its results must reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.common import stored
from reelpulse.session import ship_package

#: Vectors of a bucket, and anchors of a block.
BUCKET = 2048
BLOCK = 512
#: Coordinates of an anchor whose lists are read, the largest ones.
FOCUS = 3
#: A range that holds more than this share of a bucket rules out too little.
TELLING = 0.25
#: Vectors that are searched first.
FIRST = 2048
#: Positives of an anchor, and negatives of each.
POSITIVES = 5
NEGATIVES = 3
#: Share of the positive's score, in percent, that a negative's must have.
LEAST, MOST = 50, 95

_PACKED = "ids binary, labels binary, vectors binary, lists binary, low binary, high binary"


def scaled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``id``, ``label``, ``vector`` with whole components: each is ``scale`` times as large, rounded down.

    Rows with a null id, label or vector, or with a component that is null,
    not finite, or not below 2**62 when scaled, take no part.
    """
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("float"))
    # A NaN counts as larger than any number.
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < 2.0 ** 62, F.lit(False)))
    return (vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col("id").cast("long"), F.col("label").cast("long"), scaled.alias("vector")))


def _packed(rows: DataFrame, size: int, dims: int, windows: bool = False) -> DataFrame:
    """Rows of ``id``, ``label``, ``vector`` in packs of ``size``, the longest vectors first.

    With ``windows``, each row also has ``low`` and ``high``: for each of its
    searches, the scores that results may have.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        waiting = 0
        for batch in batches:
            held.append(batch)
            waiting += len(batch)
            if waiting >= size:
                table = pa.Table.from_batches(held).combine_chunks()
                whole = waiting - waiting % size
                yield from packs(table.slice(0, whole))
                held, waiting = table.slice(whole).to_batches(), waiting - whole
        if waiting:
            yield from packs(pa.Table.from_batches(held))

    def packs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(table), size):
            part = table.slice(at, size)
            vectors = np.zeros((len(part), dims), dtype="<f4")
            column = part.column("vector").combine_chunks()
            lengths = column.value_lengths().to_numpy()
            vectors[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy()
            lists = b"" if windows else np.argsort(_directions(vectors), axis=0, kind="stable").T.astype("<u2").tobytes()
            sides = [np.array(part.column(c).to_pylist(), dtype="<f8").tobytes() if windows else b"" for c in ("low", "high")]
            cells = [part.column("id").to_numpy().astype("<i8").tobytes(), part.column("label").to_numpy().astype("<i8").tobytes(),
                     vectors.tobytes(), lists, *sides]
            yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in cells],
                                             names=["ids", "labels", "vectors", "lists", "low", "high"])

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    columns = ["id", "label", "vector", *(["low", "high"] if windows else [])]
    ordered = rows.select(*columns, length.alias("length")).repartitionByRange(F.desc("length"), "id")
    return ordered.sortWithinPartitions(F.desc("length"), "id").select(*columns).mapInArrow(run, _PACKED)


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, or 0, in the same directions."""
    wide = vectors.astype("<f8")
    lengths = np.linalg.norm(wide, axis=1, keepdims=True)
    return np.divide(wide, lengths, out=np.zeros_like(wide), where=lengths > 0)


class Bucket:
    """Vectors of similar length, with a sorted list per coordinate."""

    def __init__(self, ids: bytes, labels: bytes, vectors: bytes, lists: bytes) -> None:
        self.ids, self.labels = np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8")
        self.vectors = np.frombuffer(vectors, "<f4").reshape(len(self.ids), -1).astype("<f8")
        self.lists = np.frombuffer(lists, "<u2").reshape(-1, len(self.ids))
        self.longest = float(np.linalg.norm(self.vectors, axis=1).max())
        self.directions = _directions(self.vectors)
        self.sorted = np.take_along_axis(self.directions.T, self.lists.astype(np.int64), axis=1)

    def candidates(self, direction: np.ndarray, cosine: float) -> np.ndarray | None:
        """Places of all vectors that can have at least this ``cosine``; None if there are too many to tell apart."""
        angle = np.arccos(min(cosine, 1.0))
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        own = np.arccos(np.clip(direction[focus], -1, 1))
        # A little wider than the exact ranges, for rounding.
        low = np.cos(np.minimum(own + angle, np.pi)) - 1e-6
        high = np.cos(np.maximum(own - angle, 0)) + 1e-6
        begin = [int(np.searchsorted(self.sorted[f], x, "left")) for f, x in zip(focus, low)]
        end = [int(np.searchsorted(self.sorted[f], x, "right")) for f, x in zip(focus, high)]
        best = int(np.argmin(np.subtract(end, begin)))
        if end[best] - begin[best] > TELLING * len(self.ids):
            return None
        found = self.lists[focus[best], begin[best]:end[best]].astype(np.int64)
        values = self.directions[found][:, focus]
        return found[((values >= low) & (values <= high)).all(axis=1)]

    def pairs(self, vectors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``vectors``, places here and scores of all pairs that can score ``least`` of their row."""
        lengths = np.linalg.norm(vectors, axis=1)
        reach = lengths * self.longest
        open_rows = np.flatnonzero(reach + 0.5 >= least)
        directions = _directions(vectors)
        rows, places, scores, whole = [], [], [], []
        for row in open_rows.tolist():
            cosine = (least[row] - 0.5) / reach[row] if reach[row] else 0.0
            found = self.candidates(directions[row], cosine) if cosine > 0 else None
            if found is None:
                whole.append(row)
            elif len(found):
                rows.append(np.full(len(found), row))
                places.append(found)
                scores.append(self.vectors[found] @ vectors[row])
        if whole:
            all_scores = vectors[whole] @ self.vectors.T
            at, place = np.nonzero(all_scores >= least[whole][:, None])
            rows.append(np.array(whole)[at])
            places.append(place)
            scores.append(all_scores[at, place])
        if not rows:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return np.concatenate(rows), np.concatenate(places), np.concatenate(scores)


def _best(bucket: Bucket, block: dict, keep: int, same_label: bool) -> pa.RecordBatch:
    """The ``keep`` best results of a bucket for every search of a block of anchors."""
    ids, labels = np.frombuffer(block["a_ids"], "<i8"), np.frombuffer(block["a_labels"], "<i8")
    vectors = np.frombuffer(block["a_vectors"], "<f4").reshape(len(ids), -1).astype("<f8")
    low, high = (np.frombuffer(block[f"a_{c}"], "<f8").reshape(len(ids), -1) for c in ("low", "high"))
    rows, places, scores = bucket.pairs(vectors, low.min(axis=1))
    fits = (labels[rows] == bucket.labels[places]) == same_label
    fits &= ids[rows] != bucket.ids[places]
    rows, places, scores = rows[fits], places[fits], scores[fits]
    found = []
    for search in range(low.shape[1]):
        inside = np.flatnonzero((scores >= low[rows, search]) & (scores <= high[rows, search]))
        inside = inside[np.lexsort((bucket.ids[places[inside]], -scores[inside], rows[inside]))]
        row = rows[inside]
        first = np.searchsorted(row, row, "left")  # where the results of the same anchor begin
        inside = inside[np.arange(len(inside)) - first < keep]
        found.append((ids[rows[inside]], np.full(len(inside), search), bucket.ids[places[inside]], scores[inside]))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], names=["anchor", "search", "id", "score"])


def _search(buckets: DataFrame, blocks: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best results of all buckets: ``anchor``, ``search``, ``id``, ``score`` and ``rank``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, bucket = None, None
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["ids"] != last:
                    last, bucket = row["ids"], Bucket(row["ids"], row["labels"], row["vectors"], row["lists"])
                yield _best(bucket, row, keep, same_label)

    named = blocks.select(*(F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "vectors", "low", "high")))
    pairs = buckets.select("ids", "labels", "vectors", "lists").crossJoin(named)
    found = pairs.mapInArrow(run, "anchor bigint, search bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor", "search").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= keep)


def _narrowed(anchors: DataFrame, first: DataFrame, keep: int) -> DataFrame:
    """``anchors`` whose searches begin at the last of ``keep`` results that are known to exist."""
    reached = (first.filter(F.col("rank") == keep).groupBy("anchor")
               .agg(F.map_from_entries(F.collect_list(F.struct("search", "score"))).alias("reached")))
    low = F.transform("low", lambda x, i: F.greatest(x, F.try_element_at("reached", i.cast("long")).cast("double")))
    return (anchors.join(reached, F.col("id") == F.col("anchor"), "left")
            .withColumn("low", F.when(F.col("reached").isNull(), F.col("low")).otherwise(low)).drop("anchor", "reached"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the closest vectors of another label.

    ``vectors`` has ``id``, ``label`` and ``vector``; ``is_anchor`` tells
    anchors by ``id``.  An anchor's positives are the POSITIVES vectors of its
    label with the highest inner products; of the others, those that score
    LEAST to MOST percent of a positive are its negatives, and the NEGATIVES
    best are returned: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.  Equal scores are
    ranked by id.

    Components count as ``scaled_vectors`` gives them; shorter vectors end in
    zeros.  Scores are exact up to 2**53.  Rows that repeat an id are
    candidates each, but never for their own id; of repeated anchors one
    counts.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(scaled_vectors(vectors, scale))
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    buckets = stored(_packed(rows, BUCKET, dims))
    # FIRST vectors, whatever the size of the table, so they are one bucket.
    some = stored(_packed(rows.orderBy(F.xxhash64("id"), "id").limit(FIRST), FIRST, dims))
    anchors = (rows.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("id", "row.*"))

    def searched(asked: DataFrame, keep: int, same_label: bool) -> DataFrame:
        asked = stored(asked)
        first = _search(some, stored(_packed(asked, BLOCK, dims, windows=True)), keep, same_label)
        blocks = stored(_packed(_narrowed(asked, first, keep), BLOCK, dims, windows=True))
        return _search(buckets, blocks, keep, same_label)

    anything = anchors.select("*", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    positives = stored(searched(anything, POSITIVES, True))
    # A search per positive; where there are fewer, the others find nothing.
    scores = F.transform(F.sequence(F.lit(1), F.lit(POSITIVES)), lambda i: F.try_element_at("scores", i))
    asked = (positives.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
             .select("anchor", scores.alias("scores")))
    none = F.lit(float("inf"))
    windows = anchors.join(asked, F.col("id") == F.col("anchor")).select(
        "id", "label", "vector",
        F.transform("scores", lambda s: F.coalesce(F.ceil(s * LEAST / 100).cast("double"), none)).alias("low"),
        F.transform("scores", lambda s: F.coalesce(F.floor(s * MOST / 100).cast("double"), -none)).alias("high"))
    negatives = searched(windows, NEGATIVES, False)
    return (positives.select("anchor", (F.col("rank") - 1).alias("search"), F.col("id").alias("positive_id"),
                             F.col("score").alias("positive_score"))
            .join(negatives, ["anchor", "search"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
