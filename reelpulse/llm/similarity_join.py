"""Documents whose shingle sets are similar, joined exactly by pivots.

Jaccard distance is a metric, but unrelated documents are all at distance 1
from each other, so cells around pivot documents alone would each have to hold
the whole corpus.  Space is divided in two steps instead.

* A pivot shingle makes a region of the documents that hold it.  How many
  regions a document must be in follows from the distance: of any
  ``n - least overlap + 1`` of its shingles, each similar document has one.
  The rarest are taken, so most documents are in no region with company.
* In each region a few documents are pivots, and all others within the length
  window are compared with them.  What links to one pivot is one component and
  needs no comparison among itself.  The region is joined again with new
  pivots until every pair is compared or connected.

Two documents meet only if they can link: by their lengths, by how many
shingles each has before the pivot in the order of rarity, and by their
sketches, a bit per residue of the shingles' hashes, set if an odd number of
them has it.  None of these rules out a similar pair.

Large groups of copies thus cost a few comparisons per document, not one per
pair.  No region is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.common import broadcast_if_small, documents, removed_after, stored
from reelpulse.llm.components import connected_components
from reelpulse.llm.shingle_sets import intersection, shingle_set
from reelpulse.session import ship_package

#: Pivot documents per region in the first round, at most; each further round takes GROWTH times as many.
PIVOTS = 4
GROWTH = 8
#: 64-bit numbers in a document's sketch.
SKETCH = 8
#: Sets that may hold a shingle for it to be rare.
RARE = 20
#: How many sets hold a shingle, and the shingle.
HELD = "array<struct<holders:bigint,pivot:bigint>>"


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each row's set: ``node`` (its hash), ``n``, ``sketch``, and the shingles in the first part of all hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, sketches, counted = [], [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), words)
                nodes.append(int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True))
                sizes.append(len(found))
                odd = np.bincount((found % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
                sketches.append(_signed(np.packbits(odd.astype(np.uint8)).view(np.uint64)))
                counted.append(_signed(found[:np.searchsorted(found, _first_part(percent))]))
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("row"), pa.array(nodes, pa.int64()),
                     pa.array(sizes, pa.int32()), _lists(sketches), _lists(counted)],
                    names=["doc_id", "row", "node", "n", "sketch", "counted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, row bigint, node bigint, n int, sketch array<bigint>, "
                                "counted array<bigint>")


def _first_part(percent: int) -> np.uint64:
    """Hashes below this are counted for all sets: usually more of a set than the pivots it needs."""
    return np.uint64(min(1.35 * (100 - percent) / 100, 0.99) * (1 << 64))


def _lists(arrays: list[pa.Array]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), pa.concat_arrays(arrays))


def _texts(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """One text for each ``node`` of ``sets``, which names the ``row`` that has it."""
    return stored(docs.select("row", "text").join(broadcast_if_small(sets.select("row", "node")), "row")
                  .groupBy("node").agg(F.first("text").alias("text")))


def _other_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows of ``node`` and ``pivot`` for the shingles that ``_sets`` leaves out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text in zip(batch.column("node"), batch.column("text")):
                found = shingle_set(text.as_py(), words)
                others = _signed(found[np.searchsorted(found, _first_part(percent)):])
                yield pa.RecordBatch.from_arrays([pa.repeat(node, len(others)), others], names=["node", "pivot"])

    return texts.mapInArrow(run, "node bigint, pivot bigint")


def _shared(rows: DataFrame) -> DataFrame:
    """For each ``node``, those of its pivots that others have too, as ``common``: how many hold it, and the pivot."""
    holders = rows.groupBy("pivot").agg(F.count("*").alias("holders")).filter("holders > 1")
    return (rows.join(holders, "pivot").groupBy("node")
            .agg(F.sort_array(F.collect_list(F.struct("holders", "pivot"))).alias("common")))


def _regions(unique: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows of ``pivot`` (a shingle), ``node``, ``n`` and ``before`` for all regions of more than one set.

    All sets take their pivots in one order of all shingles: first the rare
    ones of the first part, then all others, by the number of sets that hold
    them.  Few sets get to the others, so they are counted for these only.
    A shingle that nobody else has takes a place but needs no region.
    ``before`` counts the set's shingles that come earlier in the order.
    """
    first = (unique.select("node", "n", "row", F.size("counted").alias("all"),
                           (F.floor(F.col("n") * (100 - percent) / 100) + 1).alias("needed"))
             .join(_shared(unique.select("node", F.explode("counted").alias("pivot"))), "node", "left")
             .withColumn("common", F.coalesce("common", F.array().cast(HELD)))
             .withColumn("rare", F.filter("common", lambda x: x["holders"] <= RARE))
             .withColumn("frequent", F.filter("common", lambda x: x["holders"] > RARE))
             .withColumn("open", (F.col("needed") - F.col("all") + F.size("frequent")).cast("int")))
    first = stored(first.select("node", "n", "row", "needed", "all", "rare", "frequent", "open"))
    places = F.when(F.col("open") > 0, F.size("rare")).otherwise(F.greatest(F.col("open") + F.size("rare"), F.lit(0)))
    alone = F.col("all") - F.size("rare") - F.size("frequent")
    chosen = first.select("node", "n", alone.alias("alone"), F.posexplode(F.slice("rare", F.lit(1), places)))

    short = first.filter("open > 0")
    others = stored(_other_shingles(_texts(docs, short), words, percent))
    alone = F.col("n") - F.col("all") - F.size("others")
    rest = (short.join(_shared(others).withColumnRenamed("common", "others"), "node", "left")
            .withColumn("others", F.coalesce("others", F.array().cast(HELD)))
            .select("node", "n", (F.col("all") - F.size("frequent") + alone).alias("alone"),
                    F.posexplode(F.slice(F.sort_array(F.concat("frequent", "others")), F.lit(1),
                                         F.greatest(F.col("open") - alone, F.lit(0)).cast("int")))))
    regions = stored(chosen.union(rest).select(F.col("col.pivot").alias("pivot"), "node", "n",
                                               (F.col("alone") + F.col("pos")).alias("before")))
    company = regions.groupBy("pivot").agg(F.count("*").alias("members")).filter("members > 1").select("pivot")
    return stored(regions.join(company, "pivot"))


def _may_link(differing: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether sets of these sizes can link if at least ``differing`` shingles are in only one of them."""
    return differing * (100 + percent) <= (n_a.cast("long") + n_b) * (100 - percent)


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int | None, np.ndarray] = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(*(batch.column(c) for c in ("a", "text_a", "text_b"))):
                if a.as_py() != last[0]:
                    last = a.as_py(), shingle_set(text_a.as_py(), words)
                other = shingle_set(text_b.as_py(), words)
                common = intersection(last[1], other)
                keep.append(100 * common >= percent * (len(last[1]) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs)
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    texts = texts.join(broadcast_if_small(ends), "node")
    with_texts = (pairs.join(texts.withColumnsRenamed({"node": "b", "text": "text_b"}), "b")
                  .join(texts.withColumnsRenamed({"node": "a", "text": "text_a"}), "a"))
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar shingle sets, directly or through others.

    Two documents link when the common shingles of ``words`` words are at
    least ``percent`` of all their shingles; a shorter text is one shingle.
    Letters A-Z count as lower case.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id of the group.  Null and empty texts have
    no shingles and are alone.  Repeated rows and ids are documents like any
    other.  Other columns are ignored; an empty table gives an empty result.
    Shingles and sets are told apart by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    sets = stored(_sets(docs, words, percent))
    members = sets.select("doc_id", "node", "n")
    unique = stored(sets.filter("n > 0").groupBy("node")
                    .agg(*(F.first(c).alias(c) for c in ("n", "sketch", "counted")), F.min("row").alias("row")))
    regions = _regions(unique, docs, words, percent)

    involved = stored(regions.select("node").distinct())
    held = stored(unique.select("node", "n", "sketch", "row").join(broadcast_if_small(involved), "node"))
    sketches = held.select("node", "sketch")
    texts = _texts(docs, held)

    labels = involved.select("node", F.col("node").alias("label"))
    regions = regions.withColumn("used", F.lit(False))
    turn = 0
    while True:
        placed = stored(regions.join(labels, "node"))
        # A region is finished when all members that were no pivot are one component.
        unused = F.when(~F.col("used"), F.col("label"))
        unfinished = stored(placed.groupBy("pivot").agg(F.min(unused).alias("low"), F.max(unused).alias("high"))
                            .filter("low != high").select("pivot"))
        if unfinished.isEmpty():
            break
        placed = placed.join(unfinished, "pivot")
        lot = F.xxhash64("node", F.lit(turn))
        chosen = stored(placed.filter(~F.col("used")).groupBy("pivot", F.pmod(lot, F.lit(PIVOTS * GROWTH ** turn)))
                        .agg(F.min_by(F.struct("node", "n", "label", "before"), lot).alias("chosen")).select("pivot", "chosen.*"))
        centres = (chosen.join(sketches, "node")
                   .select("pivot", *(F.col(c).alias(f"centre_{c}") for c in ("node", "n", "label", "before", "sketch"))))
        # In the first region that two sets share, all their earlier shingles differ.
        earlier = F.col("before") + F.col("centre_before")
        odd = reduce(add, (F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("centre_sketch")[i])) for i in range(SKETCH)))
        pairs = (placed.join(sketches, "node").join(centres, "pivot")
                 .filter((F.col("label") != F.col("centre_label"))
                         & (100 * F.least("n", "centre_n") >= percent * F.greatest("n", "centre_n"))
                         & _may_link(earlier, F.col("n"), F.col("centre_n"), percent)
                         & _may_link(odd, F.col("n"), F.col("centre_n"), percent))
                 .select(F.least("node", "centre_node").alias("a"), F.greatest("node", "centre_node").alias("b"))
                 .distinct())
        links = stored(_linked(pairs, texts, words, percent))
        if not links.isEmpty():
            ends = [labels.withColumnsRenamed({"node": end, "label": f"of_{end}"}) for end in "ab"]
            merged = connected_components(links.join(ends[0], "a").join(ends[1], "b")
                                          .select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
            labels = stored(labels.join(merged.toDF("label", "merged"), "label", "left")
                            .select("node", F.coalesce("merged", "label").alias("label")))
        regions = (placed.join(chosen.select("pivot", "node", F.lit(True).alias("now")), ["pivot", "node"], "left")
                   .select("pivot", "node", "n", "before", (F.col("used") | F.col("now").isNotNull()).alias("used")))
        turn += 1

    whole = stored(members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    firsts = whole.filter("n > 0").groupBy("label").agg(F.min("doc_id").alias("first"))
    return (whole.join(firsts, "label", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")))


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of ``similar_groups``, with all its columns.

    It is the one with the smallest id, where a null comes last; of rows that
    repeat this id, one stays.
    """
    # Stored, so that each row has the same key whenever it is read.
    place = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", F.monotonically_increasing_id().alias("key"))
    keyed = stored(docs.select(place.alias("doc_id"), F.struct(*docs.columns).alias("whole")))
    with removed_after(docs.sparkSession):
        dropped = (similar_groups(keyed.select("doc_id", "whole.text"), words, percent)
                   .filter("doc_id != component_id").select(F.col("doc_id.key").alias("key")).checkpoint())
    return (keyed.withColumn("key", F.col("doc_id.key")).join(broadcast_if_small(dropped), "key", "left_anti")
            .select("whole.*"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in groups that share 85 percent of their four-word shingles."""
    return similar_groups(documents(spark, data_dir), words=4, percent=85)
