"""Documents as token ids in compact binary files, in ascending order of id.

Ids are replaced by their rank in the corpus, the most frequent first, and
each rank takes one to four whole bytes.  The lengths stand apart, four to a
control byte, so a block is decoded with a table lookup and array arithmetic
instead of a branch per value.

A file is a Parquet file whose rows are blocks of consecutive documents:
``doc_ids`` and ``n_tokens`` (one entry per document), ``control`` and
``data``.  Spark writes and commits them, on whatever storage the path names.
``ranks`` beside them lists the token id of every rank.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from reelpulse.llm.common import documents
from reelpulse.llm.pieces import MARK, REMEMBERED, Pieces, slices
from reelpulse.session import run_folder, ship_package

#: Tokens after which a block ends; a longer document has a block of its own.
BLOCK_TOKENS = 250_000

#: Characters of text that are split into words at a time.
SLICE_CHARS = 6_000_000

#: For each control byte, the bytes that its four values take.
LENGTHS = ((np.arange(256)[:, None] >> (2 * np.arange(4))) & 3) + 1

#: Which of a value's four bytes are kept, as four flags, if it takes one to four bytes; and that for each control byte.
KEPT = np.array([0x1, 0x101, 0x10101, 0x1010101], dtype="<u4")
KEPT_BY_CONTROL = KEPT[LENGTHS - 1]


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of an array of ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    padded[:len(ranks)] = extra
    control = padded[0::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6
    return control.tobytes(), ranks.view(np.uint8)[KEPT[extra].view(bool)].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The array of ``count`` ranks that ``pack_ranks`` took."""
    kept = KEPT_BY_CONTROL[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    out = np.zeros(4 * count, dtype=np.uint8)
    out[kept.view(bool)] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4")


class Words(Pieces):
    """Maps words to the bytes of their ids.

    Invented and misspelt words are mostly new, but made of parts that are
    not: ``well-known!`` is four parts.  For a word of plain characters, the
    tokenizer's own pattern finds the parts, and only new parts are merged.
    Other words, and all words of a tokenizer that works otherwise, are
    encoded as texts.

    When half the memory is full, the other half is forgotten, so that words
    in use stay.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path, np.ndarray.tobytes, f" {MARK} ")
        self.older: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        pattern = _lower_case_parts(json.loads(self.tokenizer.to_str()))
        self.parts_of = _compiled(f"{pattern}|\\n") if pattern else None

    def coded(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        found = list(map(self.get, words))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        new = [words[i] for i in gaps]
        if len(self) + len(new) > REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        ids = {word: self.older[word] for word in new if word in self.older}
        ids |= self._encoded([word for word in new if word not in ids] if ids else new)
        self.update(ids)
        for i, word in zip(gaps, new):
            found[i] = ids[word]
        return found

    def _encoded(self, new: list[str]) -> dict[str, bytes]:
        plain = _PLAIN("\n".join(new)) if self.parts_of else []
        if self.apart.search("\n".join(plain)):
            plain = [word for word in plain if not self.apart.search(word)]
        found = self.parts_of.findall("\n".join([*plain, ""]).lower()) if plain else []
        self._merge({*found})
        ids = dict(zip(plain, b"".join(map(self.parts.__getitem__, found)).split(_NO_ID)))
        others = set(new).difference(plain) if len(plain) < len(new) else set()
        self.learn(others)
        return ids | {word: self[word] for word in others}

    def _merge(self, parts: set[str]) -> None:
        new = parts.difference(self.parts)
        if len(self.parts) + len(new) > REMEMBERED:
            self.parts.clear()
            new = parts
        self.parts["\n"] = _NO_ID
        parts = list(new - {"\n"})
        merge = self.tokenizer.model.tokenize
        ids: list[int] = []
        for shown in "\n".join(parts).encode().decode("latin-1").translate(_SHOWN).split("\n") if parts else []:
            ids += [token.id for token in merge(shown)]
            ids.append(0xFFFFFFFF)
        self.parts.update(zip(parts, np.array(ids, dtype="<u4").tobytes().split(_NO_ID)))


#: Stands between words, as no four bytes of ids below 2**24 do.
_NO_ID = b"\xff" * 4
#: Words of characters that normalising only lower-cases: printable ASCII and most of the Latin letters beyond it.
_PLAIN = re.compile("^[!-~\u00a1-\u00ac\u00ae-\u012f\u0131-\u017e]+$", re.MULTILINE).findall
#: The letters by which byte-level tokenizers show bytes that are not printable; line ends stay, to part what is shown.
_SHOWN = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173]) if byte != 10}


def _lower_case_parts(tokenizer: dict) -> str | None:
    """The pattern of the parts of lower-cased words, if that is how the tokenizer finds them."""
    normalizer, splitter = tokenizer["normalizer"] or {}, tokenizer["pre_tokenizer"] or {}
    steps = {s["type"] for s in normalizer.get("normalizers", [])}
    splits = splitter.get("pretokenizers", [])
    if (tokenizer["model"]["type"] != "BPE" or not {"Lowercase"} <= steps <= {"NFC", "Replace", "Lowercase"}
            or [s["type"] for s in splits] != ["Split", "ByteLevel"]
            or any(s["type"] == "Replace" and s["pattern"] != {"Regex": r"\s+"} for s in normalizer["normalizers"])
            or (splits[0]["behavior"], splits[0]["invert"]) != ("Removed", True)
            or splits[1]["add_prefix_space"] or splits[1]["use_regex"]):
        return None
    return splits[0]["pattern"].get("Regex")


def _compiled(pattern: str) -> re.Pattern | regex.Pattern:
    """``pattern`` for plain characters: with their classes spelled out, ``re`` needs half the time of ``regex``."""
    plain = "".join(map(chr, range(0x180)))

    def spelled(group: re.Match) -> str:
        return re.sub(r"\\p\{\w+\}", lambda kind: re.escape("".join(regex.findall(kind[0], plain))), group[0])

    try:
        return re.compile(re.sub(r"\[[^]\\[]*(?:\\.[^]\\[]*)*\]", spelled, pattern))
    except re.error:
        return regex.compile(pattern)


@cache
def _pieces(path: str) -> Words:
    return Words(path)


def encode(texts: list[str], path: str, width: str = "<u4") -> Iterator[bytes]:
    """Ids of each text as integers of type ``width``, for a tokenizer that drops white space."""
    pieces = _pieces(path)
    for held in slices(texts, SLICE_CHARS):
        cut = pc.ascii_split_whitespace(pa.array(held, pa.large_string()))
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(pieces.coded(distinct), pa.large_binary()).take(words.indices)
        # The ids of a text's words lie side by side, in order.
        _, places, data = ids.buffers()
        ends = (np.frombuffer(places, dtype=np.int64)[cut.offsets.to_numpy()] // 4).tolist() if len(ids) else [0] * (len(held) + 1)
        data = np.frombuffer(data or b"", dtype="<u4", count=ends[-1]).astype(width)
        for start, end in zip(ends, ends[1:]):
            yield data[start:end].tobytes()


def _draft(docs: DataFrame, path: str, end_id: int, width: str) -> DataFrame:
    """Token ids of each document as integers of type ``width``, in any order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        end = np.array([end_id], dtype=width).tobytes()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ids = pa.array((coded + end for coded in encode(texts, path, width)), pa.large_binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids.cast(pa.binary())], names=["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids binary")


def _frequencies(draft: DataFrame, width: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for column in (batch.column("ids") for batch in batches if len(batch)):
            # The ids of a batch lie side by side.
            _, places, data = column.buffers()
            start, end = np.frombuffer(places, dtype=np.int32)[[column.offset, column.offset + len(column)]]
            ids = np.frombuffer(data, dtype=np.uint8)[start:end].view(width)
            for at in range(0, len(ids), BLOCK_TOKENS):
                found = np.bincount(ids[at:at + BLOCK_TOKENS], minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
        tokens = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts[tokens])], names=["token", "n"])

    return draft.select("ids").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1) -> None:
    """Encode ``docs`` and write them to the new folder ``folder``.

    ``tokenizer_path`` names a file of the tokenizers library that drops white
    space and that every executor can read.  Each document ends with
    ``end_id``; a null text is the empty text.  Rows that repeat an id stay
    side by side, a null id comes first.  Other columns are ignored; an empty
    table gives an empty folder of files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    largest = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    width = "<u2" if largest < 1 << 16 else "<u4"
    _draft(docs, tokenizer_path, end_id, width).write.option("compression", "zstd").parquet(f"{folder}/draft")
    draft = spark.read.parquet(f"{folder}/draft")
    # One row per token of the vocabulary, whatever the corpus.
    ranked = _frequencies(draft, width).orderBy(F.desc("n"), "token").toArrow()
    tokens = ranked.column("token").to_numpy()
    rank_of = np.zeros(int(tokens.max(initial=0)) + 1, dtype="<u4")
    rank_of[tokens] = np.arange(len(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, np.ndarray]] = []
        size, block = 0, 0

        def packed() -> pa.RecordBatch:
            control, data = pack_ranks(rank_of[np.concatenate([ids for _, ids in held])])
            return pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([[i for i, _ in held]], pa.list_(pa.int64())),
                 pa.array([[len(ids) for _, ids in held]], pa.list_(pa.int64())),
                 pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                names=["block", "doc_ids", "n_tokens", "control", "data"])

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                held.append((doc_id, np.frombuffer(ids.as_py(), dtype=width)))
                size += len(held[-1][1])
                if size >= BLOCK_TOKENS:
                    yield packed()
                    held, size, block = [], 0, block + 1
        if held:
            yield packed()

    blocks = draft.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(
        run, "block bigint, doc_ids array<bigint>, n_tokens array<bigint>, control binary, data binary")
    (blocks.withColumn("part", F.spark_partition_id())
     .write.option("compression", "zstd").parquet(f"{folder}/tokens"))
    spark.createDataFrame(ranked.select(["token"])).coalesce(1).write.parquet(f"{folder}/ranks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents read back from their files, with the ids themselves.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, and ``ids`` as little-endian 32-bit integers.
    """
    rows = _decoded(spark, folder, lambda ids: ids.tobytes(), pa.binary(), "binary")
    return _with_starts(rows).withColumnRenamed("value", "ids")


def _decoded(spark: SparkSession, folder: str, digest, arrow_type: pa.DataType, sql_type: str) -> DataFrame:
    ship_package(spark)
    tokens = spark.read.parquet(f"{folder}/ranks").toArrow().column("token").to_numpy().astype("<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = row["n_tokens"]
                ids = tokens[unpack_ranks(row["control"], row["data"], sum(counts))]
                ends = np.cumsum(counts)
                values = [digest(ids[end - n:end]) for n, end in zip(counts, ends.tolist())]
                k = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * k, pa.int32()), pa.array([row["block"]] * k, pa.int64()),
                     pa.array(range(k), pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(values, arrow_type)],
                    names=["part", "block", "place", "doc_id", "n_tokens", "value"])

    return spark.read.parquet(f"{folder}/tokens").mapInArrow(
        run, f"part int, block bigint, place bigint, doc_id bigint, n_tokens bigint, value {sql_type}")


def _with_starts(rows: DataFrame) -> DataFrame:
    """Add up the tokens before each document: of earlier files, and of its own."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy("part").orderBy("block", "place").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(parts, "part")
            .select("doc_id", (F.col("part_start") + F.col("inside")).alias("start"), "n_tokens", "value"))


def encoded(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` to token files in the shared folder and return what the files hold.

    One row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token_files")
    write_token_files(docs, tokenizer_path, folder)
    rows = _decoded(spark, folder, lambda ids: zlib.crc32(ids.tobytes()), pa.int64(), "bigint")
    return _with_starts(rows.checkpoint()).withColumnRenamed("value", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files, read back."""
    return encoded(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
