"""Token counts of whole texts, exactly as their tokenizer gives them.

Ordinary documents are cut at single spaces between two other characters,
where a byte-level tokenizer always starts a new word.  Huge documents are
encoded in overlapping chunks: both chunks know the starts of their words in
the overlap, and from the first start they share on, they cannot differ.  The
counts are spliced there.  A start only counts if the second chunk would have
seen a special token around it whole.  Without a shared start the overlap is
widened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.common import byte_length, documents
from reelpulse.llm.pieces import MARK, Pieces, slices
from reelpulse.session import ship_package

#: Texts of more characters are encoded in chunks of this size.
CHUNK_CHARS = 32_768
#: Characters that neighbouring chunks share at first.
OVERLAP_CHARS = 256
#: Tokens up to which a document fits a model's context.
CONTEXT = 1024

_CUT = re.compile(r"(?<=\S) (?=\S)")
_UNSURE = 1 << 48  # added to a sum, it shows that a piece was cut beside other white space


def _starts(tokenizer, text: str, offset: int) -> tuple[dict[int, int], int]:
    """Tokens before each word start of a chunk, by its place in the whole text; and all its tokens."""
    coded = tokenizer.encode(text, add_special_tokens=False)
    starts, last = {}, None
    for i, (word, (begin, _)) in enumerate(zip(coded.word_ids, coded.offsets)):
        if word != last or word is None:
            starts.setdefault(begin + offset, i)
        last = word
    return starts, len(coded.ids)


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, from overlapping chunks spliced where their words start together.

    A chunk must be longer than any special token.
    """
    special = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    counted = 0
    starts, size = _starts(tokenizer, text[:chunk], 0)
    end = min(chunk, len(text))
    skip = 0  # tokens of the chunk that lie before its splice
    while end < len(text):
        # Less cannot reach a word start that the chunk knows.
        wider = max(overlap, end - next(reversed(starts), end) + special + 1)
        while True:
            begin = max(end - wider, 0)
            # Reaching far back costs as much as going on as far, so a huge word is not encoded anew for every chunk.
            ahead = end + max(chunk, wider)
            following, following_size = _starts(tokenizer, text[begin:ahead], begin)
            first = begin + max(special, 1) if begin else 0
            shared = [p for p in following if first <= p < end and starts.get(p, -1) >= skip]
            if shared or begin == 0:
                break
            wider *= 2
        if shared:
            splice = min(shared)
            counted += starts[splice] - skip
            skip = following[splice]
        else:  # the chunk reaches back to the start of the text and replaces all before it
            counted = skip = 0
        starts, size = following, following_size
        end = min(ahead, len(text))
    return counted + size - skip


class Counter:
    """Counts the tokens of many texts with one tokenizer."""

    def __init__(self, path: str) -> None:
        self.pieces = Pieces(path, len, " " + MARK)
        self.pieces.tokenizer.no_truncation()
        self.pieces.tokenizer.no_padding()

    def count(self, texts: list[str]) -> list[int]:
        counts = []
        for held in slices(texts):
            short = [t.split(" ") if len(t) <= CHUNK_CHARS else None for t in held]
            self._learn(short)
            for text, cut in zip(held, short):
                counts.append(count_in_chunks(self.pieces.tokenizer, text) if cut is None
                              else self._count(text, cut))
        return counts

    def _learn(self, cuts: list[list[str] | None]) -> None:
        seen: set[str] = set()
        for cut in cuts:
            if cut:
                seen.update(cut[1:])
        unsure = {p for p in seen if not p or p[0].isspace() or p[-1].isspace()}
        self.pieces.learn(seen - unsure, prefix=" ")
        self.pieces.update(dict.fromkeys(unsure, _UNSURE))

    def _count(self, text: str, cut: list[str]) -> int:
        first = len(self.pieces.ids(cut[0]))
        total = first + sum(map(self.pieces.__getitem__, cut[1:]))
        if total < _UNSURE and not cut[0][-1:].isspace():
            return total
        cut = _CUT.split(text)
        return sum(len(self.pieces.ids(p if i == 0 else " " + p)) for i, p in enumerate(cut))


@cache
def _counter(path: str) -> Counter:
    return Counter(path)


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Size of each document: ``doc_id``, ``n_bytes`` and ``n_tokens``.

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library
    that every executor can read.  No tokens are added; a special token
    written in a text counts as one.  A null text is the empty text, with no
    tokens.  Each row counts for itself, repeated or not; other columns are
    ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _counter(tokenizer_path)
        for batch in batches:
            counts = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", byte_length(F.col("text")).alias("n_bytes"),
                       F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and whether they exceed the context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (token_counts(documents(spark, data_dir), path)
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT))
