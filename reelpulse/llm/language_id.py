"""Language of a text, told in two steps.

A text is first assigned to a language family.  Within the family, one linear
support vector machine per pair of languages compares just these two, and the
language that wins most comparisons is the answer.  Features are counts of
hashed byte trigrams over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.common import documents
from reelpulse.session import ship_package

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no is",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk pl cs sk bg sr hr sl",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indic": "hi bn mr ur pa ne",
}
#: Texts per language that the machines are fitted on, on average.
FIT_TEXTS = 1500
BUCKETS = 4096
BLOCK_BYTES = 1 << 20
UNDETERMINED = "und"

_SIGN = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions and Roman numerals are none."""
    return any(sign[0].isalpha() for sign in _SIGN.finditer(text))


def _symbols() -> np.ndarray:
    """A class for each byte: letters without case, parts of other characters, and all else."""
    table = np.zeros(256, dtype=np.int64)
    for i in range(26):
        table[[ord("a") + i, ord("A") + i]] = i + 1
    table[128:] = 27 + np.arange(128) % 37
    return table


SYMBOLS = _symbols()
BUCKET_OF = (np.arange(64 ** 3, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).astype(np.int64)


def features(text: str) -> np.ndarray:
    """Square roots of trigram counts, scaled to length 1."""
    data = text.encode()
    counts = np.zeros(BUCKETS)
    for i in range(0, len(data), BLOCK_BYTES):
        s = SYMBOLS[np.frombuffer(data[i:i + BLOCK_BYTES + 2], dtype=np.uint8)]
        counts += np.bincount(BUCKET_OF[s[:-2] * 4096 + s[1:-1] * 64 + s[2:]], minlength=BUCKETS)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, decay: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights, the intercept last, of a linear SVM with squared hinge loss; classes weigh the same."""
    mean = x.mean(axis=0)
    x = x - mean
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, dtype=np.float32)
    rate = 1 / (decay + 4)
    for step in range(steps):
        slack = weight * np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * y
        new = ahead + rate * (2 * np.append(slack @ x, slack.sum()) - decay * ahead)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return np.append(w[:-1], w[-1] - mean @ w[:-1]).astype(np.float32)


@dataclass
class Model:
    """Machines for families and for pairs of languages, as rows of ``weights``."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence, between 0 and 1."""
        if not self.families or text is None or not has_letter(text):
            return UNDETERMINED, 0.0
        margins = self.weights[:, :-1] @ features(text) + self.weights[:, -1]
        names = list(self.families)
        of_family = margins[:len(names)]
        family = int(np.argmax(of_family))
        least = float(of_family[family]) if len(names) > 1 else np.inf
        languages = self.families[names[family]]
        wins = dict.fromkeys(languages, 0.0)
        decided = []
        for (one, other), margin in zip(self.pairs, margins[len(names):].tolist()):
            if one in wins:
                wins[one if margin > 0 else other] += 1 + min(abs(margin), 9) / 100  # margins settle ties
                decided.append((one, other, abs(margin)))
        language = max(wins, key=wins.get)
        least = min([least, *(m for one, other, m in decided if language in (one, other))])
        return language, float(1 / (1 + np.exp(-3 * min(least, 10.0))))


def fit(x: np.ndarray, languages: list[str]) -> Model:
    """Fit the machines to feature rows and their languages."""
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
    known = np.array(languages, dtype=object)
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        families.setdefault(family_of.get(language, language), []).append(language)
    rows = [fit_svm(x, np.isin(known, members)) if len(families) > 1 else np.zeros(BUCKETS + 1, np.float32)
            for members in families.values()]
    pairs = [pair for members in families.values() for pair in combinations(members, 2)]
    for one, other in pairs:
        both = np.isin(known, [one, other])
        rows.append(fit_svm(x[both], known[both] == one))
    return Model(families, pairs, np.array(rows, dtype=np.float32))


def learn(docs: DataFrame, learnable: Column) -> Model:
    """Fit a model to a bounded sample of the ``learnable`` rows with a language and letters.

    The sample takes about FIT_TEXTS whole texts of each language, the same in
    every run.
    """
    ship_package(docs.sparkSession)
    usable = docs.filter(learnable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return Model({}, [], np.zeros((0, BUCKETS + 1), np.float32))
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, FIT_TEXTS / n))))
    drawn = (F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 40)) / float(1 << 40)) < share[F.col("lang")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(lang, features(text).tobytes()) for lang, text in
                    zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()) if has_letter(text)]
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in kept], pa.string()),
                                              pa.array([k[1] for k in kept], pa.binary())], names=["lang", "x"])

    rows = usable.filter(drawn).select("lang", "text").mapInArrow(run, "lang string, x binary").toArrow()
    if not rows.num_rows:
        return Model({}, [], np.zeros((0, BUCKETS + 1), np.float32))
    x = np.stack([np.frombuffer(v.as_buffer(), dtype=np.float32) for v in rows.column("x")])
    return fit(x, rows.column("lang").to_pylist())


def languages(docs: DataFrame, model: Model) -> DataFrame:
    """Predicted language of each whole text: ``doc_id``, ``lang_pred`` and ``score``.

    A null text and one without a letter are ``und``, with score 0.  Each row
    counts for itself, repeated or not; only the text is looked at; an empty
    table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages(docs, learn(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
