"""Toxicity by weak supervision.

Many weak voters look at a text: a lexicon for each word stem that toxic texts
favour, and patterns of shouting and insistence.  A generative label model
estimates from their agreement how accurate each voter is and which voters
repeat one another, and gives every text a posterior label.  A linear
classifier over words and stems learns those labels and scores all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from sys import intern
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.common import documents
from reelpulse.session import ship_package

#: Labelled texts of each class that are fitted on, on average.
FIT_TEXTS = 2000
#: Letters that a word stem may have.
STEMS = (4, 5, 6, 7)
#: Lexicon voters and classifier features, at most.
VOTERS = 200
FEATURES = 2000
#: A token tells something if its share of toxic texts is this many standard deviations above the mean,
#: if at least PURE of its texts are toxic, and if these are LEAST or more.
NOTICEABLE = 5
PURE = 0.8
LEAST = 3
#: Standard deviations suffice that LEAST purely toxic texts reach, if chance hardly does (CHANCE), or that
#: COVER of all toxic texts reach, where there are few.
CHANCE = 4
COVER = 0.02
#: Correlation within a class from which two voters count as one opinion.
REPEATS = 0.6
#: Score from which a text counts as toxic.
THRESHOLD = 0.7

WORDS = re.compile(r"[^\W\d_]+")
PATTERNS = {
    "shouting": re.compile(r"(?:\b[A-Z]{4,}\b\W+){3}"),
    "insisting": re.compile(r"[!?]{3,}"),
    "stretched": re.compile(r"([^\W\d_])\1{3,}"),
}


def words_of(text: str) -> set[str]:
    """Distinct words of a text in lower case."""
    return set(WORDS.findall(text.lower()))


def with_stems(words: set[str]) -> set[str]:
    """The words, and their stems marked with an asterisk."""
    return words.union(*({w[:k] + "*" for w in words if len(w) >= k} for k in STEMS))


def without_copies(rows: list[tuple[set[str], list[str], bool]]) -> list[tuple[set[str], list[str], bool]]:
    """Keep one of the texts that look like edited copies of each other.

    Copies would make each of their words a sign.  They are told by sharing
    two words that are drawn by hash.
    """
    def drawn(words: set[str]) -> tuple[str, ...]:
        return tuple(min((crc32(w[::way].encode()), w) for w in words)[1] for way in (1, -1)) if words else ()

    ordered = sorted(rows, key=lambda r: (len(r[0]), sorted(r[0]), r[2]))
    return list({(drawn(words), toxic): (words, patterns, toxic) for words, patterns, toxic in ordered}.values())


@dataclass
class Model:
    """A linear classifier over the presence of words and stems."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        margin = self.intercept
        if self.weights:
            margin += sum(self.weights[t] for t in sorted(with_stems(words_of(text or "")) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def telling(docs: list[set[str]], toxic: np.ndarray, most: int) -> dict[str, float]:
    """Words and stems whose texts are nearly all toxic.

    Returns by how many standard deviations.  Of a word and its stems only the
    one that tells most is used.
    """
    found: dict[str, list[float]] = {}
    for doc, p in zip(docs, toxic.tolist()):
        for t in with_stems(doc):
            entry = found.setdefault(t, [0, 0.0])
            entry[0] += 1
            entry[1] += p
    mean = float(toxic.mean())
    spread = max(mean * (1 - mean), 1e-9)
    reached, covering = ((n * (1 - mean) / mean) ** 0.5 for n in (LEAST, max(LEAST, COVER * float(toxic.sum()))))
    enough = min(NOTICEABLE, max(CHANCE, reached), covering)
    strength = {t: z for t, (n, p) in found.items() if p >= LEAST - 0.5 and p >= PURE * n
                and (z := (p - n * mean) / (n * spread) ** 0.5) >= enough}
    chosen: dict[str, float] = {}
    covered: set[str] = set()
    for t in sorted(strength, key=lambda t: (-strength[t], t)):
        bare = t.rstrip("*")
        chain = {bare[:k] + "*" for k in STEMS if len(bare) >= k}
        if len(chosen) < most and t not in covered and not chain & chosen.keys():
            chosen[t] = strength[t]
            covered |= chain
    return chosen


def label_model(votes: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of each row of 0/1 votes, by expectation maximisation.

    A voter that does not fire abstains.  Each has a rate of firing on toxic
    and on clean texts.  Voters whose votes correlate within a class share their weight, so
    that ten copies of one opinion do not outvote two independent ones.
    ``known`` labels are only the first guess.
    """
    prior = known.mean()
    posterior = np.where(known, 0.98, 0.02)
    for _ in range(rounds):
        rates = []
        correlation = np.zeros((votes.shape[1],) * 2)
        for side in (posterior, 1 - posterior):
            rate = (side @ votes + 0.1) / (side.sum() + 1)
            centred = (votes - rate) * np.sqrt(side / max(side.sum(), 1e-9))[:, None]
            covariance = centred.T @ centred
            scale = np.sqrt(np.maximum(np.diag(covariance), 1e-6))
            correlation += 0.5 * np.clip(covariance / scale / scale[:, None], 0, 1)
            rates.append(rate)
        np.fill_diagonal(correlation, 1)
        weight = 1 / np.where(correlation > REPEATS, correlation, 0).sum(axis=1)
        margin = np.log(prior / (1 - prior)) + votes @ (weight * np.log(rates[0] / rates[1]))
        new = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return new


def fit_classifier(docs: list[set[str]], target: np.ndarray, decay: float = 1e-4, steps: int = 300) -> Model:
    """Logistic regression of soft labels on the tokens that tell most about them."""
    names = list(telling(docs, target, FEATURES))
    place = {t: i for i, t in enumerate(names)}
    x = np.zeros((len(docs), len(names) + 1), dtype=np.float32)
    x[:, -1] = 1
    for i, doc in enumerate(docs):
        x[i, [place[t] for t in with_stems(doc) & place.keys()]] = 1
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-3)  # rare and frequent tokens learn equally fast
    x *= scale
    rate = 4 / max(np.square(x).sum(axis=1).mean(), 1e-9)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - rate * ((p - target.astype(np.float32)) @ x / len(x) + decay * ahead)
        w, ahead = new, new + step / (step + 3) * (new - w)
    w = w * scale
    return Model(float(w[-1]), {t: float(v) for t, v in zip(names, w) if abs(v) > 1e-3})


def learn(docs: DataFrame, labels: DataFrame, learnable: Column) -> Model:
    """Fit a model to a bounded sample of the ``learnable`` labelled documents.

    The sample takes about FIT_TEXTS whole texts of each class, the same in
    every run.  Without a labelled document of each class, every text scores
    the share of toxic labels.
    """
    ship_package(docs.sparkSession)
    known = labels.filter(F.col("toxic").isNotNull() & learnable).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    prior = sizes.get(True, 0) / max(sum(sizes.values()), 1)
    if len(sizes) < 2:
        return Model(30.0 if prior else -30.0)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 40)) / float(1 << 40)
    share = F.when(F.col("toxic"), FIT_TEXTS / sizes[True]).otherwise(FIT_TEXTS / sizes[False])
    sample = known.filter(drawn < share).dropDuplicates(["doc_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            fired = [[name for name, pattern in PATTERNS.items() if pattern.search(t)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([sorted(words_of(t)) for t in texts], pa.list_(pa.string())),
                 pa.array(fired, pa.list_(pa.string()))], names=["toxic", "words", "patterns"])

    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
            .select("toxic", "text").mapInArrow(run, "toxic boolean, words array<string>, patterns array<string>")
            .toArrow().to_pylist())
    return fit([(set(map(intern, r["words"])), r["patterns"], r["toxic"]) for r in rows])


def fit(rows: list[tuple[set[str], list[str], bool]]) -> Model:
    """Fit a model to texts, given as their words, the patterns they show and their label."""
    rows = without_copies(rows)
    toxic = np.array([r[2] for r in rows], dtype=bool)
    if toxic.all() or not toxic.any():
        return Model(30.0 if toxic.any() else -30.0)
    texts = [words for words, _, _ in rows]
    leads = list(telling(texts, toxic.astype(float), VOTERS))
    # One more voter speaks for a clean text: the one that fires where no lexicon does.
    votes = np.array([[lead in t for lead in leads] + [name in patterns for name in PATTERNS]
                      + [t.isdisjoint(leads)]
                      for t, (_, patterns, _) in zip(map(with_stems, texts), rows)], dtype=float)
    return fit_classifier(texts, label_model(votes, toxic))


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """Toxicity of each whole text: ``doc_id``, ``score`` and ``predicted``.

    A null text scores like an empty one.  Each row counts for itself,
    repeated or not; only the text is looked at; an empty table gives an empty
    result.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"doc_id {id_type}, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that score below THRESHOLD, with all their columns."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t.as_py()) < THRESHOLD for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of two thirds of them."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = scores(docs, learn(docs, labels, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
