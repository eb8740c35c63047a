"""From raw documents to token files for training, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents
that contain benchmark items go, the sources are mixed to their target
weights, and the result is encoded.  Each stage reads what the one before it
wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import decontamination, mixing, similarity_join, token_files, toxicity
from reelpulse.llm.common import documents
from reelpulse.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier, fitted to the labelled ones, does not find toxic."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.learn(docs, labels, F.lit(True)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return similarity_join.one_per_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token files of the mix, as read back: one row per document."""
    return token_files.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
