"""Shared fixtures: a local Spark session and small made-up documents."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelpulse.session import build_session

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, node string"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "3", "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return session


@pytest.fixture(scope="session")
def prose():
    """Distinct invented sentences."""
    return [" ".join(f"w{(i * 37 + j * j * 11) % 997}{'abc'[j % 3]}" for j in range(60)) for i in range(12)]


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Nulls, empty and long texts, repeated rows and ids, and columns that operators use names of."""
    texts = [None, "", " \n", prose[0], prose[0], prose[1] + " more", prose[1], "x", "x", "word " * 30_000, prose[2]]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 3 == 0 else f"s{i % 2}", None, "a", "b")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[-1], (10, prose[3], "de", "s1", 5, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
