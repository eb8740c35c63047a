"""Mined negatives against a comparison of all vectors, on made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelpulse.llm import hard_negatives as hn

SCHEMA = "id bigint, label int, vector array<float>, low int, anchor string"


def mined_plainly(rows, is_anchor):
    usable = [(i, label, [math.floor(256 * float(x)) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    dims = max(len(v) for _, _, v in usable)
    matrix = np.array([v + [0] * (dims - len(v)) for _, _, v in usable])
    want = set()
    for at, (anchor, label, _) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        scores = (matrix @ matrix[at]).tolist()
        ranked = sorted((-s, i, other) for s, (i, other, _) in zip(scores, usable) if i != anchor)
        for positive, p, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(s, i) for s, i, other in ranked if other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            want |= {(anchor, p, rank, i, -positive, -s) for rank, (s, i) in enumerate(fits[:3], 1)}
    return want


def close_vectors(n, dims=8, seed=3):
    """Vectors around a few directions, of different lengths, some the same."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, dims))
    vectors = centres[random.integers(0, 6, n)] + random.normal(size=(n, dims)) * random.choice([0.05, 0.5, 2], (n, 1))
    vectors *= random.choice([0.1, 1, 3], (n, 1))
    vectors[::9] = vectors[0]
    return [(i, int(random.integers(0, 4)), v) for i, v in enumerate(vectors.astype(np.float32).tolist())]


@pytest.mark.parametrize("sizes", [(2048, 512, 2048), (64, 16, 40)])
def test_negatives_equal_those_of_all_comparisons(spark, monkeypatch, sizes):
    for name, size in zip(("BUCKET", "BLOCK", "FIRST"), sizes):
        monkeypatch.setattr(hn, name, size)
    rows = close_vectors(700)
    rows += [(1000, None, [1.0] * 8), (1050, 1, None), (1100, 1, [float("nan")] * 8), (1150, 1, [None] * 8),
             (1200, 2, [float("inf")] * 8), (1250, 2, [1.0, 2.0]), (1300, 2, []), (1350, 9, [0.0] * 8)]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = {tuple(r) for r in hn.hard_negatives(vectors, F.col("id") % 10 == 0).collect()}
    assert got == mined_plainly(rows, lambda i: i % 10 == 0)


def test_an_empty_table_has_no_negatives(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0


def test_lists_give_every_vector_within_an_angle():
    vectors = np.array([v for _, _, v in close_vectors(500, seed=5)], dtype="<f4")
    ids = np.arange(len(vectors))
    lists = np.argsort(hn._directions(vectors), axis=0, kind="stable").T.astype("<u2")
    bucket = hn.Bucket(ids.tobytes(), ids.tobytes(), vectors.tobytes(), lists.tobytes())
    cosines = bucket.directions @ bucket.directions.T
    told = 0
    for row in range(0, 500, 7):
        found = bucket.candidates(bucket.directions[row], 0.97)
        if found is not None:
            told += 1
            assert set(np.flatnonzero(cosines[row] >= 0.97)) <= set(found.tolist())
    assert told > 30
