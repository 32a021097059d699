import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from soundledger.llm import hard_negatives as module
from soundledger.llm.hard_negatives import hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, is_anchor, k=5):
    """All scores of every anchor, in plain integers."""
    rows = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
            if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    out = []
    for anchor, (label, vector) in rows.items():
        if is_anchor(anchor):
            scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, of == label) for i, (of, other) in rows.items() if i != anchor)
            for positive, p, _ in [s for s in scored if s[2]][:k]:
                fits = [(n, i) for n, i, same in scored if not same and 80 * -positive <= 100 * -n <= 100 * -positive][:k]
                out += [(anchor, p, rank, i, -positive, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


def clusters(n, dimensions, seed, spread=0.3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))
    points = centres[rng.integers(0, 12, n)] + spread * rng.normal(size=(n, dimensions))
    return [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(points)]


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_matches_scoring_every_pair(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "BLOCK_BITS", 6)
    rows = clusters(1500, 10, 1, spread)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 2), (3, [0.9, 5.0], 2), (4, [0.0, 0.0], 2), (10, [0.0, 0.0], 1), (11, [-1.0, 0.0], 3),
            (12, [-1.0, 0.5], 3), (20, [0.0, 1e3], 2), (21, [1e3, 1e3], 1)]
    absent = [(None, [1.0, 0.0], 2), (5, None, 2), (6, [1.0, None], 2), (7, [nan, 1.0], 2), (8, [inf, 1.0], 1), (9, [1.0, 0.0], None)]
    df = spark.createDataFrame(rows + absent + rows[:4], SCHEMA).selectExpr("*", "1 as block", "2 as score", "3 as id")
    got = hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 10 == 0)


def test_huge_components_and_short_vectors(spark):
    rows = [(0, [1e300, 1.0], 1), (1, [1e300], 1), (2, [16384.0], 2)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 2**44, 2**44)]


def test_bounds_hold_for_all_rows_of_a_window():
    rng = np.random.default_rng(2)
    vectors, references = rng.normal(size=(400, 6)) * 100, rng.normal(size=(8, 6))
    norm = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(vectors @ references.T / norm[:, None] / np.linalg.norm(references, axis=1))
    rows = np.argsort(angles[:, 0])[:20]
    norms = np.array([[norm[rows].min(), norm[rows].max()]])
    low, high = score_bounds(norm, angles, norms, angles[rows].min(0)[None], angles[rows].max(0)[None])
    scores = vectors @ vectors[rows].T
    assert (scores >= low).all() and (scores <= high).all() and (high < norm[:, None] * norms[0, 1] * 0.99).any()


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
