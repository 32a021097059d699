import numpy as np
import pytest
from pyspark.sql import functions as F

from soundledger.llm.neighbours import hilbert_keys, nearest_embeddings_job, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(ids, vectors, queries, k=20):
    out = []
    for q in queries:
        score = (vectors * vectors[q]).sum(1)
        order = [i for i in np.lexsort((ids, -score)) if i != q][:k]
        out += [(int(ids[q]), n, int(ids[i]), pytest.approx(score[i], abs=1e-12)) for n, i in enumerate(order, 1)]
    return sorted(out, key=lambda r: r[:2])


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_stored_embeddings_match_brute_force(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = sorted(tuple(r) for r in nearest_embeddings_job(spark, f"{data_root}/sf0.1").collect())
    assert got == brute_force(ids, vectors, np.flatnonzero(ids % 20 == 0))


def test_clusters_and_copies(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(60, 16)), 100, axis=0) + rng.normal(size=(6000, 16)) * 0.05
    vectors[:1500] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    ids = rng.permutation(6000)
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], SCHEMA)
    got = sorted(tuple(r) for r in nearest_neighbours(rows, F.col("vec_id") % 100 == 0, k=5).collect())
    assert got == brute_force(ids, vectors, np.flatnonzero(ids % 100 == 0), k=5)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 1.0]), (7, [-1.0, 0.5]), (8, [])]
    rows = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as query", "1 as id")
    out = nearest_neighbours(rows, F.col("vec_id") % 2 == 0)
    assert [tuple(r) for r in out.orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 7, -1.0)]
    assert nearest_neighbours(rows.limit(0), F.lit(True)).collect() == []
