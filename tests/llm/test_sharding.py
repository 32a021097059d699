from collections import Counter

import numpy as np
import pytest

from soundledger.llm.sharding import document_shards_job, permuted, row_number_at, sharded


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_can_be_undone(size):
    for seed in (0, 7, -1):
        out = permuted(np.arange(size), size, seed)
        assert sorted(out) == list(range(size))
        assert permuted(out, size, seed, inverse=True).tolist() == list(range(size))
    assert permuted(np.zeros(0, np.int64), 0).tolist() == []


def test_shuffle_leaves_little_order():
    out = permuted(np.arange(10_000), 10_000)
    assert abs(np.corrcoef(np.arange(10_000), out)[0, 1]) < 0.05
    assert np.mean(np.abs(np.diff(out)) < 100) < 0.05


def laws_hold(rows, shards):
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots.get(s, [])) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and set(slots) <= set(range(shards))


def test_repeated_rows_missing_ids_and_clashing_names(spark):
    rows = [(None, "a", 1), (None, None, 2)] + [(7, "same", 3)] * 40 + [(i, "x" * i, i) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, `shard` string, `a.b` long")
    got = sharded(df, ["id", "a.b"], shards=5, seed=3).collect()
    assert Counter((r.id, r["a.b"]) for r in got) == Counter((r[0], r[2]) for r in rows)
    laws_hold(got, 5)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    for r in got:
        number = row_number_at(np.array([r.shard]), np.array([r.slot]), len(rows), 5, 3)[0]
        assert number == r.number and (ordered[number][0], ordered[number][2]) == (r.id, r["a.b"])
    assert sorted(map(str, got)) == sorted(map(str, sharded(df.repartition(3), ["id", "a.b"], shards=5, seed=3).collect()))


def test_empty_table(spark):
    assert sharded(spark.createDataFrame([], "id long"), ["id"]).collect() == []


def test_stored_documents(spark, data_root):
    rows = document_shards_job(spark, f"{data_root}/sf0.01").collect()
    docs = {d.doc_id: d.text for d in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode()) + 8 for i, t in docs.items()}
    laws_hold(rows, 24)
