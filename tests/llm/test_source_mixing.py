import re

import pytest
from pyspark.sql import functions as F

from soundledger.llm.source_mixing import mixed, source_mixing_job, targets, with_repetitions


def shared_in_rounds(sizes, weights, most=3):
    """Share the total by weight, clamp what is above its limit, share the rest again."""
    total, targets, free = sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        left = total - sum(t for i, t in enumerate(targets) if i not in free)
        share = {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        over = {i for i in free if share[i] > most * sizes[i]}
        for i in over or free:
            targets[i] = most * sizes[i] if over else share[i]
        free -= over or free
    return targets


@pytest.mark.parametrize("sizes", [[100, 5, 40, 1, 900, 3, 0], [10], [0, 0], [7, 7, 7, 7]])
def test_targets_match_sharing_in_rounds(spark, sizes):
    names = [*(f"s{i:02}" for i in range(len(sizes) - 1)), None]
    rows = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r.source: r.target for r in targets(rows).collect()}
    assert [got[n] for n in names] == pytest.approx(shared_in_rounds(sizes, [1 + i % 3 for i in range(len(sizes))]))


def test_stored_documents(spark, data_root):
    rows = source_mixing_job(spark, f"{data_root}/sf0.01").collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    assert len(rows) == len(docs)
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or "")) for r in rows)
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        source = docs[r.doc_id].source
        taken[source] = taken.get(source, 0) + r.taken
        target[source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(taken[s] == pytest.approx(target[s], rel=0.1) for s in target)
    assert sorted(rows) == sorted(source_mixing_job(spark, f"{data_root}/sf0.01").collect())


def test_mix_repeats_whole_documents_and_keeps_columns(spark):
    rows = [(i, "a b c", "small" if i < 10 else None, i) for i in range(100)] + [(None, None, "small", 1), (5, " ", "small", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    out = mixed(docs)
    assert out.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    # The small source weighs half as much as null, but stops at three times its ten documents.
    assert all(counts[i] == 3 for i in range(10) if i != 5)
    assert out.where("source is null").count() == pytest.approx(70, abs=3)
    plan = with_repetitions(docs, "m").where(F.col("m.size") > 0)
    assert plan.agg(F.sum(F.col("m.size") * F.col("m.times"))).first()[0] == pytest.approx(300, rel=0.05)


def test_clashing_names_and_long_texts(spark):
    docs = spark.createDataFrame([(1, "a " * 300_000, "x", 7), (2, "a", "y", 8), (2, "a", "y", 8)],
                                 "doc_id long, text string, source string, mixing long")
    out = mixed(docs)
    assert out.columns == docs.columns
    assert {(r.doc_id, r.mixing) for r in out.collect()} <= {(1, 7), (2, 8)}
    assert {r.doc_id: r.mixed["size"] for r in with_repetitions(docs, "mixed").collect()} == {1: 300_000, 2: 1}


def test_empty_table(spark):
    assert mixed(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
