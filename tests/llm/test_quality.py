import random

import numpy as np
import pyarrow as pa

from soundledger.llm.quality import CHUNK, FILTERS, WIDTH, _chunks, _gradient, _padded, _pooled, _probability, _responses, fitted, quality_scores_job, scored, with_quality
from soundledger.llm.hashing import blocks


def test_held_out_documents(spark, data_root):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = quality_scores_job(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    good, bad = ([r.predicted for r in held if labels[r.doc_id] == k] for k in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.3


def test_gradient_matches_differences():
    rng = random.Random(1)
    text = pa.array(["".join(rng.choices("abc de.", k=n)) for n in (0, 5, 3000, 1017, 1025)])
    label = np.array([1, 0, 1, 0, 1], np.float32)
    net = fitted(text, label, epochs=1)
    _, data, start = next(blocks(_padded(text)))

    def loss():
        p = scored(net, text)
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    for part, slope in zip(net, _gradient(net, data, start, label)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        held = part[at]
        part[at] = held + 1e-2
        above = loss()
        part[at] = held - 1e-2
        assert np.isclose((above - loss()) / 2e-2, slope[at], rtol=0.1, atol=1e-4)
        part[at] = held


def test_every_position_is_in_a_chunk():
    data = np.frombuffer(random.Random(2).randbytes(3 * CHUNK + 77), np.uint8)
    net = fitted(pa.array(["a"]), np.ones(1), epochs=1)
    begin, end, first = _chunks(np.array([0, len(data)]))
    responses = _responses(net, data)
    assert responses.shape == (len(data) - WIDTH + 1, FILTERS)
    assert (_pooled(responses, begin, end).max(0) == responses.max(0)).all()
    assert 0 < _probability(net, _pooled(responses, begin, end), first)[0] < 1


def test_odd_rows(spark):
    net = fitted(pa.array([], pa.string()), np.zeros(0, np.float32))
    rows = [(1, None), (2, ""), (3, "x" * 500_000), (None, "a"), (3, "é")]
    out = with_quality(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as score"), net).collect()
    assert sorted((r.id or 0, r.score) for r in out) == [(0, 0.5), (1, 0.5), (2, 0.5), (3, 0.5), (3, 0.5)]
    assert with_quality(spark.createDataFrame([], "doc_id long, text string"), net).collect() == []
