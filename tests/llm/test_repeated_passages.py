import hashlib
import random

import numpy as np
import pytest

from soundledger.llm.repeated_passages import LENGTH, repeated_passages_job, repeated_spans, without_repeated_passages
from soundledger.llm.suffix_array import suffix_array
from soundledger.sources.workspace import new_run_dir

SCHEMA = "doc_id long, text string"


def brute_force(texts):
    """Kept bytes of each text, comparing every string of LENGTH bytes."""
    texts = [(t or "").encode() for t in texts]
    seen = {}
    for text in texts:
        for i in range(len(text) - LENGTH + 1):
            seen[text[i:i + LENGTH]] = seen.get(text[i:i + LENGTH], 0) + 1
    kept = []
    for text in texts:
        keep = np.ones(len(text), bool)
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i:i + LENGTH]] > 1:
                keep[i:i + LENGTH] = False
        kept.append(np.frombuffer(text, np.uint8)[keep].tobytes())
    return kept


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["été", "länge"]
    passages = [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(12)]
    texts = [None, "", "short", "x" * 900, "x" * 199, "ab" * 150, "é" * 400]
    for _ in range(60):
        own = rng.choices(words, k=rng.randint(1, 200))
        own.insert(rng.randrange(len(own)), rng.choice(passages))
        texts.append(" ".join(own))
    return texts + texts[20:24]


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(5)
    for _ in range(500):
        text = rng.integers(0, rng.integers(1, 6), rng.integers(0, 40))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_matches_brute_force(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA).selectExpr("*", "1 as key", "'x' as spans")
    got = {r.carried.doc_id: bytes(r.kept) for r in without_repeated_passages(rows).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_representatives_dealt_to_several_tasks(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    covered = {i: set() for i in range(len(texts))}
    for r in repeated_spans(rows, new_run_dir(spark, "test"), kinds_per_task=1).collect():
        covered[r.key].update(range(r["from"], r["to"]))
    sizes = [len((t or "").encode()) - len(kept) for t, kept in zip(texts, brute_force(texts))]
    assert [len(covered[i]) for i in range(len(texts))] == sizes


def test_whole_characters_leave_valid_text(spark):
    texts = ["a" + "é" * 150, "b" + "é" * 150 + "è"]
    out = without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), SCHEMA), whole_characters=True)
    assert {r.carried.doc_id: bytes(r.kept).decode() for r in out.collect()} == {0: "a", 1: "bè"}


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(100)))
    rows = [(None, text), (1, text), (1, text), (2, "own")]
    got = sorted((bytes(r.kept), len(r.removed)) for r in without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(b"", 1), (b"", 1), (b"", 1), (b"own", 0)]


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_stored_documents_match_brute_force(spark, data_root, size):
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet").select("doc_id", "text").collect()
    want = {d.doc_id: hashlib.sha256(k).hexdigest() for d, k in zip(docs, brute_force([d.text for d in docs]))}
    got = {r.doc_id: r.kept_sha256 for r in repeated_passages_job(spark, f"{data_root}/{size}").collect()}
    assert got == want


def test_texts_longer_than_a_block(spark):
    rng = random.Random(8)
    long = ["".join(rng.choices("abcdefgh ", k=300_000)) for _ in range(2)]
    texts = [long[0], long[1][:262_000] + long[0][262_000:263_000] + long[1][262_000:], long[0][100_000:100_300], "x" * 263_000]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r.carried.doc_id: bytes(r.kept) for r in without_repeated_passages(rows).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)
