import random
import re
from collections import Counter

from soundledger.llm.decontamination import benchmark_matches, benchmark_matches_job, without_benchmark_items

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def grams(words):
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def brute_force(docs, items):
    """Documents and items with a similar window, looking at every window that
    holds a shingle of the item."""
    found = {}
    items = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t in items}
    known = {i: set(grams(w)) for i, w in items.items()}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        own = grams(words)
        for item, item_words in items.items():
            held = [k for k, g in enumerate(own) if g in known[item]]
            want, size = Counter(grams(item_words)), len(item_words)
            for at in {max(0, min(k - d, len(words) - size)) for k in held for d in range(size - 4)}:
                window = Counter(own[at:at + size - 4])
                similarity = (want & window).total() / (want | window).total()
                found[doc_id, item] = max(similarity, found.get((doc_id, item), 0))
    return {pair: s for pair, s in found.items() if s >= 0.75}


def test_matches_brute_force_on_edited_passages(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(5, 60)))) for i in range(40)]
    docs = []
    for i in range(200):
        passage = items[rng.randrange(40)][1].upper().split()
        for _ in range(rng.randrange(4)):
            k = rng.randrange(len(passage))
            passage[k:k + 1] = rng.choice([[], ["other"], [passage[k], "more"]])
        around = rng.choices(words, k=rng.randint(0, 300))
        cut = rng.randint(0, len(around))
        docs.append((i, " \n".join([*around[:cut], *passage, *around[cut:]])))
    found = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    want = brute_force(docs, items)
    assert len(want) > 80
    assert {(r.doc_id, r.item_id) for r in found} == set(want)


def test_reordered_items(spark):
    rng = random.Random(3)
    items, docs = [], []
    for i in range(20):
        one, two = ([f"w{rng.randrange(10**6)}" for _ in range(20)] for _ in range(2))
        around = [f"x{rng.randrange(10**6)}" for _ in range(200)]
        items.append((i, " ".join(one + two)))
        docs.append((i, " ".join(around[:100] + two + one + around[100:])))
    found = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == brute_force(docs, items) == {(i, i): 0.8 for i in range(20)}


def test_documents_that_are_the_start_or_end_of_an_item(spark):
    items = [(1, "a1 b1 c1 d1 e1 f1 g1 longest1"), (2, "longest2 b2 c2 d2 e2 f2 g2 h2")]
    docs = [(1, "a1 b1 c1 d1 e1 f1 g1"), (2, "b2 c2 d2 e2 f2 g2 h2"), (3, "b1 c1 d1 e1 f1 g1")]
    found = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == brute_force(docs, items) == {(1, 1): 0.75, (2, 2): 0.75}


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").collect()
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches_job(spark, f"{data_root}/sf0.01").collect()}
    assert found and found == brute_force(docs, items)


def test_odd_rows(spark):
    item = "one two three four five six seven"
    docs = [(1, None), (2, ""), (3, "one two three"), (4, f" {item} "), (None, item), (5, "none"), (5, f"x {item}"), (6, item + " " + "y " * 50_000)]
    docs = spark.createDataFrame(docs, DOCS).selectExpr("*", "1 as item_id", "2 as start", "3 as shingles")
    items = spark.createDataFrame([(1, item), (2, None), (None, "a b"), (3, "")], ITEMS)
    assert sorted(tuple(r) for r in benchmark_matches(docs, items).collect()) == [(4, 1, 0, 1.0), (5, 1, 1, 1.0), (6, 1, 0, 1.0)]
    left = without_benchmark_items(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 3]
    assert benchmark_matches(docs.limit(0), items).count() == benchmark_matches(docs, items.limit(0)).count() == 0
