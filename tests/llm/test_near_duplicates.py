import random
import re

from soundledger.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string"


def brute_force(rows, percent=75):
    """Every pair of documents compared on full shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                one, two = sorted((root(a), root(b)))
                parent[two] = one
    return {i: (len(sets[i]), root(i)) for i in ids}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_matches_brute_force_on_copies_and_edits(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(30):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(1, 120))]
        for copy in range(rng.choice([1, 2, 5, 60 if group == 3 else 3])):
            text = list(base)
            for _ in range(copy % 4):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7, " ".join(text)))
    rng.shuffle(rows)
    assert result(near_duplicates(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_matches_brute_force_on_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    assert result(near_duplicates(docs)) == brute_force([tuple(r) for r in docs.collect()])


def test_similar_pairs_in_a_large_template_group(spark):
    # Made-up texts: 150 of 180 shingles are common to all, so only the planted
    # pairs, which share six more, are similar.
    template = " ".join(f"t{i}" for i in range(154))
    own = [[f"u{k}x{i}" for i in range(30)] for k in range(3000)]
    for k in range(0, 200, 2):
        own[2999 - k][:6] = own[k][:6]
    rows = [(k, f"{template} {' '.join(words)}") for k, words in enumerate(own)]
    found = {k: group for k, (_, group) in result(near_duplicates(spark.createDataFrame(rows, SCHEMA))).items()}
    assert found == {k: 2999 - k if 2999 - k < 200 and k % 2 else k for k in range(3000)}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "É a b c d e"),
            (8, "é a b c d e"), (9, "x " * 50_000), (10, "X\n" * 50_000), (None, "one two"), (11, "a b c d e f"), (11, "a b c d e f")]
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as component_id")).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == {
        1: (0, 1, True), 2: (0, 2, True), 3: (0, 3, True), 4: (1, 4, True), 5: (1, 4, False), 6: (1, 6, True),
        7: (2, 7, True), 8: (2, 8, True), 9: (1, 9, True), 10: (1, 9, False), None: (1, None, True), 11: (2, 11, True)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
