"""Generic operators against brute-force Python on small hand-made rows."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from soundledger.operators.baskets import basket_items, item_pairs, items_of_frequent_pairs, label_pair_counts, pair_counts
from soundledger.operators.graph import connected_components, weighted_pagerank
from soundledger.operators.ranking import dense_rank_within, global_rank, global_row_number, ntile_from_position, top_n_per_group
from soundledger.operators.sequence import sequence_neighbours


def test_global_row_number_and_rank(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1, 2, 2, 3, 5, 5, 5, 8])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(7)
    numbered = {r.id: r.pos for r in global_row_number(df, [F.col("v").desc_nulls_last(), F.col("id")], "pos").collect()}
    expect = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert numbered == {r[0]: i + 1 for i, r in enumerate(expect)}
    ranked = {r.id: r.rk for r in global_rank(df, "v", "rk").collect()}
    for rid, v in rows:
        bigger = sum(1 for _, w in rows if w is not None and (v is None or w > v))
        assert ranked[rid] == 1 + bigger


def test_ntile_matches_sql_rule(spark):
    for n in (1, 4, 5, 6, 13, 101):
        df = spark.range(1, n + 1).select(F.col("id").alias("pos"))
        got = [r.t for r in df.select(ntile_from_position(F.col("pos"), F.lit(n), 5).alias("t")).orderBy("pos").collect()]
        sizes = [n // 5 + (1 if g < n % 5 else 0) for g in range(5)]
        want = [g + 1 for g, s in enumerate(sizes) for _ in range(s)]
        assert got == want


def test_sequence_neighbours_with_hot_key(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        key = 1 if i % 2 else rnd.randint(2, 20)  # key 1 holds half of the rows
        day = rnd.randint(0, 9)
        rows.append((i, key, f"2024-01-{day + 1:02d} {rnd.choice(['00:00:00', '08:30:00', '23:59:59'])}"))
    df = spark.createDataFrame(rows, "id long, k long, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = {r.id: (r.order_number, r.previous_id) for r in sequence_neighbours(df, "k", "ts", "id").collect()}
    by_key = defaultdict(list)
    for i, k, ts in rows:
        by_key[k].append((ts, i))
    for k, items in by_key.items():
        items.sort()
        for pos, (_, i) in enumerate(items):
            assert got[i] == (pos + 1, items[pos - 1][1] if pos else None)


def test_top_n_per_group_ties(spark):
    rows = [(g, i, v) for g in range(3) for i, v in enumerate([5, 5, 3, 9, 9, 1])]
    df = spark.createDataFrame(rows, "g int, i int, v int")
    got = sorted((r.g, r.i, r.p) for r in top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("i")], 3, "p").collect())
    want = sorted((g, i, p + 1) for g in range(3) for p, i in enumerate([3, 4, 0]))
    assert got == want


def test_pair_counts_with_repeats_and_support(spark):
    rnd = random.Random(9)
    rows = [(rnd.randint(1, 60), rnd.randint(1, 12)) for _ in range(700)]
    rows += rows[:50]  # repeated lines change nothing
    df = spark.createDataFrame(rows + [(61, None)], "b long, item long")
    items = basket_items(df, "b", "item")
    baskets = defaultdict(set)
    for b, i in rows:
        baskets[b].add(i)
    brute = Counter(p for s in baskets.values() for p in itertools.combinations(sorted(s), 2))
    for minimum in (None, 4):
        got = {(r.item_a, r.item_b): r.baskets for r in pair_counts(items, "b", "item", minimum).collect()}
        assert got == {p: c for p, c in brute.items() if minimum is None or c >= minimum}


def test_weighted_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3), (2, 3, 1), (1, 3, 2), (3, 4, 5), (4, 5, 1), (6, 7, 2)]
    df = spark.createDataFrame(edges, "src long, dst long, weight long")
    got = {r.node: (r.degree, r.score) for r in weighted_pagerank(df).collect()}
    nodes = sorted({n for e in edges for n in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * (p.T @ r)
    for n in nodes:
        assert got[n][0] == int((w[idx[n]] > 0).sum())
        assert abs(got[n][1] - r[idx[n]]) < 1e-9
    assert abs(sum(s for _, s in got.values()) - 1) < 1e-9


def test_connected_components_union_find(spark):
    edges = [(1, 2), (2, 3), (5, 4), (7, 8), (8, 9), (9, 7), (10, 11), (3, 12)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_frequent_label_pairs_need_few_items(spark):
    rnd = random.Random(4)
    names = {i: None if i == 7 else f"name {i // 2 * 2 if i < 20 else i}" for i in range(300)}  # some items share a name
    rows = {(b, min(299, int(rnd.paretovariate(0.6)))) for b in range(400) for _ in range(12)}
    items = spark.createDataFrame([(b, i, names[i]) for b, i in rows], "b long, item long, label string")
    baskets = defaultdict(set)
    for b, i in rows:
        baskets[b].add(i)
    brute = Counter(p for s in baskets.values() for p in {(names[x], names[y]) for x, y in itertools.combinations(sorted(s), 2)})
    for k, probe in ((10, 15), (3, 2), (10**6, 15)):
        able = items_of_frequent_pairs(items, "b", "item", "label", k, probe)
        got = {(r.label_a, r.label_b): r.baskets for r in label_pair_counts(able, "b", "item", "label").collect()}
        assert got.items() <= brute.items()
        kth = sorted(brute.values(), reverse=True)[:k][-1]
        assert all(pair in got for pair, n in brute.items() if n >= kth)
        if k == 10:
            assert item_pairs(able, "b", "item").count() < item_pairs(items, "b", "item").count() / 2


def test_dense_rank_within_matches_window(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.choice(["big"] * 8 + ["small", None]), rnd.choice([None, *range(60)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g string, v int").repartition(5)
    ranked = dense_rank_within(df, ["g"], "v", "rk")
    values = defaultdict(set)
    for _, g, v in rows:
        values[g].add(v)
    place = {g: {v: i for i, v in enumerate(sorted(vs, key=lambda v: (v is None, -(v or 0))), 1)} for g, vs in values.items()}
    assert sorted((r.id, r.rk) for r in ranked.collect()) == [(i, place[g][v]) for i, g, v in rows]
    # No window holds a whole group.
    assert "dense_rank" not in ranked._jdf.queryExecution().toString()


def test_baskets_fill_all_shuffle_partitions(spark):
    df = spark.range(100).selectExpr("id % 20 as b", "id as item")
    assert basket_items(df, "b", "item").rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
