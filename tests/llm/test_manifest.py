from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from soundledger.llm.manifest import folded, proof_digest, record_digest, with_proofs


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top, and the siblings of every node from the leaf up."""
    siblings, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for leaf, place in enumerate(at):
            run = place - place % 3
            siblings[leaf] += [level[i] for i in range(run, min(run + 3, len(level))) if i != place]
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
        at = [place // 3 for place in at]
    return level[0], siblings


def brute_force(rows):
    """(leaf, subroot, root, digest of the proof) of each (id, group, text)."""
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(field, row))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {name: tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = tree([tops[name][0] for name in names])
    return sorted((leaf, tops[name][0], root, digest(*below, *more)) for name, more in zip(names, above)
                  for (*_, leaf), below in zip(sorted(groups[name]), tops[name][1]))


def check(spark, rows):
    df = spark.createDataFrame(rows, "id long, `group` string, text string")
    df = df.withColumn("leaf", record_digest(F.col("id"), F.col("group"), F.col("text")))
    got = with_proofs(df, "leaf", "group", ["id"])
    got = got.withColumn("again", folded(F.col("record.leaf"), F.col("path"))).withColumn("proof", proof_digest(F.col("path"))).collect()
    assert sorted((r.record.leaf, r.subroot, r.root, r.proof) for r in got) == brute_force(rows)
    assert all(r.again == r.root for r in got)


@pytest.mark.parametrize("sizes", [[1], [2], [3, 1], [1, 4, 10], [730, 28, 9, 1], [2200]])
def test_matches_a_tree_built_in_memory(spark, sizes):
    check(spark, [(i * 7 % 10007, f"g{g}", f"text {i}") for g, n in enumerate(sizes) for i in range(n)])


def test_nulls_repeated_rows_and_many_groups(spark):
    rows = [(None, None, None), (None, None, ""), (3, None, "é\n"), (3, None, "é\n"), (3, None, "other"), (1, "", "x"), (1, "Z", "x"), (1, "é", "x")]
    check(spark, rows + [(i, f"group {i % 800}", "y") for i in range(1000)])


def test_changed_rows_do_not_verify(spark):
    df = spark.createDataFrame([(i, "g", "a") for i in range(20)], "id long, g string, text string")
    df = df.withColumn("leaf", record_digest(F.col("id"), F.col("text"))).withColumn("found", record_digest(F.col("id"), F.lit("b")))
    again = with_proofs(df, "leaf", "g", ["id"]).select((folded(F.col("record.found"), F.col("path")) == F.col("root")).alias("same"))
    assert again.where("same").count() == 0


def test_empty_table(spark):
    assert with_proofs(spark.createDataFrame([], "id long, g string, leaf string"), "leaf", "g", ["id"]).collect() == []
