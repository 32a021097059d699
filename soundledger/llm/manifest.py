"""A Merkle manifest of a table: one digest that vouches for every row.

Rows are the leaves of one tree for each group, in order; ``RUN`` neighbours
become the digest of their digests until one is left. The groups' top digests
form a tree in the same way, whose top is the root. The siblings on the way up
are a row's proof: who knows the root can check a single row with them.

A leaf's rank within its tree, written in base ``RUN``, says which nodes it
belongs to. Blocks of ``SPAN`` leaves are brought to one task each, and their
digits are grouped away one after the other, the last first. Each step nests
the nodes of a run in their parent, so a block becomes one row, from which all
its proofs are unfolded at once. The blocks' digests are the leaves of the next
round. Only one narrow row for each block is joined on the way back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundledger.llm.storage import small_side, stored
from soundledger.operators.ranking import global_row_number
from soundledger.sources.workspace import new_run_dir

RUN, DIGITS = 3, 6
SPAN = RUN**DIGITS
_PATH = "array<struct<before: string, after: string>>"


def record_digest(*values: Column) -> Column:
    """The sha256 of a record in hex. Every value counts with its length in
    bytes, so that no two records are written alike; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def proof_digest(path: Column) -> Column:
    """The sha256 of all siblings of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _nested(nodes: DataFrame) -> DataFrame:
    """(tree, place, levels, hash, item) to one row for each block of a tree:
    (tree, block, levels, node), all nodes of the block within ``node``. Trees
    with fewer levels than a block keep their top as it is."""
    digits = [f"digit_{j}" for j in range(DIGITS)]
    place = [F.expr(f"cast(place div {RUN**j} % {RUN} as int)").alias(digit) for j, digit in enumerate(digits)]
    block = F.expr(f"place div {SPAN}").alias("block")
    rows = nodes.select("tree", block, "levels", *place, F.struct("hash", "item").alias("node")).repartition("tree", "block")
    for j, digit in enumerate(digits):
        runs = rows.groupBy("tree", "block", "levels", *digits[j + 1:]).agg(
            F.sort_array(F.collect_list(F.struct(digit, "node")))["node"].alias("run"))
        hashes = F.array_join("run.hash", "")
        top = F.when(F.col("levels") > j, F.sha2(hashes, 256)).otherwise(hashes)
        rows = runs.select("tree", "block", "levels", *digits[j + 1:], F.struct(top.alias("hash"), "run").alias("node"))
    return rows


def _unfolded(node: Column, path: Column, height: int = DIGITS) -> Column:
    """All leaves below a node as an array of (item, path); ``path`` leads on
    from the node."""
    if not height:
        return F.array(F.struct(node["item"].alias("item"), path.alias("path")))

    def below(child: Column, nth: Column) -> Column:
        hashes = node["run"]["hash"]
        step = F.struct(F.array_join(F.slice(hashes, F.lit(1), nth), "").alias("before"),
                        F.array_join(F.slice(hashes, nth + 2, F.lit(RUN)), "").alias("after"))
        here = F.when(F.col("levels") >= height, F.concat(F.array(step), path)).otherwise(path)
        return _unfolded(child, here, height - 1)

    return F.flatten(F.transform(node["run"], below))


def _proven(nodes: DataFrame, largest: int, beyond: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """(tree, place, levels, hash, item) to (tree, item, top, root, path).
    ``largest`` is the size of the largest tree; ``beyond`` leads from the trees'
    tops (tree, top) to the root: (tree, top, root, path)."""
    blocks = stored(_nested(nodes), folder, f"blocks_of_{largest}")
    if largest > SPAN:
        above = blocks.select("tree", F.col("block").alias("place"), (F.col("levels") - DIGITS).alias("levels"), "node.hash",
                              F.col("block").alias("item"))
        above = _proven(above, -(-largest // SPAN), beyond, folder).withColumnRenamed("item", "block")
    else:
        above = beyond(blocks.select("tree", F.col("node.hash").alias("top"))).withColumn("block", F.lit(0).cast("long"))
    above = small_side(stored(above.withColumnRenamed("tree", "of"), folder, f"above_{largest}"))
    ways = blocks.join(above, blocks["tree"].eqNullSafe(above["of"]) & (blocks["block"] == above["block"]))
    leaves = ways.select("tree", "top", "root", F.explode(_unfolded(F.col("node"), F.col("path"))).alias("leaf"))
    return leaves.select("tree", "leaf.item", "top", "root", "leaf.path")


def _levels(size: Column) -> Column:
    """How often runs are joined until one of ``size`` nodes is left."""
    return sum((F.when(size > RUN**j, 1).otherwise(0) for j in range(39)), F.lit(0))


def with_proofs(records: DataFrame, leaf: str, group: str, order: Sequence[str]) -> DataFrame:
    """(record, subroot, root, path) for every row: the row itself as a struct,
    the top of its group's tree, the root over all groups, and its siblings
    from the leaf up, as digests before and after its own.

    ``leaf`` names the column with the row's digest. Leaves ascend by ``order``,
    nulls first, ties by digest; groups ascend by value, null first. Rows that
    repeat are leaves of their own. An empty table gives no rows.
    """
    folder = new_run_dir(records.sparkSession, "manifest")
    rows = records.select(F.col(group).alias("tree"), F.col(leaf).alias("hash"), F.struct("*").alias("item"))
    # The last key spreads equal rows over several tasks; they may trade places.
    rows = stored(rows.withColumn("nth", F.monotonically_increasing_id()), folder, "leaves")
    keys = [F.col("tree").asc_nulls_first(), *[F.col("item")[c].asc_nulls_first() for c in order], F.col("hash").asc(), F.col("nth").asc()]
    rows = global_row_number(rows, keys, "place")
    trees = stored(rows.groupBy("tree").agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("first")), folder, "trees")
    count, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    sides = small_side(trees.withColumnRenamed("tree", "of"))
    nodes = rows.join(sides, rows["tree"].eqNullSafe(sides["of"])).select(
        "tree", (F.col("place") - F.col("first")).alias("place"), _levels(F.col("size")).alias("levels"), "hash", "item")

    def over_groups(tops: DataFrame) -> DataFrame:
        placed = global_row_number(trees.select(F.col("tree").alias("of"), "first"), [F.col("first").asc()], "place")
        tops = tops.join(small_side(stored(placed, folder, "order")), F.col("tree").eqNullSafe(F.col("of")))
        tops = tops.select(F.lit(0).alias("tree"), (F.col("place") - 1).alias("place"), _levels(F.lit(count)).alias("levels"),
                           F.col("top").alias("hash"), F.struct(F.col("tree").alias("of"), "top").alias("item"))
        ends = _proven(tops, count, lambda top: top.select("tree", "top", F.col("top").alias("root"), F.array().cast(_PATH).alias("path")),
                       f"{folder}/groups")
        return ends.select(F.col("item.of").alias("tree"), "item.top", "root", "path")

    return _proven(nodes, largest, over_groups, folder).select(
        F.col("item").alias("record"), F.col("top").alias("subroot"), "root", "path")
