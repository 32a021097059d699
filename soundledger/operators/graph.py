"""Iterative graph algorithms over edge DataFrames.

Both algorithms keep the edge list distributed and iterate with joins and
grouped aggregates. Each round's result is checkpointed so the lineage, and
the plan Spark has to optimise, stays one round deep; the convergence test is
a single aggregated number per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundledger.sources.database import Database
from soundledger.sources.workspace import ensure_checkpoints, new_run_dir, written


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str | None = "weight") -> DataFrame:
    """Both directions of each edge as (src, dst[, weight])."""
    w = [F.col(weight).alias("weight")] if weight else []
    fwd = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), *w)
    back = edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"), *w)
    return fwd.unionByName(back)


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                      check_every: int = 5) -> DataFrame:
    """PageRank of an undirected weighted graph given as (src, dst, weight)
    rows with each edge once. Returns (node, degree, score); scores sum to 1.

    Every node has an edge, so there are no dangling nodes: each node hands
    ``damping`` of its score to its neighbours in proportion to edge weight and
    every node receives ``(1 - damping) / N``. Each round shrinks the distance to
    the result by ``damping``; the rounds end when the L1 change over
    ``check_every`` of them is below ``tol``.
    """
    spark = edges.sparkSession
    ensure_checkpoints(spark)
    both = undirected(written(edges, "edges"))  # counting them costs more than all rounds
    out_weight = both.groupBy("src").agg(F.sum("weight").alias("_w"), F.count(F.lit(1)).alias("degree"))
    links = (
        both.join(out_weight, "src")
        .select("src", "dst", (F.col("weight").cast("double") / F.col("_w")).alias("p"))
    )
    # Stored in buckets of sources, so that a round moves scores and sums but no links.
    tables, parts = Database(spark, new_run_dir(spark, "links")), int(spark.conf.get("spark.sql.shuffle.partitions"))
    (links.repartition(parts, "src").write.bucketBy(parts, "src").sortBy("src").option("path", tables.path("links"))
     .saveAsTable(tables.table("links")))
    links = tables.read("links")
    nodes = out_weight.select(F.col("src").alias("node"), "degree").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    base = (1.0 - damping) / n
    ranks = nodes.select("node", F.lit(1.0 / n).alias("score"))
    change = tol
    while change >= tol:
        seen = ranks
        for _ in range(check_every):
            ranks = (
                ranks.join(links, ranks["node"] == links["src"])
                .groupBy(F.col("dst").alias("node"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("score") * F.col("p"))).alias("score"))
            )
        ranks = ranks.checkpoint()
        both_ranks = ranks.join(seen.withColumnRenamed("score", "_old"), "node")
        change = both_ranks.agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0]
    return nodes.join(ranks, "node")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph: (node, component), the
    component named by its smallest node id.

    Each round points every node's larger neighbours, then its smaller ones,
    at the smallest node it knows, so that paths shrink by a factor and a long
    chain takes a number of rounds that grows with its logarithm. It ends when
    a round changes no edge: every component is then a star around its
    smallest node. A hub's smallest neighbour is found by a map-side combined
    minimum. Edges with a null end are ignored.
    """
    spark = edges.sparkSession
    ensure_checkpoints(spark)
    ends = edges.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull()
    )
    links = ends.distinct().checkpoint()
    star, seen = links.where("high > low"), None
    while True:
        star = _point_smaller(_point_larger(star)).checkpoint()
        mark = star.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == seen:
            break
        seen = mark
    nodes = links.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    return nodes.join(star, nodes["node"] == star["high"], "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )


def _point_larger(star: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of it and its neighbours."""
    lowest = star.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return (
        star.join(lowest, star["low"] == lowest["node"], "left")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def _point_smaller(star: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    lowest = star.groupBy("high").agg(F.min("low").alias("least"))
    moved = star.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(lowest.select("high", F.col("least").alias("low"))).distinct()
