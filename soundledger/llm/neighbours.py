"""Nearest neighbours by inner product along shifted space-filling curves.

1. Vectors are projected to a few dimensions and put in the order of a Hilbert
   curve, once for each of several projections and shifts. Each query is compared
   with the vectors in the window around its place on every curve. The merged
   results tell how near its k-th neighbour is at least.
2. The first curve is cut into blocks of neighbouring vectors, each in a ball
   around its centre. Windows widen to every block whose ball may hold something
   as near. Where the vectors form clusters these are few; where they have no
   structure, hardly a block can be left out. The result is exact either way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundledger.llm.storage import small_side, stored
from soundledger.operators.ranking import global_row_number
from soundledger.sources.workspace import new_run_dir

DIMENSIONS, BITS, CURVES = 8, 7, 4
#: Vectors on a curve that are compared with each other, and half as many on both sides.
WINDOW = 512
BLOCK, QUERIES = 4096, 2000
SLACK = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on a Hilbert curve of each row of cell numbers below 2**bits.

    From the coarsest bit down, each cube is turned and mirrored so that its own
    curve starts where the one before it ended; the bits are then read off as a
    Gray code."""
    x = cells.T.astype(np.int64).copy()
    for bit in 1 << np.arange(bits - 1, 0, -1):
        for axis in range(len(x)):
            inside = (x[axis] & bit) != 0
            swap = np.where(inside, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(inside, bit - 1, swap)
            x[axis] ^= swap
    key, odd = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            odd ^= x[axis] >> bit & 1
            key = key << 1 | odd
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, query, vector) to the same with curve and key, once for each curve."""
    for batch in batches:
        if not len(batch):
            continue
        vectors = _matrix(batch.column(2))
        vectors = vectors / np.sqrt((vectors**2).sum(1, keepdims=True))
        for curve in range(CURVES):
            rng = np.random.default_rng(curve)
            axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], vectors.shape[1])))[0][:, :DIMENSIONS]
            # Along any axis, most directions lie within three times this.
            spread = (vectors @ axes) * np.sqrt(vectors.shape[1]) / 3
            cells = np.clip((spread + 1) * 2 ** (BITS - 1) * 0.9 + rng.uniform(0, 2**BITS * 0.1, axes.shape[1]), 0, 2**BITS - 1)
            columns = [pa.array(np.full(len(batch), curve)), pa.array(hilbert_keys(cells.astype(np.int64))), *batch.columns]
            yield pa.RecordBatch.from_arrays(columns, ["curve", "key", "id", "query", "vector"])


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of the k nearest rows, ties by id. The scores do not
    depend on which rows are compared together."""
    found = []
    if len(ids) and len(query_ids):
        rough = queries @ vectors.T
        rough[query_ids[:, None] == ids] = -np.inf
        least = np.partition(rough, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)] - SLACK
        for query, vector, near in zip(query_ids, queries, (rough >= least[:, None]) & (rough > -np.inf)):
            near = np.flatnonzero(near)
            score = (vectors[near] * vector).sum(1)
            best = np.lexsort((ids[near], -score))[:k]
            found.append((query, ids[near][best], score[best]))
    return found


def _results(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    none = [np.zeros(0, np.int64)]
    return pd.DataFrame({
        "query_id": np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found]),
        "id": np.concatenate(none + [f[1] for f in found]), "score": np.concatenate(none + [f[2] for f in found])})


def _in_windows(k: int):
    """The nearest of each query among its neighbours on the curve; rows come in
    the curve's order."""
    def compare(held: pa.Table, first: int, last: int) -> pa.RecordBatch:
        ids, vectors = held.column("id").to_numpy(), _matrix(held.column("vector").combine_chunks())
        own = np.flatnonzero(held.column("query").to_numpy(zero_copy_only=False)[first:last]) + first
        return pa.RecordBatch.from_pandas(_results(_nearest(ids[own], vectors[own], ids, vectors, k)), preserve_index=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while len(held) >= done + WINDOW + WINDOW // 2:
                yield compare(held.slice(0, done + WINDOW + WINDOW // 2), done, done + WINDOW)
                held, done = held.slice(done + WINDOW // 2), WINDOW // 2
        if held is not None and len(held) > done:
            yield compare(held, done, len(held))

    return run


def _balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows' blocks within the partition; add each block's centre and
    radius to its first row."""
    held, nth = None, 0

    def cut(block: pa.Table) -> pa.RecordBatch:
        vectors = _matrix(block.column("vector").combine_chunks())
        centre = vectors.mean(0)
        radius = float(np.sqrt(((vectors - centre) ** 2).sum(1).max()))
        rest = [None] * (len(block) - 1)
        block = block.combine_chunks().to_batches()[0]
        columns = [*block.columns, pa.array(np.full(len(block), nth)), pa.array([centre.tolist(), *rest], pa.list_(pa.float64())), pa.array([radius, *rest], pa.float64())]
        return pa.RecordBatch.from_arrays(columns, [*block.schema.names, "nth", "centre", "radius"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        while len(held) >= BLOCK:
            yield cut(held.slice(0, BLOCK))
            held, nth = held.slice(BLOCK), nth + 1
    if held is not None and len(held):
        yield cut(held)


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the k rows with the largest inner product for
    every row where ``is_query`` holds, nearest first, ties to the smaller id.

    Rows without an id or vector, and vectors that are zero or hold a null or
    non-finite component, take no part. All others have one length. A row is not
    its own neighbour, nor are rows that repeat its id. With fewer than k other
    rows, all are returned.
    """
    folder = new_run_dir(vectors.sparkSession, "neighbours")
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"), vector.alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))
    schema = "curve long, key long, id long, query boolean, vector array<double>"
    places = stored(rows.mapInArrow(_places, schema), folder, "places")

    along = places.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
    windows = along.select("id", "query", "vector").mapInArrow(_in_windows(k), "query_id long, id long, score double").distinct()
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    reached = windows.withColumn("nth", nth).where(F.col("nth") == k).select("query_id", F.col("score").alias("reached"))

    first = places.where("curve = 0").select("key", "id", "query", "vector")
    blocks = first.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "query", "vector", F.spark_partition_id().alias("part"))
    blocks = stored(blocks.mapInArrow(_balls, "id long, query boolean, vector array<double>, part int, nth long, centre array<double>, radius double"), folder, "blocks")
    blocks = blocks.withColumn("block", F.struct("part", "nth"))
    queries = blocks.where("query").join(reached, F.col("id") == F.col("query_id"), "left").select("block", "id", "vector", "reached")
    # Neighbours on the curve look for much the same blocks, so they form a group.
    queries = global_row_number(queries, [F.col("block"), F.col("id")], "place")
    queries = queries.select(F.expr(f"(place - 1) div {QUERIES}").alias("group"), "id", "vector", "reached")
    balls = small_side(blocks.where("radius is not null").select("block", "centre", "radius"))
    may_hold = _dot("vector", "centre") + F.sqrt(_dot("vector", "vector")) * F.col("radius") + SLACK >= F.coalesce("reached", F.lit(float("-inf")))
    # A block goes to the groups that look for it, and to no other.
    pairs = small_side(stored(queries.join(balls, may_hold).select("block", "group").distinct(), folder, "pairs"))
    wanted = queries.join(pairs, "group").select("block", "group", "id", "vector", "reached")
    held = blocks.join(pairs, "block").select("block", "group", "id", "vector").toDF("of_block", "of_group", "id", "vector")

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return _results([])
        found = _results(_nearest(queries["id"].to_numpy(), np.stack(queries["vector"]), rows["id"].to_numpy(), np.stack(rows["vector"]), k))
        # Nothing below what the windows reached can be among the k nearest.
        least = queries.drop_duplicates("id").set_index("id")["reached"].astype(float).fillna(-np.inf)
        return found[found["score"].to_numpy() >= least.reindex(found["query_id"]).to_numpy() - SLACK]

    found = wanted.groupBy("block", "group").cogroup(held.groupBy("of_block", "of_group")).applyInPandas(compare, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")
