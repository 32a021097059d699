"""Dealing a table into shards by a shuffle that can be computed.

Rows are numbered in their order. A Feistel network with a few keyed rounds
permutes the numbers of a power of four; numbers that land beyond the table walk
on until they are inside, which keeps the permutation one to one. Position p
belongs to shard p modulo the number of shards. So shard sizes differ by one row
at most, and both ways can be computed for any single row: where it lies, and
which row lies at a place. A loader needs no stored order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundledger.llm.hashing import U64, mix
from soundledger.llm.storage import stored
from soundledger.operators.ranking import global_row_number
from soundledger.sources.workspace import new_run_dir

SHARDS, ROUNDS = 24, 4


def _network(numbers: np.ndarray, bits: int, seed: int, inverse: bool) -> np.ndarray:
    """Permute numbers of twice ``bits`` bits."""
    mask = U64((1 << bits) - 1)
    left, right = numbers >> U64(bits), numbers & mask
    keys = mix(np.arange(1, ROUNDS + 1, dtype=U64) + mix(np.array([seed % 2**64], U64)))
    for key in keys[::-1] if inverse else keys:
        if inverse:
            left, right = right ^ (mix(left + key) & mask), left
        else:
            left, right = right, left ^ (mix(right + key) & mask)
    return left << U64(bits) | right


def permuted(numbers: np.ndarray, size: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Where each of the numbers below ``size`` comes to stand, or with
    ``inverse`` which number stands there."""
    bits = max(1, (max(size - 1, 0).bit_length() + 1) // 2)
    out = _network(np.asarray(numbers).astype(U64), bits, seed, inverse)
    outside = np.flatnonzero(out >= size)
    while len(outside):
        out[outside] = _network(out[outside], bits, seed, inverse)
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def row_number_at(shard: np.ndarray, slot: np.ndarray, size: int, shards: int = SHARDS, seed: int = 0) -> np.ndarray:
    """The numbers, from 0, of the rows at places of a table of ``size`` rows."""
    return permuted(np.asarray(slot) * shards + np.asarray(shard), size, seed, inverse=True)


def sharded(rows: DataFrame, order: Sequence[str], shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``rows`` with their number in ``order`` from 0, shard, and slot in the shard.

    Nulls come first. Rows that are equal in ``order`` follow each other as they
    are stored; name enough columns to tell rows apart. Columns called number,
    shard or slot are replaced. An empty table stays empty.
    """
    rows = rows.drop("number", "shard", "slot").withColumn("stored as", F.monotonically_increasing_id())
    rows = stored(rows, new_run_dir(rows.sparkSession, "sharding"), "rows")
    size = rows.count()
    keys = [F.col(f"`{c}`").asc_nulls_first() for c in (*order, "stored as")]

    @F.pandas_udf("long")
    def position(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), size, seed))

    numbered = global_row_number(rows, keys, "number").withColumn("number", F.col("number") - 1)
    placed = numbered.withColumn("slot", position("number"))
    return placed.withColumn("shard", (F.col("slot") % shards).cast("int")).withColumn("slot", F.expr(f"slot div {shards}")).drop("stored as")


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every row of the ``documents`` table. Shards hold
    equal numbers of rows; ``size`` is what a row takes in a file, eight bytes
    and its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"), F.crc32("text").alias("text_crc32"))
    return sharded(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
