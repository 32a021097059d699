"""Intermediate tables of multi-step jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of a few numbers or digests each that a join side may have to be
#: broadcast. Every entry of an array counts as a row.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table of the job and read it back: computed once,
    safe from lost executors, and of known size to the planner."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is small enough, its arrays
    included; a larger one is left to a shuffled join."""
    entries = [F.greatest(F.size(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.ArrayType)]
    if entries:
        size = df.agg(F.coalesce(F.sum(sum(entries, F.lit(1))), F.lit(0))).first()[0]
    else:
        size = df.count()
    return F.broadcast(df) if size <= BROADCAST_ROWS else df
