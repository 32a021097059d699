"""Ranking and top-k operators that stay distributed as the data grows.

A window ordered over a whole DataFrame runs in one task. That is fine for a
domain of fixed size (the genre list) but not for tracks, artists or buyers,
whose counts grow with the store. ``global_row_number`` and ``global_rank``
sort with range partitioning instead, number rows inside each sorted
partition and add the row counts of all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundledger.sources.workspace import written

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based position in the total order ``order`` (which should be unique).

    The sorted rows are stored once so that the per-partition counts and
    the numbered rows come from the same materialised data; the counts table
    has one row per partition, so broadcasting it is bounded by the partition
    count, not by the data.
    """
    numbered = written(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "row_numbers")
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_mid", "_part", "_offset")
    )


def global_rank(df: DataFrame, measure: str, name: str = "rank", ascending: bool = False,
                tiebreak: Sequence[str] = ()) -> DataFrame:
    """SQL ``rank()`` over the whole DataFrame by one measure: one plus the
    number of rows strictly before it, ties sharing a rank and gaps following.

    Nulls sort last. The rank of a tie group is its first position, found by
    a grouped minimum; a heavily tied value is combined map-side there and
    split by adaptive skew handling in the join back.
    """
    m = F.col(measure)
    key = m.asc_nulls_last() if ascending else m.desc_nulls_last()
    order = [key] + [F.col(c).asc_nulls_last() for c in tiebreak]
    numbered = global_row_number(df, order, "_pos")
    first = numbered.groupBy(F.col(measure).alias("_m")).agg(F.min("_pos").alias("_first"))
    return (
        numbered.join(first, numbered[measure].eqNullSafe(first["_m"]))
        .withColumn(name, F.col("_first").cast("int"))
        .drop("_pos", "_m", "_first")
    )


def small_rank(df: DataFrame, measure: str, name: str = "rank") -> DataFrame:
    """``rank()`` by a measure, descending, for a result of fixed small size."""
    return df.withColumn(name, F.rank().over(Window.orderBy(F.col(measure).desc_nulls_last())))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    position: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``.

    ``row_number() <= n`` with n up to Spark's window-group-limit threshold is
    planned as a partial limit before the shuffle and a final one after it, so
    a hot group is cut to n rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if position:
        return out.withColumn(position, F.col("_rn").cast("int")).drop("_rn")
    return out.drop("_rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top-k, planned as a per-partition top-k and one small merge."""
    return df.orderBy(*order).limit(k)


def dense_rank_within(df: DataFrame, group: Sequence[str], measure: str, name: str) -> DataFrame:
    """``dense_rank()`` by a measure, descending, nulls last, inside each group.

    A group's rank counts its distinct values, so these are numbered in one
    distributed order over all groups; a value's rank is its distance from the
    first value of its group. However large a group is, its values are ranked by
    as many tasks as they fill.
    """
    values = df.select(*group, measure).distinct()
    order = [*[F.col(c).asc_nulls_first() for c in group], F.col(measure).desc_nulls_last()]
    placed = global_row_number(values, order, "_pos")
    first = placed.groupBy(*[F.col(c).alias(f"_of_{c}") for c in group]).agg(F.min("_pos").alias("_first"))
    same_group = reduce(and_, [placed[c].eqNullSafe(first[f"_of_{c}"]) for c in group])
    ranks = placed.join(first, same_group).select(
        *[F.col(c).alias(f"_at_{c}") for c in (*group, measure)], (F.col("_pos") - F.col("_first") + 1).cast("int").alias("_rank"))
    same_value = reduce(and_, [df[c].eqNullSafe(ranks[f"_at_{c}"]) for c in (*group, measure)])
    return df.join(ranks, same_value).select(*[df[c] for c in df.columns], F.col("_rank").alias(name))


def ntile_from_position(position: Column, total: Column, tiles: int) -> Column:
    """The 1-based tile of a 1-based position when ``total`` rows are split into
    ``tiles`` groups whose sizes differ by at most one, larger groups first
    (the rule of SQL ``ntile``)."""
    q = F.floor(total / tiles)
    rem = total - q * tiles
    big = rem * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((position - big - 1) / q) + 1
    ).cast("int")
