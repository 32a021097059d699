"""Table audits that work on any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``table_name`` and ``<column>_nulls`` per column, in order.

    Each count is a sum of 0/1 flags, so an empty table gives nulls.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.agg(
        F.lit(table_name).alias("table_name"),
        *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(f"{c}_nulls") for c in cols],
    )


def duplicate_groups(df: DataFrame, columns: Sequence[str] | None = None, count_name: str = "cnt") -> DataFrame:
    """Value combinations occurring in more than one row, with their row count.
    Nulls group with nulls; text compares exactly."""
    cols = list(columns) if columns is not None else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def add_nullable_column(df: DataFrame, name: str, data_type: str | T.DataType = "int") -> DataFrame:
    """Append a column that is null on every row; an existing name is an error."""
    if any(c.lower() == name.lower() for c in df.columns):
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(data_type))
