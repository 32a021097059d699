"""How rows are dealt to tasks before work that needs memory."""

from __future__ import annotations

from pyspark.sql import DataFrame


def in_all_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Rows shuffled by ``keys`` into the session's number of partitions, for sorts
    and sums that would take much memory in fewer."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
