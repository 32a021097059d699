"""Tables of Spark's catalog that live together in one folder.

Spark creates, replaces and alters them; this module only names them. A table
split by a column is merged into by replacing the parts that change: Spark
writes the new files aside and moves them in at the end, so a job that dies
leaves the old parts or some new ones, and running it again completes them.

A job that works in numbered batches keeps what each batch adds as one part of a
table. Running a batch again replaces its part, so nothing counts twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Database:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.name = "soundledger_" + hashlib.sha256(self.folder.encode()).hexdigest()[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION '{self.folder}'")

    def table(self, name: str) -> str:
        return f"{self.name}.{name}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def replace(self, name: str, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Write ``df`` as the table, in place of what it held."""
        writer = df.write.mode("overwrite").format("parquet").option("path", self.path(name))
        (writer.partitionBy(split_by) if split_by else writer).saveAsTable(self.table(name))
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows; columns are matched by name."""
        df.write.mode("append").format("parquet").saveAsTable(self.table(name))

    def add_column(self, name: str, column: str, data_type: str) -> None:
        """Add a nullable column unless the table has it. No file is rewritten:
        older ones read as null."""
        if column.lower() not in map(str.lower, self.read(name).columns):
            self.spark.sql(f"ALTER TABLE {self.table(name)} ADD COLUMNS ({column} {data_type})")

    def parts_of(self, name: str, rows: DataFrame, split_by: str) -> DataFrame:
        """The stored rows of those parts that ``rows`` touch."""
        touched = [part[0] for part in rows.select(split_by).distinct().collect()]
        part = F.col(split_by)
        return self.read(name).where(part.isin(touched) | (part.isNull() & F.lit(None in touched)))

    def merge(self, name: str, rows: DataFrame, split_by: str, merged: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the parts that ``rows`` touch by ``merged`` of their stored and
        new rows. ``merged`` must keep each row's part and give the same rows if
        it is applied to its own result, so that a batch may be merged twice."""
        if not self.exists(name):
            self.replace(name, merged(rows), split_by)
            return
        held = self.parts_of(name, rows, split_by).select(rows.columns)
        if not rows.isEmpty():
            (merged(held.unionByName(rows)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(split_by).parquet(self.path(name)))
            self.spark.sql(f"ALTER TABLE {self.table(name)} RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(self.table(name))

    def put_batch(self, name: str, rows: DataFrame, batch: int) -> None:
        """Store what a batch adds to a table, in place of what an earlier attempt
        at the same batch left there. Other batches' files are not touched."""
        (rows.withColumn("batch", F.lit(int(batch)).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path(name)))
        if not self.exists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            self.spark.sql(f"CREATE TABLE {self.table(name)} ({columns}, batch BIGINT) USING parquet "
                           f"PARTITIONED BY (batch) LOCATION '{self.path(name)}'")
            self.spark.sql(f"ALTER TABLE {self.table(name)} RECOVER PARTITIONS")  # those of an earlier session
        self.spark.sql(f"ALTER TABLE {self.table(name)} ADD IF NOT EXISTS PARTITION (batch = {int(batch)})")
        self.spark.catalog.refreshTable(self.table(name))

    def batch(self, name: str, batch: int) -> DataFrame:
        """What one batch added to a table."""
        return self.read(name).where(F.col("batch") == batch).drop("batch")

    def has_batch(self, name: str, batch: int) -> bool:
        """Whether a batch has been stored in a table."""
        return self.exists(name) and bool(
            self.spark.sql(f"SHOW PARTITIONS {self.table(name)} PARTITION (batch = {int(batch)})").take(1))
