"""Streaming ingestion and running aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from soundledger.functions import MONEY, hour_start
from soundledger.plans.maintenance import upsert_invoices
from soundledger.sources.database import Database
from soundledger.sources.store import schema_of


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of one store table's Parquet files, oldest file first."""
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


# current invoices ----------------------------------------------------------------------------

def start_invoice_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the sink's ``invoice`` table at the current version of every
    invoice: each micro-batch is merged by latest recorded_at, so re-deliveries
    add nothing and a late row wins only if it was recorded later."""
    tables = Database(spark, sink)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_invoices(tables, batch)  # merging a batch again changes nothing

    return (read_stream(spark, source, "invoice", files_per_batch).writeStream
            .foreachBatch(merge).option("checkpointLocation", checkpoint).start())


# order lines, appended once ------------------------------------------------------------------

def start_line_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Append each distinct order line to a Parquet sink exactly once.

    A batch adds the lines whose ids the sink does not hold yet, so re-deliveries are
    dropped, and a batch that runs again adds only what an earlier attempt left out.
    No state but the sink itself is kept: a batch reads its ids, not its other columns.
    """
    spark.createDataFrame([], schema_of("invoice_line")).write.mode("ignore").parquet(sink)

    def step(batch: DataFrame, batch_id: int) -> None:
        held = spark.read.schema(schema_of("invoice_line")).parquet(sink).select("invoice_line_id")
        batch.dropDuplicates(["invoice_line_id"]).join(held, "invoice_line_id", "left_anti").write.mode("append").parquet(sink)

    return (read_stream(spark, source, "invoice_line", files_per_batch).writeStream
            .foreachBatch(step).option("checkpointLocation", checkpoint).start())


# hourly revenue with a late-row cut ----------------------------------------------------------

def _latest(*times: dt.datetime | None) -> dt.datetime | None:
    return max((t for t in times if t), default=None)


def _before(rows: DataFrame) -> DataFrame:
    """(recorded_at, latest invoice date of the rows recorded earlier). Running
    maxima within each hour of arrival meet those of the hours before, so only
    one row for each hour is ordered in one task."""
    times = rows.groupBy("recorded_at").agg(F.max("invoice_date").alias("_date")).withColumn(
        "_hour", hour_start(F.col("recorded_at")))
    hours = times.groupBy("_hour").agg(F.max("_date").alias("_date"))
    earlier_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_hour", F.max("_date").over(earlier_hours).alias("_hours_before"))
    within = Window.partitionBy("_hour").orderBy("recorded_at").rowsBetween(Window.unboundedPreceding, -1)
    return times.withColumn("_within", F.max("_date").over(within)).join(hours, "_hour").select(
        "recorded_at", F.greatest("_within", "_hours_before").alias("_before"))


def _hour_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("billing_country", "hour").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("invoices").cast("bigint").alias("invoices"))


def start_hourly_revenue(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         delay_hours: int = 2, files_per_batch: int | None = None) -> StreamingQuery:
    """Revenue and invoices per billing country and invoice hour.

    A row's watermark is the latest invoice_date of all rows recorded
    strictly before it, minus ``delay_hours``; rows before their watermark are
    dropped, as are rows of an invoice id that arrived before (first arrival
    wins; each id's first arrival is kept in streaming state, with the times of its
    versions). Each batch stores the hours that
    its watermark ends, once, in ``hourly_final``, those still open in
    ``hourly_open`` and the latest dates so far in ``hourly_progress``. It starts
    from what the batch before it stored, so for a stream in recorded_at order the
    result does not depend on how rows fall into batches, and a batch may run again.
    """
    tables = Database(spark, sink)
    delay = F.make_dt_interval(F.lit(0), F.lit(delay_hours))
    # All rows of a batch share its time, also when it runs again.
    stream = read_stream(spark, source, "invoice", files_per_batch).withColumn("batch_time", F.current_timestamp())
    arrivals = stream.groupBy("invoice_id").agg(
        F.min(F.struct("batch_time", "recorded_at", "invoice_date", "billing_country", "total")).alias("first"),
        F.collect_set(F.struct("recorded_at", "invoice_date")).alias("versions"), F.max("batch_time").alias("batch_time"))

    def step(batch: DataFrame, batch_id: int) -> None:
        # Read back from the table, a batch is sorted and joined in tasks that fit its size;
        # a streaming query's own plans always use all shuffle partitions.
        tables.put_batch("hourly_arrivals", batch, batch_id)
        batch = tables.batch("hourly_arrivals", batch_id)
        # Older versions come again with an invoice's new one. They were recorded earlier, so no mark changes.
        rows = batch.select(F.inline("versions"))
        first = batch.where(F.col("first.batch_time") == F.col("batch_time")).select("first.*")
        known = tables.batch("hourly_progress", batch_id - 1).first() if batch_id else None
        last, at_last, before_last = known or (None, None, None)
        # Rows of earlier batches that were recorded strictly before this row.
        carried = F.when(F.col("recorded_at") > F.lit(last), F.lit(_latest(at_last, before_last))).otherwise(F.lit(before_last))
        mark = F.greatest("_before", carried.cast("timestamp_ntz")) - delay
        in_time = mark.isNull() | (F.col("invoice_date") >= mark)
        added = first.join(_before(rows), "recorded_at").where(in_time).select(
            "billing_country", hour_start(F.col("invoice_date")).alias("hour"), F.col("total").cast(MONEY).alias("revenue"),
            F.lit(1).cast("bigint").alias("invoices"))
        hours = _hour_totals(tables.batch("hourly_open", batch_id - 1).unionByName(added) if batch_id else added)

        newest = rows.agg(F.max("recorded_at")).first()[0]
        if newest:
            latest = rows.agg(F.max(F.when(F.col("recorded_at") == F.lit(newest), F.col("invoice_date"))),
                              F.max(F.when(F.col("recorded_at") < F.lit(newest), F.col("invoice_date")))).first()
            if newest == last:
                at_last, before_last = _latest(at_last, latest[0]), _latest(before_last, latest[1])
            else:
                at_last, before_last = latest[0], _latest(at_last, before_last, latest[1])
            last = newest
        # A later batch may still bring rows of the last arrival time, which are judged without it.
        ended = F.coalesce(F.col("hour") + F.make_dt_interval(F.lit(0), F.lit(1))
                           <= F.lit(before_last).cast("timestamp_ntz") - delay, F.lit(False))
        tables.put_batch("hourly_final", hours.where(ended), batch_id)
        tables.put_batch("hourly_open", hours.where(~ended), batch_id)
        progress = spark.createDataFrame([(last, at_last, before_last)],
                                         "last timestamp_ntz, at_last timestamp_ntz, before_last timestamp_ntz")
        tables.put_batch("hourly_progress", progress, batch_id)  # stored last: the batch is complete

    return arrivals.writeStream.outputMode("update").foreachBatch(step).option("checkpointLocation", checkpoint).start()


def hourly_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """Final hours and those still open, as of the last complete batch."""
    tables = Database(spark, sink)
    last = tables.read("hourly_progress").agg(F.max("batch")).first()[0]
    final = tables.read("hourly_final").where(F.col("batch") <= last).drop("batch")
    return final.unionByName(tables.batch("hourly_open", last))


# per-customer running totals -----------------------------------------------------------------

def start_customer_last_order(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              files_per_batch: int | None = None) -> StreamingQuery:
    """Keep what ``customer_last_orders`` sums up: per batch, the latest version
    of every invoice that the batch brought rows of.

    The latest versions are kept in streaming state, so a batch costs what it
    brings, re-deliveries change nothing, and a correction replaces the older
    version, also if that belonged to another customer.
    """
    tables = Database(spark, sink)
    latest = read_stream(spark, source, "invoice", files_per_batch).groupBy("invoice_id").agg(
        F.max(F.struct("recorded_at", "customer_id", "invoice_date", "total")).alias("version"))

    def step(batch: DataFrame, batch_id: int) -> None:
        tables.put_batch("invoice_versions", batch, batch_id)

    return (latest.writeStream.outputMode("update").foreachBatch(step)
            .option("checkpointLocation", checkpoint).start())


def customer_last_orders(spark: SparkSession, sink: str) -> DataFrame:
    """Per customer: distinct invoices, total of their latest versions and the
    latest invoice time, as of the last batch."""
    current = Database(spark, sink).read("invoice_versions").groupBy("invoice_id").agg(F.max("version").alias("version"))
    return current.groupBy("version.customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("version.total").cast(MONEY).alias("total_spent"),
        F.max("version.invoice_date").alias("last_invoice_at"))


# daily genre units from the line stream joined to the invoice stream -------------------------

def start_daily_genre_units(spark: SparkSession, line_source: str, invoice_source: str, track: DataFrame,
                            genre: DataFrame, sink: str, checkpoint: str,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Keep what ``daily_genre_units`` sums up: the units that each batch adds
    per invoice day and genre.

    Each batch stores the lines and invoices that no earlier one brought (one row per
    invoice id, since all versions share the invoice date). New lines are joined to all
    invoices so far, and new invoices to the lines that came before them, so a line
    counts once, however late its invoice arrives. Lines and dates wait in tables, not
    in memory; a batch may run again.
    """
    tables = Database(spark, sink)
    lines = read_stream(spark, line_source, "invoice_line", files_per_batch).select(
        "invoice_line_id", "invoice_id", "track_id", "quantity")
    dates = read_stream(spark, invoice_source, "invoice", files_per_batch).select("invoice_id", "invoice_date")
    catalogue = track.select("track_id", "genre_id").join(
        genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")

    def add(name: str, rows: DataFrame, key: str, batch_id: int) -> None:
        if batch_id:
            rows = rows.join(tables.read(name).where(F.col("batch") < batch_id).select(key), key, "left_anti")
        tables.put_batch(name, rows.dropDuplicates([key]), batch_id)

    def step(batch: DataFrame, batch_id: int) -> None:
        add("daily_lines", batch.where(F.col("invoice_line_id").isNotNull()).drop("invoice_date"), "invoice_line_id", batch_id)
        add("daily_dates", batch.where(F.col("invoice_line_id").isNull()).select("invoice_id", "invoice_date"), "invoice_id", batch_id)
        known, dated = tables.read("daily_lines"), tables.read("daily_dates")
        new_lines = known.where(F.col("batch") == batch_id).join(dated.where(F.col("batch") <= batch_id), "invoice_id")
        new_dates = known.where(F.col("batch") < batch_id).join(dated.where(F.col("batch") == batch_id), "invoice_id")
        matched = new_lines.select("track_id", "quantity", "invoice_date").unionByName(
            new_dates.select("track_id", "quantity", "invoice_date"))
        # A day's lines of a track are summed up before they meet the catalogue.
        sold = matched.groupBy("track_id", F.to_date("invoice_date").alias("day")).agg(F.sum("quantity").alias("units"))
        added = sold.join(catalogue, "track_id").groupBy("day", "genre_id", "genre_name").agg(F.sum("units").cast("bigint").alias("units"))
        tables.put_batch("daily_units", added, batch_id)

    return (lines.unionByName(dates, allowMissingColumns=True).writeStream.foreachBatch(step)
            .option("checkpointLocation", checkpoint).start())


def daily_genre_units(spark: SparkSession, sink: str) -> DataFrame:
    """Units per invoice day and genre, as of the last batch."""
    return Database(spark, sink).read("daily_units").groupBy("day", "genre_id", "genre_name").agg(
        F.sum("units").cast("bigint").alias("units"))
