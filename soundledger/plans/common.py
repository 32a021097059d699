"""Joins and projections shared by the reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundledger.operators.partitions import in_all_partitions
from soundledger.sources.database import Database
from soundledger.sources.store import Store
from soundledger.sources.workspace import new_run_dir

LINE_COLS = ("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity")


def store_job(report: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a report over a ``Store`` into a job over a folder of table files."""

    @wraps(report)
    def run(spark: SparkSession, path: str) -> DataFrame:
        return report(Store.read(spark, path))

    run.__name__ = f"{report.__name__}_job"
    run.__qualname__ = run.__name__
    return run


def invoices(store: Store, country: str | None = None, cols: Sequence[str] = ()) -> DataFrame:
    """Current invoices, optionally billed in one country (exact match)."""
    inv = store.current_invoices()
    if country is not None:
        inv = inv.where(F.col("billing_country") == F.lit(country))
    return inv.select("invoice_id", *cols)


def lines(store: Store) -> DataFrame:
    return store.lines().select(*LINE_COLS)


def distinct_within(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows, shuffled and sorted by ``key`` so that a join or grouping by
    it needs neither again.

    All shuffle partitions are used: Spark would join small ones by their compressed
    size, and narrow rows take more than ten times as much memory when sorted."""
    same = Window.partitionBy(key, *[c for c in df.columns if c != key]).orderBy(key)
    return in_all_partitions(df, key).withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= 1).drop("_copy")


def lines_by_invoice(store: Store) -> DataFrame:
    """Distinct lines, dealt out by their invoice."""
    if store.stored_lines is not None:
        return lines(store)
    return distinct_within(store.invoice_line.select(*LINE_COLS), "invoice_id")


def with_stored_orders(store: Store) -> Store:
    """The store with its current invoices and distinct lines written once, for several
    reports. Both lie in buckets of invoices, so that joining them shuffles neither."""
    spark = store.invoice.sparkSession
    tables, parts = Database(spark, new_run_dir(spark, "orders")), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def bucketed(name: str, df: DataFrame) -> DataFrame:
        df.write.bucketBy(parts, "invoice_id").option("path", tables.path(name)).saveAsTable(tables.table(name))
        return tables.read(name)

    return replace(store, stored_invoices=bucketed("invoices", store.current_invoices()),
                   stored_lines=bucketed("lines", lines_by_invoice(store)))


def invoice_lines(store: Store, country: str | None = None, invoice_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct lines of current invoices, with the chosen invoice columns.

    Copies of a line share its invoice, so one shuffle brings them together for
    both the join and their removal. Lines of all countries are sorted once for
    both, which takes far less memory than a hash table of all lines. For one
    country the join comes first: it drops most lines, and shuffles none when the
    wanted invoices are few enough to broadcast."""
    wanted = invoices(store, country, invoice_cols)
    if country is not None and store.stored_lines is None:
        return store.invoice_line.select(*LINE_COLS).join(wanted, "invoice_id").distinct()
    return lines_by_invoice(store).join(wanted, "invoice_id")


def tracks(store: Store) -> DataFrame:
    return store.track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id",
                              "media_type_id")


def genres(store: Store) -> DataFrame:
    return store.genre.select("genre_id", F.col("name").alias("genre_name"))


def albums(store: Store) -> DataFrame:
    return store.album.select("album_id", F.col("title").alias("album_title"), "artist_id")


def artists(store: Store) -> DataFrame:
    return store.artist.select("artist_id", F.col("name").alias("artist_name"))


def line_amount() -> F.Column:
    """Unit price times quantity; null when quantity is null."""
    return F.col("unit_price") * F.col("quantity")
