"""Tables that other reports and dashboards read. Each job replaces its table in
the shared working folder and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundledger.functions import MONEY
from soundledger.plans.common import albums, artists, genres, in_all_partitions, invoice_lines, line_amount, tracks
from soundledger.sources.database import Database
from soundledger.sources.store import Store
from soundledger.sources.workspace import work_root


def order_lines(store: Store) -> DataFrame:
    """Distinct lines of current invoices with everything known about their
    track, its album, artist and genre, and the buyer's home country. A line
    stays when something is missing; ids are kept as stored."""
    sold = invoice_lines(store, invoice_cols=["customer_id", "invoice_date", "billing_country"])
    home = store.patron.select("customer_id", F.col("country").alias("home_country"))
    catalogue = (
        tracks(store).select("track_id", "track_name", "album_id", "genre_id")
        .join(albums(store), "album_id", "left").join(artists(store), "artist_id", "left").join(genres(store), "genre_id", "left")
    )
    return sold.join(catalogue, "track_id", "left").join(home, "customer_id", "left").select(
        "invoice_line_id", "invoice_id", "customer_id", "invoice_date", "billing_country", "home_country", "track_id", "track_name",
        "album_id", "album_title", "artist_id", "artist_name", "genre_id", "genre_name", "unit_price", "quantity",
        line_amount().cast(MONEY).alias("amount"))


def write_order_line_mart(spark: SparkSession, store: Store, target: str) -> DataFrame:
    """Write the order lines split by invoice month, in place of the last ones."""
    rows = order_lines(store).withColumn("invoice_month", F.date_format("invoice_date", "yyyy-MM"))
    # Each month's rows come together, so that it has few files.
    rows = rows.repartition("invoice_month", F.pmod("invoice_id", F.lit(8)))
    return Database(spark, target).replace("order_line_mart", rows, "invoice_month").drop("invoice_month")


def order_line_mart_job(spark: SparkSession, path: str) -> DataFrame:
    return write_order_line_mart(spark, Store.read(spark, path), f"{work_root(spark)}/shared")


DIMENSIONS = ("year", "billing_country", "genre_id")


def sales_by_dimensions(store: Store) -> DataFrame:
    """Revenue, units, orders and buyers for every subset of year, billing
    country and genre.

    An order has one year, country and buyer, so each is counted once by a mark on
    its first line, and once per genre by a mark on that genre's first line. Sums per
    order would be nearly as many as lines, so none are made. A buyer is marked once
    for each value of every subset. The marks are summed per combination of all three
    dimensions, and only these few sums are grouped eight times."""
    sold = invoice_lines(store, invoice_cols=["customer_id", "invoice_date", "billing_country"])
    sold = sold.join(tracks(store).select("track_id", "genre_id"), "track_id", "left").select(
        "invoice_id", "customer_id", F.year("invoice_date").alias("year"), "billing_country", "genre_id", "unit_price", "quantity")
    by_genre = Window.partitionBy("invoice_id").orderBy("genre_id")
    line, genre_start = F.row_number().over(by_genre), F.rank().over(by_genre)
    per_buyer = in_all_partitions(sold, "invoice_id").select(
        "*", (line == 1).cast("int").alias("first"), (line == genre_start).cast("int").alias("first_of_genre")
    ).groupBy("customer_id", *DIMENSIONS).agg(
        F.sum(line_amount()).alias("revenue"), F.sum("quantity").alias("units"),
        F.sum("first_of_genre").alias("genre_orders"), F.sum("first").alias("orders"))

    # Each subset begins one of three orders of the dimensions, so three sorts serve all marks. Turned the other
    # way, Spark would move marks of fewer dimensions forward and sort again for each.
    known, marked, marks = F.col("customer_id").isNotNull(), in_all_partitions(per_buyer, "customer_id"), []
    for i in range(len(DIMENSIONS)):
        turned = DIMENSIONS[-i:] + DIMENSIONS[:-i]
        for n in range(min(i, 1), len(DIMENSIONS)):
            first = F.row_number().over(Window.partitionBy("customer_id", *turned[:n]).orderBy(*turned[n:])) == 1
            marks.append(",".join(d for d in DIMENSIONS if d in turned[:n]))
            marked = marked.withColumn(f"buyers of {marks[-1]}", (known & first).cast("int"))
    marks.append(",".join(DIMENSIONS))
    marked = marked.withColumn(f"buyers of {marks[-1]}", known.cast("int"))
    sums = ["revenue", "units", "genre_orders", "orders", *[f"buyers of {c}" for c in marks]]
    cells = marked.groupBy(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in sums])

    grouped_by = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    cube = cells.cube(*DIMENSIONS).agg(grouped_by.alias("grouped_by"), *[F.sum(c).alias(c) for c in sums])
    orders = F.when(F.col("grouped_by").contains("genre_id"), F.col("genre_orders")).otherwise(F.col("orders"))
    buyers = F.coalesce(*[F.when(F.col("grouped_by") == c, F.col(f"buyers of {c}")) for c in marks])
    # Without lines there is no grand total either.
    return cube.where("orders is not null").join(genres(store), "genre_id", "left").select(
        "grouped_by", *DIMENSIONS, "genre_name", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), orders.cast("bigint").alias("orders"),
        buyers.cast("bigint").alias("buyers"))


def write_sales_cube(spark: SparkSession, store: Store, target: str) -> DataFrame:
    return Database(spark, target).replace("sales_cube", sales_by_dimensions(store))


def sales_cube_job(spark: SparkSession, path: str) -> DataFrame:
    return write_sales_cube(spark, Store.read(spark, path), f"{work_root(spark)}/shared")
