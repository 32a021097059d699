"""Revenue over calendar months, new versus returning buyers, and how late
invoice rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundledger.functions import MONEY, micros_between, month_start, percent, ratio
from soundledger.plans.common import genres, invoice_lines, line_amount, store_job, tracks
from soundledger.sources.store import Store


def _monthly(store: Store) -> DataFrame:
    return store.current_invoices().withColumn("month", month_start("invoice_date"))


def monthly_revenue(store: Store) -> DataFrame:
    """Revenue, invoices and distinct buyers per calendar month with invoices."""
    return _monthly(store).groupBy("month").agg(
        F.sum("total").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("invoices"),
        F.count_distinct("customer_id").alias("buyers"),
    ).orderBy("month")


def monthly_revenue_by_country(store: Store) -> DataFrame:
    """Revenue and invoices per billing country and calendar month."""
    return _monthly(store).groupBy("billing_country", "month").agg(
        F.sum("total").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("invoices")
    )


def revenue_running_total(store: Store) -> DataFrame:
    """Monthly revenue and its running total per billing country. The window
    runs over (country, month) rows, at most one per month per country."""
    monthly = _monthly(store).groupBy("billing_country", "month").agg(F.sum("total").cast(MONEY).alias("revenue"))
    upto = Window.partitionBy("billing_country").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_revenue", F.sum("revenue").over(upto).cast(MONEY))


def month_over_month_growth(store: Store) -> DataFrame:
    """Every month from the first to the last with invoices, gaps as 0, with
    the previous month's revenue and the percentage change."""
    monthly = _monthly(store).groupBy("month").agg(F.sum("total").cast(MONEY).alias("revenue"))
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    filled = calendar.join(monthly, "month", "left").select(
        "month", F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue")
    )
    # One row per calendar month: a small, bounded ordered window.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    out = filled.withColumn("previous_revenue", prev)
    growth = F.when(F.col("previous_revenue") != 0,
                    percent(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue")))
    return out.withColumn("growth_pct", growth).orderBy("month")


def new_vs_returning_by_month(store: Store) -> DataFrame:
    """Per month: buyers making their first purchase and returning buyers,
    with the revenue of each group. Works on (customer, month) sums."""
    per_month = _monthly(store).groupBy("customer_id", "month").agg(F.sum("total").alias("spend"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    flagged = per_month.withColumn("_new", F.col("month") == first)
    zero = F.lit(0).cast(MONEY)
    return flagged.groupBy("month").agg(
        F.count(F.when(F.col("_new"), True)).alias("new_buyers"),
        F.count(F.when(~F.col("_new"), True)).alias("returning_buyers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("spend"))).cast(MONEY), zero).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("spend"))).cast(MONEY), zero).alias("returning_revenue"),
    ).orderBy("month")


def late_arrival_report(store: Store, hours: int = 24) -> DataFrame:
    """Per billing country and invoice month, over all raw invoice rows: rows,
    rows recorded more than ``hours`` after their invoice time, and the
    largest delay in hours."""
    delay = micros_between(F.col("invoice_date"), F.col("recorded_at"))
    return (
        store.invoice.withColumn("_delay", delay)
        .groupBy("billing_country", month_start("invoice_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > F.lit(hours * 3_600_000_000), True)).alias("late_rows"),
            (F.max("_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
    )


def genre_revenue_by_year(store: Store) -> DataFrame:
    """Line revenue and units per genre and invoice year over current
    invoices, with the genre's share of that year's genre revenue and its
    rank within the year (ties share a rank, gaps follow, nulls last). Lines
    of tracks without a genre are left out. The windows run over the
    aggregated rows, at most one per genre in each year."""
    per_year = (
        invoice_lines(store, None, ["invoice_date"])
        .groupBy("track_id", F.year("invoice_date").alias("year"))
        .agg(F.sum(line_amount()).alias("sales"), F.sum("quantity").alias("sold"))
        .join(tracks(store).select("track_id", "genre_id"), "track_id")
        .join(genres(store), "genre_id")
        .groupBy("year", "genre_id", "genre_name")
        .agg(F.sum("sales").cast(MONEY).alias("revenue"), F.sum("sold").cast("bigint").alias("units"))
    )
    year = Window.partitionBy("year")
    return (
        per_year.withColumn("year_share", ratio(F.col("revenue"), F.sum("revenue").over(year)))
        .withColumn("year_rank", F.rank().over(year.orderBy(F.col("revenue").desc_nulls_last())).cast("int"))
        .select("year", "genre_id", "genre_name", "revenue", "units", "year_share", "year_rank")
    )


monthly_revenue_job = store_job(monthly_revenue)
monthly_revenue_by_country_job = store_job(monthly_revenue_by_country)
revenue_running_total_job = store_job(revenue_running_total)
month_over_month_growth_job = store_job(month_over_month_growth)
new_vs_returning_by_month_job = store_job(new_vs_returning_by_month)
late_arrival_report_job = store_job(late_arrival_report)
genre_revenue_by_year_job = store_job(genre_revenue_by_year)
