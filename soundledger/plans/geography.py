"""Where customers live and where orders are billed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundledger.functions import MONEY, exact_mean
from soundledger.plans.common import invoices, lines_by_invoice, store_job
from soundledger.plans.customers import buyer_facts
from soundledger.sources.store import Store


def customer_distribution(store: Store) -> DataFrame:
    """Customers per home (country, state, city); a null state shows as 'N/A'."""
    return (
        store.patron.groupBy("country", "state", "city")
        .agg(F.count(F.lit(1)).alias("cust_count"))
        .select("country", F.coalesce("state", F.lit("N/A")).alias("state"), "city", "cust_count")
        .orderBy(F.col("country").asc_nulls_first(), "state", "city")
    )


def revenue_by_location(store: Store) -> DataFrame:
    """Invoice totals and counts per billing (country, state, city)."""
    return (
        store.current_invoices()
        .groupBy("billing_country", "billing_state", "billing_city")
        .agg(F.sum("total").cast(MONEY).alias("total_revenue"), F.count(F.lit(1)).alias("total_invoices"))
        .orderBy("billing_country", F.col("total_revenue").desc())
    )


def regional_behavior(store: Store) -> DataFrame:
    """Per home place (null state shown as 'N.A'): buyers, their orders and
    spend, the mean of their mean orders and their mean order count."""
    per_buyer = (
        store.patron.select("customer_id", "country", "state", "city")
        .join(buyer_facts(store), "customer_id")
        .withColumn("mean_order", exact_mean(F.col("total_spent"), F.col("orders"), 6, "decimal(20,6)"))
    )
    return (
        per_buyer.groupBy("country", F.coalesce("state", F.lit("N.A")).alias("state"), "city")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("orders").cast("bigint").alias("total_purchases"),
            F.sum("total_spent").cast(MONEY).alias("total_spending"),
            F.sum("mean_order").alias("_means"),
        )
        .select(
            "country", "state", "city", "total_customers", "total_purchases", "total_spending",
            exact_mean(F.col("_means"), F.col("total_customers"), 2).alias("avg_order_value"),
            exact_mean(F.col("total_purchases").cast("decimal(20,0)"), F.col("total_customers"), 2)
            .alias("avg_purchase_frequency"),
        )
        .orderBy(F.col("total_spending").desc(), "country", "state", "city")
    )


def country_spend_profile(store: Store) -> DataFrame:
    """Per home country, over customers with order lines: their number, mean
    spend (invoice totals summed once per line) and mean count of lines with
    a track, both to 2 places. Lines are counted per invoice before they meet it."""
    per_invoice = lines_by_invoice(store).groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_all"), F.count("track_id").alias("_tracks"))
    per_customer = (
        per_invoice.join(invoices(store, None, ["customer_id", "total"]), "invoice_id")
        .groupBy("customer_id")
        .agg(F.sum(F.col("total") * F.col("_all")).cast(MONEY).alias("spend"), F.sum("_tracks").alias("lines"))
        .join(store.patron.select("customer_id", "country"), "customer_id")
    )
    return (
        per_customer.groupBy("country")
        .agg(F.count(F.lit(1)).alias("number_of_customers"), F.sum("spend").alias("_spend"),
             F.sum("lines").alias("_lines"))
        .select(
            "country",
            "number_of_customers",
            exact_mean(F.col("_spend"), F.col("number_of_customers"), 2).alias("avg_total_spent_per_customer"),
            exact_mean(F.col("_lines").cast("decimal(20,0)"), F.col("number_of_customers"), 2)
            .alias("avg_tracks_per_customer"),
        )
        .orderBy(F.col("avg_total_spent_per_customer").desc(), "country")
    )


def billing_vs_home_country(store: Store) -> DataFrame:
    """Invoices and revenue per (home country, billing country) pair."""
    return (
        store.current_invoices().select("customer_id", "billing_country", "total")
        .join(store.patron.select("customer_id", F.col("country").alias("home_country")), "customer_id")
        .groupBy("home_country", "billing_country")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").cast(MONEY).alias("revenue"))
        .select("home_country", "billing_country",
                F.col("home_country").eqNullSafe(F.col("billing_country")).alias("same_place"),
                "invoices", "revenue")
    )


def approx_distinct_buyers_by_country(store: Store, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per billing country, over
    all invoice rows; ``rsd`` is the relative standard error."""
    return store.invoice.groupBy("billing_country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers_estimate")
    )


def approx_order_value_quantiles(store: Store, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile invoice total per billing
    country; rank error at most ``1 / accuracy`` of the country's invoices."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (
        store.current_invoices()
        .groupBy("billing_country")
        .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
        .select("billing_country", "invoices", *[F.col("_q")[i].cast("decimal(10,2)").alias(n)
                                                 for i, n in enumerate(("p50", "p90", "p99"))])
    )


customer_distribution_job = store_job(customer_distribution)
revenue_by_location_job = store_job(revenue_by_location)
regional_behavior_job = store_job(regional_behavior)
country_spend_profile_job = store_job(country_spend_profile)
billing_vs_home_country_job = store_job(billing_vs_home_country)
approx_distinct_buyers_by_country_job = store_job(approx_distinct_buyers_by_country)
approx_order_value_quantiles_job = store_job(approx_order_value_quantiles)
