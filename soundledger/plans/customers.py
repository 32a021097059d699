"""Customer behaviour: spend, frequency, favourite tracks and genres,
segments and order sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundledger.functions import MONEY, exact_mean, full_name, ratio
from soundledger.operators.ranking import global_row_number, ntile_from_position, top_n_per_group
from soundledger.operators.sequence import sequence_neighbours
from soundledger.plans.common import genres, invoice_lines, invoices, lines, store_job, tracks
from soundledger.sources.store import Store
from soundledger.sources.workspace import ensure_checkpoints


def buyer_facts(store: Store) -> DataFrame:
    """Per customer_id over current invoices: order count, first and last
    invoice time and total spend. One grouped aggregate, combined map-side,
    so the reseller account with most of the orders costs nothing extra."""
    return store.current_invoices().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("invoice_date").alias("first_invoice_at"),
        F.max("invoice_date").alias("last_invoice_at"),
        F.sum("total").cast(MONEY).alias("total_spent"),
    )


def customer_summary(store: Store) -> DataFrame:
    """The shared per-customer purchase summary: every patron, buyers or not;
    invoices of unknown customers are left out."""
    facts = buyer_facts(store)
    return (
        store.patron.select("customer_id")
        .join(facts, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            "first_invoice_at",
            "last_invoice_at",
            "total_spent",
            exact_mean(F.col("total_spent"), F.col("orders"), 2).alias("avg_order_value"),
        )
    )


def _named_buyers(store: Store) -> DataFrame:
    return store.patron.select("customer_id", "first_name", "last_name", "country").join(
        buyer_facts(store), "customer_id"
    )


def top_customers_by_country(store: Store, n: int = 5) -> DataFrame:
    """The n customers with the highest invoice totals in each home country
    (null is a group); ties at the cut go to the smaller customer id."""
    buyers = _named_buyers(store).select(
        "customer_id", full_name().alias("customer_name"), "country", F.col("total_spent").alias("total_revenue")
    )
    best = top_n_per_group(buyers, ["country"], [F.col("total_revenue").desc_nulls_last(), F.col("customer_id")], n)
    return best.orderBy(F.col("country").asc_nulls_first(), F.col("total_revenue").desc(), "customer_id")


def top_track_per_customer(store: Store) -> DataFrame:
    """For every patron, the track whose lines carry the largest summed
    invoice totals (an invoice counts once per line). Invoices without lines
    and lines without a known track form a null-track group. Ties go to the
    smaller track id, null last; non-buyers get nulls.

    Sums are taken per (customer, track id) first, so that a best-seller's lines
    are combined before they meet the catalogue, and cut to one row per customer
    before patrons are attached.
    """
    inv = store.current_invoices().select("invoice_id", "customer_id", "total")
    known = tracks(store).select(F.col("track_id").alias("known_track_id"), "track_name")
    per_track = (
        inv.join(lines(store).select("invoice_id", "track_id", "quantity"), "invoice_id", "left")
        .groupBy("customer_id", "track_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("total").alias("sales"))
        .join(known, F.col("track_id") == F.col("known_track_id"), "left")
        .groupBy("customer_id", F.col("known_track_id").alias("track_id"), "track_name")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"), F.sum("sales").cast(MONEY).alias("total_sales"))
    )
    best = top_n_per_group(per_track, ["customer_id"],
                           [F.col("total_sales").desc_nulls_last(), F.col("track_id").asc_nulls_last()], 1)
    return (
        store.patron.select("customer_id", full_name().alias("customer_name"))
        .join(best, "customer_id", "left")
        .select("customer_id", "customer_name", "track_id", "track_name", "total_quantity", "total_sales")
        .orderBy(F.col("total_sales").desc_nulls_last(), "customer_id")
    )


def purchase_frequency(store: Store) -> DataFrame:
    """Per buyer: order count, first and latest purchase dates and mean days
    between purchases, rounded to whole days (null for one purchase)."""
    b = _named_buyers(store)
    first, last = F.to_date("first_invoice_at"), F.to_date("last_invoice_at")
    gap = F.round(F.try_divide(F.datediff(last, first).cast("decimal(20,0)"), (F.col("orders") - 1).cast("decimal(20,0)")), 0)
    return b.select(
        "customer_id",
        full_name().alias("customer_name"),
        F.col("orders").alias("total_purchases"),
        first.alias("first_purchase_date"),
        last.alias("latest_purchase_date"),
        gap.cast("bigint").alias("avg_days_bet_purchases"),
    ).orderBy(F.col("avg_days_bet_purchases").asc_nulls_last(), F.col("total_purchases").desc(), "customer_id")


def average_order_value(store: Store) -> DataFrame:
    """Per patron: total and count of invoices and the mean invoice, to 2
    places; non-buyers get null, 0 and null."""
    s = customer_summary(store)
    names = store.patron.select("customer_id", full_name().alias("customer_name"))
    return names.join(s, "customer_id").select(
        "customer_id",
        "customer_name",
        F.col("total_spent").alias("total_order_value"),
        F.col("orders").alias("total_purchases"),
        "avg_order_value",
    ).orderBy(F.col("avg_order_value").desc_nulls_last(), "customer_id")


def multi_genre_customers(store: Store, min_genres: int = 3) -> DataFrame:
    """Patrons whose lines cover at least ``min_genres`` distinct genre ids."""
    per_customer = (
        invoice_lines(store, None, ["customer_id"])
        .join(tracks(store).select("track_id", "genre_id"), "track_id")
        .groupBy("customer_id")
        .agg(F.count_distinct("genre_id").alias("distinct_genres_purchased"))
        .where(F.col("distinct_genres_purchased") >= min_genres)
    )
    return (
        store.patron.select("customer_id", full_name().alias("customer_name"))
        .join(per_customer, "customer_id")
        .orderBy(F.col("distinct_genres_purchased").desc(), "customer_id")
    )


def first_purchase(store: Store) -> DataFrame:
    """Each buyer's first purchase date, latest first."""
    return _named_buyers(store).select(
        "customer_id", full_name().alias("full_names"), F.to_date("first_invoice_at").alias("first_payment")
    ).orderBy(F.col("first_payment").desc(), "customer_id")


def _early_years(invoices: DataFrame) -> tuple[F.Column, F.Column]:
    y = F.year("invoice_date")
    first = invoices.agg(F.min(y)).scalar()
    second = invoices.agg(F.min(F.when(y > first, y))).scalar()
    return first, second


def loyalty_segments(store: Store, years: tuple[int, ...] | None = None) -> DataFrame:
    """Orders dated in ``years`` (default: the two earliest years with
    invoices) are 'Long-Term Users', all others 'New Users'; per label the
    distinct orders, their spend and the unrounded mean order."""
    inv = store.current_invoices()
    y = F.year("invoice_date")
    early = y.isin(*years) if years else y.isin(*_early_years(inv))
    label = F.when(early, F.lit("Long-Term Users")).otherwise(F.lit("New Users"))
    return inv.groupBy(label.alias("customer_type")).agg(
        F.count_distinct("invoice_id").alias("total_orders"),
        F.sum("total").cast(MONEY).alias("spending_amount"),
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("avg_spent_value"),
    )


def loyalty_segments_by_first_purchase(store: Store, years: tuple[int, ...] | None = None) -> DataFrame:
    """Customers labelled by the year of their first invoice ('Long-Term
    Users' for the early years), so each is in one segment; per label the
    customers, orders, spend and unrounded mean order."""
    inv = store.current_invoices()
    per_customer = buyer_facts(store)
    y = F.year("first_invoice_at")
    early = y.isin(*years) if years else y.isin(*_early_years(inv))
    label = F.when(early, F.lit("Long-Term Users")).otherwise(F.lit("New Users"))
    return per_customer.groupBy(label.alias("customer_type")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("total_spent").cast(MONEY).alias("spending_amount"),
        (F.sum("total_spent").cast("double") / F.sum("orders")).alias("avg_spent_value"),
    )


def customer_top_genre(store: Store) -> DataFrame:
    """Each buyer's genre with the most units (ties to the smaller id) and
    its share of the buyer's units over all genres."""
    per_genre = (
        invoice_lines(store, None, ["customer_id"])
        .join(tracks(store).select("track_id", "genre_id"), "track_id")
        .join(genres(store), "genre_id")
        .groupBy("customer_id", "genre_id", "genre_name")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .withColumn("_all", F.sum("units").over(Window.partitionBy("customer_id")))
    )
    best = top_n_per_group(per_genre, ["customer_id"], [F.col("units").desc_nulls_last(), F.col("genre_id")], 1)
    return best.select("customer_id", "genre_id", "genre_name", "units",
                       ratio(F.col("units"), F.col("_all")).alias("genre_share"))


def repeat_purchase_rate(store: Store) -> DataFrame:
    """Per home country: buyers, buyers with two or more orders, and their share."""
    b = _named_buyers(store)
    return b.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("orders") >= 2, True)).alias("repeat_buyers"),
    ).withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("buyers")))


def _invoice_sequence(store: Store) -> DataFrame:
    inv = store.current_invoices().select("invoice_id", "customer_id", "invoice_date")
    seq = sequence_neighbours(inv, "customer_id", "invoice_date", "invoice_id")
    return seq.withColumn(
        "gap_days", F.datediff(F.to_date("invoice_date"), F.to_date("previous_invoice_date"))
    )


def days_since_previous_order(store: Store) -> DataFrame:
    """For every current invoice: its position in the customer's invoice
    sequence (by date, then id), the invoice before it and the whole days
    between their dates."""
    return _invoice_sequence(store).select(
        "invoice_id", "customer_id", "order_number", "previous_invoice_id", "gap_days"
    )


def customer_reactivation(store: Store, days: int = 180) -> DataFrame:
    """Customers with an invoice dated more than ``days`` after their
    previous one: how often, the latest such return and the longest gap."""
    back = _invoice_sequence(store).where(F.col("gap_days") > days)
    return back.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reactivations"),
        F.max(F.to_date("invoice_date")).alias("last_return_date"),
        F.max("gap_days").alias("longest_gap_days"),
    )


def rfm_segments(store: Store) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 is best) per buyer.

    Buyers are put in one total order per measure (ties by customer id) and
    cut into five groups whose sizes differ by at most one, larger first.
    Positions come from a distributed sort, not a single-task window.
    """
    facts = buyer_facts(store)
    ensure_checkpoints(facts.sparkSession)
    # One row per buyer, materialised once: the scalars and all three sorts read it.
    facts = facts.checkpoint()
    end, n = facts.agg(F.to_date(F.max("last_invoice_at")), F.count(F.lit(1))).first()
    base = facts.select(
        "customer_id",
        F.datediff(F.lit(end), F.to_date("last_invoice_at")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("total_spent").alias("monetary"),
    )
    scored = base
    for measure, score, ascending in (("recency_days", "r_score", True), ("frequency", "f_score", False),
                                      ("monetary", "m_score", False)):
        key = F.col(measure).asc_nulls_last() if ascending else F.col(measure).desc_nulls_last()
        pos = global_row_number(base.select("customer_id", measure), [key, F.col("customer_id")], "_pos")
        scores = pos.select("customer_id", (6 - ntile_from_position(F.col("_pos"), F.lit(n), 5)).cast("int").alias(score))
        scored = scored.join(scores, "customer_id")
    return scored.withColumn(
        "rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    ).select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm")


def loyalty_purchasing_habits(store: Store, years: Sequence[int] | None = None) -> DataFrame:
    """How often long-term and new customers buy, how much at a time and in all.
    Long-term customers made their first purchase in ``years``, by default the
    two earliest years with invoices. Orders without tracks have a basket of 0;
    one-time buyers have no days between orders."""
    year = F.year("invoice_date")
    early = (store.invoice.agg(F.slice(F.sort_array(F.collect_set(year)), 1, 2)).scalar() if years is None
             else F.array(*map(F.lit, years)).cast("array<int>"))
    baskets = store.invoice_line.where("track_id is not null").select("invoice_id", "track_id").distinct().groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("tracks"))
    orders = invoices(store, cols=["customer_id", "invoice_date", "total"]).join(baskets, "invoice_id", "left")
    buyers = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"),
        F.sum(F.coalesce("tracks", F.lit(0))).alias("tracks"), F.sum("total").alias("spent"))
    kind = F.when(F.array_contains(early, F.year("first")), "Long-Term Users").otherwise("New Users")
    pause = F.when(F.col("orders") > 1, F.datediff("last", "first") / (F.col("orders") - 1))
    return buyers.groupBy(kind.alias("customer_type")).agg(
        F.count(F.lit(1)).alias("customers"), ratio(F.sum("orders"), F.count(F.lit(1))).alias("orders_per_customer"),
        F.avg(pause).alias("days_between_orders"), ratio(F.sum("tracks"), F.sum("orders")).alias("basket_size"),
        ratio(F.sum("spent"), F.count(F.lit(1))).alias("spend_per_customer"))


def discount_impact(store: Store) -> DataFrame:
    """Customers won with a discounted first order against all others: how many
    came back, what they spent, and what discounts they got in all. A line is
    discounted if it costs less than its track's list price. The first order is
    the earliest invoice, ties to the smaller id."""
    listed = store.track.select("track_id", F.col("unit_price").alias("list_price"))
    cut = F.col("list_price") - F.col("unit_price")
    discounts = lines(store).join(listed, "track_id").where(cut > 0).groupBy("invoice_id").agg(
        F.coalesce(F.sum(cut * F.col("quantity")), F.lit(0)).alias("given"))
    orders = invoices(store, cols=["customer_id", "invoice_date", "total"]).join(discounts, "invoice_id", "left")
    first = F.min(F.struct("invoice_date", "invoice_id", F.col("given").isNotNull().alias("discounted")))
    buyers = orders.groupBy("customer_id").agg(
        first["discounted"].alias("discounted"), F.count(F.lit(1)).alias("orders"), F.sum("total").alias("spent"), F.sum("given").alias("given"))
    customers, repeat = F.count(F.lit(1)), F.count(F.when(F.col("orders") > 1, True))
    return buyers.groupBy(F.when(F.col("discounted"), "Discounted").otherwise("Full price").alias("first_order")).agg(
        customers.alias("customers"), repeat.alias("repeat_buyers"), ratio(repeat, customers).alias("repeat_rate"),
        F.sum("spent").cast(MONEY).alias("revenue"), ratio(F.sum("spent"), customers).alias("revenue_per_customer"),
        F.coalesce(F.sum("given"), F.lit(0)).cast(MONEY).alias("discount_given"))


loyalty_purchasing_habits_job = store_job(loyalty_purchasing_habits)
discount_impact_job = store_job(discount_impact)
top_customers_by_country_job = store_job(top_customers_by_country)
top_track_per_customer_job = store_job(top_track_per_customer)
purchase_frequency_job = store_job(purchase_frequency)
average_order_value_job = store_job(average_order_value)
multi_genre_customers_job = store_job(multi_genre_customers)
first_purchase_job = store_job(first_purchase)
loyalty_segments_job = store_job(loyalty_segments)
loyalty_segments_by_first_purchase_job = store_job(loyalty_segments_by_first_purchase)
customer_top_genre_job = store_job(customer_top_genre)
repeat_purchase_rate_job = store_job(repeat_purchase_rate)
days_since_previous_order_job = store_job(days_since_previous_order)
customer_reactivation_job = store_job(customer_reactivation)
rfm_segments_job = store_job(rfm_segments)
