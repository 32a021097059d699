"""The two question sets of the original analysis, run end to end.

Each question's report is computed from the raw tables and written as its
own table; the returned DataFrame lists the tables. Questions that ask for an
opinion or for data that the store does not hold have no report.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundledger.plans import customers, geography, quality, retention, sales
from soundledger.plans import affinity
from soundledger.plans.common import with_stored_orders
from soundledger.sources.database import Database
from soundledger.sources.store import Store
from soundledger.sources.workspace import new_run_dir

OBJECTIVE: tuple[tuple[int, str, Callable[[Store], DataFrame]], ...] = (
    (1, "null_audit", quality.null_audit),
    (1, "duplicate_audit", quality.duplicate_audit),
    (2, "top_selling_tracks", sales.top_selling_tracks),
    (3, "customer_distribution", geography.customer_distribution),
    (4, "revenue_by_location", geography.revenue_by_location),
    (5, "top_customers_by_country", customers.top_customers_by_country),
    (6, "top_track_per_customer", customers.top_track_per_customer),
    (7, "purchase_frequency", customers.purchase_frequency),
    (7, "average_order_value", customers.average_order_value),
    (8, "churn_rate", retention.churn_rate),
    (9, "genre_artist_sales_share", sales.genre_artist_sales_share),
    (10, "multi_genre_customers", customers.multi_genre_customers),
    (11, "genre_sales_rank", sales.genre_sales_rank),
    (12, "purchase_gap_customers", retention.purchase_gap_customers),
)

SUBJECTIVE: tuple[tuple[int, str, Callable[[Store], DataFrame]], ...] = (
    (1, "top_albums", sales.top_albums),
    (2, "genre_units_abroad", sales.genre_units_abroad),
    (2, "genre_units_home", sales.genre_units_home),
    (3, "first_purchase", customers.first_purchase),
    (3, "loyalty_segments", customers.loyalty_segments),
    (4, "genre_pairs", affinity.genre_pairs),
    (4, "artist_pairs", affinity.artist_pairs),
    (4, "album_pairs", affinity.album_pairs),
    (5, "regional_behavior", geography.regional_behavior),
    (5, "regional_churn", retention.regional_churn),
    (6, "customer_risk_profile", retention.customer_risk_profile),
    (7, "customer_lifetime_value", retention.customer_lifetime_value),
    (10, "add_release_year_column", quality.add_release_year_column),
    (11, "country_spend_profile", geography.country_spend_profile),
)


def run_questions(spark: SparkSession, store: Store, questions, target: str) -> DataFrame:
    """Write each report to a table in ``target`` and list them: the question's
    number in its set, report, rows written, and the folder of the table."""
    tables, store = Database(spark, target), with_stored_orders(store)
    listed = []
    for question, name, report in questions:
        written = tables.replace(name, report(store))
        listed.append(written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(question).alias("question"), F.lit(name).alias("report"), "rows", F.lit(tables.path(name)).alias("table")))
    return reduce(DataFrame.unionByName, listed)


def objective_report_job(spark: SparkSession, path: str) -> DataFrame:
    return run_questions(spark, Store.read(spark, path), OBJECTIVE, new_run_dir(spark, "objective_report"))


def subjective_report_job(spark: SparkSession, path: str) -> DataFrame:
    return run_questions(spark, Store.read(spark, path), SUBJECTIVE, new_run_dir(spark, "subjective_report"))
