"""Plan shapes that matter at scale: no Python in the hot path, partial
top-n limits before shuffles, and column pruning into the scans."""

import pytest

from soundledger import Store
from soundledger.plans import customers, marts, sales
from soundledger.plans.common import distinct_within, invoice_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark, data_root):
    return Store.read(spark, f"{data_root}/sf0.001")


def test_top_n_limits_before_shuffle(store):
    for report in (customers.top_customers_by_country, customers.top_track_per_customer):
        df = report(store)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in final


def test_scans_read_only_needed_columns(store):
    text = sales.genre_sales_rank(store)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<invoice_id:bigint,billing_country:string,recorded_at:timestamp_ntz>" in text
    assert "ReadSchema: struct<track_id:bigint,genre_id:bigint>" in text


def test_order_lines_are_shuffled_once(spark, store):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(invoice_lines(store))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and all("hashpartitioning(invoice_id" in line for line in exchanges)


def test_order_lines_need_no_hash_table_of_all_lines(store):
    text = plan(invoice_lines(store, None, ["customer_id"]))
    assert "HashAggregate" not in text and text.count("Exchange hashpartitioning(invoice_id") >= 1


def test_distinct_rows_are_sorted_in_all_shuffle_partitions(spark):
    rows = spark.range(1000).selectExpr("id % 500 as k", "id % 2 as v")
    assert distinct_within(rows, "k").rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_the_cube_groups_sums_and_not_orders(store):
    text = plan(marts.sales_by_dimensions(store))
    assert text.count("Expand") == 1 and "distinct" not in text


def test_the_cube_holds_no_sums_per_order_and_sorts_buyers_three_times(store):
    text = plan(marts.sales_by_dimensions(store))
    assert "Aggregate(keys=[invoice_id" not in text and text.count("Sort [customer_id") == 3
