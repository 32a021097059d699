"""Jobs that write repaired or joined tables: their laws hold after a second run.
Forecasts are tested against the year that followed. All people, places and
orders written here are made up for the tests."""

from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from soundledger import Store
from soundledger.plans import cleaning, customers, marts
from soundledger.sources.database import Database
from tests.fixture_store import write_fixture


def bag(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store.read(spark, write_fixture(spark, str(tmp_path_factory.mktemp("store"))))


def fill(spark, table, rows, *columns):
    """Rows of a store table with some columns given and the others null."""
    kinds = table.schema
    given = spark.createDataFrame([tuple(map(lambda v: None if v is None else str(v), r)) for r in rows], ", ".join(f"{c} string" for c in columns))
    return given.select(*[(F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in kinds])


def test_merged_ids_leave_nothing_to_merge(spark, store, tmp_path):
    people = [(5, "Zoe@x.org "), (3, "zoe@x.org"), (9, "ZOE@X.ORG"), (4, "zoé@x.org"), (7, " "), (8, ""), (6, None)]
    given = store.replace(patron=fill(spark, store.patron, people, "customer_id", "email"),
                          invoice=fill(spark, store.invoice, [(1, 5), (1, 5), (2, 9), (3, 3), (4, 77), (5, None)], "invoice_id", "customer_id"))
    got = cleaning.merge_duplicate_entities(spark, given, str(tmp_path / "one")).where("entity = 'patron'").collect()
    assert sorted(map(tuple, got)) == [("patron", 5, 3, 2), ("patron", 9, 3, 1)]
    tables = Database(spark, str(tmp_path / "one"))
    assert sorted(r.customer_id for r in tables.read("patron").collect()) == [3, 4, 6, 7, 8]
    held = [(r.invoice_id, r.customer_id) for r in tables.read("invoice").collect()]
    assert sorted(held, key=str) == sorted([(1, 3), (1, 3), (2, 3), (3, 3), (4, 77), (5, None)], key=str)
    written = given.replace(**{t: tables.read(t) for t in ("patron", "artist", "invoice", "album")})
    assert cleaning.merge_duplicate_entities(spark, written, str(tmp_path / "two")).collect() == []


def test_repaired_places_leave_nothing_to_repair(spark, store, tmp_path):
    people = [(1, "USA", "CA", "Ojai"), (2, "usa ", None, "Ojai"), (3, "USA", "OR", "Salem"), (4, "USA", "MA", "Salem"), (5, "USA", None, "Salem"),
              (6, "USA", None, None), (7, "peru", None, "Lima"), (8, "Peru", None, "Lima"), (9, "México", "X", "Ojai"), (10, "Mexico", None, "Ojai")]
    given = store.replace(patron=fill(spark, store.patron, people, "customer_id", "country", "state", "city"),
                          invoice=fill(spark, store.invoice, [(1, " uSA", None, "Ojai")] * 2, "invoice_id", "billing_country", "billing_state", "billing_city"))
    got = cleaning.repair_places(spark, given, str(tmp_path / "one"))
    assert sorted(map(tuple, got.collect())) == [
        ("invoice", " uSA", None, "Ojai", "USA", "CA", 2), ("patron", "peru", None, "Lima", "Peru", None, 1), ("patron", "usa ", None, "Ojai", "USA", "CA", 1)]
    tables = Database(spark, str(tmp_path / "one"))
    assert tables.read("patron").count() == len(people) and tables.read("invoice").count() == 2
    written = given.replace(patron=tables.read("patron"), invoice=tables.read("invoice"))
    assert cleaning.repair_places(spark, written, str(tmp_path / "two")).collect() == []


def test_order_line_mart_holds_the_returned_rows_after_a_rerun(spark, store, tmp_path):
    first = bag(marts.write_order_line_mart(spark, store, str(tmp_path)))
    again = marts.write_order_line_mart(spark, store, str(tmp_path))
    assert bag(again) == first == bag(marts.order_lines(store))
    files = spark.read.parquet(f"{tmp_path}/order_line_mart")
    assert bag(files.select(again.columns)) == first
    assert files.where("invoice_month != date_format(invoice_date, 'yyyy-MM')").count() == 0


def test_sales_cube_adds_up(spark, store):
    sums = defaultdict(lambda: [D(0), 0])
    for r in marts.sales_by_dimensions(store).collect():
        sums[r.grouped_by][0] += r.revenue
        sums[r.grouped_by][1] += r.units
    assert len(sums) == 8 and all(total == sums[""] for total in sums.values())


def test_sales_cube_counts_orders_without_buyer_or_genre(spark, store):
    orders = [(10, None, "2024-01-01 00:00:00", 3, "2024-01-02"), (11, 1, "2024-01-01 00:00:00", 1, "2024-01-02")]
    sold = [(1, 10, 100, "0.50", 2), (2, 10, 100, "0.50", None), (3, 10, None, "0.50", 1), (4, 11, 100, "1.00", 1), (4, 11, 100, "1.00", 1)]
    given = store.replace(
        invoice=fill(spark, store.invoice, orders, "invoice_id", "customer_id", "invoice_date", "total", "recorded_at"),
        invoice_line=fill(spark, store.invoice_line, sold, "invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity"))
    got = {(r.grouped_by, r.genre_id): (r.revenue, r.units, r.orders, r.buyers) for r in marts.sales_by_dimensions(given).collect()}
    assert got["", None] == (D("2.50"), 4, 2, 1)
    assert got["genre_id", 1] == (D("2.00"), 3, 2, 1)
    assert got["genre_id", None] == (D("0.50"), 1, 1, 0)


def test_discount_of_the_first_order_decides(spark, store):
    # Customer 1 has two invoices at the same time: the smaller id counts. Customer 2 got the discount later.
    orders = [(11, 1, "2024-01-01 00:00:00", 5, "2024-01-02"), (10, 1, "2024-01-01 00:00:00", 3, "2024-01-02"),
              (20, 2, "2024-01-01 00:00:00", 2, "2024-01-02"), (21, 2, "2024-01-03 00:00:00", 4, "2024-01-04"), (30, 3, "2024-01-01 00:00:00", 1, "2024-01-02")]
    sold = [(1, 10, 100, "0.50", None), (2, 11, 100, "0.99", 1), (3, 21, 100, "0.50", 2), (3, 21, 100, "0.50", 2), (4, 20, 555, "0.10", 1), (5, 30, None, "0.10", 1)]
    given = store.replace(
        invoice=fill(spark, store.invoice, orders, "invoice_id", "customer_id", "invoice_date", "total", "recorded_at"),
        invoice_line=fill(spark, store.invoice_line, sold, "invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity"))
    assert sorted(map(tuple, customers.discount_impact(given).collect())) == [
        ("Discounted", 1, 1, 1.0, D("8.00"), 8.0, D("0.00")), ("Full price", 2, 1, 0.5, D("7.00"), 3.5, D("0.98"))]
    habits = customers.loyalty_purchasing_habits(given, years=[2020]).collect()
    assert [tuple(r) for r in habits] == [("New Users", 3, 5 / 3, 1.0, 4 / 5, 5.0)]
