"""Reports that run together share one clean copy of the orders."""

from soundledger import Store
from soundledger.plans import geography, reports
from soundledger.plans.common import invoice_lines, with_stored_orders
from soundledger.sources.store import SCHEMAS
from tests.fixture_store import ROWS, write_fixture


def _store(spark):
    return Store.from_frames(**{t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in ROWS.items() if t in SCHEMAS})


def test_question_sets_read_stored_orders(spark, tmp_path):
    store, seen = Store.read(spark, write_fixture(spark, str(tmp_path / "store"))), []

    def report(given):
        seen.append(given)
        return invoice_lines(given)

    listed = reports.run_questions(spark, store, [(1, "a", report), (2, "b", report)], str(tmp_path / "tables")).collect()
    assert seen[0].stored_lines is seen[1].stored_lines is not None
    assert [r.rows for r in listed] == [invoice_lines(store).count()] * 2


def test_stored_orders_join_without_a_shuffle(spark):
    stored = with_stored_orders(_store(spark))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = invoice_lines(stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_lines_of_one_country_need_no_second_removal_of_copies(spark):
    stored = with_stored_orders(_store(spark))
    assert "Aggregate" not in invoice_lines(stored, "USA")._jdf.queryExecution().optimizedPlan().toString()


def test_country_profile_counts_lines_before_the_join(spark):
    plan = geography.country_spend_profile(_store(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [invoice_id" in plan
