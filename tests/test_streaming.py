"""Streaming jobs over small made-up landing folders: stopped and restarted
mid-stream, they end with the same result as the batch reports or, for the
late-row cut, as a row-by-row replay in Python."""

import datetime as dt
import uuid
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from soundledger import Store
from soundledger.plans.customers import buyer_facts
from soundledger.sources.store import SCHEMAS
from soundledger.streaming import jobs
from tests.fixture_store import ROWS


def T(s):
    return dt.datetime.fromisoformat(s)


def land(spark, rows, table, folder, chunks):
    """Write rows as numbered files, one per chunk, in the given order."""
    size = max(1, -(-len(rows) // chunks))
    paths = []
    for i in range(0, len(rows), size):
        path = f"{folder}/staged-{i:05d}"
        spark.createDataFrame(rows[i:i + size], SCHEMAS[table]).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def publish(spark, paths, landing):
    jvm = spark.sparkContext._jvm
    HadoopPath = jvm.org.apache.hadoop.fs.Path
    fs = HadoopPath(landing).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(HadoopPath(landing))
    for p in paths:
        for st in fs.listStatus(HadoopPath(p)):
            if st.getPath().getName().endswith(".parquet"):
                fs.rename(st.getPath(), HadoopPath(f"{landing}/{p.rsplit('/', 1)[1]}.parquet"))


def run_with_restart(spark, start, paths, landing):
    half = len(paths) // 2
    for part in (paths[:half], paths[half:]):
        publish(spark, part, landing)
        q = start()
        q.processAllAvailable()
        q.stop()


def invoice_rows():
    return sorted(ROWS["invoice"], key=lambda r: r[9])


@pytest.fixture
def run_dir(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def bag_of_any(df):
    """Rows that may hold nulls, in a stable order."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_line_ingest_appends_once(spark, run_dir):
    rows = ROWS["invoice_line"] + ROWS["invoice_line"][:4]  # re-delivered at the end
    paths = land(spark, rows, "invoice_line", f"{run_dir}/staged", 4)
    start = lambda: jobs.start_line_ingest(spark, f"{run_dir}/in", f"{run_dir}/sink", f"{run_dir}/ck", 1)
    run_with_restart(spark, start, paths, f"{run_dir}/in")
    assert bag(spark.read.parquet(f"{run_dir}/sink")) == sorted(set(ROWS["invoice_line"]))


def test_a_line_batch_that_runs_again_appends_only_what_is_missing(spark, run_dir):
    publish(spark, land(spark, ROWS["invoice_line"], "invoice_line", f"{run_dir}/staged", 1), f"{run_dir}/in")
    # Half of the rows are there, as if the first attempt had died while it wrote them.
    half = spark.createDataFrame(sorted(set(ROWS["invoice_line"]))[::2], SCHEMAS["invoice_line"])
    half.write.parquet(f"{run_dir}/sink")
    q = jobs.start_line_ingest(spark, f"{run_dir}/in", f"{run_dir}/sink", f"{run_dir}/ck")
    q.processAllAvailable()
    kept = [op for p in q.recentProgress for op in p["stateOperators"]]
    q.stop()
    assert not kept  # ids are looked up in the sink, not held in memory
    assert bag(spark.read.parquet(f"{run_dir}/sink")) == sorted(set(ROWS["invoice_line"]))


def test_customer_last_order_equals_batch(spark, run_dir):
    paths = land(spark, invoice_rows(), "invoice", f"{run_dir}/staged", 4)
    start = lambda: jobs.start_customer_last_order(spark, f"{run_dir}/in", f"{run_dir}/sink", f"{run_dir}/ck", 1)
    run_with_restart(spark, start, paths, f"{run_dir}/in")
    inv = spark.createDataFrame(ROWS["invoice"], SCHEMAS["invoice"])
    store = Store.from_frames(**{t: None for t in ROWS}).replace(invoice=inv)
    want = buyer_facts(store).select("customer_id", F.col("orders").alias("invoices"), "total_spent", "last_invoice_at")
    assert bag(jobs.customer_last_orders(spark, f"{run_dir}/sink")) == bag(want)


def test_customer_versions_are_kept_without_python(spark, run_dir):
    publish(spark, land(spark, invoice_rows(), "invoice", f"{run_dir}/staged", 1), f"{run_dir}/in")
    q = jobs.start_customer_last_order(spark, f"{run_dir}/in", f"{run_dir}/sink", f"{run_dir}/ck")
    q.processAllAvailable()
    kept = {op["operatorName"] for p in q.recentProgress for op in p["stateOperators"]}
    q.stop()
    assert kept == {"stateStoreSave"}


def test_first_arrivals_are_kept_without_python(spark, run_dir):
    publish(spark, land(spark, invoice_rows(), "invoice", f"{run_dir}/staged", 1), f"{run_dir}/in")
    q = jobs.start_hourly_revenue(spark, f"{run_dir}/in", f"{run_dir}/sink", f"{run_dir}/ck")
    q.processAllAvailable()
    kept = {op["operatorName"] for p in q.recentProgress for op in p["stateOperators"]}
    q.stop()
    assert kept == {"stateStoreSave"}


@pytest.mark.parametrize("job, result", [
    (jobs.start_customer_last_order, jobs.customer_last_orders), (jobs.start_hourly_revenue, jobs.hourly_revenue)])
def test_a_batch_that_runs_again_counts_nothing_twice(spark, run_dir, job, result):
    # Made-up corrections: invoice 31 moves to another customer and an earlier day, 32 loses its total.
    extra = [(i, c, T(day), None, None, None, "Peru", None, total, T(recorded)) for i, c, day, total, recorded in [
        (31, 7, "2025-01-05 10:00:00", D("4.00"), "2025-01-05 10:01:00"),
        (32, 7, "2025-01-04 10:00:00", D("5.00"), "2025-01-05 10:02:00"),
        (31, 8, "2025-01-03 10:00:00", D("4.50"), "2025-01-06 10:00:00"),
        (32, 7, "2025-01-04 10:00:00", None, "2025-01-06 10:01:00")]]
    rows = invoice_rows() + extra
    paths = land(spark, rows, "invoice", f"{run_dir}/staged", 4)
    start = lambda: job(spark, f"{run_dir}/in", f"{run_dir}/sink", f"{run_dir}/ck", files_per_batch=1)
    run_with_restart(spark, start, paths, f"{run_dir}/in")
    once = bag_of_any(result(spark, f"{run_dir}/sink"))
    commits = Path(run_dir, "ck", "commits")
    last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
    for file in (commits / str(last), commits / f".{last}.crc"):  # as if the query had died before it noted the batch
        file.unlink(missing_ok=True)
    run_with_restart(spark, start, [], f"{run_dir}/in")
    assert (commits / str(last)).exists()
    assert bag_of_any(result(spark, f"{run_dir}/sink")) == once
    if job is jobs.start_customer_last_order:
        store = Store.from_frames(**{t: None for t in ROWS}).replace(invoice=spark.createDataFrame(rows, SCHEMAS["invoice"]))
        assert once == bag_of_any(buyer_facts(store).select("customer_id", "orders", "total_spent", "last_invoice_at"))


def replay_hourly(rows, delay_hours=2):
    """The late-row rule applied row by row in arrival order."""
    seen, out = set(), {}
    for r in rows:
        earlier = [x[2] for x in rows if x[9] < r[9]]
        mark = max(earlier) - dt.timedelta(hours=delay_hours) if earlier else None
        first = r[0] not in seen
        seen.add(r[0])
        if first and (mark is None or r[2] >= mark):
            key = (r[6], r[2].replace(minute=0, second=0, microsecond=0))
            rev, n = out.get(key, (D("0"), 0))
            out[key] = (rev + r[8], n + 1)
    return sorted((k[0], k[1], v[0], v[1]) for k, v in out.items())


def test_hourly_revenue_matches_row_by_row_rule(spark, run_dir):
    # Made-up arrivals: a late row, a row just inside the allowed delay, a correction and a repeat.
    extra = [
        (20, 5, T("2024-12-31 15:30:00"), None, None, None, "USA", None, D("1.00"), T("2024-12-31 18:40:00")),
        (21, 5, T("2024-12-31 16:10:00"), None, None, None, "USA", None, D("2.00"), T("2024-12-31 18:41:00")),
        (21, 5, T("2024-12-31 16:10:00"), None, None, None, "USA", None, D("2.50"), T("2024-12-31 18:50:00")),
        (22, 5, T("2024-12-31 16:00:00"), None, None, None, "Peru", None, D("3.00"), T("2024-12-31 18:40:00")),
    ]
    rows = sorted(ROWS["invoice"] + extra, key=lambda r: r[9])
    for chunks in (3, 7):
        d = f"{run_dir}-{chunks}"
        paths = land(spark, rows, "invoice", f"{d}/staged", chunks)
        start = lambda: jobs.start_hourly_revenue(spark, f"{d}/in", f"{d}/sink", f"{d}/ck", 2, 1)
        run_with_restart(spark, start, paths, f"{d}/in")
        got = sorted(tuple(r) for r in jobs.hourly_revenue(spark, f"{d}/sink").collect())
        assert got == replay_hourly(rows)


def test_lines_wait_in_tables_not_in_memory(spark, run_dir):
    lines = land(spark, ROWS["invoice_line"], "invoice_line", f"{run_dir}/staged_lines", 1)
    publish(spark, lines, f"{run_dir}/lines")
    publish(spark, land(spark, invoice_rows(), "invoice", f"{run_dir}/staged_inv", 1), f"{run_dir}/inv")
    track, genre = (spark.createDataFrame(ROWS[t], SCHEMAS[t]) for t in ("track", "genre"))
    q = jobs.start_daily_genre_units(spark, f"{run_dir}/lines", f"{run_dir}/inv", track, genre, f"{run_dir}/sink", f"{run_dir}/ck")
    q.processAllAvailable()
    kept = [op for p in q.recentProgress for op in p["stateOperators"]]
    q.stop()
    assert q.recentProgress and not kept


def test_daily_genre_units_with_late_invoices(spark, run_dir):
    lines = land(spark, ROWS["invoice_line"], "invoice_line", f"{run_dir}/staged_lines", 3)
    invoices = land(spark, invoice_rows(), "invoice", f"{run_dir}/staged_inv", 4)
    track = spark.createDataFrame(ROWS["track"], SCHEMAS["track"])
    genre = spark.createDataFrame(ROWS["genre"], SCHEMAS["genre"])
    start = lambda: jobs.start_daily_genre_units(spark, f"{run_dir}/lines", f"{run_dir}/inv", track, genre,
                                                 f"{run_dir}/sink", f"{run_dir}/ck", 1)
    publish(spark, lines, f"{run_dir}/lines")
    publish(spark, invoices[:1], f"{run_dir}/inv")
    for later in (invoices[1:], []):
        q = start()
        q.processAllAvailable()
        q.stop()
        publish(spark, later, f"{run_dir}/inv")
    date_of = {r[0]: r[2].date() for r in ROWS["invoice"]}
    genre_of = {t[0]: t[4] for t in ROWS["track"]}
    names = dict(ROWS["genre"])
    quantities = {}
    for line in set(ROWS["invoice_line"]):
        g = genre_of.get(line[2])
        if line[1] in date_of and g in names:
            quantities.setdefault((date_of[line[1]], g, names[g]), []).append(line[4])
    want = {k: (sum(q for q in v if q is not None) if any(q is not None for q in v) else None)
            for k, v in quantities.items()}
    got = {(r.day, r.genre_id, r.genre_name): r.units for r in jobs.daily_genre_units(spark, f"{run_dir}/sink").collect()}
    assert got == want
