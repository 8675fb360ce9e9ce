"""Streams equal their batch jobs, across batch splits, a restart from the
checkpoint and a file delivered twice."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from landledger import queries
from landledger.operators import intake, ledger
from landledger.sources.tables import load_ledger
from landledger.streaming import jobs as streams
from landledger.streaming import state as state_tables
from tests.compare import rows_of_spark


def split_table(spark, src, table, order_col, parts, dest):
    """Write `table` as `parts` files cut along `order_col`, in order."""
    df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(dest, f"{table}-{i:03d}.parquet")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path + ".d")
        part = [f for f in os.listdir(path + ".d") if f.endswith(".parquet")][0]
        os.link(os.path.join(path + ".d", part), path)
        paths.append(path)
    return paths


@pytest.fixture()
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def run_twice(spark, tmp_path, table, order_col, start, folder):
    """Deliver 2 of 3 parts, stop, deliver the rest plus a repeated part, resume."""
    incoming = tmp_path / "incoming"
    staging = tmp_path / "staging"
    incoming.mkdir()
    staging.mkdir()
    paths = split_table(spark, folder, table, order_col, 3, str(staging))
    schema = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).schema
    for p in paths[:2]:
        os.link(p, incoming / os.path.basename(p))
    start(streams.table_stream(spark, str(incoming), table, files_per_batch=1, schema=schema)).awaitTermination()
    os.link(paths[2], incoming / os.path.basename(paths[2]))
    if table == "receipts":
        os.link(paths[1], incoming / f"{table}-900.parquet")
    start(streams.table_stream(spark, str(incoming), table, files_per_batch=1, schema=schema)).awaitTermination()


@pytest.mark.parametrize("compact_every", [20, 1])
def test_ledger_stream_equals_batch(spark, small, tmp_path, monkeypatch, compact_every):
    monkeypatch.setattr(state_tables, "COMPACT_EVERY", compact_every)
    db = load_ledger(spark, small)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    run_twice(spark, tmp_path, "receipts", "payment_id",
              lambda s: streams.ledger_stream(db, s, state, ckpt), small)
    same(streams.ledger_stream_allocations(spark, state), ledger.allocate_fifo(db))
    totals = (spark.read.parquet(os.path.join(state, "booking_totals"))
              .groupBy("booking_id").agg(F.max_by("total_paid", "batch_id").alias("total_paid")))
    expected = (ledger.refresh_total_paid(db)
                .join(db.receipts.select("booking_id").distinct(), "booking_id", "left_semi"))
    same(totals.join(db.bookings.select("booking_id"), "booking_id", "left_semi"), expected)
    statuses = (spark.read.parquet(os.path.join(state, "instalment_status"))
                .groupBy("schedule_id").agg(F.max_by(F.struct("booking_id", "allocated", "status"),
                                                     "batch_id").alias("s"))
                .select("schedule_id", "s.booking_id", "s.allocated", "s.status"))
    settled = ledger.settle_schedules(db).filter("allocated > 0")
    same(statuses, settled)


@pytest.mark.parametrize("compact_every", [20, 1])
def test_payment_intake_stream_equals_batch(spark, small, tmp_path, monkeypatch, compact_every):
    monkeypatch.setattr(state_tables, "COMPACT_EVERY", compact_every)
    db = load_ledger(spark, small)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    run_twice(spark, tmp_path, "sheet_rows", "edited_at",
              lambda s: streams.payment_intake_stream(db, s, state, ckpt), small)
    same(streams.payment_intake_result(spark, state), intake.ingest_payments(db))


@pytest.mark.parametrize("first,compact_every", [("receipts", 20), ("status_events", 1)])
def test_lifecycle_stream_equals_batch(spark, small, tmp_path, monkeypatch, first, compact_every):
    """One stream runs ahead, the query stops and resumes, and files arrive twice and out of order."""
    monkeypatch.setattr(state_tables, "COMPACT_EVERY", compact_every)
    db = load_ledger(spark, small)
    order = {"receipts": "payment_id", "status_events": "event_time"}
    second = next(name for name in order if name != first)
    parts, incoming = {}, {}
    for name in order:
        for folder in ("staging", "incoming"):
            (tmp_path / folder / name).mkdir(parents=True)
        incoming[name] = str(tmp_path / "incoming" / name)
        parts[name] = split_table(spark, small, name, order[name], 3, str(tmp_path / "staging" / name))

    def deliver(name, *numbers):
        for n in numbers:
            os.link(parts[name][n], os.path.join(incoming[name], f"{name}-{len(os.listdir(incoming[name])):03}.parquet"))

    def run():
        both = (streams.table_stream(spark, incoming[name], name, files_per_batch=1, schema=db.table(name).schema) for name in order)
        streams.lifecycle_stream(db, *both, str(tmp_path / "state"), str(tmp_path / "ckpt")).awaitTermination()

    deliver(first, 0, 1)
    run()
    deliver(first, 1, 2)
    deliver(second, 2, 0)
    run()
    deliver(second, 1)
    run()
    last = ledger.booking_lifecycle(db).where("is_last").join(ledger.refresh_total_paid(db), "booking_id").select(
        "booking_id", "event_no", "event_time", "total_paid", "booking_status", "agreement_status", "unit_id", "unit_final_status")
    same(streams.lifecycle_stream_result(db, str(tmp_path / "state")), last)


def test_a_batch_reads_its_own_parts_only(spark, tmp_path):
    held = state_tables.KeyedState(spark, str(tmp_path), "name long, value int", "name", newest=["name"])
    held.write(spark.range(5000).selectExpr("id AS name", "0 AS value"), -1)
    held.write(spark.range(7, 9).selectExpr("id AS name", "1 AS value"), 0)
    keys = spark.createDataFrame([(7,), (9000,)], "name long")
    assert [tuple(r) for r in held.before(0, keys).collect()] == [(7, 0)]
    assert [tuple(r) for r in held.before(1, keys).collect()] == [(7, 1)]
    parts = {name for name in os.listdir(tmp_path / "rows" / "-1") if name.startswith("_part")}
    read = {f.split("/")[-2] for f in held.before(1, keys).select("*", "value").inputFiles()}
    assert len(parts) == state_tables.PARTS
    plan = held.before(1, keys)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [_part" in plan and read <= parts


def test_registered_stream_queries_run(spark, small):
    for name in ("stream_monthly_revenue", "stream_ledger", "stream_payment_intake", "stream_lifecycle"):
        assert getattr(queries, name)(spark, small).count() > 0
