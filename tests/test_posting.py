"""Posting new receipts on top of what was posted before."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from landledger.operators import ledger as rules
from landledger.plans import jobs
from landledger.plans.publish import publish
from landledger.sources.tables import load_ledger
from tests.tables import ledger

NOW = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


@pytest.fixture()
def posted_once(spark):
    """Booking 1 owes 100, 200 and 300; receipt 10 paid 150 of it. Booking 2 was cancelled though paid up."""
    def receipt(number, booking, amount, arrived):
        return dict(payment_id=number, booking_id=booking, amount=D(amount), created_at=day(arrived))

    def due(number, amount, status):
        return dict(schedule_id=100 + number, booking_id=1, instalment_no=number, due_amount=D(amount), status=status)

    return ledger(
        spark,
        bookings=[dict(booking_id=b, unit_id=b, client_id=b, booking_price=D(600), total_paid=D(0), booking_status=s)
                  for b, s in ((1, "Holding"), (2, "Cancelled"))],
        units=[dict(unit_id=1, status="Hold"), dict(unit_id=2, status="Available")],
        instalments=[due(1, 100, "Paid"), due(2, 200, "Partially Paid"), due(3, 300, "Pending")],
        receipts=[receipt(10, 1, 150, 1), receipt(9, 2, 600, 1), receipt(11, 1, 170, 2), receipt(11, 1, 170, 2)],
        allocations=[dict(allocation_id=n, payment_id=10, booking_id=1, schedule_id=100 + n, allocated_amount=D(a),
                          created_at=day(1)) for n, a in ((1, 100), (2, 50))])


def test_new_receipt_fills_what_is_left(posted_once):
    run = jobs.incremental_posting_run(posted_once, NOW)
    assert sorted(map(tuple, run.result.collect())) == [
        (11, 1, 102, D("150.00"), "Paid"), (11, 1, 103, D("20.00"), "Partially Paid")]
    bookings = {r.booking_id: (r.total_paid, r.booking_status) for r in run.tables["bookings"].collect()}
    assert bookings == {1: (D("320.00"), "Agreement Pending"), 2: (D("0.00"), "Cancelled")}
    assert {r.unit_id: r.status for r in run.tables["units"].collect()} == {1: "Ready for Agreement", 2: "Available"}
    assert sorted(r.allocation_id for r in run.tables["allocations"].collect()) == [1, 2, 3, 4]


def test_second_posting_adds_nothing(spark, data_dir, tmp_path):
    db = load_ledger(spark, os.path.join(data_dir, "sf0.001"))
    first = jobs.incremental_posting_run(db, NOW)
    assert first.result.count() > 0
    folder = publish(spark, first.tables, str(tmp_path), "v1")
    after = db.replace(**{name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in first.tables})
    assert after.allocations.join(db.allocations, db.allocations.columns, "left_semi").count() == db.allocations.count()
    second = jobs.incremental_posting_run(after, NOW)
    assert second.result.count() == 0
    assert set(second.tables["instalments"].collect()) == set(after.instalments.collect())


def test_without_postings_all_receipts_are_allocated(spark, data_dir):
    db = load_ledger(spark, os.path.join(data_dir, "sf0.001"))
    db = db.replace(allocations=db.allocations.where(F.lit(False)))
    made = jobs.incremental_posting_run(db, NOW).result.drop("schedule_status")
    assert sorted(made.collect()) == sorted(rules.allocate_fifo(db).select(made.columns).collect())
