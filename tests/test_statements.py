"""Statements and reconciliation on built rows with worked-out values, and their laws."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from landledger import queries
from landledger.functions.parse import parse_amount, parse_count
from landledger.operators import statements
from landledger.plans import jobs
from tests.tables import ledger

DAY = dt.date(2024, 1, 10)
NOON = dt.datetime(2024, 2, 3, 12)


def built(spark):
    return ledger(
        spark,
        bookings=[dict(booking_id=1, project_id=5, unit_id=7, booking_price=D("100"), booking_date=DAY),
                  dict(booking_id=2, project_id=5, unit_id=7, booking_price=D("40"), booking_status="Cancelled")],
        instalments=[dict(schedule_id=101, booking_id=1, due_date=DAY, due_amount=D("60"), status="Paid"),
                     dict(schedule_id=102, booking_id=1, due_date=DAY, due_amount=D("40"), status="Cancelled"),
                     dict(schedule_id=103, booking_id=1, due_amount=D("9"), status="Pending")],
        receipts=[dict(payment_id=1, booking_id=1, payment_date=DAY, amount=D("25"), created_at=NOON)] * 2
        + [dict(payment_id=2, booking_id=1, amount=D("50"), created_at=NOON),
           dict(payment_id=3, booking_id=1, payment_date=dt.date(2024, 4, 1), amount=D("5"), created_at=NOON)])


def test_statement_carries_the_balance_over_months(spark):
    rows = statements.account_statement(built(spark), dt.date(2024, 3, 1)).orderBy("entry_no").collect()
    assert [(r.entry_no, r.entry, r.source_id, r.balance) for r in rows] == [
        (1, "demand", 101, D("60")), (2, "receipt", 1, D("35")), (3, "receipt", 2, D("-15"))]


def test_receivables_have_no_gaps(spark):
    rows = statements.receivables_rollforward(built(spark)).orderBy("month").collect()
    assert [(r.month.month, r.opening, r.booked, r.received, r.closing) for r in rows] == [
        (1, 0, 100, 75, 25), (2, 25, 0, 0, 25), (3, 25, 0, 0, 25), (4, 25, 0, 5, 20)]


def test_reconciliation_names_each_contradiction(spark):
    posted = spark.createDataFrame(
        [(1, 1, 1, 101, D("30")), (2, 9, 1, 101, D("40")), (3, 2, 1, 999, D("1"))],
        "allocation_id long, payment_id long, booking_id long, schedule_id long, allocated_amount decimal(12,2)")
    rows = statements.allocation_reconciliation(built(spark).replace(allocations=posted)).collect()
    assert {(r.rule, r.record_id, r.allocated, r.expected) for r in rows} == {
        ("receipt_missing", 2, D("40"), None), ("instalment_missing", 3, D("1"), None),
        ("receipt_overspent", 1, D("30"), D("25")), ("instalment_overpaid", 101, D("70"), D("60"))}


def test_sign_cancel_sign_ends_in_payment_collection(spark):
    events = [dict(event_id=k, event_time=NOON + dt.timedelta(k), entity="agreement", entity_id=11, new_status=status)
              for k, status in enumerate(["Done", "Cancelled", "Done"])]
    db = built(spark).replace(**{name: ledger(
        spark, agreements=[dict(agreement_id=11, booking_id=1), dict(agreement_id=12, booking_id=1)],
        units=[dict(unit_id=7)], status_events=events).table(name) for name in ("agreements", "units", "status_events")})
    run = jobs.status_events_run(db)
    row = run.result.first()
    assert tuple(row)[3:] == ("Payment Collection", "Payment Collection", 1, 1, 3)
    assert jobs.status_events_run(db.replace(**run.tables)).result.collect() == [row]


def test_numbers_are_rounded_once(spark):
    cells = spark.createDataFrame([("1.00499999999999",), ("1.99999999999",)], "x string")
    assert [r[0] for r in cells.select(parse_amount(F.col("x"))).collect()] == [D("1.00"), D("2.00")]
    assert [r[0] for r in cells.select(parse_count(F.col("x"))).collect()] == [1, 1]


def test_imported_instalments_never_take_a_plan_id(spark, data_dir):
    db = jobs.Ledger(spark, os.path.join(data_dir, "sf0.001"))
    for _ in range(2):
        run = jobs.staged_schedule_import_run(db, NOON)
        db = db.replace(instalments=run.tables["instalments"])
    ids = db.instalments.select("schedule_id", "booking_id").distinct()
    assert ids.count() == ids.select("schedule_id").distinct().count()
    new = db.instalments.where("schedule_id % 100 >= 50").count()
    assert new == 2 * run.result.count()
