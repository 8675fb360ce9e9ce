"""The staged receipt file: each kind of row that it can hold, made up for the test."""

import datetime as dt
from decimal import Decimal as D

from landledger.operators import intake
from landledger.plans import jobs
from tests.tables import ledger

NOW = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)
DAY = dt.date(2026, 1, 5)


def test_every_kind_of_row(spark):
    cases = [  # project, code, receipt, change, booking, rule
        (" Twin Court ", "a1", "R1", {}, 11, None),
        ("TWIN COURT", "B1", "R2", {}, 21, None),  # the other project of that name
        ("Twin Court", "C1", "R3", {}, None, "ambiguous_booking"),  # stands in both
        ("Lone Hill", "C1", "R3", {}, 33, None),  # the row above claimed nothing
        ("Lone Hill", "A1", "R4", {}, None, "unknown_booking"),  # a code of another project
        ("No Such Place", "A1", "R4", {}, None, "unknown_project"),
        (None, "A1", "R4", {}, None, "missing_project"),
        ("Twin Court", " ", "R4", {}, None, "missing_booking_code"),
        ("Twin Court", "A1", None, {}, 11, "missing_receipt_no"),
        ("Twin Court", "A1", "R4", {"payment_date": None}, 11, "missing_payment_date"),
        ("Twin Court", "A1", "R4", {"amount": None}, 11, "zero_amount"),
        ("Twin Court", "A1", "R4", {"amount": D(0)}, 11, "zero_amount"),
        ("Twin Court", "A1", "R4", {"amount": D(7)}, 11, "amount_mismatch"),
        ("Twin Court", "A1", "R4", {"amount": D(-5), "basic_amount": D(-5), "gst_amount": None}, 11, None),
        ("Twin Court", "A1", " R4 ", {}, 11, "duplicate_receipt"),  # of the file
        ("Twin Court", "A1", "OLD", {}, 11, "duplicate_receipt"),  # of an earlier load
    ]
    good = dict(payment_date=DAY, amount=D(105), basic_amount=D(100), gst_amount=D(5))
    db = ledger(
        spark, projects=[dict(project_id=p, project_name=n) for p, n in ((1, "Twin Court"), (2, "Twin Court"), (3, "Lone Hill"))],
        bookings=[dict(booking_id=b, project_id=b // 10, booking_code=c) for b, c in ((11, "A1"), (21, "b1 "), (12, "C1"), (22, "C1"), (33, "C1"))],
        receipts=[dict(payment_id=40, booking_id=11, receipt_no="OLD")],
        staged_receipts=[dict(good, row_number=n, project_name=p, booking_code=c, receipt_no=r, **{}) | change
                         for n, (p, c, r, change, _, _) in enumerate(cases)])
    judged = {r.row_number: (r.booking_id, r.rule) for r in intake.load_staged_payments(db).collect()}
    assert judged == {n: case[4:] for n, case in enumerate(cases)}
    run = jobs.staged_payment_load_run(db, NOW)
    new = [(r.payment_id, r.receipt_no, r.booking_id, r.project_id) for r in run.changes[0].added.collect()]
    assert sorted(new) == [(41, "R1", 11, 1), (42, "R2", 21, 2), (43, "R3", 33, 3), (44, "R4", 11, 1)]
