"""Hand-worked ledger cases and a sequential FIFO loop as a brute-force check."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from landledger.functions import running
from landledger.operators import ledger as L
from tests.tables import ledger

T0 = dt.datetime(2024, 1, 1)


def base_case(spark, receipts=(D("200.00"), D("500.00"), D("400.00"))):
    """Price 1000.01 on a thirds plan, threshold 250.00, three receipts."""
    return ledger(
        spark,
        bookings=[dict(booking_id=1, booking_code="BK1", unit_id=7, client_id=3,
                       booking_price=D("1000.01"), agreement_threshold_amount=D("250.00"),
                       total_paid=D("0"), booking_status="Holding", schedule_template="Thirds",
                       created_at=T0)],
        plan_templates=[dict(template_name="Thirds", instalment_no=i, milestone_name=m,
                             percentage=D(p)) for i, m, p in
                        [(1, "Booking", "33.33"), (2, "Structure", "33.33"), (3, "Possession", "33.34")]],
        receipts=[dict(payment_id=10 + i, booking_id=1, project_id=1, receipt_no=f"R{i}",
                       amount=a, basic_amount=a, gst_amount=D("0"), created_at=T0)
                  for i, a in enumerate(receipts)],
    )


def with_schedules(spark, db):
    sched = L.generate_schedules(db).collect()
    rows = [dict(schedule_id=r.schedule_id, booking_id=r.booking_id, instalment_no=r.instalment_no,
                 milestone_name=r.milestone_name, due_amount=r.due_amount, status="Pending",
                 created_at=T0) for r in sched]
    return db.replace(instalments=ledger(spark, instalments=rows).instalments)


def test_plan_shares_and_remainder(spark):
    got = sorted((r.instalment_no, r.due_amount) for r in L.generate_schedules(base_case(spark)).collect())
    assert got == [(1, D("333.30")), (2, D("333.30")), (3, D("333.41"))]


def test_fifo_hand_worked(spark):
    db = with_schedules(spark, base_case(spark))
    got = sorted((r.payment_id, r.schedule_id, r.allocated_amount) for r in L.allocate_fifo(db).collect())
    assert got == [(10, 101, D("200.00")), (11, 101, D("133.30")), (11, 102, D("333.30")),
                   (11, 103, D("33.40")), (12, 103, D("300.01"))]
    excess = L.unallocated_excess(db).collect()
    assert [(r.received, r.allocated, r.unallocated) for r in excess] == [
        (D("1100.00"), D("1000.01"), D("99.99"))]


def test_agreement_and_completion_points(spark):
    db = with_schedules(spark, base_case(spark))
    assert [r.trigger_payment_id for r in L.create_agreements(db).collect()] == [11]
    assert [r.completing_payment_id for r in L.complete_bookings(db).collect()] == [12]


def test_settled_statuses(spark):
    db = with_schedules(spark, base_case(spark, receipts=(D("200.00"), D("500.00"))))
    got = {r.schedule_id: (r.allocated, r.status) for r in L.settle_schedules(db).collect()}
    assert got == {101: (D("333.30"), "Paid"), 102: (D("333.30"), "Paid"),
                   103: (D("33.40"), "Partially Paid")}


def test_overdue_first_instalment_is_skipped(spark):
    db = with_schedules(spark, base_case(spark, receipts=(D("500.00"), D("400.00"))))
    inst = db.instalments.toPandas()
    inst.loc[inst.instalment_no == 1, "status"] = "Overdue"
    db = db.replace(instalments=spark.createDataFrame(inst, db.instalments.schema))
    got = sorted((r.payment_id, r.schedule_id, r.allocated_amount) for r in L.allocate_fifo(db).collect())
    assert got == [(10, 102, D("333.30")), (10, 103, D("166.70")), (11, 103, D("166.71"))]


def sequential_fifo(receipts, instalments):
    """The allocation rule written as a plain loop over receipts."""
    open_ = {}
    for s in sorted(instalments, key=lambda s: (s["booking_id"], s["instalment_no"],
                                                 s["due_date"] is None, s["due_date"] or dt.date.min,
                                                 s["schedule_id"])):
        if s["status"] in ("Pending", "Partially Paid") and s["due_amount"] > 0:
            open_.setdefault(s["booking_id"], []).append([s["schedule_id"], s["due_amount"]])
    out = {}
    for p in sorted(receipts, key=lambda p: p["payment_id"]):
        if p["schedule_id"] is not None or p["amount"] <= 0:
            continue
        left = p["amount"]
        for s in open_.get(p["booking_id"], []):
            if left <= 0:
                break
            take = min(left, s[1])
            if take > 0:
                out[(p["payment_id"], s[0])] = take
                s[1] -= take
                left -= take
    return out


@pytest.mark.parametrize("chunk_ids", [None, 3])
def test_fifo_equals_sequential_loop(spark, monkeypatch, chunk_ids):
    """Random bookings with zero, negative and named receipts; a tiny chunk
    size forces one booking's receipts over many chunks."""
    if chunk_ids:
        monkeypatch.setattr(running, "CHUNK_IDS", chunk_ids)
    rnd = random.Random(7)
    receipts, instalments, pid = [], [], 0
    for b in range(1, 25):
        for n in range(1, rnd.randint(1, 6)):
            instalments.append(dict(schedule_id=b * 100 + n, booking_id=b, instalment_no=n,
                                    due_date=rnd.choice([None, dt.date(2024, 1, n)]),
                                    due_amount=D(rnd.choice(["0.00", "10.00", "33.33", "250.50"])),
                                    status=rnd.choice(["Pending", "Partially Paid", "Paid", "Overdue"]),
                                    created_at=T0))
        for _ in range(rnd.randint(0, 12 if b != 1 else 60)):
            pid += rnd.randint(1, 4)
            receipts.append(dict(payment_id=pid, booking_id=b, project_id=1, receipt_no=f"R{pid}",
                                 schedule_id=rnd.choice([None] * 8 + [b * 100 + 1]),
                                 amount=D(rnd.choice(["0.00", "-5.00", "7.25", "40.00", "120.10"])),
                                 basic_amount=D("0"), gst_amount=D("0"), created_at=T0))
    # Exported copies of a receipt and of an instalment must not count twice.
    receipts.append(dict(receipts[3]))
    instalments.append(dict(instalments[2]))
    db = ledger(spark, receipts=receipts, instalments=instalments)
    got = {(r.payment_id, r.schedule_id): r.allocated_amount for r in L.allocate_fifo(db).collect()}
    assert got == sequential_fifo(receipts[:-1], instalments[:-1])


def test_cancel_twice_equals_once(spark):
    db = with_schedules(spark, base_case(spark))
    ev = [dict(event_id=1, event_time=T0, entity="booking", entity_id=1, new_status="Cancelled",
               changed_by="a"),
          dict(event_id=2, event_time=T0 + dt.timedelta(days=1), entity="booking", entity_id=1,
               new_status="Cancelled", changed_by="a"),
          dict(event_id=3, event_time=T0, entity="booking", entity_id=99, new_status="Cancelled",
               changed_by="a")]
    db = db.replace(status_events=ledger(spark, status_events=ev).status_events)
    got = [(r.booking_id, r.cancelled_at, r.unit_status, r.instalments_cancelled, r.total_paid)
           for r in L.cancel_bookings(db).collect()]
    assert got == [(1, T0, "Available", 3, D("0.00"))]


def test_lifecycle_receipt_after_cancellation_revives_booking(spark):
    """Last write wins: a receipt arriving after a cancellation, with the
    booking still fully paid, marks it Completed again."""
    t = [T0 + dt.timedelta(days=d) for d in range(6)]
    db = ledger(
        spark,
        bookings=[dict(booking_id=1, booking_code="BK1", unit_id=7, client_id=3,
                       booking_price=D("100.00"), agreement_threshold_amount=D("20.00"),
                       total_paid=D("0"), booking_status="Holding", created_at=t[0])],
        receipts=[dict(payment_id=10, booking_id=1, project_id=1, receipt_no="R1", amount=D("100.00"),
                       basic_amount=D("100.00"), gst_amount=D("0"), created_at=t[1]),
                  dict(payment_id=11, booking_id=1, project_id=1, receipt_no="R2", amount=D("5.00"),
                       basic_amount=D("5.00"), gst_amount=D("0"), created_at=t[3]),
                  dict(payment_id=12, booking_id=1, project_id=1, receipt_no="R3", amount=D("5.00"),
                       basic_amount=D("5.00"), gst_amount=D("0"), created_at=t[4])],
        status_events=[dict(event_id=1, event_time=t[2], entity="booking", entity_id=1,
                            new_status="Cancelled", changed_by="a")])
    hist = sorted(L.booking_lifecycle(db).collect(),
                  key=lambda r: (r.event_time, r.ref_id, r.event == "fully_paid"))
    # The first receipt opens the agreement and pays the booking up: one event, one row.
    assert [r.agreement_status for r in hist] == [None, "Pending", "Cancelled", "Cancelled"]
    assert [(r.event, r.booking_status, r.unit_status) for r in hist] == [
        ("booked", "Holding", "Hold"),
        ("fully_paid", "Completed", "Sold"),
        ("cancelled", "Cancelled", "Available"),
        ("fully_paid", "Completed", "Sold")]
    assert [r.ref_id for r in hist][-1] == 11 and hist[-1].is_last
    assert hist[-1].unit_final_status == "Sold"


def test_plan_share_rounds_half_cent_away_from_zero(spark):
    """26837550.00 * 33.33% is exactly 8944955.415: it rounds up."""
    db = base_case(spark)
    db = db.replace(bookings=ledger(spark, bookings=[dict(
        booking_id=1, booking_code="BK1", unit_id=7, client_id=3, booking_price=D("26837550.00"),
        total_paid=D("0"), schedule_template="Thirds", created_at=T0)]).bookings)
    got = sorted((r.instalment_no, r.due_amount) for r in L.generate_schedules(db).collect())
    assert got == [(1, D("8944955.42")), (2, D("8944955.42")), (3, D("8947639.16"))]


@pytest.mark.parametrize("chunk_ids", [None, 2])
def test_first_crossings_equal_a_loop(spark, monkeypatch, chunk_ids):
    """Agreement and completion points against a running sum in Python,
    with negative receipts; a tiny chunk size spreads bookings over chunks."""
    if chunk_ids:
        monkeypatch.setattr(running, "CHUNK_IDS", chunk_ids)
    rnd = random.Random(11)
    bookings, receipts, pid = [], [], 0
    for b in range(1, 15):
        bookings.append(dict(booking_id=b, booking_code=f"B{b}", unit_id=b, client_id=b,
                             booking_price=D(rnd.choice(["100.00", "250.50", "0.00"])),
                             agreement_threshold_amount=rnd.choice([None, D("0.00"), D("40.00")]),
                             agreement_threshold_percent=rnd.choice([None, D("25.00")]),
                             total_paid=D("0"), created_at=T0))
        for _ in range(rnd.randint(0, 9)):
            pid += rnd.randint(1, 3)
            receipts.append(dict(payment_id=pid, booking_id=b, project_id=1, receipt_no=f"R{pid}",
                                 amount=D(rnd.choice(["-20.00", "15.00", "60.00", "0.00"])),
                                 basic_amount=D("0"), gst_amount=D("0"), created_at=T0))
    db = ledger(spark, bookings=bookings, receipts=receipts)

    def first(b, limit):
        total = D("0")
        for r in sorted((r for r in receipts if r["booking_id"] == b["booking_id"]),
                        key=lambda r: r["payment_id"]):
            total += r["amount"]
            if total >= limit:
                return r["payment_id"]
        return None

    def threshold(b):
        if b["agreement_threshold_amount"] is not None:
            return b["agreement_threshold_amount"]
        pct = b["agreement_threshold_percent"] or D("20")
        return (b["booking_price"] * pct / 100).quantize(D("0.01"), rounding="ROUND_HALF_UP")

    want_agree = {b["booking_id"]: first(b, threshold(b)) for b in bookings}
    want_done = {b["booking_id"]: first(b, b["booking_price"]) for b in bookings}
    got_agree = {r.booking_id: r.trigger_payment_id for r in L.create_agreements(db).collect()}
    got_done = {r.booking_id: r.completing_payment_id for r in L.complete_bookings(db).collect()}
    assert got_agree == {k: v for k, v in want_agree.items() if v is not None}
    assert got_done == {k: v for k, v in want_done.items() if v is not None}


def test_include_overdue_pays_overdue_instalments_first(spark):
    db = with_schedules(spark, base_case(spark, receipts=(D("500.00"),)))
    inst = db.instalments.toPandas()
    inst.loc[inst.instalment_no == 1, "status"] = "Overdue"
    db = db.replace(instalments=spark.createDataFrame(inst, db.instalments.schema))
    got = sorted((r.schedule_id, r.allocated_amount)
                 for r in L.allocate_fifo(db, include_overdue=True).collect())
    assert got == [(101, D("333.30")), (102, D("166.70"))]


def test_reminder_and_overdue_date_boundaries(spark):
    """Due on as_of - 1 is overdue; only as_of and as_of + 5 are reminded."""
    from landledger.operators import outbox
    as_of = dt.date(2026, 3, 2)
    offsets = {1: -1, 2: 0, 3: 5, 4: 6, 5: None}
    db = ledger(
        spark,
        # A made-up buyer and address for the test.
        buyers=[dict(client_id=3, client_code="C3", client_name="Test Buyer", email="buyer@example.test")],
        bookings=[dict(booking_id=1, booking_code="BK1", unit_id=7, client_id=3, booking_price=D("10"),
                       total_paid=D("0"), booking_status="Payment Collection", created_at=T0)],
        agreements=[dict(agreement_id=1, booking_id=1, client_id=3, agreement_status="Done")],
        instalments=[dict(schedule_id=100 + n, booking_id=1, instalment_no=n, due_amount=D("1234567.50"),
                          due_date=None if d is None else as_of + dt.timedelta(days=d),
                          status="Pending", created_at=T0) for n, d in offsets.items()])
    overdue = {r.schedule_id for r in L.mark_overdue(db, as_of).collect() if r.status == "Overdue"}
    assert overdue == {101}
    sent = outbox.reminder_outbox(db, as_of).collect()
    assert sorted(r.schedule_id for r in sent) == [102, 103]
    assert "12,34,567.50" in sent[0].body and sent[0].subject.startswith("Payment Reminder - Instalment ")


def test_hold_units_ignores_availability(spark):
    since = dt.datetime(2024, 6, 1)
    db = ledger(
        spark,
        units=[dict(unit_id=1, status="Sold"), dict(unit_id=2, status="Available"),
               dict(unit_id=3, status=None), dict(unit_id=4, status="Available")],
        bookings=[dict(booking_id=10, booking_code="A", unit_id=1, booking_price=D("1"), total_paid=D("0"),
                       created_at=since),
                  dict(booking_id=11, booking_code="B", unit_id=1, booking_price=D("1"), total_paid=D("0"),
                       created_at=since + dt.timedelta(days=1)),
                  dict(booking_id=12, booking_code="C", unit_id=2, booking_price=D("1"), total_paid=D("0"),
                       created_at=since - dt.timedelta(seconds=1))])
    got = {r.unit_id: r.status for r in L.hold_units(db, since).collect()}
    assert got == {1: "Hold", 2: "Available", 3: None, 4: "Available"}


def test_collection_ageing_buckets(spark):
    as_of = dt.date(2026, 3, 2)
    days = {1: 1, 2: 30, 3: 31, 4: 90, 5: 91, 6: 0}
    db = ledger(
        spark,
        bookings=[dict(booking_id=1, booking_code="BK1", project_id=4, unit_id=7, booking_price=D("600"),
                       total_paid=D("0"), created_at=T0)],
        instalments=[dict(schedule_id=100 + n, booking_id=1, instalment_no=n, due_amount=D("100.00"),
                          due_date=as_of - dt.timedelta(days=d), status="Pending", created_at=T0)
                     for n, d in days.items()],
        receipts=[dict(payment_id=1, booking_id=1, project_id=4, receipt_no="R1", amount=D("150.00"),
                       basic_amount=D("150.00"), gst_amount=D("0"), created_at=T0)])
    got = sorted((r.age_bucket, r.instalment_count, r.outstanding)
                 for r in L.collection_ageing(db, as_of).collect())
    # The receipt pays instalment 1 in full and half of instalment 2.
    assert got == [("1-30", 1, D("50.00")), ("31-60", 1, D("100.00")), ("61-90", 1, D("100.00")),
                   ("91+", 1, D("100.00"))]
