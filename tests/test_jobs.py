"""Laws of the end-to-end jobs and the cleaning rules."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from landledger import queries
from landledger.functions.money import indian_amount, indian_rupees
from landledger.functions.parse import parse_amount, parse_calendar_date, parse_count
from landledger.operators import checks
from landledger.plans import jobs
from landledger.plans.publish import latest_version, publish
from landledger.sources.tables import load_ledger
from tests.tables import ledger

NOW = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)


@pytest.fixture()
def db(spark, data_dir):
    return load_ledger(spark, os.path.join(data_dir, "sf0.001"))


def test_number_and_date_cleaning(spark):
    cells = ["12,50,000.50", "12abc", "Rs 5", "5000/-", "", None, " 999 ", "1e3", "-4.5"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [(r.a, r.n) for r in df.select(parse_amount(F.col("c")).alias("a"),
                                         parse_count(F.col("c")).alias("n")).collect()]
    assert got == [(D("1250000.50"), 1250000), (D("12.00"), 12), (D("0.00"), 0), (D("5000.00"), 5000),
                   (D("0.00"), 0), (D("0.00"), 0), (D("999.00"), 999), (D("1000.00"), 1000),
                   (D("-4.50"), -4)]
    dates = ["2024-02-29", "2024-01-05T10:00:00.000Z", "12/24/1995", "31/02/2026", "06 Sep 2020",
             "2026-02-31", "", "tomorrow"]
    df = spark.createDataFrame([(c,) for c in dates], "c string")
    got = [r.d for r in df.select(parse_calendar_date(F.col("c")).alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 1, 5), dt.date(1995, 12, 24), None,
                   dt.date(2020, 9, 6), None, None, None]


def test_indian_grouping(spark):
    df = spark.createDataFrame([(D(x),) for x in ["12345678.50", "999", "0", "-123456.50", "1234567.5"]],
                               "v decimal(12,2)")
    got = [(r.w, r.a) for r in df.select(indian_rupees(F.col("v")).alias("w"),
                                         indian_amount(F.col("v")).alias("a")).collect()]
    assert got == [("1,23,45,679", "1,23,45,678.50"), ("999", "999.00"), ("0", "0.00"),
                   ("-1,23,457", "-1,23,456.50"), ("12,34,568", "12,34,567.50")]


def test_second_reminder_run_sends_nothing(spark, db, tmp_path):
    as_of = dt.date(2026, 3, 2)
    first = jobs.daily_reminder_run(db, as_of, NOW)
    publish(spark, first.tables, str(tmp_path), "v1")
    written = spark.read.parquet(str(tmp_path / "v1" / "instalments.parquet"))
    second = jobs.daily_reminder_run(db.replace(instalments=written), as_of, NOW)
    assert second.result.count() == 0
    swept = written.filter((F.col("due_date") < F.lit(as_of)) & F.col("status").isin("Pending", "Partially Paid"))
    assert swept.count() == 0


def test_sheet_intake_rerun_appends_nothing(spark, db, tmp_path):
    first = jobs.sheet_intake_run(db, NOW)
    new_ids = first.result.filter(F.col("new_id").isNotNull()).count()
    assert new_ids == first.result.filter("system_status = 'SUCCESS'").count() > 0
    publish(spark, first.tables, str(tmp_path), "v1")
    assert latest_version(spark, str(tmp_path)) == "v1"
    after = db.replace(**{k: spark.read.parquet(str(tmp_path / "v1" / f"{k}.parquet"))
                          for k in first.tables})
    second = jobs.sheet_intake_run(after, NOW)
    assert second.result.filter("system_status = 'SUCCESS'").count() == 0
    assert second.tables["receipts"].count() == after.receipts.count()


def test_sheet_intake_without_broadcast_joins(spark, db):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    usual = sorted(jobs.sheet_intake_run(db, NOW).result.collect())
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        assert sorted(jobs.sheet_intake_run(db, NOW).result.collect()) == usual
    finally:
        for k, value in before.items():
            spark.conf.unset(k) if value is None else spark.conf.set(k, value)


def test_payment_posting_laws(spark, db):
    db = db.replace(allocations=db.allocations.limit(0))
    run = jobs.payment_posting_run(db, NOW)
    alloc = run.tables["allocations"]
    receipts = run.tables["receipts"].dropDuplicates(["payment_id"])
    over_receipt = (alloc.groupBy("payment_id").agg(F.sum("allocated_amount").alias("s"))
                    .join(receipts, "payment_id").filter("s > amount"))
    over_due = (alloc.groupBy("schedule_id").agg(F.sum("allocated_amount").alias("s"))
                .join(db.once("instalments"), "schedule_id").filter("s > due_amount"))
    assert over_receipt.count() == 0 and over_due.count() == 0
    old = queries.allocate_fifo(spark, db.folder)
    kept = alloc.join(db.receipts.select("payment_id").distinct(), "payment_id", "left_semi").select(old.columns)
    assert sorted(kept.collect()) == sorted(old.collect())


def test_cascade_blocked_by_surviving_rows(spark):
    t0 = dt.datetime(2024, 1, 1)
    db = ledger(spark,
                projects=[dict(project_id=1, project_name="A"), dict(project_id=2, project_name="B")],
                towers=[dict(block_id=10, project_id=1, block_code="A")],
                units=[dict(unit_id=100, project_id=1, block_id=10, unit_number="1")],
                bookings=[dict(booking_id=5, project_id=2, unit_id=100, client_id=1, booking_code="X",
                               booking_price=D("1"), total_paid=D("0"), created_at=t0)])
    got = sorted(tuple(r) for r in checks.cascade_delete(db, [1]).collect())
    assert got == [("bookings", 5, "blocked")]
    got = sorted(tuple(r) for r in checks.cascade_delete(db, [1, 2]).collect())
    assert ("units", 100, "deleted") in got and ("bookings", 5, "deleted") in got


def test_lifecycle_final_status_is_last_write(spark, db):
    hist = queries.booking_lifecycle(spark, db.folder)
    last = hist.filter("is_last").groupBy("booking_id").count().filter("count > 1")
    assert last.count() == 0
    assert hist.select("booking_id").distinct().count() == db.bookings.count()


def test_cascade_run_writes_only_when_unblocked(spark):
    t0 = dt.datetime(2024, 1, 1)
    db = ledger(spark,
                projects=[dict(project_id=1, project_name="A"), dict(project_id=2, project_name="B")],
                towers=[dict(block_id=10, project_id=1, block_code="A")],
                units=[dict(unit_id=100, project_id=1, block_id=10, unit_number="1")],
                bookings=[dict(booking_id=5, project_id=2, unit_id=100, client_id=1, booking_code="X",
                               booking_price=D("1"), total_paid=D("0"), created_at=t0)])
    blocked = jobs.cascade_delete_run(db, [1])
    assert blocked.tables == {} and blocked.result.count() == 1
    done = jobs.cascade_delete_run(db, [1, 2])
    assert done.tables["projects"].count() == 0 and done.tables["units"].count() == 0


def test_latest_status_event_wins(spark):
    t0 = dt.datetime(2024, 1, 1)
    db = ledger(spark,
                bookings=[dict(booking_id=1, booking_code="A", unit_id=7, booking_price=D("10"),
                               total_paid=D("0"), booking_status="Completed", created_at=t0),
                          dict(booking_id=2, booking_code="B", unit_id=8, booking_price=D("10"),
                               total_paid=D("0"), booking_status="Holding", created_at=t0)],
                agreements=[dict(agreement_id=11, booking_id=1, client_id=1, agreement_status="Pending"),
                            dict(agreement_id=12, booking_id=2, client_id=1, agreement_status="Pending")],
                units=[dict(unit_id=7, status="Sold"), dict(unit_id=8, status="Hold")],
                instalments=[dict(schedule_id=201, booking_id=2, instalment_no=1, due_amount=D("10"),
                                  status="Paid", created_at=t0)],
                status_events=[
                    dict(event_id=1, event_time=t0, entity="agreement", entity_id=11, new_status="Done",
                         changed_by="a"),
                    dict(event_id=2, event_time=t0, entity="agreement", entity_id=12, new_status="Done",
                         changed_by="a"),
                    dict(event_id=3, event_time=t0 + dt.timedelta(days=1), entity="booking", entity_id=2,
                         new_status="Cancelled", changed_by="a")])
    run = jobs.status_events_run(db)
    b = {r.booking_id: r.booking_status for r in run.tables["bookings"].collect()}
    u = {r.unit_id: r.status for r in run.tables["units"].collect()}
    a = {r.agreement_id: r.agreement_status for r in run.tables["agreements"].collect()}
    i = {r.schedule_id: r.status for r in run.tables["instalments"].collect()}
    assert b == {1: "Payment Collection", 2: "Cancelled"}
    assert u == {7: "Payment Collection", 8: "Available"}
    assert a == {11: "Done", 12: "Cancelled"} and i == {201: "Cancelled"}


def test_dense_index_is_ordered_consecutive_and_stable(spark):
    import random
    from landledger.functions.ids import dense_index
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(minutes=rnd.randint(0, 10_000)), i) for i in range(3000)]
    rows.append((None, 99999))
    df = spark.createDataFrame(rows, "edited_at timestamp, row_number bigint").repartition(7)
    got = dense_index(df, ["edited_at", "row_number"], "id", start=101, buckets=16)
    first, second = sorted(got.collect(), key=lambda r: r.id), sorted(got.collect(), key=lambda r: r.id)
    assert first == second
    assert [r.id for r in first] == list(range(101, 101 + len(rows)))
    keys = [(r.edited_at is not None, r.edited_at or base, r.row_number) for r in first]
    assert keys == sorted(keys)


def test_integrity_audit_is_the_union_of_the_audits(spark, db):
    audit = jobs.integrity_audit_run(db).result
    parts = [checks.check_required(db), checks.check_domains(db), checks.check_unique(db),
             checks.check_references(db), checks.check_payment_amounts(db)]
    assert audit.count() == sum(p.count() for p in parts)
    assert {r.audit for r in audit.select("audit").distinct().collect()} <= {
        "required", "domain", "unique", "reference", "amount"}


def test_staged_payments_judge_every_row_once(spark, db):
    got = queries.load_staged_payments(spark, db.folder)
    assert got.count() == db.staged_receipts.count() == got.select("row_number").distinct().count()
    assert got.filter("accepted").count() > got.count() / 2
    assert got.filter("accepted").filter("amount <> basic_amount + gst_amount OR booking_id IS NULL").count() == 0


def test_posted_agreements_are_complete_rows(spark, db):
    run = jobs.payment_posting_run(db, NOW)
    new = run.tables["agreements"].join(db.agreements.select("agreement_id"), "agreement_id", "left_anti")
    assert new.count() > 0
    assert new.filter("unit_number IS NULL OR created_at IS NULL OR client_id IS NULL").count() == 0
    assert new.select("agreement_id").distinct().count() == new.count()


def test_intake_report_is_written_one_file_per_sheet(spark, db, tmp_path):
    report = queries.intake_report(spark, db.folder)
    jobs.write_intake_report(report, str(tmp_path / "report"))
    sheets = [p for p in os.listdir(tmp_path / "report") if p.startswith("sheet_name=")]
    assert len(sheets) == report.select("sheet_name").distinct().count()
    for sheet in sheets:
        files = [f for f in os.listdir(tmp_path / "report" / sheet) if f.endswith(".csv")]
        assert len(files) == 1
    back = spark.read.option("header", True).csv(str(tmp_path / "report"))
    assert back.count() == report.count()


def test_single_step_writers(spark, db):
    t = jobs.template_import_run(db)
    accepted = t.result.filter("accepted").count()
    assert t.tables["plan_templates"].count() == db.plan_templates.count() + accepted
    assert t.tables["template_rejections"].count() == t.result.count() - accepted
    s = jobs.staged_payment_load_run(db, NOW)
    new = s.tables["receipts"].join(db.receipts.select("payment_id"), "payment_id", "left_anti")
    assert new.count() == s.result.filter("accepted").count()
    assert new.filter("amount <> basic_amount + gst_amount").count() == 0
    o = jobs.mark_overdue_run(db, dt.date(2026, 3, 2))
    assert o.tables["instalments"].filter(
        "status IN ('Pending', 'Partially Paid') AND due_date < DATE'2026-03-02'").count() == 0


def test_version_without_manifest_is_not_visible(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    publish(spark, {"t": df}, str(tmp_path), "v1")
    # A run that died after writing its tables but before its manifest.
    df.write.parquet(str(tmp_path / "v2" / "t.parquet"))
    assert latest_version(spark, str(tmp_path)) == "v1"
    publish(spark, {"t": df}, str(tmp_path), "v2")
    assert latest_version(spark, str(tmp_path)) == "v2"


def test_posted_payloads_are_typed_and_flagged(spark):
    from landledger.operators import intake as I
    from landledger.sources.tables import Ledger
    # Made-up payment payloads for the test: one good, one with a bad id,
    # one missing its date, one with an impossible date.
    rows = [(1, '{"project_id": "5", "booking_id": "9", "receipt_no": "R1", "payment_date": "2024-02-29",'
                ' "amount": "10.50", "basic_amount": "10.50", "gst_amount": "0", "remarks": null}'),
            (2, '{"project_id": "x", "booking_id": "9", "receipt_no": "R2", "payment_date": "2024-01-01",'
                ' "amount": "1"}'),
            (3, '{"project_id": "5", "booking_id": "9", "receipt_no": "R3", "amount": "1"}'),
            (4, '{"project_id": "5", "booking_id": "9", "receipt_no": "R4", "payment_date": "2023-02-29",'
                ' "amount": "1"}')]
    sheet = spark.createDataFrame(
        [("payment_rpc", n, dt.datetime(2024, 1, 1), c) for n, c in rows],
        "sheet_name string, row_number bigint, edited_at timestamp, cells string")
    got = {r.row_number: r for r in I.ingest_payments_json(Ledger(spark, None, {"sheet_rows": sheet})).collect()}
    assert got[1].valid and got[1].amount == D("10.50") and got[1].payment_date == dt.date(2024, 2, 29)
    assert not got[2].valid and got[2].project_id is None
    assert not got[3].valid and got[3].payment_date is None
    assert not got[4].valid and got[4].payment_date is None


def test_routing_flags_unknown_sheets_and_missing_submit(spark):
    from landledger.sources.sheets import route_submissions
    cells = {
        ("Payments_Responses", 2): '{"booking_code": "B", "submit": "TRUE"}',
        ("Payments_Responses", 3): '{"booking_code": "B", "submit": "FALSE"}',
        ("Payments_Responses", 4): '{"booking_code": "B", "submit": " TRUE"}',
        ("Sheet9", 2): '{"x": "1", "submit": "TRUE"}',
        ("Old", 2): '{"booking_code": "B"}',
    }
    sheet = spark.createDataFrame([(s, n, dt.datetime(2024, 1, 1), c) for (s, n), c in cells.items()],
                                  "sheet_name string, row_number bigint, edited_at timestamp, cells string")
    got = sorted(tuple(r) for r in route_submissions(sheet).collect())
    assert got == [("Old", 2, None, "Submit column not found"),
                   ("Payments_Responses", 2, "payment", None),
                   ("Sheet9", 2, None, "Unknown sheet: Sheet9")]


def test_template_import_rules(spark):
    from landledger.operators import intake as I
    from landledger.sources.tables import Ledger
    rows = [(2, '{"template_name": " Thirds ", "instalment_no": "1", "milestone_name": "Booking", "percentage": "33.33"}'),
            (3, '{"template_name": "New", "instalment_no": "1", "milestone_name": "Start", "percentage": "50"}'),
            (4, '{"template_name": "New", "instalment_no": "1.0", "milestone_name": "Again", "percentage": "50"}'),
            (5, '{"template_name": "", "instalment_no": "2", "milestone_name": "X", "percentage": "5"}'),
            (6, '{"template_name": "New", "instalment_no": "2", "milestone_name": " ", "percentage": "50"}'),
            (7, '{"template_name": "New", "instalment_no": "2", "milestone_name": "End", "percentage": "50%"}')]
    sheet = spark.createDataFrame(
        [("Schedule_Templates_Import", n, dt.datetime(2024, 1, 1), c) for n, c in rows],
        "sheet_name string, row_number bigint, edited_at timestamp, cells string")
    db = ledger(spark, plan_templates=[dict(template_name="Thirds", instalment_no=1,
                                            milestone_name="Booking", percentage=D("33.33"))])
    db = Ledger(spark, None, {"sheet_rows": sheet, "plan_templates": db.plan_templates})
    got = {r.row_number: (r.accepted, r.rule) for r in I.import_templates(db).collect()}
    assert got == {2: (False, "duplicate"), 3: (True, None), 4: (False, "duplicate"),
                   5: (False, "missing_name"), 6: (False, "missing_milestone"), 7: (True, None)}
