"""End-to-end ledger jobs: each turns the stored tables into its report plus
the updated tables, which `publish` writes together as one version.

A job returns a `Run`: `result` is the dataset the job reports, `tables` the
new state of every table it changes, and `changes` only the rows that are new or
have other values. Nothing is written until the caller publishes or commits, so a
failed run leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.ids import dense_index, next_id
from landledger.functions.money import MONEY_SUM
from landledger.operators import checks, intake, ledger, outbox, reports, statements
from landledger.plans.publish import publish, stage
from landledger.plans.store import Change, Store, overlay
from landledger.sources.sheets import (
    BOOKING_SHEET, CLIENT_SHEET, PAYMENT_SHEET, clean_booking_cells, clean_payment_cells,
    route_submissions, ticked, with_cells,
)
from landledger.sources.tables import Ledger

OPEN_STATUSES = ledger.OPEN_STATUSES


@dataclass
class Run:
    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    changes: list[Change] = field(default_factory=list)


def changed(db: Ledger, result: DataFrame, changes: list[Change], **reports: DataFrame) -> Run:
    """A run that makes `changes` to the stored tables and also writes `reports`."""
    tables = {c.table: c.applied(db.once(c.table)) for c in changes}
    return Run(result, {**tables, **reports}, changes)


def publish_run(run: Run, root: str, version: str) -> str:
    """Write the run's tables and its result together as one version."""
    spark = run.result.sparkSession
    return publish(spark, {**run.tables, "result": run.result}, root, version)


def commit_run(store: Store, version: str, run: Run) -> None:
    """Write the run's changes and reports to `store` as one version.

    Of the stored tables only new rows and the parts with changed rows are written."""
    in_place = {c.table for c in run.changes}
    store.commit(version, run.changes, {name: rows for name, rows in run.tables.items() if name not in in_place})


def _overlay(base: DataFrame, updates: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """`base` with `cols` replaced from `updates` where the key matches."""
    return overlay(base, updates.select(key, *cols), [key])


# --- form intake ----------------------------------------------------------------

def sheet_intake_run(db: Ledger, now: dt.datetime) -> Run:
    """Ticked client, booking and payment form rows become buyers, bookings
    and receipts; every processed row gets a status and message.

    Rows are judged in (edited_at, row_number) order across sheets: a booking
    row sees buyers accepted from earlier client rows, a payment row sees
    bookings accepted from earlier booking rows. The three kinds depend on
    each other in one direction only, so each is judged in one pass with
    lookups that carry the time from which an entry exists. A row that an
    earlier run has judged is taken up again only once it was edited."""
    stored, db = db, db.replace(sheet_rows=unjudged(db.sheet_rows))
    clients = stage(intake.judge_clients(db))
    new_buyers = stage(intake.new_buyers(clients.filter("accepted"), next_id(db.buyers, "client_id"), now))
    new_client_rows = clients.filter("accepted").select("row_number", "edited_at", "client_code")
    client_since = (new_buyers.join(new_client_rows.select("client_code", "edited_at", "row_number"),
                                    "client_code")
                    .select("client_code", "client_id",
                            F.struct("edited_at", "row_number").alias("_since")))
    asked_clients = clean_booking_cells(ticked(db.sheet_rows, BOOKING_SHEET)).select("client_code")
    client_lookups = [intake.client_lookup(db, asked_clients), client_since]

    bookings = stage(intake.judge_bookings(db, clients=client_lookups))
    accepted_b = bookings.filter("accepted")
    new_bookings = stage(intake.new_bookings(accepted_b, next_id(db.bookings, "booking_id"),
                                             now.date(), now))
    booking_since = (new_bookings.select("booking_code", "booking_id", "project_id")
                     .join(accepted_b.select("booking_code", "edited_at", "row_number"), "booking_code")
                     .select("booking_code", "booking_id", "project_id",
                             F.struct("edited_at", "row_number").alias("_since")))
    asked_bookings = clean_payment_cells(ticked(db.sheet_rows, PAYMENT_SHEET)).select("booking_code")
    booking_lookups = [intake.booking_lookup(db, asked_bookings), booking_since]

    payments = stage(intake.judge_payments(db, bookings=booking_lookups))
    new_receipts = stage(intake.new_receipts(payments.filter("accepted"),
                                             next_id(db.receipts, "payment_id"), now))

    ids = (new_buyers.join(new_client_rows, "client_code")
           .select(F.lit(CLIENT_SHEET).alias("sheet_name"), "row_number", F.col("client_id").alias("new_id"))
           .unionByName(new_bookings.join(accepted_b.select("booking_code", "row_number"), "booking_code")
                        .select(F.lit(BOOKING_SHEET).alias("sheet_name"), "row_number",
                                F.col("booking_id").alias("new_id")))
           .unionByName(new_receipts.join(payments.filter("accepted").select("receipt_no", "row_number"),
                                          "receipt_no")
                        .select(F.lit(PAYMENT_SHEET).alias("sheet_name"), "row_number",
                                F.col("payment_id").alias("new_id"))))
    rules = (clients.select(F.lit(CLIENT_SHEET).alias("sheet_name"), "row_number", "rule")
             .unionByName(bookings.select(F.lit(BOOKING_SHEET).alias("sheet_name"), "row_number", "rule"))
             .unionByName(payments.select(F.lit(PAYMENT_SHEET).alias("sheet_name"), "row_number", "rule")))
    report = intake.report_rows(route_submissions(db.sheet_rows), rules)
    result = (report.join(ids, ["sheet_name", "row_number"], "left")
              .select("sheet_name", "row_number", "system_status", "system_message",
                      F.when(F.col("system_status") == "SUCCESS", F.col("new_id")).alias("new_id")))
    return changed(stored, result, [
        Change("buyers", added=new_buyers), Change("bookings", added=new_bookings),
        Change("receipts", added=new_receipts),
        Change("sheet_rows", updated=written_back(db.sheet_rows, report))])


JUDGED_AT = "system_edited_at"  # the edit time of a row when it was judged


def unjudged(sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows that no run has judged since their last edit."""
    judged = F.get_json_object("cells", f"$.{JUDGED_AT}")
    return sheet_rows.where(judged.isNull() | (judged != edit_time()))


def edit_time() -> F.Column:
    return F.coalesce(F.col("edited_at").cast("string"), F.lit(""))


def written_back(sheet_rows: DataFrame, report: DataFrame) -> DataFrame:
    """New cells of the rows in `report`: status, message, submit and the edit that was judged.

    Submit is cleared on success only."""
    r = report.select("sheet_name", "row_number", F.col("submit").alias("_submit"),
                      "system_status", "system_message")
    rows = with_cells(sheet_rows).join(r, ["sheet_name", "row_number"])
    updates = F.create_map(
        F.lit("system_status"), F.col("system_status"), F.lit("system_message"), F.col("system_message"),
        F.lit(JUDGED_AT), edit_time())
    kept = F.map_filter("m", lambda k, v: ~k.isin("system_status", "system_message", "submit", JUDGED_AT))
    submit = F.when(F.col("has_submit"), F.create_map(F.lit("submit"), F.col("_submit"))).otherwise(
        F.create_map().cast("map<string,string>"))
    return rows.select("sheet_name", "row_number", F.to_json(F.map_concat(kept, updates, submit)).alias("cells"))


def sheet_report(sheet_rows: DataFrame, sheet: str, judged: DataFrame) -> Change:
    """The outcome of every judged row of one sheet, written into its cells."""
    rows = sheet_rows.where(F.col("sheet_name") == sheet)
    rules = judged.select(F.lit(sheet).alias("sheet_name"), "row_number", "rule")
    routed = route_submissions(rows).join(rules, ["sheet_name", "row_number"], "left_semi")
    return Change("sheet_rows", updated=written_back(rows, intake.report_rows(routed, rules)))


def booking_onboarding_run(db: Ledger, as_of: dt.date, now: dt.datetime) -> Run:
    """Accepted booking rows become Holding bookings, their units go on Hold
    and each gets its instalment plan; every judged row gets its outcome."""
    stored, db = db, db.replace(sheet_rows=unjudged(db.sheet_rows))
    judged = stage(intake.judge_bookings(db))
    accepted = judged.filter("accepted")
    new = stage(intake.new_bookings(accepted, next_id(db.bookings, "booking_id"), as_of, now))
    plans = ledger.expand_plans(new.select("booking_id", "booking_price", "schedule_template"),
                                ledger.usable_plans(db))
    rows = (new.select("booking_id", "booking_code", "unit_id", "booking_status")
            .join(plans.select("booking_id", "instalment_no", "milestone_name", "due_amount",
                               F.col("status").alias("schedule_status")), "booking_id", "left")
            .select("booking_code", "unit_id", "booking_status", F.lit("Hold").alias("unit_status"),
                    "instalment_no", "milestone_name", "due_amount", "schedule_status"))
    held = new.select("unit_id").distinct().withColumn("status", F.lit("Hold"))
    instalments = plans.select(
        "schedule_id", "booking_id", "instalment_no", "milestone_name", "due_date", "due_amount",
        F.lit(0).cast("decimal(12,2)").alias("gst_amount"), "status",
        F.lit(None).cast("timestamp").alias("last_reminder_sent_at"),
        F.lit(None).cast("string").alias("remarks"), F.lit(now).cast("timestamp").alias("created_at"))
    return changed(stored, rows, [
        Change("bookings", added=new), Change("units", updated=held), Change("instalments", added=instalments),
        sheet_report(db.sheet_rows, BOOKING_SHEET, judged)])


def post_allocations(db: Ledger, receipts: DataFrame) -> tuple[DataFrame, list[Change]]:
    """Allocate `receipts` to what stored allocations left open; those never change.

    Returns the new allocations with the status that each instalment gets, and the
    changes to both tables."""
    made = stage(ledger.allocate_new(db, receipts))
    rows = (dense_index(made, ["payment_id", "schedule_id"], "allocation_id",
                        start=next_id(db.allocations, "allocation_id"))
            .join(receipts.select("payment_id", "created_at"), "payment_id").select(*db.allocations.columns))
    filled = made.select("schedule_id", F.col("schedule_status").alias("status")).distinct()
    return made, [Change("allocations", added=rows), Change("instalments", updated=filled)]


def refresh_bookings(db: Ledger, now: dt.datetime, paying: DataFrame | None = None) -> list[Change]:
    """Booking totals and statuses, new agreements and unit statuses after the
    stored receipts, for the bookings `paying` (all when not given).

    New agreements carry the unit number of their booking's unit and are stamped `now`."""
    part = db if paying is None else db.replace(
        bookings=db.bookings.join(paying, "booking_id", "left_semi"),
        receipts=db.receipts.join(paying, "booking_id", "left_semi"))
    created = stage(ledger.create_agreements(part))
    completed = stage(ledger.complete_bookings(part))
    # Completion is applied after the agreement step, so it wins on the booking.
    status = (created.select("booking_id", "booking_status")
              .join(completed.select("booking_id", F.col("booking_status").alias("_done")), "booking_id", "full")
              .select("booking_id", F.coalesce("_done", "booking_status").alias("booking_status")))
    unit_status = (created.select("unit_id", "unit_status")
                   .join(completed.select("unit_id", F.col("unit_status").alias("_sold")), "unit_id", "full")
                   .groupBy("unit_id").agg(F.coalesce(F.max("_sold"), F.max("unit_status")).alias("status")))
    numbered = dense_index(created, ["booking_id"], "agreement_id",
                           start=next_id(db.agreements, "agreement_id"))
    new_agreements = (numbered.join(db.units.select("unit_id", "unit_number")
                                    .dropDuplicates(["unit_id"]), "unit_id", "left")
                      .select("agreement_id", "booking_id", "client_id",
                              F.lit(None).cast("string").alias("pan_number"),
                              F.lit(None).cast("date").alias("agreement_date"),
                              "agreement_status", "unit_number", F.lit(now).cast("timestamp").alias("created_at")))
    return [Change("bookings", updated=ledger.refresh_total_paid(part).join(status, "booking_id", "left")),
            Change("units", updated=unit_status), Change("agreements", added=new_agreements)]


def payment_posting_run(db: Ledger, now: dt.datetime) -> Run:
    """Accepted payment rows become receipts, these are allocated and their
    bookings refreshed; every judged row gets its outcome.

    The result shows what the new receipts pay when all receipts of their bookings are
    applied first-in-first-out to the instalments that are open now. What is written
    builds on the stored allocations: those stay, and the new receipts, with any that no
    earlier run has posted, fill what they left open. Both are the same where
    nothing was posted before."""
    stored, db = db, db.replace(sheet_rows=unjudged(db.sheet_rows))
    judged = stage(intake.judge_payments(db))
    new = stage(intake.new_receipts(judged.filter("accepted"), next_id(db.receipts, "payment_id"), now))
    posted = db.replace(receipts=db.receipts.unionByName(new, allowMissingColumns=True))
    paid = db.replace(**{name: posted.table(name).join(new, "booking_id", "left_semi")
                         for name in ("receipts", "instalments")})
    result = (ledger.allocate_fifo(paid).join(new.select("payment_id", "receipt_no"), "payment_id")
              .select("receipt_no", "booking_id", "schedule_id", "allocated_amount"))
    due = stage(ledger.new_receipts(db).unionByName(new, allowMissingColumns=True))
    _, changes = post_allocations(posted, due)
    return changed(stored, result, [
        Change("receipts", added=new), *changes, *refresh_bookings(posted, now, due.select("booking_id").distinct()),
        sheet_report(db.sheet_rows, PAYMENT_SHEET, judged)])


def incremental_posting_run(db: Ledger, now: dt.datetime) -> Run:
    """Post the receipts that arrived since the last posting.

    They fill what earlier allocations left open; those never change. Only
    bookings with new receipts get new totals, agreements and statuses.
    Running again on the published tables posts nothing."""
    new = stage(ledger.new_receipts(db))
    made, changes = post_allocations(db, new)
    return changed(db, made, [*changes, *refresh_bookings(db, now, new.select("booking_id").distinct())])


def ledger_rebuild_run(db: Ledger, now: dt.datetime) -> Run:
    """The whole ledger rebuilt from stored tables, summarised per booking.

    The summary applies all receipts first-in-first-out to the instalments that are open
    now. Written allocations keep the stored ones and add those of receipts that have
    none, so a second rebuild on what the first one wrote posts no money twice."""
    allocations = stage(ledger.allocate_fifo(db))
    alloc = allocations.groupBy("booking_id").agg(F.sum("allocated_amount").cast(MONEY_SUM).alias("allocated"))
    open_count = (ledger.settle_schedules(db, allocations).filter(F.col("status").isin(*OPEN_STATUSES))
                  .groupBy("booking_id").agg(F.countDistinct("schedule_id").alias("open_instalments")))
    created, completed = ledger.create_agreements(db), ledger.complete_bookings(db)
    j = (ledger.refresh_total_paid(db).join(alloc, "booking_id", "left").join(open_count, "booking_id", "left")
         .join(created.select("booking_id", F.lit(True).alias("agreement_created")), "booking_id", "left")
         .join(completed.select("booking_id", F.lit(True).alias("completed")), "booking_id", "left"))
    allocated = F.coalesce(F.col("allocated"), F.lit(0)).cast(MONEY_SUM)
    result = j.select("booking_id", "total_paid", allocated.alias("allocated"),
                      (F.col("total_paid") - allocated).cast(MONEY_SUM).alias("unallocated"),
                      F.coalesce("open_instalments", F.lit(0)).alias("open_instalments"),
                      F.coalesce("agreement_created", F.lit(False)).alias("agreement_created"),
                      F.coalesce("completed", F.lit(False)).alias("completed"))
    unposted = stage(db.once("receipts").join(db.allocations.select("payment_id"), "payment_id", "left_anti"))
    _, changes = post_allocations(db, unposted)
    return changed(db, result, [*changes, *refresh_bookings(db, now)])


def daily_reminder_run(db: Ledger, as_of: dt.date, now: dt.datetime) -> Run:
    """Sweep overdue instalments, render the due reminders and stamp them."""
    messages = stage(outbox.reminder_outbox(db, as_of))
    swept = _overlay(db.once("instalments"), ledger.mark_overdue(db, as_of), "schedule_id", ["status"])
    stamped = outbox.stamp_reminders(swept, messages, now)
    marks = stamped.select("schedule_id", "status", "last_reminder_sent_at")
    return changed(db, messages, [Change("instalments", updated=marks)], outbox=messages)


def staged_schedule_import_run(db: Ledger, now: dt.datetime) -> Run:
    """Staged instalments matched to bookings are appended with new ids;
    rows without a due date and rows matching no booking are reported."""
    loaded = intake.load_staged_schedules(db, now)
    # Plan ids end in an instalment number below 50 (booking_id * 100 + number).
    # Imported ids end in 50 to 99, so no plan, present or later, can get one of them.
    end = F.pmod("schedule_id", F.lit(100))
    imported = db.instalments.where(end >= 50).select(
        (F.floor(F.col("schedule_id") / 100) * 50 + end - 50).alias("place"))
    with_ids = dense_index(loaded, ["booking_id", "instalment_no", "due_date", "due_amount"],
                           "schedule_id", start=next_id(imported, "place"))
    place = F.col("schedule_id")
    with_ids = with_ids.withColumn("schedule_id", (F.floor(place / 50) * 100 + 50 + place % 50).cast("bigint"))
    staged = db.staged_instalments.withColumn("_code", F.upper(F.trim("booking_code")))
    codes = db.bookings.select(F.upper(F.trim("booking_code")).alias("_code")).distinct()
    unmatched = staged.join(codes, "_code", "left_anti").drop("_code")
    return changed(db, loaded, [Change("instalments", added=with_ids)],
                   missing_due_dates=intake.missing_due_dates(db), unmatched_codes=unmatched)


def integrity_audit_run(db: Ledger) -> Run:
    return Run(checks.integrity_audit(db), {})


DASHBOARDS = {
    "unit_financials": reports.unit_financials,
    "current_due_schedule": reports.current_due_schedule,
    "unit_dashboard": reports.unit_dashboard,
    "unit_financial_summary": reports.unit_financial_summary,
    "portfolio_kpis": reports.portfolio_kpis,
    "received_by_unit": reports.received_by_unit,
    "demand_vs_received": reports.demand_vs_received,
    "dashboard_master": reports.dashboard_master,
    "agreement_dashboard": reports.agreement_dashboard,
    "agreement_summary": reports.agreement_summary,
    "latest_active_booking": reports.latest_active_booking,
    "unit_live_status": reports.unit_live_status,
    "monthly_revenue": reports.monthly_revenue,
    "outstanding_balances": reports.outstanding_balances,
    "inventory_status": reports.inventory_status,
    "total_revenue": reports.total_revenue,
    "booking_conversion_rate": reports.booking_conversion_rate,
    "inventory_availability": reports.inventory_availability,
    "booking_trends": reports.booking_trends,
    "collection_progress": reports.collection_progress,
    "agreement_completion_rate": reports.agreement_completion_rate,
    "project_monthly_collections": reports.project_monthly_collections,
    "double_booked_units": reports.double_booked_units,
    "total_paid_drift": reports.total_paid_drift,
    "receivables_rollforward": statements.receivables_rollforward,
}


def dashboard_refresh_run(db: Ledger, as_of: dt.date) -> Run:
    """Every dashboard and report dataset from one read of the tables; the result lists
    each dataset with its row count. Receipts are deduplicated and staged
    once, since most datasets start from them, and so are their allocations."""
    shared = db.replace(receipts=stage(db.once("receipts")))
    allocations = stage(ledger.allocate_fifo(shared))
    datasets = {name: fn(shared) for name, fn in DASHBOARDS.items()} | {
        "account_statement": statements.account_statement(shared, as_of),
        "schedule_outstanding": ledger.schedule_outstanding(shared, allocations),
        "unallocated_excess": ledger.unallocated_excess(shared, allocations),
        "overdue_exposure": ledger.overdue_exposure(shared, as_of, allocations),
        "collection_ageing": ledger.collection_ageing(shared, as_of, allocations),
    }
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
        for name, df in datasets.items()])
    return Run(counts, datasets)


# --- statements in SQL of what the runs return ---------------------------------------

def booking_onboarding_run_sql(as_of: dt.date, now: dt.datetime) -> str:
    return f"""
WITH nb AS ({intake.append_with_defaults_sql(as_of, now)}),
t AS (SELECT DISTINCT * FROM plan_templates),
ok AS (SELECT template_name, max(instalment_no) AS last_no FROM t GROUP BY template_name
       HAVING sum(percentage) = 100.00 AND min(instalment_no) >= 1 AND max(instalment_no) <= 15),
x AS (SELECT b.booking_id, b.booking_price, t.instalment_no, t.milestone_name, ok.last_no,
             round(b.booking_price * t.percentage * 0.01, 2) AS share
      FROM nb b JOIN ok ON ok.template_name = b.schedule_template
      JOIN t ON t.template_name = ok.template_name),
plan AS (SELECT booking_id, instalment_no, milestone_name,
                CAST(CASE WHEN instalment_no = last_no
                          THEN booking_price - (sum(share) OVER (PARTITION BY booking_id) - share)
                          ELSE share END AS DECIMAL(12,2)) AS due_amount
         FROM x)
SELECT nb.booking_code, nb.unit_id, nb.booking_status, 'Hold' AS unit_status,
       plan.instalment_no, plan.milestone_name, plan.due_amount,
       CASE WHEN plan.booking_id IS NOT NULL THEN 'Pending' END AS schedule_status
FROM nb LEFT JOIN plan ON plan.booking_id = nb.booking_id
"""


PAYMENT_POSTING_RUN_SQL = f"""
WITH np AS (
  SELECT CAST((SELECT coalesce(max(payment_id), 0) FROM receipts)
              + row_number() OVER (ORDER BY s.edited_at, a.row_number) AS BIGINT) AS payment_id,
         a.booking_id, CAST(NULL AS BIGINT) AS schedule_id, a.receipt_no, a.amount
  FROM ({intake.INGEST_PAYMENTS_SQL}) a
  JOIN (SELECT row_number, edited_at FROM sheet_rows WHERE sheet_name = 'Payments_Responses') s
    ON s.row_number = a.row_number
  WHERE a.accepted),
allrec AS (SELECT payment_id, booking_id, schedule_id, amount FROM receipts
           UNION ALL SELECT payment_id, booking_id, schedule_id, amount FROM np),
al AS ({ledger.allocate_fifo_sql("allrec")})
SELECT np.receipt_no, al.booking_id, al.schedule_id, al.allocated_amount
FROM al JOIN np ON np.payment_id = al.payment_id
"""

LEDGER_REBUILD_RUN_SQL = f"""
WITH tp AS ({ledger.REFRESH_TOTAL_PAID_SQL}),
al AS ({ledger.ALLOCATE_FIFO_SQL}),
st AS ({ledger.SETTLE_SCHEDULES_SQL}),
ca AS ({ledger.CREATE_AGREEMENTS_SQL}),
cb AS ({ledger.COMPLETE_BOOKINGS_SQL}),
a AS (SELECT booking_id, sum(allocated_amount) AS s FROM al GROUP BY booking_id),
o AS (SELECT booking_id, count(DISTINCT schedule_id) AS n FROM st
      WHERE status IN ('Pending', 'Partially Paid') GROUP BY booking_id)
SELECT tp.booking_id, tp.total_paid, CAST(coalesce(a.s, 0) AS DECIMAL(22,2)) AS allocated,
       CAST(tp.total_paid - coalesce(a.s, 0) AS DECIMAL(22,2)) AS unallocated,
       coalesce(o.n, 0) AS open_instalments,
       ca.booking_id IS NOT NULL AS agreement_created, cb.booking_id IS NOT NULL AS completed
FROM tp LEFT JOIN a ON a.booking_id = tp.booking_id
LEFT JOIN o ON o.booking_id = tp.booking_id
LEFT JOIN ca ON ca.booking_id = tp.booking_id
LEFT JOIN cb ON cb.booking_id = tp.booking_id
"""


def daily_reminder_run_sql(as_of: dt.date) -> str:
    return outbox.reminder_outbox_sql(as_of)


def staged_schedule_import_run_sql(now: dt.datetime) -> str:
    return intake.load_staged_schedules_sql(now)


# --- table updates of the single-step ledger operators ------------------------------

def cascade_delete_run(db: Ledger, keys: list[int], table: str = "projects") -> Run:
    """Delete rows of `table` with everything cascading from them. When a surviving
    row still points at a deleted one, nothing is written and the result
    lists the blocking rows."""
    deleted, blocking = checks.cascade_plan(db, keys, table)
    if not blocking.isEmpty():
        return Run(blocking.withColumn("outcome", F.lit("blocked")), {})
    deleted = stage(deleted)
    tables = {}
    for name in [r["table_name"] for r in deleted.select("table_name").distinct().collect()]:
        key = checks.DELETE_KEYS[name]
        gone = deleted.filter(F.col("table_name") == name).select(F.col("row_id").alias(key))
        tables[name] = db.table(name).join(gone, key, "left_anti")
    return Run(deleted.withColumn("outcome", F.lit("deleted")), tables)


def hold_units_run(db: Ledger, since: dt.datetime) -> Run:
    """New bookings (created at or after `since`) become Holding and their
    units go on Hold."""
    new = db.bookings.filter(F.col("created_at") >= F.lit(since)).select("booking_id")
    units = ledger.hold_units(db, since)
    bookings = new.withColumn("booking_status", F.lit("Holding"))
    return changed(db, units, [Change("units", updated=units), Change("bookings", updated=bookings)])


def status_events_run(db: Ledger) -> Run:
    """Apply staff signings and cancellations to bookings, agreements,
    instalments and units, in event order: the last write wins.

    The result has one row per booking with an event: its statuses, its unit's,
    and how many agreements and instalments are signed or cancelled now."""
    events = db.once("status_events").select(
        F.struct("event_time", "event_id").alias("at"), "entity", "entity_id", "new_status")
    owners = db.agreements.select("agreement_id", "booking_id")
    of_agreement = events.where("entity = 'agreement' AND new_status IN ('Done', 'Cancelled')").join(
        owners, F.col("entity_id") == F.col("agreement_id")).select("booking_id", "agreement_id", "at", "new_status")
    of_booking = events.where("entity = 'booking' AND new_status = 'Cancelled'").select(
        F.col("entity_id").alias("booking_id"), F.lit(None).cast("bigint").alias("agreement_id"), "at", "new_status")
    applied = stage(of_agreement.unionByName(of_booking)
                    .join(db.bookings.select("booking_id", "unit_id"), "booking_id"))
    cancels = F.col("new_status") == "Cancelled"
    last = applied.groupBy("booking_id").agg(
        F.first("unit_id").alias("unit_id"), F.max("at")["event_time"].alias("last_event_at"),
        F.when(F.max_by(cancels, "at"), "Cancelled").otherwise("Payment Collection").alias("booking_status"),
        F.max(F.when(cancels, F.col("at"))).alias("_cancelled"))
    units = applied.groupBy("unit_id").agg(
        F.when(F.max_by(cancels, "at"), "Available").otherwise("Payment Collection").alias("status"))
    signed = applied.where(~cancels).groupBy("agreement_id").agg(F.max("at").alias("_signed"))
    later = F.col("_signed").isNotNull() & (F.col("_cancelled").isNull() | (F.col("_signed") > F.col("_cancelled")))
    agreements = (db.agreements.join(signed, "agreement_id", "left")
                  .join(last.select("booking_id", "_cancelled"), "booking_id", "left")
                  .withColumn("agreement_status", F.when(later, "Done").when(F.col("_cancelled").isNotNull(), "Cancelled")
                              .otherwise(F.col("agreement_status"))).select(*db.agreements.columns))
    cancelled = last.where("_cancelled IS NOT NULL").select("booking_id", F.lit("Cancelled").alias("_new"))
    instalments = (db.instalments.join(cancelled, "booking_id", "left")
                   .withColumn("status", F.coalesce("_new", "status")).select(*db.instalments.columns))

    def counted(rows: DataFrame, key: str, status: str, value: str) -> DataFrame:
        return (rows.where(F.col(status) == value).join(last.select("booking_id"), "booking_id", "left_semi")
                .groupBy("booking_id").agg(F.countDistinct(key).alias(f"n_{value}")))

    marks = (counted(agreements, "agreement_id", "agreement_status", "Done")
             .join(counted(agreements, "agreement_id", "agreement_status", "Cancelled"), "booking_id", "full"))
    plans = counted(instalments, "schedule_id", "status", "Cancelled").withColumnRenamed("n_Cancelled", "n_plans")
    result = (last.join(units.withColumnRenamed("status", "unit_status"), "unit_id")
              .join(marks, "booking_id", "left").join(plans, "booking_id", "left")
              .select("booking_id", "unit_id", "last_event_at", "booking_status", "unit_status",
                      F.coalesce("n_Done", F.lit(0)).cast("bigint").alias("agreements_done"),
                      F.coalesce("n_Cancelled", F.lit(0)).cast("bigint").alias("agreements_cancelled"),
                      F.coalesce("n_plans", F.lit(0)).cast("bigint").alias("instalments_cancelled")))
    tables = {
        "bookings": _overlay(db.bookings, last.select("booking_id", "booking_status"), "booking_id", ["booking_status"]),
        "units": _overlay(db.units, units, "unit_id", ["status"]),
        "agreements": agreements,
        "instalments": instalments,
    }
    return Run(result, tables)


def sheet_intake_run_sql() -> str:
    """What sheet_intake_run reports, with the cross-sheet lookups in SQL."""
    def edited(sheet):
        return f"(SELECT row_number, edited_at FROM sheet_rows WHERE sheet_name = '{sheet}')"
    return f"""
WITH cs AS (SELECT c.*, s.edited_at FROM ({intake.INGEST_CLIENTS_SQL}) c
            JOIN {edited('Clients_Responses')} s ON s.row_number = c.row_number),
nc AS (SELECT client_code, row_number, edited_at,
              (SELECT coalesce(max(client_id), 0) FROM buyers)
              + row_number() OVER (ORDER BY edited_at, row_number) AS new_id
       FROM cs WHERE accepted),
cl AS (SELECT client_code, client_id, CAST(NULL AS TIMESTAMPTZ) AS since_at,
              CAST(NULL AS BIGINT) AS since_row FROM buyers
       UNION ALL SELECT client_code, new_id, edited_at, row_number FROM nc),
bs AS ({intake.ingest_bookings_sql("cl", ", edited_at")}),
nb AS (SELECT booking_code, project_id, row_number, edited_at,
              (SELECT coalesce(max(booking_id), 0) FROM bookings)
              + row_number() OVER (ORDER BY edited_at, row_number) AS new_id
       FROM bs WHERE accepted),
bl AS (SELECT booking_code, booking_id, project_id, CAST(NULL AS TIMESTAMPTZ) AS since_at,
              CAST(NULL AS BIGINT) AS since_row FROM bookings
       UNION ALL SELECT booking_code, new_id, project_id, edited_at, row_number FROM nb),
ps AS ({intake.ingest_payments_sql("bl", ", edited_at")}),
np AS (SELECT row_number, (SELECT coalesce(max(payment_id), 0) FROM receipts)
              + row_number() OVER (ORDER BY edited_at, row_number) AS new_id
       FROM ps WHERE accepted),
rules AS (SELECT 'Clients_Responses' AS sheet_name, cs.row_number, cs.rule, nc.new_id
          FROM cs LEFT JOIN nc ON nc.row_number = cs.row_number
          UNION ALL SELECT 'Bookings_Responses', bs.row_number, bs.rule, nb.new_id
          FROM bs LEFT JOIN nb ON nb.row_number = bs.row_number
          UNION ALL SELECT 'Payments_Responses', ps.row_number, ps.rule, np.new_id
          FROM ps LEFT JOIN np ON np.row_number = ps.row_number),
routed AS ({intake._ROUTE_SQL})
SELECT r.sheet_name, r.row_number,
       CASE WHEN coalesce(r.error, x.rule) IS NOT NULL THEN 'ERROR' ELSE 'SUCCESS' END AS system_status,
       coalesce(r.error, x.rule, 'Row inserted successfully') AS system_message,
       CAST(CASE WHEN coalesce(r.error, x.rule) IS NULL THEN x.new_id END AS BIGINT) AS new_id
FROM routed r LEFT JOIN rules x ON x.sheet_name = r.sheet_name AND x.row_number = r.row_number
"""


def write_intake_report(report: DataFrame, folder: str) -> None:
    """Write the per-row intake outcome as one CSV file per sheet, in
    `<folder>/sheet_name=<sheet>/`, for pasting back into the form sheets.

    A sheet's report is as long as the sheet's ticked rows, so it is
    written by one task per sheet."""
    (report.repartition("sheet_name").sortWithinPartitions("sheet_name", "row_number")
     .write.mode("overwrite").partitionBy("sheet_name").option("header", True).csv(folder))


def template_import_run(db: Ledger) -> Run:
    """Accepted template sheet rows are appended to the plan templates;
    rejected rows are logged with their sheet row number and rule."""
    judged = stage(intake.import_templates(db))
    accepted = judged.filter("accepted").select("template_name", "instalment_no",
                                                "milestone_name", "percentage")
    return Run(judged, {
        "plan_templates": db.plan_templates.unionByName(accepted),
        "template_rejections": judged.filter(~F.col("accepted")).select("row_number", "template_name",
                                                                        "instalment_no", "rule"),
    })


def staged_payment_load_run(db: Ledger, now: dt.datetime) -> Run:
    """The staged receipt file: accepted rows become receipts with new ids in
    the order of the file, rejected rows are logged with their rule."""
    judged = stage(intake.judge_staged_receipts(db))
    accepted = judged.filter("accepted").withColumn("remarks", F.lit(""))
    new = intake.new_receipts(accepted, next_id(db.receipts, "payment_id"), now, order=("row_number",))
    report = judged.select("project_name", *intake.PAYMENT_COLUMNS)
    return changed(db, report, [Change("receipts", added=new)],
                   staged_payment_rejections=report.filter(~F.col("accepted")))


def mark_overdue_run(db: Ledger, as_of: dt.date) -> Run:
    """The instalments table with open instalments past due set to Overdue."""
    swept = ledger.mark_overdue(db, as_of)
    return changed(db, swept, [Change("instalments", updated=swept)])


def birthday_run(db: Ledger, as_of: dt.date, sender: str) -> Run:
    """The day's birthday greetings, written as an outbox for delivery."""
    messages = outbox.birthday_outbox(db, as_of, sender)
    return Run(messages, {"birthday_outbox": messages})
