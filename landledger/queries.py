"""Named ledger queries over a folder of tables: `query(spark, folder)`.

Each function reads the ledger tables stored as `<folder>/<table>.parquet`
and returns a lazy DataFrame. Jobs that need a date, a clock or a selection
take it as a keyword argument; the defaults below make runs reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from landledger.operators import checks, intake, ledger, outbox, statements
from landledger.plans import jobs
from landledger.session import state_folder
from landledger.sources import sheets
from landledger.streaming import jobs as streams
from landledger.sources.tables import load_ledger

# Business date and clock used when a caller gives none.
AS_OF = dt.date(2026, 3, 2)
NOW = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)
# Bookings created from this instant on count as new for hold_units.
SINCE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# Signature of the birthday greeting.
SENDER = "Skyline Estates"
# Projects removed by the cascading delete when none are named.
CASCADE_PROJECTS = (3,)


def _db(spark: SparkSession, folder: str):
    return load_ledger(spark, folder)


# --- audits ---------------------------------------------------------------------

def check_required(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_required(_db(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_domains(_db(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(_db(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_references(_db(spark, folder))


def check_payment_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_payment_amounts(_db(spark, folder))


def validate_templates(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.validate_templates(_db(spark, folder))


def missing_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    return intake.missing_due_dates(_db(spark, folder))


def cascade_delete(spark: SparkSession, folder: str,
                   project_ids=CASCADE_PROJECTS) -> DataFrame:
    return checks.cascade_delete(_db(spark, folder), list(project_ids))




# --- ledger ---------------------------------------------------------------------

def hold_units(spark: SparkSession, folder: str, since: dt.datetime = SINCE) -> DataFrame:
    return ledger.hold_units(_db(spark, folder), since)


def generate_schedules(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.generate_schedules(_db(spark, folder))


def allocate_fifo(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.allocate_fifo(_db(spark, folder))


def settle_schedules(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.settle_schedules(_db(spark, folder))


def refresh_total_paid(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.refresh_total_paid(_db(spark, folder))


def create_agreements(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.create_agreements(_db(spark, folder))


def complete_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.complete_bookings(_db(spark, folder))


def sign_agreements(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.sign_agreements(_db(spark, folder))


def cancel_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.cancel_bookings(_db(spark, folder))


def cancel_agreements(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.cancel_agreements(_db(spark, folder))


def mark_overdue(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ledger.mark_overdue(_db(spark, folder), as_of)


def booking_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.booking_lifecycle(_db(spark, folder))


def schedule_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.schedule_outstanding(_db(spark, folder))


def unallocated_excess(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.unallocated_excess(_db(spark, folder))


def overdue_exposure(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ledger.overdue_exposure(_db(spark, folder), as_of)


def collection_ageing(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ledger.collection_ageing(_db(spark, folder), as_of)


# --- intake ---------------------------------------------------------------------

def route_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.route_submissions(_db(spark, folder).sheet_rows)


def clean_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.clean_submissions(_db(spark, folder).sheet_rows)


def ingest_clients(spark: SparkSession, folder: str) -> DataFrame:
    return intake.ingest_clients(_db(spark, folder))


def ingest_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return intake.ingest_bookings(_db(spark, folder))


def ingest_payments(spark: SparkSession, folder: str) -> DataFrame:
    return intake.ingest_payments(_db(spark, folder))


def ingest_payments_json(spark: SparkSession, folder: str) -> DataFrame:
    return intake.ingest_payments_json(_db(spark, folder))


def import_templates(spark: SparkSession, folder: str) -> DataFrame:
    return intake.import_templates(_db(spark, folder))


def load_staged_schedules(spark: SparkSession, folder: str, now: dt.datetime = NOW) -> DataFrame:
    return intake.load_staged_schedules(_db(spark, folder), now)


def backfill_agreement_units(spark: SparkSession, folder: str) -> DataFrame:
    return intake.backfill_agreement_units(_db(spark, folder))


# --- reminders ------------------------------------------------------------------

def due_reminders(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return outbox.due_reminders(_db(spark, folder), as_of)


def reminder_outbox(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return outbox.reminder_outbox(_db(spark, folder), as_of)


def mark_reminders_sent(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                        now: dt.datetime = NOW) -> DataFrame:
    return outbox.mark_reminders_sent(_db(spark, folder), as_of, now)


def birthday_outbox(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                    sender: str = SENDER) -> DataFrame:
    return outbox.birthday_outbox(_db(spark, folder), as_of, sender)


# --- reports --------------------------------------------------------------------


def append_with_defaults(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                         now: dt.datetime = NOW) -> DataFrame:
    return intake.append_with_defaults(_db(spark, folder), as_of, now)


def intake_report(spark: SparkSession, folder: str) -> DataFrame:
    return intake.intake_report(_db(spark, folder))


def account_statement(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return statements.account_statement(_db(spark, folder), as_of)


def receivables_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    return statements.receivables_rollforward(_db(spark, folder))


def allocation_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return statements.allocation_reconciliation(_db(spark, folder))


def status_events_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.status_events_run(_db(spark, folder)).result


def load_staged_payments(spark: SparkSession, folder: str) -> DataFrame:
    return intake.load_staged_payments(_db(spark, folder))


# --- end-to-end jobs (the result of each run; see landledger.plans.jobs) ---------

def sheet_intake_run(spark: SparkSession, folder: str, now: dt.datetime = NOW) -> DataFrame:
    return jobs.sheet_intake_run(_db(spark, folder), now).result


def booking_onboarding_run(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                           now: dt.datetime = NOW) -> DataFrame:
    return jobs.booking_onboarding_run(_db(spark, folder), as_of, now).result


def payment_posting_run(spark: SparkSession, folder: str, now: dt.datetime = NOW) -> DataFrame:
    return jobs.payment_posting_run(_db(spark, folder), now).result


def incremental_posting_run(spark: SparkSession, folder: str, now: dt.datetime = NOW) -> DataFrame:
    return jobs.incremental_posting_run(_db(spark, folder), now).result


def ledger_rebuild_run(spark: SparkSession, folder: str, now: dt.datetime = NOW) -> DataFrame:
    return jobs.ledger_rebuild_run(_db(spark, folder), now).result


def daily_reminder_run(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                       now: dt.datetime = NOW) -> DataFrame:
    return jobs.daily_reminder_run(_db(spark, folder), as_of, now).result


def staged_schedule_import_run(spark: SparkSession, folder: str,
                               now: dt.datetime = NOW) -> DataFrame:
    return jobs.staged_schedule_import_run(_db(spark, folder), now).result


def integrity_audit_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.integrity_audit_run(_db(spark, folder)).result


def dashboard_refresh_run(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return jobs.dashboard_refresh_run(_db(spark, folder), as_of).result


# --- streams (run until the available input is processed) -------------------------

def stream_payment_intake(spark: SparkSession, folder: str) -> DataFrame:
    state = state_folder(spark, "stream_payment_intake")
    rows = streams.table_stream(spark, folder, "sheet_rows")
    streams.payment_intake_stream(_db(spark, folder), rows, f"{state}/state",
                                  f"{state}/checkpoint").awaitTermination()
    return streams.payment_intake_result(spark, f"{state}/state")


def stream_ledger(spark: SparkSession, folder: str) -> DataFrame:
    state = state_folder(spark, "stream_ledger")
    receipts = streams.table_stream(spark, folder, "receipts")
    streams.ledger_stream(_db(spark, folder), receipts, f"{state}/state",
                          f"{state}/checkpoint").awaitTermination()
    return streams.ledger_stream_allocations(spark, f"{state}/state")


def stream_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    state, db = state_folder(spark, "stream_lifecycle"), _db(spark, folder)
    receipts, events = (streams.table_stream(spark, folder, name) for name in ("receipts", "status_events"))
    streams.lifecycle_stream(db, receipts, events, f"{state}/state", f"{state}/checkpoint").awaitTermination()
    return streams.lifecycle_stream_result(db, f"{state}/state")


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    state = state_folder(spark, "stream_monthly_revenue")
    receipts = streams.table_stream(spark, folder, "receipts")
    streams.monthly_revenue_stream(receipts, f"{state}/out", f"{state}/checkpoint").awaitTermination()
    return streams.monthly_revenue_result(spark, f"{state}/out")


# --- statements of the results in SQL, for DuckDB over the same tables ----------

def result_sql() -> dict[str, str]:
    """SQL stating what each query returns, keyed by query name."""
    return {
        "check_required": checks.CHECK_REQUIRED_SQL,
        "check_domains": checks.CHECK_DOMAINS_SQL,
        "check_unique": checks.CHECK_UNIQUE_SQL,
        "check_references": checks.CHECK_REFERENCES_SQL,
        "check_payment_amounts": checks.CHECK_PAYMENT_AMOUNTS_SQL,
        "validate_templates": ledger.VALIDATE_TEMPLATES_SQL,
        "missing_due_dates": intake.MISSING_DUE_DATES_SQL,
        "cascade_delete": checks.cascade_delete_sql(list(CASCADE_PROJECTS)),
        "schedule_outstanding": ledger.SCHEDULE_OUTSTANDING_SQL,
        "unallocated_excess": ledger.UNALLOCATED_EXCESS_SQL,
        "overdue_exposure": ledger.overdue_exposure_sql(AS_OF),
        "collection_ageing": ledger.collection_ageing_sql(AS_OF),
        "route_submissions": sheets.ROUTE_SUBMISSIONS_SQL,
        "clean_submissions": intake.CLEAN_SUBMISSIONS_SQL,
        "ingest_clients": intake.INGEST_CLIENTS_SQL,
        "ingest_bookings": intake.INGEST_BOOKINGS_SQL,
        "ingest_payments": intake.INGEST_PAYMENTS_SQL,
        "load_staged_schedules": intake.load_staged_schedules_sql(NOW),
        "backfill_agreement_units": intake.BACKFILL_AGREEMENT_UNITS_SQL,
        "hold_units": ledger.hold_units_sql(SINCE),
        "generate_schedules": ledger.GENERATE_SCHEDULES_SQL,
        "allocate_fifo": ledger.ALLOCATE_FIFO_SQL,
        "settle_schedules": ledger.SETTLE_SCHEDULES_SQL,
        "refresh_total_paid": ledger.REFRESH_TOTAL_PAID_SQL,
        "create_agreements": ledger.CREATE_AGREEMENTS_SQL,
        "complete_bookings": ledger.COMPLETE_BOOKINGS_SQL,
        "sign_agreements": ledger.SIGN_AGREEMENTS_SQL,
        "cancel_bookings": ledger.CANCEL_BOOKINGS_SQL,
        "cancel_agreements": ledger.CANCEL_AGREEMENTS_SQL,
        "mark_overdue": ledger.mark_overdue_sql(AS_OF),
        "stream_payment_intake": intake.INGEST_PAYMENTS_SQL,
        "import_templates": intake.IMPORT_TEMPLATES_SQL,
        "ingest_payments_json": intake.INGEST_PAYMENTS_JSON_SQL,
        "intake_report": intake.INTAKE_REPORT_SQL,
        "append_with_defaults": intake.append_with_defaults_sql(AS_OF, NOW),
        "booking_onboarding_run": jobs.booking_onboarding_run_sql(AS_OF, NOW),
        "payment_posting_run": jobs.PAYMENT_POSTING_RUN_SQL,
        "sheet_intake_run": jobs.sheet_intake_run_sql(),
        "ledger_rebuild_run": jobs.LEDGER_REBUILD_RUN_SQL,
        "daily_reminder_run": jobs.daily_reminder_run_sql(AS_OF),
        "staged_schedule_import_run": jobs.staged_schedule_import_run_sql(NOW),
        "stream_ledger": ledger.ALLOCATE_FIFO_SQL,
        "due_reminders": outbox.due_reminders_sql(AS_OF),
        "reminder_outbox": outbox.reminder_outbox_sql(AS_OF),
        "mark_reminders_sent": outbox.mark_reminders_sent_sql(AS_OF, NOW),
        "birthday_outbox": outbox.birthday_outbox_sql(AS_OF, SENDER),
    }
