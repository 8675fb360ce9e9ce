"""Small hand-built ledger tables for rule tests."""

from __future__ import annotations

from landledger.sources.tables import Ledger

SCHEMAS = {
    "bookings": "booking_id bigint, booking_code string, project_id bigint, unit_id bigint, "
                "client_id bigint, booking_date date, booking_price decimal(12,2), "
                "agreement_threshold_percent decimal(5,2), agreement_threshold_amount decimal(12,2), "
                "total_paid decimal(12,2), booking_status string, schedule_template string, "
                "advance_amount decimal(12,2), created_at timestamp",
    "receipts": "payment_id bigint, project_id bigint, booking_id bigint, schedule_id bigint, "
                "receipt_no string, payment_date date, amount decimal(12,2), "
                "basic_amount decimal(12,2), gst_amount decimal(12,2), created_at timestamp",
    "instalments": "schedule_id bigint, booking_id bigint, instalment_no int, milestone_name string, "
                   "due_date date, due_amount decimal(12,2), gst_amount decimal(12,2), status string, "
                   "last_reminder_sent_at timestamp, remarks string, created_at timestamp",
    "allocations": "allocation_id bigint, payment_id bigint, booking_id bigint, schedule_id bigint, "
                   "allocated_amount decimal(12,2), created_at timestamp",
    "plan_templates": "template_name string, instalment_no int, milestone_name string, "
                      "percentage decimal(5,2)",
    "agreements": "agreement_id bigint, booking_id bigint, client_id bigint, pan_number string, "
                  "agreement_date date, agreement_status string, unit_number string, "
                  "created_at timestamp",
    "units": "unit_id bigint, project_id bigint, block_id bigint, unit_number string, floor_number int, "
             "parking_code string, status string",
    "status_events": "event_id bigint, event_time timestamp, entity string, entity_id bigint, "
                     "new_status string, changed_by string",
    "projects": "project_id bigint, project_name string",
    "buyers": "client_id bigint, client_code string, client_name string, email string, dob date",
    "staged_receipts": "row_number bigint, project_name string, booking_code string, instalment_no int, "
                       "receipt_no string, payment_date date, amount decimal(12,2), basic_amount decimal(12,2), "
                       "gst_amount decimal(12,2), payment_mode string, payment_type string, bank_name string, "
                       "created_at timestamp",
    "towers": "block_id bigint, project_id bigint, block_code string",
}


def ledger(spark, **rows) -> Ledger:
    """A bundle whose tables are built from dicts (missing columns are NULL)."""
    frames = {}
    for name, schema in SCHEMAS.items():
        cols = spark.createDataFrame([], schema).columns
        data = [tuple(r.get(c) for c in cols) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Ledger(spark, None, frames)
