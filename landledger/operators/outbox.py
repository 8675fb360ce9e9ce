"""Reminder and greeting datasets: what to send, rendered as rows.

Delivery happens outside Spark; these jobs pick the recipients, render the
messages and stamp what was rendered so nothing is sent twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.money import indian_amount
from landledger.functions.sqltext import sql_indian_amount
from landledger.sources.tables import Ledger

OPEN_STATUSES = ("Pending", "Partially Paid")
REMINDER_WINDOW_DAYS = 5


def due_reminders(db: Ledger, as_of: dt.date, days: int = REMINDER_WINDOW_DAYS) -> DataFrame:
    """Open, never-reminded instalments due from `as_of` to `as_of + days`
    on uncancelled bookings with a signed (Done) agreement."""
    inst = db.once("instalments", F.col("status").isin(*OPEN_STATUSES)
                   & F.col("last_reminder_sent_at").isNull()
                   & F.col("due_date").between(F.lit(as_of), F.date_add(F.lit(as_of), days)))
    bookings = (db.bookings.filter(F.col("booking_status").isNotNull()
                                   & (F.col("booking_status") != "Cancelled"))
                .select("booking_id", "booking_code", "client_id"))
    signed = db.agreements.filter(F.col("agreement_status") == "Done").select("booking_id")
    buyers = db.buyers.select("client_id", "client_name", "email")
    return (inst.join(bookings, "booking_id").join(signed, "booking_id", "left_semi")
            .join(buyers, "client_id")
            .select("schedule_id", "instalment_no", "due_date",
                    F.col("due_amount").alias("demand_amount"), "booking_code",
                    "client_name", "email"))


def due_reminders_sql(as_of: dt.date, days: int = REMINDER_WINDOW_DAYS) -> str:
    return f"""
SELECT i.schedule_id, i.instalment_no, i.due_date, i.due_amount AS demand_amount,
       b.booking_code, c.client_name, c.email
FROM (SELECT DISTINCT ON (schedule_id) * FROM instalments) i
JOIN bookings b ON b.booking_id = i.booking_id
JOIN buyers c ON c.client_id = b.client_id
WHERE i.status IN ('Pending', 'Partially Paid') AND i.last_reminder_sent_at IS NULL
  AND i.due_date BETWEEN DATE '{as_of}' AND DATE '{as_of}' + {days}
  AND b.booking_status IS NOT NULL AND b.booking_status <> 'Cancelled'
  AND EXISTS (SELECT 1 FROM agreements a WHERE a.booking_id = b.booking_id
              AND a.agreement_status = 'Done')
"""


def render_reminders(reminders: DataFrame) -> DataFrame:
    """The payment reminder message of each reminder with an email."""
    r = reminders.filter(F.col("email").isNotNull() & (F.col("email") != ""))
    body = F.concat(
        F.lit("Dear "), F.coalesce(F.col("client_name"), F.lit("")),
        F.lit(",\n\nThis is a reminder that your instalment "), F.col("instalment_no").cast("string"),
        F.lit(" for booking "), F.coalesce(F.col("booking_code"), F.lit("")),
        F.lit(" of amount ₹"), F.coalesce(indian_amount(F.col("demand_amount")), F.lit("")),
        F.lit(" is due on "), F.date_format("due_date", "yyyy-MM-dd"),
        F.lit(".\n\nPlease ignore if already paid.\n\nThank you."))
    return r.select("schedule_id", "email",
                    F.concat(F.lit("Payment Reminder - Instalment "),
                             F.col("instalment_no").cast("string")).alias("subject"),
                    body.alias("body"))


def reminder_outbox(db: Ledger, as_of: dt.date) -> DataFrame:
    """Rendered payment reminders for `as_of`, amounts in Indian grouping."""
    return render_reminders(due_reminders(db, as_of))


def reminder_outbox_sql(as_of: dt.date) -> str:
    return f"""
SELECT schedule_id, email, 'Payment Reminder - Instalment ' || instalment_no AS subject,
       'Dear ' || coalesce(client_name, '') || ',' || chr(10) || chr(10)
       || 'This is a reminder that your instalment ' || instalment_no || ' for booking '
       || coalesce(booking_code, '') || ' of amount ₹' || {sql_indian_amount('demand_amount')}
       || ' is due on ' || strftime(due_date, '%Y-%m-%d') || '.' || chr(10) || chr(10)
       || 'Please ignore if already paid.' || chr(10) || chr(10) || 'Thank you.' AS body
FROM ({due_reminders_sql(as_of)}) WHERE email IS NOT NULL AND email <> ''
"""


def stamp_reminders(instalments: DataFrame, sent: DataFrame, now: dt.datetime) -> DataFrame:
    """Instalments with last_reminder_sent_at = now where a reminder was sent."""
    marks = sent.select("schedule_id").distinct().withColumn("_sent", F.lit(True))
    return (instalments.join(marks, "schedule_id", "left")
            .withColumn("last_reminder_sent_at",
                        F.when(F.col("_sent"), F.lit(now).cast("timestamp"))
                        .otherwise(F.col("last_reminder_sent_at")))
            .drop("_sent"))


def mark_reminders_sent(db: Ledger, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Per instalment: the reminder stamp after sending `as_of`'s outbox."""
    stamped = stamp_reminders(db.once("instalments"), reminder_outbox(db, as_of), now)
    return stamped.select("schedule_id", "last_reminder_sent_at")


def mark_reminders_sent_sql(as_of: dt.date, now: dt.datetime) -> str:
    return f"""
SELECT i.schedule_id,
       CASE WHEN i.schedule_id IN (SELECT schedule_id FROM ({reminder_outbox_sql(as_of)}))
            THEN TIMESTAMPTZ '{now.isoformat()}' ELSE i.last_reminder_sent_at END
         AS last_reminder_sent_at
FROM (SELECT DISTINCT ON (schedule_id) * FROM instalments) i
"""


def birthday_outbox(db: Ledger, as_of: dt.date, sender: str) -> DataFrame:
    """Birthday greetings for buyers with an email born on `as_of`'s month and
    day (29 February only matches on 29 February)."""
    c = db.buyers.filter(F.col("email").isNotNull() & (F.col("email") != "")
                         & (F.month("dob") == as_of.month) & (F.dayofmonth("dob") == as_of.day))
    body = F.concat(F.lit("Dear "), F.coalesce(F.col("client_name"), F.lit("")),
                    F.lit(",\n\nWishing you a very Happy Birthday! 🎉\n\nWarm regards,\n"),
                    F.lit(sender), F.lit(" Team"))
    return c.select("client_id", "email", F.lit("Happy Birthday from Our Team!").alias("subject"),
                    body.alias("body"))


def birthday_outbox_sql(as_of: dt.date, sender: str) -> str:
    return f"""
SELECT client_id, email, 'Happy Birthday from Our Team!' AS subject,
       'Dear ' || coalesce(client_name, '') || ',' || chr(10) || chr(10)
       || 'Wishing you a very Happy Birthday! 🎉' || chr(10) || chr(10) || 'Warm regards,'
       || chr(10) || '{sender}' || ' Team' AS body
FROM buyers
WHERE email IS NOT NULL AND email <> '' AND month(dob) = {as_of.month} AND day(dob) = {as_of.day}
"""
