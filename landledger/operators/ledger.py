"""The ledger: instalment plans, first-in-first-out allocation, paid totals and
the booking / agreement / unit lifecycle.

The stored procedures these rules come from work one row at a time. Here each
rule is a whole-table job: plans are expanded with array functions beside a
broadcast template table, FIFO is an overlap join of running-total intervals,
and status changes are joins of key sets against the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.joins import broadcast_if_small
from landledger.functions.lineage import stage
from landledger.functions.money import MONEY, MONEY_SUM
from landledger.functions.running import (
    CHUNK, chunked_running_total, first_reaching, spread_to_chunks,
)
from landledger.sources.tables import Ledger

OPEN_STATUSES = ("Pending", "Partially Paid")
DEFAULT_THRESHOLD_PERCENT = 20


# --- plan templates ----------------------------------------------------------

def template_rows(db: Ledger) -> DataFrame:
    """Plan template rows with identical repeats counted once."""
    return db.plan_templates.dropDuplicates()


def template_checks(db: Ledger) -> DataFrame:
    """Per template name: its error, or NULL when the template is usable.

    'percent_sum' when the percentages do not add up to exactly 100.00,
    'instalment_range' when an instalment number lies outside 1 to 15."""
    stats = (template_rows(db).groupBy("template_name")
             .agg(F.sum("percentage").alias("pct"),
                  F.min("instalment_no").alias("lo"), F.max("instalment_no").alias("hi")))
    error = (F.when(F.col("pct") != F.lit(100).cast("decimal(5,2)"), F.lit("percent_sum"))
             .when((F.col("lo") < 1) | (F.col("hi") > 15), F.lit("instalment_range")))
    return stats.select("template_name", error.alias("template_error"))


def validate_templates(db: Ledger) -> DataFrame:
    """Bookings naming a plan template that is unknown, does not sum to 100
    or has instalments outside 1 to 15. Blank names mean no template."""
    checks = broadcast_if_small(template_checks(db))
    named = db.bookings.filter(F.trim(F.col("schedule_template")) != "")
    j = named.join(checks, named.schedule_template == checks.template_name, "left")
    error = (F.when(F.col("template_name").isNull(), F.lit("unknown_template"))
             .otherwise(F.col("template_error")))
    return (j.select("booking_id", "booking_code", "schedule_template", error.alias("error"))
            .filter(F.col("error").isNotNull()))


VALIDATE_TEMPLATES_SQL = """
WITH t AS (SELECT DISTINCT * FROM plan_templates),
s AS (SELECT template_name,
             CASE WHEN sum(percentage) <> 100.00 THEN 'percent_sum'
                  WHEN min(instalment_no) < 1 OR max(instalment_no) > 15 THEN 'instalment_range'
             END AS err
      FROM t GROUP BY template_name)
SELECT b.booking_id, b.booking_code, b.schedule_template,
       CASE WHEN s.template_name IS NULL THEN 'unknown_template' ELSE s.err END AS error
FROM bookings b LEFT JOIN s ON s.template_name = b.schedule_template
WHERE trim(b.schedule_template) <> ''
  AND (s.template_name IS NULL OR s.err IS NOT NULL)
"""


def usable_plans(db: Ledger) -> DataFrame:
    """One row per usable template: its instalments as a sorted array.

    Templates are tiny (at most 15 instalments each), so the array per
    template is bounded and the table is broadcast to the bookings."""
    ok = template_checks(db).filter(F.col("template_error").isNull()).select("template_name")
    rows = template_rows(db).join(ok, "template_name", "left_semi")
    return (rows.groupBy("template_name")
            .agg(F.sort_array(F.collect_list(F.struct("instalment_no", "milestone_name",
                                                      "percentage"))).alias("plan"),
                 F.max("instalment_no").alias("last_no")))


def expand_plans(bookings: DataFrame, plans: DataFrame) -> DataFrame:
    """Instalments of each booking from its template's plan.

    Each share is round(price * percentage / 100, 2) half away from zero; the
    highest instalment takes the price less all other shares, so a plan sums
    exactly to the price. Computed with array functions on the booking row,
    so no shuffle by booking is needed."""
    j = bookings.join(broadcast_if_small(plans),
                      bookings.schedule_template == plans.template_name)
    shares = F.transform("plan", lambda x: F.struct(
        x["instalment_no"].alias("instalment_no"),
        x["milestone_name"].alias("milestone_name"),
        F.round(F.col("booking_price") * x["percentage"] / F.lit(100), 2)
        .cast(MONEY_SUM).alias("share")))
    others = F.aggregate(
        F.filter("shares", lambda x: x["instalment_no"] != F.col("last_no")),
        F.lit(0).cast(MONEY_SUM), lambda acc, x: (acc + x["share"]).cast(MONEY_SUM))
    k = (j.withColumn("shares", shares).withColumn("others", others)
         .select("booking_id", "booking_price", "last_no", "others",
                 F.inline("shares")))
    due = (F.when(F.col("instalment_no") == F.col("last_no"),
                  F.col("booking_price") - F.col("others"))
           .otherwise(F.col("share")).cast(MONEY))
    return k.select(
        (F.col("booking_id") * 100 + F.col("instalment_no")).alias("schedule_id"),
        "booking_id", "instalment_no", "milestone_name", due.alias("due_amount"),
        F.lit(None).cast("date").alias("due_date"), F.lit("Pending").alias("status"))


def generate_schedules(db: Ledger) -> DataFrame:
    """Instalments for every booking naming a usable plan template."""
    return expand_plans(db.bookings.select("booking_id", "booking_price", "schedule_template"),
                        usable_plans(db))


GENERATE_SCHEDULES_SQL = """
WITH t AS (SELECT DISTINCT * FROM plan_templates),
ok AS (SELECT template_name, max(instalment_no) AS last_no FROM t GROUP BY template_name
       HAVING sum(percentage) = 100.00 AND min(instalment_no) >= 1 AND max(instalment_no) <= 15),
x AS (SELECT b.booking_id, b.booking_price, t.instalment_no, t.milestone_name, ok.last_no,
             round(b.booking_price * t.percentage * 0.01, 2) AS share
      FROM bookings b JOIN ok ON ok.template_name = b.schedule_template
      JOIN t ON t.template_name = ok.template_name)
SELECT booking_id * 100 + instalment_no AS schedule_id, booking_id, instalment_no,
       milestone_name,
       CAST(CASE WHEN instalment_no = last_no
                 THEN booking_price - (sum(share) OVER (PARTITION BY booking_id) - share)
                 ELSE share END AS DECIMAL(12,2)) AS due_amount,
       CAST(NULL AS DATE) AS due_date, 'Pending' AS status
FROM x
"""


# --- first-in-first-out allocation ------------------------------------------

def open_instalments(db: Ledger, include_overdue: bool = False) -> DataFrame:
    """Distinct instalments that can still receive money, with positive dues."""
    statuses = OPEN_STATUSES + (("Overdue",) if include_overdue else ())
    return (db.once("instalments", F.col("status").isin(*statuses) & (F.col("due_amount") > 0))
            .select("schedule_id", "booking_id", "instalment_no", "due_date", "due_amount"))


def allocate_fifo(db: Ledger, include_overdue: bool = False) -> DataFrame:
    """Apply each receipt without a named instalment, in payment_id order, to
    its booking's open instalments in (instalment_no, due_date, schedule_id)
    order; any excess stays unallocated.

    Both sides become intervals on the booking's money line: a receipt covers
    [total before it, total after it) of the booking's receipts, an instalment
    [dues before it, dues up to it). A receipt pays an instalment exactly the
    overlap of the two intervals, which is what a sequential loop gives. The
    receipt intervals come from a chunked running total and the join runs on
    (booking, chunk), so a bulk booking with very many receipts is spread
    over many tasks; only the instalments overlapping a chunk meet it.
    """
    eligible = F.col("schedule_id").isNull() & (F.col("amount") > 0)
    return overlap_allocations(fifo_receipts(db.once("receipts", eligible)),
                               instalment_intervals(db, include_overdue))


def fifo_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts that FIFO allocates: no named instalment, positive amount."""
    return (receipts.filter(F.col("schedule_id").isNull() & (F.col("amount") > 0))
            .select("payment_id", "booking_id", "amount"))


def instalment_intervals(db: Ledger, include_overdue: bool = False) -> DataFrame:
    """Open instalments as [s_lo, s_hi) on their booking's money line."""
    return money_line(open_instalments(db, include_overdue))


def money_line(dues: DataFrame) -> DataFrame:
    """Instalments that take `due_amount` each as [s_lo, s_hi) on their booking's money line.

    A booking has at most a hundred instalments (schedule ids are
    booking_id * 100 + instalment_no), so the window per booking is small."""
    order = (Window.partitionBy("booking_id")
             .orderBy("instalment_no", F.asc_nulls_last("due_date"), "schedule_id")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (dues
            .withColumn("s_hi", F.sum("due_amount").over(order).cast(MONEY_SUM))
            .withColumn("s_lo", (F.col("s_hi") - F.col("due_amount")).cast(MONEY_SUM))
            .select("booking_id", "schedule_id", "s_lo", "s_hi"))


def overlap_allocations(pay: DataFrame, inst: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Allocations of receipts `pay` (payment_id, booking_id, amount) to the
    instalment intervals `inst`; `base` (booking_id, base) is money already
    allocated to each booking by earlier receipts."""
    pay, chunks = chunked_running_total(pay, "booking_id", "payment_id", "amount",
                                        out="p_hi", base=base)
    pay = pay.withColumn("p_lo", (F.col("p_hi") - F.col("amount")).cast(MONEY_SUM))
    # Chunks that start past all of a booking's dues allocate nothing, so a
    # long-paid-off bulk booking keeps only its first chunks here.
    dues = inst.groupBy("booking_id").agg(F.max("s_hi").alias("_due_total"))
    live = (chunks.join(dues, "booking_id")
            .filter(F.col("chunk_lo") < F.col("_due_total")).drop("_due_total"))
    # Instalments copied to every receipt chunk of the booking they overlap.
    per_chunk = (live.join(inst, "booking_id")
                 .filter((F.col("s_lo") < F.col("chunk_hi")) & (F.col("chunk_lo") < F.col("s_hi")))
                 .select("booking_id", CHUNK, "schedule_id", "s_lo", "s_hi"))
    j = (pay.join(per_chunk, ["booking_id", CHUNK])
         .filter((F.col("p_lo") < F.col("s_hi")) & (F.col("s_lo") < F.col("p_hi"))))
    amount = (F.least("p_hi", "s_hi") - F.greatest("p_lo", "s_lo")).cast(MONEY)
    return (j.select("payment_id", "booking_id", "schedule_id", amount.alias("allocated_amount"))
            .filter(F.col("allocated_amount") > 0))


def new_receipts(db: Ledger) -> DataFrame:
    """Receipts that arrived after the last posting and have no allocation yet;
    all receipts where nothing was ever posted."""
    last = db.allocations.agg(F.unix_micros(F.max("created_at"))).first()[0]
    later = None if last is None else F.col("created_at") > F.timestamp_micros(F.lit(last))
    return db.once("receipts", later).join(db.allocations.select("payment_id"), "payment_id", "left_anti")


def allocate_new(db: Ledger, receipts: DataFrame) -> DataFrame:
    """Apply `receipts` first-in-first-out to what posted allocations left open.

    An instalment takes its due less everything posted to it. `schedule_status`
    is its status once these allocations are posted too."""
    open_now = open_instalments(db).join(receipts.select("booking_id"), "booking_id", "left_semi")
    posted = allocated_per_schedule(db.allocations.join(open_now.select("schedule_id"), "schedule_id", "left_semi"))
    room = (open_now.join(posted, "schedule_id", "left")
            .withColumn("due_amount", (F.col("due_amount") - F.coalesce("allocated", F.lit(0))).cast(MONEY_SUM))
            .drop("allocated").where("due_amount > 0"))
    made = overlap_allocations(fifo_receipts(receipts), money_line(room))
    filled = (allocated_per_schedule(made).join(room.select("schedule_id", "due_amount"), "schedule_id")
              .select("schedule_id", F.when(F.col("allocated") >= F.col("due_amount"), "Paid")
                      .otherwise("Partially Paid").alias("schedule_status")))
    return made.join(filled, "schedule_id").select(
        "payment_id", "booking_id", "schedule_id", "allocated_amount", "schedule_status")


def allocated_per_schedule(allocations: DataFrame) -> DataFrame:
    return (allocations.groupBy("schedule_id")
            .agg(F.sum("allocated_amount").cast(MONEY_SUM).alias("allocated")))


def settle_schedules(db: Ledger, allocations: DataFrame | None = None) -> DataFrame:
    """Instalment statuses after allocation: an open instalment that received
    money is Paid when fully covered, else Partially Paid; others keep theirs."""
    alloc = allocations if allocations is not None else allocate_fifo(db)
    inst = db.once("instalments").select("schedule_id", "booking_id", "due_amount", "status")
    j = inst.join(allocated_per_schedule(alloc), "schedule_id", "left")
    allocated = F.coalesce(F.col("allocated"), F.lit(0)).cast(MONEY_SUM)
    status = (F.when(F.col("status").isin(*OPEN_STATUSES) & (allocated > 0),
                     F.when(allocated == F.col("due_amount"), F.lit("Paid"))
                     .otherwise(F.lit("Partially Paid")))
              .otherwise(F.col("status")))
    return j.select("schedule_id", "booking_id", allocated.alias("allocated"), status.alias("status"))


def refresh_total_paid(db: Ledger) -> DataFrame:
    """Each booking's paid total: the sum of all its distinct receipts."""
    rec = (db.once("receipts").groupBy("booking_id")
           .agg(F.sum("amount").cast(MONEY_SUM).alias("received")))
    return (db.bookings.select("booking_id").join(rec, "booking_id", "left")
            .select("booking_id", F.coalesce(F.col("received"), F.lit(0))
                    .cast(MONEY_SUM).alias("total_paid")))


REFRESH_TOTAL_PAID_SQL = """
SELECT b.booking_id, CAST(coalesce(r.s, 0) AS DECIMAL(22,2)) AS total_paid
FROM bookings b LEFT JOIN (SELECT booking_id, sum(amount) AS s
                           FROM (SELECT DISTINCT ON (payment_id) * FROM receipts)
                           GROUP BY booking_id) r ON r.booking_id = b.booking_id
"""


# --- agreements and completion ----------------------------------------------

def _receipt_running_totals(db: Ledger) -> tuple[DataFrame, DataFrame]:
    # The same columns everywhere, so jobs needing several of these steps
    # share one computation (Spark reuses identical exchanges in a plan).
    rec = db.once("receipts").select("payment_id", "booking_id", "amount", "created_at")
    return chunked_running_total(rec, "booking_id", "payment_id", "amount", out="running")


def agreement_threshold() -> F.Column:
    """The amount at which a booking qualifies for an agreement."""
    pct = F.coalesce(F.col("agreement_threshold_percent"),
                     F.lit(DEFAULT_THRESHOLD_PERCENT).cast("decimal(5,2)"))
    derived = F.round(F.col("booking_price") * pct / F.lit(100), 2).cast(MONEY)
    return F.coalesce(F.col("agreement_threshold_amount"), derived)


def create_agreements(db: Ledger) -> DataFrame:
    """Pending agreements for bookings whose running paid total first reaches
    the agreement threshold, when the booking has no agreement at all."""
    rows, chunks = _receipt_running_totals(db)
    free = db.bookings.join(db.agreements.select("booking_id"), "booking_id", "left_anti")
    limits = free.select("booking_id", agreement_threshold().alias("threshold"))
    first = first_reaching(rows, chunks, limits, "booking_id", "payment_id", "running",
                           "threshold", "trigger_payment_id")
    return (free.select("booking_id", "client_id", "unit_id").join(first, "booking_id")
            .select("booking_id", "client_id", "unit_id", "trigger_payment_id",
                    F.lit("Pending").alias("agreement_status"),
                    F.lit("Agreement Pending").alias("booking_status"),
                    F.lit("Ready for Agreement").alias("unit_status")))


CREATE_AGREEMENTS_SQL = """
WITH r AS (SELECT payment_id, booking_id,
                  sum(amount) OVER (PARTITION BY booking_id ORDER BY payment_id) AS running
           FROM (SELECT DISTINCT ON (payment_id) * FROM receipts)),
b AS (SELECT booking_id, client_id, unit_id,
             coalesce(agreement_threshold_amount,
                      CAST(round(booking_price * coalesce(agreement_threshold_percent, 20) * 0.01, 2)
                           AS DECIMAL(12,2))) AS threshold
      FROM bookings WHERE booking_id NOT IN (SELECT booking_id FROM agreements))
SELECT b.booking_id, b.client_id, b.unit_id, min(r.payment_id) AS trigger_payment_id,
       'Pending' AS agreement_status, 'Agreement Pending' AS booking_status,
       'Ready for Agreement' AS unit_status
FROM b JOIN r ON r.booking_id = b.booking_id AND r.running >= b.threshold
GROUP BY b.booking_id, b.client_id, b.unit_id
"""


def complete_bookings(db: Ledger) -> DataFrame:
    """Bookings whose running paid total reaches the price after a receipt."""
    rows, chunks = _receipt_running_totals(db)
    limits = db.bookings.select("booking_id", F.col("booking_price").alias("threshold"))
    first = first_reaching(rows, chunks, limits, "booking_id", "payment_id", "running",
                           "threshold", "completing_payment_id")
    return (db.bookings.select("booking_id", "unit_id").join(first, "booking_id")
            .select("booking_id", "unit_id", "completing_payment_id",
                    F.lit("Completed").alias("booking_status"),
                    F.lit("Sold").alias("unit_status")))


COMPLETE_BOOKINGS_SQL = """
WITH r AS (SELECT payment_id, booking_id,
                  sum(amount) OVER (PARTITION BY booking_id ORDER BY payment_id) AS running
           FROM (SELECT DISTINCT ON (payment_id) * FROM receipts))
SELECT b.booking_id, b.unit_id, min(r.payment_id) AS completing_payment_id,
       'Completed' AS booking_status, 'Sold' AS unit_status
FROM bookings b JOIN r ON r.booking_id = b.booking_id AND r.running >= b.booking_price
GROUP BY b.booking_id, b.unit_id
"""


# --- staff status changes ---------------------------------------------------

def _status_events(db: Ledger, entity: str, status: str) -> DataFrame:
    return (db.once("status_events")
            .filter((F.col("entity") == entity) & (F.col("new_status") == status))
            .select(F.col("entity_id"), "event_time"))


def sign_agreements(db: Ledger) -> DataFrame:
    """Agreements signed (set to Done): the agreement becomes Done and its
    booking and unit move to Payment Collection, whatever they were."""
    ev = (_status_events(db, "agreement", "Done").groupBy("entity_id")
          .agg(F.min("event_time").alias("signed_at"))
          .withColumnRenamed("entity_id", "agreement_id"))
    a = db.agreements.select("agreement_id", "booking_id").dropDuplicates(["agreement_id"])
    b = db.bookings.select("booking_id", "unit_id")
    return (ev.join(a, "agreement_id").join(b, "booking_id", "left")
            .select("agreement_id", "booking_id", "unit_id", "signed_at",
                    F.lit("Done").alias("agreement_status"),
                    F.lit("Payment Collection").alias("booking_status"),
                    F.lit("Payment Collection").alias("unit_status")))


SIGN_AGREEMENTS_SQL = """
WITH e AS (SELECT entity_id AS agreement_id, min(event_time) AS signed_at
           FROM status_events WHERE entity = 'agreement' AND new_status = 'Done'
           GROUP BY entity_id),
a AS (SELECT DISTINCT ON (agreement_id) agreement_id, booking_id FROM agreements)
SELECT e.agreement_id, a.booking_id, b.unit_id, e.signed_at, 'Done' AS agreement_status,
       'Payment Collection' AS booking_status, 'Payment Collection' AS unit_status
FROM e JOIN a ON a.agreement_id = e.agreement_id
LEFT JOIN bookings b ON b.booking_id = a.booking_id
"""


def _cancellation_effects(db: Ledger, cancelled: DataFrame) -> DataFrame:
    """Effects of cancelling the bookings in `cancelled` (booking_id, cancelled_at)."""
    b = db.bookings.select("booking_id", "unit_id", "total_paid")
    agreements = (db.agreements.groupBy("booking_id")
                  .agg(F.countDistinct("agreement_id").alias("agreements_cancelled")))
    instalments = (db.table("instalments").groupBy("booking_id")
                   .agg(F.countDistinct("schedule_id").alias("instalments_cancelled")))
    return (cancelled.join(b, "booking_id")
            .join(agreements, "booking_id", "left").join(instalments, "booking_id", "left")
            .select("booking_id", "unit_id", "cancelled_at",
                    F.lit("Available").alias("unit_status"),
                    F.coalesce("agreements_cancelled", F.lit(0)).alias("agreements_cancelled"),
                    F.coalesce("instalments_cancelled", F.lit(0)).alias("instalments_cancelled"),
                    "total_paid"))


def cancel_bookings(db: Ledger) -> DataFrame:
    """Bookings cancelled by staff: the unit is freed, the agreement and every
    instalment (Paid ones too) are cancelled; receipts and the paid total stay."""
    ev = (_status_events(db, "booking", "Cancelled").groupBy("entity_id")
          .agg(F.min("event_time").alias("cancelled_at"))
          .withColumnRenamed("entity_id", "booking_id"))
    return _cancellation_effects(db, ev)


_CANCEL_EFFECTS_SQL = """
SELECT c.booking_id, b.unit_id, c.cancelled_at, 'Available' AS unit_status,
       coalesce(a.n, 0) AS agreements_cancelled, coalesce(i.n, 0) AS instalments_cancelled,
       b.total_paid
FROM c JOIN bookings b ON b.booking_id = c.booking_id
LEFT JOIN (SELECT booking_id, count(DISTINCT agreement_id) AS n FROM agreements
           GROUP BY booking_id) a ON a.booking_id = c.booking_id
LEFT JOIN (SELECT booking_id, count(DISTINCT schedule_id) AS n FROM instalments
           GROUP BY booking_id) i ON i.booking_id = c.booking_id
"""

CANCEL_BOOKINGS_SQL = """
WITH c AS (SELECT entity_id AS booking_id, min(event_time) AS cancelled_at
           FROM status_events WHERE entity = 'booking' AND new_status = 'Cancelled'
           GROUP BY entity_id)
""" + _CANCEL_EFFECTS_SQL


def cancel_agreements(db: Ledger) -> DataFrame:
    """Agreements cancelled by staff cancel their booking, with the same end
    state as a booking cancellation."""
    ev = _status_events(db, "agreement", "Cancelled").withColumnRenamed("entity_id", "agreement_id")
    a = db.agreements.select("agreement_id", "booking_id").dropDuplicates()
    per_booking = (ev.join(a, "agreement_id").groupBy("booking_id")
                   .agg(F.min("event_time").alias("cancelled_at")))
    return _cancellation_effects(db, per_booking)


CANCEL_AGREEMENTS_SQL = """
WITH c AS (SELECT a.booking_id, min(e.event_time) AS cancelled_at
           FROM status_events e JOIN (SELECT DISTINCT agreement_id, booking_id FROM agreements) a
             ON a.agreement_id = e.entity_id
           WHERE e.entity = 'agreement' AND e.new_status = 'Cancelled'
           GROUP BY a.booking_id)
""" + _CANCEL_EFFECTS_SQL


def mark_overdue(db: Ledger, as_of: dt.date) -> DataFrame:
    """Open instalments due before `as_of` become Overdue; NULL dates never do."""
    inst = db.once("instalments")
    late = F.col("status").isin(*OPEN_STATUSES) & (F.col("due_date") < F.lit(as_of))
    return inst.select("schedule_id",
                       F.when(late, F.lit("Overdue")).otherwise(F.col("status")).alias("status"))


def mark_overdue_sql(as_of: dt.date) -> str:
    return f"""
SELECT schedule_id,
       CASE WHEN status IN ('Pending', 'Partially Paid') AND due_date < DATE '{as_of}'
            THEN 'Overdue' ELSE status END AS status
FROM (SELECT DISTINCT ON (schedule_id) * FROM instalments)
"""


def hold_units(db: Ledger, since: dt.datetime) -> DataFrame:
    """Units that received a booking created at or after `since` go on Hold,
    with no availability test; other units keep their status."""
    new_units = (db.bookings.filter(F.col("created_at") >= F.lit(since))
                 .select("unit_id").distinct().withColumn("_new", F.lit(True)))
    u = db.units.select("unit_id", "status").dropDuplicates(["unit_id"])
    return (u.join(new_units, "unit_id", "left")
            .select("unit_id", F.when(F.col("_new"), F.lit("Hold"))
                    .otherwise(F.col("status")).alias("status")))


def hold_units_sql(since: dt.datetime) -> str:
    return f"""
SELECT u.unit_id,
       CASE WHEN u.unit_id IN (SELECT unit_id FROM bookings
                               WHERE created_at >= TIMESTAMPTZ '{since.isoformat()}')
            THEN 'Hold' ELSE u.status END AS status
FROM (SELECT DISTINCT ON (unit_id) unit_id, status FROM units) u
"""


# --- views over the allocation ---------------------------------------------

def schedule_outstanding(db: Ledger, allocations: DataFrame | None = None) -> DataFrame:
    """Per open instalment: due, allocated first-in-first-out, outstanding and
    the settled status."""
    alloc = allocations if allocations is not None else allocate_fifo(db)
    inst = (db.once("instalments", F.col("status").isin(*OPEN_STATUSES))
            .select("schedule_id", "booking_id", "instalment_no", "due_date", "due_amount"))
    allocated = F.coalesce(F.col("allocated"), F.lit(0)).cast(MONEY_SUM)
    j = inst.join(allocated_per_schedule(alloc), "schedule_id", "left").withColumn("allocated", allocated)
    status = (F.when(F.col("allocated") > 0,
                     F.when(F.col("allocated") == F.col("due_amount"), F.lit("Paid"))
                     .otherwise(F.lit("Partially Paid")))
              .otherwise(F.lit(None)))
    return (j.join(db.once("instalments").select("schedule_id", F.col("status").alias("stored")),
                   "schedule_id")
            .select("schedule_id", "booking_id", "instalment_no", "due_date", "due_amount",
                    "allocated", (F.col("due_amount") - F.col("allocated")).alias("outstanding"),
                    F.coalesce(status, F.col("stored")).alias("status")))


def unallocated_excess(db: Ledger, allocations: DataFrame | None = None) -> DataFrame:
    """Per booking: money received that no instalment absorbed."""
    alloc = allocations if allocations is not None else allocate_fifo(db)
    per_booking = (alloc.groupBy("booking_id")
                   .agg(F.sum("allocated_amount").cast(MONEY_SUM).alias("allocated")))
    j = (refresh_total_paid(db).withColumnRenamed("total_paid", "received")
         .join(per_booking, "booking_id", "left")
         .withColumn("allocated", F.coalesce(F.col("allocated"), F.lit(0)).cast(MONEY_SUM))
         .withColumn("unallocated", F.col("received") - F.col("allocated"))
         .filter(F.col("unallocated") != 0))
    return (j.join(db.bookings.select("booking_id", "booking_code"), "booking_id")
            .select("booking_id", "booking_code", "received", "allocated", "unallocated"))


def overdue_exposure(db: Ledger, as_of: dt.date,
                     allocations: DataFrame | None = None) -> DataFrame:
    """Per project as of a date: overdue instalments, their dues and the part
    still outstanding after first-in-first-out allocation."""
    alloc = allocations if allocations is not None else allocate_fifo(db)
    overdue = (mark_overdue(db, as_of).filter(F.col("status") == "Overdue")
               .join(db.once("instalments").select("schedule_id", "booking_id", "due_amount"),
                     "schedule_id"))
    j = (overdue.join(db.bookings.select("booking_id", "project_id"), "booking_id")
         .join(allocated_per_schedule(alloc), "schedule_id", "left")
         .withColumn("allocated", F.coalesce(F.col("allocated"), F.lit(0))))
    return (j.groupBy("project_id")
            .agg(F.count("*").alias("overdue_count"),
                 F.sum("due_amount").cast(MONEY_SUM).alias("overdue_due"),
                 F.sum(F.col("due_amount") - F.col("allocated")).cast("decimal(23,2)")
                 .alias("overdue_outstanding")))


# --- statements of the allocation in SQL -------------------------------------

def allocate_fifo_sql(receipts: str = "receipts") -> str:
    """FIFO allocation in SQL over the receipts relation `receipts`."""
    return f"""
WITH p AS (
  SELECT payment_id, booking_id, amount,
         sum(amount) OVER (PARTITION BY booking_id ORDER BY payment_id) AS p_hi
  FROM (SELECT DISTINCT ON (payment_id) * FROM {receipts})
  WHERE schedule_id IS NULL AND amount > 0),
s AS (
  SELECT schedule_id, booking_id, due_amount,
         sum(due_amount) OVER (PARTITION BY booking_id
                               ORDER BY instalment_no, due_date NULLS LAST, schedule_id) AS s_hi
  FROM (SELECT DISTINCT ON (schedule_id) * FROM instalments)
  WHERE status IN ('Pending', 'Partially Paid') AND due_amount > 0)
SELECT p.payment_id, p.booking_id, s.schedule_id,
       CAST(least(p.p_hi, s.s_hi) - greatest(p.p_hi - p.amount, s.s_hi - s.due_amount)
            AS DECIMAL(12,2)) AS allocated_amount
FROM p JOIN s ON s.booking_id = p.booking_id
 AND p.p_hi - p.amount < s.s_hi AND s.s_hi - s.due_amount < p.p_hi
"""


ALLOCATE_FIFO_SQL = allocate_fifo_sql()

SETTLE_SCHEDULES_SQL = f"""
WITH al AS ({ALLOCATE_FIFO_SQL}),
per AS (SELECT schedule_id, sum(allocated_amount) AS allocated FROM al GROUP BY schedule_id),
i AS (SELECT DISTINCT ON (schedule_id) * FROM instalments)
SELECT i.schedule_id, i.booking_id, CAST(coalesce(per.allocated, 0) AS DECIMAL(22,2)) AS allocated,
       CASE WHEN i.status IN ('Pending', 'Partially Paid') AND coalesce(per.allocated, 0) > 0
            THEN CASE WHEN per.allocated = i.due_amount THEN 'Paid' ELSE 'Partially Paid' END
            ELSE i.status END AS status
FROM i LEFT JOIN per ON per.schedule_id = i.schedule_id
"""

SCHEDULE_OUTSTANDING_SQL = f"""
WITH al AS ({ALLOCATE_FIFO_SQL}),
per AS (SELECT schedule_id, sum(allocated_amount) AS allocated FROM al GROUP BY schedule_id),
i AS (SELECT DISTINCT ON (schedule_id) * FROM instalments
      WHERE status IN ('Pending', 'Partially Paid'))
SELECT i.schedule_id, i.booking_id, i.instalment_no, i.due_date, i.due_amount,
       CAST(coalesce(per.allocated, 0) AS DECIMAL(22,2)) AS allocated,
       CAST(i.due_amount - coalesce(per.allocated, 0) AS DECIMAL(23,2)) AS outstanding,
       CASE WHEN coalesce(per.allocated, 0) > 0
            THEN CASE WHEN per.allocated = i.due_amount THEN 'Paid' ELSE 'Partially Paid' END
            ELSE i.status END AS status
FROM i LEFT JOIN per ON per.schedule_id = i.schedule_id
"""

UNALLOCATED_EXCESS_SQL = f"""
WITH al AS ({ALLOCATE_FIFO_SQL}),
per AS (SELECT booking_id, sum(allocated_amount) AS allocated FROM al GROUP BY booking_id),
rec AS (SELECT booking_id, sum(amount) AS received
        FROM (SELECT DISTINCT ON (payment_id) * FROM receipts) GROUP BY booking_id),
x AS (SELECT b.booking_id, b.booking_code,
             CAST(coalesce(rec.received, 0) AS DECIMAL(22,2)) AS received,
             CAST(coalesce(per.allocated, 0) AS DECIMAL(22,2)) AS allocated
      FROM bookings b LEFT JOIN rec ON rec.booking_id = b.booking_id
      LEFT JOIN per ON per.booking_id = b.booking_id)
SELECT booking_id, booking_code, received, allocated,
       CAST(received - allocated AS DECIMAL(23,2)) AS unallocated
FROM x WHERE received <> allocated
"""


def overdue_exposure_sql(as_of: dt.date) -> str:
    return f"""
WITH al AS ({ALLOCATE_FIFO_SQL}),
per AS (SELECT schedule_id, sum(allocated_amount) AS allocated FROM al GROUP BY schedule_id),
i AS (SELECT DISTINCT ON (schedule_id) * FROM instalments),
o AS (SELECT i.* FROM i
      WHERE status = 'Overdue'
         OR (status IN ('Pending', 'Partially Paid') AND due_date < DATE '{as_of}'))
SELECT b.project_id, count(*) AS overdue_count,
       CAST(sum(o.due_amount) AS DECIMAL(22,2)) AS overdue_due,
       CAST(sum(o.due_amount - coalesce(per.allocated, 0)) AS DECIMAL(23,2)) AS overdue_outstanding
FROM o JOIN bookings b ON b.booking_id = o.booking_id
LEFT JOIN per ON per.schedule_id = o.schedule_id
GROUP BY b.project_id
"""


# --- lifecycle replay -----------------------------------------------------------

# Order of events of one instant: receipts, then signings, then cancellations.
STEP_BOOKED, STEP_RECEIPT, STEP_SIGNED, STEP_CANCELLED = range(4)
AFTER_ALL = (1 << 63) - 1


def counting_receipts(db: Ledger) -> DataFrame:
    """Receipts that can change a status: booking_id, _chunk, payment_id, created_at,
    reaches (the running total is at the agreement threshold or above) and pays (at the price)."""
    rows, chunks = _receipt_running_totals(db)
    limits = db.bookings.select("booking_id", agreement_threshold().alias("threshold"), F.col("booking_price").alias("price"))
    return (rows.join(spread_to_chunks(chunks, limits, "booking_id"), ["booking_id", CHUNK])
            .select("booking_id", CHUNK, "payment_id", "created_at", (F.col("running") >= F.col("threshold")).alias("reaches"),
                    (F.col("running") >= F.col("price")).alias("pays")).where("reaches or pays"))


def staff_events(db: Ledger) -> DataFrame:
    """Signings and cancellations with their booking: booking_id, event_time, ref_id, step and
    `names`, whether the event is about an agreement, which then exists."""
    events = db.once("status_events", F.col("new_status").isin("Done", "Cancelled"))
    owners = db.agreements.select("agreement_id", "booking_id").dropDuplicates(["agreement_id"])
    step = F.when(F.col("new_status") == "Done", STEP_SIGNED).otherwise(STEP_CANCELLED).alias("step")
    about = events.where("entity = 'agreement'").join(owners, F.col("entity_id") == F.col("agreement_id"))
    direct = events.where("entity = 'booking' and new_status = 'Cancelled'").withColumn("booking_id", F.col("entity_id"))
    return about.select("booking_id", "event_time", F.col("event_id").alias("ref_id"), step, F.lit(True).alias("names")).unionByName(
        direct.select("booking_id", "event_time", F.col("event_id").alias("ref_id"), step, F.lit(False).alias("names")))


def paid_up_after(counting: DataFrame, marks: DataFrame) -> DataFrame:
    """The first receipt after each mark (booking_id, mark) that pays its booking up.

    A mark is a (created_at, payment_id). Paying receipts can be very many, so a mark meets one
    summary for each chunk of them, then only the rows of the chunk with its answer."""
    place = F.struct("created_at", "payment_id")
    paying = counting.where("pays").withColumn("place", place)
    latest = paying.groupBy("booking_id", CHUNK).agg(F.max("place").alias("latest"))
    chunk = (marks.join(latest, "booking_id").where(F.col("latest") > F.col("mark"))
             .groupBy("booking_id", "mark").agg(F.min(CHUNK).alias(CHUNK)))
    return (chunk.join(paying, ["booking_id", CHUNK]).where(F.col("place") > F.col("mark"))
            .groupBy("booking_id", "mark").agg(F.min("payment_id").alias("payment_id")).select("booking_id", "payment_id").distinct())


def lifecycle_events(db: Ledger) -> DataFrame:
    """Every event that writes a status, with what it does: booking_id, event_time, ref_id, step,
    names (see `staff_events`), creates (an agreement) and pays (the booking up).

    A receipt counts if it creates the agreement, which only the first one at the threshold can and
    only while staff have named none, or if it is the first to pay the booking up since
    another status was written. So a booking has few events however many receipts it has."""
    counting, staff = stage(counting_receipts(db)), stage(staff_events(db))
    first = counting.where("reaches").groupBy("booking_id").agg(F.min(F.struct("created_at", "payment_id")).alias("place"))
    named = staff.where("names").groupBy("booking_id").agg(F.min("event_time").alias("named"))
    creating = (first.join(named, "booking_id", "left").where(F.col("named").isNull() | (F.col("named") >= F.col("place.created_at")))
                .select("booking_id", F.col("place.payment_id").alias("payment_id"), "place", F.lit(True).alias("creates")))

    def mark(at: F.Column, number: F.Column | int) -> F.Column:
        return F.struct(at.cast("timestamp").alias("created_at"), F.lit(number).cast("bigint").alias("payment_id")).alias("mark")

    marks = (db.bookings.select("booking_id", mark(F.lit(None), -1))
             .unionByName(creating.select("booking_id", mark(F.col("place.created_at"), F.col("payment_id") - 1)))
             .unionByName(staff.select("booking_id", mark(F.col("event_time"), AFTER_ALL))))
    counted = (creating.select("booking_id", "payment_id", "creates")
               .join(paid_up_after(counting, marks), ["booking_id", "payment_id"], "full")
               .join(counting.select("booking_id", "payment_id", "created_at", "pays"), ["booking_id", "payment_id"])
               .select("booking_id", F.col("created_at").alias("event_time"), F.col("payment_id").alias("ref_id"),
                       F.lit(STEP_RECEIPT).alias("step"), F.lit(False).alias("names"),
                       F.coalesce("creates", F.lit(False)).alias("creates"), "pays"))
    later = counted.unionByName(staff.withColumns({"creates": F.lit(False), "pays": F.lit(False)}))
    # A booking may have been entered after its first receipt; it still comes first.
    begun = (db.bookings.select("booking_id", "created_at")
             .join(later.groupBy("booking_id").agg(F.min("event_time").alias("first")), "booking_id", "left")
             .select("booking_id", F.least("created_at", "first").alias("event_time"), F.col("booking_id").alias("ref_id"),
                     F.lit(STEP_BOOKED).alias("step"), *(F.lit(False).alias(c) for c in ("names", "creates", "pays"))))
    return later.join(db.bookings.select("booking_id"), "booking_id", "left_semi").unionByName(begun)


def lifecycle_history(db: Ledger) -> DataFrame:
    """`booking_lifecycle` without the units' final statuses, and with `step`."""
    events = lifecycle_events(db)
    upto = (Window.partitionBy("booking_id").orderBy(F.col("step") > STEP_BOOKED, F.asc_nulls_first("event_time"), "step", "ref_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    step = F.col("step")

    def write(booked: str | None, created: str, paid: str | None, signed: str, cancelled: F.Column) -> F.Column:
        of_receipt = F.when(F.col("creates"), created)
        if paid:
            of_receipt = F.when(F.col("pays"), paid).when(F.col("creates"), created)
        return (F.when(step == STEP_BOOKED, F.lit(booked).cast("string")).when(step == STEP_RECEIPT, of_receipt)
                .when(step == STEP_SIGNED, signed).otherwise(cancelled))

    exists = F.max(F.col("creates") | F.col("names")).over(upto)
    written = events.select(
        "booking_id", "event_time", "ref_id", "step", F.row_number().over(upto).alias("event_no"),
        F.when(step == STEP_BOOKED, "booked").when(step == STEP_SIGNED, "agreement_signed").when(step == STEP_CANCELLED, "cancelled")
        .when(F.col("pays"), "fully_paid").otherwise("agreement_threshold_reached").alias("event"),
        write("Holding", "Agreement Pending", "Completed", "Payment Collection", F.lit("Cancelled")).alias("booking_status"),
        write(None, "Pending", None, "Done", F.when(exists, "Cancelled")).alias("agreement_write"),
        write("Hold", "Ready for Agreement", "Sold", "Payment Collection", F.lit("Available")).alias("unit_status"))
    return written.withColumns({
        "agreement_status": F.last("agreement_write", ignorenulls=True).over(upto),
        "is_last": F.col("event_no") == F.count("*").over(Window.partitionBy("booking_id")),
    }).join(db.bookings.select("booking_id", "unit_id"), "booking_id")


def final_unit_statuses(last: DataFrame) -> DataFrame:
    """unit_id and unit_final_status: the latest write among the last events of a unit's bookings."""
    return last.groupBy("unit_id").agg(
        F.max_by("unit_status", F.struct("event_time", "step", "ref_id")).alias("unit_final_status"))


def booking_lifecycle(db: Ledger) -> DataFrame:
    """Booking, agreement and unit status after every event that writes one.

    Events are a booking, receipts in order of arrival (payment_id), agreement signings and
    cancellations, each at its own time; the last write wins. `event_no` counts a booking's
    events and `is_last` marks its final state. A cancellation cancels the agreement if there
    is one. `unit_final_status` is the last write of all bookings of the unit."""
    hist = lifecycle_history(db)
    return hist.join(final_unit_statuses(hist.where("is_last")), "unit_id", "left").select(
        "booking_id", "unit_id", "event_no", "event", "event_time", "ref_id", "booking_status",
        "agreement_status", "unit_status", "is_last", "unit_final_status")


# --- collection ageing ------------------------------------------------------------

AGE_BUCKETS = ((1, 30, "1-30"), (31, 60, "31-60"), (61, 90, "61-90"))
LAST_AGE_BUCKET = "91+"


def collection_ageing(db: Ledger, as_of: dt.date,
                      allocations: DataFrame | None = None) -> DataFrame:
    """Per project and age of debt as of a date: instalments past due
    (Pending, Partially Paid or Overdue, due before `as_of`) that still have
    money outstanding after first-in-first-out allocation, bucketed by days
    past due (1-30, 31-60, 61-90, 91+), with their count and outstanding sum."""
    alloc = allocations if allocations is not None else allocate_fifo(db)
    late = db.once("instalments", F.col("status").isin(*OPEN_STATUSES, "Overdue")
                   & (F.col("due_date") < F.lit(as_of)))
    j = (late.select("schedule_id", "booking_id", "due_date", "due_amount")
         .join(db.bookings.select("booking_id", "project_id"), "booking_id")
         .join(allocated_per_schedule(alloc), "schedule_id", "left")
         .withColumn("outstanding", (F.col("due_amount") - F.coalesce(F.col("allocated"), F.lit(0)))
                     .cast("decimal(23,2)"))
         .filter(F.col("outstanding") > 0)
         .withColumn("days", F.datediff(F.lit(as_of), F.col("due_date"))))
    bucket = F.lit(LAST_AGE_BUCKET)
    for lo, hi, name in reversed(AGE_BUCKETS):
        bucket = F.when(F.col("days").between(lo, hi), F.lit(name)).otherwise(bucket)
    return (j.groupBy("project_id", bucket.alias("age_bucket"))
            .agg(F.count("*").alias("instalment_count"),
                 F.sum("outstanding").cast("decimal(23,2)").alias("outstanding")))


def collection_ageing_sql(as_of: dt.date) -> str:
    cases = " ".join(f"WHEN d BETWEEN {lo} AND {hi} THEN '{name}'" for lo, hi, name in AGE_BUCKETS)
    return f"""
WITH al AS ({ALLOCATE_FIFO_SQL}),
per AS (SELECT schedule_id, sum(allocated_amount) AS allocated FROM al GROUP BY schedule_id),
i AS (SELECT DISTINCT ON (schedule_id) * FROM instalments
      WHERE status IN ('Pending', 'Partially Paid', 'Overdue') AND due_date < DATE '{as_of}'),
x AS (SELECT b.project_id, i.due_amount - coalesce(per.allocated, 0) AS outstanding,
             DATE '{as_of}' - i.due_date AS d
      FROM i JOIN bookings b ON b.booking_id = i.booking_id
      LEFT JOIN per ON per.schedule_id = i.schedule_id)
SELECT project_id, CASE {cases} ELSE '{LAST_AGE_BUCKET}' END AS age_bucket,
       count(*) AS instalment_count, CAST(sum(outstanding) AS DECIMAL(23,2)) AS outstanding
FROM x WHERE outstanding > 0
GROUP BY 1, 2
"""
