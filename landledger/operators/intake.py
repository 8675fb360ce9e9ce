"""Validation of form submissions into buyers, bookings, receipts and plan
templates, plus the bulk staging loads.

Every rule of a row is a column, and the first failing rule wins. A key
(client code, booking code, receipt number) is claimed by the earliest row,
by (edited_at, row_number), that passes every other rule; rows rejected for
another reason never claim it. The earliest claim is found with a min
aggregate per key, which combines map-side, rather than a window per key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.ids import dense_index, next_id
from landledger.functions.joins import broadcast_if_small
from landledger.functions.lineage import stage
from landledger.functions.money import MONEY
from landledger.functions.parse import clean_text
from landledger.operators.ledger import (
    DEFAULT_THRESHOLD_PERCENT, template_checks, template_rows,
)
from landledger.sources.sheets import (
    BOOKING_SHEET, CLIENT_SHEET, PAYMENT_POST_SHEET, PAYMENT_SHEET, TEMPLATE_SHEET,
    clean_booking_cells, clean_client_cells, clean_payment_cells,
    clean_template_cells, route_submissions, ticked, with_cells,
)
from landledger.sources.tables import Ledger


def arrival_order() -> Column:
    """Order in which form rows were entered: edit time, then sheet row."""
    return F.struct("edited_at", "row_number")


def first_rule(*rules: tuple[Column, str]) -> Column:
    """The name of the first rule whose failure condition is true."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for cond, name in rules])


def earliest_claims(rows: DataFrame, key: str, candidate: Column,
                    order: Column | None = None) -> DataFrame:
    """Add `_taken`: true when an earlier candidate row already claimed the key.

    The earliest candidate of a key is the row that gets accepted, so a later
    row with the key is a duplicate, whatever else is wrong with it."""
    marked = (rows.withColumn("_cand", candidate)
              .withColumn("_ord", arrival_order() if order is None else order))
    firsts = (marked.filter("_cand").groupBy(key).agg(F.min("_ord").alias("_first")))
    return (marked.join(firsts, key, "left")
            .withColumn("_taken", F.coalesce(F.col("_first") < F.col("_ord"), F.lit(False)))
            .drop("_cand", "_first"))


def _existing(values: DataFrame, col: str, asked: DataFrame) -> DataFrame:
    """Distinct values of `col` in `values` that also occur in `asked`.

    The form rows asking are far fewer than the stored rows (receipts above
    all), so the stored table is first semi-joined to the asked keys: the
    small side is broadcast when its size allows, and only matching keys are
    shuffled for the distinct."""
    keys = asked.select(col).filter(F.col(col).isNotNull()).distinct()
    return (values.select(col).join(keys, col, "left_semi").distinct()
            .withColumn("_exists", F.lit(True)))


# --- clients -----------------------------------------------------------------

def judge_clients(db: Ledger) -> DataFrame:
    """Cleaned ticked client rows with `rule` (NULL when accepted)."""
    rows = stage(clean_client_cells(ticked(db.sheet_rows, CLIENT_SHEET)))
    existing = _existing(db.buyers.select(clean_text(F.col("client_code")).alias("client_code")),
                         "client_code", rows)
    pre = first_rule((F.col("client_code").isNull(), "missing_code"),
                     (F.col("client_name").isNull(), "missing_name"))
    r = rows.join(existing, "client_code", "left").withColumn("_pre", pre)
    r = earliest_claims(r, "client_code", F.col("_pre").isNull() & F.col("_exists").isNull())
    rule = F.coalesce(F.col("_pre"), F.when(F.col("_exists").isNotNull() | F.col("_taken"), F.lit("duplicate_code")))
    return r.withColumn("rule", rule).withColumn("accepted", F.col("rule").isNull())


def ingest_clients(db: Ledger) -> DataFrame:
    """Ticked client form rows judged into new buyers: code and name are
    required, and a code is accepted once."""
    return judge_clients(db).select("row_number", "client_code", "client_name", "accepted", "rule")


_TICKED = """(SELECT row_number, edited_at, cells FROM sheet_rows
  WHERE sheet_name = '{sheet}' AND json_extract_string(cells, '$.submit') = 'TRUE')"""


def _sql_text(field: str) -> str:
    return (f"nullif(regexp_replace(json_extract_string(cells, '$.{field}'), "
            f"'^\\s+|\\s+$', '', 'g'), '')")


INGEST_CLIENTS_SQL = f"""
WITH r AS (SELECT row_number, edited_at, {_sql_text('client_code')} AS client_code,
                  {_sql_text('client_name')} AS client_name
           FROM {_TICKED.format(sheet='Clients_Responses')}),
x AS (SELECT r.*, CASE WHEN client_code IS NULL THEN 'missing_code'
                       WHEN client_name IS NULL THEN 'missing_name' END AS pre,
             client_code IN (SELECT trim(client_code) FROM buyers) AS known
      FROM r),
f AS (SELECT client_code, min((edited_at, row_number)) AS first FROM x
      WHERE pre IS NULL AND NOT known GROUP BY client_code)
SELECT x.row_number, x.client_code, x.client_name,
       coalesce(x.pre, CASE WHEN x.known OR f.first < (x.edited_at, x.row_number)
                            THEN 'duplicate_code' END) IS NULL AS accepted,
       coalesce(x.pre, CASE WHEN x.known OR f.first < (x.edited_at, x.row_number)
                            THEN 'duplicate_code' END) AS rule
FROM x LEFT JOIN f ON f.client_code = x.client_code
"""


# --- bookings ----------------------------------------------------------------

def client_lookup(db: Ledger, asked: DataFrame | None = None) -> DataFrame:
    """(client_code, client_id, _since) for stored buyers; `_since` NULL means
    the buyer exists before any form row. With `asked`, only its codes."""
    buyers = db.buyers if asked is None else db.buyers.join(
        asked.select("client_code").distinct(), "client_code", "left_semi")
    return (buyers.groupBy("client_code").agg(F.min("client_id").alias("client_id"))
            .withColumn("_since", F.lit(None).cast("struct<edited_at:timestamp,row_number:bigint>")))


def booking_lookup(db: Ledger, asked: DataFrame | None = None) -> DataFrame:
    """(booking_code, booking_id, project_id, _since) for stored bookings,
    the lowest booking_id per code. With `asked`, only its codes."""
    bookings = db.bookings if asked is None else db.bookings.join(
        asked.select("booking_code").distinct(), "booking_code", "left_semi")
    first = (bookings.groupBy("booking_code")
             .agg(F.min_by(F.struct("booking_id", "project_id"), F.col("booking_id")).alias("b")))
    return first.select("booking_code", F.col("b.booking_id").alias("booking_id"),
                        F.col("b.project_id").alias("project_id"),
                        F.lit(None).cast("struct<edited_at:timestamp,row_number:bigint>").alias("_since"))


def _resolve(rows: DataFrame, lookups: list[DataFrame], key: str, values: list[str]) -> DataFrame:
    """Resolve `key` against lookups whose rows exist from `_since` on: the
    lowest id among entries that existed before the row (NULL: always).

    Each lookup is joined by itself. Spark takes a union of lookups for
    partitioned by `key`, and the join fails where that no longer holds at run time."""
    asked = rows.select("row_number", key, F.col("_ord").alias("_at"))
    found = [asked.join(lookup, key)
             .filter(F.col("_since").isNull() | (F.col("_since") < F.col("_at")))
             .select("row_number", *values) for lookup in lookups]
    cand = (reduce(DataFrame.unionByName, found).groupBy("row_number")
            .agg(F.min_by(F.struct(*values), F.col(values[0])).alias("_hit")))
    out = rows.join(cand, "row_number", "left")
    for v in values:
        out = out.withColumn(v, F.col("_hit")[v])
    return out.drop("_hit")


def judge_bookings(db: Ledger, clients: list[DataFrame] | None = None) -> DataFrame:
    """Cleaned ticked booking rows with resolved ids and `rule`.

    `clients` are the client lookups; a run that also appends new buyers passes
    them in with the time from which they exist."""
    rows = stage(clean_booking_cells(ticked(db.sheet_rows, BOOKING_SHEET))
                 .withColumn("_ord", arrival_order()))
    projects = broadcast_if_small(
        db.projects.groupBy("project_name").agg(F.min("project_id").alias("project_id")))
    units = (db.units.groupBy("project_id", "unit_number")
             .agg(F.min("unit_id").alias("unit_id")))
    r = (rows.join(projects, "project_name", "left")
         .join(units, ["project_id", "unit_number"], "left"))
    r = _resolve(r, clients if clients is not None else [client_lookup(db, rows)],
                 "client_code", ["client_id"])
    r = r.join(_existing(db.bookings, "booking_code", rows), "booking_code", "left")
    checks = broadcast_if_small(template_checks(db))
    r = (r.join(checks, r.schedule_template == checks.template_name, "left")
         .withColumn("_bad_template", F.col("schedule_template").isNotNull()
                     & (F.col("template_name").isNull() | F.col("template_error").isNotNull())))
    pre = first_rule((F.col("booking_code").isNull(), "missing_booking_code"),
                     (F.col("client_code").isNull(), "missing_client_code"),
                     (F.coalesce(F.col("booking_price"), F.lit(0)) == 0, "zero_price"),
                     (F.col("project_id").isNull(), "unknown_project"),
                     (F.col("unit_id").isNull(), "unknown_unit"),
                     (F.col("client_id").isNull(), "unknown_client"))
    r = r.withColumn("_pre", pre)
    r = earliest_claims(r, "booking_code", F.col("_pre").isNull() & F.col("_exists").isNull()
                        & ~F.col("_bad_template"))
    rule = F.coalesce(F.col("_pre"),
                      F.when(F.col("_exists").isNotNull() | F.col("_taken"), F.lit("duplicate_code")),
                      F.when(F.col("_bad_template"), F.lit("invalid_template")))
    return r.withColumn("rule", rule).withColumn("accepted", F.col("rule").isNull())


BOOKING_COLUMNS = ["row_number", "booking_code", "project_id", "unit_id", "client_id",
                   "booking_price", "agreement_threshold_amount", "schedule_template",
                   "accepted", "rule"]


def ingest_bookings(db: Ledger) -> DataFrame:
    """Ticked booking form rows judged: required fields, project, unit and
    client lookups, a new booking code and a usable plan template."""
    return judge_bookings(db).select(*BOOKING_COLUMNS)


def _sql_number(field: str, cast: str = "DECIMAL(12,2)") -> str:
    digits = (f"regexp_extract(replace(coalesce(json_extract_string(cells, '$.{field}'), ''), ',', ''), "
              f"'^\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)', 1)")
    value = f"coalesce(TRY_CAST(nullif({digits}, '') AS DECIMAL(38,10)), 0)"
    if cast == "INTEGER":
        return f"TRY_CAST(trunc({value}) AS INTEGER)"
    return f"TRY_CAST(round({value}, 2) AS {cast})"


STORED_CLIENTS_SQL = """(SELECT client_code, client_id, CAST(NULL AS TIMESTAMPTZ) AS since_at,
          CAST(NULL AS BIGINT) AS since_row FROM buyers)"""


def ingest_bookings_sql(clients: str = STORED_CLIENTS_SQL, extra: str = "") -> str:
    """Booking form rows judged in SQL; `clients` lists the buyers a row can
    resolve, each from (since_at, since_row) on (NULL: always)."""
    return f"""
WITH r AS (SELECT row_number, edited_at, {_sql_text('booking_code')} AS booking_code,
                  {_sql_text('project_name')} AS project_name, {_sql_text('unit_number')} AS unit_number,
                  {_sql_text('client_code')} AS client_code,
                  {_sql_number('booking_price')} AS booking_price,
                  {_sql_number('agreement_threshold_amount')} AS agreement_threshold_amount,
                  {_sql_text('schedule_template')} AS schedule_template
           FROM {_TICKED.format(sheet='Bookings_Responses')}),
t AS (SELECT template_name,
             sum(percentage) = 100.00 AND min(instalment_no) >= 1 AND max(instalment_no) <= 15 AS ok
      FROM (SELECT DISTINCT * FROM plan_templates) GROUP BY template_name),
x AS (SELECT r.*, p.project_id, u.unit_id, c.client_id,
             r.booking_code IN (SELECT booking_code FROM bookings) AS known,
             r.schedule_template IS NOT NULL AND coalesce(t.ok, false) = false AS bad_template
      FROM r
      LEFT JOIN (SELECT project_name, min(project_id) AS project_id FROM projects GROUP BY 1) p
        ON p.project_name = r.project_name
      LEFT JOIN (SELECT project_id, unit_number, min(unit_id) AS unit_id FROM units GROUP BY 1, 2) u
        ON u.project_id = p.project_id AND u.unit_number = r.unit_number
      LEFT JOIN (SELECT r.row_number, min(l.client_id) AS client_id
                 FROM r JOIN {clients} l ON l.client_code = r.client_code
                  AND (l.since_at IS NULL OR (l.since_at, l.since_row) < (r.edited_at, r.row_number))
                 GROUP BY r.row_number) c ON c.row_number = r.row_number
      LEFT JOIN t ON t.template_name = r.schedule_template),
y AS (SELECT x.*, CASE WHEN booking_code IS NULL THEN 'missing_booking_code'
                       WHEN client_code IS NULL THEN 'missing_client_code'
                       WHEN booking_price = 0 THEN 'zero_price'
                       WHEN project_id IS NULL THEN 'unknown_project'
                       WHEN unit_id IS NULL THEN 'unknown_unit'
                       WHEN client_id IS NULL THEN 'unknown_client' END AS pre
      FROM x),
f AS (SELECT booking_code, min((edited_at, row_number)) AS first FROM y
      WHERE pre IS NULL AND NOT known AND NOT bad_template GROUP BY booking_code),
z AS (SELECT y.*, coalesce(pre,
          CASE WHEN known OR f.first < (y.edited_at, y.row_number) THEN 'duplicate_code' END,
          CASE WHEN bad_template THEN 'invalid_template' END) AS rule
      FROM y LEFT JOIN f ON f.booking_code = y.booking_code)
SELECT row_number, booking_code, project_id, unit_id, client_id, booking_price,
       agreement_threshold_amount, schedule_template, rule IS NULL AS accepted, rule{extra}
FROM z
"""


INGEST_BOOKINGS_SQL = ingest_bookings_sql()


# --- payments ----------------------------------------------------------------

def judge_payments(db: Ledger, bookings: list[DataFrame] | None = None,
                   rows: DataFrame | None = None) -> DataFrame:
    """Cleaned ticked payment rows with the resolved booking and `rule`.

    `bookings` are the booking lookups (a run that also appends bookings passes
    them in with the time from which they exist); `rows` replaces the cleaned
    form rows, e.g. with a stream's micro-batch."""
    if rows is None:
        rows = clean_payment_cells(ticked(db.sheet_rows, PAYMENT_SHEET))
    rows = stage(rows.withColumn("_ord", arrival_order()))
    return apply_payment_rules(db, _resolve(
        rows, bookings if bookings is not None else [booking_lookup(db, rows)],
        "booking_code", ["booking_id", "project_id"]))


def apply_payment_rules(db: Ledger, rows: DataFrame, unresolved: tuple[tuple[Column, str], ...] = ()) -> DataFrame:
    """`rule` and `accepted` of payment rows whose booking was looked up.

    `unresolved` are rules that say more than `unknown_booking` where it is missing. A
    receipt number is claimed by the first row, by `_ord`, that passes all other rules."""
    r = rows.join(_existing(db.receipts, "receipt_no", rows), "receipt_no", "left")
    amount = F.coalesce(F.col("amount"), F.lit(0))
    pre = first_rule((F.col("booking_code").isNull(), "missing_booking_code"),
                     (F.col("receipt_no").isNull(), "missing_receipt_no"),
                     (F.col("payment_date").isNull(), "missing_payment_date"),
                     (amount == 0, "zero_amount"), *unresolved,
                     (F.col("booking_id").isNull(), "unknown_booking"))
    mismatch = ~(F.col("amount") == F.col("basic_amount") + F.col("gst_amount"))
    mismatch = F.coalesce(mismatch, F.lit(True))
    r = r.withColumn("_pre", pre).withColumn("_mismatch", mismatch)
    r = earliest_claims(r, "receipt_no", F.col("_pre").isNull() & F.col("_exists").isNull()
                        & ~F.col("_mismatch"), order=F.col("_ord"))
    rule = F.coalesce(F.col("_pre"),
                      F.when(F.col("_exists").isNotNull() | F.col("_taken"), F.lit("duplicate_receipt")),
                      F.when(F.col("_mismatch"), F.lit("amount_mismatch")))
    return r.withColumn("rule", rule).withColumn("accepted", F.col("rule").isNull())


PAYMENT_COLUMNS = ["row_number", "booking_code", "receipt_no", "booking_id", "project_id",
                   "payment_date", "amount", "basic_amount", "gst_amount", "accepted", "rule"]


def ingest_payments(db: Ledger) -> DataFrame:
    """Ticked payment form rows judged: required fields, booking lookup, a new
    receipt number and amount equal to basic plus tax."""
    return judge_payments(db).select(*PAYMENT_COLUMNS)


def _sql_date(field: str) -> str:
    t = _sql_text(field)
    return (f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{1,2}}:\\d{{2}}.*)?$') "
            f"THEN TRY_CAST(left({t}, 10) AS DATE) "
            f"WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') "
            f"THEN CAST(TRY_STRPTIME({t}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_matches({t}, '^\\d{{1,2}} [A-Za-z]{{3}} \\d{{4}}$') "
            f"THEN CAST(TRY_STRPTIME({t}, '%d %b %Y') AS DATE) END)")


def payment_cells_sql(source: str) -> str:
    return f"""SELECT row_number, edited_at, {_sql_text('booking_code')} AS booking_code,
       {_sql_number('instalment_no', 'INTEGER')} AS instalment_no,
       {_sql_text('receipt_no')} AS receipt_no, {_sql_date('payment_date')} AS payment_date,
       {_sql_number('amount')} AS amount, {_sql_number('basic_amount')} AS basic_amount,
       {_sql_number('gst_amount')} AS gst_amount, {_sql_text('payment_mode')} AS payment_mode,
       {_sql_text('payment_type')} AS payment_type, {_sql_text('bank_name')} AS bank_name,
       coalesce({_sql_text('remarks')}, '') AS remarks
FROM {source}"""


STORED_BOOKINGS_SQL = """(SELECT booking_code, booking_id, project_id,
          CAST(NULL AS TIMESTAMPTZ) AS since_at, CAST(NULL AS BIGINT) AS since_row FROM bookings)"""


def ingest_payments_sql(bookings: str = STORED_BOOKINGS_SQL, extra: str = "") -> str:
    """Payment form rows judged in SQL; `bookings` lists the bookings a row
    can resolve, each from (since_at, since_row) on (NULL: always)."""
    return f"""
WITH r AS ({payment_cells_sql(_TICKED.format(sheet='Payments_Responses'))}),
x AS (SELECT r.*, b.booking_id, b.project_id,
             r.receipt_no IN (SELECT receipt_no FROM receipts) AS known,
             NOT coalesce(r.amount = r.basic_amount + r.gst_amount, false) AS mismatch,
             CASE WHEN r.booking_code IS NULL THEN 'missing_booking_code'
                  WHEN r.receipt_no IS NULL THEN 'missing_receipt_no'
                  WHEN r.payment_date IS NULL THEN 'missing_payment_date'
                  WHEN r.amount = 0 THEN 'zero_amount'
                  WHEN b.booking_id IS NULL THEN 'unknown_booking' END AS pre
      FROM r LEFT JOIN (SELECT r.row_number, arg_min(l.booking_id, l.booking_id) AS booking_id,
                               arg_min(l.project_id, l.booking_id) AS project_id
                        FROM r JOIN {bookings} l ON l.booking_code = r.booking_code
                         AND (l.since_at IS NULL OR (l.since_at, l.since_row) < (r.edited_at, r.row_number))
                        GROUP BY r.row_number) b ON b.row_number = r.row_number),
f AS (SELECT receipt_no, min((edited_at, row_number)) AS first FROM x
      WHERE pre IS NULL AND NOT known AND NOT mismatch GROUP BY receipt_no),
z AS (SELECT x.*, coalesce(pre,
          CASE WHEN known OR f.first < (x.edited_at, x.row_number) THEN 'duplicate_receipt' END,
          CASE WHEN mismatch THEN 'amount_mismatch' END) AS rule
      FROM x LEFT JOIN f ON f.receipt_no = x.receipt_no)
SELECT row_number, booking_code, receipt_no, booking_id, project_id, payment_date, amount,
       basic_amount, gst_amount, rule IS NULL AS accepted, rule{extra}
FROM z
"""


INGEST_PAYMENTS_SQL = ingest_payments_sql()

CLEAN_SUBMISSIONS_SQL = f"""
SELECT row_number, booking_code,
       instalment_no, receipt_no, payment_date,
       amount, basic_amount, gst_amount, payment_mode, payment_type, bank_name, remarks
FROM ({payment_cells_sql("(SELECT * FROM sheet_rows WHERE sheet_name = 'Payments_Responses')")})
"""


# --- posted payment payloads -------------------------------------------------

_POST_FIELDS = [("project_id", "bigint"), ("booking_id", "bigint"), ("receipt_no", None),
                ("payment_date", "date"), ("amount", MONEY), ("basic_amount", MONEY),
                ("gst_amount", MONEY), ("payment_mode", None), ("payment_type", None),
                ("bank_name", None), ("remarks", None)]


def ingest_payments_json(db: Ledger) -> DataFrame:
    """Posted payment payloads (JSON with ids) as typed payment rows; `valid`
    is false when a present value fails to convert or a required one is
    missing."""
    rows = with_cells(db.sheet_rows.filter(F.col("sheet_name") == PAYMENT_POST_SHEET))
    cols, failures = [], []
    for name, typ in _POST_FIELDS:
        raw = F.col("m")[name]
        if typ is None:
            value = raw
        elif typ == "date":
            value = F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                           F.try_to_date(raw, "yyyy-MM-dd"))
        else:
            value = raw.try_cast(typ)
        cols.append(value.alias(name))
        failures.append(raw.isNotNull() & value.isNull())
    typed = rows.select("row_number", *cols, F.array(*failures).alias("_fail"))
    required = ["project_id", "booking_id", "receipt_no", "payment_date", "amount"]
    valid = ~F.exists("_fail", lambda x: x)
    for name in required:
        valid = valid & F.col(name).isNotNull()
    return typed.withColumn("valid", valid).drop("_fail")


# --- plan templates -------------------------------------------------------------

def import_templates(db: Ledger) -> DataFrame:
    """Template sheet rows (ticked or not), each accepted or rejected with the
    first failing rule; a duplicate of an existing or earlier accepted
    (template_name, instalment_no) is rejected."""
    rows = clean_template_cells(with_cells(db.sheet_rows.filter(F.col("sheet_name") == TEMPLATE_SHEET)))
    existing = (template_rows(db).select("template_name", "instalment_no").distinct()
                .withColumn("_exists", F.lit(True)))
    r = rows.join(existing, ["template_name", "instalment_no"], "left")
    pre = first_rule((F.col("template_name").isNull(), "missing_name"),
                     (F.col("milestone_name").isNull(), "missing_milestone"))
    r = r.withColumn("_pre", pre).withColumn("_key", F.struct("template_name", "instalment_no"))
    r = earliest_claims(r, "_key", F.col("_pre").isNull() & F.col("_exists").isNull(),
                        order=F.col("row_number"))
    rule = F.coalesce(F.col("_pre"), F.when(F.col("_exists").isNotNull() | F.col("_taken"), F.lit("duplicate")))
    return (r.withColumn("rule", rule)
            .select("row_number", "template_name", "instalment_no", "milestone_name",
                    "percentage", F.col("rule").isNull().alias("accepted"), "rule"))


# --- staged loads -------------------------------------------------------------

STAGED_COLUMNS = ["booking_id", "instalment_no", "milestone_name", "due_date", "due_amount",
                  "gst_amount", "status", "last_reminder_sent_at", "remarks", "created_at"]


def load_staged_schedules(db: Ledger, now: dt.datetime) -> DataFrame:
    """Staged instalments resolved to every booking whose code matches after
    trimming and upper-casing both; defaults fill tax, status and time."""
    staged = db.staged_instalments.withColumn("_code", F.upper(F.trim("booking_code")))
    b = db.bookings.select("booking_id", F.upper(F.trim("booking_code")).alias("_code"))
    j = staged.join(b, "_code")
    return j.select(
        "booking_id", "instalment_no", "milestone_name", "due_date", "due_amount",
        F.coalesce(F.col("gst_amount"), F.lit(0).cast(MONEY)).alias("gst_amount"),
        F.coalesce(F.col("status"), F.lit("Pending")).alias("status"),
        "last_reminder_sent_at", "remarks", F.lit(now).alias("created_at"))


def load_staged_schedules_sql(now: dt.datetime) -> str:
    return f"""
SELECT b.booking_id, s.instalment_no, s.milestone_name, s.due_date, s.due_amount,
       coalesce(s.gst_amount, CAST(0 AS DECIMAL(12,2))) AS gst_amount,
       coalesce(s.status, 'Pending') AS status, s.last_reminder_sent_at, s.remarks,
       TIMESTAMPTZ '{now.isoformat()}' AS created_at
FROM staged_instalments s JOIN bookings b ON upper(trim(b.booking_code)) = upper(trim(s.booking_code))
"""


def missing_due_dates(db: Ledger) -> DataFrame:
    """Staged instalments with no due date, unchanged (repeats kept)."""
    return db.staged_instalments.filter(F.col("due_date").isNull())


MISSING_DUE_DATES_SQL = "SELECT * FROM staged_instalments WHERE due_date IS NULL"


def backfill_agreement_units(db: Ledger) -> DataFrame:
    """Each agreement's unit number taken from its booking's unit, keeping the
    stored value where no booking or unit matches."""
    b = db.bookings.select("booking_id", "unit_id")
    u = db.units.select("unit_id", F.col("unit_number").alias("_unit_number"),
                        F.lit(True).alias("_hit"))
    a = db.agreements.select("agreement_id", "booking_id", "unit_number")
    j = a.join(b, "booking_id", "left").join(u, "unit_id", "left")
    new = F.when(F.col("_hit"), F.col("_unit_number")).otherwise(F.col("unit_number"))
    return j.select("agreement_id", "booking_id", new.alias("unit_number"),
                    (~new.eqNullSafe(F.col("unit_number"))).alias("changed"))


BACKFILL_AGREEMENT_UNITS_SQL = """
SELECT a.agreement_id, a.booking_id,
       CASE WHEN u.unit_id IS NOT NULL THEN u.unit_number ELSE a.unit_number END AS unit_number,
       (CASE WHEN u.unit_id IS NOT NULL THEN u.unit_number ELSE a.unit_number END)
         IS DISTINCT FROM a.unit_number AS changed
FROM agreements a LEFT JOIN bookings b ON b.booking_id = a.booking_id
LEFT JOIN units u ON u.unit_id = b.unit_id
"""


# --- appending accepted rows ------------------------------------------------------

def new_bookings(accepted: DataFrame, first_id: int, as_of: dt.date,
                 now: dt.datetime) -> DataFrame:
    """Booking rows for accepted booking form rows, with the table defaults
    and fresh ids from `first_id` on, increasing with (edited_at, row_number)."""
    with_ids = dense_index(accepted, ["edited_at", "row_number"], "booking_id", start=first_id)
    return with_ids.select(
        "booking_id", "booking_code", "project_id", "unit_id", "client_id",
        F.coalesce(F.col("booking_date"), F.lit(as_of)).alias("booking_date"),
        "booking_price",
        F.lit(DEFAULT_THRESHOLD_PERCENT).cast("decimal(5,2)").alias("agreement_threshold_percent"),
        "agreement_threshold_amount",
        F.lit(0).cast(MONEY).alias("total_paid"),
        F.lit("Holding").alias("booking_status"),
        "schedule_template",
        F.lit(0).cast(MONEY).alias("advance_amount"),
        F.lit(now).cast("timestamp").alias("created_at"),
        "booked_by", "remarks")


def append_with_defaults(db: Ledger, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Accepted booking form rows as new bookings rows with defaults filled
    and ids above every existing booking_id."""
    accepted = judge_bookings(db).filter("accepted")
    return new_bookings(accepted, next_id(db.bookings, "booking_id"), as_of, now).drop("booked_by", "remarks")


def new_receipts(accepted: DataFrame, first_id: int, now: dt.datetime,
                 order: tuple[str, ...] = ("edited_at", "row_number")) -> DataFrame:
    """Receipt rows for accepted payment rows, ids from `first_id` on in
    the given order, with no named instalment."""
    with_ids = dense_index(accepted, list(order), "payment_id", start=first_id)
    return with_ids.select(
        "payment_id", "project_id", "booking_id", F.lit(None).cast("bigint").alias("schedule_id"),
        "receipt_no", "payment_date", "amount", "basic_amount", "gst_amount", "payment_mode",
        "payment_type", "bank_name", "remarks", F.lit(now).cast("timestamp").alias("created_at"))


def new_buyers(accepted: DataFrame, first_id: int, now: dt.datetime) -> DataFrame:
    with_ids = dense_index(accepted, ["edited_at", "row_number"], "client_id", start=first_id)
    return with_ids.select(
        "client_id", "client_code", "client_name", "phone", "dob", "email", "profession",
        "address", "id_type", "id_number", F.lit(now).cast("timestamp").alias("created_at"))


# --- write-back to the sheets ------------------------------------------------------

SUCCESS_MESSAGE = "Row inserted successfully"


def intake_report(db: Ledger) -> DataFrame:
    """Outcome of every routed response row: SUCCESS or ERROR, the message,
    and the submit box (cleared only on success; NULL without a submit column)."""
    routed = route_submissions(db.sheet_rows)
    rules = (judge_clients(db).select(F.lit(CLIENT_SHEET).alias("sheet_name"), "row_number", "rule")
             .unionByName(judge_bookings(db).select(F.lit(BOOKING_SHEET).alias("sheet_name"),
                                                    "row_number", "rule"))
             .unionByName(judge_payments(db).select(F.lit(PAYMENT_SHEET).alias("sheet_name"),
                                                    "row_number", "rule")))
    return report_rows(routed, rules)


def report_rows(routed: DataFrame, rules: DataFrame) -> DataFrame:
    j = routed.join(rules, ["sheet_name", "row_number"], "left")
    message = F.coalesce(F.col("error"), F.col("rule"))
    failed = message.isNotNull()
    submit = (F.when(F.col("error") == "Submit column not found", F.lit(None).cast("string"))
              .when(failed, F.lit("TRUE")).otherwise(F.lit("FALSE")))
    return j.select("sheet_name", "row_number", submit.alias("submit"),
                    F.when(failed, F.lit("ERROR")).otherwise(F.lit("SUCCESS")).alias("system_status"),
                    F.coalesce(message, F.lit(SUCCESS_MESSAGE)).alias("system_message"))


# --- bulk staged receipts ------------------------------------------------------------

def staged_key(text: Column) -> Column:
    """Project names and booking codes as staged files are matched: trimmed, in upper case."""
    return F.upper(clean_text(text))


def judge_staged_receipts(db: Ledger) -> DataFrame:
    """Rows of the staged receipt file with the booking that they mean and `rule`.

    Neither key is unique: two projects can share a name, and a code can stand in several
    projects. Name and code are therefore looked up together, and a row that still
    fits several bookings is `ambiguous_booking`, not given to one of them. Blank tax
    counts as none, as in the form. Earlier rows of the file come first."""
    file = stage(db.staged_receipts.withColumns({
        "_name": staged_key(F.col("project_name")), "_code": staged_key(F.col("booking_code")),
        "booking_code": clean_text(F.col("booking_code")), "receipt_no": clean_text(F.col("receipt_no")),
        "basic_amount": F.coalesce("basic_amount", F.lit(0).cast(MONEY)),
        "gst_amount": F.coalesce("gst_amount", F.lit(0).cast(MONEY)), "_ord": F.col("row_number")}))
    named = db.projects.select("project_id", staged_key(F.col("project_name")).alias("_name"))
    coded = (db.bookings.select("booking_id", "project_id", staged_key(F.col("booking_code")).alias("_code"))
             .join(file.select("_code").distinct(), "_code", "left_semi"))
    fits = (coded.join(named, "project_id").groupBy("_name", "_code")
            .agg(F.count("*").alias("_fits"), F.min(F.struct("booking_id", "project_id")).alias("_only")))
    known = named.select("_name").distinct().withColumn("_named", F.lit(True))
    only = F.when(F.col("_fits") == 1, F.col("_only"))
    rows = (file.join(known, "_name", "left").join(fits, ["_name", "_code"], "left")
            .withColumns({"booking_id": only["booking_id"], "project_id": only["project_id"]}))
    return apply_payment_rules(db, rows, (
        (F.col("_name").isNull(), "missing_project"), (F.col("_named").isNull(), "unknown_project"),
        (F.col("_fits") > 1, "ambiguous_booking")))


def load_staged_payments(db: Ledger) -> DataFrame:
    """The staged receipt file judged under the payment form's rules, one row each."""
    return judge_staged_receipts(db).select("project_name", *PAYMENT_COLUMNS)


# --- statements in SQL of the remaining intake jobs -------------------------------

IMPORT_TEMPLATES_SQL = f"""
WITH r AS (SELECT row_number, {_sql_text('template_name')} AS template_name,
                  {_sql_number('instalment_no', 'INTEGER')} AS instalment_no,
                  {_sql_text('milestone_name')} AS milestone_name,
                  {_sql_number('percentage', 'DECIMAL(5,2)')} AS percentage
           FROM sheet_rows WHERE sheet_name = 'Schedule_Templates_Import'),
x AS (SELECT r.*, CASE WHEN template_name IS NULL THEN 'missing_name'
                       WHEN milestone_name IS NULL THEN 'missing_milestone' END AS pre,
             EXISTS (SELECT 1 FROM plan_templates t WHERE t.template_name = r.template_name
                     AND t.instalment_no = r.instalment_no) AS known
      FROM r),
f AS (SELECT template_name, instalment_no, min(row_number) AS first FROM x
      WHERE pre IS NULL AND NOT known GROUP BY 1, 2),
z AS (SELECT x.*, coalesce(pre, CASE WHEN known OR f.first < x.row_number THEN 'duplicate' END) AS rule
      FROM x LEFT JOIN f ON f.template_name = x.template_name AND f.instalment_no = x.instalment_no)
SELECT row_number, template_name, instalment_no, milestone_name, percentage,
       rule IS NULL AS accepted, rule
FROM z
"""


def _sql_json_field(name: str, typ: str | None) -> tuple[str, str]:
    raw = f"json_extract_string(cells, '$.{name}')"
    if typ is None:
        value = raw
    elif typ == "date":
        value = f"(CASE WHEN regexp_full_match({raw}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({raw} AS DATE) END)"
    elif typ == "bigint":
        value = f"TRY_CAST({raw} AS BIGINT)"
    else:
        value = f"TRY_CAST({raw} AS DECIMAL(12,2))"
    return value, f"({raw} IS NOT NULL AND {value} IS NULL)"


def _ingest_payments_json_sql() -> str:
    fields = [_sql_json_field(n, t) for n, t in _POST_FIELDS]
    cols = ",\n       ".join(f"{v} AS {n}" for (v, _), (n, _t) in zip(fields, _POST_FIELDS))
    failed = " OR ".join(f for _, f in fields)
    required = " AND ".join(f"{v} IS NOT NULL" for (v, _), (n, _t) in zip(fields, _POST_FIELDS)
                            if n in ("project_id", "booking_id", "receipt_no", "payment_date", "amount"))
    return (f"SELECT row_number,\n       {cols},\n       NOT ({failed}) AND {required} AS valid\n"
            f"FROM sheet_rows WHERE sheet_name = 'payment_rpc'")


INGEST_PAYMENTS_JSON_SQL = _ingest_payments_json_sql()

_ROUTE_SQL = """SELECT sheet_name, row_number,
       CASE sheet_name WHEN 'Clients_Responses' THEN 'client'
                       WHEN 'Bookings_Responses' THEN 'booking'
                       WHEN 'Payments_Responses' THEN 'payment' END AS kind,
       CASE WHEN NOT list_contains(json_keys(cells), 'submit') THEN 'Submit column not found'
            WHEN sheet_name NOT IN ('Clients_Responses', 'Bookings_Responses', 'Payments_Responses')
            THEN 'Unknown sheet: ' || sheet_name END AS error
FROM sheet_rows
WHERE NOT list_contains(json_keys(cells), 'submit') OR json_extract_string(cells, '$.submit') = 'TRUE'"""

INTAKE_REPORT_SQL = f"""
WITH routed AS ({_ROUTE_SQL}),
rules AS (SELECT 'Clients_Responses' AS sheet_name, row_number, rule FROM ({INGEST_CLIENTS_SQL})
          UNION ALL SELECT 'Bookings_Responses', row_number, rule FROM ({INGEST_BOOKINGS_SQL})
          UNION ALL SELECT 'Payments_Responses', row_number, rule FROM ({INGEST_PAYMENTS_SQL}))
SELECT r.sheet_name, r.row_number,
       CASE WHEN r.error = 'Submit column not found' THEN NULL
            WHEN coalesce(r.error, x.rule) IS NOT NULL THEN 'TRUE' ELSE 'FALSE' END AS submit,
       CASE WHEN coalesce(r.error, x.rule) IS NOT NULL THEN 'ERROR' ELSE 'SUCCESS' END AS system_status,
       coalesce(r.error, x.rule, 'Row inserted successfully') AS system_message
FROM routed r LEFT JOIN rules x ON x.sheet_name = r.sheet_name AND x.row_number = r.row_number
"""


def append_with_defaults_sql(as_of: dt.date, now: dt.datetime) -> str:
    return f"""
WITH a AS (SELECT * FROM ({INGEST_BOOKINGS_SQL}) WHERE accepted),
s AS (SELECT row_number, edited_at, {_sql_date('booking_date')} AS booking_date
      FROM sheet_rows WHERE sheet_name = 'Bookings_Responses')
SELECT CAST((SELECT coalesce(max(booking_id), 0) FROM bookings)
            + row_number() OVER (ORDER BY s.edited_at, a.row_number) AS BIGINT) AS booking_id,
       a.booking_code, a.project_id, a.unit_id, a.client_id,
       coalesce(s.booking_date, DATE '{as_of}') AS booking_date, a.booking_price,
       CAST(20 AS DECIMAL(5,2)) AS agreement_threshold_percent, a.agreement_threshold_amount,
       CAST(0 AS DECIMAL(12,2)) AS total_paid, 'Holding' AS booking_status, a.schedule_template,
       CAST(0 AS DECIMAL(12,2)) AS advance_amount, TIMESTAMPTZ '{now.isoformat()}' AS created_at
FROM a JOIN s ON s.row_number = a.row_number
"""
