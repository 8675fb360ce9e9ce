"""Table-wide integrity audits.

Parquet enforces no constraints, so the ledger's NOT NULL, length, domain,
key and reference rules are checked as jobs that list every violating row.
Reference checks first reduce the child to its distinct keys (a partial
aggregate), find the orphan keys with an anti join, and only then go back to
the child rows, so a key held by very many rows never meets the parent side
in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.sources.tables import Ledger

# Required (NOT NULL) columns per table.
REQUIRED = {
    "projects": ["project_name"],
    "towers": ["project_id", "block_code"],
    "units": ["project_id", "block_id", "unit_number"],
    "buyers": ["client_code", "client_name"],
    "bookings": ["booking_code", "project_id", "unit_id", "client_id", "booking_price"],
    "agreements": ["booking_id", "client_id", "unit_number"],
    "instalments": ["booking_id", "instalment_no", "due_amount"],
    "receipts": ["project_id", "booking_id", "receipt_no", "payment_date", "amount",
                 "basic_amount", "gst_amount"],
    "plan_templates": ["template_name", "instalment_no", "milestone_name", "percentage"],
}

# Declared string lengths, in characters, per table and column.
MAX_LENGTH = {
    "projects": {"project_name": 150, "location": 200, "status": 30},
    "towers": {"block_code": 10},
    "units": {"unit_number": 20, "unit_type": 20, "parking_code": 20, "parking_type": 30,
              "status": 20},
    "buyers": {"client_code": 30, "client_name": 150, "phone": 20, "email": 150,
               "profession": 100, "id_type": 50, "id_number": 50},
    "bookings": {"booking_code": 50, "booking_status": 20, "schedule_template": 100},
    "agreements": {"unit_number": 50, "pan_number": 20, "agreement_status": 20},
    "instalments": {"milestone_name": 100, "status": 20},
    "receipts": {"receipt_no": 50, "payment_mode": 50, "payment_type": 30, "bank_name": 100},
    "plan_templates": {"template_name": 100, "milestone_name": 150},
}

# Allowed status values, compared exactly.
DOMAINS = {
    ("projects", "status"): ["Active", "Completed", "On Hold"],
    ("units", "status"): ["Available", "Hold", "Reserved", "Ready for Agreement",
                          "Payment Collection", "Sold"],
    ("bookings", "booking_status"): ["Holding", "Agreement Pending", "Payment Collection",
                                     "Completed", "Cancelled"],
    ("agreements", "agreement_status"): ["Pending", "Done", "Cancelled"],
    ("instalments", "status"): ["Pending", "Partially Paid", "Paid", "Overdue", "Cancelled"],
    ("receipts", "payment_type"): ["Self Transfer", "Loan"],
}

# Declared keys per table.
KEYS = {
    "projects": [["project_id"]],
    "towers": [["block_id"], ["project_id", "block_code"]],
    "units": [["unit_id"], ["project_id", "unit_number"]],
    "buyers": [["client_id"], ["client_code"]],
    "bookings": [["booking_id"], ["booking_code"]],
    "agreements": [["agreement_id"], ["booking_id"]],
    "instalments": [["schedule_id"], ["booking_id", "instalment_no"]],
    "receipts": [["payment_id"], ["receipt_no"]],
    "plan_templates": [["template_name", "instalment_no"]],
}

# Foreign references: (child table, child columns, parent table, parent columns).
REFERENCES = [
    ("towers", ["project_id"], "projects", ["project_id"]),
    ("units", ["project_id"], "projects", ["project_id"]),
    ("bookings", ["project_id"], "projects", ["project_id"]),
    ("receipts", ["project_id"], "projects", ["project_id"]),
    ("units", ["block_id"], "towers", ["block_id"]),
    ("bookings", ["unit_id"], "units", ["unit_id"]),
    ("bookings", ["client_id"], "buyers", ["client_id"]),
    ("agreements", ["client_id"], "buyers", ["client_id"]),
    ("agreements", ["booking_id"], "bookings", ["booking_id"]),
    ("instalments", ["booking_id"], "bookings", ["booking_id"]),
    ("receipts", ["booking_id"], "bookings", ["booking_id"]),
    ("receipts", ["schedule_id", "booking_id"], "instalments", ["schedule_id", "booking_id"]),
]


def row_key(db: Ledger, table: str):
    """A row's key as text: its first column (templates: name|instalment)."""
    if table == "plan_templates":
        return F.concat_ws("|", F.col("template_name"), F.col("instalment_no").cast("string"))
    return F.col(db.table(table).columns[0]).cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_required(db: Ledger) -> DataFrame:
    """NULLs in required columns and strings over their declared length."""
    frames = []
    for table in REQUIRED:
        hits = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                   F.lit("null").alias("rule")))
                for c in REQUIRED[table]]
        hits += [F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                   F.lit("too_long").alias("rule")))
                 for c, n in MAX_LENGTH.get(table, {}).items()]
        df = db.table(table).select(row_key(db, table).alias("row_key"),
                                    F.explode(F.array_compact(F.array(*hits))).alias("v"))
        frames.append(df.select(F.lit(table).alias("table_name"), "row_key",
                                "v.column_name", "v.rule"))
    return _union(frames).distinct()


def check_domains(db: Ledger) -> DataFrame:
    """Statuses outside their allowed values, instalment numbers outside 1 to
    15 and negative advances; NULL always passes."""
    frames = []
    for (table, col), allowed in DOMAINS.items():
        frames.append(db.table(table).filter(~F.col(col).isin(*allowed))
                      .select(F.lit(table).alias("table_name"), row_key(db, table).alias("row_key"),
                              F.lit(col).alias("column_name"),
                              F.col(col).cast("string").alias("bad_value")))
    frames.append(db.instalments.filter(~F.col("instalment_no").between(1, 15))
                  .select(F.lit("instalments").alias("table_name"),
                          row_key(db, "instalments").alias("row_key"),
                          F.lit("instalment_no").alias("column_name"),
                          F.col("instalment_no").cast("string").alias("bad_value")))
    frames.append(db.bookings.filter(F.col("advance_amount") < 0)
                  .select(F.lit("bookings").alias("table_name"),
                          row_key(db, "bookings").alias("row_key"),
                          F.lit("advance_amount").alias("column_name"),
                          F.col("advance_amount").cast("string").alias("bad_value")))
    return _union(frames).dropDuplicates(["table_name", "row_key", "column_name"])


def check_unique(db: Ledger) -> DataFrame:
    """Key values held by two or more rows, exact repeats included."""
    frames = []
    for table, keys in KEYS.items():
        for cols in keys:
            df = db.table(table).filter(reduce(lambda a, b: a & b,
                                               [F.col(c).isNotNull() for c in cols]))
            value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
            frames.append(df.groupBy(value.alias("key_value")).agg(F.count("*").alias("row_count"))
                          .filter("row_count >= 2")
                          .select(F.lit(table).alias("table_name"),
                                  F.lit(",".join(cols)).alias("key_columns"),
                                  "key_value", "row_count"))
    return _union(frames)


def orphans(db: Ledger, child: str, cols: list[str], parent: str, parent_cols: list[str]) -> DataFrame:
    """Rows of `child` whose non-NULL reference finds no `parent` row."""
    c = db.table(child).filter(reduce(lambda a, b: a & b, [F.col(x).isNotNull() for x in cols]))
    keys = c.select(*cols).distinct()
    p = db.table(parent).select(*[F.col(pc).alias(cc) for pc, cc in zip(parent_cols, cols)])
    missing = keys.join(p, cols, "left_anti")
    return c.join(missing, cols, "left_semi")


def check_references(db: Ledger) -> DataFrame:
    """Rows pointing at a missing parent, including a receipt's instalment
    that belongs to another booking."""
    frames = []
    for child, cols, parent, parent_cols in REFERENCES:
        frames.append(orphans(db, child, cols, parent, parent_cols)
                      .select(F.lit(child).alias("table_name"), row_key(db, child).alias("row_key"),
                              F.lit(f"{child}." + ",".join(cols)).alias("reference")))
    return _union(frames).distinct()


def check_payment_amounts(db: Ledger) -> DataFrame:
    """Receipts whose amount differs from basic amount plus tax."""
    diff = F.col("amount") - F.col("basic_amount") - F.col("gst_amount")
    return (db.once("receipts", diff != 0)
            .select("payment_id", "receipt_no", "amount", "basic_amount", "gst_amount",
                    diff.cast("decimal(14,2)").alias("difference")))


# --- SQL statements of the audits ---------------------------------------------

def _sql_row_key(table: str, first: str) -> str:
    if table == "plan_templates":
        return "concat_ws('|', template_name, CAST(instalment_no AS VARCHAR))"
    return f"CAST({first} AS VARCHAR)"


FIRST_COLUMNS = {"projects": "project_id", "towers": "block_id", "units": "unit_id",
                 "buyers": "client_id", "bookings": "booking_id", "agreements": "agreement_id",
                 "instalments": "schedule_id", "receipts": "payment_id", "plan_templates": None}


def _check_required_sql() -> str:
    parts = []
    for table, cols in REQUIRED.items():
        key = _sql_row_key(table, FIRST_COLUMNS[table])
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, {key} AS row_key, '{c}' AS column_name, "
                         f"'null' AS rule FROM {table} WHERE {c} IS NULL")
        for c, n in MAX_LENGTH.get(table, {}).items():
            parts.append(f"SELECT '{table}', {key}, '{c}', 'too_long' FROM {table} "
                         f"WHERE length({c}) > {n}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + ")"


def _check_domains_sql() -> str:
    parts = []
    for (table, col), allowed in DOMAINS.items():
        vals = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"SELECT '{table}' AS table_name, {_sql_row_key(table, FIRST_COLUMNS[table])} AS row_key, "
                     f"'{col}' AS column_name, CAST({col} AS VARCHAR) AS bad_value "
                     f"FROM {table} WHERE {col} NOT IN ({vals})")
    parts.append("SELECT 'instalments', CAST(schedule_id AS VARCHAR), 'instalment_no', "
                 "CAST(instalment_no AS VARCHAR) FROM instalments WHERE instalment_no NOT BETWEEN 1 AND 15")
    parts.append("SELECT 'bookings', CAST(booking_id AS VARCHAR), 'advance_amount', "
                 "CAST(advance_amount AS VARCHAR) FROM bookings WHERE advance_amount < 0")
    return ("SELECT DISTINCT ON (table_name, row_key, column_name) * FROM (\n"
            + "\nUNION ALL\n".join(parts) + ")")


def _check_unique_sql() -> str:
    parts = []
    for table, keys in KEYS.items():
        for cols in keys:
            value = "concat_ws('|', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + ")"
            notnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, "
                         f"{value} AS key_value, count(*) AS row_count FROM {table} "
                         f"WHERE {notnull} GROUP BY {value} HAVING count(*) >= 2")
    return "\nUNION ALL\n".join(parts)


def _check_references_sql() -> str:
    parts = []
    for child, cols, parent, parent_cols in REFERENCES:
        notnull = " AND ".join(f"c.{x} IS NOT NULL" for x in cols)
        match = " AND ".join(f"p.{pc} = c.{cc}" for pc, cc in zip(parent_cols, cols))
        parts.append(f"SELECT '{child}' AS table_name, CAST(c.{FIRST_COLUMNS[child]} AS VARCHAR) AS row_key, "
                     f"'{child}.{','.join(cols)}' AS reference FROM {child} c "
                     f"WHERE {notnull} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + ")"


CHECK_REQUIRED_SQL = _check_required_sql()
CHECK_DOMAINS_SQL = _check_domains_sql()
CHECK_UNIQUE_SQL = _check_unique_sql()
CHECK_REFERENCES_SQL = _check_references_sql()

CHECK_PAYMENT_AMOUNTS_SQL = """
SELECT payment_id, receipt_no, amount, basic_amount, gst_amount,
       CAST(amount - basic_amount - gst_amount AS DECIMAL(14,2)) AS difference
FROM (SELECT DISTINCT ON (payment_id) * FROM receipts)
WHERE amount - basic_amount - gst_amount <> 0
"""


# --- cascading delete ---------------------------------------------------------

# Key of each table, parents before children. References use the parent's key name.
DELETE_KEYS = {"projects": "project_id", "towers": "block_id", "units": "unit_id", "buyers": "client_id",
               "bookings": "booking_id", "agreements": "agreement_id", "instalments": "schedule_id",
               "receipts": "payment_id", "allocations": "allocation_id"}
# Rows that go with a deleted row of these tables.
CASCADES = {"towers": ["projects"], "units": ["projects", "towers"], "bookings": ["projects"],
            "agreements": ["bookings"], "instalments": ["bookings"], "receipts": ["projects", "instalments"],
            "allocations": ["bookings", "receipts"]}
# Rows that forbid deleting the row they point at, unless they go too.
RESTRICTS = {"bookings": ["units", "buyers"], "agreements": ["buyers"], "receipts": ["bookings"],
             "allocations": ["instalments"]}


def cascade_plan(db: Ledger, keys: list[int], table: str = "projects",
                 tables: tuple[str, ...] = tuple(DELETE_KEYS)) -> tuple[DataFrame, DataFrame]:
    """(deleted, blocking) rows, as (table_name, row_id), for deleting the rows
    of `table` with the given keys and everything that cascades from them.

    Only `tables` are looked at. Rows that point at a given key go even if the
    row itself is missing."""
    given = [int(k) for k in keys]
    gone: dict[str, DataFrame] = {}

    def pointing(child: str, parents: list[str]) -> DataFrame | None:
        """Keys of the rows of `child` that point at deleted rows of `parents`."""
        found = None
        for parent in parents:
            if parent not in gone:
                continue
            rows, key = db.table(child), DELETE_KEYS[parent]
            rows = (rows.filter(F.col(key).isin(*given)) if parent == table
                    else rows.join(gone[parent], key, "left_semi")).select(DELETE_KEYS[child])
            found = rows if found is None else found.unionByName(rows)
        return None if found is None else found.distinct()

    def named(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"),
                           F.col(DELETE_KEYS[name]).cast("bigint").alias("row_id"))

    for name in tables:
        key = DELETE_KEYS[name]
        rows = (db.table(name).filter(F.col(key).isin(*given)).select(key).distinct() if name == table
                else pointing(name, CASCADES.get(name, [])))
        if rows is not None:
            gone[name] = rows
    blocking = [named(table, gone[table]).limit(0)]
    for name in tables:
        rows = pointing(name, RESTRICTS.get(name, []))
        if rows is not None:
            kept = rows.join(gone[name], DELETE_KEYS[name], "left_anti") if name in gone else rows
            blocking.append(named(name, kept))
    return _union([named(name, rows) for name, rows in gone.items()]), _union(blocking)


def cascade_delete(db: Ledger, project_ids: list[int]) -> DataFrame:
    """Rows deleted with the given projects, or the rows that block the delete
    (outcome 'blocked'), in which case nothing is deleted. Allocations, which
    follow their receipts, are not listed."""
    listed = tuple(name for name in DELETE_KEYS if name != "allocations")
    deleted, blocking = cascade_plan(db, project_ids, tables=listed)
    if blocking.isEmpty():
        return deleted.withColumn("outcome", F.lit("deleted"))
    return blocking.withColumn("outcome", F.lit("blocked"))


def cascade_delete_sql(project_ids: list[int]) -> str:
    ids = ", ".join(str(int(x)) for x in project_ids)
    return f"""
WITH t AS (SELECT block_id FROM towers WHERE project_id IN ({ids})),
u AS (SELECT unit_id FROM units WHERE project_id IN ({ids}) OR block_id IN (SELECT block_id FROM t)),
b AS (SELECT booking_id FROM bookings WHERE project_id IN ({ids})),
a AS (SELECT agreement_id FROM agreements WHERE booking_id IN (SELECT booking_id FROM b)),
i AS (SELECT schedule_id FROM instalments WHERE booking_id IN (SELECT booking_id FROM b)),
r AS (SELECT payment_id FROM receipts WHERE project_id IN ({ids})
      OR schedule_id IN (SELECT schedule_id FROM i)),
deleted AS (
  SELECT 'projects' AS table_name, project_id AS row_id FROM projects WHERE project_id IN ({ids})
  UNION SELECT 'towers', block_id FROM t UNION SELECT 'units', unit_id FROM u
  UNION SELECT 'bookings', booking_id FROM b UNION SELECT 'agreements', agreement_id FROM a
  UNION SELECT 'instalments', schedule_id FROM i UNION SELECT 'receipts', payment_id FROM r),
blocking AS (
  SELECT 'bookings' AS table_name, booking_id AS row_id FROM bookings
  WHERE booking_id NOT IN (SELECT booking_id FROM b) AND unit_id IN (SELECT unit_id FROM u)
  UNION SELECT 'receipts', payment_id FROM receipts
  WHERE payment_id NOT IN (SELECT payment_id FROM r) AND booking_id IN (SELECT booking_id FROM b))
SELECT table_name, CAST(row_id AS BIGINT) AS row_id, 'blocked' AS outcome FROM blocking
UNION ALL
SELECT table_name, CAST(row_id AS BIGINT), 'deleted' FROM deleted
WHERE NOT EXISTS (SELECT 1 FROM blocking)
"""


def integrity_audit(db: Ledger) -> DataFrame:
    """All audits in one list: (audit, table_name, row_key, rule, detail)."""
    req = check_required(db).select(F.lit("required").alias("audit"), "table_name", "row_key",
                                    "rule", F.col("column_name").alias("detail"))
    dom = check_domains(db).select(F.lit("domain").alias("audit"), "table_name", "row_key",
                                   F.lit("bad_value").alias("rule"),
                                   F.concat_ws("=", "column_name", "bad_value").alias("detail"))
    uni = check_unique(db).select(F.lit("unique").alias("audit"), "table_name",
                                  F.col("key_value").alias("row_key"), F.lit("duplicate_key").alias("rule"),
                                  F.concat(F.col("key_columns"), F.lit(" x"),
                                           F.col("row_count").cast("string")).alias("detail"))
    ref = check_references(db).select(F.lit("reference").alias("audit"), "table_name", "row_key",
                                      F.lit("orphan").alias("rule"), F.col("reference").alias("detail"))
    amt = check_payment_amounts(db).select(F.lit("amount").alias("audit"),
                                           F.lit("receipts").alias("table_name"),
                                           F.col("payment_id").cast("string").alias("row_key"),
                                           F.lit("amount_mismatch").alias("rule"),
                                           F.col("difference").cast("string").alias("detail"))
    return _union([req, dom, uni, ref, amt])
