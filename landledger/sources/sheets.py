"""Form-sheet rows: each row's cells are a JSON object from header to text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.parse import (
    clean_text, parse_amount, parse_calendar_date, parse_count, parse_percent,
)

CLIENT_SHEET = "Clients_Responses"
BOOKING_SHEET = "Bookings_Responses"
PAYMENT_SHEET = "Payments_Responses"
TEMPLATE_SHEET = "Schedule_Templates_Import"
PAYMENT_POST_SHEET = "payment_rpc"

# Response sheet name -> kind of record its rows create.
KINDS = {CLIENT_SHEET: "client", BOOKING_SHEET: "booking", PAYMENT_SHEET: "payment"}


def read_sheet_exports(spark: SparkSession, exports: list[tuple[str, str]]) -> DataFrame:
    """Exported sheets, given as (sheet name, path of a CSV file), as form-sheet rows.

    Each file's own header line names its cells, so files may order their
    columns differently or lack some. Blank cells are empty text, and line
    breaks inside quoted cells are kept. Row 1 is the header. The edit time is
    that of the file. One task reads a file, which holds one sheet at most."""
    def rows(sheet: str, path: str) -> DataFrame:
        raw = spark.read.csv(path, header=True, multiLine=True, escape='"')
        cells = F.struct(*[F.coalesce(F.col(f"`{name}`"), F.lit("")).alias(name.strip())
                           for name in sorted(raw.columns, key=str.strip)])
        return raw.select(F.lit(sheet).alias("sheet_name"),
                          (F.monotonically_increasing_id() + 2).alias("row_number"),
                          F.col("_metadata.file_modification_time").alias("edited_at"),
                          F.to_json(cells).alias("cells"))

    return reduce(DataFrame.unionByName, [rows(sheet, path) for sheet, path in exports])


def with_cells(rows: DataFrame) -> DataFrame:
    """Parse `cells` into a map `m` and flag whether it has a submit key."""
    m = F.from_json("cells", "map<string,string>")
    return (rows.withColumn("m", m)
            .withColumn("has_submit", F.coalesce(
                F.array_contains(F.map_keys("m"), "submit"), F.lit(False))))


def ticked(rows: DataFrame, sheet: str) -> DataFrame:
    """Rows of one sheet whose submit box holds exactly TRUE."""
    return with_cells(rows.filter(F.col("sheet_name") == sheet)).filter(F.col("m")["submit"] == "TRUE")


def route_submissions(sheet_rows: DataFrame) -> DataFrame:
    """Ticked rows (and rows of sheets with no submit column) with their kind
    and an error for unknown sheets or a missing submit column."""
    r = with_cells(sheet_rows)
    r = r.filter(~F.col("has_submit") | (F.col("m")["submit"] == "TRUE"))
    kind = F.lit(None).cast("string")
    for sheet, k in KINDS.items():
        kind = F.when(F.col("sheet_name") == sheet, F.lit(k)).otherwise(kind)
    error = (F.when(~F.col("has_submit"), F.lit("Submit column not found"))
             .when(kind.isNull(), F.concat(F.lit("Unknown sheet: "), F.col("sheet_name"))))
    return r.select("sheet_name", "row_number", kind.alias("kind"), error.alias("error"))


ROUTE_SUBMISSIONS_SQL = """
WITH r AS (SELECT sheet_name, row_number,
                  json_extract_string(cells, '$.submit') AS submit,
                  list_contains(json_keys(cells), 'submit') AS has_submit
           FROM sheet_rows)
SELECT sheet_name, row_number,
       CASE sheet_name WHEN 'Clients_Responses' THEN 'client'
                       WHEN 'Bookings_Responses' THEN 'booking'
                       WHEN 'Payments_Responses' THEN 'payment' END AS kind,
       CASE WHEN NOT has_submit THEN 'Submit column not found'
            WHEN sheet_name NOT IN ('Clients_Responses', 'Bookings_Responses', 'Payments_Responses')
            THEN 'Unknown sheet: ' || sheet_name END AS error
FROM r WHERE NOT has_submit OR submit = 'TRUE'
"""


def cell(name: str):
    return F.col("m")[name]


def clean_payment_cells(rows: DataFrame) -> DataFrame:
    """Typed payment fields of parsed payment form rows (see clean_submissions)."""
    return rows.select(
        "row_number", "edited_at",
        clean_text(cell("booking_code")).alias("booking_code"),
        parse_count(cell("instalment_no")).alias("instalment_no"),
        clean_text(cell("receipt_no")).alias("receipt_no"),
        parse_calendar_date(cell("payment_date")).alias("payment_date"),
        parse_amount(cell("amount")).alias("amount"),
        parse_amount(cell("basic_amount")).alias("basic_amount"),
        parse_amount(cell("gst_amount")).alias("gst_amount"),
        clean_text(cell("payment_mode")).alias("payment_mode"),
        clean_text(cell("payment_type")).alias("payment_type"),
        clean_text(cell("bank_name")).alias("bank_name"),
        F.coalesce(clean_text(cell("remarks")), F.lit("")).alias("remarks"))


def clean_submissions(sheet_rows: DataFrame) -> DataFrame:
    """Every payment form row, ticked or not, with its cells cleaned into
    numbers, calendar dates and trimmed text as the form script does."""
    rows = with_cells(sheet_rows.filter(F.col("sheet_name") == PAYMENT_SHEET))
    return clean_payment_cells(rows).drop("edited_at")


def clean_booking_cells(rows: DataFrame) -> DataFrame:
    return rows.select(
        "row_number", "edited_at",
        clean_text(cell("booking_code")).alias("booking_code"),
        clean_text(cell("project_name")).alias("project_name"),
        clean_text(cell("unit_number")).alias("unit_number"),
        clean_text(cell("client_code")).alias("client_code"),
        parse_calendar_date(cell("booking_date")).alias("booking_date"),
        parse_amount(cell("booking_price")).alias("booking_price"),
        parse_amount(cell("agreement_threshold_amount")).alias("agreement_threshold_amount"),
        clean_text(cell("schedule_template")).alias("schedule_template"),
        clean_text(cell("booked_by")).alias("booked_by"),
        F.coalesce(clean_text(cell("remarks")), F.lit("")).alias("remarks"))


def clean_client_cells(rows: DataFrame) -> DataFrame:
    return rows.select(
        "row_number", "edited_at",
        clean_text(cell("client_code")).alias("client_code"),
        clean_text(cell("client_name")).alias("client_name"),
        clean_text(cell("phone")).alias("phone"),
        parse_calendar_date(cell("dob")).alias("dob"),
        clean_text(cell("email")).alias("email"),
        clean_text(cell("profession")).alias("profession"),
        clean_text(cell("address")).alias("address"),
        clean_text(cell("id_type")).alias("id_type"),
        clean_text(cell("id_number")).alias("id_number"))


def clean_template_cells(rows: DataFrame) -> DataFrame:
    return rows.select(
        "row_number",
        clean_text(cell("template_name")).alias("template_name"),
        parse_count(cell("instalment_no")).alias("instalment_no"),
        clean_text(cell("milestone_name")).alias("milestone_name"),
        parse_percent(cell("percentage")).alias("percentage"))
