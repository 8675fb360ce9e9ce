"""Structured Streaming versions of the intake, ledger and revenue jobs.

Each stream keeps its durable state in tables under a state folder, written
per micro-batch into a folder named by the batch id. A replayed batch (after
a restart from the checkpoint) overwrites its own folder and reads only the
state of earlier batches, so it writes nothing twice; the results equal the
batch jobs over the same rows whatever the batch boundaries.

Receipts and receipt numbers have no time limit (a receipt may be backdated
by years and a receipt number is unique forever), so no watermark is used:
the state is kept as tables rather than dropped by event time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landledger.functions.money import MONEY_SUM
from landledger.operators import intake, ledger
from landledger.plans.publish import latest_version, publish
from landledger.sources.sheets import PAYMENT_SHEET, clean_payment_cells, ticked
from landledger.sources.tables import Ledger
from landledger.streaming.state import KeyedState


def table_stream(spark: SparkSession, folder: str, table: str,
                 files_per_batch: int | None = None, schema=None) -> DataFrame:
    """Stream the Parquet files named `<table>*.parquet` as they appear in
    `folder`, and the part files of folders so named; the schema is taken from `<folder>/<table>.parquet` if not given."""
    if schema is None:
        schema = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(folder, f"{table}*.parquet"))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


# --- payment intake ----------------------------------------------------------------

def payment_intake_stream(db: Ledger, rows: DataFrame, state: str, checkpoint: str,
                          trigger_once: bool = True) -> StreamingQuery:
    """Judge payment form rows as they arrive and write accepted ones as receipts.

    A receipt number makes later rows with it duplicates forever. Known numbers are state:
    those of the stored receipts at first, then also those that were accepted."""
    numbers = KeyedState(db.spark, f"{state}/numbers", "receipt_no string", "receipt_no")

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            numbers.write(db.receipts.select("receipt_no").distinct(), -1)
        payments = clean_payment_cells(ticked(batch, PAYMENT_SHEET))
        known = numbers.before(batch_id, payments)
        judged = intake.judge_payments(db.replace(receipts=known), rows=payments).persist()
        _write_batch(judged.select(*intake.PAYMENT_COLUMNS), f"{state}/judged", batch_id)
        accepted = judged.filter("accepted")
        _write_batch(accepted.select(
            "receipt_no", "project_id", "booking_id", "payment_date", "amount", "basic_amount", "gst_amount",
            "payment_mode", "payment_type", "bank_name", "remarks"), f"{state}/accepted", batch_id)
        numbers.write(accepted, batch_id)
        judged.unpersist()

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def payment_intake_result(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state, "judged")).select(*intake.PAYMENT_COLUMNS)


# --- ledger ----------------------------------------------------------------------------

OPEN_SCHEMA = ("schedule_id bigint, booking_id bigint, instalment_no int, due_date date, due_amount decimal(12,2), "
               "open decimal(22,2)")


def ledger_stream(db: Ledger, receipts: DataFrame, state: str, checkpoint: str,
                  trigger_once: bool = True) -> StreamingQuery:
    """Allocate receipts first-in-first-out as they arrive (in payment_id order).

    The state is what every instalment still takes and what every booking has paid. A batch
    reads and writes both for its own bookings only. A receipt delivered again is
    dropped by streaming deduplication on payment_id, whose state lives in the checkpoint
    (no watermark: a copy may arrive at any time)."""
    dues = KeyedState(db.spark, f"{state}/open", OPEN_SCHEMA, "booking_id", newest=["booking_id", "schedule_id"])
    paid = KeyedState(db.spark, f"{state}/paid", "booking_id bigint, total_paid decimal(22,2)", "booking_id", newest=["booking_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            dues.write(ledger.open_instalments(db).withColumn("open", F.col("due_amount")), -1)
            paid.write(db.bookings.select("booking_id", F.lit(0).alias("total_paid")).limit(0), -1)
        fresh = batch.select("payment_id", "booking_id", "schedule_id", "amount").persist()
        room = dues.before(batch_id, fresh).persist()
        left = room.where("open > 0").drop("due_amount").withColumnRenamed("open", "due_amount")
        allocations = ledger.overlap_allocations(ledger.fifo_receipts(fresh), ledger.money_line(left)).persist()
        _write_batch(allocations, f"{state}/allocations", batch_id)
        now_open = (room.join(ledger.allocated_per_schedule(allocations), "schedule_id")
                    .withColumn("open", (F.col("open") - F.col("allocated")).cast(MONEY_SUM)).persist())
        dues.write(now_open, batch_id)
        _write_batch(now_open.select(
            "schedule_id", "booking_id", (F.col("due_amount") - F.col("open")).cast(MONEY_SUM).alias("allocated"),
            F.when(F.col("open") == 0, "Paid").otherwise("Partially Paid").alias("status")), f"{state}/instalment_status", batch_id)
        totals = (fresh.select("booking_id", F.col("amount").alias("total_paid")).unionByName(paid.before(batch_id, fresh))
                  .groupBy("booking_id").agg(F.sum("total_paid").cast(MONEY_SUM).alias("total_paid")).persist())
        paid.write(totals, batch_id)
        _write_batch(totals, f"{state}/booking_totals", batch_id)
        for held in (fresh, room, allocations, now_open, totals):
            held.unpersist()

    deduped = receipts.dropDuplicates(["payment_id"])
    writer = deduped.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def ledger_stream_allocations(spark: SparkSession, state: str) -> DataFrame:
    return (spark.read.parquet(os.path.join(state, "allocations"))
            .select("payment_id", "booking_id", "schedule_id", "allocated_amount"))


# --- lifecycle -------------------------------------------------------------------------

RECEIPT_SCHEMA = "booking_id bigint, payment_id bigint, amount decimal(12,2), created_at timestamp"
EVENT_SCHEMA = "booking_id bigint, event_id bigint, event_time timestamp, entity string, entity_id bigint, new_status string"
STATUS_COLUMNS = ["booking_id", "unit_id", "event_no", "event_time", "step", "ref_id", "total_paid", "booking_status",
                  "agreement_status", "unit_status"]


def booking_statuses(db: Ledger) -> DataFrame:
    """The last row of each booking's history, with its paid total."""
    return (ledger.lifecycle_history(db).where("is_last").join(ledger.refresh_total_paid(db), "booking_id")
            .select(*STATUS_COLUMNS))


def lifecycle_stream(db: Ledger, receipts: DataFrame, events: DataFrame, state: str, checkpoint: str,
                     trigger_once: bool = True) -> StreamingQuery:
    """Keep statuses current as `receipts` and staff `events` arrive, in any order.

    An event takes effect at its own time, so a late one can change what follows it. A batch
    therefore replays the whole history of its own bookings, and of no others, from what the
    stream has seen of them. Rows that arrive again change nothing."""
    seen = KeyedState(db.spark, f"{state}/receipts", RECEIPT_SCHEMA, "booking_id", newest=["booking_id", "payment_id"])
    staff = KeyedState(db.spark, f"{state}/events", EVENT_SCHEMA, "booking_id", newest=["booking_id", "event_id"])
    both = receipts.select("booking_id", "payment_id", "amount", "created_at").unionByName(
        events.select("event_id", "event_time", "entity", "entity_id", "new_status"), allowMissingColumns=True)
    owners = db.agreements.select("agreement_id", F.col("booking_id").alias("_owner")).dropDuplicates(["agreement_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        paid = batch.where("payment_id is not null").select(*seen.columns)
        about = (batch.where("event_id is not null")
                 .join(owners, (F.col("entity") == "agreement") & (F.col("entity_id") == F.col("agreement_id")), "left")
                 .withColumn("booking_id", F.when(F.col("entity") == "agreement", F.col("_owner")).otherwise(F.col("entity_id")))
                 .where("booking_id is not null").select(*staff.columns).persist())
        touched = paid.select("booking_id").unionByName(about.select("booking_id")).distinct().persist()
        if batch_id == 0:
            for held, rows in ((seen, paid), (staff, about)):
                held.write(rows.limit(0), -1)
        part = db.replace(
            receipts=seen.before(batch_id, touched).unionByName(paid),
            status_events=staff.before(batch_id, touched).unionByName(about).drop("booking_id"),
            bookings=db.bookings.join(touched, "booking_id", "left_semi"), agreements=db.agreements.join(touched, "booking_id", "left_semi"))
        _write_batch(booking_statuses(part), f"{state}/changed", batch_id)
        seen.write(paid, batch_id)
        staff.write(about, batch_id)
        for held in (batch, about, touched):
            held.unpersist()

    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def lifecycle_stream_result(db: Ledger, state: str) -> DataFrame:
    """Every booking's statuses after all that the stream has seen; the rest are as booked."""
    changed = db.spark.read.parquet(f"{state}/changed")
    names = [c for c in changed.columns if c not in ("booking_id", "batch_id")]
    moved = (changed.groupBy("booking_id").agg(F.max_by(F.struct(*names), "batch_id").alias("now"))
             .select("booking_id", "now.*"))
    still = db.bookings.join(moved.select("booking_id"), "booking_id", "left_anti")
    none = db.replace(bookings=still, receipts=db.receipts.limit(0), status_events=db.status_events.limit(0))
    last = moved.unionByName(booking_statuses(none).select(*moved.columns))
    return last.join(ledger.final_unit_statuses(last), "unit_id", "left").select(
        "booking_id", F.col("event_no").cast("bigint").alias("event_count"), F.col("event_time").alias("last_event_at"),
        "total_paid", "booking_status", "agreement_status", "unit_id", F.col("unit_final_status").alias("unit_status"))


# --- monthly revenue -------------------------------------------------------------------

def monthly_revenue_stream(receipts: DataFrame, out_root: str, checkpoint: str,
                           trigger_once: bool = True) -> StreamingQuery:
    """Monthly receipt totals kept current; each batch publishes the whole
    table of months as a new version. Receipts are deduplicated by
    payment_id in streaming state with no watermark, so a receipt dated
    years back still updates its month."""
    months = (receipts.dropDuplicates(["payment_id"])
              .groupBy(F.trunc("payment_date", "month").alias("month"))
              .agg(F.sum("amount").cast(MONEY_SUM).alias("total_revenue")))

    def process(batch: DataFrame, batch_id: int) -> None:
        publish(batch.sparkSession, {"monthly_revenue": batch}, out_root, f"{batch_id:012d}")

    writer = (months.writeStream.outputMode("complete").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def monthly_revenue_result(spark: SparkSession, out_root: str) -> DataFrame:
    version = latest_version(spark, out_root)
    path = os.path.join(out_root, version, "monthly_revenue.parquet")
    return spark.read.parquet(path).orderBy("month")
