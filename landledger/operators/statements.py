"""Accounts over time: statements per booking, receivables per project, and the
reconciliation of posted allocations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.money import MONEY, MONEY_SUM
from landledger.sources.tables import Ledger

BALANCE = "decimal(23,2)"


def account_statement(db: Ledger, as_of: dt.date) -> DataFrame:
    """Every booking's dues and receipts up to `as_of` in date order with a running balance.

    Demands stand before receipts of the same day. Cancelled and undated
    instalments are no demands; undated receipts count on the day they arrived.
    Balances are carried from month to month, so that no task holds all
    entries of a bulk booking."""
    zero = F.lit(0).cast(MONEY)
    dues = db.once("instalments").where("due_date IS NOT NULL AND NOT status <=> 'Cancelled'").select(
        "booking_id", F.col("due_date").alias("entry_date"), F.lit("demand").alias("entry"),
        F.col("schedule_id").alias("source_id"), F.col("due_amount").cast(MONEY).alias("debit"), zero.alias("credit"))
    paid = db.once("receipts").select(
        "booking_id", F.coalesce("payment_date", F.to_date("created_at")).alias("entry_date"),
        F.lit("receipt").alias("entry"), F.col("payment_id").alias("source_id"), zero.alias("debit"),
        F.col("amount").cast(MONEY).alias("credit"))
    entries = (dues.unionByName(paid).where(F.col("entry_date") <= F.lit(as_of))
               .join(db.bookings.select("booking_id"), "booking_id", "left_semi")
               .withColumn("month", F.trunc("entry_date", "month")))
    change = F.col("debit") - F.col("credit")
    months = entries.groupBy("booking_id", "month").agg(F.sum(change).alias("change"), F.count("*").alias("many"))
    earlier = Window.partitionBy("booking_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("booking_id", "month", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("brought"),
                            F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("passed"))
    inside = Window.partitionBy("booking_id", "month").orderBy("entry_date", "entry", "source_id")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    return entries.join(carried, ["booking_id", "month"]).select(
        "booking_id", (F.col("passed") + F.row_number().over(inside)).cast("bigint").alias("entry_no"),
        "entry_date", "entry", "source_id", "debit", "credit",
        (F.col("brought") + F.sum(change).over(upto)).cast(MONEY_SUM).alias("balance"))


def receivables_rollforward(db: Ledger) -> DataFrame:
    """Per project and month: opening, newly booked, received and closing receivable.

    Only bookings that are not cancelled count, with all their receipts. Undated
    amounts fall in the project's first month, and months without any are
    kept with zeros; a project without a date has one row without a month."""
    live = db.bookings.where("NOT booking_status <=> 'Cancelled'").select(
        "booking_id", "project_id", "booking_date", "booking_price")
    nothing = F.lit(0).cast(MONEY_SUM)
    booked = live.groupBy("project_id", F.trunc("booking_date", "month").alias("month")).agg(
        F.sum("booking_price").alias("booked"), nothing.alias("received"))
    paid = (db.once("receipts").groupBy("booking_id", F.trunc("payment_date", "month").alias("month"))
            .agg(F.sum("amount").alias("received"))
            .join(live.select("booking_id", "project_id"), "booking_id")
            .groupBy("project_id", "month").agg(nothing.alias("booked"), F.sum("received").alias("received")))
    moved = booked.unionByName(paid)
    span = moved.groupBy("project_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    each = F.when(F.col("first").isNull(), F.array(F.lit(None).cast("date"))).otherwise(
        F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    months = span.select("project_id", F.explode(each).alias("month"), nothing.alias("booked"), nothing.alias("received"))
    dated = moved.join(span.select("project_id", "first"), "project_id").select(
        "project_id", F.coalesce("month", "first").alias("month"), "booked", "received")
    sums = months.unionByName(dated).groupBy("project_id", "month").agg(
        F.sum("booked").cast(MONEY_SUM).alias("booked"), F.sum("received").cast(MONEY_SUM).alias("received"))
    upto = Window.partitionBy("project_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("booked") - F.col("received")).over(upto)
    return sums.withColumn("closing", closing.cast(BALANCE)).select(
        "project_id", "month", (F.col("closing") - F.col("booked") + F.col("received")).cast(BALANCE).alias("opening"),
        "booked", "received", "closing")


def allocation_reconciliation(db: Ledger) -> DataFrame:
    """Posted allocations that contradict receipts or instalments: one row per rule and record.

    Allocations whose receipt or instalment is missing (or another booking's),
    receipts and instalments with more posted than they hold, and open or paid
    instalments whose status does not follow from what was posted to them."""
    posted = db.table("allocations")
    receipts = db.once("receipts").select("payment_id", "booking_id", "amount")
    dues = db.once("instalments").select("schedule_id", "booking_id", "due_amount", "status")

    def found(rule: str, rows: DataFrame, record: str, allocated: str, expected) -> DataFrame:
        return rows.select(F.lit(rule).alias("rule"), F.col(record).alias("record_id"),
                           F.col(allocated).cast(MONEY_SUM).alias("allocated"), expected.cast(MONEY).alias("expected"))

    def sums(key: str) -> DataFrame:
        return posted.groupBy(key).agg(F.sum("allocated_amount").alias("posted"))

    spent = receipts.join(sums("payment_id"), "payment_id")
    covered = dues.join(sums("schedule_id"), "schedule_id", "left")
    total = F.coalesce("posted", F.lit(0))
    called = (F.when(total <= 0, "Pending").when(total >= F.col("due_amount"), "Paid").otherwise("Partially Paid"))
    differs = (F.col("status").isin("Pending", "Partially Paid", "Paid") & (F.col("due_amount") > 0)
               & (F.col("status") != called))
    unknown = F.lit(None)
    return (found("receipt_missing", posted.join(receipts, ["payment_id", "booking_id"], "left_anti"),
                  "allocation_id", "allocated_amount", unknown)
            .unionByName(found("instalment_missing", posted.join(dues, ["schedule_id", "booking_id"], "left_anti"),
                               "allocation_id", "allocated_amount", unknown))
            .unionByName(found("receipt_overspent", spent.where("posted > amount"), "payment_id", "posted", F.col("amount")))
            .unionByName(found("instalment_overpaid", covered.where("posted > due_amount"), "schedule_id", "posted",
                               F.col("due_amount")))
            .unionByName(found("status_differs", covered.where(differs).withColumn("posted", total), "schedule_id",
                               "posted", F.col("due_amount"))))
