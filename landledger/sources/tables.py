"""The ledger's stored tables as lazily read DataFrames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "projects", "towers", "plan_templates", "units", "buyers", "bookings",
    "agreements", "instalments", "receipts", "sheet_rows", "status_events",
    "staged_instalments", "allocations", "staged_receipts",
)

# Natural keys of tables whose repeated rows are exact copies of each other.
COPY_KEYS = {
    "instalments": "schedule_id",
    "receipts": "payment_id",
    "status_events": "event_id",
}


class Ledger:
    """A bundle of the ledger tables stored as `<folder>/<name>.parquet`.

    Tables are read on first use. `replace` returns a new bundle in which some
    tables are swapped for other DataFrames, which is how a job hands its
    updated tables to the next step without writing them first.
    """

    def __init__(self, spark: SparkSession, folder: str | None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name} is not in this bundle")
            path = os.path.join(self.folder, f"{name}.parquet")
            self._frames[name] = self.spark.read.parquet(path)
        return self._frames[name]

    def once(self, name: str, where=None) -> DataFrame:
        """The table with exported copies removed (one row per natural key).

        Copies are identical rows, so a row filter `where` is applied before
        removing them: it reaches the Parquet scan and shrinks the shuffle."""
        key = COPY_KEYS.get(name)
        df = self.table(name)
        if where is not None:
            df = df.filter(where)
        return df.dropDuplicates([key]) if key else df

    def replace(self, **frames: DataFrame) -> "Ledger":
        merged = dict(self._frames)
        merged.update(frames)
        return Ledger(self.spark, self.folder, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


def load_ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger(spark, folder)
