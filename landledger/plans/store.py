"""Stored tables that a run changes without writing them anew.

The rows of a table are dealt into parts by ranges of their key. A version of the store is a
manifest that lists the folders behind every part of every table. A run writes new rows
as a further folder of their part, and writes only those parts again in which rows got other
values. Files never change, and the manifest comes last: readers see all of a run or
nothing, and an earlier version can be read for as long as its files are kept.

    store = Store(spark, "/data/ledger-store")
    store.commit("000", tables={name: db.once(name) for name in TABLES})
    commit_run(store, "001", incremental_posting_run(store.ledger(), now))
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landledger.functions.lineage import stage
from landledger.sources.tables import Ledger

PART_KEYS = 1_000_000
MOST_FOLDERS = 16  # behind one part; the next change writes it as one again

# What names a row. The last column is a whole number that deals rows into parts.
KEYS = {
    "projects": ["project_id"], "towers": ["block_id"], "units": ["unit_id"], "buyers": ["client_id"],
    "bookings": ["booking_id"], "agreements": ["agreement_id"], "instalments": ["schedule_id"],
    "receipts": ["payment_id"], "allocations": ["allocation_id"], "status_events": ["event_id"],
    "sheet_rows": ["sheet_name", "row_number"], "staged_receipts": ["row_number"],
}


def overlay(base: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """`base` with the columns of `updates` where the keys match; null leaves a value as it is."""
    names = [c for c in updates.columns if c not in keys]
    new = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in names]).dropDuplicates(keys)
    joined = base.join(new, keys, "left").withColumns({c: F.coalesce(f"_new_{c}", c) for c in names})
    return joined.select(*base.columns)


def differing(base: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of `updates` that give a row of `base` another value."""
    names = [c for c in updates.columns if c not in keys]
    old = base.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in names])
    other = [F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in names]
    return updates.join(old, keys).where(reduce(Column.__or__, other)).select(updates.columns)


@dataclass
class Change:
    """Rows to add to a stored table, and other values for rows that it has.

    `updated` has the table's keys and the columns to set."""
    table: str
    added: DataFrame | None = None
    updated: DataFrame | None = None

    def applied(self, rows: DataFrame) -> DataFrame:
        """The whole table after the change."""
        if self.updated is not None:
            rows = overlay(rows, self.updated, KEYS[self.table])
        if self.added is not None:
            rows = rows.unionByName(self.added, allowMissingColumns=True)
        return rows


@dataclass
class Stored:
    """One table of a manifest: its schema and the folders of each part."""
    schema: StructType
    parts: dict[int, list[str]] = field(default_factory=dict)


class Store:
    """Tables under `root`. One run writes at a time; any number may read."""

    def __init__(self, spark: SparkSession, root: str, part_keys: int = PART_KEYS):
        self.spark, self.root, self.part_keys = spark, root.rstrip("/"), part_keys

    def versions(self) -> list[str]:
        """All committed versions, oldest first."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_manifests")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        found = [entry.getPath() for entry in files.listStatus(folder)]
        done = self.spark._jvm.org.apache.hadoop.fs.Path
        return sorted(path.getName() for path in found if files.exists(done(path, "_SUCCESS")))

    def manifest(self, version: str | None = None) -> dict[str, Stored]:
        """The tables of `version`, else of the newest; one row for each part comes to the driver."""
        version = version or next(reversed(self.versions()), None)
        tables: dict[str, Stored] = {}
        if version is not None:
            rows = self.spark.read.schema("name string, schema string, part bigint, folders array<string>").json(
                f"{self.root}/_manifests/{version}").collect()
            for row in rows:
                held = tables.setdefault(row.name, Stored(StructType.fromJson(json.loads(row.schema))))
                if row.part is not None:
                    held.parts[row.part] = row.folders
        return tables

    def ledger(self, version: str | None = None) -> Ledger:
        """The tables of `version`, else of the newest, as a bundle for jobs."""
        return Ledger(self.spark, None, {name: self._read(held) for name, held in self.manifest(version).items()})

    def _read(self, held: Stored, parts: set[int] | None = None) -> DataFrame:
        paths = [f"{folder}/_part={part}" for part, folders in held.parts.items()
                 if parts is None or part in parts for folder in folders]
        return self.spark.read.schema(held.schema).parquet(*paths) if paths else self.spark.createDataFrame([], held.schema)

    def commit(self, version: str, changes: list[Change] = (), tables: dict[str, DataFrame] | None = None) -> None:
        """Write `changes` to stored tables and whole `tables` as `version`, on top of the newest.

        Versions are named in ascending order. One that is committed already stays as it is, so a
        run may be tried again; what a failed try wrote is in no manifest."""
        known = self.versions()
        if version in known:
            return
        if known and version < known[-1]:
            raise ValueError(f"version {version} comes before {known[-1]}, which is committed")
        after = self.manifest()
        for name, rows in (tables or {}).items():
            after[name] = self._written(name, version, rows, Stored(rows.schema))
        for change in changes:
            after[change.table] = self._changed(change, version, after[change.table])
        lines = [(name, held.schema.json(), part, folders) for name, held in after.items()
                 for part, folders in (held.parts or {None: None}).items()]
        self.spark.createDataFrame(lines, "name string, schema string, part bigint, folders array<string>").coalesce(
            1).write.mode("overwrite").json(f"{self.root}/_manifests/{version}")

    def _part(self, name: str) -> Column:
        """The part of a row; tables without a key are one part."""
        key = KEYS.get(name, [None])[-1]
        return F.lit(0).cast("bigint") if key is None else F.coalesce(F.expr(f"`{key}` div {self.part_keys}"), F.lit(0))

    def _changed(self, change: Change, version: str, held: Stored) -> Stored:
        part = self._part(change.table)

        def parts(rows: DataFrame | None) -> set[int]:
            return set() if rows is None else {r[0] for r in rows.select(part).distinct().collect()}

        updated = change.updated
        if updated is not None:
            updated = differing(self._read(held), updated, KEYS[change.table])
        change = Change(change.table, *(None if rows is None else stage(rows) for rows in (change.added, updated)))
        grown = parts(change.added)
        again = (parts(change.updated) & held.parts.keys()) | {
            p for p in grown if len(held.parts.get(p, [])) >= MOST_FOLDERS}
        if not grown and not again:
            return held
        rows = change.applied(self._read(held, again))
        rest = {p: folders for p, folders in held.parts.items() if p not in again}
        return self._written(change.table, version, rows, Stored(rows.schema, rest))

    def _written(self, name: str, version: str, rows: DataFrame, held: Stored) -> Stored:
        """`held` with `rows` as one more folder of each part that they belong to."""
        folder = f"{self.root}/{name}/{version}-{uuid.uuid4().hex}"
        dealt = rows.withColumn("_part", self._part(name))
        if name in KEYS:
            dealt = dealt.repartition("_part").sortWithinPartitions("_part", *KEYS[name])
        dealt.write.partitionBy("_part").parquet(folder)
        written = defaultdict(list, {part: list(folders) for part, folders in held.parts.items()})
        place = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        for entry in place.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(place):
            if entry.isDirectory():
                written[int(entry.getPath().getName().removeprefix("_part="))].append(folder)
        return Stored(held.schema, dict(written))
