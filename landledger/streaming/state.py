"""What micro-batches leave for later ones, in tables dealt by a key.

A batch reads only the parts that its own keys fall in, so a small batch costs little
however much the stream has seen. Every batch writes a folder of its own: a batch that is
run again after a restart replaces it, and reads what earlier batches left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 64
COMPACT_EVERY = 20  # batches; their folders are then written once more as one


class KeyedState:
    """Rows with the columns `schema`, looked up by `key`.

    With `newest` (columns that name a row) only the last written row of each counts;
    without, all rows do."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str, newest: list[str] | None = None):
        self.spark, self.folder, self.key, self.newest = spark, folder, key, newest
        self.schema = f"{schema}, _at bigint, _part int"
        self.columns = spark.createDataFrame([], schema).columns

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(PARTS)).cast("int")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Leave `rows` for the batches after `batch_id`; -1 for what is there before the first."""
        self._write(rows.select(*self.columns).withColumn("_at", F.lit(batch_id).cast("bigint")), f"rows/{batch_id}")
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            self._write(self._last(self._read(batch_id + 1, compact=False)), f"compact/{batch_id}")

    def _write(self, rows: DataFrame, name: str) -> None:
        (rows.withColumn("_part", self.part()).repartition("_part").write.mode("overwrite")
         .partitionBy("_part").parquet(f"{self.folder}/{name}"))

    def _read(self, batch_id: int, compact: bool = True) -> DataFrame:
        """All rows that batches before `batch_id` left; each of these has written its folder."""
        last = (batch_id - 1) // COMPACT_EVERY * COMPACT_EVERY
        if not compact:  # the folder that is being made can't be read yet
            last -= COMPACT_EVERY
        folders = [f"compact/{last}"] if last > 0 else []
        folders += [f"rows/{n}" for n in range(last + 1 if last > 0 else -1, batch_id)]
        frames = [self.spark.read.schema(self.schema).parquet(f"{self.folder}/{name}") for name in folders]
        rows = frames[0]
        for frame in frames[1:]:
            rows = rows.unionByName(frame)
        return rows

    def _last(self, rows: DataFrame) -> DataFrame:
        if not self.newest:
            return rows.drop("_part")
        others = [c for c in (*self.columns, "_at") if c not in self.newest]
        return rows.groupBy(*self.newest).agg(F.max_by(F.struct(*others), "_at").alias("_row")).select(
            *(c if c in self.newest else F.col(f"_row.{c}").alias(c) for c in (*self.columns, "_at")))

    def before(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame:
        """What earlier batches left for `keys`, or all of it."""
        rows = self._read(batch_id)
        if keys is not None:
            keys = keys.select(self.key).distinct()
            parts = [r[0] for r in keys.select(self.part()).distinct().collect()]
            rows = rows.where(F.col("_part").isin(parts)).join(keys, self.key, "left_semi")
        return self._last(rows).select(*self.columns)
