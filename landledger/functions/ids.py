"""Fresh ids for appended rows, assigned in a given order without one task.

A global `row_number()` window runs in a single task. Here rows are cut into
buckets by equal-width ranges of the first order column, numbered inside
each bucket, and each bucket's offset comes from a prefix sum over the
per-bucket counts (one row per bucket, so it is broadcast with a known
bound). Bucket assignment depends only on the row's own values, so the
counts and the positions agree however often Spark recomputes them (range
partitioning by sampling would not guarantee that).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64
# Target rows per bucket; more rows get more buckets.
ROWS_PER_BUCKET = 1_000_000


def _as_number(col: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(col)
    if dtype == "date":
        return F.unix_date(col).cast("bigint")
    return col.cast("double")


def dense_index(df: DataFrame, order: list[str], out: str,
                start: Column | int = 1, buckets: int | None = None) -> DataFrame:
    """Add `out` = start, start+1, ... following `order`.

    Rows equal in every order column get distinct ids in an unspecified
    order among themselves."""
    dtype = dict(df.dtypes)[order[0]]
    key = _as_number(F.col(order[0]), dtype)
    lo, hi, n = df.agg(F.min(key), F.max(key), F.count("*")).first()
    buckets = buckets or max(BUCKETS, -(-n // ROWS_PER_BUCKET))
    if lo is None:
        bucket = F.lit(0)
    else:
        width = (float(hi) - float(lo)) / buckets or 1.0
        # NULL keys sort first, so they take the bucket before all others.
        bucket = (F.when(key.isNull(), F.lit(-1))
                  .otherwise(F.least(F.floor((key - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1))))
    keyed = df.withColumn("_bucket", bucket.cast("int"))
    local = keyed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bucket")
                                    .orderBy(*[F.asc_nulls_first(c) for c in order])))
    counts = keyed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_off"))
    base = F.lit(start) if isinstance(start, int) else start
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (base + F.col("_off") + F.col("_pos") - 1).cast("bigint"))
            .drop("_bucket", "_pos", "_off"))


def next_id(table: DataFrame, id_col: str) -> int:
    """One above the largest id in `table` (1 for an empty table).

    A single aggregated value comes back to the driver."""
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top"))
    return top.select((F.col("_top") + 1).alias("_next")).first()[0]
