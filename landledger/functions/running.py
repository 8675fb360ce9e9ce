"""Running totals per key that stay balanced when one key is very large.

A plain `sum(...).over(Window.partitionBy(key).orderBy(id))` sends every row
of a key to one task. One bulk booking can hold a large share of all
receipts, so the running total is computed in two levels instead: rows are
cut into chunks of consecutive ids, each chunk is summed (a partial
aggregate), the chunk sums are prefix-summed per key (few rows per key), and
the running total inside a chunk is a window over at most `chunk_ids` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.money import MONEY_SUM

# Ids per chunk. A chunk holds at most this many rows of one key, and a key
# spans at most (largest id / CHUNK_IDS) chunks.
CHUNK_IDS = 1 << 16

CHUNK = "_chunk"


def chunked_running_total(df: DataFrame, key: str, order_id: str, value: str,
                          out: str = "running", chunk_ids: int | None = None,
                          base: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Inclusive running total of `value` per `key` in `order_id` order.

    `order_id` must be a non-negative integer, unique within a key. Returns
    (rows, chunks): `rows` is `df` plus `_chunk` and `out`; `chunks` has one
    row per (key, _chunk) with `chunk_lo` and `chunk_hi`, the running total
    before the chunk's first row and after its last one. `base`, one row per
    key with a `base` column, starts a key's total at that value (a stream
    continuing from earlier batches); it meets only the small chunk table.
    """
    size = chunk_ids or CHUNK_IDS
    rows = df.withColumn(CHUNK, F.expr(f"`{order_id}` div {size}"))
    totals = rows.groupBy(key, CHUNK).agg(F.sum(value).alias("_chunk_total"))
    before = (Window.partitionBy(key).orderBy(CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    chunks = (totals
              .withColumn("chunk_lo", F.coalesce(F.sum("_chunk_total").over(before),
                                                 F.lit(0)).cast(MONEY_SUM))
              .withColumn("chunk_hi", (F.col("chunk_lo") + F.col("_chunk_total"))
                          .cast(MONEY_SUM))
              .drop("_chunk_total"))
    if base is not None:
        start = F.coalesce(F.col("base"), F.lit(0))
        chunks = (chunks.join(base.select(key, "base"), key, "left")
                  .withColumn("chunk_lo", (F.col("chunk_lo") + start).cast(MONEY_SUM))
                  .withColumn("chunk_hi", (F.col("chunk_hi") + start).cast(MONEY_SUM))
                  .drop("base"))
    upto = (Window.partitionBy(key, CHUNK).orderBy(order_id)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.withColumn("_local", F.sum(value).over(upto))
    result = (local.join(chunks.select(key, CHUNK, "chunk_lo"), [key, CHUNK])
              .withColumn(out, (F.col("chunk_lo") + F.col("_local")).cast(MONEY_SUM))
              .drop("_local", "chunk_lo"))
    return result, chunks


def spread_to_chunks(chunks: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Copy one row per key of `dim` onto each of the key's chunks.

    Joining per-key attributes to chunked rows on (key, _chunk) instead of key
    alone keeps a hot key's rows spread over many tasks; only the small chunk
    table is joined on the key itself.
    """
    return chunks.select(key, CHUNK).join(dim, key)


def first_reaching(rows: DataFrame, chunks: DataFrame, dim: DataFrame, key: str,
                   order_id: str, running: str, threshold: str,
                   out: str) -> DataFrame:
    """Per key, the first `order_id` whose running total reaches `threshold`.

    `dim` holds one `threshold` per key; keys never reaching it are absent.
    """
    limits = spread_to_chunks(chunks, dim.select(key, threshold), key)
    return (rows.join(limits, [key, CHUNK])
            .filter(F.col(running) >= F.col(threshold))
            .groupBy(key).agg(F.min(order_id).alias(out)))
