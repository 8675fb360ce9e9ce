"""Materializing a reused intermediate result once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from landledger.session import checkpoint_dir


def stage(df: DataFrame) -> DataFrame:
    """Compute `df` once for the steps that reuse it.

    With a shared checkpoint folder configured, this is a reliable checkpoint:
    the lineage is cut, so a lost executor does not force the whole chain to
    be recomputed. Without one, the rows are cached (memory, then disk)."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
