"""Spark session settings the ledger jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every ledger job expects: UTC calendar dates, adaptive execution
# with skew splitting (one bulk booking may hold a large share of receipts),
# ANSI arithmetic so decimal overflow fails loudly instead of turning NULL.
LEDGER_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps every receipt id ever seen; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "landledger", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the ledger settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**LEDGER_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    The folder comes from the session (`spark.checkpoint.dir`) or from the
    context; when only the session names it, the context is pointed at it so
    that `DataFrame.checkpoint` writes there."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value
    return None


def state_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's durable state, under the cluster's shared
    checkpoint folder (else the streaming checkpoint root, else the
    warehouse folder)."""
    import os
    import uuid

    root = (checkpoint_dir(spark)
            or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
            or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_landledger_state"))
    return os.path.join(root, "landledger", f"{name}-{uuid.uuid4().hex}")
