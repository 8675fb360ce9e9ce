"""Reading input tables and pinning results that several steps share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # folders of pinned tables


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pinned(df: DataFrame, rows: int | None = None) -> DataFrame:
    """`df` computed once, as a table in the cluster's checkpoint folder.

    Later steps read the written rows, so they all see the same ones, and a lost
    executor costs no recomputation of earlier steps. The folder is the one
    that the session names in `spark.checkpoint.dir`; only where none is named,
    one beside the warehouse is used. The files stay until `unpinned` or the cluster
    clears them. The shuffle files behind `df` are of no more use once the table
    is written, so they are removed then, not at the end of the job.

    Python functions in `df` get at most `rows` rows at once, if given. Wide rows need it:
    Spark and Python each hold a whole batch, and keep much of that memory afterwards."""
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{folder.rstrip('/')}/steps/{uuid.uuid4().hex}"
    settings = {SHUFFLE_CLEANUP: "true"} | ({BATCH_ROWS: str(rows)} if rows else {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    written = spark.read.schema(df.schema).parquet(path)
    WRITTEN[written] = path
    return written


def unpinned(written: DataFrame) -> None:
    """Delete the files of a table that `pinned` returned, when no later step reads it."""
    path = written.sparkSession._jvm.org.apache.hadoop.fs.Path(WRITTEN.pop(written))
    path.getFileSystem(written.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
