"""Publishing a set of tables together as one version.

No table format with multi-table transactions is assumed. Every table of a
run is written under `<root>/<version>/<name>`, and only then is a one-row
manifest written under `<root>/_manifests/<version>`. Readers take the newest
version that has a manifest, so they see all of a run's tables or none.
Writing the same version again overwrites the same folders, so a retried run
leaves one copy.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.lineage import stage

__all__ = ["publish", "latest_version", "stage"]


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str, version: str) -> str:
    """Write `tables` as version `version` under `root`; return the folder."""
    folder = os.path.join(root, version)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    manifest = spark.createDataFrame(
        [(version, json.dumps(sorted(tables)), dt.datetime.now(dt.timezone.utc).isoformat())],
        "version string, tables string, published_at string")
    manifest.coalesce(1).write.mode("overwrite").json(os.path.join(root, "_manifests", version))
    return folder


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version under `root`, or None."""
    path = os.path.join(root, "_manifests")
    try:
        m = spark.read.schema("version string").option("recursiveFileLookup", "true").json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = m.agg(F.max("version")).first()
    return row[0] if row else None
