"""Versioned result tables for micro-batch merges.

Each micro-batch writes the merged table as ``<root>/v=<batch_id>``. A replayed
batch (after a restart) rebuilds the same version from the version before it,
so a stop never skips or double-applies rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root`` (those with a success marker), ascending."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            marker = spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """The newest committed version (optionally older than ``before``), or an empty table."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(root, f"v={vs[-1]}"))


def merge_batch(batch: DataFrame, batch_id: int, root: str, schema,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Write ``merge(previous, batch)`` as version ``batch_id`` (replacing a partial earlier attempt)."""
    spark = batch.sparkSession
    previous = read_latest(spark, root, schema, before=batch_id)
    merged = merge(previous, batch)
    merged.write.mode("overwrite").parquet(os.path.join(root, f"v={batch_id}"))
