"""Replace-style outputs that never delete anything.

A write goes to a new version folder below the target, named so that names
sort by time; readers take the newest committed version (one holding Spark's
``_SUCCESS`` marker). Earlier versions are left for the owner of the target
to expire, so a mistaken target path never loses data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

PREFIX = "version="


def new_version(target: str) -> str:
    """A fresh version folder below ``target``."""
    return f"{target.rstrip('/')}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def latest_version(spark: SparkSession, target: str) -> str:
    """The newest committed version folder of ``target``."""
    fs, root, jvm = _fs(spark, target)
    names = sorted(s.getPath().getName() for s in fs.listStatus(root)
                   if s.isDirectory() and s.getPath().getName().startswith(PREFIX))
    for name in reversed(names):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/{name}/_SUCCESS")):
            return f"{target.rstrip('/')}/{name}"
    raise FileNotFoundError(f"no committed version below {target}")


def _folders(spark: SparkSession, folder: str) -> list[str]:
    fs, root, _ = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()) if fs.exists(root) else []


def newest_committed(spark: SparkSession, folder: str, before: str | None = None) -> str | None:
    """The last folder by name below ``folder`` that holds a finished write, of those whose name is below ``before``."""
    fs, _, jvm = _fs(spark, folder)
    for name in reversed(_folders(spark, folder)):
        if (before is None or name < before) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS")):
            return f"{folder}/{name}"
    return None


def committed_batches(spark: SparkSession, folder: str, first: int) -> list[str]:
    """Folders ``batch_id=N`` below ``folder`` with N from ``first`` on."""
    return [f"{folder}/{n}" for n in _folders(spark, folder)
            if n.startswith("batch_id=") and int(n.removeprefix("batch_id=")) >= first]
