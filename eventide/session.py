"""Spark session defaults and shared-folder helpers.

Jobs that cut lineage or keep streaming state write under the folder that the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    STATE_STORE_CONF: ROCKSDB,
}


def build_session(app_name: str = "eventide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which keyed processors need."""
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as named in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder; on a cluster its absence
    is an error, because executors do not share their local disks.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a folder that all machines share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once for several consumers.

    The rows are written to the shared checkpoint folder and the lineage is cut
    (``checkpoint``), so a lost executor does not recompute them.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
