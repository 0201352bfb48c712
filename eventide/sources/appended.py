"""Append-only outputs of micro-batches that a replay does not repeat.

Every attempt at a batch writes a folder of its own below the batch id, so an
attempt never disturbs another. A batch is a function of its input, so all its
attempts hold the same rows, and readers take one of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH, ATTEMPT = "batch_id", "attempt"
NOTHING_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def append_batch(rows: DataFrame, folder: str, batch_id: int, file_format: str = "parquet") -> None:
    """Write one attempt at a batch."""
    path = f"{folder.rstrip('/')}/{BATCH}={int(batch_id)}/{ATTEMPT}=a{uuid.uuid4().hex}"
    rows.write.format(file_format).save(path)


def read_batches(spark: SparkSession, folder: str, file_format: str = "parquet") -> DataFrame:
    """All appended rows, each batch once, with their ``batch_id``."""
    log = spark.read.option("basePath", folder).format(file_format).load(folder)
    taken = log.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))
    return log.join(taken, [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` opens, or None while nothing has been written.

    Any other failure to read is raised, so lost storage is never taken for a fresh start.
    """
    try:
        return read()
    except AnalysisException as e:
        if (e.getCondition() or "").split(".")[0] in NOTHING_YET:
            return None
        raise
