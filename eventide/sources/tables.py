"""Reading the landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def sequence(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """Longs from ``first`` to ``last``, both included, as column ``value``."""
    return spark.range(first, last + 1, numPartitions=partitions).withColumnRenamed("id", "value")
