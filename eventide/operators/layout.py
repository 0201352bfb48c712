"""Data layout: rebalancing, compaction, custom placement and skew profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int = 8) -> DataFrame:
    """Spread rows round-robin over exactly ``n`` partitions (a full shuffle).

    Each partition ends up within N/n +- p rows, where p is the number of input
    partitions. Adaptive execution leaves an explicit partition count alone.
    """
    return df.repartition(n)


def compact(df: DataFrame, n: int = 1) -> DataFrame:
    """Gather rows into at most ``n`` partitions without a shuffle (``coalesce``)."""
    return df.coalesce(n)


def partition_by_id(df: DataFrame, partition: Column, n: int) -> DataFrame:
    """Place each row in the partition that an integer expression names (0..n-1)."""
    return df.repartitionById(n, partition)


def partition_profile(df: DataFrame, stage: str) -> DataFrame:
    """Rows per non-empty partition of ``df``: ``stage, partition, rows``."""
    return (df.select(F.spark_partition_id().alias("partition"))
            .groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(stage).alias("stage"), "partition", "rows"))


def skew_profile(df: DataFrame, n: int = 8) -> DataFrame:
    """Rows per partition as read (``before``) and after round-robin rebalancing (``after``)."""
    return partition_profile(df, "before").unionByName(partition_profile(rebalance(df, n), "after"))


def input_partitions(df: DataFrame) -> int:
    """Number of partitions the plan of ``df`` produces (planning only, no job)."""
    return int(df._jdf.rdd().getNumPartitions())


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin before CPU-heavy per-row work when the input has
    fewer partitions than the cluster has cores (a few large row groups).

    A large input already has many more partitions than cores and is left
    untouched, so no shuffle is added at scale.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if input_partitions(df) < want else df
