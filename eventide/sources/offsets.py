"""The offsets of a topic that earlier micro-batches have read.

They are kept as intervals for each topic partition. Neighbouring intervals grow
together, so the record stays as small as the topic has gaps, however many
records go by, and a copy of any age is still recognised. Every batch writes the
record anew under its number, and a batch that runs again starts from the same
one as before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.topics import OFFSET_KEY, distinct_offsets, first_delivery
from eventide.sources.versioned import newest_committed

# Offsets are compared in blocks of this many (as a power of two), which spreads a busy partition over tasks.
BLOCK_BITS = 16


def offset_block(offset: str | Column) -> Column:
    return F.shiftright(offset, BLOCK_BITS)


def offset_intervals(records: DataFrame) -> DataFrame:
    """``kafka_partition, first, last`` of each run of offsets without a gap within a block."""
    within = Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset")
    return (records.select(*OFFSET_KEY, offset_block("kafka_offset").alias("block"))
            .withColumn("run", F.col("kafka_offset") - F.row_number().over(within))
            .groupBy("kafka_partition", "block", "run").agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"))
            .select("kafka_partition", "first", "last"))


def merged_intervals(intervals: DataFrame) -> DataFrame:
    """Intervals that touch or overlap joined into one."""
    before = Window.partitionBy("kafka_partition").orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn("starts", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    return (starts.withColumn("run", F.sum("starts").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("kafka_partition", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("kafka_partition", "first", "last"))


class SeenOffsets:
    """Record of read offsets in a folder, for one query."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def before(self, batch_id: int) -> DataFrame | None:
        """Intervals that the batches before ``batch_id`` have read."""
        newest = newest_committed(self.spark, self.folder, f"{batch_id:018d}")
        return self.spark.read.parquet(newest) if newest else None

    def first_copies(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` whose offset no earlier batch has read; of copies within it the one with least ``seq``.

        The result is kept in memory or on disk until ``unpersist``, and its offsets are added to the record.
        """
        fresh = (first_delivery if "seq" in batch.columns else distinct_offsets)(batch, batch.columns)
        known = self.before(batch_id)
        if known is not None:
            span = batch.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("least"), F.max("kafka_offset").alias("most"))
            near = known.join(span, "kafka_partition").where("first <= most AND last >= least").select(
                F.col("kafka_partition").alias("p"), "first", "last", F.explode(F.sequence(
                    offset_block(F.greatest("first", "least")), offset_block(F.least("last", "most")))).alias("block"))
            fresh = fresh.join(near, (F.col("kafka_partition") == F.col("p")) & (offset_block("kafka_offset") == F.col("block"))
                               & F.col("kafka_offset").between(F.col("first"), F.col("last")), "left_anti")
        fresh = fresh.persist()
        read = offset_intervals(fresh)
        merged_intervals(read if known is None else known.unionByName(read)).coalesce(1).write.parquet(
            f"{self.folder}/{batch_id:018d}-{uuid.uuid4().hex}")
        return fresh
