"""Topic records: landed Kafka feeds as tables, and live Kafka streams.

A landed feed has one row per delivery, so a redelivered record appears more
than once with the same ``(kafka_partition, kafka_offset)``. A topic read keeps
one record per offset: the copy that landed first (least ``seq``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OFFSET_KEY = ("kafka_partition", "kafka_offset")


def first_delivery(feed: DataFrame, columns: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per offset: ``columns`` of the copy with the least ``order``.

    The aggregate is partial (map-side) and shuffles only the offset key and
    the requested columns, so decode before calling to keep rows narrow.
    """
    rest = [c for c in columns if c not in OFFSET_KEY and c != order]
    best = F.min_by(F.struct(F.col(order), *[F.col(c) for c in rest]), F.col(order)).alias("_first")
    return (feed.groupBy(*OFFSET_KEY).agg(best)
            .select(*OFFSET_KEY, *[F.col(f"_first.{c}").alias(c) for c in [order] + rest]))


def distinct_offsets(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per offset for feeds whose repeated offsets are whole-row copies."""
    return feed.select(*columns).dropDuplicates(list(OFFSET_KEY))


def land_topic(feed: DataFrame) -> DataFrame:
    """Every record of a topic once per offset, value as text, nothing parsed."""
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "value"]
    if "seq" in feed.columns:
        return first_delivery(feed, cols).select(*cols)
    return distinct_offsets(feed, cols)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """A live topic as a stream of ``kafka_partition, kafka_offset, kafka_ts, value``.

    Positions come from the query's checkpoint on restart, not from consumer
    group offsets; new partitions of a subscribed topic are picked up as they
    appear. Offsets that the topic no longer holds fail the query, unless
    ``options`` set ``failOnDataLoss``. Requires the Spark Kafka connector on
    the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias("value"))


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish the ``value`` column (and ``key`` when present) to a topic in one batch job.

    Without a key the producer spreads records over partitions.
    """
    cols = [c for c in ("key", "value") if c in df.columns]
    (df.select(*cols).write.format("kafka")
       .option("kafka.bootstrap.servers", bootstrap_servers)
       .option("topic", topic).save())


def write_topic_stream(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Publish a stream's ``value`` column (and ``key`` when present) to a topic.

    Delivery is at least once; the checkpoint records what was published."""
    cols = [c for c in ("key", "value") if c in df.columns]
    return (df.select(*cols).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
