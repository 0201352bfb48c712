"""Continuous word jobs on Structured Streaming.

Line files land in a folder; the file source records which files it has
read in the query's checkpoint, and the aggregation state lives in the state
store under the same checkpoint, so a stopped query resumes where it left
off. Results go to sinks that make a replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import word_message
from eventide.plans.words import word_counts
from eventide.sources.appended import append_batch
from eventide.sources.files import text_stream
from eventide.sources.keyed import KeyedTable


def ingest_lines(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every landed line to a Parquet folder, each file exactly once.

    The file sink commits each micro-batch in its own log, so a batch that is
    replayed after a failure is not written twice.
    """
    lines = text_stream(spark, landing, max_files_per_trigger)
    writer = lines.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def word_count_stream(spark: SparkSession, landing: str, table: str, messages: str, checkpoint: str,
                      banned: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Continuous word count: running counts per word, upserted as absolute values.

    In ``update`` mode each micro-batch carries the new absolute count of every
    word it changed. ``foreachBatch`` writes them into a keyed table under the
    batch id and publishes them as ``word:::count`` messages under the same
    id; ``sources.appended.read_batches`` gives them once, however often a batch
    ran.
    """
    counts = word_counts(text_stream(spark, landing, max_files_per_trigger), banned)
    store = KeyedTable(spark, table, ["word"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        store.upsert(batch, batch_id)
        append_batch(batch.select(word_message(F.col("word"), F.col("count")).alias("value")), messages, batch_id, "text")
        batch.unpersist()

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def stored_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """The word-count table written by ``word_count_stream``."""
    return KeyedTable(spark, table, ["word"]).read().select("word", "count")


def insert_only(df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Write a stream in ``append`` mode: rows are emitted once, never updated.

    Spark refuses to start an updating aggregation without a watermark in this
    mode, which is the guarantee an insert-only consumer relies on.
    """
    return (df.writeStream.outputMode("append").format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
