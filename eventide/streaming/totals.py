"""Totals that are kept up to date while events stream in: spend per user, the site's traffic of the day,
words of one frequency, and sessions of sensor activity."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle,
                                                       TimerValues)

from eventide.functions.json import with_page_event
from eventide.functions.timefmt import MS_PER_DAY, UTC_PLUS_8_MS
from eventide.plans.pages import since_midnight
from eventide.plans.words import word_counts
from eventide.session import rocksdb_state, run_folder
from eventide.sources.appended import append_batch, read_batches
from eventide.sources.keyed import KeyedTable
from eventide.sources.offsets import SeenOffsets
from eventide.sources.tables import read_table
from eventide.sources.topics import OFFSET_KEY


def _start(rows: DataFrame, checkpoint: str, mode: str, write, available_now: bool, interval: str) -> StreamingQuery:
    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with rocksdb_state(rows.sparkSession):
        return writer.start()


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table read as a stream, all files that are waiting in one micro-batch.

    The pattern also finds a table that is a single file.
    """
    schema = read_table(spark, root, name).schema
    return spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/{name}.*")


# Spend per user


def spend_stream(orders: DataFrame, passed: str, totals: str, checkpoint: str, available_now: bool = False,
                 interval: str = "10 seconds") -> StreamingQuery:
    """Orders without repeats appended to ``passed``, and each user's number of orders and money in a keyed table.

    The state store keeps the first row of every ``order_id`` together with the
    times of the first and the last batch that held it. Both are equal only in the
    batch that brought the order, so a repeat of any age is recognised.
    """
    firsts = orders.withColumn("read_at", F.current_timestamp()).groupBy("order_id").agg(
        F.min_by(F.struct("seq", "user_id", "money"), "seq").alias("order"),
        F.min("read_at").alias("first_read"), F.max("read_at").alias("last_read"))
    store = KeyedTable(orders.sparkSession, totals, ["user_id"])

    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("first_read = last_read").select("order_id", "order.*").persist()
        append_batch(fresh, passed, batch_id)
        sums = fresh.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("money").cast("long")).alias("money"))
        before = store.before(batch_id)
        if before is not None:
            users = sums.select(F.col("user_id").alias("u"))
            known = before.join(users, F.col("user_id").eqNullSafe(F.col("u")), "left_semi")
            sums = sums.unionByName(known).groupBy("user_id").agg(F.sum("orders").alias("orders"), F.sum("money").alias("money"))
        store.upsert(sums, batch_id)
        fresh.unpersist()

    return _start(firsts, checkpoint, "update", add, available_now, interval)


def user_spend_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders and money of each user after streaming the order feed, every order counted once."""
    work = run_folder(spark, "spend")
    spend_stream(table_stream(spark, root, "money_orders"), f"{work}/orders", f"{work}/totals", f"{work}/checkpoint",
                 available_now=True).awaitTermination()
    return KeyedTable(spark, f"{work}/totals", ["user_id"]).read().select("user_id", "orders", "money")


# Traffic of the day

VISITOR_SHARES = 64
VISITORS_OUTPUT = "second long, change long"


class VisitorsOfDay(StatefulProcessor):
    """Per day and share of the users: when each was first seen, as changes to the number of new visitors per second.

    A timer at the next midnight empties the state. Views of a day that is over
    are left out.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.first = handle.getMapState("first", "user_id long", "second long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        midnight = int(key[0])
        if timerValues.getCurrentWatermarkInMs() >= midnight:
            return
        some_known = self.first.exists()
        if not some_known:
            self.handle.registerTimer(midnight)
        earliest = pd.concat([frame.groupby("user_id")["second"].min() for frame in rows]).groupby(level=0).min()
        changes: dict[int, int] = {}
        for user, second in earliest.items():
            before = self.first.getValue((int(user),)) if some_known else None
            if before is not None and before[0] <= second:
                continue
            if before is not None:
                changes[before[0]] = changes.get(before[0], 0) - 1
            changes[int(second)] = changes.get(int(second), 0) + 1
            self.first.updateValue((int(user),), (int(second),))
        yield pd.DataFrame(list(changes.items()), columns=["second", "change"]).astype("int64")

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.first.clear()
        return iter([])

    def close(self) -> None:
        pass


def traffic_streams(records: DataFrame, folder: str, checkpoint: str, delay: str = "1 hour", available_now: bool = False,
                    interval: str = "1 second") -> list[StreamingQuery]:
    """Page views per second and new visitors per second of a topic of page events, appended below ``folder``.

    Two queries, as only views need every record once: copies of a record change
    nothing for visitors. ``site_traffic`` reads the figures while both run. A
    day's visitors are forgotten once events come ``delay`` after its midnight.
    """
    events = with_page_event(records)
    good = F.col("is_object") & F.col("user_id").isNotNull() & F.col("page_id").isNotNull()
    second = F.unix_seconds(F.date_trunc("second", "kafka_ts")).alias("second")
    seen = SeenOffsets(records.sparkSession, f"{checkpoint}/offsets")

    def count(batch: DataFrame, batch_id: int) -> None:
        rows = seen.first_copies(batch, batch_id)
        append_batch(rows.where("is_view").groupBy("second").agg(F.count(F.lit(1)).alias("views")), f"{folder}/views", batch_id)
        rows.unpersist()

    views = _start(events.select(*OFFSET_KEY, second, F.coalesce(good, F.lit(False)).alias("is_view")), f"{checkpoint}/views",
                   "append", count, available_now, interval)
    local_ms = F.unix_millis("kafka_ts") + UTC_PLUS_8_MS
    visits = (events.where(good).withWatermark("kafka_ts", delay).select(
        (local_ms - F.pmod(local_ms, F.lit(MS_PER_DAY)) + (MS_PER_DAY - UTC_PLUS_8_MS)).alias("midnight"),
        F.pmod(F.xxhash64("user_id"), F.lit(VISITOR_SHARES)).alias("share"), "user_id", second)
        .groupBy("midnight", "share").transformWithStateInPandas(VisitorsOfDay(), VISITORS_OUTPUT, "Append", "EventTime"))
    visitors = _start(visits, f"{checkpoint}/visitors", "append",
                      lambda batch, batch_id: append_batch(batch, f"{folder}/visitors", batch_id), available_now, interval)
    return [views, visitors]


def site_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Views and visitors since local midnight at every second with a view, from what ``traffic_streams`` wrote so far."""
    views = read_batches(spark, f"{folder}/views").groupBy("second").agg(F.sum("views").alias("views"))
    new = read_batches(spark, f"{folder}/visitors").groupBy("second").agg(F.sum("change").alias("new"))
    return since_midnight(views.join(new, "second", "left"))


def site_traffic_live(spark: SparkSession, root: str) -> DataFrame:
    """The site's views and visitors of the day so far, second by second, after streaming the page-event topic."""
    work = run_folder(spark, "traffic")
    for query in traffic_streams(table_stream(spark, root, "page_status_feed"), work, f"{work}/checkpoint", available_now=True):
        query.awaitTermination()
    return site_traffic(spark, work)


# Words of one frequency


def frequency_stream(lines: DataFrame, table: str, checkpoint: str, frequency: int = 2, available_now: bool = False,
                     interval: str = "5 seconds") -> StreamingQuery:
    """Keep the words that have been seen exactly ``frequency`` times in a keyed table.

    A word enters when its count reaches ``frequency`` and is deleted when it is seen again.
    """
    store = words_of_frequency(lines.sparkSession, table)

    def keep(batch: DataFrame, batch_id: int) -> None:
        reached = batch.where(F.col("count") >= frequency)
        store.upsert(reached.select("word", F.col("count").alias("frequency"),
                                    (F.col("count") > frequency).alias("deleted")), batch_id)

    return _start(word_counts(lines), checkpoint, "update", keep, available_now, interval)


def words_of_frequency(spark: SparkSession, table: str) -> KeyedTable:
    """The table that ``frequency_stream`` keeps."""
    return KeyedTable(spark, table, ["word"], deleted="deleted")


# Sessions of sensor activity


def session_stream(readings: DataFrame, sink: str, checkpoint: str, gap_us: int = 10_000_000, delay: str = "1 minute",
                   available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Append each burst of a sensor's activity once it is over: ``sensor_id, session_start, session_end, total, lines``.

    Lines up to ``gap_us`` apart share a session. Open sessions are kept in the
    state store, and a late line joins those that it closes the gap between. A
    session is over when lines arrive more than ``delay`` after its end; lines
    later than that are left out.
    """
    session = F.session_window("arrived_at", f"{gap_us} microseconds")
    bursts = (readings.withWatermark("arrived_at", delay).groupBy("sensor_id", session.alias("session"))
              .agg(F.min("arrived_at").alias("session_start"), F.max("arrived_at").alias("last_line"),
                   F.sum(F.col("count").cast("long")).alias("total"), F.count(F.lit(1)).alias("lines"))
              .select("sensor_id", "session_start",
                      F.timestamp_micros(F.unix_micros("last_line") + gap_us).alias("session_end"), "total", "lines"))
    return _start(bursts, checkpoint, "append", lambda batch, batch_id: append_batch(batch, sink, batch_id), available_now,
                  interval)
