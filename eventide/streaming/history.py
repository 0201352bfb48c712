"""Figures that later arrivals correct: a stream appends small sums, and readers compute the figures from all of them.

A late click changes the reach of its own day and of the days after it, a late
failure may join two outages, and the sales of a day change the forecasts after
it. Each micro-batch therefore appends only what it adds. The sums are all that
is learned; they outlast restarts, and a batch that runs again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.json import with_click, with_page_event
from eventide.plans.audience import daily_clicks, reach_by_day
from eventide.plans.pages import outages
from eventide.plans.payments import forecast_by_hour, hourly_sales
from eventide.sources.appended import append_batch, read_batches
from eventide.sources.offsets import SeenOffsets
from eventide.sources.topics import OFFSET_KEY


def append_sums(rows: DataFrame, sums: Callable[[DataFrame], DataFrame], folder: str, checkpoint: str,
                once_per_offset: bool, available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Append ``sums`` of every micro-batch to ``folder``; with ``once_per_offset`` copies of a record are left out."""
    seen = SeenOffsets(rows.sparkSession, f"{checkpoint}-offsets") if once_per_offset else None

    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.first_copies(batch, batch_id) if seen else batch
        append_batch(sums(fresh), folder, batch_id)
        fresh.unpersist()

    writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def reach_stream(records: DataFrame, folder: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep the clicks per person, ad and day of a click topic (with ``seq``); ``reach_so_far`` reads them."""
    clicks = with_click(records).select("seq", *OFFSET_KEY, "aid", "uid", "click_ms", "reason")
    return append_sums(clicks, lambda rows: daily_clicks(rows.where("reason IS NULL")), folder, checkpoint, True, **options)


def reach_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """People reached by each ad per day, right for all clicks that have arrived."""
    return reach_by_day(read_batches(spark, folder))


def outage_stream(records: DataFrame, folder: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep the successes and failures of a page-event topic; ``outages_so_far`` reads them."""
    events = with_page_event(records).select(*OFFSET_KEY, "kafka_ts", "user_id", "page_id", "status", "is_object")
    good = "is_object AND user_id IS NOT NULL AND page_id IS NOT NULL AND status IN ('success', 'fail')"
    return append_sums(events, lambda rows: rows.where(good).drop("is_object"), folder, checkpoint, True, **options)


def outages_so_far(spark: SparkSession, folder: str, min_failures: int = 2) -> DataFrame:
    """Outages of pages, those that still last without a time of recovery."""
    return outages(read_batches(spark, folder), min_failures)


def sales_stream(payments: DataFrame, folder: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep the hourly sales of a payment feed, from which ``forecast_so_far`` forecasts."""
    return append_sums(payments, hourly_sales, folder, checkpoint, False, **options)


def forecast_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sales and their forecasts from all payments that have arrived."""
    return forecast_by_hour(read_batches(spark, folder))
