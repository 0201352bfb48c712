"""Page-event topic jobs: a typed table over a JSON topic and a status filter ETL.

In ``page_status_feed`` a repeated (partition, offset) is a whole-row copy,
so a topic read keeps one row per offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.json import with_page_event
from eventide.functions.timefmt import local_day
from eventide.operators.layout import spread_small_input
from eventide.operators.scan import prefix_scan
from eventide.sources.tables import read_table
from eventide.sources.topics import distinct_offsets

FEED = "page_status_feed"


def _decoded_offsets(feed: DataFrame) -> DataFrame:
    """Decoded page events, one per offset. Decoding comes first and the per-offset
    de-duplication after it, so filters on decoded fields stay above the
    de-duplication and cannot be pushed into the decoding projections."""
    raw = spread_small_input(feed.select("kafka_partition", "kafka_offset", "value"))
    return distinct_offsets(with_page_event(raw),
                            ["kafka_partition", "kafka_offset", "value", "user_id", "page_id", "status", "is_object"])


def page_event_table(feed: DataFrame) -> DataFrame:
    """One typed row per offset: ids as integers (bare or quoted digits), status as given,
    ``valid`` false when the value is not a JSON object."""
    return _decoded_offsets(feed).select("kafka_partition", "kafka_offset", "user_id", "page_id", "status",
                                         F.col("is_object").alias("valid"))


def successful_events(table: DataFrame) -> DataFrame:
    """Valid events (both ids integers) whose status is exactly ``success``."""
    return (table.where(F.col("valid") & F.col("user_id").isNotNull() & F.col("page_id").isNotNull()
                        & (F.col("status") == F.lit("success")))
            .select("user_id", "page_id", "status"))


def invalid_events(feed: DataFrame) -> DataFrame:
    """Records that are not JSON objects (``malformed``) or lack an integer user or page
    id (``bad_id``), once per offset, with the value as received."""
    events = _decoded_offsets(feed)
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
               .when(F.col("user_id").isNull() | F.col("page_id").isNull(), F.lit("bad_id")))
    return (events.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "value", "reason"))


def to_json_messages(df: DataFrame) -> DataFrame:
    """Rows as compact JSON ``value`` messages for the output topic."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("value"))


def json_topic_table(spark: SparkSession, root: str, name: str = "page_events") -> DataFrame:
    """The page-event topic as a typed table registered under ``name`` for SQL."""
    page_event_table(read_table(spark, root, FEED)).createOrReplaceTempView(name)
    return spark.table(name)


SUCCESSFUL_EVENTS_SQL = """
SELECT user_id, page_id, status FROM {table}
WHERE valid AND user_id IS NOT NULL AND page_id IS NOT NULL AND status = 'success'
"""


def status_filter_etl(spark: SparkSession, root: str, table: str = "page_events") -> DataFrame:
    """Successful page events copied as typed rows, selected in SQL from the typed topic table."""
    json_topic_table(spark, root, table)
    return spark.sql(SUCCESSFUL_EVENTS_SQL.format(table=table))


def page_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Page-event records that cannot be typed, with the reason, for a quarantine table."""
    return invalid_events(read_table(spark, root, FEED))


def traffic_by_second(views: DataFrame) -> DataFrame:
    """Page views and distinct visitors since local midnight, at the end of each second with a view.

    ``views`` has ``user_id`` and ``viewed_at``. A visitor counts from the first
    view of the day on, so both figures are running sums over one row per second.
    """
    timed = views.select("user_id", F.unix_seconds(F.date_trunc("second", "viewed_at")).alias("second"))
    timed = timed.withColumn("day", local_day(F.col("second") * 1000))
    arrivals = (timed.groupBy("day", "user_id").agg(F.min("second").alias("second"))
                .groupBy("day", "second").agg(F.count(F.lit(1)).alias("new")))
    return since_midnight(timed.groupBy("second").agg(F.count(F.lit(1)).alias("views")).join(
        arrivals.select("second", "new"), "second", "left"))


def since_midnight(seconds: DataFrame) -> DataFrame:
    """``tick_time, day, pv, uv`` at the end of each ``second`` from its ``views`` and ``new`` visitors (null: none)."""
    so_far = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    return seconds.withColumn("day", local_day(F.col("second") * 1000)).select(
        F.timestamp_seconds(F.col("second") + 1).alias("tick_time"), "day", F.sum("views").over(so_far).alias("pv"),
        F.sum(F.coalesce("new", F.lit(0))).over(so_far).alias("uv"))


def timed_events(feed: DataFrame) -> DataFrame:
    """Page events with integer user and page ids, one per offset, with ``kafka_ts`` and ``status`` as given."""
    feed = spread_small_input(feed.select("kafka_partition", "kafka_offset", "kafka_ts", "value"))
    events = distinct_offsets(with_page_event(feed), ["kafka_partition", "kafka_offset", "kafka_ts", "user_id", "page_id",
                                                      "status", "is_object"])
    return events.where(F.col("is_object") & F.col("user_id").isNotNull() & F.col("page_id").isNotNull()).drop("is_object")


def page_views(feed: DataFrame) -> DataFrame:
    """``user_id, kafka_ts`` of every view, whatever its status."""
    return timed_events(feed).select("user_id", "kafka_ts")


def site_traffic_live(spark: SparkSession, root: str) -> DataFrame:
    """The site's views and visitors of the day so far, second by second."""
    return traffic_by_second(page_views(read_table(spark, root, FEED)).withColumnRenamed("kafka_ts", "viewed_at"))


HOUR_US = 3_600_000_000


def outages(events: DataFrame, min_failures: int = 2, bucket_us: int = HOUR_US) -> DataFrame:
    """Runs of at least ``min_failures`` failures of a page without a success between them.

    ``events`` has ``kafka_partition, kafka_offset, kafka_ts, user_id, page_id,
    status``; other values of ``status`` than ``success`` and ``fail`` are left
    out. A run is known by the number of the page's successes before it, a running
    count that splits a busy page by time. The success that follows ends the run;
    without one it still lasts and ``recovered_at`` is null.
    """
    timed = (events.where(F.col("status").isin("success", "fail"))
             .select("*", F.unix_micros("kafka_ts").alias("at"), (F.col("status") == "fail").alias("failed")))
    counted = prefix_scan(timed, "at", {"successes": ("sum", F.when(F.col("failed"), 0).otherwise(1).cast("long"))},
                          keys=["page_id"], tiebreak=["kafka_partition", "kafka_offset"], bucket_width=bucket_us)
    run = F.when(F.col("failed"), F.col("successes")).otherwise(F.col("successes") - 1)
    failure = F.when(F.col("failed"), F.struct("at", "kafka_partition", "kafka_offset", "kafka_ts"))
    # People are counted once per run before the runs are summed up.
    people = counted.groupBy("page_id", run.alias("run"), F.when(F.col("failed"), F.col("user_id")).alias("user_id")).agg(
        F.min(failure).alias("first"), F.count_if("failed").alias("failures"),
        F.min(F.when(~F.col("failed"), F.col("kafka_ts"))).alias("recovered_at"))
    runs = people.groupBy("page_id", "run").agg(
        F.min("first").alias("first"), F.sum("failures").alias("failures"), F.count("user_id").alias("users"),
        F.min("recovered_at").alias("recovered_at"))
    return runs.where(F.col("failures") >= min_failures).select(
        "first.kafka_partition", "first.kafka_offset", "page_id", F.col("first.kafka_ts").alias("started_at"), "failures",
        "users", "recovered_at")


def page_outages(spark: SparkSession, root: str, min_failures: int = 2) -> DataFrame:
    """Pages that failed several times in a row, the people affected and when they recovered."""
    return outages(timed_events(read_table(spark, root, FEED)), min_failures)
