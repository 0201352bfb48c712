"""Order-feed jobs: projections, routing, event-time windows, watermarks and lateness.

``money_orders`` rows arrive in ``seq`` order; ``create_ms`` is the event
time, which runs out of order against arrival. A null ``user_id`` is a group
of its own everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.lateness import classify_lateness, route_late, window_firings
from eventide.operators.lateness import watermark_trace as trace_watermark
from eventide.operators.layout import compact, rebalance as spread, skew_profile
from eventide.operators.scan import DEFAULT_BUCKET_WIDTH, prefix_scan
from eventide.operators.reduce import process_groups
from eventide.sources.tables import read_table

FEED = "money_orders"
WINDOW_MS = 5_000
DELAY_MS = 3_000
LATENESS_MS = 5_000


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED)


def as_events(orders: DataFrame) -> DataFrame:
    """Orders as event rows: event time from epoch ms and a constant column."""
    return orders.select("seq", "order_id", "user_id", "money",
                         F.timestamp_millis("create_ms").alias("event_time"), F.lit(1).alias("one"))


def event_windows(orders: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Group orders by user and epoch-aligned event-time window (``w`` struct)."""
    return orders.withColumn("event_time", F.timestamp_millis("create_ms")).groupBy(
        "user_id", F.window("event_time", size).alias("w"))


def _window_cols() -> list:
    return ["user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def project(spark: SparkSession, root: str) -> DataFrame:
    """Each order reshaped into an event row with a constant ``one``."""
    return as_events(_orders(spark, root))


def split_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Orders tagged for the ``even`` or ``odd`` output by amount, in one pass; null amounts go nowhere.

    ``write.partitionBy("tag")`` gives each output a folder of its own.
    """
    tag = F.when(F.col("money") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    return _orders(spark, root).where(F.col("money").isNotNull()).select("seq", "money", tag.alias("tag"))


def register_view(spark: SparkSession, root: str, name: str = "orders_rowtime") -> DataFrame:
    """The order feed registered as a view with an event-time column, queried by name."""
    view = (_orders(spark, root)
            .select("seq", "order_id", "user_id", "money", F.timestamp_millis("create_ms").alias("rowtime"))
            .withWatermark("rowtime", "3 seconds"))
    view.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}")


def extreme_rows(df: DataFrame, key: str, by: str, order: str, columns: list[str], largest: bool = True) -> DataFrame:
    """Per key, the whole row with the largest (or smallest) ``by``; the earliest
    ``order`` wins ties. Rows with a null ``by`` are ignored. A partial aggregate."""
    rank = F.struct(F.col(by), -F.col(order)) if largest else F.struct(-F.col(by), -F.col(order))
    best = F.max_by(F.struct(*columns), rank)
    return (df.where(F.col(by).isNotNull()).groupBy(key).agg(best.alias("b"))
            .select(key, *[F.col(f"b.{c}") for c in columns]))


def max_by_amount(orders: DataFrame) -> DataFrame:
    """Per user, the whole order with the largest amount, the earliest (least seq) on ties."""
    return extreme_rows(orders, "user_id", "money", "seq", ["seq", "order_id", "money", "create_ms"])


def keyed_max_by(spark: SparkSession, root: str) -> DataFrame:
    """For each user, the order row with the largest amount."""
    return max_by_amount(_orders(spark, root))


def running_max(spark: SparkSession, root: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each order's amount with the largest amount its user has ordered so far."""
    priced = _orders(spark, root).where(F.col("money").isNotNull()).select("seq", "user_id", "money")
    return prefix_scan(priced, "seq", {"max_so_far": ("max", "money")}, keys=["user_id"],
                       bucket_width=bucket_width)


def tumbling_event_sum(spark: SparkSession, root: str) -> DataFrame:
    """Money per user per 5 s event-time window over the whole feed."""
    return (event_windows(_orders(spark, root)).agg(F.sum(F.col("money").cast("long")).alias("money"))
            .select(*_window_cols(), "money"))


def window_stats(orders: DataFrame, count_col: str | None = None) -> DataFrame:
    """Order count, largest and smallest amount per user and 5 s window.

    ``count_col`` counts only rows where that column is not null."""
    n = F.count(F.col(count_col)) if count_col else F.count(F.lit(1))
    return (event_windows(orders).agg(n.alias("orders"), F.max("money").alias("max_money"),
                                      F.min("money").alias("min_money"))
            .select(*_window_cols(), "orders", "max_money", "min_money"))


SQL_TUMBLE_STATS = """
SELECT user_id, window.start AS window_start, window.end AS window_end,
       count(*) AS orders, max(money) AS max_money, min(money) AS min_money
FROM {view}
GROUP BY user_id, window(timestamp_millis(create_ms), '5 seconds')
"""


def sql_tumble_stats(spark: SparkSession, root: str, view: str = "money_orders_feed") -> DataFrame:
    """Window statistics written in Spark SQL over a registered view."""
    _orders(spark, root).createOrReplaceTempView(view)
    return spark.sql(SQL_TUMBLE_STATS.format(view=view))


def table_tumble_stats(spark: SparkSession, root: str) -> DataFrame:
    """The same statistics through the DataFrame interface, counting non-null user ids."""
    return window_stats(_orders(spark, root), count_col="user_id")


def window_contents(spark: SparkSession, root: str) -> DataFrame:
    """Per user and 5 s window: the bounds and the sorted event times of its orders."""
    return (event_windows(_orders(spark, root))
            .agg(F.sort_array(F.collect_list("event_time")).alias("event_times"))
            .select(*_window_cols(), "event_times"))


def watermark_trace(spark: SparkSession, root: str, delay_ms: int = DELAY_MS,
                    bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """For each order in arrival order, its event time and the watermark after it."""
    traced = trace_watermark(_orders(spark, root).select("seq", "user_id", "create_ms"), "seq", "create_ms",
                             delay_ms, bucket_width)
    return traced.select("seq", "user_id", F.timestamp_millis("create_ms").alias("event_time"),
                         F.timestamp_millis("watermark_ms").alias("watermark"),
                         (F.col("create_ms") <= F.col("watermark_ms")).alias("behind"))


def classified_orders(orders: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    return classify_lateness(orders, "seq", "create_ms", WINDOW_MS, DELAY_MS, LATENESS_MS, bucket_width)


def late_window_outputs(orders: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> dict[str, DataFrame]:
    """Money per user and window over accepted orders (``main``) and the too-late orders (``late``)."""
    routed = route_late(classified_orders(orders, bucket_width))
    main = (routed["main"].groupBy("user_id", "window_start_ms", "window_end_ms")
            .agg(F.sum(F.col("money").cast("long")).alias("money"), F.count(F.lit(1)).alias("orders"))
            .select("user_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis("window_end_ms").alias("window_end"), "money", "orders"))
    late = routed["late"].select("seq", "order_id", "user_id", "money", "create_ms",
                                 F.timestamp_millis("window_start_ms").alias("window_start"))
    return {"main": main, "late": late}


def late_order_window_sum(spark: SparkSession, root: str) -> DataFrame:
    """Money per user per 5 s window, late orders accepted for 5 s more (main output)."""
    return late_window_outputs(_orders(spark, root))["main"]


def late_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Orders too late for their window even with the allowed lateness."""
    return late_window_outputs(_orders(spark, root))["late"]


def allowed_lateness(spark: SparkSession, root: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every firing of 5 s money windows that re-fire for late orders."""
    fired = window_firings(classified_orders(_orders(spark, root), bucket_width), "user_id", "money", "seq",
                           bucket_width)
    return fired.select("user_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                        F.timestamp_millis("window_end_ms").alias("window_end"),
                        F.col("firing").cast("int").alias("firing"), F.col("total").alias("money"),
                        F.col("rows").alias("orders"))


def rebalance(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """The order feed spread evenly over ``n`` partitions."""
    return spread(_orders(spark, root), n)


def compact_partitions(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The order feed gathered into at most ``n`` partitions."""
    return compact(_orders(spark, root), n)


def partition_skew_profile(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Rows per partition before and after round-robin rebalancing."""
    return skew_profile(_orders(spark, root), n)


def append_stream(spark: SparkSession, root: str) -> DataFrame:
    """Large orders (money >= 90): an insert-only result."""
    return _orders(spark, root).where(F.col("money") >= 90).select("seq", "order_id", "user_id", "money")


def connect_co_map(spark: SparkSession, root: str) -> DataFrame:
    """Two differently shaped order feeds mapped to one shape and merged."""
    money = _orders(spark, root).select("order_id", F.col("user_id").cast("string").alias("user_id"),
                                        F.col("create_ms").alias("event_ms"), F.lit("money_orders").alias("source"))
    finished = read_table(spark, root, "finished_orders").select(
        "order_id", "user_id", F.col("completed_ms").alias("event_ms"), F.lit("finished_orders").alias("source"))
    return money.unionByName(finished)


WINDOW_SUMMARY_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("orders", T.LongType()), T.StructField("money", T.LongType()),
    T.StructField("first_order_id", T.StringType()), T.StructField("last_order_id", T.StringType()),
    T.StructField("span_ms", T.LongType()),
])


def summarize_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """A user function over complete (user, window) groups of orders, sorted by
    arrival: per group the count, money (null when all amounts are null), the
    first and last order by arrival and the spread of event times."""
    g = rows.groupby(["user_id", "window_start"], dropna=False, sort=False)
    out = pd.DataFrame({
        "orders": g["seq"].size(), "money": g["money"].sum(min_count=1),
        "first_order_id": g["order_id"].first(), "last_order_id": g["order_id"].last(),
        "span_ms": g["create_ms"].max() - g["create_ms"].min(),
    }).reset_index()
    return out.astype({"money": "Int64", "orders": "int64", "span_ms": "int64"})[
        ["user_id", "window_start", "orders", "money", "first_order_id", "last_order_id", "span_ms"]]


def process_windows(orders: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame] = summarize_windows,
                    schema: T.StructType = WINDOW_SUMMARY_SCHEMA, size: str = "5 seconds") -> DataFrame:
    """Run a user function over all rows of each (user, event-time window) at once."""
    rows = orders.select("seq", "order_id", "user_id", "money", "create_ms",
                         F.window(F.timestamp_millis("create_ms"), size).start.alias("window_start"))
    return process_groups(rows, ["user_id", "window_start"], "seq", fn, schema, whole_batches=True)


def udf_window_process(spark: SparkSession, root: str) -> DataFrame:
    """A user summary of every user's 5 s window of orders."""
    return process_windows(_orders(spark, root))



def first_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: the copy that landed first, however late others come."""
    return (orders.groupBy("order_id").agg(F.min_by(F.struct("seq", "user_id", "money"), F.col("seq")).alias("o"))
            .select("order_id", "o.*"))


def user_spend_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders and money of each user, every order counted once."""
    return first_orders(_orders(spark, root)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("money").cast("long")).alias("money"))
