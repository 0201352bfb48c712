"""Exact late-data routing on a stream of orders.

Spark's own watermark trails by one micro-batch and only drops late rows. This
job applies the deterministic rule of ``operators.lateness`` instead: within
each micro-batch rows are classified against the greatest event time of all
earlier rows, carried from the previous batch. Each batch writes, under its
batch id,

* the carried maximum after the batch,
* every firing of the (user, window) pairs it touched,
* its too-late rows (the late side output),

reading state only from earlier batch ids, so a replayed batch writes the same
values again and a stopped query resumes where it left off. Windows that can
accept no more rows are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.timefmt import floor_to
from eventide.operators.lateness import LATE, ON_TIME, TOO_LATE, window_firings
from eventide.operators.scan import prefix_scan
from eventide.sources.appended import append_batch, read_batches
from eventide.sources.keyed import KeyedTable

WINDOW_KEY = ["user_id", "window_start_ms"]


def firings_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/firings", [*WINDOW_KEY, "firing"])


def last_firings(firings: DataFrame) -> DataFrame:
    """The newest firing of every window."""
    last = F.max_by(F.struct("firing", "money", "orders"), "firing").alias("last")
    return firings.groupBy(*WINDOW_KEY).agg(last).select(*WINDOW_KEY, "last.*")


def late_window_stream(orders: DataFrame, out: str, checkpoint: str, size_ms: int = 5000, delay_ms: int = 3000,
                       lateness_ms: int = 5000, available_now: bool = False) -> StreamingQuery:
    """Money per user and window, fired again for each late order, with too-late orders routed aside.

    Results: ``read_firings(spark, out)``, ``read_window_totals(spark, out)`` and
    ``read_late_orders(spark, out)``. A window's first firing grows while orders
    arrive on time.
    """
    spark = orders.sparkSession
    marks, fired = KeyedTable(spark, f"{out}/mark", ["mark"]), firings_table(spark, out)

    def run(batch: DataFrame, batch_id: int) -> None:
        before = marks.before(batch_id)
        carried = before.first().max_ms if before is not None else None
        scanned = prefix_scan(batch, "seq", {"_m": ("max", "create_ms")}, inclusive=False)
        m = F.greatest(F.col("_m"), F.lit(carried)) if carried is not None else F.col("_m")
        start = floor_to(F.col("create_ms"), size_ms)
        end = start + F.lit(size_ms)
        rows = scanned.withColumns({
            "window_start_ms": start, "window_end_ms": end,
            "lateness": F.when(m.isNull() | (m < end + F.lit(delay_ms)), F.lit(ON_TIME))
                         .when(m < end + F.lit(delay_ms + lateness_ms), F.lit(LATE)).otherwise(F.lit(TOO_LATE))})
        rows.persist()
        late = rows.where(F.col("lateness") == TOO_LATE).select(
            "seq", "order_id", "user_id", "money", "create_ms",
            F.timestamp_millis("window_start_ms").alias("window_start"))
        append_batch(late, f"{out}/late", batch_id)
        new = window_firings(rows, "user_id", "money", "seq").select(
            *WINDOW_KEY, "firing", F.col("total").alias("money"), F.col("rows").alias("orders"))
        past = fired.before(batch_id)
        if past is not None:
            new = after_earlier(new, rows, past.where(F.col("window_start_ms") > (carried or 0) - size_ms - delay_ms - lateness_ms))
        fired.upsert(new, batch_id)
        top = rows.agg(F.max("create_ms")).first()[0]
        new_max = max((v for v in (carried, top) if v is not None), default=None)
        marks.upsert(spark.createDataFrame([("max", new_max)], "mark string, max_ms long"), batch_id)
        rows.unpersist()

    w = orders.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def after_earlier(new: DataFrame, rows: DataFrame, past: DataFrame) -> DataFrame:
    """Firings of a batch counted on from those of earlier batches.

    Orders on time join the first firing, which then is the only one so far; late
    ones come after all earlier firings.
    """
    on_time = rows.where(F.col("lateness") == ON_TIME).select(*WINDOW_KEY).distinct().withColumn("joins", F.lit(1))
    known = last_firings(past).select(F.col("user_id").alias("u"), F.col("window_start_ms").alias("w"), F.col("firing").alias("f"),
                                      F.col("money").alias("m"), F.col("orders").alias("o"))
    joining = on_time.select(F.col("user_id").alias("ju"), F.col("window_start_ms").alias("jw"), "joins")
    same = lambda user, window: F.col("user_id").eqNullSafe(F.col(user)) & (F.col("window_start_ms") == F.col(window))
    none = F.lit(0)
    return new.join(known, same("u", "w"), "left").join(joining, same("ju", "jw"), "left").select(
        *WINDOW_KEY, (F.col("firing") + F.when(F.col("f").isNull(), none).otherwise(F.col("f") - F.coalesce("joins", none))).alias("firing"),
        F.when(F.col("money").isNotNull() | F.col("m").isNotNull(), F.coalesce("money", none) + F.coalesce("m", none)).alias("money"),
        (F.col("orders") + F.coalesce("o", none)).alias("orders"))


def _with_times(windows: DataFrame, size_ms: int, *columns: str) -> DataFrame:
    return windows.select("user_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                          F.timestamp_millis(F.col("window_start_ms") + size_ms).alias("window_end"), *columns)


def read_firings(spark: SparkSession, out: str, size_ms: int = 5000) -> DataFrame:
    """Every firing of every window, with the money and orders up to it."""
    return _with_times(firings_table(spark, out).read(), size_ms, "firing", "money", "orders")


def read_window_totals(spark: SparkSession, out: str, size_ms: int = 5000) -> DataFrame:
    """The main output: the latest totals of every (user, window)."""
    return _with_times(last_firings(firings_table(spark, out).read()), size_ms, "money", "orders")


def read_late_orders(spark: SparkSession, out: str) -> DataFrame:
    """The late side output: every too-late order once."""
    return read_batches(spark, f"{out}/late").drop("batch_id")
