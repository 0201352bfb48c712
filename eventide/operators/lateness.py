"""Event-time watermarks and late-row routing, computed exactly from arrival order.

The watermark after a row is the greatest event time seen so far, minus the
delay, minus 1 ms; it is shared by all keys. For a row whose window is
[s, e), with M the greatest event time among rows that arrived before it:

* on time            if M < e + delay
* late but accepted  if M < e + delay + lateness
* too late           otherwise

M is a global prefix maximum. It is computed with ``prefix_scan`` over
arrival-order buckets, so no task ever holds the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timefmt import floor_to
from eventide.operators.scan import DEFAULT_BUCKET_WIDTH, prefix_scan

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def watermark_trace(df: DataFrame, order: str, event_ms: str, delay_ms: int,
                    bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``watermark_ms``: the watermark after each row, in arrival order."""
    scanned = prefix_scan(df, order, {"_max_seen": ("max", event_ms)}, bucket_width=bucket_width)
    return scanned.withColumn("watermark_ms", F.col("_max_seen") - F.lit(delay_ms + 1)).drop("_max_seen")


def classify_lateness(df: DataFrame, order: str, event_ms: str, size_ms: int, delay_ms: int,
                      lateness_ms: int, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms`` and ``lateness`` (on_time, late, too_late)."""
    scanned = prefix_scan(df, order, {"_m": ("max", event_ms)}, inclusive=False, bucket_width=bucket_width)
    start = floor_to(F.col(event_ms), size_ms)
    end = start + F.lit(size_ms)
    m = F.col("_m")
    status = (F.when(m.isNull() | (m < end + F.lit(delay_ms)), F.lit(ON_TIME))
               .when(m < end + F.lit(delay_ms + lateness_ms), F.lit(LATE))
               .otherwise(F.lit(TOO_LATE)))
    return scanned.withColumns({"window_start_ms": start, "window_end_ms": end, "lateness": status}).drop("_m")


def route_late(classified: DataFrame) -> dict[str, DataFrame]:
    """Split classified rows into the main output (accepted) and the late side output."""
    return {"main": classified.where(F.col("lateness") != TOO_LATE),
            "late": classified.where(F.col("lateness") == TOO_LATE)}


def window_firings(classified: DataFrame, key: str, value: str, order: str,
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every firing of windows that re-fire for each late but accepted row.

    Firing 1 covers the window's on-time rows (or its first late row when it
    has none); every further late row adds one firing. Each firing carries the
    cumulative sum of non-null ``value`` (null if none) and row count.
    Returns ``key, window_start_ms, window_end_ms, firing, total, rows``.
    """
    wkey = [key, "window_start_ms", "window_end_ms"]
    on_time = (classified.where(F.col("lateness") == ON_TIME).groupBy(*wkey)
               .agg(F.sum(F.col(value).cast("long")).alias("_base_total"), F.count(F.lit(1)).alias("_base_rows")))
    late = classified.where(F.col("lateness") == LATE)
    running = prefix_scan(late.select(*wkey, order, F.col(value).cast("long").alias("_v")), order,
                          {"_late_total": ("sum", "_v"), "_late_rows": ("count", F.lit(1))},
                          keys=wkey, bucket_width=bucket_width)
    on = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in wkey]
    late_firings = (running.alias("r").join(on_time.alias("b"), on, "left")
                    .select(*[F.col(f"r.{c}").alias(c) for c in wkey],
                            (F.col("_late_rows") + F.when(F.col("_base_rows").isNotNull(), 1).otherwise(0))
                            .alias("firing"),
                            F.when(F.col("_late_total").isNull() & F.col("_base_total").isNull(), F.lit(None))
                            .otherwise(F.coalesce("_late_total", F.lit(0)) + F.coalesce("_base_total", F.lit(0)))
                            .alias("total"),
                            (F.col("_late_rows") + F.coalesce("_base_rows", F.lit(0))).alias("rows")))
    first_firings = on_time.select(*wkey, F.lit(1).cast("long").alias("firing"),
                                   F.col("_base_total").alias("total"), F.col("_base_rows").alias("rows"))
    return first_firings.unionByName(late_firings)
