"""Sensor-count jobs over raw ``sensor_id,count`` lines.

Lines arrive in ``seq`` order with an arrival time. Invalid lines are set
aside with a reason and never take part in counts, windows or state.
Everything that depends on arrival order runs on ``prefix_scan``, so a hot
sensor is split over order buckets instead of landing in one task.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.delimited import with_reading
from eventide.functions.numeric import java_remainder, truncating_div
from eventide.functions.timefmt import epoch_us
from eventide.operators.layout import partition_by_id
from eventide.operators.reduce import ordered_fold
from eventide.operators.scan import DEFAULT_BUCKET_WIDTH, prefix_scan
from eventide.sources.tables import read_table

FEED = "sensor_lines"
SESSION_GAP_US = 10_000_000
ARRIVAL_BUCKET_US = 3_600_000_000


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``sensor_id``, ``count`` and ``reason`` (null when valid).

    The parsed record is emitted through a one-row generator, so a later
    filter on its fields stays above the parse instead of being pushed into it
    (which would repeat the parse once per reference)."""
    return with_reading(lines.select("seq", "arrived_at", "line"))


def readings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid readings: ``seq, arrived_at, sensor_id, count``.

    With ``strict`` a bad line fails the job (with its reason) instead of being
    set aside."""
    parsed = parsed_lines(lines)
    if strict:
        check = F.assert_true(F.col("reason").isNull(), F.concat(F.lit("bad sensor line: "), F.col("reason")))
        return parsed.where(check.isNull()).select("seq", "arrived_at", "sensor_id", "count")
    return parsed.where(F.col("reason").isNull()).select("seq", "arrived_at", "sensor_id", "count")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with ``seq``, ``line`` and ``reason``."""
    return parsed_lines(lines).where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def keyed_reduce(rd: DataFrame, fn: Callable[[int, int], int] = operator.add) -> DataFrame:
    """Fold each sensor's counts in seq order with ``fn`` into one total per sensor.

    Addition runs as a built-in partial aggregate; any other associative
    ``fn`` runs as an ordered fold over seq buckets.
    """
    if fn is operator.add:
        return rd.groupBy("sensor_id").agg(F.sum(F.col("count").cast("long")).alias("total"),
                                           F.count(F.lit(1)).alias("lines"))
    totals = ordered_fold(rd, "sensor_id", "seq", "count", fn, out="total")
    lines = rd.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("lines"))
    return totals.join(lines, "sensor_id")


def running_totals(rd: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per sensor and line: ``running_total`` and the line number ``n`` in seq order."""
    return prefix_scan(rd, "seq", {"running_total": ("sum", F.col("count").cast("long")),
                                    "n": ("count", F.lit(1))},
                       keys=["sensor_id"], bucket_width=bucket_width)


def count_windows_tumbling(rd: DataFrame, size: int = 6, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Sum of each complete run of ``size`` lines per sensor; an unfinished run gives nothing."""
    numbered = running_totals(rd, bucket_width)
    return (numbered.groupBy("sensor_id", F.floor((F.col("n") - 1) / size + 1).alias("window_no"))
            .agg(F.sum(F.col("count").cast("long")).alias("total"), F.count(F.lit(1)).alias("_k"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("_k") == size).drop("_k"))


def count_windows_sliding(rd: DataFrame, size: int = 6, slide: int = 3,
                          bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """On every ``slide``-th line of a sensor, the sum of its last ``size`` counts or fewer.

    Each line is sent to the firings it belongs to (lines n-size+1..n of the
    firing at n), so the windows are plain partial aggregates.
    """
    numbered = running_totals(rd, bucket_width)
    first_fire = F.ceil(F.col("n") / slide) * slide
    fires = F.sequence(first_fire, F.col("n") + size - 1, F.lit(slide))
    expanded = numbered.select("sensor_id", "seq", "count", "n", F.explode(fires).alias("fire"))
    return (expanded.groupBy("sensor_id", F.col("fire").cast("long").alias("n"))
            .agg(F.sum(F.col("count").cast("long")).alias("total"), F.max("n").alias("_top"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("_top") == F.col("n")).drop("_top"))


def previous_reading(rd: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each reading with the same sensor's previous count and the change from it."""
    scanned = prefix_scan(rd, "seq", {"prev_count": ("last", "count")}, keys=["sensor_id"],
                          inclusive=False, bucket_width=bucket_width)
    return scanned.select("seq", "sensor_id", "count", "prev_count",
                          (F.col("count").cast("long") - F.col("prev_count").cast("long")).alias("delta"))


def count_arithmetic(rd: DataFrame) -> DataFrame:
    """Remainder, truncating division and comparison with 32-bit sign rules."""
    tens = truncating_div(F.col("count"), 10)
    return rd.select("seq", "count", java_remainder(F.col("count"), 2).alias("parity"), tens.alias("tens"),
                     ((tens.cast("long") + 1) * 10).alias("next_ten"), (F.col("count") > 10).alias("is_large"))


def hot_key_partitions(rd: DataFrame, hot: str = "9") -> DataFrame:
    """Readings of the ``hot`` sensor in partition 0, all others in partition 1."""
    placed = partition_by_id(rd, F.when(F.col("sensor_id") == F.lit(hot), 0).otherwise(1), 2)
    return placed.select("seq", "sensor_id", "count", F.spark_partition_id().alias("partition"))


def arrival_window_sums(rd: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Sum of counts per sensor per epoch-aligned window of arrival time."""
    w = F.window("arrived_at", size, slide) if slide else F.window("arrived_at", size)
    return (rd.groupBy("sensor_id", w.alias("w"))
            .agg(F.sum(F.col("count").cast("long")).alias("total"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total"))


def activity_sessions(rd: DataFrame, gap_us: int = SESSION_GAP_US,
                      bucket_width: int = ARRIVAL_BUCKET_US) -> DataFrame:
    """Per sensor, bursts of lines split where the silence exceeds the gap.

    A line opens a session when the previous line of its sensor arrived more
    than ``gap_us`` earlier; lines exactly one gap apart share a session. The
    session number is the running count of openings, so both steps are
    bucketed prefix scans over arrival time.
    """
    timed = rd.withColumn("_t", epoch_us(F.col("arrived_at")))
    prev = prefix_scan(timed, "_t", {"_prev": ("last", "_t")}, keys=["sensor_id"], inclusive=False,
                       tiebreak=["seq"], bucket_width=bucket_width)
    opens = prev.withColumn("_open", (F.col("_prev").isNull()
                                      | (F.col("_t") - F.col("_prev") > gap_us)).cast("int"))
    numbered = prefix_scan(opens, "_t", {"_session": ("sum", "_open")}, keys=["sensor_id"],
                           tiebreak=["seq"], bucket_width=bucket_width)
    return (numbered.groupBy("sensor_id", "_session")
            .agg(F.min("arrived_at").alias("session_start"),
                 F.timestamp_micros(F.max("_t") + F.lit(gap_us)).alias("session_end"),
                 F.sum(F.col("count").cast("long")).alias("total"), F.count(F.lit(1)).alias("lines"))
            .drop("_session"))


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return readings(read_table(spark, root, FEED))


def sensor_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Sensor lines set aside by the parser: ``seq``, the line as received and the reason."""
    return quarantined_lines(read_table(spark, root, FEED))


def parse_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Typed ``seq, sensor_id, count`` rows of the valid sensor lines."""
    return _readings(spark, root).select("seq", "sensor_id", "count")


def sensor_totals(spark: SparkSession, root: str) -> DataFrame:
    """One total and line count per sensor, folding counts with addition."""
    return keyed_reduce(_readings(spark, root))


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's running total after every valid line."""
    return running_totals(_readings(spark, root)).select("seq", "sensor_id", "count", "running_total")


def count_window_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Sum over each complete run of 6 lines per sensor."""
    return count_windows_tumbling(_readings(spark, root))


def count_window_sliding(spark: SparkSession, root: str) -> DataFrame:
    """On every 3rd line of a sensor, the sum of its last 6 counts or fewer."""
    return count_windows_sliding(_readings(spark, root))


def keyed_state_map(spark: SparkSession, root: str) -> DataFrame:
    """Each reading compared with the previous reading of its sensor."""
    return previous_reading(_readings(spark, root))


def integer_math(spark: SparkSession, root: str) -> DataFrame:
    """32-bit remainder, truncating division and comparison on sensor counts."""
    return count_arithmetic(_readings(spark, root))


def partition_custom(spark: SparkSession, root: str) -> DataFrame:
    """The hot sensor alone in partition 0, all other readings in partition 1."""
    return hot_key_partitions(_readings(spark, root))


def tumbling_processing_sum(spark: SparkSession, root: str) -> DataFrame:
    """Counts per sensor per 5 s of arrival time."""
    return arrival_window_sums(_readings(spark, root), "5 seconds")


def sliding_processing_sum(spark: SparkSession, root: str) -> DataFrame:
    """Counts per sensor over the last 10 s of arrival time, every 5 s."""
    return arrival_window_sums(_readings(spark, root), "10 seconds", "5 seconds")


def session_sum(spark: SparkSession, root: str) -> DataFrame:
    """Counts per burst of sensor activity, a burst ending after 10 s of silence."""
    return activity_sessions(_readings(spark, root))
