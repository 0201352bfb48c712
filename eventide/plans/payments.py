"""Sales jobs over ``category_payments``: category totals and the live leaderboard.

Prices are summed exactly as decimals of their shortest form (2.675 is
2.675, not its binary neighbour) and rounded half up to 2 places. Rows with
a null category or price do not count; refunds (negative prices) do.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.numeric import MONEY, exact_price, round_money
from eventide.functions.timefmt import UTC_PLUS_8_MS, local_day
from eventide.operators.reduce import MergeableAggregate
from eventide.session import materialize
from eventide.sources.tables import read_table

FEED = "category_payments"


def counted_payments(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("category").isNotNull() & F.col("price").isNotNull())


def category_totals(payments: DataFrame) -> DataFrame:
    """Exact total (rounded half up to cents) and count of payments per category."""
    return (counted_payments(payments).groupBy("category")
            .agg(round_money(F.sum(exact_price(F.col("price")))).alias("total"),
                 F.count(F.lit(1)).alias("payments")))


def table_group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Total paid amount and number of payments per category."""
    return category_totals(read_table(spark, root, FEED))


SQL_UNION_ALL = """
SELECT seq, category, price FROM {view} WHERE price > 99
UNION ALL
SELECT seq, category, price FROM {view} WHERE price < 0
"""


def sql_union_all(spark: SparkSession, root: str, view: str = "category_payments_feed") -> DataFrame:
    """Large payments and refunds, each selected by its own filter, all rows kept."""
    read_table(spark, root, FEED).createOrReplaceTempView(view)
    return spark.sql(SQL_UNION_ALL.format(view=view))


DAY_LEVELS = 18  # 2 ** 17 seconds are more than a day


def spans_of(rows: DataFrame) -> DataFrame:
    """``rows`` once for each span of their seconds ``start`` to ``stop`` - 1, as ``level`` and ``span``.

    Spans are 1, 2, 4, ... seconds long, start at a multiple of their length, and
    the fewest that make up the stretch are taken, two of a length at most.
    """
    cut = (rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(DAY_LEVELS - 1))))
           .withColumns({"low": F.expr("shiftright(start + shiftleft(1L, level) - 1, level)"),
                         "high": F.expr("shiftright(stop, level)")}).where("low < high"))
    return (cut.withColumn("span", F.explode(F.array(F.when(F.col("low") % 2 == 1, F.col("low")),
                                                     F.when(F.col("high") % 2 == 1, F.col("high") - 1))))
            .where("span IS NOT NULL").drop("low", "high"))


def leaderboard(payments: DataFrame, k: int = 3, offset_ms: int = UTC_PLUS_8_MS) -> DataFrame:
    """At the end of every second with payments: the day's running total and its top ``k`` categories.

    Totals reset at local midnight, and every category seen so far that day is
    ranked at every tick. A category's total stands from one of its payments to
    the next. That stretch is cut into spans of 1, 2, 4, ... seconds, each span
    keeps its ``k`` largest totals, and a tick ranks what the spans around it
    kept. So rows grow with payments, not with seconds times categories.
    """
    sec = F.floor(F.unix_micros("paid_at") / F.lit(1_000_000))
    local = sec + F.lit(offset_ms // 1000)
    # One row per second and category; it feeds the totals and the ranking, so it is computed once.
    per_sec = materialize(counted_payments(payments)
                          .groupBy(F.floor(local / 86_400).alias("day_no"), F.pmod(local, F.lit(86_400)).alias("start"),
                                   "category")
                          .agg(F.sum(exact_price(F.col("price"))).alias("amount")))
    by_category = Window.partitionBy("day_no", "category").orderBy("start")
    standing = per_sec.withColumns({
        "category_total": round_money(F.sum("amount").over(by_category.rowsBetween(Window.unboundedPreceding, 0))),
        "stop": F.coalesce(F.lead("start").over(by_category), F.lit(86_400).cast("long"))})
    change = F.col("category_total") - F.coalesce(F.lag("category_total").over(by_category), F.lit(0))
    ticks = (standing.withColumn("change", change).groupBy("day_no", "start").agg(F.sum("change").alias("change"))
             .withColumn("total", F.sum("change").over(
                 Window.partitionBy("day_no").orderBy("start").rowsBetween(Window.unboundedPreceding, 0))))

    largest_first = [F.col("category_total").desc(), F.col("category")]
    spans = spans_of(standing.select("day_no", "start", "stop", "category", "category_total")).drop("start", "stop")
    in_span = Window.partitionBy("day_no", "level", "span").orderBy(*largest_first)
    leaders = spans.withColumn("place", F.row_number().over(in_span)).where(F.col("place") <= k).drop("place")
    around = ticks.select("day_no", "start", "total", F.explode(F.expr(f"sequence(0, {DAY_LEVELS - 1})")).alias("level")) \
        .withColumn("span", F.expr("shiftright(start, level)"))
    at_tick = Window.partitionBy("day_no", "start").orderBy(*largest_first)
    ranked = (around.join(leaders, ["day_no", "level", "span"]).withColumn("rank", F.row_number().over(at_tick))
              .where(F.col("rank") <= k))
    second = F.col("day_no") * 86_400 + F.col("start") - F.lit(offset_ms // 1000)
    return ranked.select(
        F.timestamp_seconds(second + 1).alias("tick_time"), local_day(second * 1000, offset_ms).alias("day"),
        F.col("total").cast(MONEY).alias("total"), F.col("rank").cast("int").alias("rank"), "category",
        F.col("category_total").cast(MONEY).alias("category_total"))


def sales_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Each second's running sales total of the local day and its top three categories."""
    return leaderboard(read_table(spark, root, FEED))


def _exact(values: pd.Series) -> Decimal:
    return sum((Decimal(repr(float(v))) for v in values), Decimal(0))


# A user-written mergeable sum of prices: partial sums per task, merged per key.
PRICE_SUM = MergeableAggregate(
    create=lambda: Decimal(0),
    add=lambda state, values: state + _exact(values),
    merge=lambda a, b: a + b,
    finish=lambda state: state.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP),
)


def daily_category_sums(payments: DataFrame, offset_ms: int = UTC_PLUS_8_MS) -> DataFrame:
    """Per local day and category, the user aggregate's rounded total."""
    rows = counted_payments(payments).select(local_day(F.unix_millis("paid_at"), offset_ms).alias("day"),
                                             "category", "price")
    return PRICE_SUM.apply(rows, ["day", "category"], "price", "total", T.DecimalType(18, 2))


def udaf_window_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category and local day through a user-written mergeable aggregate."""
    return daily_category_sums(read_table(spark, root, FEED))


FORECAST_DAYS = 14
EXACT_BELOW = 1e15  # larger prices are summed as doubles


def hourly_sales(payments: DataFrame) -> DataFrame:
    """``hour`` (epoch hours), ``exact`` and ``rest`` of the sales, the prices that fit a decimal and the others."""
    price = F.col("price")
    fits = F.abs(price) < EXACT_BELOW
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf"))
    return (payments.where(F.col("category").isNotNull() & finite)
            .groupBy(F.floor(F.unix_seconds("paid_at") / 3600).alias("hour"))
            .agg(F.sum(F.when(fits, price).cast("decimal(38,12)")).alias("exact"),
                 F.sum(F.when(~fits, price)).alias("rest")))


def forecast_by_hour(hourly: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Sales of every hour after the first local day, beside what the days before let expect.

    The forecast is the mean of the same hour on up to ``days`` days before. What
    is learned are the sums in ``hourly``, which may come in parts and in any
    order. Where the first payment came later in the day than an hour of the second
    day, that hour is forecast as the mean of the first day.
    """
    sums = hourly.groupBy("hour").agg(
        (F.coalesce(F.sum("exact").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("rest"), F.lit(0.0))).alias("sales"))
    day = F.floor((F.col("hour") + 8) / 24)
    bounds = sums.agg(F.min("hour").alias("first"), F.max(day).alias("last_day")).where("first IS NOT NULL")
    hours = bounds.select("first", F.explode(F.sequence("first", F.col("last_day") * 24 + 15)).alias("hour"))
    hours = (hours.join(sums, "hour", "left").withColumn("sales", F.coalesce("sales", F.lit(0.0)))
             .withColumns({"day": day, "first_day": F.floor((F.col("first") + 8) / 24), "clock": F.pmod("hour", F.lit(24))}))
    before = Window.partitionBy("clock").orderBy("hour").rowsBetween(-days, -1)
    opening = F.avg(F.when(F.col("day") == F.col("first_day"), F.col("sales"))).over(
        Window.partitionBy("first").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0))
    return (hours.withColumn("forecast", F.coalesce(F.avg("sales").over(before), opening)).where("day > first_day")
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "sales", "forecast"))


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Sales of every hour and their forecast from the days before."""
    return forecast_by_hour(hourly_sales(read_table(spark, root, FEED)))
