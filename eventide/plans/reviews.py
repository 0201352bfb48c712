"""Order reviews: default good reviews for orders not reviewed in time.

Each completed order has its own deadline, ``completed_ms + timeout``. An
order is reviewed by its earliest review in [completed_ms, deadline];
otherwise it is auto-reviewed at the deadline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.relational import ship_if_small
from eventide.sources.tables import read_table

TIMEOUT_MS = 5_000


def first_completions(finished: DataFrame) -> DataFrame:
    """One row per order id: the completion report that landed first (least seq)."""
    return (finished.groupBy("order_id")
            .agg(F.min_by(F.struct("user_id", "completed_ms"), F.col("seq")).alias("c"))
            .select("c.user_id", "order_id", "c.completed_ms"))


def auto_review(finished: DataFrame, reviews: DataFrame, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """``user_id, order_id, completed_ms, outcome, decided_ms`` for every order.

    One join and one aggregate, both on ``order_id``: the orders are already
    partitioned by it, and reviews are reduced to (order_id, review_ms) before
    the shuffle.
    """
    orders = first_completions(finished)
    timed = reviews.where(F.col("review_ms").isNotNull()).select("order_id", "review_ms")
    in_time = F.col("review_ms").between(F.col("completed_ms"), F.col("completed_ms") + F.lit(timeout_ms))
    decided = (orders.join(timed, "order_id", "left").groupBy("order_id")
               .agg(F.first("user_id").alias("user_id"), F.first("completed_ms").alias("completed_ms"),
                    F.min(F.when(in_time, F.col("review_ms"))).alias("reviewed_ms")))
    return decided.select(
        "user_id", "order_id", "completed_ms",
        F.when(F.col("reviewed_ms").isNotNull(), F.lit("reviewed")).otherwise(F.lit("auto_reviewed")).alias("outcome"),
        F.coalesce(F.col("reviewed_ms"), F.col("completed_ms") + F.lit(timeout_ms)).alias("decided_ms"))


def order_auto_review(spark: SparkSession, root: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Completed orders, reviewed by their buyer in time or given the default review."""
    return auto_review(read_table(spark, root, "finished_orders"), read_table(spark, root, "order_reviews"),
                       timeout_ms)


# Rating labels written in the job as literal rows.
RATING_LABELS = [(1, "very poor"), (2, "poor"), (3, "fair"), (4, "good"), (5, "excellent")]


def inline_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """Literal rows written in the job as a table."""
    return spark.createDataFrame(rows, schema)


def reviews_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Review counts per rating label, the labels given as an inline table."""
    labels = inline_table(spark, RATING_LABELS, "rating int, label string")
    counts = read_table(spark, root, "order_reviews").groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.join(ship_if_small(labels), "rating", "left").select("rating", "label", "reviews")
