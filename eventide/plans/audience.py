"""Who was reached: people per ad, ads that share people, and visitors who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timefmt import LAST_MS, UTC_PLUS_8_MS, local_day
from eventide.plans import ads, pages
from eventide.sources.tables import read_table


def daily_clicks(clicks: DataFrame) -> DataFrame:
    """``day, aid, uid, clicks`` of valid clicks from 1970 to 9999, local time."""
    dated = F.col("click_ms").between(-UTC_PLUS_8_MS, LAST_MS - UTC_PLUS_8_MS)
    return (clicks.where(dated).groupBy(local_day(F.col("click_ms")).alias("day"), "aid", "uid")
            .agg(F.count(F.lit(1)).alias("clicks")))


def reach_by_day(daily: DataFrame) -> DataFrame:
    """People reached by each ad per day, those new to the ad, and all so far, from rows of ``daily_clicks``.

    Rows may come in parts and in any order. Each person's first day with an ad is
    found among that person's days with it, so a busy ad is spread over its people;
    only one row per ad and day is put in order.
    """
    days = daily.groupBy("day", "aid", "uid").agg(F.sum("clicks").alias("clicks"))
    first = F.min("day").over(Window.partitionBy("aid", "uid"))
    per_day = days.withColumn("is_new", F.col("day") == first).groupBy("day", "aid").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("users"), F.count_if("is_new").alias("new_users"))
    so_far = Window.partitionBy("aid").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("reach", F.sum("new_users").over(so_far))


def ad_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many people each ad reached per day, for the first time, and in all so far."""
    return reach_by_day(daily_clicks(ads.valid_clicks(read_table(spark, root, ads.FEED))))


def shared_audiences(clicks: DataFrame) -> DataFrame:
    """Every two ads that the same people clicked, with their audiences and how alike these are.

    A person has at most one row per ad, however many clicks. Pairs are counted
    where they arise, so the shuffle carries one row per task and pair of ads.
    """
    seen = clicks.select("aid", "uid").distinct()
    both = (seen.withColumnRenamed("aid", "aid_a").join(seen.withColumnRenamed("aid", "aid_b"), "uid")
            .where("aid_a < aid_b").groupBy("aid_a", "aid_b").agg(F.count(F.lit(1)).alias("users_both")))
    users = seen.groupBy("aid").agg(F.count(F.lit(1)).alias("users"))
    pairs = (both.join(users.select(F.col("aid").alias("aid_a"), F.col("users").alias("users_a")), "aid_a")
             .join(users.select(F.col("aid").alias("aid_b"), F.col("users").alias("users_b")), "aid_b"))
    either = F.col("users_a") + F.col("users_b") - F.col("users_both")
    return pairs.select("aid_a", "aid_b", "users_a", "users_b", "users_both", (F.col("users_both") / either).alias("similarity"))


def ads_clicked_together(spark: SparkSession, root: str) -> DataFrame:
    """How many people clicked both of two ads, for every pair with any."""
    return shared_audiences(ads.valid_clicks(read_table(spark, root, ads.FEED)))


def returning_visitors(views: DataFrame) -> DataFrame:
    """Visitors per day by the day of their first view; ``views`` has ``user_id`` and ``kafka_ts``."""
    days = views.select("user_id", local_day(F.unix_millis("kafka_ts")).alias("day")).distinct()
    cohorts = (days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
               .groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("visitors")))
    # Every newcomer has a view on the first day, so that day's number is the size of the group.
    newcomers = F.max(F.when(F.col("day") == F.col("first_day"), F.col("visitors"))).over(Window.partitionBy("first_day"))
    return cohorts.select("first_day", "day", F.date_diff(F.to_date("day"), F.to_date("first_day")).alias("days_since"),
                          "visitors", newcomers.alias("newcomers"))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the people who first came on a day, how many were back on each later day."""
    return returning_visitors(pages.page_views(read_table(spark, root, pages.FEED)))
