"""Laws the jobs must keep on the landed tables, whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from eventide.plans import ads, orders, reviews, sensors, words

TABLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", TABLES)
def test_changelog_nets_to_final_counts(spark, tables):
    folder = f"{data_root()}/{tables}"
    log = words.retract_stream(spark, folder)
    net = log.groupBy("word").agg(
        F.sum(F.when(F.col("is_add"), F.col("frequency")).otherwise(-F.col("frequency"))).alias("n"))
    final = words.word_count(spark, folder)
    diff = net.join(final, "word", "full").where(~F.col("n").eqNullSafe(F.col("count")))
    assert diff.count() == 0
    assert log.agg(F.max("ord")).first()[0] == log.count()


@pytest.mark.parametrize("tables", TABLES)
def test_accepted_plus_too_late_is_the_input(spark, tables):
    folder = f"{data_root()}/{tables}"
    accepted = orders.late_order_window_sum(spark, folder).agg(F.sum("orders")).first()[0]
    late = orders.late_side_output(spark, folder).count()
    assert accepted + late == spark.read.parquet(f"{folder}/money_orders.parquet").count()


@pytest.mark.parametrize("tables", TABLES)
def test_frozen_counts_laws(spark, tables):
    folder = f"{data_root()}/{tables}"
    counts = ads.ad_user_click_counts(spark, folder)
    bans = ads.ad_click_blacklist(spark, folder)
    assert counts.where("count > 61").count() == 0
    banned_61 = counts.where("count = 61").groupBy("uid").count()
    assert banned_61.where("count <> 1").count() == 0
    assert sorted(r.uid for r in banned_61.collect()) == sorted(r.uid for r in bans.collect())
    region = ads.ad_clicks_by_region(spark, folder).agg(F.sum("count")).first()[0]
    valid = ads.valid_clicks(spark.read.parquet(f"{folder}/ad_click_feed.parquet")).count()
    assert region == valid


@pytest.mark.parametrize("tables", TABLES)
def test_every_order_decided_once(spark, tables):
    folder = f"{data_root()}/{tables}"
    out = reviews.order_auto_review(spark, folder)
    distinct = spark.read.parquet(f"{folder}/finished_orders.parquet").select("order_id").distinct().count()
    assert out.count() == distinct == out.select("order_id").distinct().count()


@pytest.mark.parametrize("tables", TABLES)
def test_running_sum_ends_at_total(spark, tables):
    folder = f"{data_root()}/{tables}"
    last = (sensors.running_sum(spark, folder).groupBy("sensor_id")
            .agg(F.max_by("running_total", "seq").alias("total")))
    totals = sensors.sensor_totals(spark, folder).select("sensor_id", "total")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, totals.collect()))


@pytest.mark.parametrize("tables", TABLES)
def test_skew_profile_laws(spark, tables):
    folder = f"{data_root()}/{tables}"
    prof = orders.partition_skew_profile(spark, folder, n=8)
    n_rows = spark.read.parquet(f"{folder}/money_orders.parquet").count()
    sums = {r.stage: r.rows for r in prof.groupBy("stage").agg(F.sum("rows").alias("rows")).collect()}
    assert sums == {"before": n_rows, "after": n_rows}
    before_parts = prof.where("stage = 'before'").count()
    after = [r.rows for r in prof.where("stage = 'after'").collect()]
    assert len(after) == 8 and all(abs(a - n_rows / 8) <= before_parts for a in after)


def test_results_do_not_depend_on_partition_count(spark):
    folder = f"{data_root()}/sf0.01"
    jobs = [ads.ad_click_trend, orders.allowed_lateness, sensors.session_sum, words.retract_stream]
    first = {j.__name__: sorted(map(repr, j(spark, folder).collect())) for j in jobs}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for j in jobs:
            assert sorted(map(repr, j(spark, folder).collect())) == first[j.__name__], j.__name__
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_prefix_scan_matches_single_window_on_random_input(spark):
    import random

    from pyspark.sql import Window

    from eventide.operators.scan import prefix_scan

    rng = random.Random(7)
    for trial in range(4):
        n = rng.randint(1, 300)
        seqs = rng.sample(range(10 * n), n)
        rows = [(s, rng.choice([None, "a", "b", "c"]), rng.choice([None, *range(-5, 6)])) for s in seqs]
        df = spark.createDataFrame(rows, "seq long, k string, v int")
        width = rng.choice([1, 7, 64, 10 ** 6])
        inclusive = bool(trial % 2)
        frame = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding,
                                                                    0 if inclusive else -1)
        want = {r.seq: (r.s, r.mx, r.mn, r.c or 0, r.l) for r in df.select(
            "seq", F.sum("v").over(frame).alias("s"), F.max("v").over(frame).alias("mx"),
            F.min("v").over(frame).alias("mn"), F.count("v").over(frame).alias("c"),
            F.last("v", ignorenulls=True).over(frame).alias("l")).collect()}
        got = prefix_scan(df, "seq", {"s": ("sum", "v"), "mx": ("max", "v"), "mn": ("min", "v"),
                                      "c": ("count", "v"), "l": ("last", "v")},
                          keys=["k"], inclusive=inclusive, bucket_width=width)
        assert {r.seq: (r.s, r.mx, r.mn, r.c, r.l) for r in got.collect()} == want, (trial, width)
