"""Streaming applications against their batch jobs, replaying landed feed files."""

from __future__ import annotations

import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from eventide.plans import ads, pages
from eventide.sources.appended import read_batches
from eventide.sources.keyed import KeyedTable
from eventide.streaming.apps import (latest_snapshots, leaderboard_stream, page_filter_stream, region_counts_stream,
                                     topic_replay, trend_stream)


def _split(spark, table: str, folder: str, parts: int, order: str = "kafka_ts"):
    """Land a feed as ``parts`` files cut by ``order`` ranges, in order."""
    df = spark.read.parquet(f"{data_root()}/sf0.001/{table}.parquet")
    tiebreak = ["seq"] if "seq" in df.columns else ["kafka_partition", "kafka_offset"]
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order, *tiebreak)))
    os.makedirs(folder)
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp{i}")
        src = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp{i}/{src}", f"{folder}/{i:04d}.parquet")
    return df


def test_region_counts_stream_equals_batch(spark, scratch):
    feed = _split(spark, "ad_click_feed", f"{scratch}/feed", 3)
    queries = region_counts_stream(topic_replay(spark, f"{scratch}/feed"), f"{scratch}/table", f"{scratch}/q",
                                   f"{scratch}/ck", redelivered=True, available_now=True)
    for q in queries:
        q.awaitTermination()
    got = KeyedTable(spark, f"{scratch}/table", ["day", "province", "city", "aid"]).read()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ads.clicks_by_region(ads.valid_clicks(feed)).collect()))
    parked = read_batches(spark, f"{scratch}/q").select("kafka_partition", "kafka_offset", "reason")
    want = ads.invalid_records(feed).select("kafka_partition", "kafka_offset", "reason")
    assert sorted(map(tuple, parked.collect())) == sorted(map(tuple, want.collect()))


def test_page_filter_stream_equals_batch(spark, scratch):
    feed = _split(spark, "page_status_feed", f"{scratch}/feed", 2)
    schema = feed.schema
    q = page_filter_stream(topic_replay(spark, f"{scratch}/feed", schema), f"{scratch}/out", f"{scratch}/q",
                           f"{scratch}/ck", redelivered=True, available_now=True)
    q.awaitTermination()
    got = read_batches(spark, f"{scratch}/out", "text").select(
        F.from_json("value", "user_id long, page_id long, status string").alias("j")).select("j.*")
    want = pages.successful_events(pages.page_event_table(feed))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_trend_snapshots_have_sorted_points(spark, scratch):
    _split(spark, "ad_click_feed", f"{scratch}/feed", 3)
    trend_stream(topic_replay(spark, f"{scratch}/feed"), f"{scratch}/snap", f"{scratch}/ck",
                 redelivered=True, available_now=True).awaitTermination()
    snaps = latest_snapshots(spark, f"{scratch}/snap").collect()
    assert snaps
    for r in snaps:
        points = json.loads(r.snapshot)
        labels = [p["xtime"] for p in points]
        assert labels == sorted(labels) and 1 <= len(points) <= 6
        assert all(isinstance(p["yclick"], str) for p in points)


def test_leaderboard_stream_ranks_whole_day(spark, scratch):
    schema = "seq long, paid_at timestamp, category string, price double"
    _split(spark, "category_payments", f"{scratch}/feed", 3, order="seq")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed")
    leaderboard_stream(stream, f"{scratch}/totals", f"{scratch}/board", f"{scratch}/ck",
                       available_now=True).awaitTermination()
    board = read_batches(spark, f"{scratch}/board")
    assert board.count() > 0
    per_batch = board.groupBy("batch_id", "day").agg(F.max("rank").alias("k"), F.countDistinct("category").alias("n"))
    assert all(r.k == r.n and r.k <= 3 for r in per_batch.collect())


def test_topic_landing_keeps_one_row_per_offset_across_restarts(spark, scratch):
    from eventide.sources.topics import land_topic
    from eventide.streaming.apps import land_topic_stream

    feed = _split(spark, "ad_click_feed", f"{scratch}/feed", 3)
    for _ in range(2):
        land_topic_stream(topic_replay(spark, f"{scratch}/feed"), f"{scratch}/landed", f"{scratch}/ck",
                          redelivered=True, available_now=True).awaitTermination()
    got = read_batches(spark, f"{scratch}/landed").drop("batch_id")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, land_topic(feed).collect()))


def test_region_counts_survive_a_restart(spark, scratch):
    feed = _split(spark, "ad_click_feed", f"{scratch}/all", 3)
    os.makedirs(f"{scratch}/feed")
    for i, name in enumerate(sorted(n for n in os.listdir(f"{scratch}/all") if n.endswith(".parquet"))):
        os.rename(f"{scratch}/all/{name}", f"{scratch}/feed/{name}")
        if i == 1:
            continue  # land two files before the first run, the third before the restart
        for q in region_counts_stream(topic_replay(spark, f"{scratch}/feed"), f"{scratch}/table", f"{scratch}/q",
                                      f"{scratch}/ck", redelivered=True, available_now=True):
            q.awaitTermination()
    got = KeyedTable(spark, f"{scratch}/table", ["day", "province", "city", "aid"]).read()
    want = ads.clicks_by_region(ads.valid_clicks(feed))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_click_fraud_job_equals_batch(spark, scratch):
    from eventide.streaming.apps import click_fraud_job

    feed = _split(spark, "ad_click_feed", f"{scratch}/feed", 3)
    click_fraud_job(topic_replay(spark, f"{scratch}/feed"), f"{scratch}/counts", f"{scratch}/bans", f"{scratch}/ck",
                    threshold=3, redelivered=True, available_now=True).awaitTermination()
    clicks = ads.valid_clicks(feed)
    got = KeyedTable(spark, f"{scratch}/counts", ["day", "uid", "aid"]).read()
    want = ads.frozen_click_counts(clicks, threshold=3)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    bans = KeyedTable(spark, f"{scratch}/bans", ["uid"]).read()
    assert sorted(map(tuple, bans.collect())) == sorted(map(tuple, ads.blacklist(clicks, threshold=3).collect()))


def test_review_job_decides_each_order_once(spark, scratch):
    from eventide.plans import reviews as review_jobs
    from eventide.streaming.apps import review_job

    finished = spark.read.parquet(f"{data_root()}/sf0.001/finished_orders.parquet")
    revs = spark.read.parquet(f"{data_root()}/sf0.001/order_reviews.parquet")
    # A far-future completion moves the watermark past every deadline at the end of the replay.
    marker = spark.createDataFrame([(10**9, "~", "~end", 4 * 10**12)], finished.schema)
    events_f, events_r = f"{scratch}/f", f"{scratch}/r"
    for path, df, col in ((events_f, finished.unionByName(marker), "completed_ms"), (events_r, revs, "review_ms")):
        ranked = df.withColumn("_part", F.ntile(3).over(Window.orderBy(F.coalesce(F.col(col), F.lit(0)))))
        os.makedirs(path)
        for i in range(1, 4):
            ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{path}/tmp{i}")
            src = [f for f in os.listdir(f"{path}/tmp{i}") if f.endswith(".parquet")][0]
            os.rename(f"{path}/tmp{i}/{src}", f"{path}/{i:04d}.parquet")
    fin = spark.readStream.schema(finished.schema).option("maxFilesPerTrigger", 1).parquet(events_f)
    rev = spark.readStream.schema(revs.schema).option("maxFilesPerTrigger", 1).parquet(events_r)
    for _ in range(2):
        review_job(fin, rev, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").where("order_id <> '~end'")
    want = review_jobs.auto_review(finished, revs)
    assert got.count() == got.select("order_id").distinct().count()
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
