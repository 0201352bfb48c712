"""Keyed-state processors on streams give the batch results, across micro-batches."""

from __future__ import annotations

import os
import uuid

import pytest

import compare
from pyspark.sql import functions as F

from eventide.plans import ads, reviews, sensors
from eventide.streaming.state import click_fraud_stream, previous_readings_stream, review_deadline_stream


def _replay(spark, df, folder, parts: int, order: str = "seq"):
    """Write ``df`` as ``parts`` Parquet files in ``order`` ranges and stream them back one per batch."""
    os.makedirs(folder)
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    width = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col(order) >= lo + i * width) & (F.col(order) < lo + (i + 1) * width))
        chunk.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    files = sorted(os.path.join(r, f) for r, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))
    flat = f"{folder}/flat"
    os.makedirs(flat)
    for i, f in enumerate(files):
        os.rename(f, f"{flat}/{i:05d}.parquet")
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(flat)


def _run(stream, scratch):
    spark = stream.sparkSession
    name = f"q_{uuid.uuid4().hex[:8]}"
    q = (stream.writeStream.format("memory").queryName(name).outputMode("append")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.table(name)


def test_previous_reading_stream_equals_batch(spark, scratch):
    from conftest import data_root

    lines = spark.read.parquet(f"{data_root()}/sf0.001/sensor_lines.parquet")
    rd = sensors.readings(lines)
    got = _run(previous_readings_stream(_replay(spark, rd, f"{scratch}/in", 3)), scratch)
    want = sensors.previous_reading(rd)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_click_fraud_stream_equals_batch(spark, scratch):
    rows = [("u1", "A")] * 62 + [("u1", "B")] + [("u2", "A")] * 60 + [("u3", "A")] * 70
    data = [(i + 1, aid, uid, "2026-11-01") for i, (uid, aid) in enumerate(rows)]
    clicks = spark.createDataFrame(data, "seq long, aid string, uid string, day string")
    out = _run(click_fraud_stream(_replay(spark, clicks, f"{scratch}/in", 4)), scratch)
    bans = sorted((r.uid, r.aid, r.ban_seq) for r in out.where("kind = 'ban'").collect())
    counts = (out.where("kind = 'count'").groupBy("day", "uid", "aid").agg(F.max("count").alias("count")))
    full = clicks.withColumns({"click_ms": F.lit(0), "province": F.lit("p"), "city": F.lit("c")})
    assert bans == sorted((r.uid, r.aid, r.ban_seq) for r in ads.blacklist(full).collect())
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, ads.frozen_click_counts(full).collect()))


@pytest.mark.parametrize("parts", [1, 3])
def test_review_deadlines_stream_equals_batch(spark, scratch, parts):
    finished = spark.createDataFrame(
        [(1, "u1", "o1", 1_000), (2, "u1", "o2", 4_000), (3, "u2", "o3", 9_000), (4, "u2", "o3", 9_500),
         (5, "u3", "o4", 20_000)], "seq long, user_id string, order_id string, completed_ms long")
    revs = spark.createDataFrame(
        [(1, "o2", 7_000, 5, None), (2, "o3", 14_000, 4, None), (3, "o4", 19_000, 3, None), (4, "zz", 1, 1, None)],
        "review_id long, order_id string, review_ms long, rating int, comment string")
    events = (finished.select(F.lit("order").alias("kind"), "order_id", "user_id",
                              F.col("completed_ms").alias("event_ms"), "seq")
              .unionByName(revs.select(F.lit("review").alias("kind"), "order_id", F.lit(None).cast("string")
                                       .alias("user_id"), F.col("review_ms").alias("event_ms"),
                                       (F.col("review_id") + 100).alias("seq")))
              # A far-future marker row moves the watermark past every deadline at the end.
              .unionByName(spark.createDataFrame([("order", "~end", None, 10**12, 10**6)],
                                                 "kind string, order_id string, user_id string, event_ms long, "
                                                 "seq long")))
    out = _run(review_deadline_stream(_replay(spark, events, f"{scratch}/in", parts)), scratch)
    got = sorted(tuple(r) for r in out.where("order_id <> '~end'").collect())
    want = sorted(tuple(r) for r in reviews.auto_review(finished, revs, 5000).collect())
    assert got == want


@pytest.mark.parametrize("parts", [1, 4])
def test_late_window_stream_equals_batch_across_restarts(spark, scratch, parts):
    from conftest import data_root
    from eventide.plans import orders as order_jobs
    from eventide.streaming.lateness import late_window_stream, read_late_orders, read_window_totals

    feed = spark.read.parquet(f"{data_root()}/odd/money_orders.parquet")
    stream = _replay(spark, feed, f"{scratch}/in", parts)
    # Run twice on the same checkpoint: the second run finds nothing new and changes nothing.
    for _ in range(2):
        late_window_stream(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination()
    want = order_jobs.late_window_outputs(feed)
    got_main = read_window_totals(spark, f"{scratch}/out")
    got_late = read_late_orders(spark, f"{scratch}/out")
    for got, expect in ((got_main, want["main"]), (got_late, want["late"])):
        g, w = compare.rows_of_spark(got), compare.rows_of_spark(expect)
        assert g == w, compare.diff(g, w)


def test_click_fraud_state_survives_a_restart(spark, scratch):
    rows = [("u1", "A")] * 40 + [("u2", "A")] * 30 + [("u1", "A")] * 30 + [("u1", "B")] * 5
    data = [(i + 1, aid, uid, "2026-11-01") for i, (uid, aid) in enumerate(rows)]
    clicks = spark.createDataFrame(data, "seq long, aid string, uid string, day string")
    stream = _replay(spark, clicks, f"{scratch}/in", 3)
    folder = f"{scratch}/in/flat"
    files = sorted(os.listdir(folder))
    os.makedirs(f"{scratch}/held")
    os.rename(f"{folder}/{files[-1]}", f"{scratch}/held/{files[-1]}")
    def run():
        (click_fraud_stream(stream).writeStream.format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start().awaitTermination())

    run()
    os.rename(f"{scratch}/held/{files[-1]}", f"{folder}/{files[-1]}")
    run()
    rows_all = spark.read.parquet(f"{scratch}/out").collect()
    bans = sorted((r.uid, r.aid, r.ban_seq) for r in rows_all if r.kind == "ban")
    assert bans == [("u1", "A", 91)]
    latest = {}
    for r in rows_all:
        if r.kind == "count":
            latest[(r.uid, r.aid)] = max(latest.get((r.uid, r.aid), 0), r["count"])
    assert latest == {("u1", "A"): 61, ("u2", "A"): 30}


def test_word_changelog_stream_equals_batch(spark, scratch):
    from conftest import data_root
    from eventide.plans import words
    from eventide.streaming.state import word_changelog_stream

    lines = spark.read.parquet(f"{data_root()}/sf0.001/text_lines.parquet")
    toks = words.positioned_tokens(lines).withColumn("seq", F.monotonically_increasing_id())
    out = _run(word_changelog_stream(_replay(spark, toks, f"{scratch}/in", 3)), scratch)
    got = sorted((r.is_add, r.word, r.frequency) for r in out.collect())
    want = sorted((r.is_add, r.word, r.frequency) for r in words.token_changelog(lines).collect())
    assert got == want
    two = out.where("frequency = 2").groupBy("word").agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n"))
    assert {r.word for r in two.where("n = 1").collect()} == {r.word for r in words.frequency_filter(lines).collect()}


@pytest.mark.parametrize("parts", [1, 3])
def test_sensor_windows_stream_equals_batch(spark, scratch, parts):
    from conftest import data_root
    from eventide.streaming.state import sensor_windows_stream

    rd = sensors.readings(spark.read.parquet(f"{data_root()}/odd/sensor_lines.parquet"))
    out = _run(sensor_windows_stream(_replay(spark, rd, f"{scratch}/in", parts)), scratch)
    running = sorted((r.seq, r.sensor_id, r["count"], r.total) for r in out.where("kind = 'running'").collect())
    assert running == sorted(map(tuple, sensors.running_totals(rd).select("seq", "sensor_id", "count",
                                                                           "running_total").collect()))
    tumbling = sorted((r.sensor_id, r.n, r.total, r.seq) for r in out.where("kind = 'tumbling'").collect())
    assert tumbling == sorted(map(tuple, sensors.count_windows_tumbling(rd).collect()))
    sliding = sorted((r.sensor_id, r.n, r.total, r.seq) for r in out.where("kind = 'sliding'").collect())
    assert sliding == sorted(map(tuple, sensors.count_windows_sliding(rd).collect()))
