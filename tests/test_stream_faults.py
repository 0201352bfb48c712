"""Streams under lagging partitions, live-topic records, replayed batches and late events.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from eventide.plans import ads
from eventide.sources.appended import append_batch, read_batches
from eventide.sources.keyed import KeyedTable
from eventide.streaming.apps import (click_fraud_job, land_topic_stream, region_counts_stream, review_job, topic_replay,
                                     trend_stream)

LIVE = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
NOON = dt.datetime(2026, 11, 1, 4)


def click(ms: int, uid: str = "u", aid: str = "a") -> str:
    return json.dumps({"advertiseId": aid, "clickTime": ms, "clickUserCity": "c", "clickUserId": uid,
                       "clickUserProvince": "p"})


def landed(spark, folder, files):
    """Each list of rows becomes one file, read as one micro-batch, with just the columns of a live topic."""
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, LIVE).coalesce(1).write.mode("append").parquet(folder)
        # Modification times order the files.
        import time
        time.sleep(1.1)
    return topic_replay(spark, folder, spark.createDataFrame([], LIVE).schema)


def epoch_ms(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_a_lagging_partition_loses_nothing(spark, scratch):
    old = NOON - dt.timedelta(hours=5)
    files = [[(0, i, NOON, click(epoch_ms(NOON))) for i in range(2)],
             [(1, i, old, click(epoch_ms(old))) for i in range(3)] + [(1, 9, old, "{broken")]]
    feed = landed(spark, f"{scratch}/in", files)
    for q in region_counts_stream(feed, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck", available_now=True):
        q.awaitTermination()
    counts = KeyedTable(spark, f"{scratch}/t", ["day", "province", "city", "aid"]).read()
    assert counts.agg(F.sum("count")).first()[0] == 5
    assert [r.kafka_offset for r in read_batches(spark, f"{scratch}/q").collect()] == [9]
    land_topic_stream(feed, f"{scratch}/l", f"{scratch}/lck", redelivered=True, available_now=True).awaitTermination()
    assert spark.read.parquet(f"{scratch}/l").count() == 6


def test_bans_on_live_records(spark, scratch):
    rows = [[(0, b * 40 + i, NOON + dt.timedelta(seconds=b * 40 + i), click(epoch_ms(NOON))) for i in range(40)]
            for b in range(2)]
    click_fraud_job(landed(spark, f"{scratch}/in", rows), f"{scratch}/c", f"{scratch}/b", f"{scratch}/ck",
                    available_now=True).awaitTermination()
    ban = KeyedTable(spark, f"{scratch}/b", ["uid"]).read().first()
    assert (ban.uid, ban.day, ban.aid, ban.ban_partition, ban.ban_offset) == ("u", "2026-11-01", "a", 0, 60)


def test_a_repeated_batch_is_read_once(spark, scratch):
    rows = spark.range(5)
    for batch in (0, 1, 1, 1):
        append_batch(rows.withColumn("b", F.lit(batch)), f"{scratch}/out", batch)
    assert read_batches(spark, f"{scratch}/out").count() == 10


def test_a_late_click_counts_in_open_windows(spark, scratch):
    start = epoch_ms(NOON)
    files = [[(0, 0, NOON, click(start + 40_000))], [(0, 1, NOON, click(start + 20_000))],
             [(0, 2, NOON, click(start + 10_000_000))]]
    trend_stream(landed(spark, f"{scratch}/in", files), f"{scratch}/s", f"{scratch}/ck",
                 available_now=True).awaitTermination()
    snaps = {epoch_ms(r.window_end) - start: json.loads(r.snapshot)
             for r in read_batches(spark, f"{scratch}/s").collect()}
    late = [end for end, points in snaps.items() if any(p["xtime"] == "12:00:30" for p in points)]
    assert {40_000, 50_000, 60_000, 70_000, 80_000} <= set(late)


def test_an_order_reported_late_is_decided_once(spark, scratch):
    base = 1_700_000_000_000
    orders = [[(1, "u", "o1", base), (2, "u", "o2", base + 100_000)], [(3, "u", "late", base + 1_000)],
              [(4, "~", "~end", base + 10**9)], [(5, "~", "~end2", base + 2 * 10**9)]]
    schema = "seq long, user_id string, order_id string, completed_ms long"
    import time
    for rows in orders:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/o")
        time.sleep(1.1)
    spark.createDataFrame([(1, "late", base + 2_000)], "review_id long, order_id string, review_ms long").write.parquet(
        f"{scratch}/r")
    stream = lambda p: spark.readStream.schema(spark.read.parquet(p).schema).option("maxFilesPerTrigger", 1).parquet(p)
    review_job(stream(f"{scratch}/o"), stream(f"{scratch}/r"), f"{scratch}/out", f"{scratch}/ck",
               available_now=True).awaitTermination()
    got = sorted((r.order_id, r.outcome) for r in spark.read.parquet(f"{scratch}/out").collect() if r.order_id[0] != "~")
    assert got == [("late", "reviewed"), ("o1", "auto_reviewed"), ("o2", "auto_reviewed")]


def test_text_after_an_object_is_malformed(spark):
    good = click(epoch_ms(NOON))
    values = [good, good + " \n", good + " x", good + "}", good + good, good + "," + good, good + '],[1', good[:-1] + ', "x": {"y": 1}}',
              good.replace(str(epoch_ms(NOON)), '"1700000000000\\n"'), click(1_700_000_000_000_000_000), good + '} x',
              good[:-1] + ', "x": "}"} y']
    feed = spark.createDataFrame([(i, 0, i, v) for i, v in enumerate(values)],
                                 "seq long, kafka_partition int, kafka_offset long, value string")
    reasons = {r.seq: r.reason for r in ads.invalid_records(feed).collect()}
    assert reasons == {i: "malformed" for i in (2, 3, 4, 5, 6, 10, 11)} | {8: "bad_type"}
    clicks = ads.valid_clicks(feed)
    assert {r.day: r["count"] for r in ads.clicks_by_region(clicks).collect()} == {"2026-11-01": 3, None: 1}
    assert ads.sliding_click_counts(clicks).agg(F.sum("clicks")).first()[0] == 18
    assert ads.click_trend(clicks).count() == 6


def test_a_keyed_table_reads_its_newest_snapshot_and_later_batches(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], merge_every=3)
    for batch in (0, 1, 2, 2, 3, 4, 5, 6):
        table.upsert(spark.createDataFrame([(batch % 4, batch), (9, batch)], "k int, v int"), batch)
    assert {r.k: r.v for r in table.read().collect()} == {0: 4, 1: 5, 2: 6, 3: 3, 9: 6}
    files = table.read().inputFiles()
    assert files and all("t-merged/000000000000000005-" in f or "batch_id=6" in f for f in files)
