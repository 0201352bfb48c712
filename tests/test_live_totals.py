"""Streams that keep totals, against their batch jobs over several cuts and a restart. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from eventide.plans import ads, orders, pages, sensors
from eventide.sources.appended import read_batches
from eventide.sources.keyed import KeyedTable
from eventide.sources.offsets import SeenOffsets
from eventide.streaming import clicks, lateness, totals
from eventide.streaming.apps import click_fraud_job

NOON = dt.datetime(2026, 11, 1, 4)
CLICKS = "seq long, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"


class Landing:
    """A folder that files land in, each read as one micro-batch."""

    def __init__(self, spark, folder, schema):
        self.spark, self.folder, self.schema, self.files = spark, folder, schema, 0
        os.makedirs(folder)

    def land(self, rows):
        part = f"{self.folder}-parts/{self.files}"
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(part)
        name = next(n for n in os.listdir(part) if n.endswith(".parquet"))
        os.utime(f"{part}/{name}", (1_700_000_000 + self.files,) * 2)  # modification times order the files
        os.rename(f"{part}/{name}", f"{self.folder}/{self.files:04d}.parquet")
        self.files += 1

    def stream(self):
        schema = self.spark.createDataFrame([], self.schema).schema
        return self.spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(self.folder)


def in_two_runs(landing, files, run):
    """Land all files but the last, run, land the last and run again from the checkpoint."""
    for rows in files[:-1]:
        landing.land(rows)
    run(landing.stream())
    landing.land(files[-1])
    run(landing.stream())


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def click(ms, uid, aid="a", **other):
    return json.dumps({"advertiseId": aid, "clickTime": ms, "clickUserCity": "c", "clickUserId": uid,
                       "clickUserProvince": "p"} | other)


def test_seen_offsets_stay_few_and_copies_of_any_age_are_dropped(spark, scratch):
    seen = SeenOffsets(spark, f"{scratch}/seen")
    schema = "seq long, kafka_partition int, kafka_offset long"
    batches = [[(i, i % 2, i) for i in range(b * 100, b * 100 + 100)] for b in range(6)]
    batches[3] += [(1000, 0, 0), (1001, 1, 299)]  # copies from earlier batches
    batches[5] = [(2000 + i, i % 2, i) for i in range(400)] + [(3000, 0, 10**12), (3001, 0, 10**12), (3002, 7, -5)]
    for number, rows in enumerate(batches):
        fresh = {(r.kafka_partition, r.kafka_offset): r.seq for r in seen.first_copies(spark.createDataFrame(rows, schema), number).collect()}
        want = {(0, 10**12): 3000, (7, -5): 3002} if number == 5 else {(i % 2, i): i for i in range(number * 100, number * 100 + 100)}
        assert fresh == want
    again = seen.first_copies(spark.createDataFrame(batches[2], schema), 2)
    assert again.count() == 100  # a batch that runs again sees what it saw before


def test_neighbouring_offsets_are_one_interval(spark, scratch):
    seen = SeenOffsets(spark, f"{scratch}/seen")
    schema = "kafka_partition int, kafka_offset long"
    for number, offsets in enumerate([range(70_000), range(70_005, 70_010), range(70_000, 70_005), [90_000]]):
        seen.first_copies(spark.createDataFrame([(1, o) for o in offsets], schema), number).unpersist()
    assert rows_of(seen.before(3)) == [(1, 0, 70_009)]
    assert rows_of(seen.before(4)) == [(1, 0, 70_009), (1, 90_000, 90_000)]


def test_clicks_pass_the_growing_blacklist(spark, scratch):
    rng = random.Random(1)
    day = 86_400_000
    rows = []
    for i in range(400):
        uid = rng.choice(["u", "u", "v", "w", "x"])
        rows.append((i, 0, i, NOON, click(rng.choice([0, 0, day, -day]), uid, rng.choice("ab"))))
    rows[5] = (5, 0, 5, NOON, "{broken")
    rows.append((400, 0, 5, NOON, click(0, "x")))  # a later copy of an invalid record does not count
    rows += [(401 + i, 0, i * 3, NOON, rows[i * 3][4]) for i in range(60)]
    landing = Landing(spark, f"{scratch}/in", CLICKS)

    def run(stream):
        click_fraud_job(stream, f"{scratch}/counts", f"{scratch}/bans", f"{scratch}/ck", 20, True, True,
                        f"{scratch}/passed").awaitTermination()

    in_two_runs(landing, [rows[:50], rows[50:180], rows[180:400], rows[400:]], run)
    valid = ads.valid_clicks(spark.createDataFrame(rows, CLICKS))
    bans = ads.blacklist(valid, 20)
    assert bans.count() >= 2
    assert rows_of(KeyedTable(spark, f"{scratch}/bans", ["uid"]).read()) == rows_of(bans)
    assert rows_of(KeyedTable(spark, f"{scratch}/counts", clicks.GROUP).read()) == rows_of(ads.frozen_click_counts(valid, 20))
    passed = read_batches(spark, f"{scratch}/passed")
    want = valid.join(bans.select("uid", "ban_seq"), "uid", "left").where("ban_seq IS NULL OR seq <= ban_seq")
    assert rows_of(passed.select("seq", "uid", "aid")) == rows_of(want.select("seq", "uid", "aid"))


def test_users_banned_by_hand_are_heeded(spark, scratch):
    landing = Landing(spark, f"{scratch}/in", CLICKS)

    def run():
        click_fraud_job(landing.stream(), f"{scratch}/counts", f"{scratch}/bans", f"{scratch}/ck", redelivered=True,
                        available_now=True, passed=f"{scratch}/passed").awaitTermination()

    landing.land([(1, 0, 1, NOON, click(0, "u")), (2, 0, 2, NOON, click(0, "v"))])
    run()
    clicks.add_to_blacklist(spark.createDataFrame([("u",)], "uid string"), f"{scratch}/bans")
    landing.land([(3, 0, 3, NOON, click(0, "u")), (4, 0, 4, NOON, click(0, "v"))])
    run()
    assert rows_of(read_batches(spark, f"{scratch}/passed").select("seq", "uid")) == [(1, "u"), (2, "v"), (4, "v")]


def test_days_before_1970_are_apart(spark):
    day = 86_400_000
    rows = [(i, 0, i, NOON, click(-day * (i + 1), "u")) for i in range(61)]
    valid = ads.valid_clicks(spark.createDataFrame(rows, CLICKS))
    assert ads.blacklist(valid).count() == 0
    assert ads.clicks_by_region(valid).agg(F.min("day"), F.max("day")).first()[:] == ("1969-11-01", "1969-12-31")
    assert ads.click_trend(valid).count() == 6
    assert ads.sliding_click_counts(valid).count() == 61 * 6
    assert ads.clicks_against_yesterday(valid).count() == 0


def test_spend_counts_every_order_once(spark, scratch):
    schema = "seq long, order_id string, user_id int, money int"
    files = [[(1, "a", 1, 5), (2, "b", 1, None), (3, "c", None, 7), (4, "a", 2, 9)],
             [(5, "A", 2, None), (6, "a ", 1, 1), (7, "b", 1, 100)],
             [(8, "a", 1, 5), (9, "c", 3, 1), (10, "d", None, 1)]]
    landing = Landing(spark, f"{scratch}/in", schema)
    in_two_runs(landing, files, lambda stream: totals.spend_stream(
        stream, f"{scratch}/orders", f"{scratch}/totals", f"{scratch}/ck", True).awaitTermination())
    got = KeyedTable(spark, f"{scratch}/totals", ["user_id"]).read().select("user_id", "orders", "money")
    assert rows_of(got) == sorted([(1, 3, 6), (2, 1, None), (None, 2, 8)], key=repr)
    assert rows_of(read_batches(spark, f"{scratch}/orders").select("seq")) == sorted([(i,) for i in (1, 2, 3, 5, 6, 10)], key=repr)
    whole = spark.createDataFrame(sum(files, []), schema)
    assert rows_of(orders.first_orders(whole).select("seq")) == rows_of(read_batches(spark, f"{scratch}/orders").select("seq"))


def test_traffic_of_the_day(spark, scratch):
    rng = random.Random(2)
    midnight = dt.datetime(2026, 11, 1, 16)
    rows = []
    for i in range(300):
        at = midnight + dt.timedelta(seconds=(i - 150) * 60, milliseconds=rng.randrange(1000))
        user = rng.choice([str(rng.randrange(40)), rng.randrange(40), "n/a", None])
        rows.append((i % 2, i, at, json.dumps({"user_id": user, "page_id": "3", "status": "fail"})))
    files = [rows[:60] + rows[70:100], rows[60:70] + rows[100:160] + rows[:20], rows[160:280], rows[280:] + rows[270:275]]
    landing = Landing(spark, f"{scratch}/in", "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")

    def run(stream):
        for query in totals.traffic_streams(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True):
            query.awaitTermination()

    in_two_runs(landing, files, run)
    views = [(int(json.loads(v)["user_id"]), at) for _, _, at, v in rows if json.loads(v)["user_id"] not in ("n/a", None)]
    want = pages.traffic_by_second(spark.createDataFrame(views, "user_id long, viewed_at timestamp"))
    got = totals.site_traffic(spark, f"{scratch}/out")
    assert rows_of(got) == rows_of(want)
    by_hand = {at.replace(microsecond=0) + dt.timedelta(seconds=1): (
        sum(1 for _, t in views if (t < midnight) == (at < midnight) and t <= at),
        len({u for u, t in views if (t < midnight) == (at < midnight) and t <= at})) for _, at in views}
    assert {r.tick_time: (r.pv, r.uv) for r in got.collect()} == by_hand


def test_words_leave_when_they_are_seen_again(spark, scratch):
    landing = Landing(spark, f"{scratch}/in", "value string")
    table = totals.words_of_frequency(spark, f"{scratch}/t")
    table.merge_every = 2

    def run():
        totals.frequency_stream(landing.stream(), f"{scratch}/t", f"{scratch}/ck", available_now=True).awaitTermination()
        return rows_of(table.read())

    landing.land([("a b a",), ("c c c",)])
    assert run() == [("a", 2)]
    landing.land([("b d",)])
    assert run() == [("a", 2), ("b", 2)]
    landing.land([("a",)])
    assert run() == [("b", 2)]
    table._latest(2).write.parquet(f"{scratch}/t-merged/{2:018d}-x")  # a snapshot keeps the deletion
    landing.land([("e e",)])
    assert run() == [("b", 2), ("e", 2)]


def test_sessions_merge_when_a_late_line_closes_the_gap(spark, scratch):
    schema = "seq long, arrived_at timestamp, sensor_id string, count int"
    at = lambda s: NOON + dt.timedelta(seconds=s)
    files = [[(1, at(0), "1", 1), (2, at(10), "1", 2), (3, at(20.000001), "1", 4), (4, at(5), "2", 1)],
             [(5, at(45), "1", 8), (6, at(15), "1", 16)], [(7, at(35), "1", 32), (8, at(28), "1", 64)],
             [(9, at(1000), "end", 0)], [(10, at(2000), "end", 0)], [(11, at(3000), "end", 0)]]
    landing = Landing(spark, f"{scratch}/in", schema)
    in_two_runs(landing, files, lambda stream: totals.session_stream(
        stream, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination())
    got = read_batches(spark, f"{scratch}/out").drop("batch_id").where("sensor_id <> 'end'")
    want = sensors.activity_sessions(spark.createDataFrame(sum(files[:3], []), schema))
    assert rows_of(got) == rows_of(want)
    assert rows_of(got.select("sensor_id", "total", "lines")) == [("1", 127, 7), ("2", 1, 1)]


def test_lines_exactly_one_gap_apart_share_a_session(spark, scratch):
    schema = "seq long, arrived_at timestamp, sensor_id string, count int"
    at = lambda us: NOON + dt.timedelta(microseconds=us)
    files = [[(1, at(0), "1", 1), (2, at(10_000_000), "1", 2), (3, at(20_000_001), "1", 4)],
             [(4, at(10**9), "end", 0)], [(5, at(2 * 10**9), "end", 0)]]
    landing = Landing(spark, f"{scratch}/in", schema)
    in_two_runs(landing, files, lambda stream: totals.session_stream(
        stream, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination())
    got = read_batches(spark, f"{scratch}/out").where("sensor_id = '1'")
    assert rows_of(got.select("total", "lines")) == [(3, 2), (4, 1)]


def test_every_firing_of_windows_that_stay_open(spark, scratch):
    rng = random.Random(3)
    rows = [(i, f"o{i}", rng.choice([1, 1, 2, None]), rng.choice([None, 1, 5]), 1_000_000 + i * 150 - rng.choice([0, 0, 2000, 7000, 9000, 15000]))
            for i in range(400)]
    schema = "seq long, order_id string, user_id int, money int, create_ms long"
    landing = Landing(spark, f"{scratch}/in", schema)
    in_two_runs(landing, [rows[:90], rows[90:200], rows[200:210], rows[210:]], lambda stream: lateness.late_window_stream(
        stream, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination())
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/tables/money_orders.parquet")
    want = orders.allowed_lateness(spark, f"{scratch}/tables")
    assert want.agg(F.max("firing")).first()[0] > 3
    assert rows_of(lateness.read_firings(spark, f"{scratch}/out")) == rows_of(want)


def test_only_the_newest_windows_are_kept(spark, scratch):
    rng = random.Random(4)
    rows = [(i, 0, i, NOON, click(5_000_000 + i * 2000 - rng.choice([0, 30_000, 300_000]), "u")) for i in range(200)]
    landing = Landing(spark, f"{scratch}/in", CLICKS)
    files = [rows[:3], rows[3:100], rows[100:150] + [(500, *rows[99][1:])], rows[150:]]
    in_two_runs(landing, files, lambda stream: clicks.newest_windows_stream(
        stream, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination())
    want = ads.latest_windows(ads.sliding_click_counts(ads.valid_clicks(spark.createDataFrame(rows, CLICKS))))
    assert want.count() == 24
    assert rows_of(clicks.newest_windows(spark, f"{scratch}/out")) == rows_of(want)
