"""Streams over a backlog whose files were not written in the order of their records. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from eventide.streaming import apps, totals

CLICKS = apps.TOPIC_SCHEMA
VIEWS = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
NOON = dt.datetime(2026, 11, 1, 4)


def land_backwards(spark, table, schema, files):
    """One folder of files, of which the last has the oldest modification time."""
    os.makedirs(table)
    for i, rows in enumerate(files):
        part = f"{table}-parts/{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        name = next(n for n in os.listdir(part) if n.endswith(".parquet"))
        os.utime(f"{part}/{name}", (1_700_000_000 - i,) * 2)
        os.rename(f"{part}/{name}", f"{table}/{i:04d}.parquet")


def click(seq, uid="u", offset=None, value=None):
    text = json.dumps({"advertiseId": "a", "clickTime": 0, "clickUserCity": "c", "clickUserId": uid, "clickUserProvince": "p"})
    return (seq, "t", 0, seq if offset is None else offset, NOON, NOON, value or text)


def test_clicks_after_the_ban_are_left_out_though_their_file_is_older(spark, scratch):
    land_backwards(spark, f"{scratch}/ad_click_feed.parquet", CLICKS,
                   [[click(i) for i in range(62)], [click(100), click(101, "v")]])
    assert sorted(r.seq for r in apps.blacklist_anti_join(spark, scratch).collect()) == [*range(61), 101]

def test_the_ban_names_the_click_that_came_first(spark, scratch):
    land_backwards(spark, f"{scratch}/ad_click_feed.parquet", CLICKS,
                   [[click(i) for i in range(61)], [click(i) for i in range(100, 105)]])
    assert [tuple(r) for r in apps.blacklist_stream(spark, scratch).collect()] == [("u", "1970-01-01", "a", 60)]

def test_visitors_of_an_earlier_day_count_though_their_file_is_newer(spark, scratch):
    view = json.dumps({"user_id": 1, "page_id": 2})
    land_backwards(spark, f"{scratch}/page_status_feed.parquet", VIEWS,
                   [[(0, 0, NOON, view)], [(0, 1, NOON + dt.timedelta(days=3), view)], [(0, 2, NOON + dt.timedelta(days=5), view)]])
    got = sorted((r.day, r.pv, r.uv) for r in totals.site_traffic_live(spark, scratch).collect())
    assert got == [("2026-11-01", 1, 1), ("2026-11-04", 1, 1), ("2026-11-06", 1, 1)]

def test_the_first_delivery_of_an_order_counts_though_its_file_is_newer(spark, scratch):
    land_backwards(spark, f"{scratch}/money_orders.parquet", "seq long, order_id string, user_id int, money int",
                   [[(1, "a", 1, 5)], [(2, "a", 2, 9), (3, "b", 2, 1)]])
    assert sorted(map(tuple, totals.user_spend_totals(spark, scratch).collect())) == [(1, 1, 5), (2, 1, 1)]

def test_the_first_copy_of_a_record_decides_on_its_quarantine(spark, scratch):
    land_backwards(spark, f"{scratch}/ad_click_feed.parquet", CLICKS,
                   [[click(1), click(2, value="{broken")], [click(3, offset=1, value="{later copy")]])
    assert [(r.kafka_offset, r.value) for r in apps.ad_click_quarantine_stream(spark, scratch).collect()] == [(2, "{broken")]
