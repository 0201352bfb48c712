"""Reach, shared audiences, returning visitors, outages and forecasts on hand-worked rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from eventide.plans import ads, audience, pages, payments
from eventide.streaming import history
from test_live_totals import CLICKS, NOON, Landing, click, in_two_runs, rows_of

DAY = 86_400_000
EVENTS = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
PAYMENTS = "seq long, paid_at timestamp, category string, price double"


def topic(values):
    return [(i, 0, i, NOON, v) for i, v in enumerate(values)]


def event(number, minute, page, status, user=1, partition=0):
    return partition, number, NOON + dt.timedelta(minutes=minute), json.dumps({"user_id": user, "page_id": page, "status": status})


def test_reach_counts_a_late_click_in_its_own_day(spark):
    values = [click(DAY, "u"), click(DAY, "u"), click(2 * DAY, "u"), click(2 * DAY, "v"), click(0, "v"), click(DAY, "U"),
              click(DAY, "u", "b"), click(-DAY, "w"), None, "{"]
    rows = topic(values) + [(99, 0, 0, NOON, values[0])]
    found = audience.reach_by_day(audience.daily_clicks(ads.valid_clicks(spark.createDataFrame(rows, CLICKS))))
    assert rows_of(found) == [("1970-01-01", "a", 1, 1, 1, 1), ("1970-01-02", "a", 3, 2, 2, 3), ("1970-01-02", "b", 1, 1, 1, 1),
                              ("1970-01-03", "a", 2, 2, 0, 3)]


def test_pairs_of_ads_with_people_in_common(spark):
    values = [click(0, "u", "a"), click(0, "u", "b"), click(5, "u", "b"), click(0, "v", "a"), click(0, "v", "B"), click(0, "w", "b"),
              click(0, "x", "c")]
    found = audience.shared_audiences(ads.valid_clicks(spark.createDataFrame(topic(values), CLICKS)))
    assert rows_of(found) == [("B", "a", 1, 2, 1, 0.5), ("a", "b", 2, 2, 1, 1 / 3)]


def test_visitors_who_come_back(spark):
    at = [dt.datetime(2026, 11, d, 12) for d in range(1, 5)]
    views = [(1, at[0]), (1, at[0]), (1, at[2]), (2, at[0]), (3, at[2]), (3, dt.datetime(2026, 11, 3, 16)), (2, at[3])]
    found = audience.returning_visitors(spark.createDataFrame(views, "user_id long, kafka_ts timestamp"))
    assert rows_of(found) == [("2026-11-01", "2026-11-01", 0, 2, 2), ("2026-11-01", "2026-11-03", 2, 1, 2),
                              ("2026-11-01", "2026-11-04", 3, 1, 2), ("2026-11-03", "2026-11-03", 0, 1, 1),
                              ("2026-11-03", "2026-11-04", 1, 1, 1)]


OUTAGE_EVENTS = [event(1, 0, 1, "fail", 1), event(2, 1, 1, "fail", 2), event(3, 2, 1, "SUCCESS"), event(4, 200, 1, "fail", 2),
                 event(5, 201, 1, "success"), event(6, 202, 1, "fail"), event(7, 203, 1, "success"), event(8, 204, 1, "fail"),
                 event(9, 204, 1, "fail"), event(10, 0, 2, "success"), event(11, 1, 2, "fail"),
                 event(1, 1, 2, "success", partition=1), event(12, 1, 2, "fail"), (0, 13, NOON, None), (0, 14, NOON, "[1]")]
OUTAGES = [(0, 1, 1, NOON, 3, 2, NOON + dt.timedelta(minutes=201)), (0, 8, 1, NOON + dt.timedelta(minutes=204), 2, 1, None),
           (0, 11, 2, NOON + dt.timedelta(minutes=1), 2, 1, NOON + dt.timedelta(minutes=1))]


def test_outages_end_with_a_success_only(spark):
    rows = OUTAGE_EVENTS + OUTAGE_EVENTS[:5]  # copies of records change nothing
    events = pages.timed_events(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), EVENTS))
    assert sorted(rows_of(pages.outages(events))) == OUTAGES
    assert sorted(rows_of(pages.outages(events, bucket_us=1_000_000))) == OUTAGES
    assert rows_of(pages.outages(events, 3)) == OUTAGES[:1]


def made_up_sales(days, seed=1):
    """Payments with one daily rhythm and some noise, from noon of the first day on, and rows that do not count."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 10, 31, 16)
    rows = [(0, start + dt.timedelta(hours=h, minutes=rng.randint(0, 59)), "c", 50 + 45 * math.sin(h * math.pi / 12) + rng.random())
            for h in range(12, 24 * days)]
    return rows + [(0, start, None, 5.0), (0, start, "c", None), (0, start, "c", math.nan), (0, start, "c", math.inf)]


def test_forecasts_follow_the_daily_rhythm(spark):
    rows = made_up_sales(6)
    found = sorted(rows_of(payments.forecast_by_hour(payments.hourly_sales(spark.createDataFrame(rows, PAYMENTS)))))
    assert [r[0] for r in found] == [dt.datetime(2026, 11, 1, 16) + dt.timedelta(hours=h) for h in range(24 * 5)]
    by_hour = [0.0] * 12 + [r[3] for r in rows[:-4]]
    assert all(abs(r[1] - s) < 1e-9 for r, s in zip(found, by_hour[24:]))
    plain = [sum(by_hour[:24 * (1 + i // 24)]) / (24 * (1 + i // 24)) for i in range(len(found))]
    assert sum(abs(s - f) for _, s, f in found) < 0.5 * sum(abs(r[1] - p) for r, p in zip(found, plain))


def test_forecasts_know_earlier_days_only(spark):
    rows = made_up_sales(5)
    changed = [r if r[1] < dt.datetime(2026, 11, 3, 16) else (*r[:3], -3e18) for r in rows[:-30]]

    def forecasts(payments_rows):
        hourly = payments.hourly_sales(spark.createDataFrame(payments_rows, PAYMENTS))
        return {r.hour_start: r.forecast for r in payments.forecast_by_hour(hourly).collect()}

    before, after = forecasts(rows), forecasts(changed)
    same = [h for h in after if h < dt.datetime(2026, 11, 4, 16)]
    assert len(same) == 72 and all(before[h] == after[h] for h in same)
    assert None not in after.values() and forecasts([]) == {}


def test_late_arrivals_correct_what_streams_keep(spark, scratch):
    rng = random.Random(3)
    clicks = topic([click(rng.randint(0, 4) * DAY, rng.choice("uvwxyz"), rng.choice("ab")) for _ in range(90)] + ["{"])
    clicks += [(200 + i, *clicks[i][1:]) for i in range(20)]
    events, sales = rng.sample(OUTAGE_EVENTS * 2, 2 * len(OUTAGE_EVENTS)), made_up_sales(3)
    rng.shuffle(sales)
    cases = [("reach", CLICKS, clicks, history.reach_stream, history.reach_so_far,
              lambda df: audience.reach_by_day(audience.daily_clicks(ads.valid_clicks(df)))),
             ("outages", EVENTS, events, history.outage_stream, history.outages_so_far, lambda df: pages.outages(pages.timed_events(df))),
             ("sales", PAYMENTS, sales, history.sales_stream, history.forecast_so_far,
              lambda df: payments.forecast_by_hour(payments.hourly_sales(df)))]
    for name, schema, rows, start, read, batch in cases:
        landing, third = Landing(spark, f"{scratch}/{name}", schema), len(rows) // 3
        in_two_runs(landing, [rows[:third], rows[third:2 * third], rows[2 * third:]],
                    lambda stream: start(stream, f"{scratch}/{name}-sums", f"{scratch}/{name}-ck", available_now=True).awaitTermination())
        got, want = rows_of(read(spark, f"{scratch}/{name}-sums")), rows_of(batch(spark.createDataFrame(rows, schema)))
        assert got == want and got, name
