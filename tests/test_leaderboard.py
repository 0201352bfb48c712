"""The sales leaderboard on made-up payments with totals worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from eventide.plans.payments import leaderboard


def test_tie_refund_and_midnight(spark):
    eve = dt.datetime(2026, 11, 1, 15, 59, 0)  # 23:59:00 at UTC+8
    at = lambda s: eve + dt.timedelta(seconds=s)
    rows = [(at(0), "b", 5.0), (at(0), "a", 5.0), (at(1), "c", 2.0), (at(1), "d", 1.0), (at(9), "a", -4.5), (at(9), None, 9.0),
            (at(59), "d", 1.005), (at(60), "d", 3.0), (at(61), "a", None)]
    got = {}
    for r in leaderboard(spark.createDataFrame(rows, "paid_at timestamp, category string, price double")).collect():
        got.setdefault((int((r.tick_time - eve).total_seconds()), r.day, str(r.total)), []).append(
            (r["rank"], r.category, r.category_total))
    d = Decimal
    assert {k: sorted(v) for k, v in got.items()} == {
        (1, "2026-11-01", "10.00"): [(1, "a", d("5.00")), (2, "b", d("5.00"))],
        (2, "2026-11-01", "13.00"): [(1, "a", d("5.00")), (2, "b", d("5.00")), (3, "c", d("2.00"))],
        (10, "2026-11-01", "8.50"): [(1, "b", d("5.00")), (2, "c", d("2.00")), (3, "d", d("1.00"))],
        (60, "2026-11-01", "9.51"): [(1, "b", d("5.00")), (2, "d", d("2.01")), (3, "c", d("2.00"))],
        (61, "2026-11-02", "3.00"): [(1, "d", d("3.00"))],
    }
