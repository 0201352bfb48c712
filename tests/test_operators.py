"""Golden and boundary cases of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.functions.text import tokens
from eventide.functions.timefmt import clock_label, local_day
from eventide.operators.lateness import classify_lateness, watermark_trace
from eventide.operators.scan import prefix_scan
from eventide.plans import ads, orders, reviews, sensors, words

UTC = dt.timezone.utc


def _sensor_lines(spark, per_sensor: dict[str, list[int]]):
    """Sensor lines interleaved round-robin across sensors, in the given per-sensor order."""
    rows, seq = [], 0
    queues = {k: list(v) for k, v in per_sensor.items()}
    while any(queues.values()):
        for k, q in queues.items():
            if q:
                seq += 1
                rows.append((seq, dt.datetime(2026, 11, 1, tzinfo=UTC) + dt.timedelta(seconds=seq), f"{k},{q.pop(0)}"))
    return spark.createDataFrame(rows, "seq long, arrived_at timestamp, line string")


COUNT_WINDOW_INPUT = {"9": [2, 7, 1, 1, 1, 1], "7": [1, 3, 2], "2": [6, 3], "5": [7, 4], "6": [1, 2],
                      "8": [1, 2], "4": [9], "1": [5]}


@pytest.mark.parametrize("width", [1, 3, 1 << 22])
def test_count_windows_recorded_run(spark, width):
    rd = sensors.readings(_sensor_lines(spark, COUNT_WINDOW_INPUT))
    tumbling = {(r.sensor_id, r.total) for r in sensors.count_windows_tumbling(rd, bucket_width=width).collect()}
    sliding = sorted((r.sensor_id, r.total) for r in sensors.count_windows_sliding(rd, bucket_width=width).collect())
    assert tumbling == {("9", 13)}
    assert sliding == [("7", 6), ("9", 10), ("9", 13)]


def test_tokens_boundaries(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("  ",), (" a",), ("a\tb",)], "v string")
    got = [r.t for r in df.select(tokens(F.col("v")).alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["a\tb"]]


def test_word_added_once_per_occurrence(spark):
    lines = spark.createDataFrame([("w",), ("w",), ("w",), ("w",)], "value string")
    assert words.word_counts(lines).collect()[0]["count"] == 4


def test_running_word_count_trace(spark):
    lines = spark.createDataFrame([("a.txt", 1, "hello world"), ("a.txt", 2, "hello world")],
                                  "path string, line_no long, value string")
    adds = [(r.word, r.frequency) for r in words.token_changelog(lines).orderBy("ord").collect() if r.is_add]
    assert adds == [("hello", 1), ("world", 1), ("hello", 2), ("world", 2)]


def test_retract_changelog_and_filter_after_it(spark):
    lines = spark.createDataFrame([("a", 1, "Hello"), ("a", 2, "World"), ("a", 3, "Hello")],
                                  "path string, line_no long, value string")
    log = [(r.ord, r.is_add, r.word, r.frequency) for r in words.token_changelog(lines).orderBy("ord").collect()]
    assert log == [(1, True, "Hello", 1), (2, True, "World", 1), (3, False, "Hello", 1), (4, True, "Hello", 2)]
    three = spark.createDataFrame([("a", i, "Hello") for i in (1, 2, 3)], "path string, line_no long, value string")
    kept = [(r.is_add, r.frequency) for r in words.token_changelog(three).where("frequency = 2").orderBy("ord").collect()]
    assert kept == [(True, 2), (False, 2)]


def _orders(spark, seconds: list[int], users=None):
    users = users or [1] * len(seconds)
    rows = [(i + 1, f"o{i}", u, 10, s * 1000) for i, (s, u) in enumerate(zip(seconds, users))]
    return spark.createDataFrame(rows, "seq long, order_id string, user_id int, money int, create_ms long")


@pytest.mark.parametrize("width", [1, 2, 1 << 22])
def test_lateness_rule(spark, width):
    df = _orders(spark, [1, 9, 2, 14, 3, 4])
    got = {r.create_ms // 1000: r.lateness for r in
           classify_lateness(df, "seq", "create_ms", 5000, 3000, 5000, width).collect()}
    assert got == {1: "on_time", 9: "on_time", 2: "late", 14: "on_time", 3: "too_late", 4: "too_late"}


def test_watermark_never_decreases(spark):
    df = _orders(spark, [5, 1, 9, 2])
    marks = [r.watermark_ms for r in watermark_trace(df, "seq", "create_ms", 3000, 1).orderBy("seq").collect()]
    assert marks == [1999, 1999, 5999, 5999]


def test_firings_for_late_rows(spark):
    df = _orders(spark, [1, 9, 2, 2, 14])
    fired = orders.window_firings(orders.classified_orders(df), "user_id", "money", "seq")
    got = sorted((r.window_start_ms, r.firing, r.total, r.rows) for r in fired.collect())
    assert got == [(0, 1, 10, 1), (0, 2, 20, 2), (0, 3, 30, 3), (5000, 1, 10, 1), (10000, 1, 10, 1)]


def test_sessions_break_only_beyond_the_gap(spark):
    base = dt.datetime(2026, 11, 1, tzinfo=UTC)
    rows = [(i, base + dt.timedelta(seconds=s), "9", 1) for i, s in enumerate([0, 10, 21])]
    rd = spark.createDataFrame(rows, "seq long, arrived_at timestamp, sensor_id string, count int")
    got = sorted((r.session_start, r.session_end, r.lines) for r in sensors.activity_sessions(rd).collect())
    assert [(a.second, b.second, n) for a, b, n in got] == [(0, 20, 2), (21, 31, 1)]


def _clicks(spark, rows):
    """Made-up clicks: (uid, aid) in arrival order, all on one local day."""
    data = [(i + 1, aid, 1793462400000 + i, uid, "p", "c", "2026-11-01") for i, (uid, aid) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, aid string, click_ms long, uid string, province string, "
                                       "city string, day string")


def test_blacklist_freezes_counts(spark):
    clicks = _clicks(spark, [("u1", "A")] * 62 + [("u1", "B")] + [("u2", "A")] * 60)
    bans = [(r.uid, r.aid, r.ban_seq) for r in ads.blacklist(clicks).collect()]
    assert bans == [("u1", "A", 61)]
    counts = {(r.uid, r.aid): r["count"] for r in ads.frozen_click_counts(clicks).collect()}
    assert counts == {("u1", "A"): 61, ("u2", "A"): 60}


def test_trend_labels_carry_hours(spark):
    local = [(0, 0, 9), (0, 0, 10), (0, 59, 55), (23, 59, 59)]
    base = dt.datetime(2026, 11, 1, tzinfo=dt.timezone(dt.timedelta(hours=8)))
    ms = [int((base + dt.timedelta(hours=h, minutes=m, seconds=s)).timestamp() * 1000) for h, m, s in local]
    df = spark.createDataFrame([(m,) for m in ms], "ms long")
    got = [r.x for r in df.select(clock_label(F.col("ms") - F.col("ms") % 10000 + 10000).alias("x")).collect()]
    assert got == ["00:00:10", "00:00:20", "01:00:00", "00:00:00"]


def test_local_day_boundary(spark):
    a = int(dt.datetime(2026, 11, 1, 15, 59, 59, tzinfo=UTC).timestamp() * 1000)
    df = spark.createDataFrame([(a,), (a + 1000,)], "ms long")
    assert [r.d for r in df.select(local_day(F.col("ms")).alias("d")).collect()] == ["2026-11-01", "2026-11-02"]


def test_auto_review_deadline_per_order(spark):
    finished = spark.createDataFrame([(1, "u", "o1", 0), (2, "u", "o2", 4000)],
                                     "seq long, user_id string, order_id string, completed_ms long")
    revs = spark.createDataFrame([(1, "o2", 7000, 5, None)],
                                 "review_id long, order_id string, review_ms long, rating int, comment string")
    got = {r.order_id: (r.outcome, r.decided_ms) for r in reviews.auto_review(finished, revs, 5000).collect()}
    assert got == {"o1": ("auto_reviewed", 5000), "o2": ("reviewed", 7000)}


def test_observed_count_without_second_pass(spark):
    lines = spark.createDataFrame([("aaa",), ("bbb",), ("ccc",), ("ddd",)], "value string")
    passed, obs = words.count_passing(lines, "lines")
    assert sorted(r.value for r in passed.collect()) == ["aaa", "bbb", "ccc", "ddd"]
    assert obs.get["rows"] == 4


def test_rebalance_bounds(spark):
    from eventide.operators.layout import compact, partition_profile, rebalance

    from eventide.sources.tables import sequence

    df = sequence(spark, 0, 1000).where("value > 100").coalesce(3)
    sizes = [r.rows for r in partition_profile(rebalance(df, 3), "after").collect()]
    assert sum(sizes) == 900 and len(sizes) == 3 and all(297 <= s <= 303 for s in sizes)
    assert compact(df, 1).rdd.getNumPartitions() == 1


def test_custom_partition_puts_hot_key_alone(spark):
    rd = sensors.readings(_sensor_lines(spark, {"9": [1, 2, 3], "4": [5], "7": [6]}))
    parts = {(r.sensor_id, r.partition) for r in sensors.hot_key_partitions(rd).collect()}
    assert parts == {("9", 0), ("4", 1), ("7", 1)}


def test_integer_sign_rules(spark):
    rd = spark.createDataFrame([(1, "s", -3), (2, "s", -13), (3, "s", 13)], "seq long, sensor_id string, count int")
    got = [(r.parity, r.tens, r.next_ten) for r in sensors.count_arithmetic(rd).orderBy("seq").collect()]
    assert got == [(-1, 0, 10), (-1, -1, 0), (1, 1, 20)]


def test_parse_rejects_spaced_and_oversized(spark):
    lines = spark.createDataFrame([(1, "9,3"), (2, " 9 , 3"), (3, "9;3"), (4, "9,2147483648"), (5, "9,-4,x"),
                                   (6, ""), (7, ",5")], "seq long, line string")
    lines = lines.withColumn("arrived_at", F.current_timestamp())
    good = [(r.seq, r["count"]) for r in sensors.readings(lines).orderBy("seq").collect()]
    bad = {r.seq for r in sensors.quarantined_lines(lines).collect()}
    assert good == [(1, 3), (5, -4)] and bad == {2, 3, 4, 6, 7}


@pytest.mark.parametrize("how", ["sum", "max", "min", "count", "last"])
@pytest.mark.parametrize("inclusive", [True, False])
def test_bucketed_scan_equals_single_window(spark, how, inclusive):
    rows = [(i * 7 % 101, [None, 1, 2][i % 3], (i * 37 % 23) - 5 if i % 5 else None) for i in range(101)]
    df = spark.createDataFrame(rows, "seq long, k int, v int")
    frame = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}.get(how)
    expect = (F.last("v", ignorenulls=True) if how == "last" else fn("v")).over(frame)
    want = {(r.seq, r.e) for r in df.select("seq", expect.alias("e")).collect()}
    for width in (1, 4, 50, 1000):
        got = {(r.seq, r.out) for r in prefix_scan(df, "seq", {"out": (how, "v")}, keys=["k"], inclusive=inclusive,
                                                    bucket_width=width).collect()}
        if how == "count" and not inclusive:
            want = {(s, e or 0) for s, e in want}
        assert got == want, width


def test_strict_parsing_fails_on_bad_lines(spark):
    lines = spark.createDataFrame([(1, "9,3"), (2, "9;3")], "seq long, line string").withColumn(
        "arrived_at", F.current_timestamp())
    assert sensors.readings(lines.where("seq = 1"), strict=True).count() == 1
    with pytest.raises(Exception, match="bad sensor line"):
        sensors.readings(lines, strict=True).collect()


def test_smallest_row_and_local_day_window(spark):
    from eventide.functions.timefmt import local_day_window

    df = _orders(spark, [1, 2, 3], users=[1, 1, 2]).withColumn("money", F.col("seq") * 10)
    low = {r.user_id: r.seq for r in orders.extreme_rows(df, "user_id", "money", "seq", ["seq"], False).collect()}
    assert low == {1: 1, 2: 3}
    ts = spark.createDataFrame([(dt.datetime(2026, 11, 1, 16, 0, tzinfo=UTC),)], "ts timestamp")
    w = ts.select(local_day_window(F.col("ts")).alias("w")).first().w
    assert w.start == dt.datetime(2026, 11, 1, 16, 0) and w.end == dt.datetime(2026, 11, 2, 16, 0)


def test_vectorized_user_predicate(spark):
    words_df = spark.createDataFrame([("a",), ("zorbit",), ("Zorbit",)], "word string")
    keep = words.vectorized_predicate(words.keep_token)
    assert sorted(r.word for r in words_df.where(keep(F.col("word"))).collect()) == ["Zorbit", "a"]


@pytest.mark.parametrize("width", [2, 1 << 22])
def test_ordered_fold_keeps_order(spark, width):
    from pyspark.sql import types as T

    from eventide.operators.reduce import ordered_fold

    rows = [(s, k, ch) for s, (k, ch) in enumerate([("a", "x"), ("b", "p"), ("a", "y"), ("a", "z"), ("b", "q")])]
    df = spark.createDataFrame(rows[::-1], "seq long, k string, v string")
    got = {r.k: r.total for r in ordered_fold(df, "k", "seq", "v", lambda a, b: a + b, out_type=T.StringType(),
                                              bucket_width=width).collect()}
    assert got == {"a": "xyz", "b": "pq"}


def test_mergeable_aggregate_with_early_flushes(spark):
    from decimal import Decimal

    from pyspark.sql import types as T

    from eventide.plans.payments import PRICE_SUM

    df = spark.createDataFrame([(f"c{i % 7}", 0.005) for i in range(200)], "category string, price double")
    agg = type(PRICE_SUM)(PRICE_SUM.create, PRICE_SUM.add, PRICE_SUM.merge, PRICE_SUM.finish, max_keys=2)
    got = {r.category: r.total for r in agg.apply(df, ["category"], "price", "total", T.DecimalType(18, 2)).collect()}
    counts = {f"c{j}": sum(1 for i in range(200) if i % 7 == j) for j in range(7)}
    assert got == {c: (Decimal("0.005") * n).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
                   for c, n in counts.items()}


def test_grouped_function_gets_a_group_that_spans_many_batches_whole(spark):
    from pyspark.sql import types as T

    from eventide.operators.reduce import process_groups

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        rows = spark.range(500).selectExpr("if(id < 437, null, id % 3) AS k", "id AS v")
        schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
        got = process_groups(rows, ["k"], "v", lambda g: g.iloc[:1].assign(n=len(g))[["k", "n"]].astype("Int64"), schema)
        assert sorted((str(r.k), r.n) for r in got.collect()) == [("0", 21), ("1", 21), ("2", 21), ("None", 437)]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
