"""Keyed state on streams with ``transformWithStateInPandas``.

The batch jobs compute the same results with prefix scans over arrival
order; these processors keep the equivalent per-key state between
micro-batches (in the state store under the query's checkpoint), so results
survive restarts. Within a micro-batch a key's rows are sorted by ``seq``;
stream equals batch as long as later micro-batches carry later ``seq``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle,
                                                       TimerValues)

PREVIOUS_OUTPUT = "seq long, sensor_id string, count int, prev_count int, delta long"


class PreviousReading(StatefulProcessor):
    """Per sensor: each reading with the previous reading's count and the change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "count int")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq")
        start = self.last.get()[0] if self.last.exists() else None
        prev = pdf["count"].shift(1).astype("Int64")
        prev.iloc[0] = pd.NA if start is None else start
        self.last.update((int(pdf["count"].iloc[-1]),))
        yield pd.DataFrame({"seq": pdf["seq"], "sensor_id": key[0], "count": pdf["count"].astype("int32"),
                            "prev_count": prev.astype("Int32"),
                            "delta": pdf["count"].astype("Int64") - prev})

    def close(self) -> None:
        pass


def previous_readings_stream(readings: DataFrame) -> DataFrame:
    """Streaming form of ``sensors.previous_reading`` (append output)."""
    return (readings.select("seq", "sensor_id", "count").groupBy("sensor_id")
            .transformWithStateInPandas(PreviousReading(), PREVIOUS_OUTPUT, "Append", "None"))


CLICK_STATE_OUTPUT = ("kind string, uid string, day string, aid string, count long, ban_seq long, "
                      "ban_partition int, ban_offset long")
ARRIVAL = ["seq", "kafka_ts", "kafka_partition", "kafka_offset"]


class ClickFraudGuard(StatefulProcessor):
    """Per user: (day, ad) click counts and a ban flag.

    A click of a banned user changes nothing; otherwise it adds 1 to its
    (day, ad) count, and a count above the threshold bans the user with that
    click. Emits the new absolute count of every (day, ad) changed in the
    batch (``kind = 'count'``) and the ban when it happens (``kind = 'ban'``).
    """

    def __init__(self, threshold: int = 60):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ban = handle.getValueState("ban", "day string, aid string, ban_seq long")
        self.counts = handle.getMapState("counts", "day string, aid string", "count long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        if self.ban.exists():
            return
        uid = key[0]
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(ARRIVAL)
        changed: dict[tuple, int] = {}
        ban = None
        for day, aid, *place in zip(pdf["day"], pdf["aid"], pdf["seq"], pdf["kafka_partition"], pdf["kafka_offset"]):
            k = (day, aid)
            if k not in changed:
                changed[k] = self.counts.getValue(k)[0] if self.counts.containsKey(k) else 0
            changed[k] += 1
            if changed[k] > self.threshold:
                ban = (day, aid, *(None if pd.isna(v) else int(v) for v in place))
                break
        for k, n in changed.items():
            self.counts.updateValue(k, (n,))
        out = [("count", uid, d, a, n, None, None, None) for (d, a), n in changed.items()]
        if ban:
            self.ban.update(ban[:3])
            out.append(("ban", uid, ban[0], ban[1], None, *ban[2:]))
        yield pd.DataFrame(out, columns=["kind", "uid", "day", "aid", "count", "ban_seq", "ban_partition", "ban_offset"]
                           ).astype({"count": "Int64", "ban_seq": "Int64", "ban_partition": "Int32", "ban_offset": "Int64"})

    def close(self) -> None:
        pass


def click_fraud_stream(clicks: DataFrame, threshold: int = 60) -> DataFrame:
    """Streaming form of the blacklist and frozen counts: absolute updates per batch,
    to be upserted by (day, uid, aid) for counts and by uid for bans.

    Clicks are taken in order of ``seq``, or of topic time, partition and offset
    where they come from a live topic and have none.
    """
    types = {"seq": "long", "kafka_ts": "timestamp", "kafka_partition": "int", "kafka_offset": "long"}
    arrival = [(F.col(c) if c in clicks.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
    return (clicks.select("uid", "day", "aid", *arrival).groupBy("uid")
            .transformWithStateInPandas(ClickFraudGuard(threshold), CLICK_STATE_OUTPUT, "Append", "None"))


REVIEW_OUTPUT = "user_id string, order_id string, completed_ms long, outcome string, decided_ms long"


class ReviewDeadline(StatefulProcessor):
    """Per order: wait until its own deadline, then emit it once as reviewed or auto-reviewed.

    Input rows are completions (``kind = 'order'``) and reviews
    (``kind = 'review'``) of one order id, in any order. An event-time timer
    at the deadline decides: the earliest review within [completed, deadline]
    makes it ``reviewed``, otherwise it is ``auto_reviewed`` at the deadline.
    """

    def __init__(self, timeout_ms: int = 5000):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.order = handle.getValueState("order", "user_id string, completed_ms long, seq long")
        self.reviews = handle.getListState("reviews", "review_ms long")
        self.done = handle.getValueState("done", "flag boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        if self.done.exists():
            return iter([])
        pdf = pd.concat(list(rows), ignore_index=True)
        orders = pdf[pdf["kind"] == "order"].sort_values("seq")
        for ms in pdf.loc[(pdf["kind"] == "review") & pdf["event_ms"].notna(), "event_ms"]:
            self.reviews.appendValue((int(ms),))
        if len(orders):
            first = orders.iloc[0]
            if not self.order.exists() or int(first["seq"]) < self.order.get()[2]:
                if self.order.exists():
                    self.handle.deleteTimer(self.order.get()[1] + self.timeout_ms)
                self.order.update((first["user_id"], int(first["event_ms"]), int(first["seq"])))
                self.handle.registerTimer(int(first["event_ms"]) + self.timeout_ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.done.exists() or not self.order.exists():
            return
        user_id, completed, _ = self.order.get()
        deadline = completed + self.timeout_ms
        ok = [r[0] for r in (self.reviews.get() if self.reviews.exists() else []) if completed <= r[0] <= deadline]
        outcome, decided = ("reviewed", min(ok)) if ok else ("auto_reviewed", deadline)
        self.done.update((True,))
        self.reviews.clear()
        yield pd.DataFrame([(user_id, key[0], completed, outcome, decided)],
                           columns=["user_id", "order_id", "completed_ms", "outcome", "decided_ms"])

    def close(self) -> None:
        pass


def review_deadline_stream(events: DataFrame, timeout_ms: int = 5000, delay: str = "10 seconds") -> DataFrame:
    """Streaming form of ``reviews.auto_review``.

    ``events`` has ``kind`` ('order' or 'review'), ``order_id``, ``user_id``,
    ``event_ms`` and ``seq``. The watermark on event time drives the deadlines;
    an order is emitted once the watermark passes its deadline, and one that is
    completed late, after its deadline has passed, at once.
    """
    timed = events.withColumn("event_time", F.timestamp_millis(F.coalesce("event_ms", F.lit(0))))
    # Without the time column itself, rows behind the watermark reach the processor.
    return (timed.withWatermark("event_time", delay).drop("event_time").groupBy("order_id")
            .transformWithStateInPandas(ReviewDeadline(timeout_ms), REVIEW_OUTPUT, "Append", "EventTime"))


CHANGELOG_OUTPUT = "word string, is_add boolean, frequency long, path string, line_no long, pos int, step int"


class RetractingCounts(StatefulProcessor):
    """Per word: the running frequency, emitted as a changelog.

    A word's first token adds (w, 1); each later token retracts (w, f) and
    adds (w, f + 1). ``(path, line_no, pos, step)`` orders the rows; filtering
    the changelog (``frequency = 2``) withdraws a word when it leaves the value.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.freq = handle.getValueState("freq", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(["path", "line_no", "pos"])
        f = self.freq.get()[0] if self.freq.exists() else 0
        out = []
        for path, line_no, pos in zip(pdf["path"], pdf["line_no"], pdf["pos"]):
            if f:
                out.append((key[0], False, f, path, int(line_no), int(pos), 0))
            f += 1
            out.append((key[0], True, f, path, int(line_no), int(pos), 1))
        self.freq.update((f,))
        yield pd.DataFrame(out, columns=["word", "is_add", "frequency", "path", "line_no", "pos", "step"])

    def close(self) -> None:
        pass


def word_changelog_stream(tokens: DataFrame) -> DataFrame:
    """Streaming changelog of running word frequencies from ``path, line_no, pos, word`` rows."""
    return tokens.groupBy("word").transformWithStateInPandas(RetractingCounts(), CHANGELOG_OUTPUT, "Append", "None")


SENSOR_OUTPUT = "kind string, sensor_id string, seq long, n long, count int, total long"


class SensorWindows(StatefulProcessor):
    """Per sensor: running totals after every line, complete runs of ``size`` lines,
    and every ``slide``-th line's sum of the last ``size`` counts or fewer.

    State is the line count, the running total and the last ``size - 1`` counts.
    Emits ``kind`` ``running`` (n = line number), ``tumbling`` (n = window number,
    seq = its last line) and ``sliding`` (n = line number of the firing).
    """

    def __init__(self, size: int = 6, slide: int = 3):
        self.size, self.slide = size, slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", "n long, total long, recent array<int>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq")
        n, total, recent = self.state.get() if self.state.exists() else (0, 0, [])
        recent = list(recent or [])
        out = []
        for seq, count in zip(pdf["seq"], pdf["count"]):
            n, total = n + 1, total + int(count)
            recent = (recent + [int(count)])[-self.size:]
            out.append(("running", key[0], int(seq), n, int(count), total))
            if n % self.size == 0:
                out.append(("tumbling", key[0], int(seq), n // self.size, None, sum(recent)))
            if n % self.slide == 0:
                out.append(("sliding", key[0], int(seq), n, None, sum(recent)))
            recent = recent[-(self.size - 1):] if self.size > 1 else []
        self.state.update((n, total, recent))
        yield pd.DataFrame(out, columns=["kind", "sensor_id", "seq", "n", "count", "total"]).astype({"count": "Int32"})

    def close(self) -> None:
        pass


def sensor_windows_stream(readings: DataFrame, size: int = 6, slide: int = 3) -> DataFrame:
    """Streaming running totals and count windows of valid sensor readings."""
    return (readings.select("seq", "sensor_id", "count").groupBy("sensor_id")
            .transformWithStateInPandas(SensorWindows(size, slide), SENSOR_OUTPUT, "Append", "None"))
