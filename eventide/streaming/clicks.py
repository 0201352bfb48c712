"""Screening of ad clicks while they stream in: click-fraud bans and the clicks that pass.

All state is in tables: the topic offsets read so far, the daily counts per user
and ad, and the blacklist. A batch reads them as the batches before it left
them, so running it again gives the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.json import with_click
from eventide.functions.timefmt import local_day
from eventide.plans.ads import latest_windows, sliding_click_counts
from eventide.sources.appended import append_batch, if_written
from eventide.sources.keyed import KeyedTable
from eventide.sources.offsets import SeenOffsets
from eventide.sources.versioned import newest_committed

GROUP = ["day", "uid", "aid"]


def add_to_blacklist(users: DataFrame, blacklist: str) -> None:
    """Ban the users in column ``uid`` by hand; jobs heed them from their next batch on."""
    users.select("uid").write.mode("append").parquet(f"{blacklist}-added")


def added_by_hand(spark: SparkSession, blacklist: str) -> DataFrame | None:
    return if_written(lambda: spark.read.parquet(f"{blacklist}-added"))


class ClickScreen:
    """Counts clicks per user, ad and day, bans a user whose count exceeds ``threshold``, and passes the others' clicks.

    ``counts`` and ``blacklist`` are keyed tables; ``passed``, where given, is an
    appended output. The click that bans its user still counts and passes.
    Clicks are taken in order of ``seq``, or of topic time, partition and offset
    where they come from a live topic and have none.
    """

    def __init__(self, spark: SparkSession, counts: str, blacklist: str, seen: str | None, passed: str | None,
                 threshold: int):
        self.counts, self.bans = KeyedTable(spark, counts, GROUP), KeyedTable(spark, blacklist, ["uid"])
        self.seen = SeenOffsets(spark, seen) if seen else None
        self.spark, self.blacklist, self.passed, self.threshold = spark, blacklist, passed, threshold

    def open_clicks(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Clicks of users that are not on the blacklist."""
        for banned in (self.bans.before(batch_id), added_by_hand(self.spark, self.blacklist)):
            if banned is not None:
                clicks = clicks.join(banned.select("uid"), "uid", "left_anti")
        return clicks

    def numbered(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Clicks with their number ``n`` in their group, earlier batches included, up to the one that bans.

        A busy group is cut in every task before it is shuffled.
        """
        in_order = Window.partitionBy(*GROUP).orderBy("at")
        rows = clicks.withColumn("n", F.row_number().over(in_order)).where(F.col("n") <= self.threshold + 1)
        before = self.counts.before(batch_id)
        if before is None:
            return rows
        days = clicks.agg(F.min("day"), F.max("day"), F.count(F.when(F.col("day").isNull(), 1))).first()
        near = F.col("day").between(days[0], days[1]) if days[0] else F.lit(False)  # reaches the scan of the counts
        known = before.where(near | F.col("day").isNull() if days[2] else near).select(
            *[F.col(c).alias(f"known_{c}") for c in GROUP], F.col("count").alias("known"))
        same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in GROUP]
        return (rows.join(known, same, "left").withColumn("n", F.col("n") + F.coalesce("known", F.lit(0)))
                .where(F.col("n") <= self.threshold + 1).select(*rows.columns))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.seen.first_copies(batch, batch_id) if self.seen else batch.persist()
        by_seq = "seq" in rows.columns
        at = F.struct("seq") if by_seq else F.struct("kafka_ts", "kafka_partition", "kafka_offset")
        place = {"ban_seq": "seq"} if by_seq else {"ban_partition": "kafka_partition", "ban_offset": "kafka_offset"}
        clicks = rows.where(F.col("reason").isNull()).withColumns({"day": local_day(F.col("click_ms")), "at": at})
        counted = self.numbered(self.open_clicks(clicks, batch_id), batch_id).persist()
        bans = (counted.where(F.col("n") == self.threshold + 1).groupBy("uid")
                .agg(F.min_by(F.struct("day", "aid", "at"), "at").alias("ban")).select("uid", "ban.*")).persist()
        passing = counted.join(bans.select("uid", F.col("at").alias("banned_at")), "uid", "left").where(
            F.col("banned_at").isNull() | (F.col("at") <= F.col("banned_at")))
        if self.passed:
            place_of_click = ["seq"] if by_seq else ["kafka_partition", "kafka_offset"]
            append_batch(passing.select(*place_of_click, "uid", "aid", "province", "city"), self.passed, batch_id)
        self.counts.upsert(passing.groupBy(*GROUP).agg(F.max("n").cast("long").alias("count")), batch_id)
        self.bans.upsert(bans.select("uid", "day", "aid", *[F.col(f"at.{c}").alias(name) for name, c in place.items()]), batch_id)
        for kept in (bans, counted, rows):
            kept.unpersist()


def screened(records: DataFrame) -> DataFrame:
    """Topic records with their decoded click; the raw text is dropped."""
    return with_click(records).drop("value", "topic", "landed_at")


def newest_windows_stream(records: DataFrame, out: str, checkpoint: str, n: int = 24, available_now: bool = False) -> StreamingQuery:
    """Keep the ``n`` newest one-minute click windows, sliding every 10 seconds, with their clicks.

    Each batch adds its clicks to the windows that the batch before it left and
    keeps the newest ``n``. A window that has dropped out is older than all that
    are kept, so it never comes back, and a late click still counts in those.
    ``newest_windows`` reads them.
    """
    seen = SeenOffsets(records.sparkSession, f"{checkpoint}-offsets")

    def keep(batch: DataFrame, batch_id: int) -> None:
        rows = seen.first_copies(batch, batch_id)
        windows = sliding_click_counts(rows.where(F.col("reason").isNull()))
        before = newest_windows(batch.sparkSession, out, batch_id)
        if before is not None:
            windows = windows.unionByName(before).groupBy("window_start", "window_end").agg(F.sum("clicks").alias("clicks"))
        latest_windows(windows, n).coalesce(1).write.parquet(f"{out}/{batch_id:018d}-{uuid.uuid4().hex}")
        rows.unpersist()

    writer = screened(records).writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def newest_windows(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The windows that ``newest_windows_stream`` holds now, or held before a batch."""
    newest = newest_committed(spark, out, None if before is None else f"{before:018d}")
    return spark.read.parquet(newest) if newest else None
