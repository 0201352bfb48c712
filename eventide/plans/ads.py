"""Ad-click analytics: regional counts, click-fraud blacklist, click trend.

All jobs read the click topic as landed records (``seq``, ``kafka_partition``,
``kafka_offset``, ``kafka_ts``, ``value``). A record counts once per offset,
as its first delivery, and only when its JSON value decodes into a valid
click (see ``eventide.functions.json.decode_click``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.json import encode_click, with_click
from eventide.functions.timefmt import MS_PER_DAY, bucket_end, clock_label, floor_to, is_datable, local_day
from eventide.operators.layout import spread_small_input
from eventide.operators.scan import DEFAULT_BUCKET_WIDTH, prefix_scan
from eventide.sources.tables import read_table
from eventide.sources.topics import first_delivery, land_topic

BAN_THRESHOLD = 60
TREND_BUCKET_MS = 10_000
TREND_WINDOW_MS = 60_000
TREND_DELAY_MS = 5_000
HOUR_MS = 3_600_000
FEED = "ad_click_feed"


def decoded_records(feed: DataFrame) -> DataFrame:
    """One row per offset with the decoded click and its reason.

    Decoding happens before the offset de-duplication, so the shuffle carries
    the narrow decoded fields, plus the raw value only for invalid records.
    """
    decoded = with_click(spread_small_input(feed.select("seq", "kafka_partition", "kafka_offset", "value")))
    narrow = decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return first_delivery(narrow, ["seq", "value", "aid", "click_ms", "uid", "province", "city", "reason"])


def valid_clicks(feed: DataFrame) -> DataFrame:
    """Valid clicks, one per offset: ``seq, aid, click_ms, uid, province, city, day``."""
    return (decoded_records(feed).where(F.col("reason").isNull())
            .select("seq", "aid", "click_ms", "uid", "province", "city",
                    local_day(F.col("click_ms")).alias("day")))


def invalid_records(feed: DataFrame) -> DataFrame:
    """Records that do not decode into a valid click, with the first reason that applies."""
    return (decoded_records(feed).where(F.col("reason").isNotNull())
            .select("seq", "kafka_partition", "kafka_offset", "value", "reason"))


def clicks_by_region(clicks: DataFrame) -> DataFrame:
    """Absolute click count per UTC+8 day, province, city and ad (partial aggregation)."""
    return (clicks.groupBy("day", "province", "city", F.col("aid"))
            .agg(F.count(F.lit(1)).cast("int").alias("count")))


def ad_clicks_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks per province, city and ad, as absolute counts."""
    return clicks_by_region(valid_clicks(read_table(spark, root, FEED)))


def _first_clicks_per_group(clicks: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` clicks (by seq) of every (day, uid, aid).

    ``row_number() <= limit`` lets Spark cut each group map-side before the
    shuffle, so a robot user's hot group ships at most ``limit`` rows per task.
    """
    w = Window.partitionBy("day", "uid", "aid").orderBy("seq")
    return clicks.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit)


def _bans(head: DataFrame, threshold: int) -> DataFrame:
    breach = head.where(F.col("_n") == threshold + 1)
    return (breach.groupBy("uid")
            .agg(F.min_by(F.struct("day", "aid", "seq"), F.col("seq")).alias("b"))
            .select("uid", F.col("b.day").alias("day"), F.col("b.aid").alias("aid"),
                    F.col("b.seq").alias("ban_seq")))


def blacklist(clicks: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Users banned when one (day, uid, aid) count exceeds ``threshold``.

    Clicks are taken in seq order, and a banned user's later clicks are ignored.
    Before its ban a user's counts are plain prefix counts, so the banning click
    is the earliest (threshold+1)-th click over all of the user's groups.
    Returns ``uid, day, aid, ban_seq``.
    """
    return _bans(_first_clicks_per_group(clicks, threshold + 1), threshold)


def frozen_click_counts(clicks: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Stored (day, uid, aid) counts that stop changing once the user is banned.

    A click counts unless an earlier click banned its user. No group can hold
    more than threshold+1 counted clicks, so only each group's first
    threshold+1 clicks are needed: the counts come from that bounded table,
    with each user's banning click found by a window over the user's rows of it.
    """
    head = _first_clicks_per_group(clicks, threshold + 1)
    # The user's banning click, over the bounded head rows of all its (day, ad) groups.
    ban_seq = F.min(F.when(F.col("_n") == threshold + 1, F.col("seq"))).over(Window.partitionBy("uid"))
    counted = head.withColumn("ban_seq", ban_seq).where(
        F.col("ban_seq").isNull() | (F.col("seq") <= F.col("ban_seq")))
    return counted.groupBy("day", "uid", "aid").agg(F.count(F.lit(1)).alias("count"))


def ad_click_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """Users banned for more than 60 clicks on one ad in one day, with the banning click."""
    return blacklist(valid_clicks(read_table(spark, root, FEED)))


def ad_user_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily click counts per user and ad, frozen at the user's ban."""
    return frozen_click_counts(valid_clicks(read_table(spark, root, FEED)))


def click_trend(clicks: DataFrame, bucket_ms: int = TREND_BUCKET_MS, window_ms: int = TREND_WINDOW_MS,
                delay_ms: int = TREND_DELAY_MS, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Clicks per bucket within each sliding window, under a global watermark.

    For each click, M is the greatest click time among earlier valid clicks
    (a bucketed prefix max, not a single-task window). The click counts in a
    window ending at E when M < E + delay. A click is counted once per
    (bucket, first accepted window) before the windows are expanded, so the
    expansion runs on aggregated rows.
    """
    slides = window_ms // bucket_ms
    scanned = prefix_scan(clicks.where(is_datable(F.col("click_ms"))).select("seq", "click_ms"), "seq",
                          {"m": ("max", "click_ms")}, inclusive=False, bucket_width=bucket_width)
    b_end = bucket_end(F.col("click_ms"), bucket_ms)
    # Index of the first window (0..slides-1) the click is accepted in; slides means none.
    need = F.floor((F.col("m") - F.lit(delay_ms) - b_end) / F.lit(bucket_ms)) + 1
    first = F.when(F.col("m").isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), need))
    per_bucket = (scanned.select(b_end.alias("b_end"), F.least(first, F.lit(slides)).alias("first"))
                  .where(F.col("first") < slides)
                  .groupBy("b_end", "first").agg(F.count(F.lit(1)).alias("n")))
    expanded = per_bucket.select(
        "b_end", "n", F.explode(F.sequence(F.col("first"), F.lit(slides - 1))).alias("j"))
    counts = (expanded.groupBy("b_end", (F.col("b_end") + F.col("j") * bucket_ms).alias("w_end"))
              .agg(F.sum("n").alias("clicks")))
    return counts.select(
        F.timestamp_millis(F.col("w_end") - F.lit(window_ms)).alias("window_start"),
        F.timestamp_millis("w_end").alias("window_end"),
        F.timestamp_millis("b_end").alias("bucket_end"),
        clock_label(F.col("b_end")).alias("xtime"),
        F.col("clicks").cast("long").alias("clicks"))


def ad_click_trend(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per 10 s bucket in each one-minute window, 5 s watermark delay."""
    return click_trend(valid_clicks(read_table(spark, root, FEED)))


def trend_snapshots(trend: DataFrame) -> DataFrame:
    """One chart snapshot per window: a JSON array of {xtime, yclick} sorted by xtime."""
    point = F.struct(F.col("xtime"), F.col("clicks").cast("string").alias("yclick"))
    return (trend.groupBy("window_end")
            .agg(F.to_json(F.array_sort(F.collect_list(point))).alias("snapshot")))


def json_snapshot_sink(spark: SparkSession, root: str) -> DataFrame:
    """The chart snapshot of every trend window."""
    return trend_snapshots(ad_click_trend(spark, root))


def sliding_click_counts(clicks: DataFrame, window_ms: int = TREND_WINDOW_MS,
                         slide_ms: int = TREND_BUCKET_MS) -> DataFrame:
    """Clicks per epoch-aligned sliding window, all clicks counted however late."""
    per_slide = (clicks.where(is_datable(F.col("click_ms"))).groupBy(floor_to(F.col("click_ms"), slide_ms).alias("s"))
                 .agg(F.count(F.lit(1)).alias("n")))
    k = window_ms // slide_ms
    expanded = (per_slide.select("n", "s", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("j"))
                .select("n", (F.col("s") + F.lit(slide_ms) * F.col("j")).alias("w_end")))
    return (expanded.groupBy("w_end").agg(F.sum("n").alias("clicks"))
            .select(F.timestamp_millis(F.col("w_end") - F.lit(window_ms)).alias("window_start"),
                    F.timestamp_millis("w_end").alias("window_end"),
                    F.col("clicks").cast("long").alias("clicks")))


def latest_windows(windows: DataFrame, n: int = 24) -> DataFrame:
    """The ``n`` windows with the latest end (a top-k: each task keeps ``n`` rows)."""
    return windows.orderBy(F.col("window_end").desc()).limit(n)


def latest_n_buckets(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """The 24 newest one-minute click windows sliding every 10 s."""
    return latest_windows(sliding_click_counts(valid_clicks(read_table(spark, root, FEED))), n)


def click_messages(clicks: DataFrame) -> DataFrame:
    """Each valid click as a compact JSON message (``value``)."""
    return clicks.select(encode_click(F.col("aid"), F.col("click_ms"), F.col("city"),
                                      F.col("uid"), F.col("province")).alias("value"))


def click_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Click records that cannot be decoded into a valid click, with the reason."""
    return invalid_records(read_table(spark, root, FEED))


def publish_events_json(spark: SparkSession, root: str) -> DataFrame:
    """Every valid click as the compact JSON message published to the output topic."""
    return click_messages(valid_clicks(read_table(spark, root, FEED)))


def kafka_source(spark: SparkSession, root: str) -> DataFrame:
    """The click topic landed as text, once per offset."""
    return land_topic(read_table(spark, root, FEED))


def clicks_against_yesterday(clicks: DataFrame) -> DataFrame:
    """Clicks per ad and clock hour next to those of the same hour a day earlier, 0 where there are none.

    Only hours with a click of any ad appear, from 1970 on. Clicks are counted before
    they are set against the next day, so each click is shuffled once.
    """
    hour = floor_to(F.col("click_ms"), HOUR_MS)
    counts = (clicks.where(is_datable(F.col("click_ms")) & (F.col("click_ms") >= 0)).groupBy(hour.alias("hour"), "aid")
              .agg(F.count(F.lit(1)).alias("n")))
    both = counts.select(F.explode(F.array(
        F.struct("hour", "aid", F.col("n").alias("clicks"), F.lit(0).cast("long").alias("clicks_yesterday")),
        F.struct((F.col("hour") + MS_PER_DAY).alias("hour"), "aid", F.lit(0).cast("long").alias("clicks"),
                 F.col("n").alias("clicks_yesterday")))).alias("c")).select("c.*")
    per_ad = both.groupBy("hour", "aid").agg(F.sum("clicks").alias("clicks"),
                                             F.sum("clicks_yesterday").alias("clicks_yesterday"))
    return (per_ad.join(counts.select("hour").distinct(), "hour", "left_semi")
            .select(F.timestamp_millis("hour").alias("hour_start"), "aid", "clicks", "clicks_yesterday"))


def ad_clicks_vs_yesterday(spark: SparkSession, root: str) -> DataFrame:
    """Each ad's clicks per hour compared with the day before."""
    return clicks_against_yesterday(valid_clicks(read_table(spark, root, FEED)))
