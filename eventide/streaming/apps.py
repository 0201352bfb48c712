"""Streaming forms of the applications on Structured Streaming.

Sources are topic records (``kafka_partition``, ``kafka_offset``,
``kafka_ts``, ``value``, and ``seq`` when landed); ``sources.topics.kafka_stream``
gives them from a live topic, and a landed feed folder can be replayed with
``topic_replay``; queries over a replay are told that records are
``redelivered``. Every query keeps its positions and state under its
checkpoint. Sinks write absolute values per batch id, or appended rows that
``sources.appended.read_batches`` gives once, so a replayed batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.json import with_click, with_page_event
from eventide.functions.numeric import MONEY, exact_price, round_money
from eventide.functions.timefmt import bucket_end, clock_label, is_datable, local_day
from eventide.session import rocksdb_state, run_folder
from eventide.sources.appended import append_batch, read_batches
from eventide.sources.keyed import KeyedTable
from eventide.sources.offsets import SeenOffsets
from eventide.sources.topics import OFFSET_KEY
from eventide.streaming.clicks import ClickScreen, screened

TOPIC_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def topic_replay(spark: SparkSession, folder: str, schema: T.StructType = TOPIC_SCHEMA,
                 files_per_trigger: int | None = 1) -> DataFrame:
    """Landed topic files in a folder as a stream, a few files per micro-batch.

    With None, all files that are waiting are one micro-batch. That reads a
    backlog of many files at the cost of its rows instead of its files, and its
    records stay in order of ``seq`` even if their files landed at the same time.
    ``folder`` may be a pattern, which also finds a table that is a single file.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, checkpoint: str, batch_fn, mode: str, available_now: bool,
           interval: str = "10 seconds") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def first_deliveries(records: DataFrame, redelivered: bool = True) -> DataFrame:
    """Drop later copies of an offset, however late they come.

    A live topic gives each offset once and needs no state (``redelivered``
    false). Landed feeds repeat some records; each offset of a replay then stays
    in the state store as a key. Apply it after decoding and filter after it: a
    filter on decoded fields placed directly on the decoding projections would
    be pushed into them and inline the JSON parse once per reference.
    """
    return records.dropDuplicates(list(OFFSET_KEY)) if redelivered else records


def region_counts_stream(records: DataFrame, table: str, quarantine: str, checkpoint: str,
                         redelivered: bool = False, available_now: bool = False) -> list[StreamingQuery]:
    """Daily clicks per province, city and ad, upserted as absolute counts; invalid
    records appended to a quarantine folder with their reason.

    Returns the counting query and the quarantine query (each with its own
    checkpoint below ``checkpoint``).
    """
    decoded = first_deliveries(with_click(records), redelivered)
    valid = decoded.where(F.col("reason").isNull()).withColumn("day", local_day(F.col("click_ms")))
    counts = (valid.groupBy("day", "province", "city", "aid")
              .agg(F.count(F.lit(1)).cast("int").alias("count")))
    store = KeyedTable(records.sparkSession, table, ["day", "province", "city", "aid"])
    counting = _start(counts, f"{checkpoint}/counts", lambda b, i: store.upsert(b, i), "update", available_now)

    return [counting, quarantine_stream(records, quarantine, f"{checkpoint}/quarantine", redelivered, available_now)]


def quarantine_stream(records: DataFrame, quarantine: str, checkpoint: str, redelivered: bool = False,
                      available_now: bool = False) -> StreamingQuery:
    """Click records that are not a valid click, appended with their reason, once per offset.

    Of ``redelivered`` copies the one with the least ``seq`` decides. The offsets
    of earlier batches are kept as intervals beside the checkpoint.
    """
    columns = [*OFFSET_KEY, "value", "reason"]
    seen = SeenOffsets(records.sparkSession, f"{checkpoint}-offsets")

    def park(batch: DataFrame, batch_id: int) -> None:
        rows = seen.first_copies(batch, batch_id) if redelivered else batch
        append_batch(rows.where(F.col("reason").isNotNull()).select(*columns), quarantine, batch_id)
        rows.unpersist()

    order = ["seq"] if "seq" in records.columns else []
    return _start(with_click(records).select(*order, *columns), checkpoint, park, "append", available_now)


def page_filter_stream(records: DataFrame, output: str, quarantine: str, checkpoint: str,
                       redelivered: bool = False, partitions: int = 4,
                       available_now: bool = False) -> StreamingQuery:
    """Copy successful page events as compact JSON messages, spread round-robin over
    ``partitions`` files per batch; invalid records go to the quarantine folder."""
    events = first_deliveries(with_page_event(records), redelivered)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok = F.col("is_object") & F.col("user_id").isNotNull() & F.col("page_id").isNotNull()
        passed = batch.where(ok & (F.col("status") == F.lit("success")))
        messages = passed.select(F.to_json(F.struct("user_id", "page_id", "status")).alias("value"))
        append_batch(messages.repartition(partitions), output, batch_id, "text")
        append_batch(batch.where(~F.coalesce(ok, F.lit(False))).select(*OFFSET_KEY, "value"), quarantine, batch_id)
        batch.unpersist()

    return _start(events, checkpoint, route, "append", available_now)


def trend_stream(records: DataFrame, snapshots: str, checkpoint: str, delay: str = "5 seconds",
                 redelivered: bool = False, available_now: bool = False) -> StreamingQuery:
    """Clicks per 10 s bucket in sliding one-minute windows, one chart snapshot per window.

    Windows are emitted once, when the watermark (greatest click time seen,
    minus ``delay``) passes their end; a late click still counts in every window
    that is open. The snapshot is a JSON array of ``{xtime, yclick}`` sorted by
    ``xtime``, written under the window's end time.
    """
    clicks = first_deliveries(with_click(records), redelivered).where(F.col("reason").isNull() & is_datable(F.col("click_ms")))
    # The watermark comes after the redelivery filter, which would drop every click behind it.
    counts = (clicks.withColumns({"click_time": F.timestamp_millis("click_ms"), "bucket_ms": bucket_end(F.col("click_ms"))})
              .withWatermark("click_time", delay)
              .groupBy(F.window("click_time", "60 seconds", "10 seconds").alias("w"), "bucket_ms")
              .agg(F.count(F.lit(1)).alias("clicks")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        point = F.struct(clock_label(F.col("bucket_ms")).alias("xtime"), F.col("clicks").cast("string").alias("yclick"))
        snaps = (batch.groupBy(F.col("w.end").alias("window_end"))
                 .agg(F.to_json(F.array_sort(F.collect_list(point))).alias("snapshot")))
        append_batch(snaps, snapshots, batch_id)

    return _start(counts, checkpoint, publish, "append", available_now)


def latest_snapshots(spark: SparkSession, snapshots: str) -> DataFrame:
    """The current snapshot of every window written by ``trend_stream``."""
    return KeyedTable(spark, snapshots, ["window_end"]).read().select("window_end", "snapshot")


def leaderboard_stream(payments: DataFrame, totals: str, board: str, checkpoint: str, k: int = 3,
                       interval: str = "1 second", available_now: bool = False) -> StreamingQuery:
    """Live sales board: per local day and category the running total (state), and on
    every trigger the day's total and top ``k`` categories over all of them.

    Each micro-batch upserts the changed category totals into a keyed table and
    ranks every category of the day from that table, not only the changed ones.
    """
    counted = payments.where(F.col("category").isNotNull() & F.col("price").isNotNull())
    sums = (counted.groupBy(local_day(F.unix_millis("paid_at")).alias("day"), "category")
            .agg(F.sum(exact_price(F.col("price"))).alias("amount"), F.max("paid_at").alias("last_paid")))
    store = KeyedTable(payments.sparkSession, totals, ["day", "category"])

    def rank(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        store.upsert(batch, batch_id)
        days = batch.select("day").distinct()
        current = store.read().join(days, "day", "left_semi").withColumn("category_total", round_money("amount"))
        per_day = Window.partitionBy("day")
        ranked = (current.withColumns({
            "total": round_money(F.sum("category_total").over(per_day)),
            "tick_time": F.max("last_paid").over(per_day),
            "rank": F.row_number().over(per_day.orderBy(F.col("category_total").desc(), "category"))})
            .where(F.col("rank") <= k))
        append_batch(ranked.select("tick_time", "day", F.col("total").cast(MONEY), F.col("rank").cast("int"), "category",
                                   F.col("category_total").cast(MONEY)), board, batch_id)
        batch.unpersist()

    return _start(sums, checkpoint, rank, "update", available_now, interval)


def land_topic_stream(records: DataFrame, sink: str, checkpoint: str, redelivered: bool = False,
                      available_now: bool = False) -> StreamingQuery:
    """Land a topic into a folder, every record's value as text, once per offset (``read_batches`` gives the rows).

    Positions come from the checkpoint on restart (never from consumer-group
    offsets). Offsets read so far are kept as intervals beside it, so a copy of
    any age is left out.
    """
    seen = SeenOffsets(records.sparkSession, f"{checkpoint}-offsets")

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = seen.first_copies(batch, batch_id) if redelivered else batch
        append_batch(rows.select(*OFFSET_KEY, "kafka_ts", "value"), sink, batch_id)
        rows.unpersist()

    return _start(records, checkpoint, land, "append", available_now)


def click_fraud_job(records: DataFrame, counts_table: str, bans_table: str, checkpoint: str, threshold: int = 60,
                    redelivered: bool = False, available_now: bool = False, passed: str | None = None) -> StreamingQuery:
    """Frozen daily click counts per user and ad, the blacklist, and the clicks that pass it.

    Every micro-batch upserts the new absolute counts by (day, uid, aid) and the
    new bans by uid; a banned user's later clicks change nothing and are not
    appended to ``passed``. A ban names the click that caused it by ``ban_seq``,
    or by partition and offset where the records have no ``seq``.
    """
    screen = ClickScreen(records.sparkSession, counts_table, bans_table,
                         f"{checkpoint}-offsets" if redelivered else None, passed, threshold)
    return _start(screened(records), checkpoint, screen, "append", available_now)


def review_job(finished: DataFrame, reviews: DataFrame, sink: str, checkpoint: str, timeout_ms: int = 5000,
               delay: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Each completed order decided once, reviewed or auto-reviewed at its own deadline,
    appended to a Parquet folder whose commit log keeps every order exactly once."""
    from eventide.streaming.state import review_deadline_stream

    events = (finished.select(F.lit("order").alias("kind"), "order_id", "user_id",
                              F.col("completed_ms").alias("event_ms"), "seq")
              .unionByName(reviews.select(F.lit("review").alias("kind"), "order_id",
                                          F.lit(None).cast("string").alias("user_id"),
                                          F.col("review_ms").alias("event_ms"), F.col("review_id").alias("seq"))))
    decided = review_deadline_stream(events, timeout_ms, delay)
    w = (decided.writeStream.format("parquet").outputMode("append").option("path", sink)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with rocksdb_state(finished.sparkSession):
        return w.start()


def blacklist_stream(spark: SparkSession, root: str) -> DataFrame:
    """The click-fraud blacklist after streaming the landed click topic."""
    work = run_folder(spark, "blacklist")
    click_fraud_job(topic_replay(spark, f"{root}/ad_click_feed.*", files_per_trigger=None), f"{work}/counts", f"{work}/bans",
                    f"{work}/checkpoint", redelivered=True, available_now=True).awaitTermination()
    return KeyedTable(spark, f"{work}/bans", ["uid"]).read()


def blacklist_anti_join(spark: SparkSession, root: str) -> DataFrame:
    """The landed click topic streamed past the growing blacklist: clicks of users not banned before them."""
    work = run_folder(spark, "passed")
    click_fraud_job(topic_replay(spark, f"{root}/ad_click_feed.*", files_per_trigger=None), f"{work}/counts", f"{work}/bans",
                    f"{work}/checkpoint", redelivered=True, available_now=True, passed=f"{work}/clicks").awaitTermination()
    return read_batches(spark, f"{work}/clicks").select("seq", "uid", "aid", "province", "city")


def ad_click_quarantine_stream(spark: SparkSession, root: str) -> DataFrame:
    """Invalid click records with their reason, appended while the landed click topic streams in."""
    work = run_folder(spark, "quarantine")
    quarantine_stream(topic_replay(spark, f"{root}/ad_click_feed.*", files_per_trigger=None), f"{work}/rows",
                      f"{work}/checkpoint", redelivered=True, available_now=True).awaitTermination()
    return read_batches(spark, f"{work}/rows").drop("batch_id")
