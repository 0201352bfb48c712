"""Sharding by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and get the fractional
rank (position + 1/2) / rows of the source. Sorted by that rank, the sources
are interleaved in proportion, so equal cuts of the order are shards that all
have the mixture of the whole.

Neither ranking gathers a source or the table in one task. A source is ranked
in buckets of its hash, whose starts come from a small count table. The global
order is ranked in buckets of the fractional rank; how many rows of a source
lie below a bucket follows from its row count alone, so the rows are not read
again for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import settled

BUCKET_BITS = 12


def interleave_shards(rows: DataFrame, shards: int = 16, seed: int = 17, id_col: str = "doc_id",
                      source_col: str = "source") -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps in a shard).

    Shards differ by at most one row, and each holds every source in proportion
    to within a row or two. A null source is a source of its own. Rows that
    repeat an id are each placed; equal ids lie in one hash bucket, so ids
    should be close to unique. An empty table gives an empty table. Input
    columns named ``shard`` or ``slot`` are replaced; others are kept.
    """
    buckets = 1 << BUCKET_BITS
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    held = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("src"),
        F.col(source_col).isNull().alias("no_src"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"))
    held = held.withColumn("part", F.shiftright("key", 64 - BUCKET_BITS).cast("int"))

    counts = held.groupBy("src", "no_src", "part").agg(F.count(F.lit(1)).alias("n"))
    source = Window.partitionBy("src", "no_src")
    starts = counts.select(
        "src", "no_src", "part",
        (F.sum("n").over(source.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("start"),
        F.sum("n").over(source).alias("src_rows"))
    starts, small_starts, _ = settled(starts)

    in_part = Window.partitionBy("src", "no_src", "part").orderBy("key", F.col(f"row.`{id_col}`"))
    ranked = (held.join(small_starts, ["src", "no_src", "part"])
              .withColumn("rank", F.col("start") + F.row_number().over(in_part) - 1)
              .withColumn("cut", F.expr(f"({buckets} * (2 * rank + 1)) div (2 * src_rows)")))

    # Rows of a source below cut c: those with buckets * (2 * rank + 1) < 2 * src_rows * c.
    below = "(2 * src_rows * {c} + " + str(buckets - 1) + f") div {2 * buckets}"
    sizes = starts.groupBy("src", "no_src").agg(F.first("src_rows").alias("src_rows"))
    sizes = sizes.select("src_rows", F.explode(F.expr(f"sequence(0L, least(src_rows, {buckets}L) - 1)")).alias("i"))
    sizes = sizes.select(
        F.expr(f"if(src_rows <= {buckets}, ({buckets} * (2 * i + 1)) div (2 * src_rows), i)").alias("cut"),
        F.expr(f"if(src_rows <= {buckets}, 1L, {below.format(c='(i + 1)')} - {below.format(c='i')})").alias("n"))
    cuts = sizes.groupBy("cut").agg(F.sum("n").alias("n"))  # at most ``buckets`` rows
    everything = Window.partitionBy(F.lit(0))
    cuts = cuts.select("cut",
                       (F.sum("n").over(everything.orderBy("cut").rowsBetween(Window.unboundedPreceding, 0))
                        - F.col("n")).alias("first"),
                       F.sum("n").over(everything).alias("total"))

    in_cut = Window.partitionBy("cut").orderBy(
        (2 * F.col("rank") + 1) / (2 * F.col("src_rows")), "no_src", "src", "rank")
    placed = (ranked.join(F.broadcast(cuts), "cut")
              .withColumn("place", F.col("first") + F.row_number().over(in_cut) - 1)
              .withColumn("shard", F.expr(f"(place * {shards}) div total").cast("int"))
              .withColumn("slot", F.expr(f"place - (shard * total + {shards - 1}) div {shards}")))
    return placed.select("row.*", "shard", "slot")
