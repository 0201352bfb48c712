"""From raw documents to the shards of a training corpus.

Toxic documents go, then all but one of each group of near duplicates, then
documents that contain benchmark items. What is left is mixed by source and
dealt into shards. ``run`` stores the result of every stage in the cluster's
shared folder and reads it again for the next, so a lost executor costs no more
than part of a stage. Ids may be null or repeated: stages tell rows apart by
numbers of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, mixing, sharding, simhash, toxicity
from eventide.llm.common import numbered, settled, without
from eventide.session import materialize, run_folder
from eventide.sources.tables import read_table

TOXIC_FROM = 0.7
SHINGLE_WORDS = 3
FINGERPRINT_DISTANCE = 2
SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM``, judged by a classifier learned from the labelled ones."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, or any if none has an id."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, SHINGLE_WORDS, FINGERPRINT_DISTANCE, id_col="_row")
    members = materialize(groups.select("_row", "component_id").join(rows.select("_row", "doc_id"), "_row"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    _, kept, _ = settled(members.groupBy("component_id").agg(F.min(order).alias("kept"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("component_id", F.col("kept._row").alias("kept")))
    return without(rows, members.join(kept, "component_id").where("_row != kept"), "_row").drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    rows = numbered(docs)
    leaks = decontamination.contaminated(rows, read_table(spark, sf_dir, "benchmark"), id_col="_row")
    return without(rows, leaks, "_row").drop("_row")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return mixing.take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows with the shard and the slot that they go to."""
    return sharding.interleave_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the sharded corpus."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
