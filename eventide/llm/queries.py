"""The operators of this package over whole tables: functions of ``(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (alignment, decontamination, embeddings, language, licenses, mixing, quality, repeats,
                          sharding, simhash, toxicity)
from eventide.llm.common import byte_length
from eventide.sources.tables import read_table

# A document is taken as toxic from this score on.
TOXIC_FROM = 0.7


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's size and target."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixture_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document over 16 shards that all have the sources' mixture."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", "source", (byte_length(F.col("text")) + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the labelled documents is held out from training.

    ``lang_pred`` is the best language even where its lead is narrow; ``narrow`` marks those rows.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    known = language.language_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(known, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.best").alias("lang_pred"), "found.score",
                        (F.col("found.lang") != F.col("found.best")).alias("narrow"), "found.margin")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it is in."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every place in a document where a benchmark item stands, also with other numbers, names or units."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Number of near duplicates of every embedding with the same label, and the group it is in."""
    return embeddings.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is kept."""
    return quality.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that also stand elsewhere."""
    kept = repeats.without_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the license notices in every document, and how often settled phrases stand there."""
    found = licenses.find_notices(read_table(spark, root, "documents"))
    phrases, starts = F.filter("notices", lambda n: n.phrase), F.transform(F.col("phrases"), lambda n: n.start)

    def labels(notices: str) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(notices, lambda n: n.label))))

    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n.share)), F.lit(0.0)).alias("score"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies cover every document; ``tokenizers`` is the folder of their files.

    The folder is that of the environment variable ``TOKENIZER_DIR`` by default.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", "rb") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        found = alignment.align_corpus(read_table(spark, root, "documents"), a.read(), b.read(), digest=True)
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
