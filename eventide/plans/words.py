"""Word jobs over landed text lines (``text_lines``: path, line_no, value).

Tokens follow ``eventide.functions.text.tokens``: case, accents and Unicode
form all matter, and empty tokens between spaces are words too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.text import tokens, word_message
from eventide.operators.relational import drop_token, ship_if_small
from eventide.operators.scan import prefix_scan
from eventide.sources.tables import read_table
from eventide.sources.versioned import new_version

FEED = "text_lines"
BANNED = "zorbit"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED)


def positioned_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``path, line_no, pos`` (1-based) and ``word``."""
    return lines.select("path", "line_no", F.posexplode(tokens(F.col("value"))).alias("pos", "word")).select(
        "path", "line_no", (F.col("pos") + 1).alias("pos"), "word")


def word_counts(lines: DataFrame, banned: str | None = None) -> DataFrame:
    """Occurrences per distinct word (partial aggregation), optionally without ``banned``."""
    words = lines.select(F.explode(tokens(F.col("value"))).alias("word"))
    return drop_token(words, "word", banned).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def ranked(counts: DataFrame) -> DataFrame:
    """Counts in report order: count descending, then word."""
    return counts.orderBy(F.col("count").desc(), F.col("word"))


def write_counts(counts: DataFrame, target: str) -> str:
    """Write word counts as the new contents of an output directory (a new version
    folder, nothing deleted). Returns the version folder."""
    out = new_version(target)
    counts.write.parquet(out)
    return out


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Every text line split into positioned words."""
    return positioned_tokens(_lines(spark, root))


def word_count(spark: SparkSession, root: str, banned: str | None = None) -> DataFrame:
    """Word frequencies over all landed lines, most frequent first."""
    return ranked(word_counts(_lines(spark, root), banned))


def format_strings(spark: SparkSession, root: str) -> DataFrame:
    """Word counts as ``word:::count`` messages."""
    return word_counts(_lines(spark, root)).select("word", word_message(F.col("word"), F.col("count")).alias("message"))


def frequency_filter(lines: DataFrame, frequency: int = 2) -> DataFrame:
    """Words whose summed frequency is exactly ``frequency`` (a filter on an aggregate)."""
    return (word_counts(lines).withColumnRenamed("count", "frequency")
            .where(F.col("frequency") == frequency))


def having_filter(spark: SparkSession, root: str) -> DataFrame:
    """Words seen exactly twice over the whole input."""
    return frequency_filter(_lines(spark, root))


def token_changelog(lines: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Changelog of running word frequencies in (path, line_no, position) order.

    A word's first token adds (w, 1); each later token retracts (w, f) and adds
    (w, f + 1). A line's place in the global order is ``rank(path) * 2^32 +
    line_no``, where paths are ranked over the small table of distinct paths,
    so the lines themselves are never sorted globally. The per-word frequency
    and the global position of each emitted row are bucketed prefix scans, so
    neither a hot word nor the global numbering runs in a single task.
    """
    paths = lines.select("path").distinct()
    ranks = paths.withColumn("_path_rank", F.row_number().over(Window.orderBy("path")) - 1)
    ordered = (lines.select("path", "line_no", "value").join(ship_if_small(ranks), "path")
               .withColumn("line_id", F.col("_path_rank") * F.lit(1 << 32) + F.col("line_no")))
    toks = ordered.select("line_id", F.posexplode(tokens(F.col("value"))).alias("pos", "word"))
    freq = prefix_scan(toks, "line_id", {"f": ("count", F.lit(1))}, keys=["word"], tiebreak=["pos"],
                       bucket_width=bucket_width)
    emits = freq.withColumn("emits", F.when(F.col("f") == 1, 1).otherwise(2))
    placed = prefix_scan(emits, "line_id", {"before": ("sum", "emits")}, inclusive=False, tiebreak=["pos"],
                         bucket_width=bucket_width)
    base = F.coalesce(F.col("before"), F.lit(0))
    add = F.struct((base + F.col("emits")).cast("long").alias("ord"), F.lit(True).alias("is_add"),
                   F.col("f").alias("frequency"))
    retract = F.struct((base + 1).cast("long").alias("ord"), F.lit(False).alias("is_add"),
                       (F.col("f") - 1).alias("frequency"))
    rows = F.when(F.col("f") == 1, F.array(add)).otherwise(F.array(retract, add))
    return placed.select("word", F.explode(rows).alias("r")).select(
        "r.ord", "r.is_add", "word", F.col("r.frequency").cast("long").alias("frequency"))


def retract_stream(spark: SparkSession, root: str) -> DataFrame:
    """Retract/add changelog of running word frequencies."""
    return token_changelog(_lines(spark, root))


def keep_token(word: str, banned: str = BANNED) -> bool:
    """User predicate: keep every token except the banned word (exact match)."""
    return word != banned


def pair_with_one(word: str) -> tuple[str, int]:
    """User map: a token and the number 1."""
    return word, 1


def apply_row_functions(words: DataFrame, keep: Callable[[str], bool], pair: Callable[[str], tuple]) -> DataFrame:
    """Apply user row functions to a column of words in Arrow batches (``mapInPandas``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            kept = [pair(w) for w in pdf["word"] if keep(w)]
            yield pd.DataFrame(kept, columns=["word", "one"]).astype({"one": "int32"})

    return words.mapInPandas(run, "word string, one int")


def vectorized_predicate(fn: Callable[[str], bool]):
    """A user predicate on strings as a pandas UDF (Arrow batches, one call per batch)."""
    @F.pandas_udf("boolean")
    def keep(values: pd.Series) -> pd.Series:
        return values.map(fn).astype(bool)

    return keep


def udf_scalar(spark: SparkSession, root: str, banned: str = BANNED) -> DataFrame:
    """User predicate drops the banned word, user map pairs each word with 1."""
    words = _lines(spark, root).select(F.explode(tokens(F.col("value"))).alias("word"))
    return apply_row_functions(words, lambda w: keep_token(w, banned), pair_with_one)


def split_line(value: str) -> list[str]:
    """User function: the space-separated tokens of one line (see ``functions.text``)."""
    trimmed = value.rstrip(" ")
    if value and not trimmed:
        return []
    return trimmed.split(" ")


def expand_lines(lines: DataFrame, fn: Callable[[str], list[str]] = split_line) -> DataFrame:
    """A user table function: zero or more ``(path, line_no, word, 1)`` rows per line."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(p, n, w, 1) for p, n, v in zip(pdf["path"], pdf["line_no"], pdf["value"]) for w in fn(v)]
            yield pd.DataFrame(rows, columns=["path", "line_no", "word", "one"]).astype(
                {"line_no": "int64", "one": "int32"})

    return lines.select("path", "line_no", "value").mapInPandas(
        run, "path string, line_no bigint, word string, one int")


def udtf_expand(spark: SparkSession, root: str) -> DataFrame:
    """Each text line turned into (word, 1) rows by a user function."""
    return expand_lines(_lines(spark, root))


def count_passing(df: DataFrame, stage: str) -> tuple[DataFrame, Observation]:
    """Pass rows on unchanged while counting them across all tasks.

    The count is an observed metric of the same job, read after it ends,
    so the data is not scanned twice."""
    obs = Observation(stage)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows that passed the ``lines`` stage, counted while they flowed to the next stage."""
    passed, obs = count_passing(_lines(spark, root), "lines")
    passed.write.format("noop").mode("overwrite").save()
    schema = T.StructType([T.StructField("stage", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame([("lines", int(obs.get["rows"]))], schema)
