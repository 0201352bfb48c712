"""Helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize, run_folder

# A side with at most this many rows is shipped to every task (its rows are narrow).
BROADCAST_ROWS = 200_000


def settled(df: DataFrame, cut: int = BROADCAST_ROWS) -> tuple[DataFrame, DataFrame, int]:
    """Compute ``df`` once in the shared checkpoint folder and count it.

    Returns the stored rows, the same rows with a broadcast hint where they are
    at most ``cut`` (otherwise joins shuffle), and their number.
    """
    stored = materialize(df)
    n = stored.count()
    return stored, F.broadcast(stored) if n <= cut else stored, n


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared checkpoint folder, which is smaller than a checkpoint."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a number of its own for each in ``_row``; stored, so that every reader sees the same numbers."""
    return stored(rows.withColumn("_row", F.monotonically_increasing_id()), "rows")


class IdList:
    """A set of whole-number ids as 64-bit words, one bit for each id.

    Ids that lie close together take a fraction of a byte each, so the list of a
    large table can still be shipped to every task. From ``cut`` words on it is
    joined by shuffle instead.
    """

    def __init__(self, ids: DataFrame, id_col: str = "id", cut: int = 1_000_000):
        words = ids.where(F.col(id_col).isNotNull()).groupBy(F.expr(f"shiftright(`{id_col}`, 6)").alias("_word")).agg(
            F.expr(f"bit_or(shiftleft(1L, cast(`{id_col}` & 63 AS int)))").alias("_bits"))
        _, self.words, _ = settled(words, cut)

    def keep(self, rows: DataFrame, id_col: str = "id") -> DataFrame:
        """The rows whose id is listed."""
        return (rows.withColumn("_word", F.expr(f"shiftright(`{id_col}`, 6)")).join(self.words, "_word")
                .where(F.expr(f"shiftrightunsigned(_bits, cast(`{id_col}` & 63 AS int)) & 1 = 1")).select(*rows.columns))

    def mark(self, rows: DataFrame, flag: str, id_col: str = "id") -> DataFrame:
        """All rows, with ``flag`` true where the id is listed."""
        listed = F.expr(f"shiftrightunsigned(_bits, cast(`{id_col}` & 63 AS int)) & 1 = 1")
        return (rows.withColumn("_word", F.expr(f"shiftright(`{id_col}`, 6)")).join(self.words, "_word", "left")
                .select(*rows.columns, F.coalesce(listed, F.lit(False)).alias(flag)))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def byte_length(text: Column) -> Column:
    """UTF-8 bytes of a text; null counts 0."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")



def without(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``rows`` whose id is not in ``ids``; a short list is shipped to every task."""
    _, listed, n = settled(ids.select(F.col(id_col)).distinct())
    return rows.join(listed, id_col, "left_anti").select(*rows.columns) if n else rows
