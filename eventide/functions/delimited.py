"""Parsing ``sensor_id,count`` text lines.

A line is split at commas. It is valid when it has at least two fields, the
first is not empty, and the second is an optional minus sign and decimal
digits that fit a 32-bit signed integer. Later fields are ignored and nothing
is trimmed, so `` 9 , 3`` is invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS = r"^-?[0-9]+\z"  # ``$`` would also match before a final line break


def with_reading(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``sensor_id``, ``count`` and ``reason`` (null when valid) parsed from ``line``.

    The split, its fields and the integer are staged projections, each computed
    once, and the record leaves through a one-row generator so later filters
    on it are not pushed into the parse.
    """
    base = list(df.columns)
    d = df.select(*base, F.split(F.col(line), ",", -1).alias("_d_parts"))
    d = d.select(*base, F.size("_d_parts").alias("_d_n"), F.get(F.col("_d_parts"), 0).alias("_d_first"),
                 F.get(F.col("_d_parts"), 1).alias("_d_second"))
    d = d.select(*base, "_d_n", "_d_first", "_d_second", F.col("_d_second").rlike(DIGITS).alias("_d_digits"))
    d = d.select(*base, "_d_n", "_d_first", "_d_digits",
                 F.when(F.col("_d_digits"), F.col("_d_second").try_cast("int")).alias("_d_count"))
    reason = (F.when(F.col(line).isNull() | (F.col("_d_n") < 2), F.lit("too_few_fields"))
               .when(F.col("_d_first") == F.lit(""), F.lit("empty_sensor"))
               .when(~F.col("_d_digits"), F.lit("not_an_integer"))
               .when(F.col("_d_count").isNull(), F.lit("out_of_range")))
    d = d.select(*base, "_d_first", "_d_count", reason.alias("_d_reason"))
    valid = F.col("_d_reason").isNull()
    record = F.struct(F.when(valid, F.col("_d_first")).alias("sensor_id"),
                      F.when(valid, F.col("_d_count")).alias("count"), F.col("_d_reason").alias("reason"))
    return d.select(*base, F.inline(F.array(record)))
