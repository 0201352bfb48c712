"""Word tokens of text lines.

A line loses its trailing U+0020 spaces and is split at every single space.
Empty tokens before or between spaces are kept, an empty line gives one empty
token, and a line of spaces only gives none. Tabs and every other character
belong to words; nothing is case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """ARRAY<STRING> of the space-separated tokens of ``line``."""
    trimmed = F.rtrim(line)
    return (F.when((line != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def word_message(word: Column, count: Column) -> Column:
    """``word:::count`` text, the count in plain decimal digits."""
    return F.concat(word, F.lit(":::"), count.cast("string"))
