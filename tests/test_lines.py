"""Literal cases of line and path decoding."""

from __future__ import annotations

import os

from eventide.functions.delimited import with_reading


def test_a_carriage_return_is_part_of_the_count(spark):
    rows = with_reading(spark.createDataFrame([("s,5",), ("s,5\r",), ("s,5\n",)], "line string")).collect()
    assert [r.reason for r in rows] == [None, "not_an_integer", "not_an_integer"]
