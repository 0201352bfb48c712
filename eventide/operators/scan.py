"""Ordered prefix aggregates that stay parallel under hot keys.

``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task,
and a window with no key (a global watermark) sends the whole table to one
task. ``prefix_scan`` splits the order range into fixed-width buckets instead:

1. aggregate within each (key, bucket) with a window function;
2. total each (key, bucket) with an ordinary aggregate, which sends one row per
   task, key and bucket;
3. carry the totals of earlier buckets forward over that small table;
4. join the carry back on (key, bucket) and combine.

A bucket holds at most ``bucket_width`` distinct order values, so no task
holds more than one bucket's rows of a key however hot that key is. The
summary table has one row per non-empty (key, bucket).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKET_WIDTH = 1 << 22

_BUCKET = "_scan_bucket"


def _typed_default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(0).cast("long").cast(T.TimestampType()).cast(dtype)
    return F.lit(0).cast(dtype)


def _null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable keys by (value-or-default, is-null) pairs so joins on them are
    plain equi-joins that keep the partitioning of the window stage."""
    cols: list[str] = []
    fields = {f.name: f for f in df.schema.fields}
    for i, k in enumerate(keys):
        if not fields[k].nullable:
            cols.append(k)
            continue
        kv, kn = f"_scan_kv{i}", f"_scan_kn{i}"
        df = df.withColumns({kv: F.coalesce(F.col(k), _typed_default(fields[k].dataType)),
                             kn: F.col(k).isNull()})
        cols += [kv, kn]
    return df, cols


def prefix_scan(df: DataFrame, order: str, aggs: Mapping[str, tuple[str, str | Column]],
                keys: Sequence[str] = (), inclusive: bool = True,
                tiebreak: Sequence[str] = (), bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add running aggregates per key in ``(order, *tiebreak)`` order.

    ``aggs`` maps an output name to ``(how, value)`` with ``how`` one of
    ``sum``, ``max``, ``min``, ``count`` (non-null values) or ``last`` (the
    latest non-null value). ``inclusive`` includes the current row; otherwise
    only earlier rows count and the first row of a key gets null (0 for count).
    ``order`` must be an integral column; ``(order, *tiebreak)`` must be unique
    within a key for the result to be deterministic.
    """
    d, part = _null_safe_keys(df.withColumn(_BUCKET, F.floor(F.col(order) / F.lit(bucket_width))), keys)
    part = part + [_BUCKET]
    ordering = [F.col(order)] + [F.col(c) for c in tiebreak]
    w = Window.partitionBy(*part).orderBy(*ordering)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)

    values = {name: (how, F.col(v) if isinstance(v, str) else v) for name, (how, v) in aggs.items()}
    running, local, total = {}, {}, []
    d = d.withColumns({f"_scan_v_{name}": v for name, (_, v) in values.items()})
    for name, (how, _) in values.items():
        c = F.col(f"_scan_v_{name}")
        if how == "last":
            running[f"_scan_r_{name}"] = F.last(c, ignorenulls=True).over(upto)
            total.append(F.max_by(c, F.when(c.isNotNull(), F.struct(*ordering))).alias(f"_scan_t_{name}"))
        elif how in ("sum", "max", "min", "count"):
            running[f"_scan_r_{name}"] = getattr(F, how)(c).over(upto)
            total.append(getattr(F, how)(c).alias(f"_scan_t_{name}"))
        else:
            raise ValueError(f"unknown prefix aggregate {how!r}")
    # Totals come from the rows themselves, so only one branch shuffles whole rows.
    totals = d.groupBy(*part).agg(*total)
    d = d.withColumns(running)
    for name in values:
        r = F.col(f"_scan_r_{name}")
        # Earlier rows only: the running value of the previous row in the same window order.
        local[f"_scan_l_{name}"] = r if inclusive else F.lag(r, 1).over(w)
    d = d.withColumns(local)

    before = Window.partitionBy(*part[:-1]).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = {}
    for name, (how, _) in values.items():
        t = F.col(f"_scan_t_{name}")
        if how == "last":
            carry[f"_scan_c_{name}"] = F.last(t, ignorenulls=True).over(before)
        elif how == "count":
            carry[f"_scan_c_{name}"] = F.sum(t).over(before)
        else:
            carry[f"_scan_c_{name}"] = getattr(F, how)(t).over(before)
    summary = totals.withColumns(carry).select(*part, *carry.keys())

    out = d.join(summary, on=part, how="left")
    result = {}
    for name, (how, _) in values.items():
        lo, ca = F.col(f"_scan_l_{name}"), F.col(f"_scan_c_{name}")
        if how == "sum":
            result[name] = F.when(lo.isNull() & ca.isNull(), F.lit(None)).otherwise(
                F.coalesce(lo, F.lit(0)) + F.coalesce(ca, F.lit(0)))
        elif how == "count":
            result[name] = F.coalesce(lo, F.lit(0)) + F.coalesce(ca, F.lit(0))
        elif how == "max":
            result[name] = F.greatest(lo, ca)
        elif how == "min":
            result[name] = F.least(lo, ca)
        else:
            result[name] = F.coalesce(lo, ca)
    return out.withColumns(result).select(*df.columns, *result.keys())
