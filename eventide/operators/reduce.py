"""User-written folds and mergeable aggregates, run as two-phase pandas jobs.

Built-in aggregates are preferred everywhere; these are for logic a user
writes in Python. Both forms aggregate in bounded pieces first and merge the
pieces after, so no group is ever gathered whole:

* ``ordered_fold`` folds an associative binary function in order: each
  (key, order bucket) is folded in order, then the bucket results are folded
  in bucket order.
* ``MergeableAggregate`` is the create/add/merge/finish interface of a
  mergeable aggregate: ``add`` runs per partition chunk (map side), ``merge``
  combines partial states per key after the shuffle, ``finish`` shapes the
  result.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.scan import DEFAULT_BUCKET_WIDTH


def ordered_fold(df: DataFrame, key: str, order: str, value: str, fn: Callable[[Any, Any], Any],
                 out: str = "total", out_type: T.DataType = T.LongType(),
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Fold ``value`` per ``key`` in ``order`` with an associative ``fn``.

    Each (key, order bucket) is folded in order, then each key's bucket results
    are folded in bucket order; both passes stream sorted partitions through
    ``process_groups``, so no group holds more than one bucket of rows.
    """
    key_field = df.schema[key]
    bucketed = df.select(key, order, value, F.floor(F.col(order) / bucket_width).alias("_bucket"))

    def fold_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = functools.reduce(fn, pdf[value].tolist())
        return pd.DataFrame({key: [pdf[key].iloc[0]], "_bucket": [pdf["_bucket"].iloc[0]], "_acc": [acc]})

    def fold_key(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: [pdf[key].iloc[0]], out: [functools.reduce(fn, pdf["_acc"].tolist())]})

    part_schema = T.StructType([key_field, T.StructField("_bucket", T.LongType()), T.StructField("_acc", out_type)])
    final_schema = T.StructType([key_field, T.StructField(out, out_type)])
    partial = process_groups(bucketed, [key, "_bucket"], order, fold_bucket, part_schema)
    return process_groups(partial, [key], "_bucket", fold_key, final_schema)


@dataclass
class MergeableAggregate:
    """A user aggregate: ``create() -> state``, ``add(state, values: pd.Series) -> state``,
    ``merge(a, b) -> state`` and ``finish(state) -> value``. States must pickle."""

    create: Callable[[], Any]
    add: Callable[[Any, pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    max_keys: int = 100_000

    def apply(self, df: DataFrame, keys: Sequence[str], value: str, out: str,
              out_type: T.DataType) -> DataFrame:
        """One row per key group: the keys and ``out`` = finish(merged state)."""
        keys = list(keys)
        key_fields = [df.schema[k] for k in keys]
        create, add, merge, finish = self.create, self.add, self.merge, self.finish

        max_keys = self.max_keys

        def flush(states: dict[tuple, Any]) -> pd.DataFrame:
            return pd.DataFrame([(*k, pickle.dumps(s)) for k, s in states.items()], columns=[*keys, "_state"])

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            states: dict[tuple, Any] = {}
            for pdf in batches:
                for k, grp in pdf.groupby(keys, dropna=False, sort=False):
                    k = k if isinstance(k, tuple) else (k,)
                    states[k] = add(states.get(k, create()), grp[value])
                if len(states) >= max_keys:
                    # Bounded map-side memory: emit partial states early; the merge combines them.
                    yield flush(states)
                    states = {}
            if states:
                yield flush(states)

        def final(pdf: pd.DataFrame) -> pd.DataFrame:
            states = [pickle.loads(b) for b in pdf["_state"]]
            merged = functools.reduce(merge, states[1:], states[0])
            row = {k: [pdf[k].iloc[0]] for k in keys}
            row[out] = [finish(merged)]
            return pd.DataFrame(row)

        part_schema = T.StructType([*key_fields, T.StructField("_state", T.BinaryType())])
        final_schema = T.StructType([*key_fields, T.StructField(out, out_type)])
        return (df.select(*keys, value).mapInPandas(partial, part_schema)
                .groupBy(*keys).applyInPandas(final, final_schema))


def _same_key(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
    """Row-wise key equality where two nulls are equal."""
    eq = pd.Series(True, index=a.index)
    for c in a.columns:
        x, y = a[c], b[c]
        eq &= (x == y) | (x.isna() & y.isna())
    return eq


def process_groups(df: DataFrame, keys: Sequence[str], order: str,
                   fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType,
                   whole_batches: bool = False) -> DataFrame:
    """Run ``fn`` over all rows of each key group at once, rows sorted by ``order``.

    Rows are hash-partitioned by the keys and sorted within partitions, so a
    group's rows are contiguous; Arrow batches stream through ``mapInPandas``
    and only the group that straddles a batch boundary is carried over. With
    ``whole_batches`` the function receives several complete groups at once
    (sorted by keys, then order) and can work vectorized; otherwise it is
    called once per group.
    """
    keys = list(keys)
    apply = (lambda pdf: fn(pdf)) if whole_batches else (lambda pdf: _apply_sorted(pdf, keys, order, fn))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: list[pd.DataFrame] = []  # pieces of the group that has not ended
        for pdf in batches:
            if not len(pdf):
                continue
            if carry:
                ends = pd.concat([carry[-1][keys].iloc[-1:], pdf[keys].iloc[[0, -1]]], ignore_index=True)
                if _same_key(ends, ends.iloc[[0, 0, 0]].reset_index(drop=True)).all():
                    carry.append(pdf)
                    continue
                pdf = pd.concat([*carry, pdf], ignore_index=True)
            k = pdf[keys]
            last = k.iloc[[-1] * len(k)].set_index(k.index)
            tail = _same_key(k, last)
            carry, ready = [pdf[tail]], pdf[~tail]
            if len(ready):
                yield apply(ready)
        if carry:
            yield apply(pd.concat(carry, ignore_index=True))

    return df.repartition(*keys).sortWithinPartitions(*keys, order).mapInPandas(run, schema)


def _apply_sorted(pdf: pd.DataFrame, keys: list[str], order: str,
                  fn: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.DataFrame:
    k = pdf[keys]
    starts = ~_same_key(k, k.shift())
    gid = starts.cumsum()
    parts = [fn(g.sort_values(order)) for _, g in pdf.groupby(gid, sort=False)]
    return pd.concat(parts, ignore_index=True)
