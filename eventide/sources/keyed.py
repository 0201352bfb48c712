"""Keyed tables that hold the latest absolute value per key.

``KeyedTable`` stores upserts as one folder per batch id and write attempt.
Reading keeps, per key, the row of the latest batch (and, within a batch, the
greatest ``order``). A batch is a deterministic function of its input, so a
replayed batch (after a restart, or a duplicated delivery) writes the same
absolute values again and changes nothing; files of an attempt that died
before committing stay in Spark's hidden temporary folder and are never read.
Every ``merge_every`` batches the table is merged into a new snapshot beside the
log, and readers open the newest snapshot and the batches after it. No file is
overwritten or deleted. A key whose latest row is marked in the column
``deleted`` is left out; snapshots keep the mark, so a deletion outlasts them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.appended import BATCH, append_batch
from eventide.sources.versioned import committed_batches, newest_committed


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: str | None = None,
                 merge_every: int = 50, deleted: str | None = None):
        self.spark, self.path, self.keys, self.order = spark, path.rstrip("/"), list(keys), order
        self.merge_every, self.deleted = merge_every, deleted

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Write one batch of absolute updates."""
        append_batch(updates, self.path, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self._latest(batch_id).write.parquet(f"{self.path}-merged/{batch_id:018d}-{uuid.uuid4().hex}")

    def _latest(self, upto: int | None = None) -> DataFrame:
        """Per key the update of the latest batch up to ``upto``, with its batch id."""
        merged = newest_committed(self.spark, f"{self.path}-merged", f"{upto:018d}" if upto is not None else None)
        first = int(merged.rsplit("/", 1)[1].split("-")[0]) + 1 if merged else 0
        last = F.lit(True) if upto is None else F.col(BATCH) <= upto
        # The batches to read are named one by one, so older ones are not even listed.
        log = committed_batches(self.spark, self.path, first)
        rows = None
        if log:
            rows = self.spark.read.option("basePath", self.path).parquet(*log).where(last).drop("attempt")
        if merged:
            snapshot = self.spark.read.parquet(merged)
            rows = snapshot if rows is None else snapshot.unionByName(rows)
        if rows is None:
            raise FileNotFoundError(f"no batch below {self.path}")
        value_cols = [c for c in rows.columns if c not in self.keys and c != BATCH]
        rank = F.struct(F.col(BATCH), *([F.col(self.order)] if self.order else []))
        best = F.max_by(F.struct(BATCH, *value_cols), rank).alias("_v")
        return rows.groupBy(*self.keys).agg(best).select(*self.keys, "_v.*")

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.where(~F.col(self.deleted)).drop(self.deleted) if self.deleted else rows

    def before(self, batch_id: int) -> DataFrame | None:
        """The table as the batches before ``batch_id`` left it, or None while it is empty."""
        try:
            return self._present(self._latest(batch_id - 1).drop(BATCH))
        except FileNotFoundError:
            return None

    def read(self) -> DataFrame:
        """The table: per key, the update of the latest batch (ties broken by ``order``)."""
        out = self._present(self._latest().drop(BATCH))
        return out.drop(self.order) if self.order and self.order not in self.keys else out


def latest_absolute(updates: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Per key, the update with the greatest ``order``: what an upsert of absolute values leaves."""
    value_cols = [c for c in updates.columns if c not in keys and c != order]
    return (updates.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(order)).alias("_v"))
            .select(*keys, "_v.*"))
