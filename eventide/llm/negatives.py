"""Hard negatives for contrastive training: rows of other labels that look almost like an anchor's positives.

Rows lie in blocks, ordered by label and then along a Hilbert curve through all
dimensions, so that a block holds rows that lie close together. A zone map
keeps each dimension's smallest and largest value in a block. Interval
arithmetic on it bounds the scores that an anchor can reach there, and only
blocks that can hold one of the rows asked for are read.

Each search runs twice: first over the most promising block of every anchor,
which gives a score that the last of its best rows must reach, and then over all
blocks that can reach that score. Results are exact. Anchors go through the
blocks in packs, and no pack or block grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import stored

# Rows of a block, anchors of a pack and zone maps of a page, as powers of two.
BLOCK_BITS = 9
PACK_BITS = 7
PAGE_BITS = 8
CURVE_BITS = 2
# Larger values (as 256 times a component) could overflow a score.
LARGEST = 1 << 26


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place along the Hilbert curve of every row of ``cells``, whose coordinates have ``bits`` bits.

    Works on the transposed form of the place: bits of equal weight are spread over the dimensions.
    """
    x = cells.astype("int64").T.copy()
    if not len(x):
        return [b""] * cells.shape[0]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & below)
            axis ^= swap
            x[0] ^= np.where(flip, below, swap)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[-1])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    planes = np.concatenate([x >> bit & 1 for bit in range(bits - 1, -1, -1)]).T.astype("uint8")
    return [row.tobytes() for row in np.packbits(planes, axis=1)]


def with_curve_place(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``vector``) and their place ``curve``; cells halve each vector's own range about zero."""

    @F.pandas_udf("binary")
    def place(vectors: pd.Series) -> pd.Series:
        out = pd.Series(b"", index=vectors.index, dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            x = np.stack(same.to_list()).astype("float64")
            # Quarters of the spread that a component of a random vector of this length has.
            spread = np.sqrt((x ** 2).mean(1, keepdims=True)) + 1e-300 if x.shape[1] else 1.0
            cells = np.clip(np.floor(x / spread * 1.5) + (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
            out.loc[same.index] = hilbert_keys(cells, CURVE_BITS)
        return out

    return rows.withColumn("curve", place("vector"))


def packed(rows: DataFrame, bits: int, order: list[str], name: str) -> DataFrame:
    """``name, n, rows``: runs of up to ``2**bits`` rows of equal vector length ``n``, in ``order``."""
    dealt = rows.repartitionByRange("n", *order).sortWithinPartitions("n", *order)
    run = F.shiftright(F.monotonically_increasing_id(), bits)
    return dealt.select(run.alias("run"), "n", F.struct(*[c for c in rows.columns if c != "n"]).alias("row")).groupBy(
        "run", "n").agg(F.collect_list("row").alias("rows")).select(
        F.concat_ws("-", "run", "n").alias(name), "n", "rows")


def matrix(rows: pa.StructArray, field: str, n: int) -> np.ndarray:
    """A field of equally long number lists as a matrix."""
    return rows.field(field).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), n)


def column(rows: pa.StructArray, field: str) -> np.ndarray:
    return rows.field(field).to_numpy(zero_copy_only=False)


def lists(batch: pa.RecordBatch, field: str) -> Iterator[pa.StructArray]:
    return (item.values for item in batch.column(field))


def zone_maps(blocks: DataFrame) -> DataFrame:
    """Smallest and largest value of every dimension, and of label and id, in each block."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block, n, rows in zip(batch.column("block").to_pylist(), batch.column("n").to_pylist(),
                                      lists(batch, "rows")):
                x, label = matrix(rows, "vector", n), column(rows, "label")
                out.append((block, n, x.min(0), x.max(0), label.min(), label.max(), column(rows, "id").min()))
            kinds = [pa.string(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(list(v), k) for v, k in zip(zip(*out), kinds)] if out else
                                             [pa.array([], k) for k in kinds],
                                             ["block", "n", "low", "high", "label_low", "label_high", "first_id"])

    return blocks.mapInArrow(summarise, "block string, n int, low array<int>, high array<int>, label_low long, "
                                        "label_high long, first_id long")


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; floating point is used only where it is exact."""
    most = int(np.abs(x).max(initial=0)) * int(np.abs(y).max(initial=0)) * max(1, x.shape[1])
    if most < 1 << 53:
        return (x.astype("float64") @ y.T.astype("float64")).astype("int64")
    return x.astype("int64") @ y.T.astype("int64")


def reachable(asked: pa.StructArray, zones: pa.StructArray, n: int, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
    """Whether each block can hold a row that each question asks for, and the highest score there."""
    vector = matrix(asked, "vector", n)
    low, high = matrix(zones, "low", n), matrix(zones, "high", n)
    up, down = np.maximum(vector, 0), np.minimum(vector, 0)
    most = products(up, high) + products(down, low)
    least = products(up, low) + products(down, high)
    label = column(asked, "label")[:, None]
    first, last = column(zones, "label_low"), column(zones, "label_high")
    fits = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
    floor, floor_id = column(asked, "floor")[:, None], column(asked, "floor_id")[:, None]
    fits &= (most > floor) | (most == floor) & (column(zones, "first_id") <= floor_id)
    return fits & (most >= column(asked, "lowest")[:, None]) & (least <= column(asked, "highest")[:, None]), most


def blocks_to_read(packs: DataFrame, pages: DataFrame, shares: int, same_label: bool, best_only: bool) -> DataFrame:
    """``pack, block`` for all blocks that a pack must read, or only for the most promising one of each question."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, n, asked, zones in zip(batch.column("pack").to_pylist(), batch.column("n").to_pylist(),
                                             lists(batch, "rows"), lists(batch, "zones")):
                fits, most = reachable(asked, zones, n, same_label)
                if best_only:
                    question = np.flatnonzero(fits.any(1))
                    most = np.where(fits, most, np.iinfo("int64").min)[question]
                    block = most.argmax(1)
                    bound = most[np.arange(len(block)), block]
                else:
                    block = np.flatnonzero(fits.any(0))
                    question = bound = np.zeros(len(block), dtype="int64")
                names = zones.field("block").take(pa.array(block))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pack] * len(block), pa.string()), names, pa.array(question, pa.int64()),
                     pa.array(bound, pa.int64())], ["pack", "block", "question", "bound"])

    dealt = packs.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    pages = pages.select("n", F.col("rows").alias("zones"), F.pmod(F.xxhash64("page"), F.lit(shares)).cast("int").alias("share"))
    found = dealt.join(pages, ["n", "share"]).select("pack", "n", "rows", "zones").mapInArrow(
        compare, "pack string, block string, question long, bound long")
    if best_only:
        found = found.groupBy("pack", "question").agg(F.max_by("block", F.struct("bound", "block")).alias("block"))
    return found.select("pack", "block").distinct()


def read_blocks(packs: DataFrame, blocks: DataFrame, visits: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor, place, id, score``: up to ``k`` of the best rows of each block read, for every question."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, asked, rows in zip(batch.column("n").to_pylist(), lists(batch, "asked"), lists(batch, "rows")):
                anchor, ids = column(asked, "anchor"), column(rows, "id")
                _, first, again = np.unique(anchor, return_index=True, return_inverse=True)
                scores = products(matrix(asked, "vector", n)[first], matrix(rows, "vector", n))[again]
                limit = [column(asked, c)[:, None] for c in ("lowest", "highest", "floor", "floor_id", "label")]
                fits = (scores >= limit[0]) & (scores <= limit[1]) & (ids != anchor[:, None])
                fits &= (scores > limit[2]) | (scores == limit[2]) & (ids <= limit[3])
                fits &= (column(rows, "label") == limit[4]) == same_label
                question, row = np.nonzero(fits)
                order = np.lexsort((ids[row], -scores[question, row], question))
                question, row = question[order], row[order]
                kept = np.arange(len(question)) - np.searchsorted(question, question) < k
                question, row = question[kept], row[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, pa.int64()) for v in (anchor[question], column(asked, "place")[question], ids[row],
                                                       scores[question, row])], ["anchor", "place", "id", "score"])

    return visits.join(packs.select("pack", F.col("rows").alias("asked")), "pack").join(blocks, "block").select(
        "n", "asked", "rows").mapInArrow(score, "anchor long, place long, id long, score long")


def best_rows(questions: DataFrame, blocks: DataFrame, pages: DataFrame, shares: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for every question, as ``anchor, place, rank, id, score``.

    A question (``anchor, place, label, n, vector, curve, lowest, highest``) asks for
    rows of the anchor's label or of all others, with a score between two limits.
    """
    ranks = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")

    def search(asked: DataFrame, best_only: bool) -> DataFrame:
        packs = stored(packed(asked, PACK_BITS, ["label", "curve", "anchor", "place"], "pack"), "packs")
        visits = blocks_to_read(packs, pages, shares, same_label, best_only)
        return read_blocks(packs, blocks, visits, same_label, k).withColumn("rank", F.row_number().over(ranks)).where(
            F.col("rank") <= k)

    lowest = F.lit(-(1 << 63)).cast("long")
    first = search(questions.withColumns({"floor": lowest, "floor_id": lowest}), True)
    floors = first.where(F.col("rank") == k).select("anchor", "place", F.col("score").alias("floor"), F.col("id").alias("floor_id"))
    asked = questions.join(floors, ["anchor", "place"], "left").withColumns(
        {c: F.coalesce(c, lowest) for c in ("floor", "floor_id")})
    return search(asked, False).select("anchor", "place", "rank", "id", "score")


def hard_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Hard negatives of the rows that the SQL condition ``anchors`` selects.

    Components count as ``floor(256 * x)``, and a score is an inner product.
    Higher scores come first, then smaller ids. The first ``positives`` other
    rows of an anchor's label are its positives. For each, the first
    ``negatives`` rows of other labels are returned whose score lies between
    ``window`` percent of the positive's: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Ids and labels are whole numbers. Rows without id, label or vector, or with a
    component that is null, not finite or 2**18 or more, take no part. Vectors
    are compared with others of their length. An id that repeats is one anchor,
    but each of its rows can be a positive or a negative of others. A positive
    with a negative score has no negatives. Other columns are not read.
    """
    vector = F.col(vector_col).cast("array<double>")
    small = F.forall(vector, lambda v: F.coalesce((F.abs(v) < LARGEST / 256), F.lit(False)))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & small).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.size(vector).alias("n"),
        F.transform(vector, lambda v: F.floor(v * 256).cast("int")).alias("vector"), F.expr(anchors).alias("is_anchor"))
    usable = stored(with_curve_place(usable), "vectors")
    blocks = stored(packed(usable.select("id", "label", "n", "vector", "curve"), BLOCK_BITS, ["label", "curve", "id"],
                           "block"), "blocks")
    pages = stored(packed(zone_maps(blocks), PAGE_BITS, ["block"], "page"), "zones")
    shares = max(1, pages.count())

    whole = {"lowest": F.lit(-(1 << 62)), "highest": F.lit(1 << 62)}
    asked = usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "n", "vector", "curve")).alias("row")).select(
        F.col("id").alias("anchor"), F.lit(0).cast("long").alias("place"), "row.*").withColumns(whole)
    likes = stored(best_rows(asked, blocks, pages, shares, True, positives), "positives").select(
        "anchor", F.col("rank").cast("long").alias("place"), F.col("id").alias("positive"), F.col("score").alias("like"))
    low, high = window
    limits = likes.where("like >= 0").select("anchor", "place", F.expr(f"(like * {low} + 99) div 100").alias("lowest"),
                                             F.expr(f"like * {high} div 100").alias("highest"))
    unlike = best_rows(asked.drop("place", *whole).join(limits, "anchor"), blocks, pages, shares, False, negatives)
    return unlike.join(likes, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("like").alias("positive_score"), F.col("score").alias("negative_score"))
