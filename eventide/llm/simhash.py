"""Near-duplicate texts by SimHash fingerprints and a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint. Texts with equal fingerprints are one
class; the index links classes whose fingerprints differ in few bits.

The index is a hierarchy of masked bit patterns. An upper node holds the
fingerprints that agree on half of their free bits; two fingerprints that
differ in at most ``distance`` bits share at least one node. A node with few
members is searched where it lies: its members are sorted by Gray rank, so that
neighbours differ in few bits, and runs of them are summed up by the bits that
all share. Whole runs are passed over as soon as their shared bits differ too
often. A node with many members is cut into nodes with a longer pattern, until
no more than a few hundred different fingerprints can share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import settled
from eventide.llm.components import connected_components
from eventide.session import materialize

SHINGLE_WORDS = 3
DISTANCE = 2
HASH_SEED = 42
LEAF_MEMBERS = 1024
RUN = 16


def fingerprint_of(text: str | None, words: int) -> int:
    """Majority of the bits of all shingle hashes; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in shingles), dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint_of(t, words) for t in texts], dtype="uint64").view("int64"))

    return compute(text)


def finer_masks(free: int, distance: int) -> list[int]:
    """Bits of ``free`` to fix in the nodes below, so that near fingerprints share a node.

    The free bits are cut into twice ``distance`` blocks. Near fingerprints
    differ in at most half of the blocks, and every other half is a mask.
    """
    bits = [1 << i for i in range(64) if free >> i & 1]
    blocks = [sum(bits[i::2 * distance]) for i in range(2 * distance)]
    return [sum(chosen) for chosen in combinations(blocks, distance)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_in_node(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (as positions) of different fingerprints within ``distance`` bits."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):  # a fingerprint's place in Gray order
        rank ^= rank >> np.uint64(shift)
    order = np.argsort(rank, kind="stable")
    every = prints[order]

    # levels[0] has one entry for each fingerprint; every level above one for each run of entries.
    levels = [(every, every)]
    while len(levels[-1][0]) > RUN:
        starts = np.arange(0, len(levels[-1][0]), RUN)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], starts), np.bitwise_or.reduceat(levels[-1][1], starts)))
    left, right = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        ones, some = levels[depth]
        # Bits that are 1 in all of one run and 0 in all of the other.
        apart = np.bitwise_count((ones[left] & ~some[right]) | (ones[right] & ~some[left]))
        left, right = left[apart <= distance], right[apart <= distance]
        if depth:
            below, step = len(levels[depth - 1][0]), np.arange(RUN)
            a = (left[:, None, None] * RUN + step[None, :, None]) + 0 * step[None, None, :]
            b = (right[:, None, None] * RUN + step[None, None, :]) + 0 * step[None, :, None]
            ok = (a <= b) & (a < below) & (b < below)
            left, right = a[ok], b[ok]
    other = left != right
    return order[left[other]], order[right[other]]


def spanning_links(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep connected what the given pairs connect: each id to the smallest it reaches."""
    root = ids.copy()
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        if (new == root).all():
            break
        root = new
    moved = root != ids
    return ids[moved], root[moved]


def link_fingerprints(classes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` between ids of ``classes`` (``print, id``, all prints different).

    Classes are connected by the links exactly if a chain of fingerprints with
    steps of at most ``distance`` bits connects them.
    """

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def search(members: pd.Series) -> pd.Series:
        found = []
        for group in members:
            prints = np.array([m["print"] for m in group], dtype="int64").view("uint64")
            ids = np.array([m["id"] for m in group], dtype="int64")
            a, b = spanning_links(ids, *near_in_node(prints, distance))
            found.append([{"a": x, "b": y} for x, y in zip(a.tolist(), b.tolist())])
        return pd.Series(found)

    spark, everything = classes.sparkSession, (1 << 64) - 1
    masks = finer_masks(everything, distance)
    rows = classes.select("print", "id", F.explode(F.array(*[F.lit(signed(m)) for m in masks])).alias("mask"))
    links = None
    while True:
        node = F.struct("mask", F.col("print").bitwiseAND(F.col("mask")).alias("pattern"))
        rows = rows.withColumn("node", node)
        large, small_large, n = settled(
            rows.groupBy("node").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > LEAF_MEMBERS)
            .select("node"))
        leaves = (rows.join(small_large, "node", "left_anti") if n else rows).groupBy("node").agg(
            F.collect_list(F.struct("print", "id")).alias("members")).where(F.size("members") > 1)
        found = leaves.select(F.explode(search("members")).alias("l")).select("l.a", "l.b")
        links = found if links is None else links.unionByName(found)
        if not n:
            return links
        children = [(signed(m), signed(m | c)) for m in masks for c in finer_masks(everything & ~m, distance)]
        masks = sorted({c & everything for _, c in children})
        below = spark.createDataFrame(sorted(set(children)), "mask long, child long")
        rows = (rows.join(small_large, "node", "left_semi").join(F.broadcast(below), "mask")
                .select("print", "id", F.col("child").alias("mask")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``<id_col>, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that links reach, the document's own
    included. Texts without words (null and empty ones too) have fingerprint 0
    and are linked like others. Ids are whole numbers, unique and not null. An
    empty table gives an empty table; other columns are not read.
    """
    prints = materialize(docs.select(F.col(id_col).cast("long").alias("id"),
                                     fingerprint(F.col(text_col), words).alias("print")))
    classes = materialize(prints.groupBy("print").agg(F.min("id").alias("id")))
    found = connected_components(link_fingerprints(classes, distance))
    named = classes.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
