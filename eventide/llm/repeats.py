"""Removal of long passages that stand in more than one place, byte for byte.

A passage of ``length`` bytes is repeated if the same bytes start anywhere else.
The starts of all such passages are suffixes of the corpus; equal ones would lie
side by side in a suffix array. Only suffixes that can have an equal are sorted:

1. Each passage has an anchor, the k-gram in it with the smallest hash. Equal
   passages have equal anchors in the same place, so a passage whose anchor
   occurs once in the corpus is not repeated. The passages that follow each
   other and share an anchor form a strip.
2. If a whole strip occurs twice, so does all that is in it, and nothing is
   sorted. This settles exact copies and the inner part of common passages.
3. The other strips are sorted by what follows the anchor and by what precedes
   it. Sorting is deep-shallow: a multikey quicksort takes a few words at a
   time down to a shallow depth, then blind tries order the groups that are
   still equal, looking only at words that tell members apart. The order of all
   other passages follows from that of the anchors.

An anchor with very many different strips is not sorted in one task: its
passages are counted by their hash instead, which adds up before it is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import settled, stored
from eventide.session import materialize

LENGTH = 400
GRAM = 64
SHALLOW_WORDS = 3
STRIPS_PER_TASK = 20_000
MOST_STRIPS = 20_000
PLACE_BITS = 24
STRETCH = 1 << 20


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes that start at each place."""
    n, width = len(data) - 7, 8
    hashes = np.ndarray((n,), dtype="<u8", buffer=data, strides=(1,)).copy()
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + (hashes[width:] ^ np.uint64(0xC2B2AE3D27D4EB4F))
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        width *= 2
    return hashes


def strips_of(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first and last passage start, and anchor hash of each strip of a text."""
    found = [[], [], [], []]
    for base in range(0, max(len(data) - length + 1, 0), STRETCH):  # stretches that overlap by a passage
        part = np.frombuffer(data, dtype=np.uint8, offset=base, count=min(STRETCH + length - 1, len(data) - base))
        hashes = gram_hashes(part)
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # the first place of the least hash
        span, reach = length - GRAM + 1, 1
        while 2 * reach <= span:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if reach < span:
            least = np.minimum(least[:reach - span], least[span - reach:])
        anchors = (least & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        last = np.concatenate([first[1:], [len(anchors)]]) - 1
        for column, value in zip(found, (anchors[first] + base, first + base, last + base,
                                         hashes[anchors[first]].view(np.int64))):
            column.append(value)
    return tuple(np.concatenate(c) if c else np.empty(0, dtype=np.int64) for c in found)


def find_strips(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for frame in batches:
        ids, columns = [], []
        for doc, text in zip(frame["id"], frame["text"]):
            data = as_bytes(text)
            if len(data) < length:
                continue
            anchor, first, last, gram = strips_of(data, length)
            whole = [xxhash.xxh3_64_intdigest(data[a:b + length], p - a)
                     for p, a, b in zip(anchor.tolist(), first.tolist(), last.tolist())]
            ids.append((doc, len(anchor)))
            columns.append((anchor, first, last, gram, np.array(whole, dtype=np.uint64).view(np.int64)))
        if ids:
            owner = [doc for doc, n in ids for _ in range(n)]
            yield pd.DataFrame({"id": owner} | dict(zip(("anchor", "first", "last", "gram", "strip"),
                                                        (np.concatenate(c) for c in zip(*columns)))))


def sorted_with_common(words: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``words`` within their group, and how many bytes each shares with the row before.

    ``words`` has the text as big-endian 8-byte numbers, a row for each suffix.
    """
    n, width = words.shape
    order = np.argsort(group, kind="stable")
    run = np.concatenate([[0], np.cumsum(group[order][1:] != group[order][:-1])])  # rows not yet told apart
    depth = 0
    while depth < width:
        starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        sizes = np.diff(np.append(starts, n))
        tied = np.repeat(sizes > 1, sizes)
        if not tied.any():
            break
        rows, runs = order[tied], run[tied]
        if depth < SHALLOW_WORDS:  # multikey quicksort: the next word of all
            key, depth = words[rows, depth], depth + 1
        else:  # blind trie: the first word in which a run's members differ
            leader = np.repeat(order[starts[sizes > 1]], sizes[sizes > 1])
            differs = words[rows] != words[leader]
            place = np.where(differs.any(1), differs.argmax(1), width)
            edges = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
            branch = np.repeat(np.minimum.reduceat(place, edges), sizes[sizes > 1])
            if (branch == width).all():
                break
            key = words[rows, np.minimum(branch, width - 1)]
        inner = np.lexsort((key, runs))
        order[tied] = rows[inner]
        key, runs = key[inner], runs[inner]
        fresh = np.zeros(n, dtype=bool)
        fresh[np.flatnonzero(tied)[1:]] = (key[1:] != key[:-1]) | (runs[1:] != runs[:-1])
        fresh |= np.concatenate([[False], run[1:] != run[:-1]])
        run = np.cumsum(fresh)
    common = np.zeros(n, dtype=np.int64)
    if n > 1:
        differs = words[order[1:]] != words[order[:-1]]
        place = np.where(differs.any(1), differs.argmax(1), width)
        at = np.minimum(place, width - 1)
        apart = words[order[1:], at] ^ words[order[:-1], at]
        lead = sum((apart < np.uint64(1 << (8 * k))).astype(np.int64) for k in range(1, 8))
        common[1:] = np.where(place == width, 8 * width, 8 * place + lead)
        common[1:][group[order[1:]] != group[order[:-1]]] = -1
    common[0] = -1
    return order, common


def packed(texts: list[bytes], length: int) -> np.ndarray:
    """Texts as rows of big-endian 8-byte numbers, filled up with zeros."""
    width = -(-length // 8) * 8
    return np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), dtype=">u8").reshape(len(texts), -1) \
        .astype(np.uint64)


def repeated_in_strips(frame: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of the repeated passages in strips (``id, at, before, after, last_back, gram``)."""
    group = np.unique(frame["gram"].to_numpy(), return_inverse=True)[1]
    before = frame["before"].tolist()
    most, least = np.array([len(b) for b in before]), frame["last_back"].to_numpy()
    after_order, after_common = sorted_with_common(packed(frame["after"].tolist(), length), group)
    before_order, before_common = sorted_with_common(packed([b[::-1] for b in before], length), group)
    ids, at, out = frame["id"].to_numpy(), frame["at"].to_numpy(), []
    after_class, before_class = np.empty(len(frame), dtype=np.int64), np.empty(len(frame), dtype=np.int64)
    for back in range(int(least.min()), int(most.max()) + 1):
        here = np.flatnonzero((least <= back) & (back <= most))
        # A passage that starts ``back`` bytes before its anchor: equal before and after the anchor.
        after_class[after_order] = np.cumsum(after_common < length - back)
        before_class[before_order] = np.cumsum(before_common < back)
        _, same, n = np.unique(after_class[here] * (len(frame) + 1) + before_class[here], return_inverse=True,
                               return_counts=True)
        hit = here[n[same] > 1]
        if len(hit):
            out.append(pd.DataFrame({"id": ids[hit], "start": at[hit] - back, "strip": hit}))
    if not out:
        return pd.DataFrame({"id": [], "start": [], "end": []})
    found = pd.concat(out).sort_values(["strip", "start"])
    start, strip = found["start"].to_numpy(), found["strip"].to_numpy()
    opens = np.concatenate([[True], (strip[1:] != strip[:-1]) | (start[1:] > start[:-1] + length)])
    closes = np.append(opens[1:], True)
    return pd.DataFrame({"id": found["id"].to_numpy()[opens], "start": start[opens], "end": start[closes] + length})


def repeated_spans(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, start, end`` of stretches of bytes covered by passages that also start elsewhere.

    Stretches may overlap or touch. Texts are taken as UTF-8; null texts are
    empty, and texts shorter than a passage have none. Passages do not cross
    documents. ``length`` is at least twice the anchor's 64 bytes. Ids are
    unique and not null; other columns are not read.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    strips = stored(texts.mapInPandas(
        lambda batches: find_strips(batches, length),
        f"id {kind}, anchor long, first long, last long, gram long, strip long"), "strips")

    # Stored before and between the joins, so that each can split a gram or a strip that is very common.
    shared = stored(strips.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "shared-grams")
    strips = stored(strips.join(shared, "gram", "left_semi"), "shared-strips")
    copies = stored(strips.groupBy("gram", "strip").agg(F.count(F.lit(1)).alias("copies")), "copies")
    told = stored(strips.join(copies, ["gram", "strip"]), "counted-strips")
    whole = told.where("copies > 1").select("id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    # Of equal strips one is compared with the others, so that each of these meets them.
    first_of = told.where("copies > 1").groupBy("gram", "strip").agg(F.min(F.struct("id", "anchor", "first", "last"))
                                                                     .alias("one")).select("gram", "one.*")
    single = told.where("copies = 1").select("gram", "id", "anchor", "first", "last")
    lonely = single.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    rest = materialize(single.unionByName(first_of.join(lonely, "gram", "left_semi")))
    n_rest = rest.count()
    if not n_rest:
        return whole
    _, crowded, n_crowded = settled(rest.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
                                    .where(F.col("n") > MOST_STRIPS).select("gram"))

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            out = []
            for doc, text, found in zip(frame["id"], frame["text"], frame["strips"]):
                data = as_bytes(text)
                out += [(doc, s["gram"], s["anchor"], data[s["first"]:s["anchor"]],
                         data[s["anchor"]:s["last"] + length], s["anchor"] - s["last"]) for s in found]
            yield pd.DataFrame(out, columns=["id", "gram", "at", "before", "after", "last_back"])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return repeated_in_strips(frame.sort_values(["id", "at"]).reset_index(drop=True), length)

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for doc, at, before, after, last_back in zip(frame["id"], frame["at"], frame["before"], frame["after"],
                                                         frame["last_back"]):
                data = before + after
                digests = [xxhash.xxh3_128_digest(data[i:i + length]) for i in range(len(before) - last_back + 1)]
                yield pd.DataFrame({"id": doc, "start": np.arange(len(digests)) + at - len(before), "digest": digests})

    by_doc = rest.groupBy("id").agg(F.collect_list(F.struct("gram", "anchor", "first", "last")).alias("strips"))
    open_strips = texts.join(by_doc, "id").select("id", "text", "strips").mapInPandas(
        cut_out, f"id {kind}, gram long, at long, before binary, after binary, last_back long")
    tasks = max(1, -(-n_rest // STRIPS_PER_TASK))
    sortable = open_strips.join(crowded, "gram", "left_anti") if n_crowded else open_strips
    spans = whole.unionByName(
        sortable.groupBy(F.pmod(F.xxhash64("gram"), F.lit(tasks)).alias("task"))
        .applyInPandas(compare, f"id {kind}, start long, end long"))
    if n_crowded:
        every = materialize(open_strips.join(crowded, "gram", "left_semi").mapInPandas(
            passages, f"id {kind}, start long, digest binary"))
        often = every.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
        spans = spans.unionByName(every.join(often, "digest", "left_semi").select(
            "id", "start", (F.col("start") + length).alias("end")))
    return spans


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``<id_col>, kept, n_bytes, n_removed, n_spans`` of every document.

    ``kept`` are the UTF-8 bytes that no repeated passage covers, ``n_spans``
    the number of separate stretches taken out. See ``repeated_spans``.
    """
    spans = repeated_spans(docs, length, id_col, text_col).groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for some, found in batches:
            out = []
            for text, spans in zip(some, found):
                data, pieces, end, runs = as_bytes(text), [], 0, 0
                for start, stop in sorted((s["start"], s["end"]) for s in (spans if spans is not None else [])):
                    if start > end or not runs:
                        pieces.append(data[end:start])
                        runs += 1
                    end = max(end, stop)
                kept = b"".join(pieces) + data[end:]
                out.append((kept, len(data), len(data) - len(kept), runs))
            yield pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(spans, "id", "left").select(F.col("id").alias(id_col), cut("text", "spans").alias("c")).select(
        id_col, "c.*")
