"""Aligning the tokens that two tokenizers make of the same text.

Both token rows cover the same bytes. Every token points to the farthest-right
token of the other row that overlaps it, or to itself if none reaches further.
Doubling these pointers leads every token to the last token of its group, the
place where both rows end a token together. Tokens of a whole batch of
documents are followed at once in arrays.

How often two ids overlap in all documents tells which tokens of one vocabulary
stand for which of the other.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import settled, stored

# How byte-level vocabularies cut a text before merging bytes.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No token of either kind reaches over a space between two of these characters.
SAFE_CUT = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")
PART_CHARS = 1 << 20
BATCH_CHARS = 1 << 21
# A table of this many pairs of ids is still shipped to every task.
BROADCAST_PAIRS = 1_000_000
RESULT = ("_row long, id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "pairs array<long>, times array<int>")


def parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``PART_CHARS`` characters that are encoded alike apart and together.

    Every part but the first lacks its leading space. A text without a safe place to cut stays whole.
    """
    start = 0
    while len(text) - start > PART_CHARS and (cut := SAFE_CUT.search(text, start + PART_CHARS)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


class ByteVocabulary:
    """A byte-level BPE from a ``tokenizers`` JSON file whose ids follow the order of its merges.

    Texts are encoded with a space before them; the strings of special tokens are plain text.
    """

    def __init__(self, content: bytes):
        import tiktoken
        model = json.loads(content)
        special = {t["id"] for t in model.get("added_tokens", [])}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte_of.values())}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if i not in special}
        self.bytes = [b""] * (max(model["model"]["vocab"].values()) + 1)
        for piece, i in ranks.items():
            self.bytes[i] = piece
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.encoding.encode_ordinary(" " + part) for part in parts(text)))


class PieceVocabulary:
    """A SentencePiece model; it puts a space before every text by itself."""

    def __init__(self, content: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.model.encode(part) for part in parts(text)))


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Follow overlapping tokens to the last one of their group.

    Takes the end offsets of both rows, which end together. Returns for every
    ``a`` and every ``b`` token the place of the ``b`` token that ends its
    group, and the place of the token of the other row that holds its last byte.
    """
    n = len(a_ends)
    b_at = np.searchsorted(b_ends, a_ends)
    a_at = np.searchsorted(a_ends, b_ends)
    own = np.arange(n, n + len(b_ends))
    target = np.concatenate([b_at + n, np.where(a_ends[a_at] > b_ends, a_at, own)])
    while not np.array_equal(further := target[target], target):
        target = further
    return target[:n] - n, target[n:] - n, b_at, a_at


class Aligner:
    """Aligns batches of texts; ``digest`` gives the SHA-256 of the groups instead of their text."""

    def __init__(self, a: ByteVocabulary, b: PieceVocabulary, digest: bool):
        self.a, self.b, self.digest = a, b, digest
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in v.bytes], dtype="int64") for v in (a, b))
        width = len(str(max(len(a.bytes), len(b.bytes)))) + 1
        self.a_text, self.b_text = ([np.array([f"{i}{mark}" for i in range(len(v.bytes))], dtype=f"S{width}")
                                     for mark in marks] for v, marks in ((a, ",|"), (b, ",;")))

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both rows; none if the text is empty or either row does not give back its bytes."""
        if not text:
            return [], []
        want = b" " + text.encode("utf-8", "replace")
        a, b = self.a.encode(text), self.b.encode(text)
        same = all(b"".join(map(v.bytes.__getitem__, ids)) == want for v, ids in ((self.a, a), (self.b, b)))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> list[tuple]:
        """``n_a, n_b, n_groups, n_links, groups, pairs, times`` of every text."""
        rows = [self.tokens(text) for text in texts]
        a_from, b_from = (np.cumsum([0, *(len(r[k]) for r in rows)]) for k in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(r[k] for r in rows), "int64", n[-1])
                for k, n in ((0, a_from), (1, b_from)))
        del rows
        a_last, b_last, b_at, a_at = group_ends(self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum())
        closes = b_last == np.arange(len(b))
        group = closes.cumsum() - 1
        a_group, b_group = group[b_last[b_at]], group[b_last]
        # Groups one after the other, first their tokens of a and then those of b.
        a_ends, b_ends = (np.bincount(g, minlength=closes.sum()).cumsum() for g in (a_group, b_group))
        text = np.empty(len(a) + len(b), self.a_text[0].dtype)
        a_closes = np.diff(a_group, append=-1) != 0
        text[np.arange(len(a)) + np.concatenate([[0], b_ends])[a_group]] = np.where(
            a_closes, self.a_text[1][a], self.a_text[0][a])
        text[np.arange(len(b)) + a_ends[b_group]] = np.where(closes, self.b_text[1][b], self.b_text[0][b])
        # One link for each stretch between token ends: those at the ends of a, and those at other ends of b.
        at_a, at_b = b[b_at] << 32 | a, b << 32 | a[a_at]
        out = []
        for a0, a1, b0, b1 in zip(a_from[:-1], a_from[1:], b_from[:-1], b_from[1:]):
            if a0 == a1:
                out.append((0, 0, 0, 0, "", [], []))
                continue
            ends = closes[b0:b1]
            links = np.concatenate([at_a[a0:a1], at_b[b0:b1][~ends]])
            pairs, times = np.unique(links, return_counts=True)
            groups = text[a0 + b0:a1 + b1].tobytes().replace(b"\0", b"")[:-1]
            out.append((a1 - a0, b1 - b0, int(ends.sum()), len(links),
                        hashlib.sha256(groups).hexdigest() if self.digest else groups.decode(), pairs,
                        times.astype("int32")))
        return out


def align_texts(rows: DataFrame, a_content: bytes, b_content: bytes, digest: bool = False, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Groups of aligned tokens of every text, as ``id, n_a, n_b, n_groups, n_links, groups, pairs, times``.

    ``a_content`` and ``b_content`` are the contents of a byte-level JSON
    vocabulary and of a SentencePiece model. ``groups`` reads
    ``a1,a2|b1;a3|b2,b3`` in ids. ``pairs`` are the distinct pairs of ids that
    overlap (the id of b in the upper 32 bits), ``times`` how often each does.
    ``_row`` numbers the rows, as ids may be null or repeated. Null and empty
    texts, and texts whose bytes a vocabulary changes, have no tokens. Memory
    grows with the longest text, not with the number of texts.
    """
    context = rows.sparkSession.sparkContext
    contents = context.broadcast((a_content, b_content))  # two vocabulary files of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = contents.value
        aligner = Aligner(ByteVocabulary(a), PieceVocabulary(b), digest)
        names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
        kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        for batch in batches:
            texts = batch.column("text")
            start, chars = 0, 0
            for end in range(1, len(texts) + 1):
                chars += len(texts[end - 1].as_py() or "")
                if chars < BATCH_CHARS and end < len(texts):
                    continue
                found = zip(*aligner.align(texts.slice(start, end - start).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, end - start) for c in ("_row", "id")),
                     *(pa.array(list(values), kind) for values, kind in zip(found, kinds))], ["_row", "id", *names])
                start, chars = end, 0

    return rows.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).alias("text")).mapInArrow(run, RESULT)


def align_corpus(rows: DataFrame, a_content: bytes, b_content: bytes, digest: bool = False, id_col: str = "doc_id",
                 text_col: str = "text", broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``align_texts`` with ``n_best`` and ``count_sum``, which weigh links by their number in all rows.

    ``count_sum`` adds up, over the links of a text, how often the same two ids
    are linked in all texts. ``n_best`` counts the links whose ``a`` id is linked
    most often with their ``b`` id, ties included. Up to ``broadcast_pairs``
    distinct pairs are shipped to every task; more are joined by shuffle.
    """
    aligned = stored(align_texts(rows, a_content, b_content, digest, id_col, text_col), "aligned")
    links = aligned.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts, _, _ = settled(links.groupBy("pair").agg(F.sum("times").alias("count")))
    most = counts.groupBy(F.shiftright("pair", 32).alias("b")).agg(F.max("count").alias("most"))
    _, weights, _ = settled(counts.withColumn("b", F.shiftright("pair", 32)).join(most, "b").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best")), broadcast_pairs)
    sums = links.join(weights, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(sums, "_row", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("n_best", "count_sum")})
