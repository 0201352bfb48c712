"""License notices in texts, by a set-similarity join with notice templates.

A block is as many consecutive words of a text as a template has. It matches if
it holds a given share of the template's different words. Words are ordered by
how rare they are in the whole corpus, and a block is looked at only if

* prefix filter: it holds one of the template's rarest words; a template of
  ``n`` words of which ``k`` are needed has ``n - k + 1`` words such that no
  match can do without all of them;
* length filter: its text has at least ``k`` words;
* positional filter: two of the ``n - k + 2`` rarest words stand less than a
  block apart.

No matching block is missed. Phrases are templates whose words must also stand
in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 22
# Lower-cases A-Z and turns what separates words into spaces: words are ASCII letters, digits and all that is not ASCII.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Template:
    """A notice with its label; ``share`` of its different words must stand in a block, for a phrase all in order."""

    label: str
    text: str
    share: float = 1.0
    phrase: bool = False

    @property
    def words(self) -> list[bytes]:
        return words_of(self.text)


# Phrases that settle a label wherever they stand.
PHRASES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
)
# Opening words of common notices. Short ones must be complete, as they differ from each other in a word or two.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 0.8),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license", 0.8),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files", 0.8),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license", 0.8),
    Template("public-domain", "dedicated to the public domain"),
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Batch:
    """Word codes of several texts in one array, with gaps so wide that no block reaches two texts."""

    def __init__(self, texts: list[str | None], codes: dict[bytes, int], gap: int):
        words = [words_of(text) for text in texts]
        self.sizes = np.array([len(w) for w in words], dtype="int64")
        self.starts = np.concatenate([[0], (self.sizes + gap).cumsum()[:-1]]).astype("int64")
        self.codes = np.fromiter(chain.from_iterable(chain(map(codes.get, w, repeat(-1)), repeat(-1, gap)) for w in words),
                                 "int32", int(self.sizes.sum()) + gap * len(words))
        known = np.flatnonzero(self.codes >= 0)
        self.by_code = known[np.argsort(self.codes[known], kind="stable")]
        self.code_from = np.searchsorted(self.codes[self.by_code], np.arange(len(codes) + 1))

    def places(self, code: int) -> np.ndarray:
        """Where a word stands, in order."""
        return self.by_code[self.code_from[code]:self.code_from[code + 1]]

    def text_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1


def matching_blocks(batch: Batch, words: list[int], needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all blocks with ``needed`` different words of a template, and how many they have.

    ``words`` are the template's words as codes, which rise with their frequency.
    """
    length, rare = len(words), sorted(set(words))
    prefix = rare[:len(rare) - needed + min(needed, 2)]
    hits = np.sort(np.concatenate([batch.places(c) for c in prefix]))
    if needed > 1:
        apart = (np.diff(hits) < length) & (np.diff(batch.codes[hits]) != 0)
        hits = hits[:-1][apart]
    hits = hits[batch.sizes[batch.text_at(hits)] >= needed]
    if not len(hits):
        return hits, hits
    near = np.unique(hits[:, None] + np.arange(1 - length, length))
    near = near[near >= 0]
    text = batch.text_at(near)
    near = near[near - batch.starts[text] < batch.sizes[text]]
    # Each word counts in the blocks that start after its last occurrence and not after this one.
    change = np.zeros(len(near) + 1, dtype="int64")
    codes = batch.codes[near]
    for code in rare:
        at = near[codes == code]
        before = np.concatenate([[-length - 1], at])[:-1]
        np.add.at(change, np.searchsorted(near, np.maximum(before, at - length) + 1), 1)
        np.add.at(change, np.searchsorted(near, at + 1), -1)
    found = change.cumsum()[:-1]
    return near[found >= needed], found[found >= needed]


def search(batch: Batch, templates: list[tuple[Template, list[int]]]) -> dict[int, list[dict]]:
    """Places of all templates by number of text; blocks of a template that overlap are one place."""
    found: dict[int, list[dict]] = {}
    for template, words in templates:
        n = len(set(words))
        starts, held = matching_blocks(batch, words, max(1, int(np.ceil(template.share * n - 1e-9))))
        if template.phrase:
            kept = np.all(batch.codes[starts[:, None] + np.arange(len(words))] == words, axis=1) if len(starts) else []
            runs = [(s, s, n) for s in starts[kept]] if len(starts) else []
        else:
            cuts = np.flatnonzero(np.diff(starts) >= len(words)) + 1
            runs = [(s[0], s[-1], h.max()) for s, h in zip(np.split(starts, cuts), np.split(held, cuts)) if len(s)]
        for first, last, most in runs:
            text = int(batch.text_at(first))
            place = int(first - batch.starts[text])
            end = min(int(last - batch.starts[text]) + len(words), int(batch.sizes[text]))
            found.setdefault(text, []).append({"label": template.label, "phrase": template.phrase, "start": place,
                                               "words": end - place, "share": float(most / n)})
    return found


def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``BATCH_BYTES`` of text, or a single longer text."""
    for batch in batches:
        start, size = 0, 0
        for end, text in enumerate(batch.column("text"), 1):
            size += len(text.as_py() or "")
            if size >= BATCH_BYTES or end == batch.num_rows:
                yield batch.slice(start, end - start)
                start, size = end, 0


def word_frequencies(texts: DataFrame, words: list[bytes]) -> dict[bytes, int]:
    """How often each of a few words stands in all texts."""
    codes = {word: i for i, word in enumerate(words)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(codes), dtype="int64")
        for part in in_batches(batches):
            for text in part.column("text").to_pylist():
                found = np.fromiter(map(codes.get, words_of(text), repeat(-1)), "int32")
                total += np.bincount(found[found >= 0], minlength=len(codes))
        yield pa.RecordBatch.from_pydict({"code": pa.array(range(len(codes)), pa.int32()), "n": total})

    sums = texts.mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    return dict.fromkeys(words, 0) | {words[row.code]: row.n for row in sums}


def find_notices(rows: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``<id_col>, n_words, notices`` of every row: all places where a text holds a template.

    A notice has ``label, phrase, start, words`` (both in words, from 0) and
    ``share``, the best share of the template's words in a block. Null and empty
    texts have no words and no notices; repeated rows and ids are each answered.
    Templates are few, so that each task holds them all; one without words is
    ignored. Other columns are not read.
    """
    templates = tuple(t for t in templates if t.words)
    texts = rows.select(F.col(text_col).alias("text"))
    frequency = word_frequencies(texts, sorted({w for t in templates for w in t.words}))
    codes = {word: i for i, word in enumerate(sorted(frequency, key=lambda w: (frequency[w], w)))}
    coded = [(t, [codes[w] for w in t.words]) for t in templates]
    gap = max((len(words) for _, words in coded), default=1)
    notice = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("words", pa.int64()),
                        ("share", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_batches(batches):
            batch = Batch(part.column("text").to_pylist(), codes, gap)
            found = search(batch, coded)
            notices = pa.array([found.get(i, []) for i in range(part.num_rows)], pa.list_(notice))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(batch.sizes), notices],
                                             ["id", "n_words", "notices"])

    kind = "array<struct<label:string,phrase:boolean,start:bigint,words:bigint,share:double>>"
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id long, n_words long, notices {kind}").withColumnRenamed("id", id_col)
