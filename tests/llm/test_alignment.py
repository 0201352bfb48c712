"""Aligned tokens against a plain walk over both rows, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from eventide.llm import alignment, queries

TEXTS = ["Plain words, 12 345 and more.", "naïve café 日本語 😀", "tab\tand\n\nlines  with   gaps ", " leading", "x",
         "<s> </s> <|endoftext|> <unk>", "\x00 nul", "▁ is changed by one vocabulary", "", None,
         "Plain words, 12 345 and more.", "unbelievable internationalisation " * 40, "\n", "don't we'll"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(f"{folder}/{name}", "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_rows(texts, files):
    """Tokens with their bytes from the vocabularies' own libraries, groups and links by walking the byte offsets."""
    byte_level = tokenizers.Tokenizer.from_str(files[0].decode())
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def spans(tokens):
        out, at = [], 0
        for i, content in tokens:
            out.append((i, at, at + len(content)))
            at += len(content)
        return out

    rows = []
    for text in texts:
        want = f" {text}".encode()
        a = [(i, bytes(byte_of[c] for c in byte_level.id_to_token(i)))
             for i in byte_level.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text or "")]
        if not text or any(b"".join(content for _, content in side) != want for side in (a, b)):
            a = b = []
        a, b = spans(a), spans(b)
        groups, start = [], 0
        for end in sorted({t[2] for t in a} & {t[2] for t in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        rows.append((a, b, groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]))
    counts = Counter(pair for row in rows for pair in row[3])
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    return [(len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links),
             sum(counts[p] for p in links), ";".join(groups)) for a, b, groups, links in rows]


@pytest.mark.parametrize("part, batch, cut", [(1 << 20, 1 << 21, 10 ** 6), (20, 60, 0)])
def test_equals_a_plain_walk(spark, monkeypatch, files, part, batch, cut):
    monkeypatch.setattr(alignment, "BATCH_CHARS", batch)
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs int").coalesce(2)
    got = {r.id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups)
           for r in alignment.align_corpus(rows, *files, broadcast_pairs=cut).collect()}
    assert got == dict(enumerate(plain_rows(TEXTS, files)))


def test_long_texts_are_encoded_in_parts(monkeypatch, files):
    text = "Some words (and signs) in 3 lines\nof  text, naïve or not: " * 50
    vocabularies = alignment.ByteVocabulary(files[0]), alignment.PieceVocabulary(files[1])
    whole = [v.encode(text) for v in vocabularies]
    monkeypatch.setattr(alignment, "PART_CHARS", 25)
    assert len(list(alignment.parts(text))) > 50
    assert [v.encode(text) for v in vocabularies] == whole


def test_digests_of_documents(spark, scratch, files):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0]), (None, "x")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(map(tuple, queries.aligned_tokens(spark, scratch).collect()), key=repr)
    assert got == sorted(((i, *row[:6], hashlib.sha256(row[6].encode()).hexdigest() if row[0] else "")
                          for (i, _), row in zip(rows, plain_rows([t for _, t in rows], files))), key=repr)
    assert alignment.align_corpus(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
