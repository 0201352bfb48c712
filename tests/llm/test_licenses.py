"""License notices against a plain search of every block, on made-up texts."""

from __future__ import annotations

import random

from eventide.llm import queries
from eventide.llm.licenses import Template, find_notices, words_of


def test_words():
    assert words_of(None) == words_of(" .\n") == []
    assert words_of("All-RIGHTS É_x\x7f9") == [b"all", b"rights", "É".encode(), b"x", b"9"]


def plain_search(text, template):
    """First and last word of each run of matching blocks that overlap, and the best share."""
    words, wanted = words_of(text), template.words
    runs = []
    for start in range(len(words)):
        block = words[start:start + len(wanted)]
        share = len(set(block) & set(wanted)) / len(set(wanted))
        if template.phrase:
            if block == wanted:
                runs.append([start, start, 1.0])
        elif share >= template.share:
            if runs and start - runs[-1][1] < len(wanted):
                runs[-1][1:] = [start, max(share, runs[-1][2])]
            else:
                runs.append([start, start, share])
    return {(template.label, template.phrase, first, min(last + len(wanted), len(words)) - first, round(share, 9))
            for first, last, share in runs}


def test_every_matching_block_is_found(spark):
    rng = random.Random(4)
    vocabulary = "a b c d e f g h i j".split()
    templates = tuple(Template(f"t{i}", " ".join(rng.choices(vocabulary, k=rng.randint(1, 8))), share, phrase)
                      for i, (share, phrase) in enumerate([(0.5, False), (0.8, False), (1.0, False), (1.0, True),
                                                           (0.6, False), (1.0, True), (0.8, False), (1.0, True)]))
    texts = [" ".join(rng.choices(vocabulary + ["other", "word"] * rng.randint(1, 9), k=rng.randint(0, 60)))
             for _ in range(150)] + [None, "", "a", "a " * 5000, "x" * 2_000_000 + " a b"]
    rows = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, notices string")
    got = {r.doc_id: (r.n_words, {(n.label, n.phrase, n.start, n.words, round(n.share, 9)) for n in r.notices})
           for r in find_notices(rows.repartition(3), templates + (Template("none", "..."),)).collect()}
    assert got == {i: (len(words_of(t)), set().union(*(plain_search(t, template) for template in templates)))
                   for i, t in enumerate(texts)}


def test_labels_of_documents(spark, scratch):
    texts = {1: "Licensed under CC BY-NC 4.0. All\nrights reserved. CC-by", 2: None, 3: "the general PUBLIC licenses",
             4: "This program is free software; you can share it and/or modify it under the terms of the GNU General "
                "Public License", 5: "Released under the MIT License. Released under the Apache License"}
    rows = [(i, t) for i, t in texts.items()] + [(5, texts[5]), (None, "cc by")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(map(tuple, queries.license_notices(spark, scratch).collect()), key=repr)
    five = (5, 10, 0, None, None, "", "mit", 1.0)
    assert got == sorted([
        (1, 12, 3, 2, 10, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0), (2, 0, 0, None, None, "", "", 0.0),
        (3, 4, 0, None, None, "", "", 0.0), (4, 22, 1, 19, 19, "gpl", "gpl", 1.0), five, five,
        (None, 2, 1, 0, 0, "cc-by", "cc-by", 1.0)], key=repr)
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
