"""The corpus pipeline on small made-up tables: every stage takes out what it should and nothing else."""

from __future__ import annotations

import random

import corpus_pipeline


def sentence(rng: random.Random, n: int) -> str:
    parts = "the an er on ti st ing ha re ou nd le".split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def test_stages(spark, scratch):
    rng = random.Random(12)
    texts = {i: sentence(rng, rng.randint(60, 150)) for i in range(240)}
    toxic = {i for i in texts if i % 8 == 3}
    for i in toxic:
        texts[i] += " you grumblat"  # a made-up insult
    item = sentence(rng, 30)
    leaks = {200, 204}
    for i in leaks:
        texts[i] += ". " + item + ". " + sentence(rng, 20)
    copies = {300: texts[1], 301: texts[1] + " ", 302: texts[2].upper()}
    texts |= copies
    spark.createDataFrame([(i, t, "xx", f"s{i % 3}", len(t)) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = set(texts)
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:3], (toxic, set(copies), leaks)):
        docs = stage(spark, docs, scratch)
        kept -= gone
        assert {r.doc_id for r in docs.collect()} == kept, name
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]

    corpus = corpus_pipeline.run(spark, scratch)
    rows = corpus.collect()
    assert {r.doc_id for r in rows} <= kept and len({(r.shard, r.slot) for r in rows}) == len(rows)
    assert all(r.text == texts[r.doc_id] for r in rows)


def test_null_and_repeated_ids(spark, scratch):
    rng = random.Random(13)
    a, b, c, d, item = (sentence(rng, 60) for _ in range(5))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, a), (None, a), (5, b), (5, b), (None, c), (5, c), (None, d + " " + item), (5, item + " " + d + " " + d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    left = [tuple(r) for r in docs.collect()]
    assert len(left) == 5 and set(left) == {rows[0], rows[2], rows[5], rows[6], rows[7]}
    docs = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert {tuple(r) for r in docs.collect()} == {rows[0], rows[2], rows[5]}
