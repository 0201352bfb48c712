"""Mixing and sharding laws on small made-up rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import mixing, sharding

SOURCES = ["hot"] * 6 + ["b", "c", None, "é"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(["w"] * (i * 7 % 23)) if i % 50 else None, SOURCES[i % 10], i) for i in range(1200)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, Shard int")


def test_shards_are_even_and_have_the_mixture(docs):
    rows = sharding.interleave_shards(docs, 16).collect()
    assert len(rows) == 1200 and sorted(docs.columns[:3]) == sorted(set(rows[0].asDict()) - {"shard", "slot"})
    for shard in range(16):
        own = [r for r in rows if r.shard == shard]
        assert len(own) == 75 and sorted(r.slot for r in own) == list(range(75))
        count = Counter(r.source for r in own)
        assert abs(count["hot"] - 45) <= 2 and all(abs(count[s] - 7.5) <= 2 for s in ("b", "c", None, "é"))
    assert sorted(rows) == sorted(sharding.interleave_shards(docs.repartition(5), 16).collect())


@pytest.mark.parametrize("n", [0, 1, 5, 17])
def test_few_rows(docs, n):
    rows = sharding.interleave_shards(docs.where(F.col("doc_id") < n), 4).collect()
    count = Counter(r.shard for r in rows)
    assert len(rows) == n and (n < 4 or max(count.values()) - min(count.values()) <= 1)


def test_repeated_rows_are_all_placed(docs):
    rows = sharding.interleave_shards(docs.unionAll(docs), 16).collect()
    assert len({(r.shard, r.slot) for r in rows}) == 2400


def filled(sizes, cap=3.0):
    """Targets by sharing again and again what is above the caps."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = {s for s in free if share[s] > cap * sizes[s]}
        if not over:
            return target | share
        target |= {s: cap * sizes[s] for s in over}
        left -= sum(cap * sizes[s] for s in over)
        free -= over
    return target


def test_mix_meets_the_targets(docs):
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == 1200
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.size
    want = filled(sizes)
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(want[source])
        assert abs(sum(r.size * r.copies for r in own) - want[source]) <= 12  # half of the longest document
        assert all(0 <= r.copies <= 3 for r in own)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in rows}


def test_short_documents_correct_a_long_last_one(spark):
    """Most words lie in a few long documents, so rounding one of them alone would miss the target widely."""
    rows = [(i, " ".join(["w"] * (3000 + i if i % 9 == 0 else 1 + i * 5 % 60)), "abcd"[i % 4]) for i in range(400)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target = Counter(), {}
    for r in mixed:
        taken[rows[r.doc_id][2]] += r.size * r.copies
        target[rows[r.doc_id][2]] = r.target
    assert len(mixed) == 400 and all(0 <= r.copies <= 3 for r in mixed)
    assert all(abs(taken[s] - target[s]) <= target[s] / 100 for s in target)


def test_mix_takes_whole_rows(docs):
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    taken = Counter(r.doc_id for r in mixing.take_mix(docs).collect())
    assert taken == Counter({i: n for i, n in copies.items() if n})
    assert mixing.take_mix(docs).columns == docs.columns


def test_mix_of_null_and_repeated_ids(docs):
    ids = F.when(F.col("Shard") % 4 == 0, F.lit(None)).when(F.col("Shard") % 4 == 1, 7).otherwise(F.col("doc_id"))
    rows = docs.withColumn("doc_id", ids.cast("long"))
    sizes, taken = Counter(), Counter()
    for r in rows.collect():
        sizes[r.source] += len((r.text or "").split())
    mixed = mixing.take_mix(rows).collect()
    for r in mixed:
        taken[r.source] += len((r.text or "").split())
    assert max(Counter(r.Shard for r in mixed).values()) <= 3
    assert all(abs(taken[s] - words) <= 12 for s, words in filled(sizes).items())


def test_mix_of_nothing(docs):
    assert mixing.mix_sources(docs.where("false")).count() == 0
    assert mixing.take_mix(docs.where("text is null")).count() == 0
