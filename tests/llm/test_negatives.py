"""Hard negatives against scores of all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventide.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.array(np.meshgrid(*[range(1 << bits)] * dimensions)).reshape(dimensions, -1).T
    keys = negatives.hilbert_keys(cells, bits)
    order = sorted(range(len(keys)), key=keys.__getitem__)
    assert len(set(keys)) == len(keys)
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def all_pairs(rows, is_anchor):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in {r[0]: r for r in rows if is_anchor(r[0])}.values():
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in rows
                        if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:10]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_equals_all_pairs(spark, monkeypatch, small):
    if small:  # many blocks, packs and pages
        for name, bits in (("BLOCK_BITS", 4), ("PACK_BITS", 1), ("PAGE_BITS", 2)):
            monkeypatch.setattr(negatives, name, bits)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[rng.integers(6)] + rng.normal(size=8) * 0.5], int(rng.integers(3)), "r")
            for i in range(500)]
    rows += [(i, [0.5] * 8, i % 2, "r") for i in range(500, 700)]  # one vector makes up much of the table
    rows += [(700, None, 1, "r"), (710, [1.0, None], 1, "r"), (720, [float("nan")] * 8, 1, "r"), (730, [0.1] * 8, None, "r"),
             (None, [0.1] * 8, 1, "r"), (740, [], 1, "r"), (741, [], 1, "r"), (742, [], 2, "r"), (750, [0.0] * 8, 1, "r"),
             (760, [1.0, 2.0], 1, "r"), (761, [2.0, 2.0], 1, "r"), (762, [1.0, 1.0], 0, "r"), (770, [9.0], 4, "r")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 10 = 0")
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == all_pairs(rows, lambda i: i % 10 == 0)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(10, [1.0, 1.0], 1, "r")] * 2 + [(3, [1.0, 1.0], 1, "r")] * 2 + [(4, [0.5, 0.5], 2, "r")] * 2
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id = 10").collect()
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in found) == [(3, 1, 4), (3, 1, 4), (3, 2, 4), (3, 2, 4)]
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id = 10").count() == 0


def test_products_stay_exact():
    x = np.array([[(1 << 26) - 1] * 3], dtype="int32")
    assert negatives.products(x, x)[0, 0] == 3 * ((1 << 26) - 1) ** 2
