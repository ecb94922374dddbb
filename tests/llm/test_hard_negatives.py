"""Exact scores from remainders, and mined negatives against a brute-force search."""

import math

import numpy as np
import pytest

from textloom.llm.hard_negatives import (
    WIDTH,
    inner_products,
    mine_hard_negatives,
    moduli,
    remainders,
)

ROWS = "vec_id long, label int, embedding array<float>, anchor boolean, rank string, block int"


@pytest.mark.parametrize("width,size", [(1, 3), (64, 160), (700, 40_000), (64, 300_000_000)])
def test_scores_from_remainders_are_exact(width, size):
    draw = np.random.default_rng(width)
    a, b = (draw.integers(-size, size + 1, (n, width)) for n in (7, 11))
    primes = moduli(min(width, WIDTH), width * size ** 2)
    left, right = ([remainders(m.astype(float), p).astype(np.float32) for p in primes]
                   for m in (a, b))
    expected = a.astype(object) @ b.T.astype(object)
    assert (inner_products(left, right, primes) == expected).all()


def brute_force(rows, scale=256):
    vectors = {r[0]: (r[1], [math.floor(scale * float(np.float32(x))) for x in r[2]])
               for r in rows if r[1] is not None and r[2] is not None
               and all(x is not None and math.isfinite(x) for x in r[2])}
    found = set()
    for anchor in (r[0] for r in rows if r[3] and r[0] in vectors):
        label, own = vectors[anchor]
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i, other)
                        for i, (other, v) in vectors.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(i, -s) for s, i, other in ranked
                    if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            found |= {(anchor, positive, rank, i, -score, s)
                      for rank, (i, s) in enumerate(near[:5], 1)}
    return found


def test_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = []
    for i in range(5000):
        # Coarse components, so that many rows tie; some rows are copies.
        vector = [float(x) / 4 for x in draw.integers(-2, 4, 5)]
        rows.append((i, int(i % 3 if i % 11 else 1), vector, i % 250 == 0, "x", 1))
    rows += [(5001, None, [1.0] * 5, True, "x", 1), (5002, 1, None, True, "x", 1),
             (5003, 1, [1.0, None, 1.0, 1.0, 1.0], False, None, 1),
             (5004, 1, [math.nan] * 5, False, "x", 1), (5005, 1, [math.inf] * 5, True, "x", 1),
             (5006, 2, [3.0], True, "x", None), (5007, 2, [], True, "x", None)]
    # A repeated row counts once.
    frame = spark.createDataFrame(rows + rows[:500], ROWS)
    got = [tuple(r) for r in mine_hard_negatives(frame).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows)


def test_no_rows_and_too_large_scores(spark):
    empty = spark.createDataFrame([], ROWS)
    assert mine_hard_negatives(empty).count() == 0
    huge = spark.createDataFrame([(1, 1, [1e15], True, "", 0)], ROWS)
    with pytest.raises(ValueError):
        mine_hard_negatives(huge)
