"""Hard negatives against scores of all rows for all anchors, on small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, slot string, score string"


def brute_force(rows):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y, *_ in rows
              if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, u, label in usable:
        if a % 5:
            continue
        scored = sorted((-sum(x * z for x, z in zip(u, v)), i, y) for i, v, y in usable if i != a)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            close = [(i, -s) for s, i, y in scored if y != label and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, positive, rank + 1, i, -p, s) for rank, (i, s) in enumerate(close[:3])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Tight groups of vectors, copies, vectors of odd lengths, and unusable ones."""
    pick = random.Random(2)
    centres = [[pick.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    out = [(i, [x + pick.gauss(0, 0.2) for x in centres[i % 6]], pick.randrange(3), "a", "b") for i in range(400)]
    out += [(1000 + i, centres[0], i % 3, "a", "b") for i in range(20)]
    out += [(2000, [0.0] * 8, 1, None, None), (2005, [], 1, None, None), (2010, [1.0, 2.0], 2, None, None), (2015, [1.0] * 8, 9, None, None)]
    odd = [None, [None] * 8, [math.nan] * 8, [math.inf] + [1.0] * 7]
    return out + [(3000 + 5 * i, v, 1, None, None) for i, v in enumerate(odd)] + [(3100, centres[1], None, None, None), (None, centres[1], 1, None, None)]


def found(spark, rows):
    result = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    return sorted(map(tuple, result.collect()))


def test_negatives_match_brute_force(spark, rows):
    expected = brute_force(rows)
    assert len(expected) > 500 and found(spark, rows) == expected


def test_blocks_and_chunks_give_the_same_negatives(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 30)
    assert found(spark, rows) == brute_force(rows)


def test_exact_scores_of_long_vectors(spark, rows):
    long = [(i, v and [None if x is None else x * 50_000 for x in v], *rest) for i, v, *rest in rows]
    assert found(spark, long) == brute_force(long)


def test_bounds_spare_scores_of_close_anchors(rows):
    pick = np.random.default_rng(4)
    points = np.repeat(pick.normal(0, 1000, (10, 16)), 20, 0) + pick.normal(0, 10, (200, 16))
    anchors = negatives.Anchors(np.arange(200), np.zeros(200), points.astype(np.int64))
    vectors, scored = pick.normal(0, 1000, (500, 16)).round(), 0
    for i, at, scores in anchors.scores(vectors, lambda i, low, high: high >= 6_000_000):
        exact = vectors @ anchors.points[i]
        assert set(np.flatnonzero(exact >= 6_000_000)) <= set(at) and (scores == exact[at]).all()
        scored += len(at)
    assert scored < 0.5 * 200 * 500


def test_no_rows_or_anchors(spark):
    assert found(spark, []) == [] == found(spark, [(1, [1.0], 1, None, None)]) == found(spark, [(5, [1.0], 1, None, None)])
