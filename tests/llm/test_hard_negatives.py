"""Exact scores and hard negatives against plain integer arithmetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuetrail.llm.hard_negatives import exact_scores, mine_hard_negatives

VECTORS = "vec_id long, label int, embedding array<float>"


@pytest.mark.parametrize("size, width", [(3, 5), (300, 64), (500_000, 200), (20_000_000, 130)])
def test_scores_are_exact(size, width):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-size, size + 1, (9, width)), rng.integers(-size, size + 1, (14, width))
    a[0], b[0], b[1] = size, size, -size  # the largest and smallest scores
    want = [[sum(x * y for x, y in zip(u, v)) for v in b.tolist()] for u in a.tolist()]
    assert exact_scores(a.astype(float), b.astype(float)).tolist() == want


def test_scores_too_large_for_a_long_fail():
    with pytest.raises(ValueError, match="too long"):
        exact_scores(np.full((1, 2), 1e12), np.full((1, 2), 1e12))


def _mined(rows, every):
    usable = [
        (i, label, [math.floor(256 * x) for x in vector])
        for i, label, vector in rows
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        best_first = sorted((-dot(vector, v), i, other) for i, other, v in usable if i != anchor)
        for less, positive, _ in [x for x in best_first if x[2] == label][:5]:
            fits = [(i, -s) for s, i, other in best_first if other != label and -80 * less <= -100 * s <= -100 * less]
            found += [(anchor, positive, k + 1, i, -less, s) for k, (i, s) in enumerate(fits[:5])]
    return found


def test_mined_rows_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 12))
    vectors = np.float32(centres[rng.integers(0, 4, 400)] + rng.normal(scale=0.3, size=(400, 12))).tolist()
    vectors[100:200] = [vectors[0]] * 100  # many rows of one vector, under all labels
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(vectors)]
    rows += [
        (400, 1, None), (500, None, vectors[1]), (None, 1, vectors[2]), (600, 1, [1.0, None]), (700, 1, []),
        (800, 1, [float("nan")] * 12), (900, 1, [float("inf")] * 12), (1000, 9, vectors[3]), (1001, 1, vectors[4][:5]),
    ]
    table = spark.createDataFrame(rows, VECTORS).withColumn("anchor", F.lit("x")).withColumn("part", F.lit(None))
    found = mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    want = _mined(rows, 20)
    assert len(want) > 200
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_empty_and_single_row_tables(spark):
    one = spark.createDataFrame([(0, 1, [0.5])], VECTORS)
    for table in (one, one.limit(0)):
        assert mine_hard_negatives(table, F.col("vec_id") % 100 == 0).count() == 0
