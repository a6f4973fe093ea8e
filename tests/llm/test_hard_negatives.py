"""Hard negatives against exact inner products of Python integers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score long, id string"


def brute_force(rows, every, positives=5, negatives=5):
    usable = [
        (i, label, [math.floor(256 * x) for x in vector]) for i, label, vector, *_ in rows
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    anchors, out = {}, []
    for i, label, vector in usable:
        if i % every == 0:
            anchors[i] = min(anchors.get(i, (label, vector)), (label, vector))
    for anchor, (own, vector) in anchors.items():
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, label) for i, label, other in usable)
        same = [(s, i) for s, i, label in scored if label == own and i != anchor][:positives]
        for best, positive in same:
            near = [(s, i) for s, i, label in scored if label != own and 80 * -best <= 100 * -s <= 100 * -best][:negatives]
            out += [(anchor, positive, rank, i, -best, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def vectors(scale, seed):
    """Random vectors with ties, repeated rows, nulls and values that aren't finite."""
    draw = random.Random(seed)
    rows = [(i, draw.randrange(3), [draw.gauss(0.1, 0.3) * scale for _ in range(6)], 1, "clash") for i in range(300)]
    rows += [(300 + i, i % 3, rows[20][2], 1, "clash") for i in range(40)] + [rows[0], rows[7], rows[20]]
    odd = [None, [], [None] + [0.5] * 5, [math.nan] * 6, [math.inf] * 6, [0.3, 0.3], [0.0] * 6]
    return rows + [(400 + i, 1, v, None, None) for i, v in enumerate(odd)] + [(None, 1, [0.1] * 6, 1, ""), (500, None, [0.1] * 6, 1, "")]


@pytest.mark.parametrize(("scale", "seed"), [(1, 1), (1, 2), (3e5, 3)])
def test_equals_brute_force(spark, monkeypatch, scale, seed):
    rows = vectors(scale, seed)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 20)


def test_exact_up_to_the_bound():
    rng = np.random.default_rng(3)
    for size in (1, 200, 30_000, 40_000_000):
        left, right = rng.integers(-size, size + 1, (2, 50, 70))
        left[0], right[0], right[1] = size, size, -size
        product = hard_negatives.ExactProduct.within(70 * size * size, 70)
        exact = left.astype(object) @ right.astype(object).T
        assert (product.scores(product.remainders(left), product.remainders(right)) == exact).all()


def test_scores_beyond_64_bits_are_refused(spark):
    rows = spark.createDataFrame([(0, 1, [1e300], 1, "")], SCHEMA)
    with pytest.raises(ValueError, match="exactly"):
        hard_negatives.mine(rows, F.col("vec_id") % 20 == 0)


def test_no_vectors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []
