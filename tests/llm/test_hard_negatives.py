"""Hard negatives against a plain search over all pairs, and exact scores of large numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain_search(rows, every):
    """All pairs, with Python's whole numbers."""
    usable = [(i, [math.floor(256 * float(x)) for x in v], c) for i, v, c, _ in rows if i is not None and c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for i, v, c in usable:
        if i % every:
            continue
        scored = sorted(((-score(v, w), j, d) for j, w, d in usable))
        for p, j, _ in [r for r in scored if r[2] == c and r[1] != i][:5]:
            fits = [r for r in scored if r[2] != c and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            found += [(i, j, k + 1, r[1], -p, -r[0]) for k, r in enumerate(fits)]
    return sorted(found)


def test_same_as_plain_search(spark, monkeypatch):
    monkeypatch.setattr(H, "SCORES_AT_ONCE", 100)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 8))
    rows = [(k, [float(np.float32(x)) for x in centres[k % 4] * draw.integers(1, 3) + draw.normal(size=8) * 0.6], int(k % 4), "x") for k in range(160)]
    rows += [(200 + k, rows[5][1], k % 3, "x") for k in range(30)]  # ties
    rows += [(500, None, 1, "x"), (501, [1.0, None], 1, "x"), (502, [float("nan")] * 8, 1, "x"), (503, [float("inf")] * 8, 1, "x"), (504, rows[0][1], None, "x"), (None, rows[0][1], 1, "x"), (505, [2.0, 1.0], 1, "x"), (510, [], 2, "x"), (507, [0.0] * 8, 2, "x")]
    found = H.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert found.columns == COLUMNS
    want = plain_search(rows, 10)
    assert len(want) > 100 and sorted(tuple(r) for r in found.collect()) == want


def test_blocks_meet_in_any_partition(spark):
    """Every block of rows meets every block of anchors, also when they are spread over many partitions."""
    draw = np.random.default_rng(5)
    rows = [(k, [float(np.float32(x)) for x in draw.normal(size=4) + 1], k % 3, "x") for k in range(200)]
    own = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    before = {name: spark.conf.get(name) for name in own}
    for name, value in own.items():
        spark.conf.set(name, value)
    try:
        found = sorted(tuple(r) for r in H.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == plain_search(rows, 10)


def test_empty_and_lonely_rows(spark):
    rows = spark.createDataFrame([(10, [1.0], 1, "x"), (11, [1.0], 2, "x")], SCHEMA)
    assert H.mine(rows, F.col("vec_id") == 10).count() == 0  # no positive
    assert H.mine(rows.filter("false"), F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        H.mine(spark.createDataFrame([(1, [1e12], 1, "x")], SCHEMA), F.lit(True)).count()


def test_scores_are_exact():
    draw = np.random.default_rng(4)
    for size, most in [(1, 10**9), (64, 300), (64, 10**8), (1000, 10**6)]:
        a, b = draw.integers(-most, most, (5, size)), draw.integers(-most, most, (7, size))
        bound = int(max((a * a).sum(axis=1).max(), (b * b).sum(axis=1).max()))
        primes = H.primes_for(size, bound)
        assert size * (primes[0] // 2) ** 2 <= H.EXACT
        assert (H.exact_scores(H.residues(a, primes), H.residues(b, primes), primes) == a @ b.T).all()
