"""Hard negatives against comparing every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from barlytics.llm import hard_negatives as module
from barlytics.llm.hard_negatives import cells_by_bound, mine_hard_negatives


def expected(rows, positives=5, negatives=10):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, v in rows:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows)
        for s, p, _ in [r for r in scored if r[2] == label and r[1] != a][:positives]:
            held = [(t, i) for t, i, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i) in enumerate(held, 1)}
    return out


def mine(df):
    return {tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()}


def test_against_every_pair(spark, monkeypatch):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(6, 9))
    rows = [(i, (middles[i % 6] + rng.normal(size=9) * (0.05 if i % 2 else 1.0)).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    rows += [(i + 400, rows[1][1], i % 3) for i in range(150)]  # one vector, many times
    rows += [(600, None, 1), (610, [1.0] * 9, None), (620, [None] * 9, 1), (630, [float("nan")] * 9, 1), (640, [], 1), (650, [3.0, 1.0], 1),
             (660, [0.0] * 9, 2), (670, [900.5] * 9, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    right = expected(rows)
    assert mine(df) == right and len(right) > 1000
    # More and smaller blocks give the same.
    for name, value in {"BLOCK_ROWS": 90, "BLOCK_ANCHORS": 20, "TOGETHER": 7}.items():
        monkeypatch.setattr(module, name, value)
    assert mine(df) == right


def test_cells_come_by_bound_and_once():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=5), rng.normal(size=7)
    bounds, cells = zip(*cells_by_bound(a, b))
    assert list(bounds) == sorted(bounds, reverse=True) and sorted(cells) == list(range(35))


def test_empty_and_one_sided(spark):
    df = spark.createDataFrame([(0, [1.0, 0.5], 1, "x"), (1, [1.0, 0.4], 1, "y")], "vec_id long, embedding array<float>, label int, score string")
    assert mine(df) == mine(df.limit(0)) == mine(df.where("vec_id = 1")) == set()
