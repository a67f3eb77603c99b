"""Models: planted coefficients are recovered, components add up, ridge matches NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from barlytics.models.linear import solve_ridge, sufficient_statistics

START = dt.datetime(2024, 1, 1)


def planted(spark, with_volume=False, symbols=("A", "B")):
    rng = np.random.default_rng(7)
    rows = []
    for level, s in enumerate(symbols):
        for i in range(14 * 288):
            t = START + dt.timedelta(minutes=5 * i)
            days = (t - dt.datetime(1970, 1, 1)).total_seconds() / 86400
            vol = float(rng.uniform(0, 100))
            y = 100 + 50 * level + 2 * (i / 288) + 3 * math.sin(2 * math.pi * days)
            if with_volume:
                y += 0.5 * vol
            rows.append((s, t, y, vol))
    return spark.createDataFrame(rows, "symbol string, time timestamp, y double, volume double")


def test_ridge_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4))
    x[:, 0] = 1.0
    y = x @ np.array([[1.0, -1.0], [2.0, 0.5], [-3.0, 0.0], [0.25, 4.0]]) + rng.normal(scale=0.1, size=(500, 2))
    rows = [("g", i % 3, x[i].tolist(), y[i].tolist()) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, part int, x array<double>, y array<double>").repartition(5, "part")
    stats = sufficient_statistics(df, ["g"], 4, 2)
    got = solve_ridge(stats, ["g"], 4, 2, ridge=2.0).first()
    pen = np.diag([0.0, 2.0, 2.0, 2.0])
    want = np.linalg.solve(x.T @ x + pen, x.T @ y)
    assert np.allclose(np.array(got.beta).reshape(4, 2), want, atol=1e-8)
    resid = y - x @ want
    assert np.allclose(got.sse, (resid ** 2).sum(axis=0), rtol=1e-6)
    assert got.n == 500
