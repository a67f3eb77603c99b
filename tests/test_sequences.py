"""Sequences, scaling, grids and roll-outs against brute-force versions and worked examples."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from barlytics.models.autoregression import fit_next_bar, predict_next
from barlytics.operators import features as feat
from barlytics.operators.ordering import holdout_split
from barlytics.plans.sequences import backtest_rollout

COLS = "feed string, symbol string, time timestamp, open double, high double, low double, close double, volume double"
T0 = dt.datetime(2024, 1, 3, 0, 0)  # a Wednesday


def bars(spark, closes, symbol="S", start=T0, volume=None):
    rows = []
    for i, c in enumerate(closes):
        v = None if volume is None else volume[i]
        rows.append(("f", symbol, start + dt.timedelta(minutes=5 * i), c - 1, c + 1, c - 2, float(c), v))
    return spark.createDataFrame(rows, COLS)


def test_sliding_sequences_example_and_brute_force(spark):
    closes = [float(10 + i) for i in range(23)]
    df = bars(spark, closes, volume=[None if i % 4 == 0 else float(i) for i in range(23)])
    seq = feat.sliding_sequences(df.repartition(3), length=3, train=0.9).orderBy("time").collect()
    assert len(seq) == 20
    assert [r.split for r in seq].count("train") == 18
    assert [r.seq_index for r in seq] == list(range(1, 21))
    rows = df.orderBy("time").collect()
    vec = [[r.open, r.high, r.low, r.close, r.volume or 0.0] for r in rows]
    for r in seq:
        i = r.seq_index + 2
        assert r.y == vec[i]
        assert r.x == vec[i - 3:i]


def test_minmax_example_and_round_trip(spark):
    df = bars(spark, [10.0, 15.0, 20.0], volume=[7.0, 7.0, 7.0])
    stats = feat.minmax_stats(df, train=1.0)
    scaled = feat.minmax_scale(df, stats).orderBy("time").collect()
    assert [r.close_s for r in scaled] == [0.0, 0.5, 1.0]
    assert [r.volume_s for r in scaled] == [0.0, 0.0, 0.0]
    back = feat.minmax_inverse(feat.minmax_scale(df, stats), stats).orderBy("time").collect()
    assert [r.close for r in back] == [10.0, 15.0, 20.0]
    one = bars(spark, [5.0], symbol="T")
    assert feat.minmax_scale(one, feat.minmax_stats(one)).count() == 0


def test_recursive_mean_rule_example(spark):
    df = bars(spark, [10.0, 12.0], volume=[1.0, 3.0])
    windows = feat.latest_windows(df, 2)
    out = feat.recursive_rollout(windows, 3, feat.mean_next_rule).orderBy("step").collect()
    assert [r.pred[3] for r in out] == [11.0, 11.5, 11.25]


def test_future_grid_and_positional_pairs(spark):
    closes = [100.0 + i for i in range(150)]
    df = bars(spark, closes)
    grid = feat.future_grid(df, holdout=100, horizon_minutes=600, step_minutes=5)
    assert grid.where("is_future").count() == 120
    assert grid.where("not is_future").count() == 50
    held = holdout_split(df, 100).where("split = 'test'")
    pairs = feat.attach_actuals_by_position(grid, held, 100).orderBy("grid_time").collect()
    assert len(pairs) == 100
    first_future = grid.where("is_future").agg(F.min("time")).first()[0]
    assert pairs[0].grid_time == first_future + dt.timedelta(minutes=5 * 20)
    assert pairs[0].actual_time == held.agg(F.min("time")).first()[0]


def test_weekend_steps_are_dropped(spark):
    friday = dt.datetime(2024, 1, 5, 20, 0)
    df = bars(spark, [1.0, 2.0, 3.0], start=friday)
    grid = feat.future_grid(df, holdout=1, horizon_minutes=600, step_minutes=5).where("is_future")
    assert grid.where(F.weekday("time") >= 5).count() == 0
    assert grid.count() < 120


def test_next_bar_model_recovers_planted_rule_and_rollout_matches_numpy(spark):
    rng = np.random.default_rng(11)
    n, length = 600, 2
    x = np.zeros((n, 5))
    for t in range(1, n):
        x[t] = 0.1 + 0.8 * x[t - 1] + rng.normal(scale=0.05, size=5)
    rows = [("f", "S", T0 + dt.timedelta(minutes=5 * t), *x[t].tolist()) for t in range(n)]
    df = spark.createDataFrame(rows, COLS)
    seqs = feat.sliding_sequences(df, length, 0.9)
    model = fit_next_bar(seqs, length, ["feed", "symbol"], ridge=1e-9).first()
    beta = np.array(model.beta).reshape(1 + 5 * length, 5)
    # brute force: ordinary least squares on the same training samples
    samples = n - length
    n_train = int(np.floor(0.9 * samples))
    design = np.array([np.concatenate([[1.0], x[t - length:t].ravel()]) for t in range(length, length + n_train)])
    target = x[length:length + n_train]
    assert np.allclose(beta, np.linalg.lstsq(design, target, rcond=None)[0], atol=1e-6)
    # the planted rule: the newest input bar (last block of five) carries about 0.8
    lag1 = beta[1 + 5 * (length - 1):, :]
    assert np.allclose(np.diag(lag1), 0.8, atol=0.15)
    windows = feat.latest_windows(df, length).crossJoin(spark.createDataFrame([(model.beta,)], "beta array<double>"))
    out = feat.recursive_rollout(windows, 4, lambda w: predict_next(F.col("beta"), w, length)).orderBy("step").collect()
    w = [list(v) for v in x[-length:]]
    for r in out:
        nxt = (np.concatenate([[1.0], np.ravel(w)]) @ beta).tolist()
        assert np.allclose(r.pred, nxt, atol=1e-9)
        w = w[1:] + [nxt]


def test_rollout_backtest_against_a_plain_loop(spark):
    """A series that follows its last three bars exactly is forecast exactly; naive errors match a loop."""
    n, length, steps = 80, 3, 4
    close = [10 + 5 * math.sin(0.7 * i) for i in range(n)]
    start = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    rows = [("f", s, start + dt.timedelta(minutes=5 * i), c, c + 1, c - 1, c, 0.0) for s, m in (("S", n), ("short", 3)) for i, c in enumerate(close[:m])]
    bars = spark.createDataFrame(rows, "feed string, symbol string, time timestamp, open double, high double, low double, close double, volume double")
    found = backtest_rollout(bars, length, steps, ridge=1e-9).collect()
    assert {(r.symbol, r.scaling, r.step) for r in found} == {("S", s, k) for s in ("train", "all") for k in range(1, steps + 1)}
    first = length + int(0.9 * (n - length))
    for r in found:
        errors = [(close[i + r.step - 1] - close[i - 1]) ** 2 for i in range(first, n) if i + r.step - 1 < n]
        assert r.n == len(errors) and np.isclose(r.mse_naive, np.mean(errors)) and r.mse_close < 1e-6
    assert len({(r.step, r.n, r.mse_naive) for r in found}) == steps


def test_one_pass_makes_sequences(spark):
    bars = spark.range(3).selectExpr("'f' feed", "'s' symbol", "timestamp_seconds(id) time", "1D open", "1D high", "1D low", "1D close", "1D volume")
    plan = feat.sliding_sequences(bars, 2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1


def test_bars_are_not_sorted_to_meet_their_series(spark):
    rows = spark.range(3).selectExpr("'f' feed", "string(id) symbol", "timestamp_seconds(id) time", "1D open", "1D high", "1D low", "1D close", "1D volume")
    for df in (feat.future_grid(rows), feat.minmax_scale(rows, feat.minmax_stats(rows))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
