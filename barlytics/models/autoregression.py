"""Next-bar model: a ridge vector autoregression on the previous L bars.

It maps the previous ``L`` scaled feature vectors (flattened, plus an
intercept) to the next bar's five features under squared loss, one model
per series.  It has the inputs, outputs and loss of a sequence network but
is linear; the fit uses the distributed normal equations of ``linear``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.arrays import let
from barlytics.models.linear import solve_ridge, sufficient_statistics
from barlytics.operators.ordering import join_series

N_FEATURES = 5
#: Place of the close among the features.
CLOSE = 3


def flat_input(x: Column) -> Column:
    """Intercept followed by the flattened window (oldest bar first)."""
    return F.concat(F.array(F.lit(1.0)), F.flatten(x))


def fit_next_bar(sequences: DataFrame, length: int, series: Sequence[str], ridge: float = 1e-3) -> DataFrame:
    """One model row per series from its ``train`` sequences: ``beta`` ((1 + 5L) x 5), ``n``, ``train_mse``."""
    p, k = 1 + N_FEATURES * length, N_FEATURES
    rows = sequences.where(F.col("split") == "train").select(*series, flat_input(F.col("x")).alias("xf"), "y")
    stats = sufficient_statistics(rows, series, p, k, x_col="xf", y_col="y")
    model = solve_ridge(stats, series, p, k, ridge)
    train_mse = F.aggregate("sse", F.lit(0.0), lambda a, v: a + v) / (F.col("n") * k)
    return model.withColumns({"length": F.lit(length), "train_mse": train_mse}).drop("sse")


def predict_next(beta: Column, window: Column, length: int) -> Column:
    """The next five features from a window of ``length`` vectors and a model's ``beta``."""
    p, k = 1 + N_FEATURES * length, N_FEATURES
    return let(flat_input(window), lambda xf: F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda j: F.aggregate(F.sequence(F.lit(0), F.lit(p - 1)), F.lit(0.0),
                              lambda acc, i: acc + beta[i * k + j] * xf[i])))


def score_next_bar(models: DataFrame, sequences: DataFrame, length: int, series: Sequence[str]) -> DataFrame:
    """Per series: number of test sequences and the mean squared one-step error
    over them and the five scaled features."""
    test = join_series(sequences.where(F.col("split") == "test"), models.select(*series, "beta"), series)
    pred = predict_next(F.col("beta"), F.col("x"), length)
    sq = F.aggregate(F.zip_with(pred, F.col("y"), lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                     lambda acc, v: acc + v) / N_FEATURES
    return test.withColumn("_sq", sq).groupBy(*series).agg(
        F.count(F.lit(1)).alias("test_sequences"), F.avg("_sq").alias("val_mse"))


def rolled_closes(sequences: DataFrame, length: int, steps: int, keys: Sequence[str]) -> DataFrame:
    """Roll every sequence forward ``steps`` bars and add up its squared errors of close, in scaled units.

    Needs ``x`` (the scaled window), ``beta`` and ``ahead`` (the scaled closes that
    followed, ``steps`` at most).  All sequences of a batch advance together.  Returns keys, step and the sum
    ``sse`` of each task's sequences.
    """
    keys, p = list(keys), 1 + N_FEATURES * length

    def roll(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            window = np.array([np.concatenate(x) for x in batch["x"]])
            beta = np.stack(batch["beta"].to_numpy()).reshape(-1, p, N_FEATURES)
            known = np.full((len(batch), steps), np.nan)
            for i, closes in enumerate(batch["ahead"]):
                known[i, :len(closes)] = closes
            errors = batch[keys].copy()
            for k in range(steps):
                following = beta[:, 0] + np.einsum("ni,nij->nj", window, beta[:, 1:])
                errors[k + 1] = (following[:, CLOSE] - known[:, k]) ** 2
                window = np.hstack([window[:, N_FEATURES:], following])
            long = errors.melt(keys, var_name="step", value_name="sse").dropna(subset=["sse"])
            yield long.groupby([*keys, "step"], as_index=False)["sse"].sum()

    schema = ", ".join(f"`{c}` {sequences.schema[c].dataType.simpleString()}" for c in keys)
    return sequences.select(*keys, "x", "beta", "ahead").mapInPandas(roll, f"{schema}, step int, sse double")
