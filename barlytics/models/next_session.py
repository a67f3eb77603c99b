"""Forecast of a series' next trading session from what is known when a session ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.prices import rnd
from barlytics.models.linear import dot, solve_ridge, sufficient_statistics
from barlytics.operators.bars import last_hour_avg_volume
from barlytics.operators.sessions import REGIONS, SERIES, SESSION, previous_session, session_aggregates, window_move

PRICES = ["open", "high", "low", "close"]
MOVES = ["asia_delta", "us_delta", "delta", "prev_delta", "avg_delta"]


def session_features(bars: DataFrame) -> DataFrame:
    """One row per session: its moves and late volume, the prices of the next session, and its split.

    Of the sessions that have a next one, the earliest nine tenths are ``train`` and the
    others ``test``; a series' latest session is ``next``.
    """
    moves = [window_move(*REGIONS[region], region)[0] for region in ("asia", "us")]
    sessions = last_hour_avg_volume(bars).groupBy(*SESSION).agg(
        *session_aggregates(), *moves, F.avg(F.col("close") - F.col("open")).alias("avg_delta"), F.max_by("avg_volume", "time").alias("avg_volume"))
    sessions = previous_session(sessions.withColumn("delta", rnd(F.col("day_close") - F.col("day_open"), 3)), ["delta"], ["prev_delta"])
    series = Window.partitionBy(*SERIES)
    by_day = series.orderBy("trade_date")
    followed = F.count("*").over(series) - 1
    place = F.row_number().over(by_day)
    split = F.when(place > followed, "next").when(10 * place <= 9 * followed, "train").otherwise("test")
    return sessions.select(*SESSION, split.alias("split"), "day_close", *MOVES, "avg_volume",
                           *[F.lead(f"day_{p}").over(by_day).alias(f"next_{p}") for p in PRICES])


def forecast_next_session(sessions: DataFrame, ridge: float = 1.0) -> DataFrame:
    """Add the forecast open, high, low and close of the session after each one that isn't in ``train``.

    Each series has a linear model of its own.  Inputs and targets are percentages of the session's
    close, so that one penalty suits all price levels; an unknown move counts as none and an unknown
    volume as the series' usual one.  Series without ``train`` rows have no forecasts.
    """
    learned = F.col("split") == "train"
    volume = F.ln(F.greatest("avg_volume", F.lit(0.0)) + 1)
    usual = sessions.where(learned & F.col("avg_volume").isNotNull()).groupBy(*SERIES).agg(F.avg(volume).alias("usual"))
    inputs = [F.coalesce(100 * F.col(c) / F.col("day_close"), F.lit(0.0)) for c in MOVES]
    volume = F.when(F.col("avg_volume").isNotNull(), volume - F.col("usual"))
    rows = sessions.join(usual, SERIES, "left").withColumn("x", F.array(F.lit(1.0), *inputs, F.coalesce(volume, F.lit(0.0)))).drop("usual")

    targets = F.array(*[100 * (F.col(f"next_{p}") / F.col("day_close") - 1) for p in PRICES])
    width, count = 2 + len(MOVES), len(PRICES)
    stats = sufficient_statistics(rows.where(learned).withColumn("y", targets), SERIES, width, count)
    models = solve_ridge(stats, SERIES, width, count, ridge).select(*SERIES, "beta")
    rows = rows.join(models, SERIES, "left")
    expected = {p: F.when(~learned, F.col("day_close") * (1 + dot(F.col("x"), F.array(*[F.col("beta")[i * count + k] for i in range(width)])) / 100))
                for k, p in enumerate(PRICES)}
    rows = rows.withColumns({f"forecast_{p}": value for p, value in expected.items()})
    every = [f"forecast_{p}" for p in PRICES]
    return rows.withColumns({"forecast_high": F.greatest(*every), "forecast_low": F.least(*every)}).drop("x", "beta")
