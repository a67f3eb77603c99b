"""Forecast jobs: cascades, the conditional close, the daily close, and their tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.config import table_path
from barlytics.models import cascade as cm
from barlytics.models.additive import DAILY, WEEKLY, YEARLY, AdditiveSpec, fit_additive, predict_additive
from barlytics.models.additive import forecast_components as components
from barlytics.models.next_session import forecast_next_session, session_features
from barlytics.operators.filters import time_range
from barlytics.operators.metrics import score
from barlytics.operators.ordering import holdout_split, join_series
from barlytics.plans.landing import CLEAN_LIVE_BARS_5M_SQL, clean_bars_5m, clean_daily_prices, clean_live_bars_5m
from barlytics.sources.tables import keyed_append, overwrite_table

SERIES = ["feed", "symbol"]
FORECAST_COLUMNS = SERIES + ["time", "time_local", "yhat", "yhat_lower", "yhat_upper", "y"]

#: Fixed as-of time of the example forecasts; the wall clock is never read.
AS_OF = dt.datetime(2024, 10, 23, 14, 30)
#: Weights of the blended forecast.
BLEND_WEIGHTS = {"day": 0.5, "month": 0.3, "quarter": 0.2}


def _run_cascade(spark: SparkSession, source_dir: str, out_dir, preset_name: str, as_of: dt.datetime,
                 publish: bool) -> DataFrame:
    """Fit, write and score one cascade preset; optionally publish the current hour.

    The forecast is written once and read back, so scoring and publishing
    reuse it instead of fitting again.
    """
    preset = cm.PRESETS[preset_name]
    result = cm.cascade_forecast(clean_bars_5m(spark, source_dir, out_dir), as_of, preset)
    forecast = overwrite_table(result.forecast, table_path(spark, source_dir, f"cascade_{preset_name}", out_dir))
    result.release()
    overwrite_table(cm.held_out_scores(forecast), table_path(spark, source_dir, f"cascade_{preset_name}_scores", out_dir))
    if publish:
        publish_hour(forecast.select(*FORECAST_COLUMNS), as_of,
                     table_path(spark, source_dir, f"published_{preset_name}", out_dir))
    return forecast.select(*FORECAST_COLUMNS)


def publish_hour(forecast: DataFrame, as_of: dt.datetime, path: str) -> DataFrame:
    """Append the forecasts of the hour of ``as_of`` by key; a rerun adds nothing."""
    return keyed_append(cm.current_hour(forecast, as_of), path, SERIES + ["time"])


def cascade_forecast_day(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    """Next ten hours of 5-minute closes from one day of history; publishes the current hour."""
    return _run_cascade(spark, source_dir, out_dir, "day", as_of, True)


def cascade_forecast_two_day(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             as_of: dt.datetime = AS_OF) -> DataFrame:
    """The cascade from two days of history without hour 16 UTC in the close grid; not published."""
    return _run_cascade(spark, source_dir, out_dir, "two_day", as_of, False)


def cascade_forecast_month(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           as_of: dt.datetime = AS_OF) -> DataFrame:
    """The cascade from one month of history with weekly seasonality; publishes the current hour."""
    return _run_cascade(spark, source_dir, out_dir, "month", as_of, True)


def cascade_forecast_quarter(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             as_of: dt.datetime = AS_OF) -> DataFrame:
    """The cascade from three months of history with weekly seasonality; publishes the current hour."""
    return _run_cascade(spark, source_dir, out_dir, "quarter", as_of, True)


def publish_current_hour(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    """The published day-forecast table after appending the current hour (idempotent)."""
    forecast = _run_cascade(spark, source_dir, out_dir, "day", as_of, False)
    return publish_hour(forecast, as_of, table_path(spark, source_dir, "published_day", out_dir)) \
        .select(*FORECAST_COLUMNS)


def _month_cascade(spark: SparkSession, source_dir: str, out_dir, as_of: dt.datetime) -> cm.CascadeResult:
    return cm.cascade_forecast(clean_bars_5m(spark, source_dir, out_dir), as_of, cm.PRESETS["month"])


def _saved(cascade: cm.CascadeResult, df: DataFrame, path: str) -> DataFrame:
    """Write a table of the cascade and free what the cascade holds in memory."""
    try:
        return overwrite_table(df, path)
    finally:
        cascade.release()


def fit_additive_models(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        as_of: dt.datetime = AS_OF) -> DataFrame:
    """Model rows of the month cascade: open, high and low per series, then close with regressors."""
    r = _month_cascade(spark, source_dir, out_dir, as_of)
    cols = SERIES + ["target", "n", "t0", "t1", "y_mean", "y_std", "sigma", "beta"]
    close = r.close_model.withColumn("target", F.lit("close"))
    models = r.driver_models.select(*cols).unionByName(close.select(*cols))
    return _saved(r, models, table_path(spark, source_dir, "additive_models_month", out_dir))


def prediction_intervals(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    """Open, high and low forecasts of the month cascade with 80% bounds from each model's spread."""
    r = _month_cascade(spark, source_dir, out_dir, as_of)
    bounds = r.driver_forecasts.select(*SERIES, "target", "time", "yhat", "yhat_lower", "yhat_upper")
    return _saved(r, bounds, table_path(spark, source_dir, "driver_forecasts_month", out_dir))


def merge_forecasts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                    as_of: dt.datetime = AS_OF) -> DataFrame:
    """Open, high and low forecasts of the month cascade aligned on the times all three share."""
    r = _month_cascade(spark, source_dir, out_dir, as_of)
    return _saved(r, r.merged_drivers, table_path(spark, source_dir, "merged_forecasts_month", out_dir))


def forecast_components(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        as_of: dt.datetime = AS_OF) -> DataFrame:
    """The month cascade's driver forecasts split into trend and seasonal parts."""
    preset = cm.PRESETS["month"]
    r = _month_cascade(spark, source_dir, out_dir, as_of)
    grid = r.driver_forecasts.select(*SERIES, "target", "time")
    parts = components(r.driver_models, grid, SERIES + ["target"], cm.driver_spec(preset))
    parts = parts.select(*SERIES, "target", "time", "trend", "seasonal", "regressors", "yhat")
    return _saved(r, parts, table_path(spark, source_dir, "forecast_components_month", out_dir))


def blend_forecasts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                    as_of: dt.datetime = AS_OF, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted mean of the day, month and quarter close forecasts per series and time."""
    weights = weights or BLEND_WEIGHTS
    parts = {name: _run_cascade(spark, source_dir, out_dir, name, as_of, False) for name in weights}
    return cm.blend(parts, weights)


def cascade_backtest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors of the day cascade as of every past weekday, beside those of known inputs and of the last close."""
    return cm.backtest(clean_bars_5m(spark, source_dir, out_dir), cm.PRESETS["day"])


def weighted_blend_scores(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          as_of: dt.datetime = AS_OF) -> DataFrame:
    """Scores of all weightings of the live series' day, month and quarter forecasts.

    Each series' best blend for the hour of ``as_of`` is added to the blended forecast
    table by key, so a rerun publishes nothing twice.
    """
    bars = clean_live_bars_5m(spark, source_dir, out_dir)
    forecasts = {}
    for name in ("day", "month", "quarter"):
        cascade = cm.cascade_forecast(bars, as_of, cm.PRESETS[name])
        forecasts[name] = _saved(cascade, cascade.forecast, table_path(spark, source_dir, f"live_cascade_{name}", out_dir))
    held = forecasts["day"].where("held_out").select(*SERIES, "time", "y")
    scores = overwrite_table(cm.blend_scores(forecasts, held), table_path(spark, source_dir, "blend_scores", out_dir))
    ahead = {name: cm.current_hour(forecast, as_of) for name, forecast in forecasts.items()}
    best = scores.where("best").select(*SERIES, *[f"{name}_pct" for name in forecasts])
    keyed_append(cm.blend_by_weights(ahead, best), table_path(spark, source_dir, "published_blend", out_dir), [*SERIES, "time"])
    return scores


#: History range and settings of the conditional close model.
CONDITIONAL_START = dt.datetime(2024, 9, 1)
CONDITIONAL_END = dt.datetime(2024, 10, 18)


def conditional_close_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               start: dt.datetime = CONDITIONAL_START, end: dt.datetime = CONDITIONAL_END,
                               holdout: int = 100, within_minutes: int = 560) -> DataFrame:
    """Close of held-out bars predicted from their known open, high and low.

    The model (trend, daily seasonality, open/high/low regressors) is fitted
    on the bars before the ``holdout`` latest of each series; held-out bars
    up to ``within_minutes`` after the last training bar are predicted.
    Scores per series go to the conditional score table.
    """
    spec = AdditiveSpec(seasonalities=(DAILY,), regressors=("open", "high", "low"))
    bars = time_range(clean_bars_5m(spark, source_dir, out_dir), start, end, "neither") \
        .select(*SERIES, "time", "open", "high", "low", "close")
    split = holdout_split(bars, holdout)
    train = split.where(F.col("split") == "train")
    model = fit_additive(train.withColumn("y", F.col("close")), SERIES, spec)
    last = train.groupBy(*SERIES).agg(F.max("time").alias("_last"))
    test = join_series(split.where(F.col("split") == "test"), last).where(
        F.col("time") <= F.col("_last") + F.make_dt_interval(mins=F.lit(within_minutes)))
    pred = predict_additive(model, test, SERIES, spec).select(
        *SERIES, "time", "yhat", "yhat_lower", "yhat_upper", F.col("close").alias("y"))
    out = overwrite_table(pred, table_path(spark, source_dir, "conditional_close", out_dir))
    overwrite_table(score(out, SERIES), table_path(spark, source_dir, "conditional_close_scores", out_dir))
    return out


def daily_volume_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          holdout: int = 30, days: int = 30) -> DataFrame:
    """Each ticker's daily close ``days`` calendar days ahead (weekdays) with volume as a regressor.

    Future volume is unknown and taken as 0; on training dates the known
    volume is used.  Scores per ticker go to the daily score table.
    """
    spec = AdditiveSpec(seasonalities=(WEEKLY, YEARLY), regressors=("volume",))
    daily = clean_daily_prices(spark, source_dir, out_dir).where(F.col("close").isNotNull()).select(
        "ticker", F.col("date").cast("timestamp").alias("time"), "date", "close",
        F.coalesce(F.col("volume").cast("double"), F.lit(0.0)).alias("volume"))
    split = holdout_split(daily, holdout, ["ticker"])
    train = split.where(F.col("split") == "train")
    model = fit_additive(train.withColumn("y", F.col("close")), ["ticker"], spec)
    last = train.groupBy("ticker").agg(F.max("date").alias("_last"))
    future = last.select("ticker", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", days))).alias("date"))
    future = future.where(F.weekday("date") < 5).select(
        "ticker", "date", F.col("date").cast("timestamp").alias("time"), F.lit(0.0).alias("volume"))
    grid = train.select("ticker", "date", "time", "volume").unionByName(future)
    pred = predict_additive(model, grid, ["ticker"], spec)
    actual = daily.select("ticker", "date", F.col("close").alias("y"))
    out = pred.join(actual, ["ticker", "date"], "left").select(
        "ticker", "date", "yhat", "yhat_lower", "yhat_upper", "y")
    out = overwrite_table(out, table_path(spark, source_dir, "daily_close_forecast", out_dir))
    held = split.where(F.col("split") == "test").select("ticker", "date")
    overwrite_table(score(out.join(held, ["ticker", "date"]), ["ticker"]),
                    table_path(spark, source_dir, "daily_close_forecast_scores", out_dir))
    return out


def next_session_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the next trading session of each live series; test sessions are scored per series and price.

    The forecasts are written first, so that scoring them fits no model again.
    """
    sessions = session_features(clean_live_bars_5m(spark, source_dir, out_dir))
    forecast = overwrite_table(forecast_next_session(sessions), table_path(spark, source_dir, "next_sessions", out_dir))
    prices = F.inline(F.array(*[F.struct(F.lit(p).alias("price"), F.col(f"next_{p}").alias("y"), F.col(f"forecast_{p}").alias("yhat"))
                                for p in ("open", "high", "low", "close")]))
    tested = forecast.where("split = 'test'").select(*SERIES, prices)
    overwrite_table(score(tested, [*SERIES, "price"]), table_path(spark, source_dir, "next_session_scores", out_dir))
    return forecast


# Reference SQL (DuckDB dialect) for the tests.

#: What the next-session forecast learns from: each session's moves, late volume, successor and split.
NEXT_SESSION_FEATURES_SQL = f"""
WITH bars AS (
  SELECT *, avg(volume) OVER (PARTITION BY feed, symbol ORDER BY time RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW) AS late,
         clock >= '22:00' OR clock < '07:00' AS asia, clock >= '13:00' AND clock < '20:00' AS us
  FROM ({CLEAN_LIVE_BARS_5M_SQL})
), sessions AS (
  SELECT feed, symbol, trade_date, arg_min(open, time) AS o, max(high) AS h, min(low) AS l, arg_max(close, time) AS c,
         round(arg_max(close, time) FILTER (WHERE asia) - arg_min(open, time) FILTER (WHERE asia), 3) AS asia_delta,
         round(arg_max(close, time) FILTER (WHERE us) - arg_min(open, time) FILTER (WHERE us), 3) AS us_delta,
         avg(close - open) AS avg_delta, arg_max_null(late, time) AS avg_volume
  FROM bars GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY feed, symbol) - 1 AS followed
  FROM sessions WINDOW w AS (PARTITION BY feed, symbol ORDER BY trade_date)
)
SELECT feed, symbol, trade_date, CASE WHEN place > followed THEN 'next' WHEN place <= followed * 9 // 10 THEN 'train' ELSE 'test' END AS split,
       c AS day_close, asia_delta, us_delta, round(c - o, 3) AS delta, round(lag(c - o) OVER w, 3) AS prev_delta, avg_delta, avg_volume,
       lead(o) OVER w AS next_open, lead(h) OVER w AS next_high, lead(l) OVER w AS next_low, lead(c) OVER w AS next_close
FROM placed WINDOW w AS (PARTITION BY feed, symbol ORDER BY trade_date)
"""
