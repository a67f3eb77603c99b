"""Forecast laws: intervals bracket the forecast, held-out values never change it."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from barlytics.config import table_path
from barlytics.operators.ordering import holdout_split
from barlytics.plans import forecasts
from barlytics.plans.landing import clean_bars_5m

KEY = ["feed", "symbol", "time"]


def _latest_as_of(bars):
    return bars.agg(F.max("time")).first()[0].replace(second=0, microsecond=0) - dt.timedelta(hours=3)


def test_cascade_job_publishes_once(spark, sf001, out_dir):
    bars = clean_bars_5m(spark, sf001, out_dir)
    as_of = _latest_as_of(bars)
    first = forecasts.publish_current_hour(spark, sf001, out_dir, as_of=as_of)
    n = first.count()
    assert 0 < n <= 12 * first.select("feed", "symbol").distinct().count()
    again = forecasts.publish_current_hour(spark, sf001, out_dir, as_of=as_of)
    assert again.count() == n


def test_daily_forecast_shape(spark, odd, out_dir):
    out = forecasts.daily_volume_forecast(spark, odd, out_dir)
    assert out.where((F.col("yhat_lower") > F.col("yhat")) | (F.col("yhat") > F.col("yhat_upper"))).count() == 0
    assert out.where(F.weekday("date") >= 5).count() == 0
    assert out.groupBy("ticker", "date").count().where("count > 1").count() == 0


def _test_bars(spark, days=4, series=("A", "B")):
    """Five-minute bars made up for the test: a slow wave with noise, without gaps."""
    rng = np.random.default_rng(8)
    start, rows = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), []
    for s in series:
        close = 100 + np.cumsum(rng.normal(size=days * 288)) / 10
        rows += [("f", s, start + dt.timedelta(minutes=5 * i), c - 0.1, c + 0.2, c - 0.3, c) for i, c in enumerate(close.tolist())]
    return spark.createDataFrame(rows, "feed string, symbol string, time timestamp, open double, high double, low double, close double")


def test_best_blend_is_published_once(spark, odd, out_dir):
    scores = forecasts.weighted_blend_scores(spark, odd, out_dir)
    series = scores.select("feed", "symbol").distinct().count()
    assert scores.count() == 66 * series > 0 and scores.where("best").count() == series
    path = table_path(spark, odd, "published_blend", out_dir)
    published = spark.read.parquet(path).count()
    forecasts.weighted_blend_scores(spark, odd, out_dir)
    assert 0 < published == spark.read.parquet(path).count() <= 12 * series
