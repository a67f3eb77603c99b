"""Next-session forecasts: features against the session jobs' SQL, and the forecasts' laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barlytics.models.next_session import forecast_next_session, session_features
from barlytics.plans import forecasts
from barlytics.plans.landing import clean_live_bars_5m
from tests.oracle import assert_same_rows, duck

KEY = ["feed", "symbol", "trade_date"]
EXPECTED = [f"forecast_{p}" for p in ("open", "high", "low", "close")]


def test_features_match_sql(spark, odd, out_dir):
    got = forecasts.next_session_forecast(spark, odd, out_dir)
    features = got.drop(*EXPECTED)
    assert assert_same_rows(features, duck(odd, forecasts.NEXT_SESSION_FEATURES_SQL), KEY, tol=1e-7) > 0
    rows = got.toPandas()
    due = rows[rows["split"] != "train"]
    assert due[EXPECTED].notna().all().all() and rows.loc[rows["split"] == "train", EXPECTED].isna().all().all()
    assert (due["forecast_high"] == due[EXPECTED].max(axis=1)).all() and (due["forecast_low"] == due[EXPECTED].min(axis=1)).all()
    assert (due["forecast_close"] / due["day_close"] - 1).abs().max() < 0.2


def test_later_prices_change_no_earlier_forecast(spark, odd):
    bars = clean_live_bars_5m(spark, odd)
    sessions = session_features(bars)
    day = sessions.where("split = 'test'").agg(F.min("trade_date")).first()[0]
    later = F.col("trade_date") > F.lit(day)
    changed = bars.withColumns({c: F.when(later, 3 * F.col(c)).otherwise(F.col(c)) for c in ("open", "high", "low", "close")})

    def of_day(rows):
        return [tuple(r) for r in forecast_next_session(rows).where((F.col("trade_date") == F.lit(day)) & (F.col("split") == "test")).orderBy(*KEY).select(*EXPECTED).collect()]

    before = of_day(sessions)
    assert before and [pytest.approx(r) for r in before] == of_day(session_features(changed))
