"""Session profiles against reference SQL, and their laws."""

from __future__ import annotations

import pytest

from barlytics.plans import forecasts

SERIES = ["feed", "symbol"]


def test_forecast_tables_leave_nothing_cached(spark, odd, out_dir):
    merged = forecasts.merge_forecasts(spark, odd, out_dir)
    assert {"open_hat", "high_hat", "low_hat"} < set(merged.columns)
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == 0
