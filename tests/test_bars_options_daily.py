"""Bar, option and daily jobs against reference SQL, plus worked examples."""

from __future__ import annotations

import pytest

from barlytics.functions.prices import with_pivot_levels
from barlytics.plans import bars, daily

BAR = ["feed", "symbol", "time"]


def test_pivot_example(spark):
    df = spark.createDataFrame([(108.0, 109.0, 95.0, 96.0)], "open double, high double, low double, close double")
    r = with_pivot_levels(df).first()
    assert (r.pp, r.p) == (100, 102)
    assert [r.r1, r.r2, r.r3, r.r4, r.r5] == [105, 114, 119, 124, 129]
    assert [r.s1, r.s2, r.s3, r.s4, r.s5] == [91, 86, 77, 68, 59]


def test_display_time_daylight_saving(spark):
    import datetime as dt
    from barlytics.operators.bars import display_time
    times = [dt.datetime(2024, 1, 2, 22), dt.datetime(2024, 7, 1, 22),
             dt.datetime(2024, 11, 3, 6, 30), dt.datetime(2024, 11, 3, 7, 30)]
    df = spark.createDataFrame([(t,) for t in times], "time timestamp")
    local = [r.local_time for r in display_time(df).orderBy("time").collect()]
    assert [(t.hour, t.minute) for t in local] == [(16, 0), (17, 0), (1, 30), (1, 30)]
