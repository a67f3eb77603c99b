"""Session jobs against reference SQL, a worked example and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlytics.functions.clock import with_calendar
from barlytics.operators import sessions as ops
from barlytics.plans import sessions as jobs
from tests.oracle import assert_same_rows, duck

SESSION = ["feed", "symbol", "trade_date"]
BAR = ["feed", "symbol", "time"]

CASES = [
    (jobs.session_hit_counts_5m, jobs.SESSION_HIT_COUNTS_5M_SQL, SESSION),
    (jobs.session_hit_counts_1h, jobs.SESSION_HIT_COUNTS_1H_SQL, SESSION),
    (jobs.extreme_hit_flags, jobs.EXTREME_HIT_FLAGS_SQL, BAR),
    (jobs.session_summary, jobs.SESSION_SUMMARY_SQL, SESSION),
    (jobs.first_hour_summary, jobs.FIRST_HOUR_SUMMARY_SQL, SESSION),
    (jobs.session_with_first_hour, jobs.SESSION_WITH_FIRST_HOUR_SQL, SESSION),
    (jobs.first_hour_vs_session, jobs.FIRST_HOUR_VS_SESSION_SQL, SESSION),
    (jobs.previous_session, jobs.PREVIOUS_SESSION_SQL, SESSION),
    (jobs.first_hour_with_previous, jobs.FIRST_HOUR_WITH_PREVIOUS_SQL, SESSION),
    (jobs.last_bar_deltas, jobs.LAST_BAR_DELTAS_SQL, BAR),
    (jobs.earliest_session, jobs.EARLIEST_SESSION_SQL, ["feed", "symbol"]),
    (jobs.regional_deltas, jobs.REGIONAL_DELTAS_SQL, SESSION),
    (jobs.previous_day_delta, jobs.PREVIOUS_DAY_DELTA_SQL, SESSION),
    (jobs.daily_avg_delta, jobs.DAILY_AVG_DELTA_SQL, SESSION),
    (jobs.session_pivot_levels, jobs.SESSION_PIVOT_LEVELS_SQL, SESSION),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same_rows(job(spark, odd), duck(odd, sql), key, tol=1e-9)


# The worked example: 2024-01-07 is a Sunday; the rows cover the 21:55/22:00
# boundary, hits exactly on a band, a missing session and a session with no
# opening hour.
EXAMPLE = [
    ("2024-01-07 22:00:00", 100, 102, 99, 101, 10),
    ("2024-01-07 22:05:00", 101, 104, 100, 103, 20),
    ("2024-01-08 03:00:00", 103, 110, 96, 108, 30),
    ("2024-01-08 03:05:00", 108, 109, 95, 96, 40),
    ("2024-01-08 21:50:00", 96, 108, 95.5, 107, 50),
    ("2024-01-08 21:55:00", 107, 107.5, 95.25, 105, 60),
    ("2024-01-08 22:00:00", 105, 105, 101, 102, 70),
    ("2024-01-09 10:00:00", 102, 104, 100, 103, 80),
    ("2024-01-11 09:00:00", 103, 106, 103, 106, 90),
]


def example_bars(spark, symbols=("S",)):
    rows = [("f", s, dt.datetime.fromisoformat(t), float(o), float(h), float(lo), float(c), float(v))
            for s in symbols for (t, o, h, lo, c, v) in EXAMPLE]
    df = spark.createDataFrame(rows, "feed string, symbol string, time timestamp, open double, "
                                     "high double, low double, close double, volume double")
    return with_calendar(df)


def _by_date(df):
    return {str(r.trade_date): r for r in df.where(F.col("symbol") == "S").collect()}


def test_worked_example(spark):
    bars = example_bars(spark).repartition(3)
    s = _by_date(ops.session_summary(bars))
    assert [(s[d].day_open, s[d].day_high, s[d].day_low, s[d].day_close) for d in sorted(s)] == [
        (100, 110, 95, 105), (105, 105, 100, 103), (103, 106, 103, 106)]
    h = _by_date(ops.session_hit_counts(bars))
    assert [(h[d].high_hits_10, h[d].high_hits_20, h[d].low_hits_10, h[d].low_hits_20) for d in sorted(h)] == [
        (2, 3, 3, 4), (1, 1, 1, 2), (1, 1, 1, 1)]
    last = {str(r.trade_date): (r.day_high_minus_last_high, r.last_low_minus_day_low)
            for r in ops.last_bar_deltas(bars).collect()}
    assert last == {"2024-01-08": (2.5, 0.25), "2024-01-09": (1.0, 0.0), "2024-01-11": (0.0, 0.0)}
    prev = _by_date(ops.previous_session(ops.session_bars(bars)))
    assert [prev[d].prev_close for d in sorted(prev)] == [None, 105, 103]
    first = _by_date(ops.session_with_first_hour(bars))
    assert [first[d].first_open_minus_close for d in sorted(first)] == [-3, 3, None]


def test_other_series_and_order_do_not_matter(spark):
    alone = sorted(ops.session_hit_counts(example_bars(spark)).collect())
    mixed = ops.session_hit_counts(example_bars(spark, ("S", "T")).repartition(5)).where("symbol = 'S'")
    assert sorted(mixed.collect()) == alone


def test_hit_count_laws(spark, sf001):
    counts = jobs.session_hit_counts_5m(spark, sf001)
    summary = jobs.session_summary(spark, sf001).select(*SESSION, "bars")
    joined = counts.join(summary, SESSION)
    broken = joined.where(
        (F.col("high_hits_10") < 1) | (F.col("low_hits_10") < 1)
        | (F.col("high_hits_10") > F.col("high_hits_20")) | (F.col("low_hits_10") > F.col("low_hits_20"))
        | (F.col("high_hits_20") > F.col("bars")) | (F.col("low_hits_20") > F.col("bars")))
    assert broken.count() == 0
    assert joined.count() == counts.count()


def test_session_summary_rerun_adds_nothing(spark, odd, out_dir):
    n = jobs.session_summary(spark, odd, out_dir).count()
    assert jobs.session_summary(spark, odd, out_dir).count() == n
