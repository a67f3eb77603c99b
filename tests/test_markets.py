"""Gaps, restated sessions, lead and lag, and pivot trades: reference SQL, worked examples, a bar-by-bar replay."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from barlytics.operators.gaps import missing_bars
from barlytics.operators.pivot_trades import pivot_trades
from barlytics.plans import markets
from barlytics.plans.landing import clean_bars_5m
from tests.oracle import assert_same_rows, duck

SERIES = ["feed", "symbol"]
CASES = [
    (markets.missing_bars, markets.MISSING_BARS_SQL, [*SERIES, "gap_start"]),
    (markets.session_restatements, markets.SESSION_RESTATEMENTS_SQL, [*SERIES, "trade_date"]),
    (markets.market_lead_lag, markets.MARKET_LEAD_LAG_SQL, [*SERIES, "lag"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_sql(spark, request, folder, job, sql, key):
    source = request.getfixturevalue(folder)
    assert assert_same_rows(job(spark, source), duck(source, sql), key, tol=1e-7) > 0


def at(spark, *times):
    return spark.createDataFrame([("f", "S", t) for t in times], "feed string, symbol string, t string").select(*SERIES, F.to_timestamp("t").alias("time"))


def gaps_of(bars, rejected):
    rows = missing_bars(bars, rejected).orderBy("gap_start")
    return [tuple(r) for r in rows.select(F.date_format("gap_start", "EEE HH:mm"), F.date_format("gap_end", "EEE HH:mm"), "missing", "rejected").collect()]


def test_closed_hours_do_not_end_a_gap(spark):
    bars = at(spark, "2024-05-10 20:50:00", "2024-05-12 22:05:00")
    assert gaps_of(bars, at(spark, "2024-05-12 22:03:00", "2024-05-12 22:04:00", "2024-05-12 22:05:00", "2024-05-11 10:00:00")) == [("Fri 20:55", "Sun 22:00", 2, 1)]
    assert gaps_of(bars.limit(1), bars) == []


def test_series_may_begin_and_end_in_closed_hours(spark):
    bars = at(spark, "2024-05-06 21:30:00", "2024-05-06 22:05:00", "2024-05-07 20:50:00", "2024-05-07 21:10:00")
    assert gaps_of(bars, at(spark, "2024-05-06 20:55:00")) == [
        ("Mon 22:00", "Mon 22:00", 1, 0), ("Mon 22:10", "Tue 20:45", 272, 0), ("Tue 20:55", "Tue 20:55", 1, 0)]


def replay(bars):
    """Trades of each side, bar by bar."""
    def rounded(x):
        return float(Decimal(repr(float(x))).quantize(Decimal("1e-6"), ROUND_HALF_UP))

    trades = []
    for (feed, symbol), series in bars.sort_values("time").groupby(SERIES):
        before = None
        for day, session in series.groupby("trade_date"):
            rows = list(session.itertuples())
            if before:
                high, low, close = before
                pp = (high + low + close) / 3
                for side, sign, entry in ("long", 1, rounded(2 * pp - high)), ("short", -1, rounded(2 * pp - low)):
                    goal, bought = rounded(pp), None
                    for r in rows:
                        if bought is None:
                            if (r.low <= entry) if sign > 0 else (r.high >= entry):
                                bought = r.time, sign * min(sign * entry, sign * r.open)
                        elif (r.high >= goal) if sign > 0 else (r.low <= goal):
                            trades.append((feed, symbol, day, side, *bought, r.time, sign * max(sign * goal, sign * r.open), "pivot"))
                            bought = None
                    if bought:
                        trades.append((feed, symbol, day, side, *bought, rows[-1].time, rows[-1].close, "session_end"))
            before = session["high"].max(), session["low"].min(), rows[-1].close
    return sorted(trades)


def test_pivot_trades_equal_a_replay(spark, odd):
    got = pivot_trades(clean_bars_5m(spark, odd)).toPandas()
    expected = replay(clean_bars_5m(spark, odd).toPandas())
    assert sorted(got.drop(columns="profit").itertuples(index=False, name=None)) == expected
    gain = (got["exit_price"] - got["entry_price"]).where(got["side"] == "long", got["entry_price"] - got["exit_price"])
    assert (gain - got["profit"]).abs().max() < 1e-6 and set(got["exit_reason"]) == {"pivot", "session_end"}


def test_bar_that_reaches_both_levels_turns_a_position_around(spark):
    # Levels of the first session: pp 10, s1 8, r1 12.
    prices = [("2024-05-06 10:00:00", 10.0, 12.0, 8.0, 10.0), ("2024-05-07 10:00:00", 9.0, 11.0, 7.0, 9.0),
              ("2024-05-07 10:05:00", 10.5, 11.0, 7.5, 9.0), ("2024-05-07 10:10:00", 7.5, 10.0, 7.0, 9.5)]
    bars = spark.createDataFrame(prices, "t string, open double, high double, low double, close double").select(
        F.lit("f").alias("feed"), F.lit("S").alias("symbol"), F.to_timestamp("t").alias("time"), "open", "high", "low", "close", F.to_date("t").alias("trade_date"))
    rows = pivot_trades(bars).orderBy("entry_time").select("side", "entry_price", "exit_price", "exit_reason", "profit").collect()
    assert [tuple(r) for r in rows] == [("long", 8.0, 10.5, "pivot", 2.5), ("long", 7.5, 9.5, "session_end", 2.0)]
