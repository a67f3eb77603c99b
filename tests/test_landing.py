"""Landing: validation, quarantine reasons, latest revision, idempotent reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Row
from barlytics.plans import landing
from barlytics.sources.landing import land_bars, quarantine_rows
from barlytics.sources.raw import read_bars_csv
from tests.oracle import assert_same_rows, duck

KEY = ["feed", "symbol", "time"]


def test_land_bars_5m_matches_sql(spark, sf001, out_dir):
    got = landing.land_bars_5m(spark, sf001, out_dir)
    assert_same_rows(got, duck(sf001, landing.CLEAN_BARS_5M_SQL), KEY)


def test_land_bars_odd_and_rerun(spark, odd, out_dir):
    first = landing.land_bars_5m(spark, odd, out_dir)
    n = assert_same_rows(first, duck(odd, landing.CLEAN_BARS_5M_SQL), KEY)
    again = landing.land_bars_5m(spark, odd, out_dir)
    assert again.count() == n
    assert again.select(*KEY).distinct().count() == n


def test_land_bars_1h_matches_sql(spark, odd, out_dir):
    got = landing.land_bars_1h(spark, odd, out_dir)
    assert_same_rows(got, duck(odd, landing.CLEAN_BARS_1H_SQL), KEY)


def test_quarantine_matches_sql(spark, odd):
    got = landing.quarantine_bad_bars(spark, odd)
    assert_same_rows(got, duck(odd, landing.QUARANTINE_BARS_5M_SQL),
                     ["feed", "symbol", "time", "received_at", "open", "high", "low", "close", "reason"])


def test_land_daily_matches_sql_and_rerun(spark, odd, out_dir):
    got = landing.land_daily_prices(spark, odd, out_dir)
    n = assert_same_rows(got, duck(odd, landing.CLEAN_DAILY_PRICES_SQL), ["ticker", "date"])
    assert landing.land_daily_prices(spark, odd, out_dir).count() == n


def _raw(spark, rows):
    cols = ["feed", "symbol", "time", "open", "high", "low", "close", "volume", "source_file", "received_at"]
    return spark.createDataFrame([Row(**dict(zip(cols, r))) for r in rows])


def test_reasons_and_revisions(spark):
    # Landed rows made up for this test, several deliberately malformed.
    t0 = dt.datetime(2024, 7, 1, 23, 0)
    t1 = dt.datetime(2024, 7, 2, 1, 0)
    rows = [
        ("f", "S", "2024-07-01T22:05:00Z", "10", "11", "9", "10.5", "3", "a", t0),
        ("f", "S", " 2024-07-01 22:05:00 ", "10", "12", "9", "11", "4.0", "b", t1),   # later revision wins
        ("f", "S", "2024-07-01T22:05:00Z", "10", "12", "9", "11.5", "x", "c", t1),    # same arrival, larger close wins
        ("f", "S", "07/01/2024 22:10", "10", "11", "9", "10", "1", "d", t0),         # bad_time
        ("f", "S", None, "10", "11", "9", "10", "1", "d", t0),                        # bad_time
        ("f", "S", "2024-07-01T22:15:00Z", "NaN", "11", "9", "10", "1", "e", t0),    # bad_price
        ("f", "S", "2024-07-01T22:20:00Z", "0", "11", "9", "10", "1", "e", t0),      # bad_price
        ("f", "S", "2024-07-01T22:25:00Z", " 10 ", "9", "11", "10", "1", "e", t0),   # high/low swapped
        ("f", "S", "2024-02-30T22:25:00Z", "10", "11", "9", "10", "1", "e", t0),     # impossible date
    ]
    raw = _raw(spark, rows)
    clean = land_bars(raw).collect()
    assert len(clean) == 1
    bar = clean[0]
    assert bar.close == 11.5 and bar.volume is None and bar.received_at == t1
    assert str(bar.trade_date) == "2024-07-02" and bar.clock == "22:05" and bar.weekday == "Monday"
    reasons = sorted(r.reason for r in quarantine_rows(raw).collect())
    assert reasons == ["bad_price", "bad_price", "bad_time", "bad_time", "bad_time", "inconsistent"]


def test_csv_reader_lands_by_column_name(spark):
    folder = tempfile.mkdtemp(prefix="barlytics-csv-")
    # A small landed file made up for this test; columns out of order, one bad price.
    with open(os.path.join(folder, "bars.csv"), "w") as fh:
        fh.write("close,time,Volume,open,low,high\n")
        fh.write("101,2024-01-07T22:00:00Z,10,100,99,102\n")
        fh.write("103,2024-01-07T22:05:00Z,20.0,101,100,104\n")
        fh.write("n/a,2024-01-07T22:10:00Z,30,103,100,104\n")
    with open(os.path.join(folder, "later.csv"), "w") as fh:
        fh.write("time,open,high,low,close,volume\n2024-01-07T22:15:00Z,1,4,0.5,2,7\n")
    raw = read_bars_csv(spark, folder, feed="csvfeed", symbol="S")
    clean = land_bars(raw).orderBy("time").collect()
    assert [(r.open, r.high, r.low, r.close, r.volume) for r in clean] == [
        (100.0, 102.0, 99.0, 101.0, 10.0), (101.0, 104.0, 100.0, 103.0, 20.0), (1.0, 4.0, 0.5, 2.0, 7.0)]
    assert all(str(r.trade_date) == "2024-01-08" for r in clean)
    assert [r.reason for r in quarantine_rows(raw).collect()] == ["bad_price"]


def test_texts_are_parsed_once_and_bars_dealt_before_they_are_sorted(spark):
    texts = [f"string(id) {c}" for c in ("feed", "symbol", "time", "open", "high", "low", "close", "volume", "source_file")]
    raw = spark.range(3).selectExpr(*texts, "timestamp_seconds(id) received_at")
    checks = quarantine_rows(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert checks.count("RLIKE(trim(") == 6
    plan = land_bars(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
