"""Sessions by local time and options at actual prices, against reference SQL and worked examples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from barlytics.operators.sessions import local_session_summary
from barlytics.plans import sessions
from tests.oracle import assert_same_rows, duck


def test_local_sessions_match_sql(spark, odd, out_dir):
    got = sessions.local_session_summary(spark, odd, out_dir)
    assert assert_same_rows(got, duck(odd, sessions.LOCAL_SESSION_SUMMARY_SQL).reindex(columns=got.columns), ["feed", "symbol", "trade_date"]) > 0


def test_sessions_follow_daylight_saving(spark):
    times = ["2024-10-28 22:30", "2024-11-04 22:30", "2024-11-04 23:00", "2024-11-04 23:59", "2024-11-05 00:00"]
    bars = spark.createDataFrame([("f", "S", t, float(i)) for i, t in enumerate(times, 1)], "feed string, symbol string, t string, p double")
    bars = bars.select("feed", "symbol", F.to_timestamp("t").alias("time"), F.date_trunc("hour", F.to_timestamp("t")).alias("hour_start"), *[F.col("p").alias(c) for c in ("open", "high", "low", "close")])
    rows = {str(r.trade_date): r for r in local_session_summary(bars).withColumn("session_start", F.col("session_start").cast("string")).collect()}
    assert {day: r.session_start for day, r in rows.items()} == {
        "2024-10-29": "2024-10-28 22:00:00", "2024-11-04": "2024-11-03 23:00:00", "2024-11-05": "2024-11-04 23:00:00"}
    assert rows["2024-11-04"].hour_open is None and rows["2024-11-05"].bars == 3
    assert (rows["2024-11-05"].hour_open, rows["2024-11-05"].hour_close, rows["2024-11-05"].day_close) == (3.0, 4.0, 5.0)
