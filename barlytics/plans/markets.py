"""Jobs on how complete and final the bars are, how markets move together, and what trading them would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.config import table_path, use_utc
from barlytics.functions.clock import parse_bar_time
from barlytics.operators import gaps, lead_lag, pivot_trades, restatements
from barlytics.operators.bars import resample_ohlc
from barlytics.plans.landing import CLEAN_BARS_5M_SQL, CLEAN_LIVE_BARS_5M_SQL, QUARANTINE_5M, RAW_5M, clean_bars_5m, clean_live_bars_5m
from barlytics.sources.landing import valid_bars
from barlytics.sources.raw import RAW_BAR_TEXT, read_raw_bars
from barlytics.sources.tables import read_table

QUARANTINE_SCHEMA = ", ".join(f"{c} string" for c in RAW_BAR_TEXT) + ", received_at timestamp, reason string, batch string"


def missing_bars(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gaps of the 5-minute series in trading hours; bars that never came and bars that were rejected are told apart."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    bad = read_table(spark, table_path(spark, source_dir, QUARANTINE_5M, out_dir), QUARANTINE_SCHEMA, "batch")
    return gaps.missing_bars(bars, bad.select("feed", "symbol", parse_bar_time("time").alias("time")).where(F.col("time").isNotNull()))


def session_restatements(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions whose bars came late or were revised after the session's end, with their prices then and now."""
    use_utc(spark)
    return restatements.session_restatements(valid_bars(read_raw_bars(spark, f"{source_dir}/{RAW_5M}")))


def market_lead_lag(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which markets of the live feeds move with gold, before it or after it."""
    return lead_lag.lead_lag(resample_ohlc(clean_live_bars_5m(spark, source_dir, out_dir)))


def pivot_trade_backtest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every trade that buying at support or selling at resistance would have made, back to the pivot."""
    return pivot_trades.pivot_trades(clean_bars_5m(spark, source_dir, out_dir))


# Reference SQL (DuckDB dialect) for the tests.

#: Gaps, found by laying out every slot of each series.
MISSING_BARS_SQL = rf"""
WITH bars AS ({CLEAN_BARS_5M_SQL}),
landed AS (
  SELECT feed, symbol, CASE WHEN regexp_full_match(trim(time), '\d{{4}}-\d{{2}}-\d{{2}}(T\d{{2}}:\d{{2}}:\d{{2}}Z| \d{{2}}:\d{{2}}:\d{{2}})')
         THEN try_strptime(substr(trim(time), 1, 10) || ' ' || substr(trim(time), 12, 8), '%Y-%m-%d %H:%M:%S') END AS t,
         TRY_CAST(trim(open) AS DOUBLE) AS o, TRY_CAST(trim(high) AS DOUBLE) AS h, TRY_CAST(trim(low) AS DOUBLE) AS l, TRY_CAST(trim(close) AS DOUBLE) AS c
  FROM raw_bars_5m
), bad AS (
  SELECT DISTINCT feed, symbol, time_bucket(INTERVAL 5 MINUTE, t) AS slot FROM landed
  WHERE t IS NOT NULL AND NOT coalesce(isfinite(o + h + l + c) AND least(o, h, l, c) > 0 AND l <= least(o, c) AND h >= greatest(o, c), false)
), spans AS (
  SELECT feed, symbol, min(time) AS first, max(time) AS last FROM bars GROUP BY ALL
), slots AS (
  SELECT feed, symbol, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, first), last, INTERVAL 5 MINUTE)) AS slot FROM spans
), hours AS (
  SELECT * FROM slots WHERE hour(slot) <> 21 AND isodow(slot + INTERVAL 2 HOUR) <= 5
), marked AS (
  SELECT h.*, f.slot IS NOT NULL AS filled, b.slot IS NOT NULL AS bad
  FROM hours h LEFT JOIN (SELECT DISTINCT feed, symbol, time_bucket(INTERVAL 5 MINUTE, time) AS slot FROM bars) f USING (feed, symbol, slot)
  LEFT JOIN bad b USING (feed, symbol, slot)
), runs AS (SELECT *, count(*) FILTER (WHERE filled) OVER (PARTITION BY feed, symbol ORDER BY slot) AS run FROM marked)
SELECT feed, symbol, min(slot) AS gap_start, max(slot) AS gap_end, count(*) AS missing, count(*) FILTER (WHERE bad) AS rejected
FROM runs WHERE NOT filled GROUP BY feed, symbol, run
"""

_IN_TIME = CLEAN_BARS_5M_SQL.replace("WHERE t IS NOT NULL", "WHERE received_at <= CAST(t + INTERVAL 2 HOUR AS DATE) + INTERVAL 22 HOUR AND t IS NOT NULL")

#: Sessions from all rows beside those from the rows that had come by their end.
SESSION_RESTATEMENTS_SQL = f"""
WITH bars AS ({CLEAN_BARS_5M_SQL}), early AS ({_IN_TIME}),
both_bars AS (
  SELECT b.*, e.time IS NOT NULL AS known, e.time AS e_time, e.open AS e_open, e.high AS e_high, e.low AS e_low, e.close AS e_close,
         (b.open, b.high, b.low, b.close) <> (e.open, e.high, e.low, e.close) OR b.volume IS DISTINCT FROM e.volume AS revised
  FROM bars b LEFT JOIN early e USING (feed, symbol, time)
)
SELECT feed, symbol, trade_date, count(*) FILTER (WHERE NOT known) AS late_bars, count(*) FILTER (WHERE known AND revised) AS revised_bars,
       arg_min(open, time) AS day_open, max(high) AS day_high, min(low) AS day_low, arg_max(close, time) AS day_close, count(*) AS bars,
       arg_min(e_open, e_time) AS then_open, max(e_high) AS then_high, min(e_low) AS then_low, arg_max(e_close, e_time) AS then_close, count(e_time) AS then_bars
FROM both_bars GROUP BY ALL HAVING count(*) FILTER (WHERE NOT known OR revised) > 0
"""

#: Correlation of hourly moves with gold.
MARKET_LEAD_LAG_SQL = f"""
WITH hours AS (
  SELECT feed, symbol, hour_start, arg_max(close, time) AS close FROM ({CLEAN_LIVE_BARS_5M_SQL}) GROUP BY ALL
), moves AS (
  SELECT h.feed, h.symbol, h.hour_start, round(h.close / p.close - 1, 12) AS move
  FROM hours h JOIN hours p ON p.feed = h.feed AND p.symbol = h.symbol AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
)
SELECT m.feed, m.symbol, CAST(lag AS INT) AS lag, count(*) AS n,
       CASE WHEN min(m.move) < max(m.move) AND min(g.move) < max(g.move) THEN corr(m.move, g.move) END AS correlation
FROM moves m CROSS JOIN range(-3, 4) AS lags(lag)
JOIN moves g ON g.feed = m.feed AND g.symbol = 'AURX' AND g.hour_start = m.hour_start + to_hours(lag)
WHERE m.symbol <> 'AURX' GROUP BY ALL
"""
