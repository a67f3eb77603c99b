"""Session jobs on clean 5-minute bars (and the hourly end-to-end job)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.config import table_path
from barlytics.operators import sessions as ops
from barlytics.operators.bars import bar_deltas as bar_delta_columns
from barlytics.plans.landing import (CLEAN_5M, CLEAN_BARS_1H_SQL, CLEAN_BARS_5M_SQL, CLEAN_LIVE_BARS_5M_SQL, clean_bars_1h,
                                     clean_bars_5m, clean_live_bars_5m, land_bars_5m)
from barlytics.sources.landing import clean_bar_schema
from barlytics.sources.tables import bring_up_to_date, overwrite_keep_columns, overwrite_table

SESSION_KEY = ["feed", "symbol", "trade_date"]
HIT_COUNT_COLUMNS = SESSION_KEY + ["day_high", "high_hits_10", "high_hits_20", "low_hits_10", "low_hits_20"]
FLAG_COLUMNS = ["feed", "symbol", "time", "trade_date", "high_open", "low_open",
                "high_band_10", "high_band_20", "low_band_10", "low_band_20",
                "high_hit_10", "high_hit_20", "low_hit_10", "low_hit_20"]
LAST_BAR_COLUMNS = ["feed", "symbol", "time", "trade_date", "last_high", "last_low",
                    "day_high_minus_last_high", "last_low_minus_day_low", "day_range"]
PREVIOUS_COLUMNS = SESSION_KEY + ["day_open", "day_high", "day_low", "day_close", "prev_trade_date",
                                  "prev_open", "prev_high", "prev_low", "prev_close"]
BAR_DELTA_COLUMNS = ["feed", "symbol", "time", "trade_date", "close_minus_open", "high_minus_low",
                     "high_minus_open"]


SUMMARY_COLUMNS = SESSION_KEY + ["day_open", "day_high", "day_low", "day_close", "close_minus_open",
                                 "high_minus_open", "open_minus_low", "bars"]
OPENING_HOUR_COLUMNS = SESSION_KEY + ["hour_start", "hour_start_local", "hour_open", "hour_high", "hour_low",
                                      "hour_close", "high_minus_open", "open_minus_low", "open_minus_close"]
WITH_OPENING_HOUR_COLUMNS = SESSION_KEY + ["day_open", "day_high", "day_low", "day_close", "hour_open", "hour_high",
                                           "hour_low", "hour_close", "first_open_minus_close"]
WITH_PREVIOUS_COLUMNS = SESSION_KEY + ["hour_open", "hour_close", "prev_high", "prev_low", "prev_close",
                                       "hour_open_minus_prev_close", "prev_high_minus_hour_open", "hour_open_minus_prev_low"]


def _write(df: DataFrame, spark: SparkSession, source_dir: str, out_dir, name: str, cols) -> DataFrame:
    return overwrite_table(df.select(*cols), table_path(spark, source_dir, name, out_dir)).select(*cols)


def session_hit_counts_5m(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per series and trading day: 5-minute bars within 10% and 20% of the day's
    high and low, measured against the day's move from its open."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    return _write(ops.session_hit_counts(bars), spark, source_dir, out_dir,
                  "session_hit_counts_5m", HIT_COUNT_COLUMNS)


def extreme_hit_flags(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per 5-minute bar: the session bands and whether the bar lies within them."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    return _write(ops.extreme_hit_flags(bars), spark, source_dir, out_dir,
                  "extreme_hit_flags_5m", FLAG_COLUMNS)


def session_hit_counts_1h(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hourly analysis end to end on clean hourly bars.

    Writes the per-bar delta table (keeping columns it already had), the
    last-bar table, the previous-session table and the per-bar flag table,
    then the session hit-count table, which it returns.  The flags are
    written once and the counts are aggregated from the written table.
    """
    bars = clean_bars_1h(spark, source_dir, out_dir)
    def path(name: str) -> str:
        return table_path(spark, source_dir, name, out_dir)

    overwrite_keep_columns(bar_delta_columns(bars).select(*BAR_DELTA_COLUMNS), path("bar_deltas_1h"))
    overwrite_table(ops.last_bar_deltas(bars).select(*LAST_BAR_COLUMNS), path("last_bar_deltas_1h"))
    sessions = ops.previous_session(ops.session_bars(bars))
    overwrite_table(sessions.select(*PREVIOUS_COLUMNS), path("previous_session_1h"))
    flags = overwrite_table(ops.extreme_hit_flags(bars).select(*FLAG_COLUMNS, "day_high"),
                            path("extreme_hit_flags_1h"))
    counts = ops.extreme_hit_counts(flags)
    return overwrite_table(counts.select(*HIT_COUNT_COLUMNS), path("session_hit_counts_1h")) \
        .select(*HIT_COUNT_COLUMNS)


def session_summary(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Session OHLC and main moves; only new and changed days are added to the session table."""
    land_bars_5m(spark, source_dir, out_dir)
    return bring_up_to_date(spark, table_path(spark, source_dir, CLEAN_5M, out_dir), clean_bar_schema(),
                            table_path(spark, source_dir, "session_summary", out_dir),
                            lambda bars: ops.session_summary(bars).select(*SUMMARY_COLUMNS))


def first_hour_summary(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opening hour (22:00 UTC) of each session; only new and changed days are added to its table."""
    land_bars_5m(spark, source_dir, out_dir)
    return bring_up_to_date(spark, table_path(spark, source_dir, CLEAN_5M, out_dir), clean_bar_schema(),
                            table_path(spark, source_dir, "first_hour_summary", out_dir),
                            lambda bars: ops.first_hour_summary(bars).select(*OPENING_HOUR_COLUMNS))


def session_with_first_hour(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every session beside its opening hour; sessions without one keep nulls."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    return _write(ops.session_with_first_hour(bars), spark, source_dir, out_dir,
                  "sessions_with_opening_hour_5m", WITH_OPENING_HOUR_COLUMNS)


def first_hour_vs_session(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opening-hour open and close against the whole day's extremes."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    cols = SESSION_KEY + ["day_high_minus_hour_open", "hour_open_minus_day_low", "hour_open_minus_close"]
    return ops.first_hour_vs_session(bars).select(*cols)


def last_bar_deltas(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per 5-minute bar: the session's last bar against the day's extremes."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    return _write(ops.last_bar_deltas(bars), spark, source_dir, out_dir, "last_bar_deltas_5m",
                  LAST_BAR_COLUMNS)


def previous_session(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each session with the previous session present for the same series."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    return _write(ops.previous_session(ops.session_bars(bars)), spark, source_dir, out_dir,
                  "previous_session_5m", PREVIOUS_COLUMNS)


def first_hour_with_previous(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opening hour against the previous session's high, low and close."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    return _write(ops.first_hour_with_previous(bars), spark, source_dir, out_dir,
                  "opening_hour_with_previous_5m", WITH_PREVIOUS_COLUMNS)


def earliest_session(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per 5-minute series: first and last trading date and session count."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    return ops.earliest_session(bars).select("feed", "symbol", "first_trade_date", "last_trade_date", "sessions")


def regional_deltas(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per session: close-minus-open within the Asian and the US hours (UTC clock)."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    return ops.regional_deltas(bars).select(*SESSION_KEY, "asia_delta", "us_delta", "asia_bars", "us_bars")


def previous_day_delta(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per session: its close-minus-open move and the previous session's."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    return ops.previous_day_delta(bars).select(*SESSION_KEY, "delta", "prev_trade_date", "prev_delta")


def daily_avg_delta(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per session: mean close-minus-open of its bars."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    return ops.daily_avg_delta(bars).select(*SESSION_KEY, "avg_delta", "bars")


def session_pivot_levels(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pivot, resistance and support levels from each session's own OHLC."""
    from barlytics.functions.prices import PIVOT_COLUMNS, with_pivot_levels
    s = ops.session_bars(clean_bars_5m(spark, source_dir, out_dir))
    s = with_pivot_levels(s, "day_open", "day_high", "day_low", "day_close")
    return s.select(*SESSION_KEY, "day_close", *PIVOT_COLUMNS)


def local_session_summary(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions and opening hours of the live feeds, which roll over at 17:00 Chicago time."""
    return ops.local_session_summary(clean_live_bars_5m(spark, source_dir, out_dir))


# Reference SQL (DuckDB dialect) for the tests: what each session job returns.

_SESSIONS_CTE = """
sessions AS (
  SELECT feed, symbol, trade_date, arg_min(open, time) AS day_open, max(high) AS day_high,
         min(low) AS day_low, arg_max(close, time) AS day_close, count(*) AS bars,
         count(*) FILTER (WHERE hour(hour_start) = 22) AS hour_bars,
         min(hour_start) FILTER (WHERE hour(hour_start) = 22) AS hour_start,
         arg_min(open, time) FILTER (WHERE hour(hour_start) = 22) AS hour_open,
         max(high) FILTER (WHERE hour(hour_start) = 22) AS hour_high,
         min(low) FILTER (WHERE hour(hour_start) = 22) AS hour_low,
         arg_max(close, time) FILTER (WHERE hour(hour_start) = 22) AS hour_close
  FROM bars GROUP BY ALL
), prev AS (
  SELECT *, lag(trade_date) OVER w AS prev_trade_date, lag(day_open) OVER w AS prev_open,
         lag(day_high) OVER w AS prev_high, lag(day_low) OVER w AS prev_low,
         lag(day_close) OVER w AS prev_close
  FROM sessions WINDOW w AS (PARTITION BY feed, symbol ORDER BY trade_date)
)"""


def _hit_counts_sql(clean_sql: str) -> str:
    return f"""
WITH bars AS ({clean_sql}),
d AS (
  SELECT *, round(day_high - day_open, 3) AS high_open, round(day_open - day_low, 3) AS low_open
  FROM (SELECT *, arg_min(open, time) OVER s AS day_open, max(high) OVER s AS day_high,
               min(low) OVER s AS day_low
        FROM bars WINDOW s AS (PARTITION BY feed, symbol, trade_date))
), f AS (
  SELECT *, round(high_open * 0.1, 3) AS high_band_10, round(high_open * 0.2, 3) AS high_band_20,
         round(low_open * 0.1, 3) AS low_band_10, round(low_open * 0.2, 3) AS low_band_20
  FROM d
), flags AS (
  SELECT *,
    CASE WHEN round(day_high - high, 3) <= high_band_10 THEN 1 ELSE 0 END AS high_hit_10,
    CASE WHEN round(day_high - high, 3) <= high_band_20 THEN 1 ELSE 0 END AS high_hit_20,
    CASE WHEN round(low - day_low, 3) <= low_band_10 THEN 1 ELSE 0 END AS low_hit_10,
    CASE WHEN round(low - day_low, 3) <= low_band_20 THEN 1 ELSE 0 END AS low_hit_20
  FROM f
)"""


#: Per-bar bands and flags on clean 5-minute bars.
EXTREME_HIT_FLAGS_SQL = _hit_counts_sql(CLEAN_BARS_5M_SQL) + """
SELECT feed, symbol, time, trade_date, high_open, low_open, high_band_10, high_band_20,
       low_band_10, low_band_20, high_hit_10, high_hit_20, low_hit_10, low_hit_20 FROM flags
"""

_COUNTS = """
SELECT feed, symbol, trade_date, max(day_high) AS day_high, sum(high_hit_10) AS high_hits_10,
       sum(high_hit_20) AS high_hits_20, sum(low_hit_10) AS low_hits_10, sum(low_hit_20) AS low_hits_20
FROM flags GROUP BY ALL
"""
#: Session hit counts on clean 5-minute bars.
SESSION_HIT_COUNTS_5M_SQL = _hit_counts_sql(CLEAN_BARS_5M_SQL) + _COUNTS
#: Session hit counts on clean hourly bars.
SESSION_HIT_COUNTS_1H_SQL = _hit_counts_sql(CLEAN_BARS_1H_SQL) + _COUNTS

WITH_SESSIONS = f"WITH bars AS ({CLEAN_BARS_5M_SQL}),{_SESSIONS_CTE}"

#: Session OHLC and moves.
SESSION_SUMMARY_SQL = WITH_SESSIONS + """
SELECT feed, symbol, trade_date, day_open, day_high, day_low, day_close,
       round(day_close - day_open, 3) AS close_minus_open, round(day_high - day_open, 3) AS high_minus_open,
       round(day_open - day_low, 3) AS open_minus_low, bars
FROM sessions
"""

#: Opening-hour summary per session.
FIRST_HOUR_SUMMARY_SQL = WITH_SESSIONS + """
SELECT feed, symbol, trade_date, hour_start,
       (hour_start AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' AS hour_start_local,
       hour_open, hour_high, hour_low, hour_close, round(hour_high - hour_open, 3) AS high_minus_open,
       round(hour_open - hour_low, 3) AS open_minus_low, round(hour_open - hour_close, 3) AS open_minus_close
FROM sessions WHERE hour_bars > 0
"""

#: Sessions beside their opening hour.
SESSION_WITH_FIRST_HOUR_SQL = WITH_SESSIONS + """
SELECT feed, symbol, trade_date, day_open, day_high, day_low, day_close, hour_open, hour_high,
       hour_low, hour_close, round(hour_open - hour_close, 3) AS first_open_minus_close
FROM sessions
"""

#: Opening hour against the whole day.
FIRST_HOUR_VS_SESSION_SQL = WITH_SESSIONS + """
SELECT feed, symbol, trade_date, round(day_high - hour_open, 3) AS day_high_minus_hour_open,
       round(hour_open - day_low, 3) AS hour_open_minus_day_low,
       round(hour_open - hour_close, 3) AS hour_open_minus_close
FROM sessions WHERE hour_bars > 0
"""

#: Previous session present in the data.
PREVIOUS_SESSION_SQL = WITH_SESSIONS + """
SELECT feed, symbol, trade_date, day_open, day_high, day_low, day_close, prev_trade_date,
       prev_open, prev_high, prev_low, prev_close
FROM prev
"""

#: Opening hour against the previous session.
FIRST_HOUR_WITH_PREVIOUS_SQL = WITH_SESSIONS + """
SELECT feed, symbol, trade_date, hour_open, hour_close, prev_high, prev_low, prev_close,
       round(hour_open - prev_close, 3) AS hour_open_minus_prev_close,
       round(prev_high - hour_open, 3) AS prev_high_minus_hour_open,
       round(hour_open - prev_low, 3) AS hour_open_minus_prev_low
FROM prev WHERE hour_bars > 0
"""

#: Last bar of the session against the day's extremes, per bar.
LAST_BAR_DELTAS_SQL = f"WITH bars AS ({CLEAN_BARS_5M_SQL})" + """
SELECT feed, symbol, time, trade_date, last_high, last_low,
       round(day_high - last_high, 3) AS day_high_minus_last_high,
       round(last_low - day_low, 3) AS last_low_minus_day_low, round(day_high - day_low, 3) AS day_range
FROM (SELECT *, max(high) OVER s AS day_high, min(low) OVER s AS day_low,
             arg_max(high, time) OVER s AS last_high, arg_max(low, time) OVER s AS last_low
      FROM bars WINDOW s AS (PARTITION BY feed, symbol, trade_date))
"""

#: First and last session and session count per series.
EARLIEST_SESSION_SQL = f"WITH bars AS ({CLEAN_BARS_5M_SQL})" + """
SELECT feed, symbol, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
       count(DISTINCT trade_date) AS sessions
FROM bars GROUP BY ALL
"""

#: Asian and US window moves per session.
REGIONAL_DELTAS_SQL = f"WITH bars AS ({CLEAN_BARS_5M_SQL})" + """
SELECT feed, symbol, trade_date,
  round(arg_max(close, time) FILTER (WHERE clock >= '22:00' OR clock < '07:00')
        - arg_min(open, time) FILTER (WHERE clock >= '22:00' OR clock < '07:00'), 3) AS asia_delta,
  round(arg_max(close, time) FILTER (WHERE clock >= '13:00' AND clock < '20:00')
        - arg_min(open, time) FILTER (WHERE clock >= '13:00' AND clock < '20:00'), 3) AS us_delta,
  count(*) FILTER (WHERE clock >= '22:00' OR clock < '07:00') AS asia_bars,
  count(*) FILTER (WHERE clock >= '13:00' AND clock < '20:00') AS us_bars
FROM bars GROUP BY ALL
"""

#: Session move and the previous session's.
PREVIOUS_DAY_DELTA_SQL = WITH_SESSIONS + """
SELECT feed, symbol, trade_date, round(day_close - day_open, 3) AS delta, prev_trade_date,
       round(prev_close - prev_open, 3) AS prev_delta
FROM prev
"""

#: Mean bar move per session.
DAILY_AVG_DELTA_SQL = f"WITH bars AS ({CLEAN_BARS_5M_SQL})" + """
SELECT feed, symbol, trade_date, avg(close - open) AS avg_delta, count(*) AS bars FROM bars GROUP BY ALL
"""

#: Pivot levels from session OHLC.
SESSION_PIVOT_LEVELS_SQL = WITH_SESSIONS + """
SELECT feed, symbol, trade_date, day_close, pp, (day_open + day_high + day_low + day_close) / 4 AS p,
  2 * pp - day_low AS r1, pp + day_high - day_low AS r2, day_high + 2 * (pp - day_low) AS r3,
  day_high + 3 * (pp - day_low) AS r4, day_high + 4 * (pp - day_low) AS r5,
  2 * pp - day_high AS s1, pp - day_high + day_low AS s2, day_low - 2 * (day_high - pp) AS s3,
  day_low - 3 * (day_high - pp) AS s4, day_low - 4 * (day_high - pp) AS s5
FROM (SELECT *, (day_high + day_low + day_close) / 3 AS pp FROM sessions)
"""

#: Sessions of the live feeds by Chicago time.
LOCAL_SESSION_SUMMARY_SQL = f"""
WITH dated AS (
  SELECT *, CAST((time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' + INTERVAL 7 HOUR AS DATE) AS day
  FROM ({CLEAN_LIVE_BARS_5M_SQL})
), started AS (
  SELECT *, ((CAST(day AS TIMESTAMP) - INTERVAL 7 HOUR) AT TIME ZONE 'America/Chicago') AT TIME ZONE 'UTC' AS session_start FROM dated
)
SELECT feed, symbol, day AS trade_date, session_start, arg_min(open, time) AS day_open, max(high) AS day_high, min(low) AS day_low,
       arg_max(close, time) AS day_close, count(*) AS bars, arg_min(open, time) FILTER (WHERE first) AS hour_open,
       max(high) FILTER (WHERE first) AS hour_high, min(low) FILTER (WHERE first) AS hour_low, arg_max(close, time) FILTER (WHERE first) AS hour_close
FROM (SELECT *, time < session_start + INTERVAL 1 HOUR AS first FROM started) GROUP BY feed, symbol, day, session_start
"""
