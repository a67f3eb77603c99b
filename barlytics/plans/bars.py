"""Bar-level jobs: hourly roll-ups, per-bar moves, selections and rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlytics.config import table_path
from barlytics.functions.prices import PIVOT_COLUMNS, with_pivot_levels
from barlytics.operators import bars as ops
from barlytics.operators import filters, ordering
from barlytics.plans.landing import CLEAN_BARS_1H_SQL, CLEAN_BARS_5M_SQL, clean_bars_1h, clean_bars_5m
from barlytics.sources.tables import overwrite_keep_columns, overwrite_table

BAR_KEY = ["feed", "symbol", "time"]
SELECTED = BAR_KEY + ["open", "high", "low", "close", "volume", "trade_date"]

#: Defaults of the example selections.
RANGE_START = dt.datetime(2024, 7, 1)
RANGE_END = dt.datetime(2024, 9, 1)
AS_OF = dt.datetime(2024, 10, 23, 14, 30)


HOURLY_COLUMNS = ["feed", "symbol", "hour_start", "open", "high", "low", "close", "volume", "bars",
                  "trade_date", "weekday", "clock"]
DELTA_COLUMNS = BAR_KEY + ["trade_date", "close_minus_open", "high_minus_low", "high_minus_open"]


def hourly_rollup(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roll clean 5-minute bars up into hourly bars and replace the hourly table."""
    h = ops.hourly_rollup(clean_bars_5m(spark, source_dir, out_dir)).select(*HOURLY_COLUMNS)
    return overwrite_table(h, table_path(spark, source_dir, "hourly_bars", out_dir))


def bars_with_hour(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each clean 5-minute bar with its hour's open, high, low and close."""
    b = ops.bars_with_hour(clean_bars_5m(spark, source_dir, out_dir))
    return b.select(*BAR_KEY, "open", "high", "low", "close", "hour_start",
                    "hour_open", "hour_high", "hour_low", "hour_close")


def bar_deltas(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per clean hourly bar: close-open, high-low and high-open; the delta
    table is overwritten but keeps columns it already had."""
    d = ops.bar_deltas(clean_bars_1h(spark, source_dir, out_dir)).select(*DELTA_COLUMNS)
    return overwrite_keep_columns(d, table_path(spark, source_dir, "bar_deltas_1h", out_dir)).select(*DELTA_COLUMNS)


def opening_hour_delta(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 20:00 and 22:00 hourly bars: the opening hour's high-minus-open, else 0."""
    d = ops.opening_hour_delta(clean_bars_1h(spark, source_dir, out_dir))
    return d.select(*BAR_KEY, "clock", "opening_delta")


def intrahour_high_flags(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag 5-minute bars whose high is near their hour's high."""
    f = ops.intrahour_high_flags(clean_bars_5m(spark, source_dir, out_dir))
    return f.select(*BAR_KEY, "hour_start", "hour_open", "hour_high", "day_high", "threshold", "flag")


def hourly_hit_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per series and hour: bars near the hour's high, and all bars."""
    return ops.hourly_hit_counts(clean_bars_5m(spark, source_dir, out_dir)) \
        .select("feed", "symbol", "hour_start", "hits", "bars")


def bars_in_clock_window(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         start: str = "22:00", end: str = "11:00") -> DataFrame:
    """Clean 5-minute bars whose UTC clock is in ``[start, end)``, wrapping midnight."""
    return ops.in_clock_range(clean_bars_5m(spark, source_dir, out_dir), start, end).select(*SELECTED)


def bars_in_time_range(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       start=RANGE_START, end=RANGE_END, closed: str = "left") -> DataFrame:
    """Clean 5-minute bars between two instants with the chosen closure."""
    return filters.time_range(clean_bars_5m(spark, source_dir, out_dir), start, end, closed).select(*SELECTED)


def lookback_window(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                    as_of: dt.datetime = AS_OF, days: int = 0, months: int = 3) -> DataFrame:
    """Clean 5-minute bars in a lookback of days and months before ``as_of``."""
    return filters.lookback(clean_bars_5m(spark, source_dir, out_dir), as_of, days, months).select(*SELECTED)


def latest_bars(spark: SparkSession, source_dir: str, out_dir: str | None = None, n: int = 100) -> DataFrame:
    """The ``n`` most recent clean 5-minute bars of every series, newest ranked 1."""
    return ordering.last_rows(clean_bars_5m(spark, source_dir, out_dir), n).select(*SELECTED, "rank")


def series_head(spark: SparkSession, source_dir: str, out_dir: str | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` clean hourly bars of every series, oldest ranked 1."""
    return ordering.first_rows(clean_bars_1h(spark, source_dir, out_dir), n) \
        .select(*BAR_KEY, "open", "high", "low", "close", "trade_date", "rank")


def holdout_split(spark: SparkSession, source_dir: str, out_dir: str | None = None, n: int = 100) -> DataFrame:
    """Label each series' ``n`` newest clean 5-minute bars test, the rest train."""
    return ordering.holdout_split(clean_bars_5m(spark, source_dir, out_dir), n).select(*BAR_KEY, "split")


def bars_display_time(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each clean 5-minute bar with its Chicago wall-clock time and date."""
    return ops.display_time(clean_bars_5m(spark, source_dir, out_dir)).select(*BAR_KEY, "local_time", "local_date")


def pivot_levels(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pivot, resistance and support levels of every clean hourly bar from its own prices."""
    b = with_pivot_levels(clean_bars_1h(spark, source_dir, out_dir))
    return b.select(*BAR_KEY, "close", *PIVOT_COLUMNS)


def last_hour_avg_volume(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per clean 5-minute bar: mean volume of the series' bars in the hour ending at it."""
    return ops.last_hour_avg_volume(clean_bars_5m(spark, source_dir, out_dir)).select(*BAR_KEY, "avg_volume", "bars")


# Reference SQL (DuckDB dialect) for the tests: what each bar job returns.
_BARS = f"WITH bars AS ({CLEAN_BARS_5M_SQL})"
_HOURLY = f"WITH bars AS ({CLEAN_BARS_1H_SQL})"

#: Hourly roll-up of clean 5-minute bars.
HOURLY_ROLLUP_SQL = _BARS + """
SELECT feed, symbol, hour_start, arg_min(open, time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, time) AS close, sum(volume) AS volume, count(*) AS bars,
       CAST(hour_start + INTERVAL 2 HOUR AS DATE) AS trade_date, dayname(hour_start) AS weekday,
       strftime(hour_start, '%H:%M') AS clock
FROM bars GROUP BY feed, symbol, hour_start
"""

#: Each bar with its hour's OHLC.
BARS_WITH_HOUR_SQL = _BARS + """
SELECT feed, symbol, time, open, high, low, close, hour_start,
       arg_min(open, time) OVER h AS hour_open, max(high) OVER h AS hour_high,
       min(low) OVER h AS hour_low, arg_max(close, time) OVER h AS hour_close
FROM bars WINDOW h AS (PARTITION BY feed, symbol, hour_start)
"""

#: Per-bar moves of clean hourly bars.
BAR_DELTAS_SQL = _HOURLY + """
SELECT feed, symbol, time, trade_date, round(close - open, 3) AS close_minus_open,
       round(high - low, 3) AS high_minus_low, round(high - open, 3) AS high_minus_open
FROM bars
"""

#: The 20:00 and 22:00 hourly bars with the opening move.
OPENING_HOUR_DELTA_SQL = _HOURLY + """
SELECT feed, symbol, time, clock,
       CASE WHEN clock = '22:00' THEN round(high - open, 2) ELSE 0.0 END AS opening_delta
FROM bars WHERE clock IN ('20:00', '22:00')
"""

_INTRAHOUR = """
, flagged AS (
  SELECT *, CASE WHEN hour_high - high <= threshold THEN 1 ELSE 0 END AS flag
  FROM (SELECT *, round((hour_high - hour_open) / day_high * 100 / 2, 2) AS threshold
        FROM (SELECT *, arg_min(open, time) OVER h AS hour_open, max(high) OVER h AS hour_high,
                     max(high) OVER s AS day_high
              FROM bars WINDOW h AS (PARTITION BY feed, symbol, hour_start),
                               s AS (PARTITION BY feed, symbol, trade_date)))
)"""

#: Bars near their hour's high.
INTRAHOUR_HIGH_FLAGS_SQL = _BARS + _INTRAHOUR + """
SELECT feed, symbol, time, hour_start, hour_open, hour_high, day_high, threshold, flag FROM flagged
"""

#: Per-hour counts of bars near the hour's high.
HOURLY_HIT_COUNTS_SQL = _BARS + _INTRAHOUR + """
SELECT feed, symbol, hour_start, sum(flag) AS hits, count(*) AS bars FROM flagged GROUP BY ALL
"""

_SELECTED = "SELECT feed, symbol, time, open, high, low, close, volume, trade_date FROM bars"

#: Bars in the 22:00 to 11:00 UTC clock window.
BARS_IN_CLOCK_WINDOW_SQL = _BARS + _SELECTED + " WHERE clock >= '22:00' OR clock < '11:00'"

#: Bars in [2024-07-01, 2024-09-01).
BARS_IN_TIME_RANGE_SQL = _BARS + _SELECTED + \
    " WHERE time >= TIMESTAMP '2024-07-01 00:00:00' AND time < TIMESTAMP '2024-09-01 00:00:00'"

#: Three months of bars before 2024-10-23 14:30.
LOOKBACK_WINDOW_SQL = _BARS + _SELECTED + \
    " WHERE time > TIMESTAMP '2024-07-23 00:00:00' AND time < TIMESTAMP '2024-10-24 00:00:00'"

#: The 100 latest bars per series.
LATEST_BARS_SQL = _BARS + """
SELECT * FROM (SELECT feed, symbol, time, open, high, low, close, volume, trade_date,
                      row_number() OVER (PARTITION BY feed, symbol ORDER BY time DESC) AS rank FROM bars)
WHERE rank <= 100
"""

#: The 5 earliest hourly bars per series.
SERIES_HEAD_SQL = _HOURLY + """
SELECT * FROM (SELECT feed, symbol, time, open, high, low, close, trade_date,
                      row_number() OVER (PARTITION BY feed, symbol ORDER BY time) AS rank FROM bars)
WHERE rank <= 5
"""

#: The 100 latest bars of each series are test.
HOLDOUT_SPLIT_SQL = _BARS + """
SELECT feed, symbol, time,
       CASE WHEN row_number() OVER (PARTITION BY feed, symbol ORDER BY time DESC) <= 100
            THEN 'test' ELSE 'train' END AS split
FROM bars
"""

#: Chicago wall-clock time of each bar.
BARS_DISPLAY_TIME_SQL = _BARS + """
SELECT feed, symbol, time, local_time, CAST(local_time AS DATE) AS local_date
FROM (SELECT *, (time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' AS local_time FROM bars)
"""

#: Pivot levels of every hourly bar.
PIVOT_LEVELS_SQL = _HOURLY + """
SELECT feed, symbol, time, close, pp, (open + high + low + close) / 4 AS p,
  2 * pp - low AS r1, pp + high - low AS r2, high + 2 * (pp - low) AS r3, high + 3 * (pp - low) AS r4,
  high + 4 * (pp - low) AS r5, 2 * pp - high AS s1, pp - high + low AS s2, low - 2 * (high - pp) AS s3,
  low - 3 * (high - pp) AS s4, low - 4 * (high - pp) AS s5
FROM (SELECT *, (high + low + close) / 3 AS pp FROM bars)
"""

#: Mean volume over the hour ending at each bar.
LAST_HOUR_AVG_VOLUME_SQL = _BARS + """
SELECT feed, symbol, time, avg(volume) OVER w AS avg_volume, count(*) OVER w AS bars
FROM bars WINDOW w AS (PARTITION BY feed, symbol ORDER BY time
                       RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW)
"""
