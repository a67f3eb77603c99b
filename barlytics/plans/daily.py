"""Jobs on clean daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions.prices import PIVOT_COLUMNS, with_pivot_levels
from barlytics.operators.daily import forward_fill, weekday_closes
from barlytics.plans.landing import CLEAN_DAILY_PRICES_SQL, clean_daily_prices


def daily_calendar_check(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekday daily closes with missing volume read as 0: the daily forecast's input."""
    return weekday_closes(clean_daily_prices(spark, source_dir, out_dir))


def forward_fill_daily_volume(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each ticker's last known volume carried forward over days without one."""
    d = clean_daily_prices(spark, source_dir, out_dir).select("ticker", "date", "volume")
    return forward_fill(d, "volume", "volume_filled").select("ticker", "date", "volume", "volume_filled")


def daily_pivot_levels(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pivot levels of each ticker's daily bar from that day's prices."""
    d = clean_daily_prices(spark, source_dir, out_dir)
    d = d.where(F.col("open").isNotNull() & F.col("high").isNotNull()
                & F.col("low").isNotNull() & F.col("close").isNotNull())
    return with_pivot_levels(d).select("ticker", "date", *PIVOT_COLUMNS)


# Reference SQL (DuckDB dialect) for the tests.

_DAILY = f"WITH daily AS ({CLEAN_DAILY_PRICES_SQL})"

#: Weekday closes with volume defaulting to 0.
DAILY_CALENDAR_CHECK_SQL = _DAILY + """
SELECT ticker, date, close, coalesce(volume, 0) AS volume FROM daily
WHERE isodow(date) <= 5 AND close IS NOT NULL
"""

#: Last known volume carried forward.
FORWARD_FILL_DAILY_VOLUME_SQL = _DAILY + """
SELECT ticker, date, volume,
       last_value(volume IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS volume_filled
FROM daily
"""

#: Pivot levels of complete daily bars.
DAILY_PIVOT_LEVELS_SQL = _DAILY + """
SELECT ticker, date, pp, (open + high + low + close) / 4 AS p,
  2 * pp - low AS r1, pp + high - low AS r2, high + 2 * (pp - low) AS r3, high + 3 * (pp - low) AS r4,
  high + 4 * (pp - low) AS r5, 2 * pp - high AS s1, pp - high + low AS s2, low - 2 * (high - pp) AS s3,
  low - 3 * (high - pp) AS s4, low - 4 * (high - pp) AS s5
FROM (SELECT *, (high + low + close) / 3 AS pp FROM daily
      WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL)
"""
