"""Landing jobs: raw bar text and daily downloads into clean, typed tables.

Downstream jobs read the clean tables these write.  Before each read, files that
are new or changed since the last landing are landed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.config import table_path, use_utc
from barlytics.sources.landing import DAILY_KEY, clean_bar_schema, land_daily, quarantine_rows, store_bars
from barlytics.sources.raw import as_text, read_daily_prices, read_raw_bars
from barlytics.sources.tables import mark_landed, new_files, read_table, upsert

#: File names of the landed tables inside a source folder.
RAW_5M = "raw_bars_5m.parquet"
RAW_1H = "raw_bars_1h.parquet"
RAW_LIVE = "raw_live_bars_5m.parquet"
RAW_DAILY = "raw_daily_prices.parquet"

CLEAN_5M = "clean_bars_5m"
CLEAN_1H = "clean_bars_1h"
CLEAN_LIVE = "clean_live_bars_5m"
CLEAN_DAILY = "clean_daily_prices"
QUARANTINE_5M = "quarantine_bars_5m"
QUARANTINE_1H = "quarantine_bars_1h"
QUARANTINE_LIVE = "quarantine_live_bars_5m"

#: Columns of the clean daily table, which is split by year.
DAILY_SCHEMA = ("ticker string, symbol string, date date, open double, high double, low double, close double, "
                "adj_close double, volume bigint, downloaded_at timestamp, year int")


def _land_intraday(spark: SparkSession, source_dir: str, out_dir: str | None,
                   raw_name: str, clean_name: str, quarantine_name: str,
                   with_volume: bool) -> DataFrame:
    use_utc(spark)
    path = table_path(spark, source_dir, clean_name, out_dir)
    ledger = table_path(spark, source_dir, f"{clean_name}_landed", out_dir)
    if new := new_files(spark, f"{source_dir}/{raw_name}", ledger):
        raw = as_text(spark.read.parquet(*[f.file for f in new]), with_volume)
        batch = hashlib.sha1(repr(new).encode()).hexdigest()
        store_bars(raw, path, table_path(spark, source_dir, quarantine_name, out_dir), batch, with_volume)
        mark_landed(spark, new, ledger)
    return read_table(spark, path, clean_bar_schema(with_volume), "trade_date")


def land_bars_5m(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land 5-minute bar text into the clean 5-minute bar table.

    Only new or changed files are read.  Invalid rows are added to the quarantine table with
    their first failing check; valid rows are typed, resolved to each bar's latest revision, given
    calendar columns and merged by key, so reruns change nothing.
    """
    return _land_intraday(spark, source_dir, out_dir, RAW_5M, CLEAN_5M, QUARANTINE_5M, True)


def land_bars_1h(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land hourly bar text into the clean hourly bar table (no volume)."""
    return _land_intraday(spark, source_dir, out_dir, RAW_1H, CLEAN_1H, QUARANTINE_1H, False)


def quarantine_bad_bars(spark: SparkSession, source_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Every landed 5-minute row that fails validation, with its first reason."""
    use_utc(spark)
    raw = read_raw_bars(spark, f"{source_dir}/{RAW_5M}")
    return quarantine_rows(raw)


def land_daily_prices(spark: SparkSession, source_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Resolve overlapping daily downloads to the newest copy and upsert them."""
    use_utc(spark)
    path = table_path(spark, source_dir, CLEAN_DAILY, out_dir)
    ledger = table_path(spark, source_dir, f"{CLEAN_DAILY}_landed", out_dir)
    if new := new_files(spark, f"{source_dir}/{RAW_DAILY}", ledger):
        rows = land_daily(read_daily_prices(spark, *[f.file for f in new]))
        upsert(rows.withColumn("year", F.year("date")), path, DAILY_KEY, ["downloaded_at"], "year")
        mark_landed(spark, new, ledger)
    return read_table(spark, path, DAILY_SCHEMA, "year").drop("year")


def clean_bars_5m(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean 5-minute bar table with all files landed so far."""
    return land_bars_5m(spark, source_dir, out_dir)


def clean_live_bars_5m(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean 5-minute bar table of the live feeds with all files landed so far."""
    return _land_intraday(spark, source_dir, out_dir, RAW_LIVE, CLEAN_LIVE, QUARANTINE_LIVE, True)


def clean_bars_1h(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean hourly bar table with all files landed so far."""
    return land_bars_1h(spark, source_dir, out_dir)


def clean_daily_prices(spark: SparkSession, source_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """The clean daily bar table with all files landed so far."""
    return land_daily_prices(spark, source_dir, out_dir)


# Reference SQL (DuckDB dialect) stating what the landing jobs return, used
# by the tests as an independent check.  Views carry the landed table names.

def _clean_bars_sql(raw_table: str, with_volume: bool) -> str:
    volume_typed = (r", CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
                    r" THEN TRY_CAST(trim(volume) AS DOUBLE) END AS v") if with_volume else ""
    volume_out = "v AS volume, " if with_volume else ""
    volume_order = ", v DESC NULLS LAST" if with_volume else ""
    return rf"""
WITH typed AS (
  SELECT feed, symbol, received_at,
    CASE WHEN regexp_full_match(trim(time), '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z')
           OR regexp_full_match(trim(time), '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
         THEN try_strptime(substr(trim(time), 1, 10) || ' ' || substr(trim(time), 12, 8), '%Y-%m-%d %H:%M:%S')
    END AS t,
    CASE WHEN regexp_full_match(trim(open), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(open) AS DOUBLE) END AS o,
    CASE WHEN regexp_full_match(trim(high), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(high) AS DOUBLE) END AS h,
    CASE WHEN regexp_full_match(trim(low), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(low) AS DOUBLE) END AS l,
    CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(close) AS DOUBLE) END AS c
    {volume_typed}
  FROM {raw_table}
), valid AS (
  SELECT * FROM typed
  WHERE t IS NOT NULL AND o > 0 AND h > 0 AND l > 0 AND c > 0
    AND l <= least(o, c) AND h >= greatest(o, c)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, symbol, t
                               ORDER BY received_at DESC, c DESC, h DESC, l DESC, o DESC{volume_order}) AS rn
  FROM valid
)
SELECT feed, symbol, t AS time, o AS open, h AS high, l AS low, c AS close, {volume_out}
       CAST(t + INTERVAL 2 HOUR AS DATE) AS trade_date, date_trunc('hour', t) AS hour_start,
       dayname(t) AS weekday, strftime(t, '%H:%M') AS clock, received_at
FROM ranked WHERE rn = 1
"""


#: Clean 5-minute bars from ``raw_bars_5m``.
CLEAN_BARS_5M_SQL = _clean_bars_sql("raw_bars_5m", True)
#: Clean 5-minute bars of the live feeds.
CLEAN_LIVE_BARS_5M_SQL = _clean_bars_sql("raw_live_bars_5m", True)
#: Clean hourly bars from ``raw_bars_1h``.
CLEAN_BARS_1H_SQL = _clean_bars_sql("raw_bars_1h", False)

#: Invalid 5-minute rows with the first failing check.
QUARANTINE_BARS_5M_SQL = r"""
WITH typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
           OR regexp_full_match(trim(time), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(trim(time), 1, 10) || ' ' || substr(trim(time), 12, 8), '%Y-%m-%d %H:%M:%S')
    END AS t,
    CASE WHEN regexp_full_match(trim(open), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(open) AS DOUBLE) END AS o,
    CASE WHEN regexp_full_match(trim(high), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(high) AS DOUBLE) END AS h,
    CASE WHEN regexp_full_match(trim(low), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(low) AS DOUBLE) END AS l,
    CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(close) AS DOUBLE) END AS c
  FROM raw_bars_5m
), reasoned AS (
  SELECT *, CASE
    WHEN t IS NULL THEN 'bad_time'
    WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 THEN 'bad_price'
    WHEN l > least(o, c) OR h < greatest(o, c) THEN 'inconsistent'
  END AS reason FROM typed
)
SELECT feed, symbol, time, open, high, low, close, volume, source_file, received_at, reason
FROM reasoned WHERE reason IS NOT NULL
"""

#: Newest download of each daily bar.
CLEAN_DAILY_PRICES_SQL = """
SELECT ticker, symbol, date, open, high, low, close, adj_close, volume, downloaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY downloaded_at DESC,
                                   symbol DESC, open DESC, high DESC, low DESC, close DESC,
                                   adj_close DESC, volume DESC) AS rn
      FROM raw_daily_prices)
WHERE rn = 1
"""
