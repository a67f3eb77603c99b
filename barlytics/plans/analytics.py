"""Every analytics table, saved under its own name and kept up to date with the landed bars."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics.config import table_path
from barlytics.operators import bars as bar_ops
from barlytics.operators import sessions as ops
from barlytics.plans import bars, sessions
from barlytics.plans.landing import CLEAN_1H, CLEAN_5M, land_bars_1h, land_bars_5m
from barlytics.sources.tables import bring_up_to_date, name_table

#: Tables that are brought up to date at the same time.
SIDE_BY_SIDE = 4

#: Tables whose every trading day derives from the bars of that day: bars they read, rule, columns.
FROM_BARS: dict[str, tuple[str, Callable[[DataFrame], DataFrame], list[str]]] = {
    "hourly_rollup": (CLEAN_5M, bar_ops.hourly_rollup, bars.HOURLY_COLUMNS),
    "bar_deltas": (CLEAN_1H, bar_ops.bar_deltas, bars.DELTA_COLUMNS),
    "extreme_hit_flags": (CLEAN_5M, ops.extreme_hit_flags, sessions.FLAG_COLUMNS),
    "last_bar_deltas": (CLEAN_5M, ops.last_bar_deltas, sessions.LAST_BAR_COLUMNS),
    "session_summary": (CLEAN_5M, ops.session_summary, sessions.SUMMARY_COLUMNS),
    "first_hour_summary": (CLEAN_5M, ops.first_hour_summary, sessions.OPENING_HOUR_COLUMNS),
    "session_with_first_hour": (CLEAN_5M, ops.session_with_first_hour, sessions.WITH_OPENING_HOUR_COLUMNS),
    "session_hit_counts_5m": (CLEAN_5M, ops.session_hit_counts, sessions.HIT_COUNT_COLUMNS),
    "session_hit_counts_1h": (CLEAN_1H, ops.session_hit_counts, sessions.HIT_COUNT_COLUMNS),
}


def followed_by(rows: DataFrame, days: list[str]) -> DataFrame:
    """Sessions of ``days`` and those that follow them in their series."""
    return rows.where(F.col("trade_date").isin(days) | F.col("prev_trade_date").isin(days))


def save_analytics_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> list[str]:
    """Bring all tables up to date and show each under its name in the current database.

    Days without new or revised bars are neither computed nor written again.
    """
    def path(name: str) -> str:
        return table_path(spark, source_dir, name, out_dir)

    saved = {}

    def save(name: str, folder: str, schema: StructType) -> None:
        saved[name] = name_table(spark, name, folder, schema, "trade_date").schema

    clean = {CLEAN_5M: land_bars_5m(spark, source_dir, out_dir).schema, CLEAN_1H: land_bars_1h(spark, source_dir, out_dir).schema}
    save("land_bars_5m", path(CLEAN_5M), clean[CLEAN_5M])
    save("land_bars_1h", path(CLEAN_1H), clean[CLEAN_1H])

    def derive(name: str) -> StructType:
        source, rule, columns = FROM_BARS[name]
        return bring_up_to_date(spark, path(source), clean[source], path(name), lambda b: rule(b).select(*columns)).schema

    # The tables don't depend on each other: jobs that run side by side fill the cluster.
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        for name, schema in zip(FROM_BARS, pool.map(derive, FROM_BARS)):
            save(name, path(name), schema)
    # A session's predecessor may lie any number of days back, so these two derive from the few rows of all sessions.
    linked = bring_up_to_date(spark, path("session_with_first_hour"), saved["session_with_first_hour"], path("linked_sessions"),
                              ops.previous_session, reaches=followed_by)
    for name, rule, columns in [("previous_session", lambda s: s, sessions.PREVIOUS_COLUMNS),
                                ("first_hour_with_previous", ops.opening_hour_against_previous, sessions.WITH_PREVIOUS_COLUMNS)]:
        rows = bring_up_to_date(spark, path("linked_sessions"), linked.schema, path(name), lambda s, r=rule, c=columns: r(s).select(*c))
        save(name, path(name), rows.schema)
    return list(saved)


def refresh_analytics_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each saved analytics table holds: rows, series, first and last trading day, read back by name."""
    names = save_analytics_tables(spark, source_dir, out_dir)
    # Counted by series first, so that no task reads a whole table; the rows without one keep empty tables in the report.
    empty = spark.createDataFrame([(name, 0, None, None) for name in names], "table_name string, n long, first date, last date")
    series = [spark.table(name).groupBy("feed", "symbol").agg(
        F.count("*").alias("n"), F.min("trade_date").alias("first"), F.max("trade_date").alias("last")).select(
            F.lit(name).alias("table_name"), "n", "first", "last") for name in names]
    return reduce(DataFrame.union, series, empty).groupBy("table_name").agg(
        F.sum("n").alias("row_count"), F.count_if(F.col("n") > 0).alias("series"),
        F.min("first").alias("first_trade_date"), F.max("last").alias("last_trade_date"))
