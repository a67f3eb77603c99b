"""Saved tables follow new and revised bars, and readers outlive the writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barlytics.config import table_path
from barlytics.plans import analytics, bars, landing, sessions
from barlytics.sources.tables import name_table, versions
from tests.oracle import assert_same_rows

JOBS = {
    "land_bars_5m": landing.land_bars_5m, "land_bars_1h": landing.land_bars_1h, "hourly_rollup": bars.hourly_rollup,
    "bar_deltas": bars.bar_deltas, "extreme_hit_flags": sessions.extreme_hit_flags, "last_bar_deltas": sessions.last_bar_deltas,
    "previous_session": sessions.previous_session, "session_summary": sessions.session_summary,
    "first_hour_summary": sessions.first_hour_summary, "session_with_first_hour": sessions.session_with_first_hour,
    "first_hour_with_previous": sessions.first_hour_with_previous, "session_hit_counts_5m": sessions.session_hit_counts_5m,
    "session_hit_counts_1h": sessions.session_hit_counts_1h,
}


def key(df):
    return [c for c in ("feed", "symbol", "trade_date", "time", "hour_start") if c in df.columns]


def land(raw, folder, name):
    raw.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_rerun_after_new_bars_equals_a_first_run(spark, odd, out_dir):
    late = (F.col("received_at") > "2024-10-01") | (F.xxhash64("time") % 50 == 0)
    raw = {name: spark.read.parquet(f"{odd}/{name}") for name in (landing.RAW_5M, landing.RAW_1H)}
    source, whole = f"{out_dir}/landed", f"{out_dir}/whole"
    for name, rows in raw.items():
        land(rows.where(~late | late.isNull()), source, name)
        land(rows, whole, name)
    first = {r.table_name: r for r in analytics.refresh_analytics_tables(spark, source, out_dir).collect()}
    assert set(first) == set(JOBS)
    before = spark.table("session_summary")
    counted = before.count()
    for name, rows in raw.items():
        land(rows.where(late), source, name)
    report = analytics.refresh_analytics_tables(spark, source, out_dir).collect()
    assert counted == first["session_summary"].row_count < {r.table_name: r.row_count for r in report}["session_summary"]
    for name, job in JOBS.items():
        right = job(spark, whole, out_dir)
        assert spark.table(name).columns and set(spark.table(name).columns) == set(right.columns)
        n = assert_same_rows(spark.table(name).select(*right.columns), right.toPandas(), key(right))
        assert n == next(r.row_count for r in report if r.table_name == name)
    held = versions(spark, table_path(spark, source, "session_summary", out_dir))
    assert sorted(analytics.refresh_analytics_tables(spark, source, out_dir).collect()) == sorted(report)
    assert versions(spark, table_path(spark, source, "session_summary", out_dir)) == held


def test_readers_outlive_a_landing(spark, odd, out_dir):
    raw = spark.read.parquet(f"{odd}/{landing.RAW_5M}")
    source = f"{out_dir}/landed"
    land(raw.limit(2000), source, landing.RAW_5M)
    open_reader = landing.clean_bars_5m(spark, source, out_dir)
    n = open_reader.count()
    land(raw, source, landing.RAW_5M)
    assert landing.clean_bars_5m(spark, source, out_dir).count() > n == open_reader.count() == len(open_reader.collect())


def test_other_tables_keep_their_names(spark, out_dir):
    spark.range(3).write.mode("overwrite").saveAsTable("kept_by_someone")
    with pytest.raises(ValueError):
        name_table(spark, "kept_by_someone", out_dir, spark.range(1).schema, "id")
    assert spark.table("kept_by_someone").count() == 3
