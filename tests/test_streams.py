"""Streams: restarts lose and repeat nothing; closed windows equal the batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from barlytics.operators import bars as bar_ops
from barlytics.operators import sessions as session_ops
from barlytics.plans import streams
from barlytics.sources.landing import land_bars
from barlytics.sources.raw import as_text
from tests.oracle import assert_same_rows


def _landed_files(spark, source_dir, parts):
    """Split a landed table into files by arrival time, oldest first."""
    raw = spark.read.parquet(os.path.join(source_dir, "raw_bars_5m.parquet"))
    folder = tempfile.mkdtemp(prefix="barlytics-stream-src-")
    lo, hi = raw.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / parts
    cuts = [lo + step * i for i in range(1, parts)] + [hi + dt.timedelta(seconds=1)]
    start = None
    for i, cut in enumerate(cuts):
        part = raw.where((F.col("received_at") < cut) & ((F.col("received_at") >= start) if start else F.lit(True)))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        start = cut
    return raw, folder


def _publish(folder, i):
    """Move part ``i`` into the landing folder under the stream's file name."""
    src = os.path.join(folder, f"part{i}")
    name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.link(os.path.join(src, name), os.path.join(folder, f"raw_bars_5m_{i}.parquet"))


def test_stream_landing_resumes_without_loss_or_duplicates(spark, odd, out_dir):
    raw, folder = _landed_files(spark, odd, 3)
    _publish(folder, 0)
    _publish(folder, 1)
    streams.stream_land_bars_5m(spark, folder, out_dir)
    _publish(folder, 2)
    got = streams.stream_land_bars_5m(spark, folder, out_dir)
    expected = land_bars(as_text(raw)).toPandas()
    assert_same_rows(got, expected, ["feed", "symbol", "time"])
    again = streams.stream_land_bars_5m(spark, folder, out_dir)
    assert again.count() == len(expected)


def test_single_batch_stream_equals_batch_on_closed_windows(spark, sf001, out_dir):
    raw = spark.read.parquet(os.path.join(sf001, "raw_bars_5m.parquet"))
    clean = land_bars(as_text(raw))
    watermark = clean.agg(F.max("time")).first()[0] - dt.timedelta(hours=2)

    hourly = streams.stream_hourly_bars(spark, sf001, out_dir)
    expected = bar_ops.hourly_rollup(clean).where(F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(watermark))
    assert_same_rows(hourly, expected.select(*hourly.columns).toPandas(), ["feed", "symbol", "hour_start"])

    sessions = streams.stream_session_hit_counts(spark, sf001, out_dir)
    ends = F.to_timestamp(F.col("trade_date")) + F.expr("INTERVAL 22 HOURS")
    expected = session_ops.session_hit_counts(clean).where(ends <= F.lit(watermark))
    assert_same_rows(sessions, expected.select(*sessions.columns).toPandas(), ["feed", "symbol", "trade_date"])

    summary = streams.stream_session_bars(spark, sf001, out_dir)
    expected = session_ops.session_summary(clean).where(ends <= F.lit(watermark))
    assert_same_rows(summary, expected.select(*summary.columns).toPandas(), ["feed", "symbol", "trade_date"])
    # a rerun finds no new files and appends nothing
    assert streams.stream_session_bars(spark, sf001, out_dir).count() == summary.count()
