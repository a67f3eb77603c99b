"""Clean tables and everything built on them follow newly landed files."""

from __future__ import annotations

import datetime as dt
from barlytics.plans import landing, sessions


def bar(time, close, received):
    return ("f", "S", time, "10", "20", "5", close, "1", "a.csv", dt.datetime(2024, 7, 2, received))


SCHEMA = ("feed string, symbol string, time string, open string, high string, low string, close string, "
          "volume string, source_file string, received_at timestamp")


def test_revisions_and_new_bars_reach_sessions(spark, out_dir):
    source = f"{out_dir}/landed"

    def land(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{source}/{landing.RAW_5M}")

    def session():
        row = sessions.session_summary(spark, source, out_dir).first()
        return row.bars, row.day_close

    land(bar("2024-07-01T10:00:00Z", "10", 1))
    assert session() == (1, 10.0)
    land(bar("2024-07-01T10:00:00Z", "11.5", 2))
    assert session() == (1, 11.5)
    land(bar("2024-07-01T10:05:00Z", "12", 2), bar("2024-07-01T10:00:00Z", "9", 0))
    assert session() == (2, 12.0)
    assert session() == (2, 12.0) and landing.land_bars_5m(spark, source, out_dir).count() == 2
