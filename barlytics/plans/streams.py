"""Streaming jobs over the landed 5-minute bar files of a source folder.

Each job reads ``raw_bars_5m*.parquet`` in the folder as a file stream
(oldest file first), keeps its progress in a checkpoint under the output
root, and processes whatever is new with an ``availableNow`` trigger.
Running a job again resumes from its checkpoint; new files are picked up,
old ones are not read twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.config import table_path, use_utc
from barlytics.models import cascade as cm
from barlytics.plans.landing import CLEAN_5M, QUARANTINE_5M
from barlytics.sources.landing import clean_bar_schema
from barlytics.sources.tables import keyed_append, read_table, table_exists
from barlytics.streaming import bars as sb
from barlytics.streaming.landing import upsert_batch

RAW_GLOB = "raw_bars_5m*.parquet"


def raw_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    path = f"{source_dir.rstrip('/')}/{RAW_GLOB}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _checkpoint(spark: SparkSession, source_dir: str, out_dir, name: str) -> str:
    return table_path(spark, source_dir, f"_streams/{name}", out_dir)


def _run_append(spark: SparkSession, df: DataFrame, source_dir: str, out_dir, name: str) -> DataFrame:
    sink = table_path(spark, source_dir, name, out_dir)
    q = (df.writeStream.format("parquet").outputMode("append")
         .option("path", sink).option("checkpointLocation", _checkpoint(spark, source_dir, out_dir, name))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(df.schema).parquet(sink)


def stream_land_bars_5m(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Land 5-minute bars incrementally: upsert each batch's latest valid revisions."""
    use_utc(spark)
    clean = table_path(spark, source_dir, CLEAN_5M, out_dir)
    quarantine = table_path(spark, source_dir, QUARANTINE_5M, out_dir)
    q = (raw_stream(spark, source_dir, files_per_batch).writeStream
         .foreachBatch(lambda batch, batch_id: upsert_batch(batch, batch_id, clean, quarantine))
         .option("checkpointLocation", _checkpoint(spark, source_dir, out_dir, "land_bars_5m"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_table(spark, clean, clean_bar_schema(), "trade_date")


def stream_hourly_bars(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Hourly bars from the bar stream, each closed hour appended once."""
    use_utc(spark)
    return _run_append(spark, sb.hourly_bars(raw_stream(spark, source_dir, files_per_batch)),
                       source_dir, out_dir, "hourly_bars_stream")


def stream_session_bars(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Trading-session summaries from the bar stream, each closed session appended once."""
    use_utc(spark)
    return _run_append(spark, sb.session_bars(raw_stream(spark, source_dir, files_per_batch)),
                       source_dir, out_dir, "session_bars_stream")


def stream_session_hit_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Near-extreme counts of each closed trading session from the bar stream."""
    use_utc(spark)
    return _run_append(spark, sb.session_hit_counts(raw_stream(spark, source_dir, files_per_batch)),
                       source_dir, out_dir, "session_hit_counts_stream")


def refresh_forecasts(batch: DataFrame, batch_id: int, clean: str, quarantine: str, published: str,
                      preset: cm.CascadePreset) -> None:
    """Upsert the batch, then refit the cascade as of the newest bar and publish its hour."""
    upsert_batch(batch, batch_id, clean, quarantine)
    spark = batch.sparkSession
    bars = read_table(spark, clean, clean_bar_schema(), "trade_date")
    newest = bars.agg(F.max("time")).first()[0]
    if newest is None:
        return
    newest = newest.astimezone(dt.timezone.utc).replace(tzinfo=None)
    cascade = cm.cascade_forecast(bars, newest, preset)
    cols = ["feed", "symbol", "time", "time_local", "yhat", "yhat_lower", "yhat_upper", "y"]
    try:
        keyed_append(cm.current_hour(cascade.forecast.select(*cols), newest), published, ["feed", "symbol", "time"])
    finally:
        cascade.release()


def stream_forecasts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     preset: str = "day", files_per_batch: int | None = None) -> DataFrame:
    """Refit and republish the cascade as bars arrive; replays add no published rows."""
    use_utc(spark)
    clean = table_path(spark, source_dir, CLEAN_5M, out_dir)
    quarantine = table_path(spark, source_dir, QUARANTINE_5M, out_dir)
    published = table_path(spark, source_dir, f"published_{preset}_stream", out_dir)
    p = cm.PRESETS[preset]
    q = (raw_stream(spark, source_dir, files_per_batch).writeStream
         .foreachBatch(lambda batch, batch_id: refresh_forecasts(batch, batch_id, clean, quarantine, published, p))
         .option("checkpointLocation", _checkpoint(spark, source_dir, out_dir, f"forecasts_{preset}"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if not table_exists(spark, published):
        return spark.createDataFrame([], "feed string, symbol string, time timestamp, time_local timestamp_ntz, "
                                         "yhat double, yhat_lower double, yhat_upper double, y double")
    return spark.read.parquet(published)
