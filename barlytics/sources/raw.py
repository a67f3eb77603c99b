"""Readers for landed, untyped bar data.

Landed files carry every bar field as text.  Columns are always picked by
name, never by position, because feeds disagree on column order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text columns of landed intraday bars, in output order.
RAW_BAR_TEXT = ["feed", "symbol", "time", "open", "high", "low", "close", "volume", "source_file"]


def raw_bar_columns(with_volume: bool = True) -> list[str]:
    """Text columns of a landed intraday bar table."""
    return [c for c in RAW_BAR_TEXT if with_volume or c != "volume"]


def as_text(df: DataFrame, with_volume: bool = True) -> DataFrame:
    """Project landed bars by name: text fields as strings plus ``received_at``."""
    cols = [F.col(c).cast("string").alias(c) for c in raw_bar_columns(with_volume)]
    return df.select(*cols, F.col("received_at").cast("timestamp").alias("received_at"))


def read_raw_bars(spark: SparkSession, path: str, with_volume: bool = True) -> DataFrame:
    """Read a landed bar table (Parquet) with its fields as text."""
    return as_text(spark.read.parquet(path), with_volume)


def read_csv_rows(spark: SparkSession, *paths: str, names: Sequence[str], most_columns: int = 64) -> DataFrame:
    """Records of CSV files as text, with the header line of each file among them.

    ``fields`` holds a record's values in the file's own order, and ``is_header`` marks
    records that consist of column names, all of ``names`` included.  Quoted values may
    hold commas, doubled quotes and line breaks.  Columns from ``most_columns`` on are ignored.
    """
    columns = [f"_c{i}" for i in range(most_columns)]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in columns))
            .option("multiLine", True).option("quote", '"').option("escape", '"').csv(list(paths)))
    fields = F.array(*columns)
    small = F.transform(fields, lambda x: F.lower(F.trim(x)))
    is_header = F.forall(F.array(*[F.lit(n) for n in names]), lambda n: F.coalesce(F.array_contains(small, n), F.lit(False)))
    return rows.select(fields.alias("fields"), is_header.alias("is_header"), F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.file_modification_time").alias("file_time"))


def pick_by_name(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Records of ``read_csv_rows`` with their values under ``names``, by the header of each record's own file.

    Names are matched whatever their case; a column that a file lacks is null.
    """
    headers = rows.where("is_header").groupBy("file").agg(
        F.first(F.transform("fields", lambda x: F.lower(F.trim(x)))).alias("header"))
    found = rows.where("not is_header").join(headers, "file")
    return found.select(*[F.get("fields", F.nullif(F.array_position("header", n), F.lit(0)).cast("int") - 1).alias(n) for n in names],
                        "file", "file_time")


def read_bars_csv(spark: SparkSession, path: str, feed: str, symbol: str,
                  with_volume: bool = True) -> DataFrame:
    """Read landed bar CSV files with header lines, every field as text.

    The files hold one series; ``feed`` and ``symbol`` name it.  The source file and its
    modification time stand in for the arrival columns.  Columns are found by name in
    each file, so files may differ in their order.
    """
    fields = ["time", "open", "high", "low", "close"] + (["volume"] if with_volume else [])
    df = pick_by_name(read_csv_rows(spark, path, names=fields[:5]), fields)
    return df.select(F.lit(feed).alias("feed"), F.lit(symbol).alias("symbol"), *fields,
                     F.col("file").alias("source_file"), F.col("file_time").alias("received_at"))


def read_daily_prices(spark: SparkSession, *paths: str) -> DataFrame:
    """Read downloaded daily bars, typed as downloaded."""
    df = spark.read.parquet(*paths)
    return df.select(
        F.col("ticker").cast("string"), F.col("symbol").cast("string"),
        F.col("date").cast("date"),
        *[F.col(c).cast("double") for c in ("open", "high", "low", "close", "adj_close")],
        F.col("volume").cast("bigint"), F.col("downloaded_at").cast("timestamp"),
    )

