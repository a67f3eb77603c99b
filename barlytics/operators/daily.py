"""Operators on daily bars (one series per ticker)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekday_closes(daily: DataFrame) -> DataFrame:
    """Monday-to-Friday rows with a close; missing volume becomes 0."""
    d = daily.where((F.weekday("date") < 5) & F.col("close").isNotNull())
    return d.select("ticker", "date", "close", F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume"))


def forward_fill(df: DataFrame, col: str, out: str, series=("ticker",), order: str = "date") -> DataFrame:
    """Carry the last non-null value of ``col`` forward in time within each series.

    A series has at most one row per trading day, which bounds the window
    partition however large the table grows.
    """
    w = Window.partitionBy(*series).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.last(col, ignorenulls=True).over(w))
