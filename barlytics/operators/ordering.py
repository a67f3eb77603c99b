"""Per-series ranking, head and tail, and train/test splits in time order.

Top-N per series uses ``row_number`` with a filter, which Spark plans as a
window group limit: each map task keeps only its N best rows per series
before the shuffle, so the cost does not grow with the length of a series.
Whole-series splits are expressed as a join with a per-series cut-off time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["feed", "symbol"]


def join_series(rows: DataFrame, per_series: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Join many rows per series with one row per series.

    The few rows are hashed and the many stream past them unsorted, so a task's memory
    follows the number of series and not that of the rows.
    """
    return rows.join(per_series.hint("shuffle_hash"), list(series))


def rank_in_series(df: DataFrame, n: int, newest_first: bool, series: Sequence[str] = SERIES,
                   time_col: str = "time", rank_col: str = "rank") -> DataFrame:
    """The ``n`` first rows of each series by time, ranked from 1."""
    order = F.col(time_col).desc() if newest_first else F.col(time_col).asc()
    w = Window.partitionBy(*series).orderBy(order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def last_rows(df: DataFrame, n: int, series: Sequence[str] = SERIES, time_col: str = "time") -> DataFrame:
    """The ``n`` latest rows of every series, ``rank`` 1 for the latest."""
    return rank_in_series(df, n, True, series, time_col)


def first_rows(df: DataFrame, n: int = 5, series: Sequence[str] = SERIES, time_col: str = "time") -> DataFrame:
    """The ``n`` earliest rows of every series, ``rank`` 1 for the earliest."""
    return rank_in_series(df, n, False, series, time_col)


def holdout_cutoffs(df: DataFrame, n: int, series: Sequence[str] = SERIES,
                    time_col: str = "time") -> DataFrame:
    """Per series: ``test_from``, the earliest of its ``n`` latest times.

    Only the top ``n`` rows per series are shuffled, however long the series is.
    """
    return last_rows(df, n, series, time_col).groupBy(*series).agg(F.min(time_col).alias("test_from"))


def holdout_split(df: DataFrame, n: int = 100, series: Sequence[str] = SERIES,
                  time_col: str = "time") -> DataFrame:
    """Label each series' ``n`` latest rows ``test`` and the rest ``train``.

    A series with ``n`` rows or fewer is all test.  ``time`` must be unique
    within a series.
    """
    if n <= 0:
        return df.withColumn("split", F.lit("train"))
    cut = holdout_cutoffs(df, n, series, time_col)
    out = join_series(df, cut, series)
    return out.withColumn(
        "split", F.when(F.col(time_col) >= F.col("test_from"), "test").otherwise("train")
    ).drop("test_from")


def fraction_split(df: DataFrame, train: float = 0.9, series: Sequence[str] = SERIES,
                   order_col: str = "seq_index") -> DataFrame:
    """Rows whose 1-based index is at most ``floor(train * count)`` are ``train``.

    ``order_col`` numbers the rows of a series from 1 without gaps.
    """
    counts = df.groupBy(*series).agg(F.max(order_col).alias("_n"))
    out = join_series(df, counts, series)
    limit = F.floor(F.col("_n") * F.lit(train))
    return out.withColumn("split", F.when(F.col(order_col) <= limit, "train").otherwise("test")).drop("_n")


def sort_series(df: DataFrame, by: Sequence[str] = ("feed", "symbol", "time"), descending: bool = False) -> DataFrame:
    """Order rows for presentation only; jobs never need a global sort."""
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in by]
    return df.orderBy(*cols)
