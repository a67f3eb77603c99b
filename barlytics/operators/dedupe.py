"""Row de-duplication that stays cheap when one key holds many copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: Sequence[str]) -> DataFrame:
    """One row per key: the one that is greatest by the ``newest`` columns.

    Remaining columns break any further tie, so the choice never depends on
    row order.  This is a ``max`` over a struct in a grouped aggregate, so
    copies are collapsed map-side before the shuffle: a key repeated millions
    of times sends one row per map task, not millions, to its reducer.
    """
    keys, newest = list(keys), list(newest)
    rest = [c for c in df.columns if c not in keys and c not in newest]
    row = F.max(F.struct(*[F.col(c) for c in newest + rest])).alias("_row")
    picked = df.groupBy(*keys).agg(row)
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in newest + rest]) \
        .select(*df.columns)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove exact duplicates, optionally over a subset of columns first."""
    return (df.select(*cols) if cols else df).distinct()
