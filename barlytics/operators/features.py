"""Model inputs built from clean bars: sequences, scaling, grids, seasonal terms.

The five bar features are open, high, low, close and volume, with a
missing volume read as 0.  Ordered per-series windows run over one series
at a time; a series holds at most one bar per five minutes of the covered
span, which bounds every window partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.arrays import let
from barlytics.operators.ordering import holdout_split, join_series, last_rows

SERIES = ["feed", "symbol"]
FEATURES = ["open", "high", "low", "close", "volume"]


def feature_vector(prefix: str = "") -> Column:
    """The five bar features as an ``array<double>``; missing volume is 0."""
    cols = [F.col(prefix + c) for c in FEATURES[:4]] + [F.coalesce(F.col(prefix + "volume"), F.lit(0.0))]
    return F.array(*[c.cast("double") for c in cols])


def sliding_sequences(bars: DataFrame, length: int = 12, train: float = 0.9,
                      series: Sequence[str] = SERIES, features: Column | None = None) -> DataFrame:
    """Samples of the previous ``length`` feature rows (``x``) and the current row (``y``).

    ``seq_index`` numbers a series' samples from 1; the first
    ``floor(train * samples)`` are ``train``, the rest ``test``.  Gaps in
    time are ignored: bars are consecutive rows.
    """
    feats = features if features is not None else feature_vector()
    ordered = Window.partitionBy(*series).orderBy("time")
    # In the same order as the others, so that one pass does all and no row waits with its ``x``.
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    b = bars.withColumn("_f", feats).withColumns({
        "x": F.collect_list("_f").over(ordered.rowsBetween(-length, -1)),
        "seq_index": (F.row_number().over(ordered) - length).cast("int"),
        "_samples": F.count(F.lit(1)).over(whole) - length,
    }).withColumn("y", F.col("_f"))
    b = b.where(F.col("seq_index") >= 1)
    limit = F.floor(F.col("_samples") * F.lit(train))
    return b.withColumn("split", F.when(F.col("seq_index") <= limit, "train").otherwise("test")) \
        .drop("_f", "_samples")


def future_grid(bars: DataFrame, holdout: int = 100, horizon_minutes: int = 600, step_minutes: int = 5,
                series: Sequence[str] = SERIES, weekdays: bool = True) -> DataFrame:
    """Training times plus steps after each series' last training time.

    Training rows are all but the ``holdout`` latest of a series.  Future
    times are kept when their minute is a multiple of 5 and, with
    ``weekdays``, when they fall Monday to Friday (UTC).
    """
    if horizon_minutes <= 0 or step_minutes <= 0:
        raise ValueError("horizon and step must be positive")
    steps = horizon_minutes // step_minutes
    train = holdout_split(bars, holdout, series).where(F.col("split") == "train").select(*series, "time")
    past = train.withColumn("is_future", F.lit(False))
    last = train.groupBy(*series).agg(F.max("time").alias("_last"))
    fut = last.select(*series, F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("_k"), "_last")
    fut = fut.select(*series, (F.col("_last") + F.make_dt_interval(mins=F.col("_k") * step_minutes)).alias("time"))
    keep = F.minute("time") % 5 == 0
    if weekdays:
        keep = keep & (F.weekday("time") < 5)
    fut = fut.where(keep).withColumn("is_future", F.lit(True))
    return past.unionByName(fut)


def seasonal_features(bars: DataFrame, period_days: float = 7.0, order: int = 3) -> DataFrame:
    """Fourier terms ``[sin, cos](2 pi k t / period)``, k = 1..order, t in days since 1970."""
    days = F.unix_micros("time") / F.lit(86400e6)
    terms = []
    for k in range(1, order + 1):
        angle = days * F.lit(2 * math.pi * k / period_days)
        terms.extend([F.sin(angle), F.cos(angle)])
    return bars.withColumn("features", F.array(*terms))


def train_positions(bars: DataFrame, train: float = 0.9, series: Sequence[str] = SERIES) -> DataFrame:
    """Add ``_pos`` (1-based in time) and ``is_train`` (first ``floor(train * n)`` bars)."""
    ordered = Window.partitionBy(*series).orderBy("time")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    b = bars.withColumns({"_pos": F.row_number().over(ordered), "_n": F.count(F.lit(1)).over(whole)})
    return b.withColumn("is_train", F.col("_pos") <= F.floor(F.col("_n") * F.lit(train))).drop("_n")


def minmax_stats(bars: DataFrame, train: float = 0.9, series: Sequence[str] = SERIES) -> DataFrame:
    """Per series: min and max of each feature over its training bars."""
    b = train_positions(bars.withColumn("_f", feature_vector()), train, series).where("is_train")
    aggs = []
    for i, c in enumerate(FEATURES):
        aggs += [F.min(F.col("_f")[i]).alias(f"min_{c}"), F.max(F.col("_f")[i]).alias(f"max_{c}")]
    return b.groupBy(*series).agg(*aggs)


def minmax_scale(bars: DataFrame, stats: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """``(x - min) / (max - min)`` per feature, 0 when ``max == min``; adds ``<feature>_s``."""
    b = join_series(bars.withColumn("_f", feature_vector()), stats, series)
    cols = {}
    for i, c in enumerate(FEATURES):
        lo, hi = F.col(f"min_{c}"), F.col(f"max_{c}")
        cols[f"{c}_s"] = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("_f")[i] - lo) / (hi - lo))
    return b.withColumns(cols).drop("_f", *stats.columns[len(series):])


def minmax_inverse(scaled: DataFrame, stats: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Return ``<feature>_s`` columns to price units: ``s * (max - min) + min``."""
    b = join_series(scaled, stats, series)
    cols = {c: F.col(f"{c}_s") * (F.col(f"max_{c}") - F.col(f"min_{c}")) + F.col(f"min_{c}") for c in FEATURES}
    return b.withColumns(cols).drop(*stats.columns[len(series):])


def attach_actuals_by_position(grid: DataFrame, held_out: DataFrame, n: int = 100,
                               series: Sequence[str] = SERIES) -> DataFrame:
    """Pair the last ``n`` future grid times with the ``n`` held-out bars, k-th with k-th.

    When one side is shorter, the last ``m = min`` of each side are paired.
    Both sides are ranked newest first, so the pairing is an equi-join on
    ``(series, rank)`` of two top-``n`` sets.
    """
    g = last_rows(grid.where("is_future"), n, series).select(*series, F.col("time").alias("grid_time"), "rank")
    h = last_rows(held_out, n, series).select(*series, F.col("time").alias("actual_time"),
                                             F.col("close").alias("y"), "rank")
    return g.join(h, list(series) + ["rank"]).select(*series, "grid_time", "actual_time", "y")


def mean_next_rule(vectors: Column) -> Column:
    """Stand-in next-bar rule: the element-wise mean of the given feature vectors."""
    n = F.size(vectors)
    return F.transform(F.sequence(F.lit(0), F.lit(len(FEATURES) - 1)),
                       lambda j: F.aggregate(vectors, F.lit(0.0), lambda acc, v: acc + v[j]) / n)


def recursive_rollout(windows: DataFrame, steps: int, next_rule, window_col: str = "window") -> DataFrame:
    """Roll each row's window of feature vectors forward ``steps`` times.

    ``next_rule(window)`` maps the current window (oldest first) to the next
    vector; the window then drops its oldest vector and appends the new one.
    The loop is a ``aggregate`` over ``sequence(1, steps)`` evaluated in the
    JVM; the result is one row per step with ``step`` and ``pred``.
    """
    if steps <= 0:
        raise ValueError("steps must be positive")
    init = F.struct(F.col(window_col).alias("w"),
                    F.array().cast("array<array<double>>").alias("out"))

    def step(acc, _):
        return let(next_rule(acc["w"]), lambda nxt: F.struct(
            F.concat(F.slice(acc["w"], 2, F.size(acc["w"])), F.array(nxt)).alias("w"),
            F.concat(acc["out"], F.array(nxt)).alias("out")))

    rolled = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)
    out = windows.withColumn("_out", rolled["out"])
    return out.select("*", F.posexplode("_out").alias("_i", "pred")) \
        .withColumn("step", (F.col("_i") + 1).cast("int")).drop("_out", "_i")


def latest_windows(bars: DataFrame, length: int, series: Sequence[str] = SERIES,
                   features: Column | None = None) -> DataFrame:
    """Per series with at least ``length`` bars: its latest ``length`` feature
    vectors (oldest first) and its last bar time."""
    feats = features if features is not None else feature_vector()
    tail = last_rows(bars.withColumn("_f", feats), length, series)
    w = tail.groupBy(*series).agg(
        F.sort_array(F.collect_list(F.struct("time", "_f"))).alias("_rows"),
        F.max("time").alias("last_time"))
    w = w.where(F.size("_rows") == length)
    return w.select(*series, "last_time", F.transform("_rows", lambda r: r["_f"]).alias("window"))
