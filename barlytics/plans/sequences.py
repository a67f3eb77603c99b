"""Sequence, scaling, grid and next-bar jobs on clean 5-minute bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.config import table_path
from barlytics.functions.clock import local_time
from barlytics.models.autoregression import CLOSE, predict_next, rolled_closes
from barlytics.models.autoregression import fit_next_bar as fit_next_bar_models
from barlytics.models.autoregression import score_next_bar as score_models
from barlytics.operators import features as feat
from barlytics.operators.metrics import score
from barlytics.operators.ordering import holdout_split, join_series, last_rows
from barlytics.plans.landing import clean_bars_5m
from barlytics.sources.tables import overwrite_table

SERIES = ["feed", "symbol"]
BAR_KEY = SERIES + ["time"]
SCALED = ["open_s", "high_s", "low_s", "close_s", "volume_s"]

#: Sequence length and roll-out steps of the next-bar jobs.
LENGTH = 12
STEPS = 12


def sliding_sequences(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      length: int = LENGTH, train: float = 0.9) -> DataFrame:
    """Samples of the previous ``length`` bars' features and the current bar's, split 90/10 in time."""
    s = feat.sliding_sequences(clean_bars_5m(spark, source_dir, out_dir), length, train)
    return s.select(*BAR_KEY, "x", "y", "seq_index", "split")


def future_grid(spark: SparkSession, source_dir: str, out_dir: str | None = None, holdout: int = 100,
                horizon_minutes: int = 600, step_minutes: int = 5) -> DataFrame:
    """Each series' training times plus five-minute weekday steps after its last training bar."""
    return feat.future_grid(clean_bars_5m(spark, source_dir, out_dir), holdout, horizon_minutes, step_minutes) \
        .select(*BAR_KEY, "is_future")


def seasonal_features(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      period_days: float = 7.0, order: int = 3) -> DataFrame:
    """Fourier seasonality terms on every clean 5-minute bar."""
    return feat.seasonal_features(clean_bars_5m(spark, source_dir, out_dir), period_days, order) \
        .select(*BAR_KEY, "features")


def minmax_scale(spark: SparkSession, source_dir: str, out_dir: str | None = None, train: float = 0.9) -> DataFrame:
    """Each series' five features scaled to the range of its training part."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    stats = feat.minmax_stats(bars, train)
    return feat.minmax_scale(bars, stats).select(*BAR_KEY, *SCALED)


def minmax_inverse(spark: SparkSession, source_dir: str, out_dir: str | None = None, train: float = 0.9) -> DataFrame:
    """Scaled features returned to price units with each series' stored min and max."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    stats = feat.minmax_stats(bars, train)
    scaled = feat.minmax_scale(bars, stats).select(*BAR_KEY, *SCALED)
    return feat.minmax_inverse(scaled, stats).select(*BAR_KEY, *feat.FEATURES)


def attach_actuals_by_position(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               n: int = 100, horizon_minutes: int = 600, step_minutes: int = 5) -> DataFrame:
    """The last ``n`` future grid steps paired by position with the ``n`` held-out bars."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    grid = feat.future_grid(bars, n, horizon_minutes, step_minutes)
    held = holdout_split(bars, n).where(F.col("split") == "test")
    return feat.attach_actuals_by_position(grid, held, n)


def forecast_accuracy(spark: SparkSession, source_dir: str, out_dir: str | None = None, n: int = 100) -> DataFrame:
    """MSE and R-squared per series of a previous-close forecast on its ``n`` latest bars."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    tail = last_rows(bars, n + 1)
    w = Window.partitionBy(*SERIES).orderBy("time")
    pairs = tail.withColumn("yhat", F.lag("close").over(w)).where(F.col("rank") <= n) \
        .select(*SERIES, F.col("close").alias("y"), "yhat")
    return score(pairs, SERIES)


def recursive_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       length: int = LENGTH, steps: int = STEPS, step_minutes: int = 5) -> DataFrame:
    """Twelve steps rolled forward per series with the mean-of-window stand-in rule."""
    windows = feat.latest_windows(clean_bars_5m(spark, source_dir, out_dir), length)
    rolled = feat.recursive_rollout(windows, steps, feat.mean_next_rule)
    return _stamp(rolled, step_minutes).select(*SERIES, "step", "time", *feat.FEATURES)


def _stamp(rolled: DataFrame, step_minutes: int) -> DataFrame:
    cols = {c: F.col("pred")[i] for i, c in enumerate(feat.FEATURES)}
    cols["time"] = F.col("last_time") + F.make_dt_interval(mins=F.col("step") * step_minutes)
    return rolled.withColumns(cols)


def _scaled_sequences(bars: DataFrame, length: int, train: float):
    stats = feat.minmax_stats(bars, train)
    scaled = feat.minmax_scale(bars, stats)
    vector = F.array(*[F.col(c) for c in SCALED])
    seqs = feat.sliding_sequences(scaled, length, train, features=vector)
    return stats, scaled, vector, seqs


def fit_next_bar(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 length: int = LENGTH, train: float = 0.9, ridge: float = 1e-3) -> DataFrame:
    """One next-bar model row per series, fitted on its scaled training sequences."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    _, _, _, seqs = _scaled_sequences(bars, length, train)
    return fit_next_bar_models(seqs, length, SERIES, ridge)


def score_next_bar(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                   length: int = LENGTH, train: float = 0.9, ridge: float = 1e-3) -> DataFrame:
    """Each series' one-step validation loss on its held-out sequences."""
    bars = clean_bars_5m(spark, source_dir, out_dir)
    _, _, _, seqs = _scaled_sequences(bars, length, train)
    models = fit_next_bar_models(seqs, length, SERIES, ridge)
    return score_models(models, seqs, length, SERIES).select(*SERIES, "test_sequences", "val_mse")


def next_bar_sequence_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               length: int = LENGTH, steps: int = STEPS, train: float = 0.9,
                               ridge: float = 1e-3, step_minutes: int = 5,
                               tz: str = "America/Chicago") -> DataFrame:
    """Learn each series' next bar from its previous ``length`` bars and roll ``steps`` bars forward.

    The roll-out starts from the series' latest bars, feeds each prediction
    back as the newest input, and reports the bars in price units with
    their Chicago wall-clock time.  The validation loss per series is
    written to the next-bar score table.
    """
    bars = clean_bars_5m(spark, source_dir, out_dir)
    stats, scaled, vector, seqs = _scaled_sequences(bars, length, train)
    models = overwrite_table(fit_next_bar_models(seqs, length, SERIES, ridge),
                             table_path(spark, source_dir, "next_bar_models", out_dir))
    overwrite_table(score_models(models, seqs, length, SERIES),
                    table_path(spark, source_dir, "next_bar_scores", out_dir))
    counts = bars.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_bars")).where(F.col("_bars") >= length + 2)
    windows = feat.latest_windows(scaled, length, features=vector).join(counts.select(*SERIES), SERIES)
    windows = windows.join(models.select(*SERIES, "beta"), SERIES)
    rolled = feat.recursive_rollout(windows, steps, lambda w: predict_next(F.col("beta"), w, length))
    out = rolled.withColumns({f"{c}_s": F.col("pred")[i] for i, c in enumerate(feat.FEATURES)})
    out = feat.minmax_inverse(out, stats)
    out = out.withColumn("time", F.col("last_time") + F.make_dt_interval(mins=F.col("step") * step_minutes))
    return out.select(*SERIES, "step", "time", local_time("time", tz).alias("time_local"), *feat.FEATURES)


def backtest_rollout(bars: DataFrame, length: int = LENGTH, steps: int = STEPS, train: float = 0.9, ridge: float = 1e-3) -> DataFrame:
    """Errors of the roll-out from every test sequence, per series, scaling and step.

    The model is fitted on features scaled by the range of the training bars (``train``)
    and of all bars (``all``).  Step k is compared with the close of the k-th bar after the
    sequence's input; ``mse_naive`` is the error of the input's last close.
    """
    following = Window.partitionBy(*SERIES).orderBy("time").rowsBetween(0, steps - 1)
    seqs = feat.sliding_sequences(bars.withColumn("ahead", F.collect_list("close").over(following)), length, train)
    seqs = seqs.select(*SERIES, "x", "y", "ahead", "split")

    stats = feat.minmax_stats(bars, train).withColumn("scaling", F.lit("train")).unionByName(
        feat.minmax_stats(bars, 1.0).withColumn("scaling", F.lit("all")))
    low, span = (F.array(*[make(c) for c in feat.FEATURES]) for make in (
        lambda c: F.col(f"min_{c}"), lambda c: F.col(f"max_{c}") - F.col(f"min_{c}")))
    stats = stats.select(*SERIES, "scaling", low.alias("low"), span.alias("span"))

    def scaled(value: Column, at: Column | int) -> Column:
        return F.when(F.get("span", at) == 0, F.lit(0.0)).otherwise((value - F.get("low", at)) / F.get("span", at))

    keyed = [*SERIES, "scaling"]
    inputs = seqs.join(stats, SERIES).withColumns({
        "x": F.transform("x", lambda bar: F.transform(bar, scaled)), "y": F.transform("y", scaled),
        "ahead": F.transform("ahead", lambda close: scaled(close, F.lit(CLOSE)))})
    models = fit_next_bar_models(inputs, length, keyed, ridge).select(*keyed, "beta")
    errors = rolled_closes(join_series(inputs.where("split = 'test'"), models, keyed), length, steps, keyed)
    errors = errors.groupBy(*keyed, "step").agg(F.sum("sse").alias("sse"))

    # What doesn't depend on the scaling is computed once for both.
    test = seqs.where("split = 'test'").select(*SERIES, F.element_at("x", -1)[CLOSE].alias("last"), F.posexplode("ahead").alias("_at", "close"))
    naive = test.groupBy(*SERIES, (F.col("_at") + 1).alias("step")).agg(
        F.count("*").alias("n"), F.avg((F.col("close") - F.col("last")) ** 2).alias("mse_naive"))
    unit = F.get("span", F.lit(CLOSE))
    return errors.join(naive, [*SERIES, "step"]).join(stats, keyed).select(
        *keyed, "step", "n", (F.col("sse") / F.col("n") * unit * unit).alias("mse_close"), "mse_naive")


def next_bar_backtest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the next-bar model's roll-out would have done on held-out bars, in price units."""
    return backtest_rollout(clean_bars_5m(spark, source_dir, out_dir))
