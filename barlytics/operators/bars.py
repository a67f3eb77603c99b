"""Per-bar and per-hour operators on clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.clock import clock_label, in_clock_window, local_time, trade_date, weekday_name
from barlytics.functions.prices import rnd

SERIES = ["feed", "symbol"]
HOUR = SERIES + ["hour_start"]


def resample_ohlc(bars: DataFrame, keys=HOUR) -> DataFrame:
    """Roll bars up per bucket: first open, max high, min low, last close.

    Volume is the sum of non-null volumes (null when all are null) and
    ``bars`` counts the bars.  The grouped aggregate combines map-side, so
    one busy series costs no more shuffle than its number of buckets.
    """
    aggs = [
        F.min_by("open", "time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "time").alias("close"),
    ]
    if "volume" in bars.columns:
        aggs.append(F.sum("volume").alias("volume"))
    aggs.append(F.count(F.lit(1)).alias("bars"))
    return bars.groupBy(*keys).agg(*aggs)


def hourly_rollup(bars: DataFrame) -> DataFrame:
    """Hourly bars per series with trading date, weekday name and clock label."""
    h = resample_ohlc(bars)
    return h.select(
        *HOUR, "open", "high", "low", "close", "volume", "bars",
        trade_date("hour_start").alias("trade_date"),
        weekday_name("hour_start").alias("weekday"),
        clock_label("hour_start").alias("clock"),
    )


def bars_with_hour(bars: DataFrame) -> DataFrame:
    """Each bar with the open, high, low and close of the hour it falls in."""
    w = Window.partitionBy(*HOUR)
    return bars.withColumns({
        "hour_open": F.min_by("open", "time").over(w),
        "hour_high": F.max("high").over(w),
        "hour_low": F.min("low").over(w),
        "hour_close": F.max_by("close", "time").over(w),
    })


def bar_deltas(bars: DataFrame) -> DataFrame:
    """Per bar: close-open, high-low and high-open, rounded to 3 places."""
    return bars.withColumns({
        "close_minus_open": rnd(F.col("close") - F.col("open"), 3),
        "high_minus_low": rnd(F.col("high") - F.col("low"), 3),
        "high_minus_open": rnd(F.col("high") - F.col("open"), 3),
    })


def at_clock_times(df: DataFrame, times, time_col: str = "time") -> DataFrame:
    """Rows whose ``HH:mm`` clock is one of ``times``."""
    times = [times] if isinstance(times, str) else list(times)
    return df.where(clock_label(time_col).isin(times))


def opening_hour_delta(hourly: DataFrame, keep=("20:00", "22:00"), opening: str = "22:00") -> DataFrame:
    """Hourly bars at the kept clock times: high-minus-open for the opening hour, else 0."""
    kept = at_clock_times(hourly, keep).withColumn("clock", clock_label("time"))
    return kept.withColumn(
        "opening_delta",
        F.when(F.col("clock") == opening, rnd(F.col("high") - F.col("open"), 2)).otherwise(F.lit(0.0)))


def intrahour_high_flags(bars: DataFrame) -> DataFrame:
    """Flag bars whose high is close to their hour's high.

    The threshold is ``round((hour_high - hour_open) / day_high * 100 / 2, 2)``,
    a percentage of the day's high that is compared with a price gap; the
    mixed units are part of the definition.  The hour window is nested in
    the session window (an hour never spans two trading days), so both
    windows share one shuffle on the session key.
    """
    session = Window.partitionBy(*SERIES, "trade_date")
    hour = Window.partitionBy(*SERIES, "trade_date", "hour_start")
    b = bars.withColumn("day_high", F.max("high").over(session)).withColumns({
        "hour_open": F.min_by("open", "time").over(hour),
        "hour_high": F.max("high").over(hour),
    })
    threshold = rnd(F.try_divide(F.col("hour_high") - F.col("hour_open"), F.col("day_high")) * 100 / 2, 2)
    b = b.withColumn("threshold", threshold)
    return b.withColumn("flag", F.when(F.col("hour_high") - F.col("high") <= F.col("threshold"), 1).otherwise(0))


def hourly_hit_counts(bars: DataFrame) -> DataFrame:
    """Per series and hour: flagged bars (see ``intrahour_high_flags``) and all bars."""
    flags = intrahour_high_flags(bars)
    return flags.groupBy(*SERIES, "trade_date", "hour_start").agg(
        F.sum("flag").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("bars"),
    ).select(*HOUR, "hits", "bars")


def in_clock_range(df: DataFrame, start: str = "22:00", end: str = "11:00", time_col: str = "time") -> DataFrame:
    """Rows whose UTC time of day is in ``[start, end)``; wraps midnight when start > end."""
    return df.where(in_clock_window(time_col, start, end))


def last_hour_avg_volume(bars: DataFrame) -> DataFrame:
    """Per bar: mean non-null volume of the series' bars in ``(time - 1 hour, time]``.

    A range frame over epoch seconds, so missing bars are simply absent.
    The window is per series in time order; a series holds at most one bar
    per five minutes of the covered span, which bounds its partition.
    """
    w = Window.partitionBy(*SERIES).orderBy(F.unix_seconds("time")).rangeBetween(-3599, 0)
    return bars.withColumns({
        "avg_volume": F.avg("volume").over(w),
        "bars": F.count(F.lit(1)).over(w),
    })


def display_time(bars: DataFrame, tz: str = "America/Chicago") -> DataFrame:
    """Each bar with its wall-clock time and date in ``tz`` beside the UTC time."""
    b = bars.withColumn("local_time", local_time("time", tz))
    return b.withColumn("local_date", F.to_date("local_time"))
