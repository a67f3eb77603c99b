"""Trading-session analytics on clean bars.

A session is one series' trading day: ``(feed, symbol, trade_date)``.  Its
open is the open of its earliest bar and its close the close of its latest
(``min_by`` / ``max_by`` on time, so row order never matters); its high and
low are the extremes of its bars.  Per-bar session values come from windows
partitioned by the session, per-session rows from grouped aggregates; a
window followed by a grouping on the same keys shares one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.clock import local_time, session_start, trade_date
from barlytics.functions.prices import rnd

SERIES = ["feed", "symbol"]
SESSION = SERIES + ["trade_date"]

#: Band fractions of the near-extreme counts, written 10 and 20 in column names.
DEFAULT_FRACTIONS = (0.1, 0.2)


def _pct(f: float) -> int:
    return int(round(f * 100))


def session_window(keys: Sequence[str] = SESSION):
    return Window.partitionBy(*keys)


def period_open_close(bars: DataFrame, keys: Sequence[str] = SESSION,
                      prefix: str = "day") -> DataFrame:
    """Put the period's first open and last close on every bar."""
    w = Window.partitionBy(*keys)
    return bars.withColumns({
        f"{prefix}_open": F.min_by("open", "time").over(w),
        f"{prefix}_close": F.max_by("close", "time").over(w),
    })


def period_extremes(bars: DataFrame, keys: Sequence[str] = SESSION,
                    prefix: str = "day") -> DataFrame:
    """Put the period's largest high and smallest low on every bar."""
    w = Window.partitionBy(*keys)
    return bars.withColumns({
        f"{prefix}_high": F.max("high").over(w),
        f"{prefix}_low": F.min("low").over(w),
    })


def session_aggregates(prefix: str = "day") -> list[Column]:
    """Open, high, low, close and bar count of a group of bars."""
    return [
        F.min_by("open", "time").alias(f"{prefix}_open"),
        F.max("high").alias(f"{prefix}_high"),
        F.min("low").alias(f"{prefix}_low"),
        F.max_by("close", "time").alias(f"{prefix}_close"),
        F.count(F.lit(1)).alias("bars"),
    ]


def session_bars(bars: DataFrame) -> DataFrame:
    """One row per session: day open, high, low, close and bar count."""
    return bars.groupBy(*SESSION).agg(*session_aggregates())


def session_summary(bars: DataFrame) -> DataFrame:
    """Session OHLC with its main moves, each rounded to 3 places."""
    s = session_bars(bars)
    return s.select(
        *SESSION, "day_open", "day_high", "day_low", "day_close",
        rnd(F.col("day_close") - F.col("day_open"), 3).alias("close_minus_open"),
        rnd(F.col("day_high") - F.col("day_open"), 3).alias("high_minus_open"),
        rnd(F.col("day_open") - F.col("day_low"), 3).alias("open_minus_low"),
        "bars",
    )


def session_deltas(bars: DataFrame) -> DataFrame:
    """Per bar: the session's moves, rounded to 3 places.

    ``high_open`` is the day's high above its open and ``low_open`` the
    day's low below it; these scale the near-extreme bands.
    """
    b = period_extremes(period_open_close(bars))
    return b.withColumns({
        "day_close_minus_open": rnd(F.col("day_close") - F.col("day_open"), 3),
        "day_range": rnd(F.col("day_high") - F.col("day_low"), 3),
        "high_open": rnd(F.col("day_high") - F.col("day_open"), 3),
        "low_open": rnd(F.col("day_open") - F.col("day_low"), 3),
    })


def deviation_bands(df: DataFrame, fractions: Sequence[float] = DEFAULT_FRACTIONS) -> DataFrame:
    """For each fraction f: high and low bands, f times the day's move, to 3 places."""
    cols = {}
    for f in fractions:
        cols[f"high_band_{_pct(f)}"] = rnd(F.col("high_open") * F.lit(f), 3)
        cols[f"low_band_{_pct(f)}"] = rnd(F.col("low_open") * F.lit(f), 3)
    return df.withColumns(cols)


def extreme_hit_flags(bars: DataFrame, fractions: Sequence[float] = DEFAULT_FRACTIONS) -> DataFrame:
    """Per bar: the bands and 0/1 flags for lying within them of the day's extremes.

    Both sides of each comparison are rounded to 3 places before the
    inclusive test, so a bar exactly on a band counts as a hit.
    """
    b = deviation_bands(session_deltas(bars), fractions)
    from_high = rnd(F.col("day_high") - F.col("high"), 3)
    from_low = rnd(F.col("low") - F.col("day_low"), 3)
    flags = {}
    for f in fractions:
        p = _pct(f)
        flags[f"high_hit_{p}"] = F.when(from_high <= F.col(f"high_band_{p}"), 1).otherwise(0)
        flags[f"low_hit_{p}"] = F.when(from_low <= F.col(f"low_band_{p}"), 1).otherwise(0)
    return b.withColumns(flags)


def extreme_hit_counts(flags: DataFrame, fractions: Sequence[float] = DEFAULT_FRACTIONS) -> DataFrame:
    """Per session: the day's high and the number of bars hitting each band."""
    sums = []
    for side in ("high", "low"):
        for f in fractions:
            name = f"{side}_hit_{_pct(f)}"
            sums.append(F.sum(name).cast("bigint").alias(f"{side}_hits_{_pct(f)}"))
    return flags.groupBy(*SESSION).agg(F.max("day_high").alias("day_high"), *sums)


def session_hit_counts(bars: DataFrame, fractions: Sequence[float] = DEFAULT_FRACTIONS) -> DataFrame:
    """Near-extreme bar counts per session, from bars in one lazy plan."""
    return extreme_hit_counts(extreme_hit_flags(bars, fractions), fractions)


def last_bar_deltas(bars: DataFrame) -> DataFrame:
    """Per bar: the session's last bar's high and low against the day's extremes."""
    w = session_window()
    b = bars.withColumns({
        "day_high": F.max("high").over(w),
        "day_low": F.min("low").over(w),
        "last_high": F.max_by("high", "time").over(w),
        "last_low": F.max_by("low", "time").over(w),
    })
    return b.withColumns({
        "day_high_minus_last_high": rnd(F.col("day_high") - F.col("last_high"), 3),
        "last_low_minus_day_low": rnd(F.col("last_low") - F.col("day_low"), 3),
        "day_range": rnd(F.col("day_high") - F.col("day_low"), 3),
    })


def previous_session(sessions: DataFrame, cols: Sequence[str] = ("day_open", "day_high", "day_low", "day_close"),
                     names: Sequence[str] = ("prev_open", "prev_high", "prev_low", "prev_close")) -> DataFrame:
    """Attach the previous session present in the data for the same series.

    The window is over session rows, partitioned by series: a series holds
    one row per trading day, so its partition stays small however many bars
    there are.
    """
    w = Window.partitionBy(*SERIES).orderBy("trade_date")
    out = {"prev_trade_date": F.lag("trade_date").over(w)}
    for c, n in zip(cols, names):
        out[n] = F.lag(c).over(w)
    return sessions.withColumns(out)


def is_opening_hour(rollover_hour: int = 22) -> Column:
    """Bars of a session's first hour: the hour that starts at the rollover."""
    return F.hour("hour_start") == F.lit(rollover_hour)


def opening_hour_aggregates(first: Column | None = None) -> list[Column]:
    """Conditional aggregates of the opening hour, computed in the session grouping.

    ``first`` marks the bars of that hour.
    """
    first = is_opening_hour() if first is None else first
    t = F.when(first, F.col("time"))
    return [
        F.min(F.when(first, F.col("hour_start"))).alias("hour_start"),
        F.min_by(F.when(first, F.col("open")), t).alias("hour_open"),
        F.max(F.when(first, F.col("high"))).alias("hour_high"),
        F.min(F.when(first, F.col("low"))).alias("hour_low"),
        F.max_by(F.when(first, F.col("close")), t).alias("hour_close"),
        F.count(t).alias("hour_bars"),
    ]


def sessions_with_opening_hour(bars: DataFrame) -> DataFrame:
    """Per session: day OHLC and opening-hour OHLC in one grouped aggregate."""
    return bars.groupBy(*SESSION).agg(*session_aggregates(), *opening_hour_aggregates())


def first_hour_summary(bars: DataFrame, tz: str = "America/Chicago") -> DataFrame:
    """Opening-hour summary of each session that has an opening-hour bar."""
    opening = bars.where(is_opening_hour())
    s = opening.groupBy(*SESSION).agg(
        F.min("hour_start").alias("hour_start"),
        *session_aggregates("hour")[:4],
    )
    return s.select(
        *SESSION, "hour_start", local_time("hour_start", tz).alias("hour_start_local"),
        "hour_open", "hour_high", "hour_low", "hour_close",
        rnd(F.col("hour_high") - F.col("hour_open"), 3).alias("high_minus_open"),
        rnd(F.col("hour_open") - F.col("hour_low"), 3).alias("open_minus_low"),
        rnd(F.col("hour_open") - F.col("hour_close"), 3).alias("open_minus_close"),
    )


def session_with_first_hour(bars: DataFrame) -> DataFrame:
    """Every session's OHLC beside its opening-hour OHLC (null when it has none)."""
    s = sessions_with_opening_hour(bars)
    return s.select(
        *SESSION, "day_open", "day_high", "day_low", "day_close",
        "hour_open", "hour_high", "hour_low", "hour_close",
        rnd(F.col("hour_open") - F.col("hour_close"), 3).alias("first_open_minus_close"),
    )


def first_hour_vs_session(bars: DataFrame) -> DataFrame:
    """Opening-hour open and close against the whole day's extremes."""
    s = sessions_with_opening_hour(bars).where(F.col("hour_bars") > 0)
    return s.select(
        *SESSION,
        rnd(F.col("day_high") - F.col("hour_open"), 3).alias("day_high_minus_hour_open"),
        rnd(F.col("hour_open") - F.col("day_low"), 3).alias("hour_open_minus_day_low"),
        rnd(F.col("hour_open") - F.col("hour_close"), 3).alias("hour_open_minus_close"),
    )


def first_hour_with_previous(bars: DataFrame) -> DataFrame:
    """Opening hour against the previous session's high, low and close."""
    return opening_hour_against_previous(previous_session(sessions_with_opening_hour(bars)))


def opening_hour_against_previous(sessions: DataFrame) -> DataFrame:
    """The same from sessions that hold their opening hour's and the previous session's prices."""
    s = sessions.where(F.col("hour_open").isNotNull())
    return s.select(
        *SESSION, "hour_open", "hour_close", "prev_high", "prev_low", "prev_close",
        rnd(F.col("hour_open") - F.col("prev_close"), 3).alias("hour_open_minus_prev_close"),
        rnd(F.col("prev_high") - F.col("hour_open"), 3).alias("prev_high_minus_hour_open"),
        rnd(F.col("hour_open") - F.col("prev_low"), 3).alias("hour_open_minus_prev_low"),
    )


def local_session_summary(bars: DataFrame, rollover: str = "17:00", tz: str = "America/Chicago") -> DataFrame:
    """Sessions that roll over at a wall-clock time, daylight saving included, beside their first hour."""
    b = bars.withColumn("trade_date", trade_date("time", rollover, tz))
    b = b.withColumn("session_start", session_start("trade_date", rollover, tz))
    first = F.col("time") < F.col("session_start") + F.expr("INTERVAL 1 HOUR")
    s = b.groupBy(*SESSION, "session_start").agg(*session_aggregates(), *opening_hour_aggregates(first))
    return s.select(*SESSION, "session_start", "day_open", "day_high", "day_low", "day_close", "bars",
                    "hour_open", "hour_high", "hour_low", "hour_close")


def earliest_session(bars: DataFrame) -> DataFrame:
    """Per series: first and last trading date and the number of sessions."""
    return bars.groupBy(*SERIES).agg(
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
        F.count_distinct("trade_date").alias("sessions"),
    )


def window_move(start: str, end: str, name: str) -> list[Column]:
    """Close-minus-open move and bar count of the bars whose clock is in ``[start, end)``."""
    c = F.col("clock")
    inside = ((c >= start) | (c < end)) if start > end else ((c >= start) & (c < end))
    t = F.when(inside, F.col("time"))
    o = F.min_by(F.when(inside, F.col("open")), t)
    cl = F.max_by(F.when(inside, F.col("close")), t)
    return [rnd(cl - o, 3).alias(f"{name}_delta"), F.count(t).alias(f"{name}_bars")]


#: UTC clock windows of the regional sessions: Asia wraps midnight.
REGIONS = {"asia": ("22:00", "07:00"), "us": ("13:00", "20:00")}


def regional_deltas(bars: DataFrame, regions: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Per session: close-minus-open within each regional clock window."""
    regions = regions or REGIONS
    aggs = {name: window_move(s, e, name) for name, (s, e) in regions.items()}
    s = bars.groupBy(*SESSION).agg(*[a for pair in aggs.values() for a in pair])
    return s.select(*SESSION, *[f"{n}_delta" for n in regions], *[f"{n}_bars" for n in regions])


def previous_day_delta(bars: DataFrame) -> DataFrame:
    """Per session: its close-minus-open move and the previous session's."""
    s = session_bars(bars).withColumn("delta", rnd(F.col("day_close") - F.col("day_open"), 3))
    s = previous_session(s, ["delta"], ["prev_delta"])
    return s.select(*SESSION, "delta", "prev_trade_date", "prev_delta")


def daily_avg_delta(bars: DataFrame) -> DataFrame:
    """Per session: mean of its bars' close-minus-open moves, and the bar count."""
    return bars.groupBy(*SESSION).agg(
        F.avg(F.col("close") - F.col("open")).alias("avg_delta"),
        F.count(F.lit(1)).alias("bars"),
    )
