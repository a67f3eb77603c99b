"""Streaming roll-ups of landed 5-minute bars into hours and trading sessions.

Rows are validated without state, then grouped by event-time window with a
watermark of the largest bar time seen minus two hours.  The state of an
open window is the list of its bar rows; when the watermark passes the
window's end the window is emitted once.  Revisions are resolved inside
the closed window: of the rows sharing a bar time, the one received last
(then the larger close, high, low, open) counts, so a later valid revision
replaces a bar while its window is open.  The state of a window is bounded
by the bars of one series in one hour or one trading day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.arrays import let
from barlytics.functions.prices import rnd
from barlytics.sources.landing import valid_bars
from barlytics.sources.raw import as_text

SERIES = ["feed", "symbol"]
WATERMARK = "2 hours"
#: A trading day runs from 22:00 UTC to 22:00 UTC the next day.
SESSION_WINDOW = ("1 day", "1 day", "22 hours")


def bar_rows() -> Column:
    """One struct per landed row, ordered so that the winning revision of a bar time sorts last."""
    return F.struct("time", "received_at", "close", "high", "low", "open", "volume")


def latest_revisions(rows: Column) -> Column:
    """Sorted, de-duplicated bars of a window: one struct per bar time, its latest revision."""
    return let(F.sort_array(rows), lambda s: F.filter(s, lambda x, i: (i == F.size(s) - 1) | (F.get(s, i + 1)["time"] != x["time"])))


def ohlc_of(bars: Column) -> dict[str, Column]:
    """Open, high, low, close, volume (sum of non-null, null if none) and bar count."""
    vols = F.filter(F.transform(bars, lambda b: b["volume"]), lambda v: v.isNotNull())
    return {
        "open": bars[0]["open"],
        "high": F.array_max(F.transform(bars, lambda b: b["high"])),
        "low": F.array_min(F.transform(bars, lambda b: b["low"])),
        "close": F.element_at(bars, -1)["close"],
        "volume": F.when(F.size(vols) > 0, F.aggregate(vols, F.lit(0.0), lambda a, v: a + v)),
        "bars": F.size(bars).cast("bigint"),
    }


def valid_stream(raw: DataFrame) -> DataFrame:
    """Typed valid rows of a landed-bar stream, with the event-time watermark."""
    return valid_bars(as_text(raw)).withWatermark("time", WATERMARK)


def windowed_rows(valid: DataFrame, window: Column) -> DataFrame:
    return valid.groupBy(window.alias("w"), *SERIES).agg(F.collect_list(bar_rows()).alias("rows"))


def hourly_bars(raw: DataFrame) -> DataFrame:
    """Each finished hour of each series, emitted once (append mode)."""
    w = windowed_rows(valid_stream(raw), F.window("time", "1 hour"))
    w = w.withColumn("b", latest_revisions(F.col("rows")))
    out = w.select(*SERIES, F.col("w.start").alias("hour_start"), *[v.alias(k) for k, v in ohlc_of(F.col("b")).items()])
    return out


def session_rows(raw: DataFrame) -> DataFrame:
    """Closed trading sessions with their de-duplicated bars (``b``) and ``trade_date``."""
    w = windowed_rows(valid_stream(raw), F.window("time", *SESSION_WINDOW))
    return w.select(*SERIES, F.to_date(F.col("w.end")).alias("trade_date"),
                    latest_revisions(F.col("rows")).alias("b"))


def session_bars(raw: DataFrame) -> DataFrame:
    """Each finished trading session's summary, emitted once."""
    s = session_rows(raw)
    o = ohlc_of(F.col("b"))
    do, dh, dl, dc = o["open"], o["high"], o["low"], o["close"]
    return s.select(
        *SERIES, "trade_date", do.alias("day_open"), dh.alias("day_high"), dl.alias("day_low"),
        dc.alias("day_close"), rnd(dc - do, 3).alias("close_minus_open"),
        rnd(dh - do, 3).alias("high_minus_open"), rnd(do - dl, 3).alias("open_minus_low"),
        o["bars"].alias("bars"))


def session_hit_counts(raw: DataFrame, fractions=(0.1, 0.2)) -> DataFrame:
    """Each finished session's near-extreme bar counts, computed over its bars in the JVM."""
    s = session_rows(raw)
    o = ohlc_of(F.col("b"))
    s = s.withColumns({"day_open": o["open"], "day_high": o["high"], "day_low": o["low"]})
    s = s.withColumns({"high_open": rnd(F.col("day_high") - F.col("day_open"), 3),
                       "low_open": rnd(F.col("day_open") - F.col("day_low"), 3)})
    counts = {}
    for f in fractions:
        p = int(round(f * 100))
        hb, lb = rnd(F.col("high_open") * F.lit(f), 3), rnd(F.col("low_open") * F.lit(f), 3)
        counts[f"high_hits_{p}"] = F.size(F.filter("b", lambda x: rnd(F.col("day_high") - x["high"], 3) <= hb))
        counts[f"low_hits_{p}"] = F.size(F.filter("b", lambda x: rnd(x["low"] - F.col("day_low"), 3) <= lb))
    cols = [counts[f"{side}_hits_{int(round(f * 100))}"].cast("bigint").alias(f"{side}_hits_{int(round(f * 100))}")
            for side in ("high", "low") for f in fractions]
    return s.select(*SERIES, "trade_date", "day_high", *cols)
