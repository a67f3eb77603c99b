"""Gaps in 5-minute series during trading hours.

Trading runs from Sunday 22:00 to Friday 21:00 UTC with a pause from 21:00 to 22:00, so a
week has five days of 276 slots.  Slots are numbered through, without the closed hours: a gap
is then a jump between the numbers of two bars, and no slot has to be made to find it missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["feed", "symbol"]
SLOT_SECONDS = 300
SLOTS_A_DAY = 23 * 3600 // SLOT_SECONDS
SLOTS_A_WEEK = 5 * SLOTS_A_DAY
DAY, WEEK = 86400, 7 * 86400
#: Sunday 1970-01-04 22:00 UTC, when the trading week of slot 0 began.
FIRST_WEEK = 4 * DAY - 2 * 3600


def slots_before(time: str | Column) -> Column:
    """Trading slots that ended by ``time`` since slot 0: the number of the slot that holds it, or of the next one."""
    since = F.unix_seconds(time) - FIRST_WEEK
    in_week = F.pmod(since, F.lit(WEEK))
    day = F.floor(in_week / DAY)
    in_day = F.floor(F.pmod(in_week, F.lit(DAY)) / SLOT_SECONDS)
    return F.floor(since / WEEK) * SLOTS_A_WEEK + F.when(day < 5, day * SLOTS_A_DAY + F.least(in_day, F.lit(SLOTS_A_DAY))).otherwise(SLOTS_A_WEEK)


def in_trading_hours(time: str | Column) -> Column:
    """True within the slots of a trading week."""
    in_week = F.pmod(F.unix_seconds(time) - FIRST_WEEK, F.lit(WEEK))
    return (in_week < 5 * DAY) & (F.pmod(in_week, F.lit(DAY)) < SLOTS_A_DAY * SLOT_SECONDS)


def slot_time(slot: str) -> Column:
    """Start of a slot by its number."""
    in_week = F.pmod(slot, F.lit(SLOTS_A_WEEK))
    seconds = (F.floor(F.col(slot) / SLOTS_A_WEEK) * WEEK + F.floor(in_week / SLOTS_A_DAY) * DAY
               + F.pmod(in_week, F.lit(SLOTS_A_DAY)) * SLOT_SECONDS)
    return F.timestamp_seconds(seconds + FIRST_WEEK)


def missing_bars(bars: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per gap between a series' first and last bar, with its missing slots.

    ``rejected`` holds feed, symbol and time of rows that failed validation; ``rejected`` of a gap
    counts the slots that have one.  Bars outside trading hours fill no slot, but a series may begin
    or end with one.  A series is looked at day by day: only the last filled slot of each day is
    carried on to later ones, so no task needs a whole series of bars.
    """
    open_hours = in_trading_hours("time")
    filled = bars.where(open_hours).select(*SERIES, slots_before("time").alias("slot"), F.lit(True).alias("filled"))
    span = bars.groupBy(*SERIES).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    ends = F.array(slots_before("first") - F.when(in_trading_hours("first"), 0).otherwise(1), slots_before("last"))
    marks = filled.union(span.select(*SERIES, F.explode(ends), F.lit(True))).union(
        rejected.where(open_hours).select(*SERIES, slots_before("time"), F.lit(False)))
    marks = marks.groupBy(*SERIES, "slot").agg(F.max("filled").alias("filled")).withColumn("day", F.floor(F.col("slot") / SLOTS_A_DAY))

    bar_slot = F.when(F.col("filled"), F.col("slot"))
    earlier_days = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = marks.groupBy(*SERIES, "day").agg(F.max(bar_slot).alias("latest")).select(
        *SERIES, "day", F.max("latest").over(earlier_days).alias("carried"))
    earlier = Window.partitionBy(*SERIES, "day").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.withColumn("before", F.max(bar_slot).over(earlier)).join(days, [*SERIES, "day"])
    marks = marks.withColumn("before", F.coalesce("before", "carried"))

    gaps = marks.where("before IS NOT NULL AND (NOT filled OR slot > before + 1)").groupBy(*SERIES, "before").agg(
        F.max(bar_slot).alias("after"), F.count_if(~F.col("filled")).alias("rejected")).where("after IS NOT NULL")
    gaps = gaps.withColumns({"from": F.col("before") + 1, "to": F.col("after") - 1})
    return gaps.select(*SERIES, slot_time("from").alias("gap_start"), slot_time("to").alias("gap_end"),
                       (F.col("to") - F.col("before")).alias("missing"), "rejected")
