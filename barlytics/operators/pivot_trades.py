"""Replay of trades from support or resistance back to the pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.prices import rnd, with_pivot_levels
from barlytics.operators.sessions import SESSION, previous_session, session_bars

SIDE = [*SESSION, "side"]


def pivot_trades(bars: DataFrame) -> DataFrame:
    """One row per trade on the levels of the series' previous session.

    The long side buys at s1 and sells at pp, the short side sells at r1 and buys back at pp.
    A bar that only reaches the entry leaves its side invested whatever came before, one that only
    reaches the pivot leaves it without a position, and one that reaches both turns it around.  So
    the state before a bar follows from the last bar of the first two kinds and the number of turns
    since, and windows over one session's bars suffice.
    """
    levels = ["pp", "s1", "r1"]
    sessions = with_pivot_levels(session_bars(bars), "day_open", "day_high", "day_low", "day_close")
    sessions = previous_session(sessions, levels, levels).where("prev_trade_date IS NOT NULL").select(
        *SESSION, *[rnd(c, 6).alias(c) for c in levels])
    price = bars.join(sessions, SESSION)
    sides = F.inline(F.array(
        F.struct(F.lit("long").alias("side"), (F.col("low") <= F.col("s1")).alias("enters"), (F.col("high") >= F.col("pp")).alias("leaves"),
                 F.least("s1", "open").alias("entry_price"), F.greatest("pp", "open").alias("exit_price")),
        F.struct(F.lit("short").alias("side"), (F.col("high") >= F.col("r1")).alias("enters"), (F.col("low") <= F.col("pp")).alias("leaves"),
                 F.greatest("r1", "open").alias("entry_price"), F.least("pp", "open").alias("exit_price"))))
    rows = price.select(*SESSION, "time", "close", sides)

    in_time = Window.partitionBy(*SIDE).orderBy("time")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("turns", F.count_if(F.col("enters") & F.col("leaves")).over(so_far))
    settled = F.last(F.when(F.col("enters") != F.col("leaves"), F.struct("enters", "turns")), ignorenulls=True).over(so_far)
    rows = rows.withColumn("settled", settled)
    turned = (F.col("turns") - F.coalesce("settled.turns", F.lit(0))) % 2 == 1
    rows = rows.withColumn("invested", F.coalesce("settled.enters", F.lit(False)) != turned)
    held = F.lag("invested", 1, False).over(in_time)
    rows = rows.withColumns({"held": held, "is_last": F.lead("time").over(in_time).isNull()})

    rows = rows.withColumns({"entry": ~F.col("held") & F.col("enters"), "exit": F.col("held") & F.col("leaves")})
    events = rows.where("entry OR exit OR is_last")
    own = F.struct("time", "close", "exit_price", F.lit(False).alias("exit"))
    following = F.lead(F.struct("time", "close", "exit_price", "exit")).over(in_time)
    trades = events.withColumn("end", F.coalesce(following, own)).where("entry")
    sold = F.when(F.col("end.exit"), F.col("end.exit_price")).otherwise(F.col("end.close"))
    gain = F.when(F.col("side") == "long", sold - F.col("entry_price")).otherwise(F.col("entry_price") - sold)
    return trades.select(*SIDE, F.col("time").alias("entry_time"), "entry_price", F.col("end.time").alias("exit_time"), sold.alias("exit_price"),
                         F.when(F.col("end.exit"), "pivot").otherwise("session_end").alias("exit_reason"), rnd(gain, 6).alias("profit"))
