"""Hourly moves of markets against those of a reference market, earlier and later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.prices import rnd

SERIES = ["feed", "symbol"]


def hourly_moves(hourly: DataFrame) -> DataFrame:
    """Relative move of each hour's close from that of the hour before; hours after a gap have none.

    Each close is sent to its own hour and to the next one, where the two meet in a grouping.
    """
    hour = F.col("hour_start")
    sent = F.array(F.struct(hour.alias("hour"), F.col("close").alias("now"), F.lit(None).cast("double").alias("before")),
                   F.struct((hour + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.lit(None).cast("double").alias("now"), F.col("close").alias("before")))
    met = hourly.select(*SERIES, F.inline(sent)).groupBy(*SERIES, "hour").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    return met.select(*SERIES, "hour", rnd(F.col("now") / F.col("before") - 1, 12).alias("move")).where("move IS NOT NULL")


def lead_lag(hourly: DataFrame, leader: str = "AURX", hours: int = 3) -> DataFrame:
    """Correlation of each symbol's moves with the ``leader``'s in the same feed, up to ``hours`` earlier and later.

    At a positive lag the other symbol moved first.  The correlation is null when one of the two
    sides never varies.
    """
    moves = hourly_moves(hourly)
    lag = F.explode(F.sequence(F.lit(-hours), F.lit(hours))).alias("lag")
    led = moves.where(F.col("symbol") == leader).select("feed", F.col("hour").alias("led"), F.col("move").alias("led_move"), lag)
    led = led.select("feed", (F.col("led") - F.make_dt_interval(hours=F.col("lag"))).alias("hour"), "lag", "led_move")
    pairs = moves.where(F.col("symbol") != leader).join(led, ["feed", "hour"])
    varied = (F.min("move") < F.max("move")) & (F.min("led_move") < F.max("led_move"))
    return pairs.groupBy(*SERIES, "lag").agg(F.count("*").alias("n"), F.when(varied, F.corr("move", "led_move")).alias("correlation"))
