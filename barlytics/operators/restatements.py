"""Sessions whose bars changed after the session had ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.clock import trade_date
from barlytics.sources.landing import BAR_KEY, PRICES, REVISION_ORDER

SESSION = ["feed", "symbol", "trade_date"]


def session_restatements(valid: DataFrame) -> DataFrame:
    """Sessions with late or revised bars, and their prices now and at their end at 22:00 UTC.

    ``valid`` holds every valid landed row, revisions included.  A bar's latest revision of all and
    of those received by the session's end come from one grouped aggregate, so rows landed many
    times are combined before the shuffle.
    """
    values = [*PRICES, "volume"]
    revision = F.struct(*REVISION_ORDER, "volume")
    in_time = F.col("received_at") <= F.to_timestamp("trade_date") + F.expr("INTERVAL 22 HOURS")
    bars = valid.withColumn("trade_date", trade_date("time")).groupBy(*BAR_KEY, "trade_date").agg(
        F.max(revision).alias("now"), F.max(F.when(in_time, revision)).alias("then"))
    same = F.struct(*[F.col(f"now.{c}") for c in values]).eqNullSafe(F.struct(*[F.col(f"then.{c}") for c in values]))
    known = F.col("then").isNotNull()
    known_at = F.when(known, F.col("time"))
    sessions = bars.groupBy(*SESSION).agg(
        F.count_if(~known).alias("late_bars"), F.count_if(known & ~same).alias("revised_bars"),
        F.min_by("now.open", "time").alias("day_open"), F.max("now.high").alias("day_high"),
        F.min("now.low").alias("day_low"), F.max_by("now.close", "time").alias("day_close"), F.count("*").alias("bars"),
        F.min_by("then.open", known_at).alias("then_open"), F.max("then.high").alias("then_high"),
        F.min("then.low").alias("then_low"), F.max_by("then.close", known_at).alias("then_close"), F.count("then").alias("then_bars"))
    return sessions.where("late_bars + revised_bars > 0")
