"""Validate landed bar text, quarantine bad rows and keep each bar's latest revision.

A landed row is valid when its time reads as one of the two accepted UTC
forms and its four prices are finite decimals above zero that form a
consistent bar (low at or below open and close, high at or above them).
Feeds resend bars with revised prices; of the valid rows sharing
``(feed, symbol, time)`` the one received last wins, and on equal arrival
times the larger close, then high, low and open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.clock import parse_bar_time, with_calendar
from barlytics.functions.prices import parse_decimal
from barlytics.operators.dedupe import latest_per_key
from barlytics.sources.tables import publish, upsert

PRICES = ["open", "high", "low", "close"]
BAR_KEY = ["feed", "symbol", "time"]
#: Revision order: later arrival first, then the larger close, high, low, open.
REVISION_ORDER = ["received_at", "close", "high", "low", "open"]

#: Quarantine reasons, in the order the checks run.
BAD_TIME, BAD_PRICE, INCONSISTENT = "bad_time", "bad_price", "inconsistent"


def typed_fields(raw: DataFrame) -> dict[str, Column]:
    """Typed time and prices parsed from the text columns."""
    fields = {"_time": parse_bar_time("time")}
    for c in PRICES:
        fields[f"_{c}"] = parse_decimal(c)
    return fields


def failure_reason() -> Column:
    """The first failing check of a row with typed fields, or null if valid."""
    t, o, h, l, c = (F.col(n) for n in ("_time", "_open", "_high", "_low", "_close"))
    bad_price = o.isNull() | h.isNull() | l.isNull() | c.isNull() | \
        (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0)
    inconsistent = (l > F.least(o, c)) | (h < F.greatest(o, c))
    return (F.when(t.isNull(), F.lit(BAD_TIME))
            .when(bad_price, F.lit(BAD_PRICE))
            .when(inconsistent, F.lit(INCONSISTENT)))


def checked(raw: DataFrame) -> DataFrame:
    """Raw rows with typed fields and a ``reason`` column (null when valid).

    The fields are made as one row by ``inline``, so that each text is parsed once, however
    often the checks and later filters use its value.
    """
    fields = F.struct(*[value.alias(name) for name, value in typed_fields(raw).items()])
    return raw.select("*", F.inline(F.array(fields))).withColumn("reason", failure_reason())


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every invalid raw row, copies included, with the first reason it fails."""
    text = [c for c in raw.columns if c != "received_at"]
    return checked(raw).where(F.col("reason").isNotNull()) \
        .select(*text, "received_at", "reason")


def valid_bars(raw: DataFrame, with_volume: bool = True) -> DataFrame:
    """Typed valid rows, before revisions are resolved."""
    cols = [
        F.col("feed"), F.col("symbol"), F.col("_time").alias("time"),
        *[F.col(f"_{c}").alias(c) for c in PRICES],
    ]
    if with_volume:
        cols.append(parse_decimal("volume").alias("volume"))
    cols.append(F.col("received_at"))
    return checked(raw).where(F.col("reason").isNull()).select(*cols)


def clean_bar_schema(with_volume: bool = True) -> str:
    volume = "volume double, " if with_volume else ""
    return ("feed string, symbol string, time timestamp, open double, high double, low double, close double, "
            f"{volume}trade_date date, hour_start timestamp, weekday string, clock string, received_at timestamp")


def clean_bar_columns(with_volume: bool = True) -> list[str]:
    return [field.split()[0] for field in clean_bar_schema(with_volume).split(", ")]


def land_bars(raw: DataFrame, with_volume: bool = True) -> DataFrame:
    """Clean bars: valid rows, latest revision per bar, calendar columns.

    One row per ``(feed, symbol, time)``.  Bars are dealt by key before copies and revisions
    collapse, so a task sorts its share of the bars and not all rows of a large input file.
    They are sorted by time first, which differs more often than the names of a few series.
    """
    valid = valid_bars(raw, with_volume).repartition(*BAR_KEY)
    latest = latest_per_key(valid, ["time", "feed", "symbol"], REVISION_ORDER)
    return with_calendar(latest).select(*clean_bar_columns(with_volume))


def store_bars(raw: DataFrame, clean: str, quarantine: str, batch: str, with_volume: bool = True) -> None:
    """Merge the valid rows of landed text into the clean table and note the others in the quarantine.

    The clean table is split by trading day; only days of ``raw`` are written, and of the
    stored and the new row of a bar the later revision stays.  The quarantine is split by
    ``batch``, so that storing a batch again adds nothing.
    """
    publish(quarantine_rows(raw).withColumn("batch", F.lit(batch)), quarantine, "batch")
    upsert(land_bars(raw, with_volume), clean, BAR_KEY, REVISION_ORDER, "trade_date")


DAILY_KEY = ["ticker", "date"]


def land_daily(raw: DataFrame) -> DataFrame:
    """One row per ``(ticker, date)``: the copy downloaded last, unchanged."""
    return latest_per_key(raw, DAILY_KEY, ["downloaded_at"])
