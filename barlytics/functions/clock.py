"""Clock and calendar expressions on UTC bar times.

Jobs run with the session time zone set to UTC (see ``config.use_utc``), so
``date_trunc``, ``date_format`` and ``to_date`` render bar times in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The two accepted spellings of a landed bar time, both meaning UTC:
#: ISO with a Z suffix, and date and time separated by a space with no zone.
ISO_Z_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
SPACE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

#: Wall-clock zone used for display times.
DISPLAY_TZ = "America/Chicago"

#: UTC clock time at which the next trading day starts.
DEFAULT_ROLLOVER = "22:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bar_time(text) -> Column:
    """Parse landed time text into a UTC timestamp; null when not accepted.

    Only the two forms in ``ISO_Z_TIME`` and ``SPACE_TIME`` are accepted,
    after trimming; impossible dates such as February 30 give null.
    """
    t = F.trim(_col(text))
    accepted = t.rlike(ISO_Z_TIME) | t.rlike(SPACE_TIME)
    normal = F.concat(F.substring(t, 1, 10), F.lit("T"), F.substring(t, 12, 8), F.lit("Z"))
    return F.when(accepted, normal.try_cast("timestamp"))


def rollover_offset_seconds(rollover: str = DEFAULT_ROLLOVER) -> int:
    """Seconds to add to a time so that its date is the trading date."""
    hh, mm = (int(p) for p in rollover.split(":"))
    return (24 * 3600 - (hh * 3600 + mm * 60)) % (24 * 3600)


def trade_date(time, rollover: str = DEFAULT_ROLLOVER, tz: str | None = None) -> Column:
    """Trading date: from ``rollover`` onward a bar belongs to the next day.

    ``rollover`` is a UTC clock time, or one on the wall clock of ``tz``, daylight saving
    included.  With the default 22:00 UTC this is the date of ``time + 2 hours``.
    """
    offset = rollover_offset_seconds(rollover)
    wall = _col(time) if tz is None else F.from_utc_timestamp(_col(time), tz)
    return F.to_date(wall + F.make_dt_interval(secs=F.lit(offset)))


def session_start(trade_date, rollover: str, tz: str) -> Column:
    """The instant at which the session of ``trade_date`` starts: ``rollover`` in ``tz`` on the day before."""
    wall = F.to_timestamp(_col(trade_date)) - F.make_dt_interval(secs=F.lit(rollover_offset_seconds(rollover)))
    return F.to_utc_timestamp(wall, tz)


def hour_bucket(time) -> Column:
    """Start of the hour that contains ``time``."""
    return F.date_trunc("hour", _col(time))


def weekday_name(time) -> Column:
    """English day name, such as Monday."""
    return F.date_format(_col(time), "EEEE")


def clock_label(time) -> Column:
    """Time of day as ``HH:mm``."""
    return F.date_format(_col(time), "HH:mm")


def with_calendar(df, time: str = "time"):
    """Add ``trade_date``, ``hour_start``, ``weekday`` and ``clock`` columns."""
    return df.withColumns({
        "trade_date": trade_date(time),
        "hour_start": hour_bucket(time),
        "weekday": weekday_name(time),
        "clock": clock_label(time),
    })


def local_time(time, tz: str = DISPLAY_TZ) -> Column:
    """Wall-clock time in ``tz`` as a zone-less timestamp, daylight saving included."""
    return F.from_utc_timestamp(_col(time), tz).cast("timestamp_ntz")


def in_clock_window(time, start: str, end: str) -> Column:
    """True when the ``HH:mm`` clock of ``time`` lies in ``[start, end)``.

    A window whose start is later than its end wraps past midnight.
    """
    c = clock_label(time)
    if start > end:
        return (c >= F.lit(start)) | (c < F.lit(end))
    return (c >= F.lit(start)) & (c < F.lit(end))


def is_weekday(time) -> Column:
    """Monday to Friday, in UTC (``weekday`` numbers Monday as 0)."""
    return F.weekday(_col(time)) < 5
