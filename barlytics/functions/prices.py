"""Price parsing, rounding and level formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text) -> Column:
    """Trimmed decimal text as a double; null for anything else.

    Words such as ``NaN`` or ``Infinity``, spreadsheet errors, dashes and
    empty strings all give null, so every result is finite.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def rnd(x, places: int) -> Column:
    """Round half away from zero to ``places`` decimals."""
    return F.round(_col(x), places)


def pivot_level_columns(o, h, l, c) -> dict[str, Column]:
    """Classic floor-trader pivot, resistance and support levels.

    ``pp`` is the three-price pivot that the levels are built on; ``p`` is
    the four-price pivot that includes the open.
    """
    o, h, l, c = (_col(x) for x in (o, h, l, c))
    pp = (h + l + c) / 3
    levels = {
        "pp": pp,
        "p": (o + h + l + c) / 4,
        "r1": 2 * pp - l,
        "r2": pp + h - l,
    }
    for n in (3, 4, 5):
        levels[f"r{n}"] = h + (n - 1) * (pp - l)
    levels["s1"] = 2 * pp - h
    levels["s2"] = pp - h + l
    for n in (3, 4, 5):
        levels[f"s{n}"] = l - (n - 1) * (h - pp)
    return levels


PIVOT_COLUMNS = ["pp", "p", "r1", "r2", "r3", "r4", "r5", "s1", "s2", "s3", "s4", "s5"]


def with_pivot_levels(df, o="open", h="high", l="low", c="close"):
    """Add the pivot level columns in ``PIVOT_COLUMNS`` order."""
    levels = pivot_level_columns(o, h, l, c)
    return df.withColumns({k: levels[k] for k in PIVOT_COLUMNS})
