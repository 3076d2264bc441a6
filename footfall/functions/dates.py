"""Calendar expressions.

All inputs are zone-less timestamps or dates, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasons by month number (meteorological, northern hemisphere).
SEASON_MONTHS = {
    "winter": [12, 1, 2],
    "spring": [3, 4, 5],
    "summer": [6, 7, 8],
    "autumn": [9, 10, 11],
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp (or the date itself)."""
    return F.to_date(_col(ts))


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the calendar day of ``ts``."""
    return F.trunc(day_of(ts), "week")


def is_weekend(ts: Column | str) -> Column:
    """Saturday or Sunday; NULL for a NULL input."""
    return F.weekday(day_of(ts)) >= 5


def season(month: Column | str) -> Column:
    m = _col(month)
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when if expr is None else expr.when)(m.isin(months), F.lit(name))
    return expr
