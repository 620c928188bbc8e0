"""Week numbering of reading dates.

Two rules are offered:

* ``us`` (the default): weeks start on Sunday and week 1 is the week holding
  1 January.  The week is paired with the *calendar* year of the date, so Sunday
  2023-12-31 is keyed ``2023_1``.
* ``iso``: ISO 8601 weeks, Monday first, paired with the ISO week-numbering year.

Readings whose date is unknown fall in year 1900, week 0 (key ``1900_0``) under
both rules, so they stay visible in weekly profiles instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_RULES = ("us", "iso")

# Placeholder year and week for readings without a usable date.
UNKNOWN_YEAR = 1900
UNKNOWN_WEEK = 0


def us_week(date: Column) -> Column:
    """Week of year, Sunday-first, week 1 holding 1 January.

    The Saturday ending the date's week lies ``7 - dayofweek`` days ahead (Spark's
    ``dayofweek`` gives 1 for Sunday); its day of year, rounded up to whole weeks,
    is the week number.  When that Saturday falls in the next year, the week is
    that year's week 1.
    """
    saturday = F.date_add(date, F.lit(7) - F.dayofweek(date))
    return ((F.dayofyear(saturday) + F.lit(6)) / F.lit(7)).cast("int")


def week_columns(date: Column, rule: str = "us") -> tuple[Column, Column]:
    """(year, week) columns for a date under a week rule, 1900/0 when the date is null."""
    if rule == "us":
        year, week = F.year(date), us_week(date)
    elif rule == "iso":
        year, week = F.extract(F.lit("YEAROFWEEK"), date), F.weekofyear(date)
    else:
        raise ValueError(f"week rule must be one of {WEEK_RULES}, got {rule!r}")
    return (
        F.coalesce(year.cast("int"), F.lit(UNKNOWN_YEAR)),
        F.coalesce(week.cast("int"), F.lit(UNKNOWN_WEEK)),
    )


def week_key(year: Column, week: Column) -> Column:
    """``<year>_<week>`` without zero padding, e.g. ``2021_7``."""
    return F.concat_ws("_", year.cast("string"), week.cast("string"))
