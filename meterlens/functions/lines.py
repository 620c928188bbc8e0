"""Column expressions that classify and parse raw meter lines.

A meter uploads text files of per-minute readings.  A well-formed line is::

    d/M/yyyy;HH:mm:ss;active;reactive;voltage;current;kitchen;laundry;heater

Every expression here is a built-in Spark SQL expression, so classification and
parsing run inside whole-stage codegen on the executors and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of ';'-separated fields in a reading line.
FIELD_COUNT = 9

# Line statuses, in the order they are tested; the first that applies wins.
STATUSES = ("null", "empty", "header", "missing", "short", "long", "bad_number", "ok")

# Characters U+0000-U+0020 are stripped from both ends of a field (a U+FEFF stays).
_EDGE_CONTROLS = "".join(chr(code) for code in range(0x21))

# Day and month of one or two digits, year of four or two digits (two meaning 20yy).
_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})\z"



def strip_controls(c: Column) -> Column:
    """Trim characters U+0000-U+0020 from both ends, as the feed's producers pad fields."""
    return F.btrim(c, F.lit(_EDGE_CONTROLS))


def drop_trailing_separators(value: Column) -> Column:
    """The line without trailing ';' characters (Java-style split drops those fields)."""
    return F.call_function("rtrim", F.lit(";"), value)


def split_fields(value: Column) -> Column:
    """Split a line on ';' after dropping trailing ';' characters.

    Trailing empty fields vanish, so ``a;b;;`` has two fields while ``a;;b`` has three.
    """
    return F.split(drop_trailing_separators(value), ";", -1)


def field(fields: Column, position: int) -> Column:
    """The trimmed field at a 1-based position, or null when the line is shorter."""
    return strip_controls(F.get(fields, position - 1))


# A nine-field line whose fields 3-9, once trimmed, are all decimal numbers; first of a size
# that a double surely holds, then of any size.
def _numbers_line(digits: str, exponent: str) -> str:
    number = rf"[+-]?[0-9]{digits}(\.[0-9]+)?([eE][+-]?{exponent})?"
    return rf"^[^;]*;[^;]*(;[\x00-\x20]*{number}[\x00-\x20]*){{7}}\z"


_USUAL_NUMBERS = _numbers_line("{1,200}", "0*[0-9]{1,2}")
_ANY_NUMBERS = _numbers_line("+", "[0-9]+")


def _holds_numbers(value: Column) -> Column:
    """Whether fields 3-9 are finite decimal numbers; rare sizes are read to be sure."""
    body = drop_trailing_separators(value)
    # One by one: a function over an array would take the whole status out of generated code.
    finite = F.lit(True)
    for position in range(3, FIELD_COUNT + 1):
        number = F.split_part(body, F.lit(";"), F.lit(position)).try_cast("double")
        finite = finite & F.coalesce(F.abs(number) < float("inf"), F.lit(False))
    return F.when(body.rlike(_USUAL_NUMBERS), True).when(body.rlike(_ANY_NUMBERS), finite).otherwise(False)


def field_count(value: Column) -> Column:
    """Number of ';'-separated fields once trailing ';' characters are dropped."""
    body = drop_trailing_separators(value)
    return F.length(body) - F.length(F.replace(body, F.lit(";"), F.lit(""))) + 1


def line_status(value: Column) -> Column:
    """The first status that applies to a raw line; see ``STATUSES``.

    Computed from the raw text with one separator count and one regular
    expression, so it stays cheap even where the optimizer copies it into a
    pushed-down filter.
    """
    count = field_count(value)
    return (
        F.when(value.isNull(), "null")
        .when(F.length(value) == 0, "empty")
        .when(value.contains("Date"), "header")
        .when(value.contains("?"), "missing")
        .when(count < FIELD_COUNT, "short")
        .when(count > FIELD_COUNT, "long")
        .when(~_holds_numbers(value), "bad_number")
        .otherwise("ok")
    )


# A wall-clock time with each part in range: hours 0-23, minutes and seconds 0-59.
_VALID_TIME = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])\z"

# Hour field before the first ':', 0-23 in one or two digits.
_VALID_HOUR = r"^([01]?[0-9]|2[0-3])\z"


def int_part(text: Column, delimiter: str, position: int) -> Column:
    """The integer at a 1-based position of ``text`` cut on a literal delimiter, else null."""
    return F.split_part(text, F.lit(delimiter), F.lit(position)).try_cast("int")


def two_digit_year(year_text: Column) -> Column:
    """Year number; a two-digit year means 20yy."""
    return year_text.try_cast("int") + F.when(F.length(year_text) == 2, 2000).otherwise(0)


def is_date_shape(text: Column) -> Column:
    """Day and month of one or two digits and a year of two or four, '/'-separated."""
    return text.rlike(_DATE_PATTERN)


def is_valid_time(text: Column) -> Column:
    """hours:minutes:seconds with every part in range."""
    return text.rlike(_VALID_TIME)


def is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def days_in_month(year: Column, month: Column) -> Column:
    return (
        F.when(month.isin(4, 6, 9, 11), 30)
        .when(month == 2, F.when(is_leap(year), 29).otherwise(28))
        .otherwise(31)
    )


def calendar_date(shape_ok: Column, year: Column, month: Column, day: Column) -> Column:
    """The date of checked parts, null when the day does not exist (31/2, 0/13)."""
    valid = shape_ok & month.between(1, 12) & (day >= 1) & (day <= days_in_month(year, month))
    return F.when(valid, F.date_add(F.make_date(year, month, F.lit(1)), day - 1))


def parse_hour(text: Column) -> Column:
    """The integer before the first ':' of the time field when it is 0-23, else null."""
    head = F.substring_index(text, ":", 1)
    return F.when(head.rlike(_VALID_HOUR), head.try_cast("int"))


def wall_clock(date: Column, time_ok: Column, hours: Column, minutes: Column, seconds: Column) -> Column:
    """Date plus a checked time of day as ``timestamp_ntz``; null when either is invalid."""
    offset = hours * 3600 + minutes * 60 + seconds
    moment = F.timestamp_add("SECOND", offset, date.cast("timestamp_ntz"))
    return F.when(date.isNotNull() & time_ok, moment)
