"""Classify raw feed lines and turn the good ones into typed readings.

Every job starts here.  Each line gets exactly one status (see
``meterlens.functions.lines.STATUSES``); ``ok`` lines become readings and all
others can be diverted to a quarantine table, so kept plus rejected rows always
account for the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.lines import (
    calendar_date,
    field,
    int_part,
    is_date_shape,
    is_valid_time,
    line_status,
    parse_hour,
    split_fields,
    two_digit_year,
    wall_clock,
)
from meterlens.functions.measures import MEASURES, exact_sum

# Columns of a typed reading, in output order.
READING_COLUMNS = (
    "meter_id",
    "site_id",
    "file_name",
    "line_no",
    "landed_at",
    "date",
    "hour",
    "ts",
    *MEASURES,
)

REJECT_COLUMNS = ("meter_id", "file_name", "line_no", "landed_at", "status", "value")

# Statuses that make a strict ingest fail: the line is present but malformed.
STRICT_FAILURES = ("long", "bad_number")

_FIELDS = "_fields"


def classify_lines(feed: DataFrame) -> DataFrame:
    """Add the line ``status`` to every feed row."""
    return feed.withColumn("status", line_status(F.col("value")))


def _typed(classified: DataFrame, keep: tuple[str, ...] = (), columns: tuple[str, ...] | None = None) -> DataFrame:
    """Typed reading columns, built in stages so every part is computed once per row.

    ``columns`` names the reading columns to build; by default all of them.

    The typed values leave through ``inline`` of a one-element array.  Filters
    that later jobs place on ``date``, ``hour`` or ``ts`` therefore stay above
    the parse instead of being pushed below it, where the optimizer would copy
    the whole parse into the filter and evaluate it twice.
    """
    c = F.col
    split = classified.withColumn(_FIELDS, split_fields(c("value")))
    texts = split.withColumns(
        {
            "_d": field(c(_FIELDS), 1),
            "_t": field(c(_FIELDS), 2),
            **{m: field(c(_FIELDS), 3 + i).try_cast("double") for i, m in enumerate(MEASURES)},
        }
    )
    parts = texts.withColumns(
        {
            "_day": int_part(c("_d"), "/", 1),
            "_month": int_part(c("_d"), "/", 2),
            "_year": two_digit_year(F.split_part(c("_d"), F.lit("/"), F.lit(3))),
            "_date_ok": is_date_shape(c("_d")),
            "_hh": int_part(c("_t"), ":", 1),
            "_mi": int_part(c("_t"), ":", 2),
            "_ss": int_part(c("_t"), ":", 3),
            "_time_ok": is_valid_time(c("_t")),
            "hour": parse_hour(c("_t")),
        }
    )
    dated = parts.withColumn("date", calendar_date(c("_date_ok"), c("_year"), c("_month"), c("_day")))
    timed = dated.withColumn("ts", wall_clock(c("date"), c("_time_ok"), c("_hh"), c("_mi"), c("_ss")))
    wanted = [x for x in READING_COLUMNS if columns is None or x in columns]
    parsed = [x for x in ("date", "hour", "ts", *MEASURES) if x in wanted]
    passthrough = [x for x in (*wanted, *keep) if x not in parsed]
    if not parsed:
        return timed.select(*passthrough)
    fenced = timed.select(*passthrough, F.inline(F.array(F.struct(*parsed))))
    return fenced.select(*wanted, *keep)


def classify_and_parse(feed: DataFrame) -> DataFrame:
    """Every feed row with its status and raw value, plus the typed reading columns.

    Typed columns are meaningful only where ``status`` is ``ok``; elsewhere they
    are nulled so that per-file and per-meter summaries can count all rows and
    read times of good rows in a single pass.
    """
    typed = _typed(classify_lines(feed), keep=("status", "value"))
    ok = F.col("status") == "ok"
    parsed = ("date", "hour", "ts", *MEASURES)
    return typed.select(
        *(F.when(ok, F.col(c)).alias(c) if c in parsed else F.col(c) for c in typed.columns)
    )


def parse_readings(feed: DataFrame, strict: bool = False, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Typed readings from the ``ok`` lines of a feed, repeats kept.

    A job that names the ``columns`` it uses spares the parsing of all others.

    With ``strict`` the job fails at the first ``long`` or ``bad_number`` line
    instead of silently skipping it; the check sits inside the filter, so it costs
    no extra pass.
    """
    classified = classify_lines(feed)
    status = F.col("status")
    keep = status == "ok"
    if strict:
        keep = F.when(
            status.isin(*STRICT_FAILURES),
            F.raise_error(F.concat(F.lit("malformed feed line ("), status, F.lit("): "),
                                   F.coalesce(F.col("file_name"), F.lit("?")), F.lit(":"),
                                   F.col("line_no").cast("string"))),
        ).otherwise(keep)
    return _typed(classified.filter(keep), columns=columns)


def reject_lines(feed: DataFrame) -> DataFrame:
    """Every feed row that is not ``ok``, with its status and the raw value unchanged."""
    return classify_lines(feed).filter(F.col("status") != "ok").select(*REJECT_COLUMNS)


def line_quality(feed: DataFrame) -> DataFrame:
    """Number of feed rows per status; the counts sum to the feed's row count."""
    return classify_lines(feed).groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def measure_presence(table: DataFrame) -> DataFrame:
    """Per measure, how many finite values are present and their exact sum.

    ``table`` has the date, the time and the seven measures in file order under
    any names (as a delimited reader with a header gives them); measures are
    taken by position.
    """
    columns = table.columns[2 : 2 + len(MEASURES)]
    numbers = [F.col(f"`{c}`").try_cast("double") for c in columns]
    finite = [F.when(F.abs(n) < float("inf"), n) for n in numbers]
    wide = table.agg(
        *(F.count(n).alias(f"n{i}") for i, n in enumerate(finite)),
        *(exact_sum(n).alias(f"s{i}") for i, n in enumerate(finite)),
    )
    pairs = ", ".join(f"'{m}', n{i}, s{i}" for i, m in enumerate(MEASURES))
    return wide.select(F.expr(f"stack({len(MEASURES)}, {pairs}) as (measure, present, total)"))
