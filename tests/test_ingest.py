from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlens.functions.measures import MEASURES
from meterlens.operators.ingest import classify_lines, line_quality, parse_readings, reject_lines
from meterlens.operators.usage import week_calendar
from tests.fixtures import GOLDEN_LINES, feed_frame

BASE = "1/1/2007;10:00:00;1;0;240;4;1;2;3"


def status_of(spark, line):
    return classify_lines(feed_frame(spark, [line])).first()["status"]


def test_golden_statuses(spark):
    counts = {r["status"]: r["n"] for r in line_quality(feed_frame(spark, GOLDEN_LINES)).collect()}
    assert counts == {"ok": 8, "header": 1, "empty": 1, "missing": 2, "short": 2}


@pytest.mark.parametrize(
    "line, status",
    [
        (None, "null"),
        ("", "empty"),
        ("   ", "short"),
        (BASE + ";4", "long"),
        (BASE + ";;;", "ok"),
        (BASE.replace(";240;", ";abc;"), "bad_number"),
        (BASE.replace(";240;", ";;"), "bad_number"),
        (BASE.replace(";1;2;3", ";NaN;2;3"), "bad_number"),
        (BASE.replace(";1;2;3", ";Infinity;2;3"), "bad_number"),
        (BASE.replace(";240;", ";1,250;"), "bad_number"),
        (BASE.replace(";240;", ";−240;"), "bad_number"),
        (BASE.replace(";240;", ";--;"), "bad_number"),
        (BASE.replace(";240;", ";\t240;"), "ok"),
        (BASE.replace(";240;", "; -2.5e1 ;"), "ok"),
        ("\t" + BASE, "ok"),
        ("date;time;a;b;c;d;e;f;g", "bad_number"),
        ("x" * 5000, "short"),
        (BASE.replace("1/1/2007", "Date"), "header"),
    ],
)
def test_malformed_lines(spark, line, status):
    assert status_of(spark, line) == status


def parsed(spark, line):
    return parse_readings(feed_frame(spark, [line])).first()


def test_parse_values(spark):
    row = parsed(spark, "29/2/2008; 12:30:00 ; 4.000 ;0.400;235.000;16.000;20.000;30.000;17.000")
    assert row["date"] == dt.date(2008, 2, 29)
    assert row["hour"] == 12
    assert row["ts"] == dt.datetime(2008, 2, 29, 12, 30, 0)
    assert [row[m] for m in MEASURES] == [4.0, 0.4, 235.0, 16.0, 20.0, 30.0, 17.0]


@pytest.mark.parametrize(
    "date_text, expected",
    [
        ("2/1/21", dt.date(2021, 1, 2)),
        ("02/01/2021", dt.date(2021, 1, 2)),
        ("31/2/2022", None),
        ("0/13/2021", None),
        ("29/2/2023", None),
        ("29/2/2024", dt.date(2024, 2, 29)),
        ("junk", None),
        ("﻿9/8/2023", None),
        ("1/1/20210", None),
    ],
)
def test_dates(spark, date_text, expected):
    assert parsed(spark, BASE.replace("1/1/2007", date_text))["date"] == expected


@pytest.mark.parametrize(
    "time_text, hour, has_ts",
    [("24:00:00", None, False), ("7:5", 7, False), ("07:05:09", 7, True), ("23:59:60", 23, False), (" 9:00:00", 9, True)],
)
def test_times(spark, time_text, hour, has_ts):
    row = parsed(spark, BASE.replace("10:00:00", time_text))
    assert row["hour"] == hour
    assert (row["ts"] is not None) == has_ts


def test_kept_plus_rejected_is_input(spark):
    feed = feed_frame(spark, GOLDEN_LINES)
    assert parse_readings(feed).count() + reject_lines(feed).count() == feed.count()


def test_strict_mode_fails_on_long_lines(spark):
    feed = feed_frame(spark, [BASE, BASE + ";4"])
    with pytest.raises(Exception, match="malformed feed line"):
        parse_readings(feed, strict=True).collect()
    assert parse_readings(feed_frame(spark, [BASE]), strict=True).count() == 1


@pytest.mark.parametrize(
    "day, us_key, iso_key",
    [
        ("31/12/2005", "2005_53", "2005_52"),
        ("16/12/2006", "2006_50", "2006_50"),
        ("17/12/2006", "2006_51", "2006_50"),
        ("31/12/2006", "2006_1", "2006_52"),
        ("1/1/2007", "2007_1", "2007_1"),
        ("7/1/2007", "2007_2", "2007_1"),
        ("30/12/2007", "2007_1", "2007_52"),
        ("29/2/2008", "2008_9", "2008_9"),
        ("1/1/2010", "2010_1", "2009_53"),
        ("25/12/2022", "2022_53", "2022_51"),
        ("31/12/2023", "2023_1", "2023_52"),
        ("1/1/2021", "2021_1", "2020_53"),
    ],
)
def test_week_rules(spark, day, us_key, iso_key):
    readings = parse_readings(feed_frame(spark, [BASE.replace("1/1/2007", day)]))
    assert week_calendar(readings, "us").first()["week_key"] == us_key
    assert week_calendar(readings, "iso").first()["week_key"] == iso_key


def test_rejects_keep_raw_values(spark):
    long_value = "x;" * 3000
    rejects = reject_lines(feed_frame(spark, [None, long_value, BASE])).orderBy("line_no").collect()
    assert [r["status"] for r in rejects] == ["null", "long"]
    assert rejects[1]["value"] == long_value
    assert rejects[0]["value"] is None


def test_parse_has_no_python_evaluation(spark):
    plan = parse_readings(feed_frame(spark, GOLDEN_LINES)).filter(F.col("ts").isNotNull())
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text
