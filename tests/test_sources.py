from __future__ import annotations

from meterlens.operators.ingest import line_quality
from meterlens.sources.feed import read_feed_csv, read_landing_files
from meterlens.operators.ingest import measure_presence
from tests.fixtures import GOLDEN_LINES


def test_landing_text_files(spark, tmp_path):
    # Upload files made up for the test, laid out as landing/<site_code>/<serial_no>/<name>.txt.
    folder = tmp_path / "landing" / "ST01" / "EM-1"
    folder.mkdir(parents=True)
    (folder / "20070101T0000_000000001.txt").write_text("\n".join(l for l in GOLDEN_LINES) + "\n")
    (folder / "20070102T0000_000000002.txt").write_text("﻿1/1/2007;10:00:00;1;0;240;4;1;2;3\r\n")
    meters = spark.createDataFrame([(7, "EM-1")], "meter_id bigint, serial_no string")
    sites = spark.createDataFrame([(3, "ST01")], "site_id bigint, site_code string")
    feed = read_landing_files(spark, str(tmp_path / "landing"), meters, sites)
    rows = feed.orderBy("file_name", "line_no").collect()
    assert len(rows) == len(GOLDEN_LINES) + 1
    assert {(r["meter_id"], r["site_id"]) for r in rows} == {(7, 3)}
    first = [r for r in rows if r["file_name"].endswith("000000001.txt")]
    assert [r["line_no"] for r in first] == list(range(1, len(GOLDEN_LINES) + 1))
    assert [r["value"] for r in first] == GOLDEN_LINES
    assert first[0]["file_name"] == "landing/ST01/EM-1/20070101T0000_000000001.txt"
    counts = {r["status"]: r["n"] for r in line_quality(feed).collect()}
    assert counts == {"ok": 9, "header": 1, "empty": 1, "missing": 2, "short": 2}


def test_delimited_files_with_header(spark, tmp_path):
    # A made-up delimited file: header, two readings, one with a missing measure.
    path = tmp_path / "readings.csv"
    path.write_text(
        "Date;Time;a;b;c;d;e;f;g\n"
        "1/1/2007;10:00:00;1.5;0.1;240;4;1;2;3\n"
        "1/1/2007;10:01:00;2.5;?;241;5;0;1;2\n"
    )
    totals = {r["measure"]: (r["present"], r["total"]) for r in measure_presence(read_feed_csv(spark, str(path))).collect()}
    assert totals["active_power_kw"] == (2, 4.0)
    assert totals["reactive_power_kw"] == (1, 0.1)
    assert totals["water_heater_and_ac_wh"] == (2, 5.0)
