from __future__ import annotations

import datetime as dt

from meterlens.operators import dedup
from meterlens.operators.ingest import parse_readings
from meterlens.plans import stored_tables
from meterlens.sources.feed import FEED_SCHEMA, METERS_SCHEMA
from tests.fixtures import feed_rows

DAY = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)


def line(date, kitchen):
    return f"{date};10:00:00;1.000;0.100;240.000;4.000;{kitchen}.000;0.000;0.000"


def batches(spark):
    """Made-up uploads: January and February, a corrected January minute, and March alone."""
    uploads = [
        (["5/1/2021", "5/2/2021"], 1, 0),
        (["5/1/2021"], 7, 1),
        (["5/3/2021"], 3, 2),
    ]
    return [
        parse_readings(
            spark.createDataFrame(feed_rows([line(d, kitchen) for d in dates], landed_at=DAY + dt.timedelta(days=day)), FEED_SCHEMA)
        )
        for dates, kitchen, day in uploads
    ]


def kitchen_by_month(spark, table):
    return {r["ts"].month: r["kitchen_wh"] for r in stored_tables.stored_readings(spark, table).collect()}


def test_merges_in_any_order_and_twice_give_one_table(spark, tmp_path):
    first, corrected, march = batches(spark)
    for name, order in {"a": (first, corrected, march, first), "b": (march, corrected, first)}.items():
        table = str(tmp_path / name)
        for batch in order:
            stored_tables.merge_readings(batch, table)
        rows = stored_tables.stored_readings(spark, table)
        assert rows.count() == 3
        assert kitchen_by_month(spark, table) == {1: 7.0, 2: 1.0, 3: 3.0}
        assert set(dedup.CURRENT_COLUMNS) <= set(rows.columns)


def test_only_touched_months_are_written_and_readers_wait_for_the_commit(spark, tmp_path, monkeypatch):
    first, corrected, _ = batches(spark)
    table = str(tmp_path / "readings")
    assert stored_tables.stored_readings(spark, table).count() == 0
    stored_tables.merge_readings(first, table)
    with monkeypatch.context() as stopped:
        stopped.setattr(stored_tables, "commit_run", lambda *_: None)
        stored_tables.merge_readings(corrected, table)
    assert kitchen_by_month(spark, table) == {1: 1.0, 2: 1.0}
    assert stored_tables.merge_readings(corrected, table) == 2
    assert kitchen_by_month(spark, table) == {1: 7.0, 2: 1.0}
    assert [p.name for p in (tmp_path / "readings/data/run=2").glob("month=*")] == ["month=2021-01"]


def test_an_empty_batch_changes_nothing(spark, tmp_path):
    first, *_ = batches(spark)
    table = str(tmp_path / "readings")
    stored_tables.merge_readings(first.limit(0), table)
    assert stored_tables.stored_readings(spark, table).count() == 0
    stored_tables.merge_readings(first, table)
    stored_tables.merge_readings(first.limit(0), table)
    assert kitchen_by_month(spark, table) == {1: 1.0, 2: 1.0}


def test_current_meters_keep_the_latest_version(spark, tmp_path):
    def version(meter, status, day):
        values = {"meter_id": meter, "serial_no": f"M{meter}", "status": status, "updated_at": DAY + dt.timedelta(days=day)}
        return spark.createDataFrame([tuple(values.get(f.name) for f in METERS_SCHEMA.fields)], METERS_SCHEMA)

    table = str(tmp_path / "meters")
    for log in (version(1, "removed", 5), version(1, "active", 0), version(2, "active", 1), version(2, "active", 1)):
        stored_tables.merge_meters(log, table)
    found = {r["meter_id"]: r["status"] for r in stored_tables.stored_meters(spark, table).collect()}
    assert found == {1: "removed", 2: "active"}
