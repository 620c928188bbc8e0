"""Small invented feeds used across the tests.

Every line here is made up for the tests; none comes from a real meter.
"""

from __future__ import annotations

import datetime as dt

from meterlens.sources.feed import FEED_SCHEMA

HEADER = (
    "Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;"
    "Sub_metering_1;Sub_metering_2;Sub_metering_3"
)

# Fourteen lines: eight ok, one header, one empty, two with missing values, two short.
GOLDEN_LINES = [
    HEADER,
    "30/12/2006;07:00:00;1.000;0.100;240.000;4.000;1.000;0.000;10.000",
    "31/12/2006;07:01:00;2.000;0.200;238.000;8.000;2.000;1.000;12.000",
    "1/1/2007;19:00:00;3.000;0.300;236.000;12.000;30.000;2.000;18.000",
    "2/1/07;19:01:00;5.000;0.100;234.000;20.000;36.000;4.000;16.000",
    "30/12/2007;00:00:00;1.000;0.200;244.000;4.000;0.000;0.000;2.000",
    "7/1/2007;00:01:00;0.500;0.000;242.000;2.000;0.000;0.000;0.000;;",
    "29/2/2008; 12:30:00 ; 4.000 ;0.400;235.000;16.000;20.000;30.000;17.000",
    "15/7/2008;23:59:00;0.250;0.050;243.000;1.000;0.000;1.000;1.000",
    "",
    "4/3/2007;09:00:00;?;?;?;?;?;?;",
    "4/3/2007;09:01:00;1.000;?;240.000;4.000;9.000;9.000;9.000",
    "3/3/2007;10:00:00;1.000;0.100",
    "3/3/2007;10:01:00;1.000;0.100;240.000;4.000;0.000;0.000;",
]

LANDED = dt.datetime(2008, 8, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def feed_rows(lines, meter_id=1, site_id=10, file_name="landing/S1/M1/upload.txt", landed_at=LANDED, first_line=1):
    return [(site_id, meter_id, file_name, first_line + i, line, landed_at) for i, line in enumerate(lines)]


def feed_frame(spark, lines, **kwargs):
    return spark.createDataFrame(feed_rows(lines, **kwargs), FEED_SCHEMA)
