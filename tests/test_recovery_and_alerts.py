"""Worked cases for unfinished requests and alert hours. All requests and messages are made up."""

from __future__ import annotations

import datetime as dt
import json
from aerocast.operators.reports import alert_summary


def test_each_hour_counts_for_the_newest_forecast_only(spark):
    day = dt.datetime(2024, 3, 4)
    forecast = lambda rid, hour, minute, value, location=1: (rid, location, f"2024-03-04T{hour:02d}:{minute:02d}:00", day + dt.timedelta(hours=hour), [float(value)] * 98)
    rows = [
        forecast(1, 0, 10, 160), forecast(2, 6, 5, 250), forecast(3, 6, 5, 90), forecast(4, 6, 1, 250), forecast(5, 20, 0, 150.5),
        forecast(6, 0, 0, 10, location=2),
    ]
    schema = "request_id long, id_location long, request_time string, h0 timestamp_ntz, predictions array<double>"
    got = {(r.id_location, r.valid_date.day): r[2:] for r in alert_summary(spark.createDataFrame(rows, schema)).collect()}
    assert got[1, 4] == (6 + 4, 0, day)
    assert got[1, 5] == (24, 0, dt.datetime(2024, 3, 5))
    assert got[1, 8] == (22, 0, dt.datetime(2024, 3, 8))
    assert got[2, 4] == (0, 0, None) and got[2, 8] == (0, 0, None)
    assert len(got) == 10
