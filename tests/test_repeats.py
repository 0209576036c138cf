"""Streams take in each request once, however late it or a repeat of it comes. All messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from aerocast.plans import streams
from aerocast.sources.tables import Tables
from tests import builders as B

UTC = dt.timezone.utc
START = dt.datetime(2023, 6, 21, 6, 30, tzinfo=UTC)
TIMES = {1: "2023-06-21T06:30:00", 2: "2023-06-21T06:40:00.5", 3: "2023-06-22T06:30:00"}


def message(msg_id, topic, request_id, days=0.0, status=None, text=None):
    status = status or {"starter": "START", "data_status": "GREAT"}[topic]
    body = {"request_time": TIMES[request_id], "id_location": 7, "status": status, "request_id": request_id}
    return (msg_id, topic, 0, msg_id, START + dt.timedelta(days=days), json.dumps(body) if text is None else text)


@pytest.fixture()
def tables(spark, tmp_path):
    root = str(tmp_path / "data")
    docs = {"traffic_docs": [], "air_docs": [], "weather_docs": []}
    for rid in (1, 2):
        docs["traffic_docs"].append(B.traffic_doc(rid, 7, TIMES[rid]))
        docs["air_docs"].append(B.air_doc(rid, 7, TIMES[rid], [40, 41]))
        docs["weather_docs"].append(B.weather_doc(rid, 7, TIMES[rid], "2023-06-21", B.plain_hours()))
    B.write_tables(spark, root, {
        "requests": [B.request_row(rid, 7, t) for rid, t in TIMES.items()],
        "locations": [B.location_row(7)], "traffic_profile": B.profile_rows(), **docs,
    })
    return Tables(spark, root)


@pytest.mark.parametrize("job, rows", [
    ("stream_cache_gate", 3),
    ("stream_forecast", 1),
    ("stream_ingest", 2),
    ("stream_request_intake", 3),
    ("stream_request_status", 2),
    ("stream_request_volume", 2),
])
def test_jobs_stream_tables_kept_as_folders(spark, tables, job, rows):
    B.write_tables(spark, tables.root, {"status_messages": [
        message(1, "starter", 1), message(2, "starter", 2), message(3, "data_status", 1, 0.001), message(4, "starter", 1, 1.0), message(5, "data_status", 1, 1.0),
    ]})
    assert getattr(streams, job)(spark, tables.root).count() == rows
