"""Landing raw responses, strict JSON, and appends that read only their own dates. All responses are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from aerocast.plans.responses import land_responses
from aerocast.sources.zones import append_new, read_partitions

OBJECTS = ["{}", ' {"a": 1}\n', '{"a": [1, {"b": "]}"}]}']
OTHERS = [None, "", "null", "[1]", '"x"', "{}{}", "{},{}", "{} x", "{}],[{}", "{},{}],[1", '{"a": 1', '{"a": 1,}', "x{}"]


def response(doc_id, body, day="2024-03-04"):
    return (doc_id, 1, 7, f"{day}T08:00:00", dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc), body)


def test_responses_land_once_or_are_set_aside(spark, tmp_path):
    schema = "doc_id long, request_id long, id_location long, request_time string, landed_at timestamp, body string"
    flow = {"frc": "FRC3", "currentSpeed": 31.5, "freeFlowSpeed": 40.0, "roadClosure": False}
    day = {"data": "2024-03-04", "previsione_oraria": [{"ora": 1, "vento": {"intensita": "1.6"}}, {"ora": 2}]}
    texts = {
        "traffic": [{"flowSegmentData": flow}, {"flowSegmentData": flow}, {"error": "busy"}, {"flowSegmentData": None}],
        "air": [{"data": []}, {"data": [{"aqi": 4, "datetime": "2024-03-04:07"}] * 3}, {}],
        "weather": [{"localita": {"nome": "A", "previsione_giorno": [day, day, {"data": "x"}]}}, {"localita": {}}],
    }
    rows = {feed: [response(i, json.dumps(t)) for i, t in enumerate(found)] + [response(9, json.dumps(found[0])[:-4])] for feed, found in texts.items()}
    frames = {feed: spark.createDataFrame(r, schema) for feed, r in rows.items()}
    raw, refused = str(tmp_path / "raw"), str(tmp_path / "refused")
    for _ in range(2):
        report = land_responses(frames, raw, refused)
        got = {(r.feed, r.doc_id): (r.reason, r.entries) for r in report.collect()}
        assert got == {
            ("traffic", 0): (None, 1), ("traffic", 1): (None, 1), ("traffic", 2): ("no_payload", None), ("traffic", 3): ("no_payload", None),
            ("air", 0): (None, 0), ("air", 1): (None, 3), ("air", 2): ("no_payload", None),
            ("weather", 0): (None, 4), ("weather", 1): (None, 0),
            **{(feed, 9): ("not_json", None) for feed in texts},
        }
        assert [spark.read.parquet(f"{raw}/{feed}").count() for feed in texts] == [2, 2, 2]
        assert [spark.read.parquet(f"{refused}/{feed}").count() for feed in texts] == [3, 2, 1]
    stored = spark.read.parquet(f"{raw}/traffic").where("doc_id = 0").first()
    assert {k: v for k, v in stored.request_data.asDict().items() if v is not None} == flow


def test_appends_read_only_the_dates_they_add(spark, tmp_path):
    rows = spark.createDataFrame([(i, dt.date(2024, 3, 1 + i % 9)) for i in range(90)], "doc_id long, day date")
    path = str(tmp_path / "t")
    append_new(rows, path, "doc_id", "day")
    found = read_partitions(spark, path, rows.schema, "day", [dt.date(2024, 3, 2), dt.date(2030, 1, 1)])
    assert found.inputFiles() and all("day=2024-03-02" in name for name in found.inputFiles())
    assert read_partitions(spark, path, rows.schema, "day", [dt.date(2030, 1, 1)]) is None
    append_new(rows.where("doc_id < 20").union(spark.createDataFrame([(99, dt.date(2024, 3, 2))], rows.schema)), path, "doc_id", "day")
    assert spark.read.parquet(path).agg(F.count("*"), F.count_distinct("doc_id")).first()[:] == (91, 91)
