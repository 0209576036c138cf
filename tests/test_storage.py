"""Stored tables: idempotent writes, round trips, and small made-up inputs with odd rows."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from aerocast.operators.observed import aqi_response_fit
from aerocast.operators.requests import location_dimension
from aerocast.plans import forecasting, ingest, reports, serving, storage
from aerocast.sources.schemas import TABLES
from aerocast.sources.tables import Tables


def test_raw_zone_rerun_stores_each_document_once(spark, sf0001):
    first = {(r.feed, r.request_date): r.documents for r in storage.raw_zone_write(spark, sf0001).collect()}
    second = {(r.feed, r.request_date): r.documents for r in storage.raw_zone_write(spark, sf0001).collect()}
    assert first == second
    t = Tables(spark, sf0001)
    for feed, table in (("traffic", t.traffic_docs), ("air", t.air_docs), ("weather", t.weather_docs)):
        assert sum(v for (f, _), v in first.items() if f == feed) == table.count()


def test_history_append_is_idempotent(spark, sf0001):
    a = storage.traffic_history_append(spark, sf0001).count()
    b = storage.traffic_history_append(spark, sf0001).count()
    distinct = Tables(spark, sf0001).traffic_history.select("sample_id").distinct().count()
    assert a == b == distinct


def test_prepared_weather_reads_back_as_the_horizon_rows(spark, sf0001):
    covered = {r.request_id for r in storage.feed_prepare(spark, sf0001).collect()}
    cols = ["request_id", "pos", "hour_ts", "precip", "prob_prec", "wind"]
    scanned = sorted(map(tuple, storage.prepared_zone_scan(spark, sf0001).select(cols).collect()))
    horizon = forecasting.horizon_filter(spark, sf0001).select(cols).collect()
    assert scanned == sorted(tuple(r) for r in horizon if r.request_id in covered)
    assert {r[0] for r in scanned} <= covered


def test_message_encode_round_trip(spark, sf0001):
    encoded = {r.request_id: r for r in reports.message_encode(spark, sf0001).collect()}
    source = {r.request_id: r for r in forecasting.computed_forecasts(spark, sf0001).collect()}
    assert encoded.keys() == source.keys()
    for rid, msg in encoded.items():
        body = json.loads(msg.value)
        assert set(body) == {"request_time", "status", "predictions", "exp_traffic"}
        assert body["request_time"] == source[rid].request_time
        assert body["predictions"] == list(source[rid].predictions)
        assert msg.key == str(source[rid].id_location)


def test_location_dimension_keeps_the_latest_line(spark):
    # Made-up location lines: a corrected repeat, a decimal comma, blanks.
    rows = [
        (2, "Borgo ", "AA", 1, "45,5", " 9.1 "),
        (3, "Vallè d'Oro", "BB", 2, "", "x"),
        (4, "borgo nuovo", "AA", 1, "45.6", "9.2"),
    ]
    dim = location_dimension(spark.createDataFrame(rows, TABLES["locations"]))
    got = {r.id_location: (r.line_no, r.localita, r.lat, r.lon) for r in dim.collect()}
    assert got == {1: (4, "borgo nuovo", 45.6, 9.2), 2: (3, "Vallè d'Oro", None, None)}


def test_latest_prediction_merge_is_idempotent(spark, sf0001):
    store = serving.latest_prediction_merge(spark, sf0001)
    computed = forecasting.computed_forecasts(spark, sf0001).select(
        "id_location",
        F.col("request_time").try_cast("timestamp_ntz").alias("request_ts"),
        F.lit("computed").alias("source"),
        F.col("request_id").alias("ref_id"),
        "predictions",
    )
    again = serving.merge_latest(store, computed)
    key = lambda df: sorted((r.id_location, r.source, r.ref_id) for r in df.collect())
    assert key(again) == key(store)
    assert store.groupBy("id_location").count().filter("count > 1").count() == 0


def test_response_fit_matches_least_squares(spark):
    # Made-up hourly observations and traffic samples with a known linear response.
    rng = np.random.default_rng(7)
    t0 = dt.datetime(2024, 3, 4)
    obs, samples = [], []
    for loc in (1, 2):
        prev = 50.0
        for h in range(200):
            traffic = float(rng.uniform(-0.1, 0.4))
            aqi = int(round(5 + 0.9 * prev + 12 * traffic + rng.normal(0, 2)))
            obs.append((loc, t0 + dt.timedelta(hours=h), aqi))
            samples.append((loc, t0 + dt.timedelta(hours=h), traffic))
            prev = aqi
    o = spark.createDataFrame(obs, "id_location long, obs_hour timestamp_ntz, aqi int")
    s = spark.createDataFrame(samples, "id_location long, sample_hour timestamp_ntz, traffic_level double")
    fit = aqi_response_fit(o, s).first()
    y, x1, x2 = [], [], []
    by = {(loc, h): a for loc, h, a in obs}
    for loc, h, traffic in samples:
        if (loc, h - dt.timedelta(hours=1)) in by:
            y.append(by[(loc, h)])
            x1.append(by[(loc, h - dt.timedelta(hours=1))])
            x2.append(traffic)
    X = np.column_stack([np.ones(len(y)), x1, x2])
    beta, *_ = np.linalg.lstsq(X, np.array(y, dtype=float), rcond=None)
    rmse = float(np.sqrt(np.mean((np.array(y) - X @ beta) ** 2)))
    assert fit.n_rows == len(y)
    assert [fit.intercept, fit.coef_prev, fit.coef_traffic] == pytest.approx(list(beta), rel=1e-6)
    assert fit.rmse == pytest.approx(rmse, rel=1e-6)


def test_singular_fit_gives_null_coefficients(spark):
    t0 = dt.datetime(2024, 3, 4)
    o = spark.createDataFrame([(1, t0 + dt.timedelta(hours=h), 40) for h in range(10)], "id_location long, obs_hour timestamp_ntz, aqi int")
    s = spark.createDataFrame([(1, t0 + dt.timedelta(hours=h), 0.1) for h in range(10)], "id_location long, sample_hour timestamp_ntz, traffic_level double")
    fit = aqi_response_fit(o, s).first()
    assert fit.n_rows == 9 and fit.coef_prev is None and fit.coef_traffic is None


def test_request_log_routes_every_request_once(spark, sf001):
    rows = ingest.request_log_clean(spark, sf001)
    distinct = Tables(spark, sf001).requests.select("request_id").distinct().count()
    assert rows.count() == rows.select("request_id").distinct().count() == distinct
    reasons = {r.reason for r in rows.select("reason").distinct().collect()}
    assert reasons <= {None, "bad_status", "unknown_location"}
