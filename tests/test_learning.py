"""The learned forecast: better than the live formula, and blind to what comes after its cutoff."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from aerocast.operators.learned import LEADS, air_features, fit_weights, learned_forecast, observed_days, typical_traffic, with_observed
from aerocast.plans import learning
from aerocast.sources.tables import Tables
from aerocast.sources.zones import read_back, zone_path
from tests import builders as B


def test_learned_error_is_below_the_live_one_and_forecasts_are_stored(spark, sf001):
    rows = learning.learned_forecast_backtest(spark, sf001).collect()
    assert {r.lead for r in rows} == set(range(1, LEADS + 1))
    total = sum(r.pairs for r in rows)
    assert sum(r.learned_mae * r.pairs for r in rows) < 0.6 * sum(r.live_mae * r.pairs for r in rows)
    stored = read_back(spark, zone_path(spark, sf001, "learned", "forecasts"))
    assert stored.count() == stored.select("request_id").distinct().count() > total / LEADS / 2
    assert stored.where((F.size("learned") != LEADS) | F.exists("learned", lambda v: v.isNull())).count() == 0


def test_later_rows_change_no_model(spark, sf001, tmp_path):
    cutoff = dt.date(2024, 3, 25)
    full = Tables(spark, sf001)

    class Past:
        """The tables as they were at the cutoff."""

        def __init__(self):
            self.spark = spark

        def __getattr__(self, name):
            return getattr(full, name).where(F.col("request_time") < str(cutoff))

    models = []
    for i, tables in enumerate((full, Past())):
        learning.learn_forecast(tables, cutoff, str(tmp_path / f"m{i}"))
        models.append(spark.read.parquet(str(tmp_path / f"m{i}")).first())
    assert all(math.isclose(a, b, abs_tol=1e-6) for x, y in zip(models[0].weights, models[1].weights) for a, b in zip(x, y))
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(models[0].traffic, models[1].traffic))


def test_a_regular_day_is_learned_and_an_empty_past_repeats_the_latest(spark):
    # Made-up readings: AQI is 10 times the hour of day, every day.
    start = dt.datetime(2023, 6, 1)
    docs = [
        B.air_doc(i, 1, (start + dt.timedelta(hours=30 * i, minutes=5)).isoformat(), [10 * ((h - k) % 24) for k in range(72)], start_hour=(start + dt.timedelta(hours=30 * i - 1)).strftime("%Y-%m-%d:%H"))
        for i, h in ((i, (30 * i - 1) % 24) for i in range(20))
    ]
    docs.append(B.air_doc(99, 1, "2023-06-20T00:00:00", None))
    from aerocast.operators.observed import observed_hourly
    from aerocast.sources.schemas import TABLES

    air = spark.createDataFrame(docs, TABLES["air_docs"])
    features = air_features(air)
    assert features.count() == 20
    traffic = typical_traffic(spark.createDataFrame([], "sample_ts timestamp_ntz, traffic_level double"))
    assert traffic == [0.0] * 48
    for days in (observed_days(observed_hourly(air)), observed_days(observed_hourly(air.limit(0)))):
        row = learned_forecast(features, fit_weights(features, days, traffic), traffic).where("request_id = 3").first()
        hour = row.h0.hour
        assert all(abs(v - 10 * ((hour + k) % 24)) < 0.5 for k, v in enumerate(row.learned, 1))


def test_observed_hours_meet_the_values_of_their_lead_time(spark):
    rows = spark.sql("SELECT 7L AS id_location, TIMESTAMP_NTZ '2023-06-21 22:00:00' AS h0, array(10, 11, 12, 13) AS forecast")
    days = spark.sql("""
        SELECT 7L AS id_location, d AS day, array(named_struct('obs_hour', h, 'aqi', 40.0D)) AS observed FROM VALUES
          (DATE '2023-06-21', TIMESTAMP_NTZ '2023-06-21 23:00:00'), (DATE '2023-06-22', TIMESTAMP_NTZ '2023-06-22 01:00:00'),
          (DATE '2023-06-25', TIMESTAMP_NTZ '2023-06-25 23:00:00') AS t(d, h)
    """)
    got = with_observed(rows, days, lambda lead: [F.get("forecast", lead).alias("forecast")])
    assert sorted(map(tuple, got.collect())) == [(1, 40.0, 11), (3, 40.0, 13), (97, 40.0, None)]
