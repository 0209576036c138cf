"""Stored tables stay right when their input changes between runs."""

from __future__ import annotations

import datetime as dt

from aerocast.functions.text import trim_space
from aerocast.plans import forecasting, ingest, serving, storage
from aerocast.sources.tables import read_table
from aerocast.sources.zones import append_new


def folder(spark, source, path, **changed):
    """A data folder with the first requests of ``source`` and their documents; ``changed`` replaces tables."""
    ids = read_table(spark, source, "requests").orderBy("request_id").select("request_id").distinct().limit(40)
    for name in ("requests", "traffic_docs", "air_docs", "weather_docs", "locations", "traffic_profile", "prediction_store"):
        table = changed.get(name)
        if table is None:
            table = read_table(spark, source, name)
            table = table.join(ids, "request_id", "left_semi") if "request_id" in table.columns else table
        table.write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return str(path)


def test_a_second_landing_adds_documents(spark, tmp_path):
    rows = [(1, dt.date(2024, 3, 4)), (2, None)]
    for more in ([], [(3, dt.date(2024, 3, 4)), (4, None)], []):
        rows = rows + more
        append_new(spark.createDataFrame(rows[-3:] + rows[:1], "doc_id long, day date").distinct(), str(tmp_path / "t"), "doc_id", "day")
        assert sorted(r.doc_id for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [r[0] for r in rows]


def test_outcomes_follow_completed_feeds_and_corrected_locations(spark, sf001, tmp_path):
    root = folder(spark, sf001, tmp_path / "data")
    full = forecasting.aqi_forecast_job(spark, root).count()
    assert full > 1
    air = read_table(spark, root, "air_docs")
    air = spark.createDataFrame(air.collect(), air.schema)
    folder(spark, sf001, tmp_path / "data", air_docs=air.limit(0))
    assert forecasting.aqi_forecast_job(spark, root).count() == 0
    folder(spark, sf001, tmp_path / "data", air_docs=air)
    assert forecasting.aqi_forecast_job(spark, root).count() == full

    requests = ingest.request_log_clean(spark, root).count()
    folder(spark, sf001, tmp_path / "data", locations=read_table(spark, sf001, "locations").limit(1))
    assert ingest.request_log_clean(spark, root).count() == requests


def test_history_keeps_samples_without_a_time_once(spark, tmp_path):
    samples = spark.createDataFrame([(1, None), (2, dt.date(2024, 3, 4))], "sample_id long, sample_date date")
    for _ in range(2):
        storage.append_history(spark, samples, str(tmp_path / "h"))
    assert spark.read.parquet(str(tmp_path / "h")).count() == 2


def test_merges_build_on_the_stored_table(spark, sf001, tmp_path):
    root = folder(spark, sf001, tmp_path / "data")
    first = {r.id_location: r.request_ts for r in serving.latest_prediction_merge(spark, root).collect()}
    folder(spark, sf001, tmp_path / "data", prediction_store=read_table(spark, sf001, "prediction_store").limit(0))
    assert {r.id_location: r.request_ts for r in serving.latest_prediction_merge(spark, root).collect()} == first


def test_all_white_space_is_trimmed(spark):
    assert spark.createDataFrame([("\t Forlì  Cesena\n ",)], "x string").select(trim_space("x")).first()[0] == "Forlì  Cesena"
