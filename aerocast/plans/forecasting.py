"""Forecast jobs: the live model, its variants, and the series that feed it."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.arrays import length_or_zero
from aerocast.functions.traffic import DEFAULT_HOLIDAYS, SUNDAY_ONLY, day_type as type_of_day
from aerocast.operators.documents import first_documents
from aerocast.operators.forecast import (
    additive_forecast,
    forecast_inputs,
    forecast_rows,
    live_forecast,
    live_series,
    weather_only_forecast,
)
from aerocast.operators.requests import accepted_requests, clean_requests
from aerocast.operators.traffic import (
    attach_traffic_series,
    hour_spine as spine_rows,
    profile_cells,
    traffic_profile_join as profiled_rows,
    usable_traffic_documents,
    weekly_outlook,
)
from aerocast.operators.weather import HORIZON_HOURS, bulletin_horizon, horizon_days, numbered_horizon, packed_horizon
from aerocast.functions.time import add_hours, floor_hour, parse_stamp
from aerocast.session import prepare
from aerocast.sources.tables import Tables
from aerocast.sources.zones import overwrite_partitions, read_back, zone_path

PREDICTION_COLUMNS = ["request_id", "id_location", "request_time", "predictions", "exp_traffic"]


def inputs(spark: SparkSession, root: str, holiday_days: Iterable[str] = DEFAULT_HOLIDAYS) -> DataFrame:
    """Per-request forecast inputs and reject reasons for the data folder ``root``."""
    prepare(spark)
    t = Tables(spark, root)
    clean = clean_requests(t.requests, t.locations)
    return forecast_inputs(
        clean, t.traffic_docs, t.air_docs, t.weather_docs, t.traffic_profile, holiday_days
    )


def computed_forecasts(
    spark: SparkSession, root: str, holiday_days: Iterable[str] = DEFAULT_HOLIDAYS
) -> DataFrame:
    """The live forecast of every acceptable request (not stored)."""
    return live_forecast(inputs(spark, root, holiday_days))


def aqi_forecast_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Forecast every acceptable request and store one prediction per request.

    Every request has one outcome in ``<store>/outcomes``, partitioned by
    request date: its prediction, or the reason why there is none.  A rerun
    replaces the outcomes of the dates it covers, so a request that was
    rejected for a missing document and is complete now has its prediction
    only.  Returns the stored predictions.
    """
    prepare(spark)
    store = store or zone_path(spark, root, "forecast")
    predictions, exp_traffic = live_series()
    accepted = F.col("reason").isNull()
    outcome = inputs(spark, root).select(
        "request_id",
        "id_location",
        "request_time",
        "reason",
        F.when(accepted, predictions).alias("predictions"),
        F.when(accepted, exp_traffic).alias("exp_traffic"),
        F.coalesce(F.to_date("request_ts"), F.lit("1970-01-01").cast("date")).alias("request_date"),
    )
    overwrite_partitions(outcome, f"{store}/outcomes", "request_date")
    return read_back(spark, f"{store}/outcomes", outcome.schema).filter(accepted).select(*PREDICTION_COLUMNS)


def forecast_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Requests the forecast cannot answer, each with the first reason that applies.

    The rejects are stored in the forecast quarantine and returned from it.
    """
    path = zone_path(spark, root, "quarantine", "forecast")
    inputs(spark, root).filter(F.col("reason").isNotNull()).select(
        "request_id", "id_location", "reason"
    ).write.mode("overwrite").parquet(path)
    return read_back(spark, path)


def aqi_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The live forecast as long rows: one per request and step 0..97."""
    return forecast_rows(computed_forecasts(spark, root))


def aqi_forecast_sunday_holiday(spark: SparkSession, root: str) -> DataFrame:
    """The live forecast with only Sundays on the holiday traffic profile."""
    return forecast_rows(computed_forecasts(spark, root, SUNDAY_ONLY))


def aqi_forecast_additive(spark: SparkSession, root: str) -> DataFrame:
    """The additive draft model, unfloored, steps 0..96."""
    return forecast_rows(additive_forecast(inputs(spark, root))).drop("valid_hour")


def aqi_forecast_weather_only(spark: SparkSession, root: str) -> DataFrame:
    """The weather-only draft model from a seed of 50, floored, steps 0..97."""
    return forecast_rows(weather_only_forecast(inputs(spark, root))).drop("valid_hour")


def expected_traffic(spark: SparkSession, root: str) -> DataFrame:
    """The traffic input behind each forecast step (the first level appears twice)."""
    return forecast_rows(computed_forecasts(spark, root), "exp_traffic", "exp_traffic").drop("valid_hour")


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    t = Tables(spark, root)
    return accepted_requests(clean_requests(t.requests, t.locations))


def hour_spine(spark: SparkSession, root: str) -> DataFrame:
    """97 consecutive forecast hours of every accepted request, with weekday names."""
    return spine_rows(_accepted(spark, root))


def traffic_profile_join(
    spark: SparkSession, root: str, holiday_days: Iterable[str] = DEFAULT_HOLIDAYS
) -> DataFrame:
    """Each forecast hour with its day type and typical congestion level."""
    t = Tables(spark, root)
    return profiled_rows(spine_rows(_accepted(spark, root)), profile_cells(t.traffic_profile), holiday_days)


def _live_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests with a usable traffic document: request_id, id_location, h0, live_level."""
    live = usable_traffic_documents(first_documents(Tables(spark, root).traffic_docs))
    return _accepted(spark, root).select("request_id", "id_location", floor_hour("request_ts").alias("h0")).join(live, "request_id")


def _with_outlook(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Rows of ``_live_requests`` with their 97 traffic levels in ``traffic``."""
    outlook = weekly_outlook(profile_cells(Tables(spark, root).traffic_profile))
    return attach_traffic_series(requests, outlook, "h0", "live_level")


def traffic_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Each request's 97-hour outlook: live level now, typical levels afterwards."""
    rows = _with_outlook(spark, root, _live_requests(spark, root)).select("request_id", "h0", F.posexplode("traffic").alias("pos", "traffic"))
    return rows.select("request_id", "pos", add_hours("h0", "pos").alias("hour_ts"), "traffic")


def live_vs_profile_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Per location, how far live congestion at request time departs from the profile."""
    requests = _live_requests(spark, root).withColumn("day_type", type_of_day("h0")).withColumn("hour", F.hour("h0"))
    cells = profile_cells(Tables(spark, root).traffic_profile)
    dev = requests.join(F.broadcast(cells), ["day_type", "hour"], "left").withColumn("deviation", F.col("live_level") - F.col("level"))
    return dev.groupBy("id_location").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("deviation").alias("mean_deviation"),
        F.avg(F.abs("deviation")).alias("mean_abs_deviation"),
        F.max(F.abs("deviation")).alias("max_abs_deviation"),
    )


def _first_weather_hours(spark: SparkSession, root: str, horizon: Callable[[str], Column] = bulletin_horizon) -> DataFrame:
    """Kept horizon hours of each request's first bulletin (every request in the bulletins), and its hour ``bulletin_h0``.

    Bulletins are cut to the days of the horizon where they are read. Their hours are read after the shuffle,
    since a table with few files or row groups is scanned by few tasks.
    """
    prepare(spark)
    docs = Tables(spark, root).weather_docs.withColumn("bulletin_h0", floor_hour(parse_stamp("request_time")))
    days = docs.select("request_id", "doc_id", "landed_at", "bulletin_h0", horizon_days("bulletin_h0").alias("localita")).repartition("request_id")
    kept = days.select("request_id", "doc_id", "landed_at", "bulletin_h0", horizon("bulletin_h0").alias("kept"))
    return first_documents(kept).select("request_id", "bulletin_h0", "kept")


def horizon_filter(spark: SparkSession, root: str) -> DataFrame:
    """Bulletin hours inside each request's 96-hour horizon, numbered in bulletin order."""
    kept = _first_weather_hours(spark, root)
    return kept.select("request_id", F.posexplode("kept").alias("pos", "h")).select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("h.hour_ts").alias("hour_ts"),
        F.col("h.precip").alias("precip"),
        F.col("h.prob_prec").alias("prob_prec"),
        F.col("h.wind").alias("wind"),
    )


def forecast_nest(spark: SparkSession, root: str) -> DataFrame:
    """Each request's kept weather hours packed into one ordered array (the stored shape)."""
    kept = _first_weather_hours(spark, root, packed_horizon)
    return kept.select("request_id", length_or_zero("kept").cast("int").alias("n_hours"), F.col("kept").alias("forecasts"))


def feature_align_positional(spark: SparkSession, root: str) -> DataFrame:
    """Traffic outlook and kept weather hours of each forecastable request, paired by position."""
    rows = inputs(spark, root).filter(F.col("reason").isNull())
    pairs = rows.select(
        "request_id", "h0", "traffic", F.posexplode("used").alias("pos", "h")
    )
    return pairs.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.timestamp_add("HOUR", F.col("pos").cast("int"), F.col("h0")).alias("hour_ts"),
        F.col("h.hour_ts").alias("weather_hour_ts"),
        F.get(F.col("traffic"), F.col("pos").cast("int")).alias("traffic"),
        F.col("h.precip").alias("precip"),
        F.col("h.prob_prec").alias("prob_prec"),
        F.col("h.wind").alias("wind"),
    )


def feature_align_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Traffic outlook and bulletin hours paired by the hour itself.

    Requests are joined and paired while they are one row each; an hour's place in the outlook follows from its distance to the request hour,
    which is counted where bulletins are read and moved once per request.
    """
    place = lambda h: F.col("shift") + h.getField("step")
    covered = F.filter("kept", lambda h: place(h).between(0, HORIZON_HOURS))
    pairs = F.transform(
        covered,
        lambda h: F.struct(
            h.getField("hour_ts").alias("hour_ts"),
            F.get("traffic", place(h)).alias("traffic"),
            h.getField("precip").alias("precip"),
            h.getField("prob_prec").alias("prob_prec"),
            h.getField("wind").alias("wind"),
        ),
    )
    requests = _live_requests(spark, root).join(_first_weather_hours(spark, root, numbered_horizon), "request_id")
    rows = _with_outlook(spark, root, requests).withColumn("shift", F.timestamp_diff("HOUR", "h0", "bulletin_h0").cast("int"))
    # Without "outer" the pairs are built once more, to leave out empty lists.
    return rows.select("request_id", F.inline_outer(pairs)).where("hour_ts is not null")
