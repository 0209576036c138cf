"""Jobs over observed readings, bulletins and traffic samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.traffic import HOLIDAY, SUNDAY_ONLY, WORKING_DAY, day_type
from aerocast.operators import episodes as E
from aerocast.operators import observed as O
from aerocast.operators.reports import value_quantiles
from aerocast.operators.traffic import profile_cells
from aerocast.operators.weather import weather_flatten
from aerocast.plans.forecasting import computed_forecasts
from aerocast.plans.storage import history_samples
from aerocast.session import prepare
from aerocast.sources.tables import Tables


def _observed(spark: SparkSession, root: str, *pollutants: str) -> DataFrame:
    prepare(spark)
    return O.observed_hourly(Tables(spark, root).air_docs, pollutants)


def observed_aqi_hourly(spark: SparkSession, root: str) -> DataFrame:
    """One observed AQI series per location, merging overlapping air documents."""
    return _observed(spark, root).drop("reading")


def observed_aqi_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of observed hourly AQI per location."""
    return value_quantiles(_observed(spark, root), "id_location", "aqi", cast="int")


def pollutant_daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean pollutant concentrations per location from the merged hourly readings."""
    return O.pollutant_daily_means(_observed(spark, root, "pm25", "pm10", "no2", "o3"))


def weather_latest_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The most recent forecast of each location's weather for every hour."""
    prepare(spark)
    return O.weather_latest_hourly(weather_flatten(Tables(spark, root).weather_docs))


def _samples(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return history_samples(Tables(spark, root).traffic_history)


def aqi_response_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of hourly AQI on the previous hour's AQI and the hour's traffic."""
    return O.aqi_response_fit(_observed(spark, root), _samples(spark, root))


def _typed_samples(spark: SparkSession, root: str) -> DataFrame:
    return _samples(spark, root).select(
        "id_location",
        day_type("sample_ts", SUNDAY_ONLY).alias("day_type"),
        F.hour("sample_ts").alias("hour"),
        "traffic_level",
    ).filter(F.col("day_type").isNotNull())


def traffic_profile_build(spark: SparkSession, root: str) -> DataFrame:
    """The 48-cell typical-congestion profile (Sundays as holidays) from the stored samples."""
    cells = _typed_samples(spark, root).groupBy("day_type", "hour").agg(
        F.avg("traffic_level").alias("level"), F.count(F.lit(1)).alias("samples")
    )
    grid = spark.createDataFrame(
        [(d, h) for d in (WORKING_DAY, HOLIDAY) for h in range(24)], "day_type string, hour int"
    )
    return grid.join(F.broadcast(cells), ["day_type", "hour"], "left").select(
        "day_type", "hour", "level", F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples")
    )


def traffic_profile_by_location(spark: SparkSession, root: str) -> DataFrame:
    """A typical-congestion profile per location, day type by hour of day."""
    return _typed_samples(spark, root).groupBy("id_location", "day_type", "hour").agg(
        F.avg("traffic_level").alias("level"),
        F.count(F.lit(1)).alias("samples"),
        F.min("traffic_level").alias("min_level"),
        F.max("traffic_level").alias("max_level"),
    )


def _forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """(id_location, lead, e): forecast minus the AQI later observed, for every lead with an observation."""
    forecasts = computed_forecasts(spark, root)
    steps = forecasts.select("id_location", "h0", F.posexplode("predictions").alias("lead", "forecast")).filter(
        F.col("lead") >= 1
    ).select(
        "id_location",
        F.col("lead").cast("int").alias("lead"),
        F.timestamp_add("HOUR", F.col("lead").cast("int"), F.col("h0")).alias("obs_hour"),
        "forecast",
    )
    observed = _observed(spark, root).select("id_location", "obs_hour", F.col("aqi").cast("double").alias("observed"))
    return steps.join(observed, ["id_location", "obs_hour"]).select(
        "id_location", "lead", (F.col("forecast") - F.col("observed")).alias("e")
    )


def _error_summary(errors: DataFrame, *keys: str) -> DataFrame:
    return errors.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs("e")).alias("mae"), F.avg("e").alias("bias")
    )


def forecast_verification(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error against the AQI later observed, by lead time (1..97 hours)."""
    return _error_summary(_forecast_errors(spark, root), "lead")


def forecast_skill_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error per location and lead time, to find places where the live model drifts."""
    return _error_summary(_forecast_errors(spark, root), "id_location", "lead")


def pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every spell of bad observed air per location: its length and peak, and how far ahead forecasts warned of it."""
    episodes = E.pollution_episodes(_observed(spark, root))
    return E.with_warnings(episodes, computed_forecasts(spark, root)).select(
        "id_location", "start_hour", "end_hour", "hours", "peak_aqi", "forecasts", "warnings", "first_warning_h"
    )


def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per profile cell, the stored level against the level rebuilt from the traffic history.

    ``drift`` is rebuilt minus stored; a cell without samples has null
    rebuilt level and drift.  Large drifts say the stored profile is due for
    a refresh.
    """
    stored = profile_cells(Tables(spark, root).traffic_profile).withColumnRenamed("level", "stored_level")
    rebuilt = traffic_profile_build(spark, root).withColumnRenamed("level", "rebuilt_level")
    return rebuilt.join(F.broadcast(stored), ["day_type", "hour"], "left").select(
        "day_type",
        "hour",
        "stored_level",
        "rebuilt_level",
        "samples",
        (F.col("rebuilt_level") - F.col("stored_level")).alias("drift"),
    )
