"""Report jobs over the live forecast and the prediction store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import reports as R
from aerocast.operators.requests import location_dimension
from aerocast.plans.forecasting import computed_forecasts
from aerocast.session import prepare
from aerocast.sources.tables import Tables


def band_hours_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Forecast hours in each severity band, per location."""
    return R.band_hours_by_location(computed_forecasts(spark, root))


def peak_aqi_per_request(spark: SparkSession, root: str) -> DataFrame:
    """The highest forecast AQI of each request, when it occurs and its band."""
    return R.peak_aqi_per_request(computed_forecasts(spark, root))


def floor_hit_requests(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts that fall to the floor of 1: first and last such step, and how many."""
    return R.floor_hit_requests(computed_forecasts(spark, root))


def daily_forecast_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Each forecast summarised per calendar day it covers."""
    return R.daily_forecast_outlook(computed_forecasts(spark, root))


def forecast_aqi_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of forecast AQI per location."""
    values = computed_forecasts(spark, root).select("id_location", F.explode("predictions").alias("aqi"))
    return R.value_quantiles(values, "id_location", "aqi")


def forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Display rows of every forecast: label, truncated AQI, band, colour, traffic, city."""
    dim = location_dimension(Tables(spark, root).locations)
    return R.forecast_report(computed_forecasts(spark, root), dim)


def message_encode(spark: SparkSession, root: str) -> DataFrame:
    """The JSON output-topic message of every computed forecast, keyed by location."""
    return R.response_message(computed_forecasts(spark, root))


def aqi_band(spark: SparkSession, root: str) -> DataFrame:
    """Severity band and colour of every stored hourly prediction."""
    prepare(spark)
    return R.stored_prediction_bands(Tables(spark, root).prediction_store)


def display_time(spark: SparkSession, root: str) -> DataFrame:
    """Display label and valid time of every stored prediction step."""
    prepare(spark)
    return R.stored_prediction_times(Tables(spark, root).prediction_store)



def band_change_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours at which each forecast crosses into another severity band, for alerts."""
    return R.band_changes(computed_forecasts(spark, root))


def location_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per location and day, the hours forecast in the two worst bands, to rank where alerts go out."""
    return R.alert_summary(computed_forecasts(spark, root))
