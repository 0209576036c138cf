"""Spells of bad observed air, and how far ahead forecasts warned of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Air is bad above this AQI.
BAD_AQI = 100
#: The last step of a forecast, in hours after the request hour.
LAST_STEP = 97


def pollution_episodes(observed: DataFrame, bad_aqi: float = BAD_AQI) -> DataFrame:
    """Unbroken runs of hours above ``bad_aqi``: id_location, start_hour, end_hour, hours, peak_aqi.

    ``observed`` has one row per (id_location, obs_hour), so the window over a
    location grows with time, not with its requests or documents. An hour
    without a reading ends a run.
    """
    place = F.row_number().over(Window.partitionBy("id_location").orderBy("obs_hour"))
    # Hours of one run keep their distance to their place among the bad hours.
    run = F.timestamp_add("HOUR", -place, F.col("obs_hour"))
    return observed.where(F.col("aqi") > bad_aqi).withColumn("_run", run).groupBy("id_location", "_run").agg(
        F.min("obs_hour").alias("start_hour"),
        F.max("obs_hour").alias("end_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.max("aqi").alias("peak_aqi"),
    ).drop("_run")


def with_warnings(episodes: DataFrame, forecasts: DataFrame, bad_aqi: float = BAD_AQI) -> DataFrame:
    """Add ``forecasts``, ``warnings`` and ``first_warning_h`` to each episode.

    Forecasts made before an episode that reach into it count; those with a
    value above ``bad_aqi`` at one of its hours are warnings. An episode is
    looked up from each of the hours before it, by location and hour, so a
    location with many requests is spread over its hours. Of a forecast only the
    steps with bad air are shuffled.
    """
    steps = F.transform("predictions", lambda aqi, step: F.when(aqi > bad_aqi, step))
    bad = forecasts.select("id_location", "h0", F.filter(steps, lambda step: step.isNotNull()).alias("_bad"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(LAST_STEP))).alias("_ahead")
    before = episodes.select("id_location", "start_hour", "hours", ahead).withColumn("h0", F.timestamp_add("HOUR", -F.col("_ahead"), F.col("start_hour")))
    warned = F.exists("_bad", lambda step: step.between(F.col("_ahead"), F.col("_ahead") + F.col("hours") - 1))
    counts = before.join(bad, ["id_location", "h0"]).groupBy("id_location", "start_hour").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if(warned).alias("warnings"),
        F.max(F.when(warned, F.col("_ahead"))).alias("first_warning_h"),
    )
    return episodes.join(counts, ["id_location", "start_hour"], "left").fillna(0, ["forecasts", "warnings"])
