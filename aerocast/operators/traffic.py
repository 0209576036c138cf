"""Traffic: the typical-congestion profile, the hourly spine and the traffic outlook.

The outlook of a request is its live congestion level at the request hour,
then the profile's level for each of the next 96 hours.  Those 96 profile
values depend only on the weekday and hour of the request hour, so they are
precomputed for the 7 x 24 possible starts (``weekly_outlook``) and attached
with a broadcast equi-join whose size is fixed by construction.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.time import add_hours, floor_hour, weekday_name
from aerocast.functions.traffic import (
    DEFAULT_HOLIDAYS,
    HOLIDAY,
    WORKING_DAY,
    day_type,
    traffic_level,
)
from aerocast.operators.weather import HORIZON_HOURS

# Any Monday midnight; starts are enumerated from it for one week.
_REFERENCE_MONDAY = "2024-01-01 00:00:00"
_WEEK_HOURS = 7 * 24


def profile_cells(traffic_profile: DataFrame) -> DataFrame:
    """``(day_type, hour INT, level)``: one row per cell of the 2 x 24 profile grid."""
    return (
        traffic_profile.select(
            "day_type", F.col("hour").try_cast("int").alias("hour"), "level"
        )
        .filter(F.col("day_type").isin(WORKING_DAY, HOLIDAY) & F.col("hour").between(0, 23))
        .dropDuplicates(["day_type", "hour"])
    )


def weekly_outlook(cells: DataFrame, holiday_days: Iterable[str] = DEFAULT_HOLIDAYS) -> DataFrame:
    """``(start_dow, start_hour, profile_levels)``: 168 rows of 96 profile levels each.

    ``profile_levels[i - 1]`` is the level of hour ``h0 + i`` for a request hour
    ``h0`` on weekday ``start_dow`` (Spark numbering, Sunday = 1) at
    ``start_hour``.
    """
    holiday_days = tuple(holiday_days)
    spark = cells.sparkSession
    ref = F.to_timestamp_ntz(F.lit(_REFERENCE_MONDAY))
    steps = (
        spark.range(_WEEK_HOURS)
        .select(add_hours(ref, F.col("id").cast("int")).alias("h0"))
        .select("h0", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_HOURS))).alias("i"))
        .withColumn("_t", add_hours("h0", "i"))
        .select("h0", "i", day_type("_t", holiday_days).alias("day_type"), F.hour("_t").alias("hour"))
    )
    cells_by_step = steps.join(F.broadcast(cells), ["day_type", "hour"], "left")
    return cells_by_step.groupBy("h0").agg(
        F.array_sort(F.collect_list(F.struct("i", "level"))).alias("_cells")
    ).select(
        F.dayofweek("h0").alias("start_dow"),
        F.hour("h0").alias("start_hour"),
        F.transform("_cells", lambda c: c.getField("level")).alias("profile_levels"),
    )


def attach_traffic_series(rows: DataFrame, outlook: DataFrame, h0: str, live: str) -> DataFrame:
    """Add ``traffic``: ``[live] + profile levels of h0+1 .. h0+96`` (97 values; null without live)."""
    keyed = rows.withColumn("_dow", F.dayofweek(h0)).withColumn("_hr", F.hour(h0))
    joined = keyed.join(
        F.broadcast(outlook),
        (F.col("_dow") == F.col("start_dow")) & (F.col("_hr") == F.col("start_hour")),
        "left",
    )
    series = F.when(
        F.col(live).isNotNull(), F.concat(F.array(F.col(live)), F.col("profile_levels"))
    )
    return joined.withColumn("traffic", series).drop("_dow", "_hr", "start_dow", "start_hour", "profile_levels")


def hour_spine(requests: DataFrame) -> DataFrame:
    """97 hourly rows per request from its request hour: request_id, pos, hour_ts, day_of_week, hour."""
    h0 = floor_hour("request_ts")
    spine = requests.select(
        "request_id", h0.alias("_h0"), F.explode(F.sequence(F.lit(0), F.lit(HORIZON_HOURS))).alias("pos")
    ).withColumn("hour_ts", add_hours("_h0", "pos"))
    return spine.select(
        "request_id",
        "pos",
        "hour_ts",
        weekday_name("hour_ts").alias("day_of_week"),
        F.hour("hour_ts").alias("hour"),
    )


def traffic_profile_join(
    spine: DataFrame, cells: DataFrame, holiday_days: Iterable[str] = DEFAULT_HOLIDAYS
) -> DataFrame:
    """Attach the profile level of each spine hour by day type and hour of day."""
    holiday_days = tuple(holiday_days)
    typed = spine.withColumn(
        "day_type",
        F.when(F.col("day_of_week").isin(*holiday_days), F.lit(HOLIDAY)).otherwise(F.lit(WORKING_DAY)),
    )
    return typed.join(F.broadcast(cells), ["day_type", "hour"], "left").select(
        "request_id", "pos", "hour_ts", "day_type", "level"
    )


def usable_traffic_documents(first_traffic: DataFrame) -> DataFrame:
    """First traffic documents with both speeds and a non-zero free-flow speed, and their level."""
    cur = F.col("request_data.currentSpeed")
    free = F.col("request_data.freeFlowSpeed")
    return first_traffic.filter(cur.isNotNull() & free.isNotNull() & (free != 0)).select(
        "request_id", traffic_level(cur, free).alias("live_level")
    )
