"""Summaries and display rows of forecasts.

Most summaries work inside each forecast's own arrays (peak, floor hits, band
histogram), so they need no shuffle until the final per-location grouping,
and that grouping is partially aggregated before it shuffles, which keeps a
location holding a large share of requests from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.aqi import BAND_CUTS, aqi_band, band_colour
from aerocast.functions.time import add_hours, display_label, floor_hour, parse_stamp

N_BANDS = len(BAND_CUTS) + 1
QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def band_hours_by_location(forecasts: DataFrame) -> DataFrame:
    """Per (location, band): forecast values in the band and requests contributing."""
    hist = F.aggregate(
        "predictions",
        F.array_repeat(F.lit(0), N_BANDS),
        lambda acc, v: F.transform(acc, lambda c, b: c + F.when(aqi_band(v) == b, 1).otherwise(0)),
    )
    per_request = forecasts.select(
        "id_location", F.posexplode(hist).alias("band", "hours")
    ).filter(F.col("hours") > 0)
    return per_request.groupBy("id_location", F.col("band").cast("int").alias("band")).agg(
        F.sum("hours").cast("long").alias("hours"), F.count(F.lit(1)).alias("forecasts")
    )


def peak_aqi_per_request(forecasts: DataFrame) -> DataFrame:
    """Highest value of each forecast, its earliest step, hour and band."""
    peak = F.array_max("predictions")
    step = (F.array_position("predictions", peak) - 1).cast("int")
    return forecasts.select(
        "request_id", "id_location", peak.alias("peak_aqi"), step.alias("peak_step"), "h0"
    ).select(
        "request_id",
        "id_location",
        "peak_aqi",
        "peak_step",
        add_hours("h0", "peak_step").alias("peak_hour"),
        aqi_band("peak_aqi").alias("peak_band"),
    )


def floor_hit_requests(forecasts: DataFrame, floor: float = 1.0) -> DataFrame:
    """Forecasts equal to the floor at some step 1..97: first, last and number of such steps."""
    steps = F.filter(
        F.transform("predictions", lambda v, i: F.when((i >= 1) & (v == F.lit(floor)), i)),
        lambda i: i.isNotNull(),
    )
    return (
        forecasts.select("request_id", "id_location", steps.alias("_steps"))
        .filter(F.size("_steps") > 0)
        .select(
            "request_id",
            "id_location",
            F.array_min("_steps").cast("int").alias("first_floor_step"),
            F.array_max("_steps").cast("int").alias("last_floor_step"),
            F.size("_steps").cast("int").alias("floor_steps"),
        )
    )


def daily_forecast_outlook(forecasts: DataFrame) -> DataFrame:
    """Per (request, calendar day covered): hours, lowest, highest, mean AQI, worst band."""
    rows = forecasts.select("request_id", "h0", F.posexplode("predictions").alias("step", "aqi")).select(
        "request_id", F.to_date(add_hours("h0", F.col("step").cast("int"))).alias("valid_date"), "aqi"
    )
    return rows.groupBy("request_id", "valid_date").agg(
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.min("aqi").alias("min_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.avg("aqi").alias("mean_aqi"),
    ).withColumn("worst_band", aqi_band("max_aqi"))


def value_quantiles(values: DataFrame, key: str, value: str, cast: str = "double") -> DataFrame:
    """Per key: exact count and approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx(value, list(QUANTILES), QUANTILE_ACCURACY)
    return values.groupBy(key).agg(F.count(value).alias("n"), q.alias("_q")).select(
        key,
        "n",
        *[F.get(F.col("_q"), i).cast(cast).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def forecast_report(forecasts: DataFrame, dimension: DataFrame, offset_h: int = 2) -> DataFrame:
    """Display rows: label, valid time, truncated AQI, band, colour, expected traffic, city."""
    named = forecasts.join(dimension.select("id_location", F.col("localita").alias("city")), "id_location", "left")
    steps = F.transform("predictions", lambda aqi, i: F.struct(i.alias("step"), aqi.alias("aqi"), F.get(F.col("exp_traffic"), i).alias("exp_traffic")))
    rows = named.select("request_id", "city", parse_stamp("request_time").alias("_t"), F.inline(steps))
    band = aqi_band("aqi")
    return rows.select(
        "request_id",
        "step",
        "city",
        display_label("_t", "step", offset_h).alias("label"),
        add_hours(floor_hour("_t"), F.col("step") + F.lit(offset_h)).alias("valid_ts"),
        F.col("aqi").cast("int").alias("aqi_int"),
        band.alias("band"),
        band_colour(band).alias("colour"),
        "exp_traffic",
    )


def response_message(rows: DataFrame) -> DataFrame:
    """``(request_id, key, value)``: the output-topic message of each response.

    ``value`` is JSON with exactly request_time (text unchanged), status,
    predictions and exp_traffic; ``key`` is the location id as text so that
    one location's responses share a partition of the topic.
    """
    status = F.col("status") if "status" in rows.columns else F.lit("GREAT")
    body = F.struct(
        F.col("request_time"), status.alias("status"), F.col("predictions"), F.col("exp_traffic")
    )
    return rows.select(
        "request_id", F.col("id_location").cast("string").alias("key"), F.to_json(body).alias("value")
    )


def stored_prediction_bands(store: DataFrame) -> DataFrame:
    """Band and colour of every stored hourly prediction."""
    rows = store.select("pred_id", F.posexplode("predictions").alias("step", "aqi"))
    band = aqi_band("aqi")
    return rows.select(
        "pred_id", F.col("step").cast("int").alias("step"), "aqi", band.alias("band"), band_colour(band).alias("colour")
    )


def stored_prediction_times(store: DataFrame, offset_h: int = 2) -> DataFrame:
    """Display label and true valid time of every stored prediction step."""
    t = parse_stamp("request_time")
    rows = store.select("pred_id", t.alias("_t"), F.posexplode("predictions").alias("step", "_v")).withColumn(
        "step", F.col("step").cast("int")
    )
    return rows.select(
        "pred_id",
        "step",
        display_label("_t", "step", offset_h).alias("label"),
        add_hours(floor_hour("_t"), F.col("step") + F.lit(offset_h)).alias("valid_ts"),
    )


def band_changes(forecasts: DataFrame) -> DataFrame:
    """Steps where a forecast moves to another severity band, with the bands before and after."""
    n = F.size("predictions")
    shifted = F.arrays_zip(
        F.slice("predictions", 1, n - 1).alias("before"), F.slice("predictions", 2, n - 1).alias("after")
    )
    pairs = F.filter(
        F.transform(
            shifted,
            lambda x, i: F.struct(
                (i + 1).alias("step"),
                aqi_band(x.getField("before")).alias("band_before"),
                aqi_band(x.getField("after")).alias("band_after"),
            ),
        ),
        lambda c: c.getField("band_before") != c.getField("band_after"),
    )
    rows = forecasts.select("request_id", "id_location", "h0", F.inline(pairs))
    return rows.select(
        "request_id",
        "id_location",
        F.col("step").cast("int").alias("step"),
        add_hours("h0", F.col("step").cast("int")).alias("valid_hour"),
        "band_before",
        "band_after",
    )


#: The two worst bands, which alerts are sent for.
ALERT_BANDS = (N_BANDS - 2, N_BANDS - 1)


def owned_hours(forecasts: DataFrame) -> DataFrame:
    """Overlapping forecasts of a location, each cut to the hours before the next one starts.

    All forecasts are equally long, so the newest one that covers an hour is
    the last to start at or before it. One forecast for each starting hour is
    left before they are put in order, however many requests a location has.
    """
    newest = Window.partitionBy("id_location", "h0").orderBy(parse_stamp("request_time").desc(), F.col("request_id").desc())
    kept = forecasts.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")
    following = F.lead("h0").over(Window.partitionBy("id_location").orderBy("h0"))
    until = F.timestamp_diff("HOUR", F.col("h0"), F.col("_next")).cast("int")
    length = F.size("predictions")
    return kept.withColumn("_next", following).withColumn(
        "predictions", F.slice("predictions", F.lit(1), F.least(length, F.coalesce(until, length)))
    ).drop("_next")


def alert_summary(forecasts: DataFrame) -> DataFrame:
    """Per location and day: hours in each of the two worst bands, and the first of them (null without any)."""
    hours = owned_hours(forecasts).select("id_location", "h0", F.posexplode("predictions").alias("step", "aqi"))
    rows = hours.select("id_location", add_hours("h0", F.col("step").cast("int")).alias("hour"), aqi_band("aqi").alias("band"))
    count = lambda band: F.count_if(F.col("band") == band).alias(f"band{band}_hours")
    return rows.groupBy("id_location", F.to_date("hour").alias("valid_date")).agg(
        *[count(band) for band in ALERT_BANDS],
        F.min(F.when(F.col("band").isin(*ALERT_BANDS), F.col("hour"))).alias("first_alert_hour"),
    )
