"""The AQI forecast: input assembly with reject reasons, and the recurrences.

Live model, per accepted request::

    aqi[0]   = first air reading's aqi (by stored position, not floored)
    aqi[i+1] = max(1, aqi[i] + traffic[i]*15.0 + (precip[i]*prob[i])*-0.05 + wind[i]*-0.1)

for i = 0..96, giving 98 values.  The floor sits inside the recurrence, so the
series is an ordered fold: it runs as Spark's ``aggregate`` higher-order
function over each request's own arrays, keeping the additions in exactly
this order.  A request's inputs are one row, so the fold needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.functions.aqi import (
    ADDITIVE_BETAS,
    AQI_FLOOR,
    LIVE_BETAS,
    WEATHER_ONLY_BETAS,
    WEATHER_ONLY_SEED,
    forecast_step,
)
from aerocast.functions.arrays import length_or_zero
from aerocast.functions.time import add_hours, floor_hour
from aerocast.functions.traffic import DEFAULT_HOLIDAYS, traffic_level
from aerocast.operators.documents import first_documents
from aerocast.operators.traffic import attach_traffic_series, profile_cells, weekly_outlook
from aerocast.operators.weather import (
    FORECAST_HOURS,
    compact_bulletin,
    horizon_hours,
    missing_used_weather,
)

# Reject reasons, in the order they are tested.
REJECT_REASONS = (
    "bad_status",
    "unknown_location",
    "missing_feed",
    "missing_seed",
    "zero_free_flow",
    "bad_feature",
    "short_horizon",
)


def forecast_inputs(
    clean: DataFrame,
    traffic_docs: DataFrame,
    air_docs: DataFrame,
    weather_docs: DataFrame,
    traffic_profile: DataFrame,
    holiday_days: Iterable[str] = DEFAULT_HOLIDAYS,
) -> DataFrame:
    """One row per distinct request with everything the forecast needs, and why it cannot run.

    ``clean`` is the output of ``clean_requests``.  Columns added: the three
    first-document ids, ``seed``, ``h0``, ``traffic`` (97 levels), ``hours``
    (all bulletin hours, compact), ``used`` (the first 97 horizon hours, bulletin
    order), ``n_kept``, ``reason`` (first failing check of the live model) and
    ``weather_reason`` (the same checks restricted to the bulletin).
    """
    # Each feed is reduced to what the forecast reads before the first-document
    # shuffle, so only compact rows cross the network.
    keys = ["request_id", "doc_id", "landed_at"]
    traffic = first_documents(
        traffic_docs.select(
            *keys,
            F.col("request_data.currentSpeed").alias("current_speed"),
            F.col("request_data.freeFlowSpeed").alias("free_flow_speed"),
        )
    ).select("request_id", F.col("doc_id").alias("traffic_doc_id"), "current_speed", "free_flow_speed")
    aqis = F.col("data.aqi")
    air = first_documents(
        air_docs.select(*keys, length_or_zero(aqis).alias("n_readings"), F.get(aqis, 0).alias("seed"))
    ).select("request_id", F.col("doc_id").alias("air_doc_id"), "n_readings", "seed")
    weather = first_documents(
        weather_docs.select(*keys, compact_bulletin("localita").alias("hours"))
    ).select("request_id", F.col("doc_id").alias("weather_doc_id"), "hours")
    rows = (
        clean.join(traffic, "request_id", "left")
        .join(air, "request_id", "left")
        .join(weather, "request_id", "left")
        .withColumn("h0", floor_hour("request_ts"))
        .withColumn("live", traffic_level("current_speed", "free_flow_speed"))
    )
    kept = horizon_hours(F.col("hours"), F.col("h0"))
    rows = rows.withColumn("_kept", kept).withColumn(
        "n_kept", length_or_zero("_kept")
    ).withColumn("used", F.slice("_kept", 1, FORECAST_HOURS)).drop("_kept")

    missing_feed = (
        F.col("traffic_doc_id").isNull() | F.col("air_doc_id").isNull() | F.col("weather_doc_id").isNull()
    )
    missing_seed = (F.col("n_readings") == 0) | F.col("seed").isNull()
    zero_free_flow = F.col("free_flow_speed") == 0
    bad_hour = F.exists("hours", lambda h: ~h.getField("ok"))
    weather_bad = F.coalesce(bad_hour | missing_used_weather(F.col("used")), F.lit(False))
    bad_feature = F.col("current_speed").isNull() | F.col("free_flow_speed").isNull() | weather_bad
    short_horizon = F.col("n_kept") < FORECAST_HOURS

    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(missing_feed, F.lit("missing_feed"))
        .when(missing_seed, F.lit("missing_seed"))
        .when(zero_free_flow, F.lit("zero_free_flow"))
        .when(bad_feature, F.lit("bad_feature"))
        .when(short_horizon, F.lit("short_horizon"))
    )
    weather_reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("weather_doc_id").isNull(), F.lit("missing_feed"))
        .when(weather_bad, F.lit("bad_feature"))
        .when(short_horizon, F.lit("short_horizon"))
    )
    rows = rows.withColumn("weather_reason", weather_reason).withColumn("reason", reason)
    outlook = weekly_outlook(profile_cells(traffic_profile), holiday_days)
    return attach_traffic_series(rows, outlook, "h0", "live")


def _fold(seed: Column, xs: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``[seed, s1, ..., s_n]`` with ``s_{k+1} = step(s_k, xs[k])``, evaluated in order.

    The step reads each element of ``xs`` as the lambda's argument rather than
    by index into an outer column, so the optimizer evaluates ``xs`` once per
    row instead of inlining it into every step.
    """
    return F.aggregate(
        xs,
        F.array(seed.cast(T.DoubleType())),
        lambda acc, x: F.concat(acc, F.array(step(F.element_at(acc, -1), x))),
    )


def _features(n: int = FORECAST_HOURS) -> Column:
    """The first ``n`` hourly feature rows as one array of ``(traffic, w)`` structs."""
    return F.slice(
        F.arrays_zip(F.col("traffic").alias("traffic"), F.col("used").alias("w")), 1, n
    )


def live_series(betas=LIVE_BETAS, floor: float = AQI_FLOOR) -> tuple[Column, Column]:
    """``(predictions, exp_traffic)`` of an input row, as column expressions.

    ``predictions`` holds 98 values; ``exp_traffic`` is ``[t0, t0, t1, ..., t96]``
    so that element k is the traffic input behind ``predictions[k]``.
    """

    def step(prev, x):
        w = x.getField("w")
        return forecast_step(
            prev,
            x.getField("traffic"),
            w.getField("precip"),
            w.getField("prob_prec"),
            w.getField("wind"),
            betas,
            floor,
        )

    return (
        _fold(F.col("seed"), _features(), step),
        F.concat(F.slice("traffic", 1, 1), F.col("traffic")),
    )


def live_forecast(inputs: DataFrame, betas=LIVE_BETAS, floor: float = AQI_FLOOR) -> DataFrame:
    """``(request_id, id_location, request_time, h0, predictions, exp_traffic)`` for accepted requests."""
    predictions, exp_traffic = live_series(betas, floor)
    return inputs.filter(F.col("reason").isNull()).select(
        "request_id",
        "id_location",
        "request_time",
        "h0",
        predictions.alias("predictions"),
        exp_traffic.alias("exp_traffic"),
    )


def additive_forecast(inputs: DataFrame, betas=ADDITIVE_BETAS) -> DataFrame:
    """The additive draft: ``aqi[k] = aqi[k-1] + t*b0 + (precip + prob)*b1 + wind*b2`` on row k-1.

    No floor; 97 values (steps 0..96).  Precipitation and probability are
    added, and the probability stays a percent.
    """
    b0, b1, b2 = betas
    ok = inputs.filter(F.col("reason").isNull())

    def step(prev, x):
        w = x.getField("w")
        return (
            prev
            + x.getField("traffic") * F.lit(b0)
            + (w.getField("precip") + w.getField("prob_prec")) * F.lit(b1)
            + w.getField("wind") * F.lit(b2)
        )

    return ok.select(
        "request_id",
        "id_location",
        "h0",
        _fold(F.col("seed"), _features(FORECAST_HOURS - 1), step).alias("predictions"),
    )


def weather_only_forecast(
    inputs: DataFrame, seed: float = WEATHER_ONLY_SEED, betas=WEATHER_ONLY_BETAS, floor: float = AQI_FLOOR
) -> DataFrame:
    """The weather-only draft: from a fixed seed, add each hour's weather effect, floored.

    Needs only the bulletin, so it covers requests whose ``weather_reason`` is null.
    """
    b1, b2 = betas
    ok = inputs.filter(F.col("weather_reason").isNull())

    def step(prev, w):
        raw = prev + (w.getField("prob_prec") * w.getField("precip")) * F.lit(b1) + w.getField("wind") * F.lit(b2)
        return F.greatest(F.lit(floor), raw)

    return ok.select(
        "request_id",
        "id_location",
        "h0",
        _fold(F.lit(seed), F.slice("used", 1, FORECAST_HOURS), step).alias("predictions"),
    )


def forecast_rows(forecasts: DataFrame, column: str = "predictions", value: str = "aqi") -> DataFrame:
    """Long rows ``(request_id, step, valid_hour, <value>)`` from an array column."""
    # Without "outer" every series is computed once more, to leave out empty ones.
    return forecasts.select(
        "request_id", "h0", F.posexplode_outer(column).alias("step", value)
    ).where("step is not null").select(
        "request_id",
        F.col("step").cast("int").alias("step"),
        add_hours("h0", F.col("step").cast("int")).alias("valid_hour"),
        value,
    )
