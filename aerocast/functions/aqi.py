"""AQI expressions: severity bands, their colours, and the forecast step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band cut points: a value strictly above a cut belongs to the next band.
BAND_CUTS = (50.0, 70.0, 100.0, 150.0, 200.0)

# Display colours of bands 0..5.
BAND_COLOURS = (
    "rgb(51, 164, 251)",
    "rgb(101, 207, 15)",
    "rgb(231, 215, 68)",
    "rgb(229, 137, 61)",
    "rgb(239, 89, 76)",
    "rgb(222, 74, 135)",
)

# Weights of the live model: traffic, precipitation x probability, wind.
LIVE_BETAS = (15.0, -0.05, -0.1)
# Weights of the additive draft model.
ADDITIVE_BETAS = (1.0, -0.1, -0.5)
# Weights of the weather-only draft model: precipitation x probability, wind.
WEATHER_ONLY_BETAS = (-0.1, -0.5)
WEATHER_ONLY_SEED = 50.0
AQI_FLOOR = 1.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aqi_band(v) -> Column:
    """Band 0..5 of an unrounded AQI value; null stays null."""
    v = _col(v)
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    for band in range(len(BAND_CUTS), 0, -1):
        expr = expr.when(v > F.lit(BAND_CUTS[band - 1]), F.lit(band))
    return expr.otherwise(F.lit(0))


def band_colour(band) -> Column:
    """Colour text of a band number; null for a null band."""
    band = _col(band)
    expr = F.when(band.isNull(), F.lit(None).cast("string"))
    for i, colour in enumerate(BAND_COLOURS):
        expr = expr.when(band == F.lit(i), F.lit(colour))
    return expr


def forecast_step(prev, traffic, precip, prob, wind, betas=LIVE_BETAS, floor=AQI_FLOOR) -> Column:
    """One step of the live recurrence, summed left to right, floored."""
    b0, b1, b2 = betas
    raw = prev + traffic * F.lit(b0) + (precip * prob) * F.lit(b1) + wind * F.lit(b2)
    return F.greatest(F.lit(floor), raw)


def weather_effect(precip, prob, wind) -> Column:
    """Hourly change of the weather-only model: ``(prob * precip) * -0.1 + wind * -0.5``."""
    b1, b2 = WEATHER_ONLY_BETAS
    return (_col(prob) * _col(precip)) * F.lit(b1) + _col(wind) * F.lit(b2)
