"""Column expressions: pure, JVM-side, applied to whole tables."""

from aerocast.functions.aqi import (
    BAND_COLOURS,
    aqi_band,
    band_colour,
    forecast_step,
    weather_effect,
)
from aerocast.functions.text import parse_coordinate, parse_point_decimal
from aerocast.functions.time import (
    add_hours,
    display_label,
    floor_hour,
    hour_key_parts,
    instant_micros,
    ntz_micros,
    parse_hour_key,
    parse_stamp,
    weekday_name,
)
from aerocast.functions.traffic import day_type, traffic_level
