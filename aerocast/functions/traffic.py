"""Traffic expressions: congestion level and the day type used by the profile."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day types of the congestion profile: working day and holiday.
WORKING_DAY = "feriale"
HOLIDAY = "festivo"

# The forecast has always looked up Thursdays with the holiday profile, next to
# Sundays; this default keeps its numbers.  Pass ("Sunday",) for the evident intent.
DEFAULT_HOLIDAYS = ("Thursday", "Sunday")
SUNDAY_ONLY = ("Sunday",)

# Spark's dayofweek numbering, Sunday = 1 .. Saturday = 7.
_DAY_NUMBERS = {
    "Sunday": 1, "Monday": 2, "Tuesday": 3, "Wednesday": 4,
    "Thursday": 5, "Friday": 6, "Saturday": 7,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def traffic_level(current_speed, free_flow_speed) -> Column:
    """``(free_flow - current) / free_flow``, unclamped; null for a null speed or zero free flow."""
    cur, free = _col(current_speed), _col(free_flow_speed)
    return F.try_divide(free - cur, free)


def holiday_day_numbers(holiday_days: Iterable[str]) -> list[int]:
    return sorted(_DAY_NUMBERS[d] for d in holiday_days)


def day_type(ts, holiday_days: Iterable[str] = DEFAULT_HOLIDAYS) -> Column:
    """``'festivo'`` on the given weekdays, ``'feriale'`` otherwise; null for a null time."""
    ts = _col(ts)
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(F.dayofweek(ts).isin(holiday_day_numbers(holiday_days)), F.lit(HOLIDAY))
        .otherwise(F.lit(WORKING_DAY))
    )
