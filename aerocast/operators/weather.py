"""Weather bulletins: flattening days and hours, and the forecast horizon.

A bulletin is ``localita.previsione_giorno[].previsione_oraria[]``.  The
nested form is processed inside each row with higher-order functions, so
choosing the horizon needs no explode and no shuffle; the long form is one
``inline`` away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.functions.text import parse_point_decimal
from aerocast.functions.time import add_hours, parse_date
from aerocast.sources.schemas import WEATHER_DAY, WEATHER_HOUR

# Number of forecast hours after the request hour; the horizon holds 97 hours.
HORIZON_HOURS = 96
FORECAST_HOURS = HORIZON_HOURS + 1


def _days(localita: Column | str) -> Column:
    """Bulletin days with their position, parsed date and hour list (never null).

    The date is parsed once per day here, so hour-level expressions only add
    the hour to it.
    """
    loc = F.col(localita) if isinstance(localita, str) else localita
    days = F.coalesce(loc.getField("previsione_giorno"), F.array().cast(T.ArrayType(WEATHER_DAY)))
    no_hours = F.array().cast(T.ArrayType(WEATHER_HOUR))
    return F.transform(
        days,
        lambda d, i: F.struct(
            i.alias("day_pos"),
            d.getField("data").alias("data"),
            parse_date(d.getField("data")).cast("timestamp_ntz").alias("day_ts"),
            F.coalesce(d.getField("previsione_oraria"), no_hours).alias("hours"),
        ),
    )


def _hour_ts(day: Column, hour: Column) -> Column:
    return F.when(hour.getField("ora").between(0, 23), add_hours(day.getField("day_ts"), hour.getField("ora")))


def bulletin_hours(localita: Column | str = "localita") -> Column:
    """All hours of a bulletin, in stored order, as one array of typed structs.

    Fields: day_pos, hour_pos, data, ora, hour_valid, hour_text, hour_ts,
    precip, prob_prec, wind, vento_present, wind_text.  Null lists give no
    elements.
    """

    def hour_struct(day, hour, hour_pos):
        ts = _hour_ts(day, hour)
        valid = ts.isNotNull()
        wind_text = hour.getField("vento").getField("intensita")
        return F.struct(
            day.getField("day_pos").alias("day_pos"),
            hour_pos.alias("hour_pos"),
            day.getField("data").alias("data"),
            hour.getField("ora").alias("ora"),
            valid.alias("hour_valid"),
            F.when(valid, F.date_format(ts, "yyyy-MM-dd:HH")).alias("hour_text"),
            ts.alias("hour_ts"),
            hour.getField("precipitazioni").alias("precip"),
            hour.getField("probabilita_prec").alias("prob_prec"),
            parse_point_decimal(wind_text).alias("wind"),
            hour.getField("vento").isNotNull().alias("vento_present"),
            wind_text.alias("wind_text"),
        )

    return F.flatten(
        F.transform(_days(localita), lambda d: F.transform(d.getField("hours"), lambda h, j: hour_struct(d, h, j)))
    )


def horizon_hours(hours: Column, h0: Column) -> Column:
    """Hours with ``h0 <= hour_ts <= h0 + 96h``, in bulletin order."""
    hi = add_hours(h0, HORIZON_HOURS)
    return F.filter(hours, lambda h: h.getField("hour_ts").between(h0, hi))


def horizon_days(h0: str, localita: Column | str = "localita") -> Column:
    """The bulletin with those days only that may have hours within the horizon. Hours are not looked at, so this is cheap."""
    loc = F.col(localita) if isinstance(localita, str) else localita
    ahead = lambda d: F.date_diff(parse_date(d.getField("data")), F.to_date(h0))
    return F.struct(F.filter(loc.getField("previsione_giorno"), lambda d: ahead(d).between(0, HORIZON_HOURS // 24)).alias("previsione_giorno"))


def _horizon(h0: str, localita: Column | str, element) -> Column:
    """``element(day, hour, step)`` of each hour with ``h0 <= hour_ts <= h0 + 96h``, in bulletin order.

    ``step`` counts the hours from ``h0``. The distance to ``h0`` is taken once per day,
    so that an hour is chosen by comparing whole numbers.
    """
    days = F.transform(
        _days(localita),
        lambda d: F.struct(
            d.getField("data").alias("data"),
            d.getField("day_ts").alias("day_ts"),
            F.timestamp_diff("HOUR", F.col(h0), d.getField("day_ts")).cast("int").alias("step"),
            d.getField("hours").alias("hours"),
        ),
    )

    def inside(day):
        step = lambda h: day.getField("step") + h.getField("ora")
        hours = F.filter(day.getField("hours"), lambda h: h.getField("ora").between(0, 23) & step(h).between(0, HORIZON_HOURS))
        return F.transform(hours, lambda h: element(day, h, step(h)))

    return F.flatten(F.transform(days, inside))


def _values(hour: Column) -> list[Column]:
    return [
        hour.getField("precipitazioni").alias("precip"),
        hour.getField("probabilita_prec").alias("prob_prec"),
        parse_point_decimal(hour.getField("vento").getField("intensita")).alias("wind"),
    ]


def bulletin_horizon(h0: str, localita: Column | str = "localita") -> Column:
    """Hours with ``h0 <= hour_ts <= h0 + 96h``, in bulletin order: hour_ts, precip, prob_prec, wind.

    ``h0`` names a column that holds full hours. Only hours inside the horizon have their wind read.
    """
    return _horizon(h0, localita, lambda d, h, step: F.struct(add_hours(d.getField("day_ts"), h.getField("ora")).alias("hour_ts"), *_values(h)))


def numbered_horizon(h0: str, localita: Column | str = "localita") -> Column:
    """The hours of ``bulletin_horizon`` with ``step``, the hours from ``h0``, in front."""
    return _horizon(h0, localita, lambda d, h, step: F.struct(step.alias("step"), add_hours(d.getField("day_ts"), h.getField("ora")).alias("hour_ts"), *_values(h)))


def packed_horizon(h0: str, localita: Column | str = "localita") -> Column:
    """The hours of ``bulletin_horizon`` in the stored shape: datetime (``'YYYY-MM-DD:HH'``), precipitazioni, prob_prec, wind."""
    of_day = F.array(*[F.lit(f":{hour:02d}") for hour in range(24)])

    def packed(day, hour, step):
        precip, prob_prec, wind = _values(hour)
        text = F.concat(F.substring(day.getField("data"), 1, 10), F.get(of_day, hour.getField("ora")))
        return F.struct(text.alias("datetime"), precip.alias("precipitazioni"), prob_prec, wind)

    return _horizon(h0, localita, packed)


def bad_bulletin_hour(h: Column) -> Column:
    """An hour that makes the bulletin unusable: hour outside 0..23, no wind, unreadable wind."""
    ora_ok = F.coalesce(h.getField("ora").between(0, 23), F.lit(False))
    wind_ok = h.getField("vento_present") & h.getField("wind").isNotNull()
    return ~(ora_ok & F.coalesce(wind_ok, F.lit(False)))


def missing_used_weather(used: Column) -> Column:
    """A missing precipitation or probability among the hours the forecast uses."""
    return F.exists(used, lambda h: h.getField("precip").isNull() | h.getField("prob_prec").isNull())


def bulletin_is_bad(hours: Column, used: Column) -> Column:
    """Any bad hour anywhere, or a missing precipitation or probability among the used hours."""
    return F.exists(hours, bad_bulletin_hour) | missing_used_weather(used)


def compact_bulletin(localita: Column | str = "localita") -> Column:
    """What the forecast needs of each bulletin hour: hour_ts, precip, prob_prec, wind, ok.

    ``ok`` is false for an hour that makes the bulletin unusable (hour outside
    0..23, no wind, unreadable wind).  Computed where the bulletin is read,
    so that only these compact values travel through shuffles.
    """

    def hour_struct(day, hour):
        wind = parse_point_decimal(hour.getField("vento").getField("intensita"))
        ok = F.coalesce(hour.getField("ora").between(0, 23), F.lit(False)) & wind.isNotNull()
        return F.struct(
            _hour_ts(day, hour).alias("hour_ts"),
            hour.getField("precipitazioni").alias("precip"),
            hour.getField("probabilita_prec").alias("prob_prec"),
            wind.alias("wind"),
            ok.alias("ok"),
        )

    return F.flatten(
        F.transform(_days(localita), lambda d: F.transform(d.getField("hours"), lambda h: hour_struct(d, h)))
    )


def weather_flatten(weather_docs: DataFrame) -> DataFrame:
    """One row per bulletin hour with typed, renamed fields (long form)."""
    return weather_docs.select(
        "doc_id", "request_id", "id_location", "landed_at", F.inline(bulletin_hours("localita"))
    )
