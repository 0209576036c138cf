"""Time expressions on zone-less wall-clock stamps.

Request stamps are zone-less ISO text, ``YYYY-MM-DDTHH:MM:SS[.ffffff]``.  They
are parsed to ``TIMESTAMP_NTZ`` and every derived hour is computed on the wall
clock, so no daylight-saving shift can enter the arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted request stamp: date, 'T', time, optional fraction of up to 6 digits.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# Hour key of air readings, 'YYYY-MM-DD:HH'.
HOUR_KEY_PATTERN = r"^\d{4}-\d{2}-\d{2}:\d{2}$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stamp(c) -> Column:
    """Zone-less ISO stamp to ``TIMESTAMP_NTZ``; the fraction is optional; bad text gives null."""
    c = _col(c)
    return F.when(c.rlike(STAMP_PATTERN), c.try_cast("timestamp_ntz"))


def stamp_date(c) -> Column:
    """The date of a stamp, which names the partition of its row; 1970-01-01 for unreadable stamps."""
    return F.coalesce(F.to_date(parse_stamp(c)), F.lit("1970-01-01").cast("date"))


def floor_hour(ts) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to its hour without any zone conversion."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def add_hours(ts, hours) -> Column:
    """Wall-clock ``ts + hours``."""
    hours = F.lit(hours) if isinstance(hours, int) else _col(hours)
    return F.timestamp_add("HOUR", hours, _col(ts))


def weekday_name(ts) -> Column:
    """English weekday name with a capital initial, e.g. ``'Monday'``."""
    return F.date_format(_col(ts), "EEEE")


def parse_date(c) -> Column:
    """Strict ``YYYY-MM-DD`` text to DATE; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def hour_key_parts(date_text, hour) -> tuple[Column, Column, Column]:
    """Validate and build the hour key of a bulletin hour.

    Returns ``(valid, text, ts)``: valid when the date is a real
    ``YYYY-MM-DD`` and the hour is 0..23; text is ``'YYYY-MM-DD:HH'`` with a
    two-digit hour; ts the same hour as ``TIMESTAMP_NTZ``.  Text and ts are null
    when not valid.
    """
    d = parse_date(date_text)
    hour = _col(hour)
    valid = d.isNotNull() & hour.between(0, 23)
    valid = F.coalesce(valid, F.lit(False))
    text = F.when(valid, F.concat(_col(date_text), F.lit(":"), F.lpad(hour.cast("string"), 2, "0")))
    ts = F.when(valid, add_hours(d.cast("timestamp_ntz"), hour))
    return valid, text, ts


def parse_hour_key(c) -> Column:
    """``'YYYY-MM-DD:HH'`` to ``TIMESTAMP_NTZ``; malformed keys and hours above 23 give null."""
    c = _col(c)
    d = F.substring(c, 1, 10).try_cast("date")
    h = F.substring(c, 12, 2).try_cast("int")
    ok = c.rlike(HOUR_KEY_PATTERN) & d.isNotNull() & h.between(0, 23)
    return F.when(ok, add_hours(d.cast("timestamp_ntz"), h))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_micros(ts) -> Column:
    """Microseconds of a ``TIMESTAMP_NTZ`` since the zone-less epoch."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit(_EPOCH_NTZ)), _col(ts))


def instant_micros(ts) -> Column:
    """Microseconds of a ``TIMESTAMP`` instant since the Unix epoch."""
    return F.unix_micros(_col(ts))


def display_label(ts, step, offset_h: int = 2) -> Column:
    """Display label ``'<g mod 24>.00 <day + g div 24>/<month>/<year>'``.

    ``g = hour(ts) + step + offset_h``.  Numbers are unpadded and the month is
    never rolled over, so a day past the month's end can appear (``31/6/2023``):
    the label reproduces what the dashboard has always shown.
    """
    ts = _col(ts)
    g = F.hour(ts) + _col(step) + F.lit(offset_h)
    return F.format_string(
        "%d.00 %d/%d/%d",
        F.pmod(g, F.lit(24)),
        F.dayofmonth(ts) + F.floor(g / F.lit(24)).cast("int"),
        F.month(ts),
        F.year(ts),
    )
