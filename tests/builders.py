"""Small landed tables built in tests.

Every value here is made up for the tests: locations, speeds, readings and
bulletins only follow the shapes of the landed feeds.
"""

from __future__ import annotations

import datetime as dt
import itertools

from aerocast.sources.schemas import TABLES

# Profile cells that are not zero; every other cell of the 2 x 24 grid is 0.
PROFILE_NONZERO = {
    ("feriale", 7): 0.25, ("feriale", 8): 0.3, ("feriale", 9): 0.111,
    ("feriale", 17): 0.177, ("feriale", 18): 0.2, ("feriale", 19): 0.204,
    ("festivo", 20): 0.048, ("festivo", 21): 0.095, ("festivo", 22): 0.046,
}

_ids = itertools.count(1000)
LANDED = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)


def profile_rows():
    return [
        (d, f"{h:02d}", PROFILE_NONZERO.get((d, h), 0.0)) for d in ("feriale", "festivo") for h in range(24)
    ]


def location_row(id_location, name="Test place", line_no=2, lat="45.1", lon="9.2"):
    return (line_no, name, "TP", id_location, lat, lon)


def request_row(request_id, id_location, request_time, status="START", arrival=None):
    arrival = arrival or dt.datetime.fromisoformat(request_time.split(".")[0]).replace(tzinfo=dt.timezone.utc)
    return (request_id, id_location, status, request_time, arrival)


def traffic_doc(request_id, id_location, request_time, current=30.0, free=40.0, landed=LANDED, doc_id=None):
    payload = ("FRC2", current, free, 100, 80, 0.9, False)
    return (doc_id or next(_ids), request_id, id_location, request_time, landed, payload)


def air_doc(request_id, id_location, request_time, aqis, start_hour="2023-06-21:05", landed=LANDED, doc_id=None):
    base = dt.datetime.strptime(start_hour, "%Y-%m-%d:%H")
    data = None
    if aqis is not None:
        data = []
        for i, aqi in enumerate(aqis):
            h = base - dt.timedelta(hours=i)
            data.append((aqi, 200.0, 10.0, 50.0, 20.0, 10.0, 1.0, h.strftime("%Y-%m-%d:%H"), None, None, int(h.timestamp())))
    return (doc_id or next(_ids), request_id, id_location, request_time, landed, "Test", "IT", "00", "Europe/Rome", 45.1, 9.2, data)


def weather_doc(request_id, id_location, request_time, first_date, hours, landed=LANDED, doc_id=None):
    """``hours`` maps the absolute hour index from ``first_date`` midnight to (ora, precip, prob, wind_text)."""
    start = dt.date.fromisoformat(first_date)
    n_days = (max(hours) // 24) + 1 if hours else 0
    days = []
    for d in range(n_days):
        day_hours = []
        for k in sorted(k for k in hours if k // 24 == d):
            ora, precip, prob, wind = hours[k]
            vento = None if wind is _NO_VENTO else (wind, "N")
            day_hours.append((ora, 15.0, precip, prob, vento))
        days.append(((start + dt.timedelta(days=d)).isoformat(), day_hours))
    return (doc_id or next(_ids), request_id, id_location, request_time, landed, ("Test", id_location, days))


_NO_VENTO = object()
NO_VENTO = _NO_VENTO


def plain_hours(n_days=5, wind="1.0"):
    return {k: (k % 24, 0.0, 0, wind) for k in range(24 * n_days)}


def write_tables(spark, root, tables: dict[str, list]):
    """Write each table's rows under its explicit schema as ``<root>/<name>.parquet``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
