"""Hourly request volume per location in event-time windows, with allowed lateness.

A request counts in the window of its request hour unless it landed more
than ``lateness`` after the window's end.  Rows land in order, so the
watermark is set on the window start with a delay of one window plus the
lateness: a window is emitted exactly when no request that may still count
for it can arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.time import floor_hour, instant_micros, ntz_micros, parse_stamp

LATENESS_HOURS = 24


def counted_requests(accepted: DataFrame, lateness_h: int = LATENESS_HOURS) -> DataFrame:
    """Accepted requests that count in their window, with the window start (NTZ and instant)."""
    start = floor_hour("request_ts")
    limit_us = ntz_micros(start) + F.lit((lateness_h + 1) * 3600 * 1_000_000)
    return (
        accepted.filter(F.col("request_ts").isNotNull())
        .withColumn("window_start", start)
        .filter(instant_micros("arrival_ts") <= limit_us)
    )


def with_window(requests: DataFrame) -> DataFrame:
    """Add ``window_ts``, the request hour as an instant, the stream's event time."""
    return requests.withColumn("window_ts", F.timestamp_micros(ntz_micros(floor_hour(parse_stamp("request_time")))))


def watermark_delay(lateness_h: int = LATENESS_HOURS) -> str:
    """One window plus the allowed lateness."""
    return f"{lateness_h + 1} hours"


def volume_stream(accepted: DataFrame, lateness_h: int = LATENESS_HOURS) -> DataFrame:
    """Append-mode counts per (id_location, window_start), each emitted once.

    ``accepted`` must carry the watermark on ``window_ts`` (see ``with_window``).
    """
    rows = counted_requests(accepted, lateness_h)
    return rows.groupBy("id_location", "window_ts").agg(F.count(F.lit(1)).alias("requests")).select(
        "id_location", F.col("window_ts").cast("timestamp_ntz").alias("window_start"), "requests"
    )


def volume_batch(accepted: DataFrame, lateness_h: int = LATENESS_HOURS) -> DataFrame:
    """The same counts over a bounded table."""
    return counted_requests(accepted, lateness_h).groupBy("id_location", "window_start").agg(
        F.count(F.lit(1)).alias("requests")
    )
