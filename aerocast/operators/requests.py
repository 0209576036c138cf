"""The request log and the location dimension.

Requests are redelivered as exact copies, so every job counts a request once
per ``request_id``.  A request is accepted when its status is exactly
``'START'`` and its location is known; otherwise it carries the first reason
that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.text import parse_coordinate, trim_space
from aerocast.functions.time import parse_stamp

EXPECTED_REQUEST_STATUS = "START"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; redelivered copies are equal, so any one is kept."""
    return requests.dropDuplicates(["request_id"])


def location_dimension(locations: DataFrame) -> DataFrame:
    """One current row per location id: the greatest ``line_no`` wins.

    Names are trimmed (case, accents and inner spaces kept); coordinates are
    parsed from hand-typed text, a decimal comma read as a point, and are null
    when unreadable.
    """
    latest = Window.partitionBy("id_location").orderBy(F.col("line_no").desc())
    return (
        locations.withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .select(
            "id_location",
            "line_no",
            trim_space("localita").alias("localita"),
            trim_space("prov").alias("prov"),
            parse_coordinate("lat").alias("lat"),
            parse_coordinate("lon").alias("lon"),
        )
    )


def known_location_ids(locations: DataFrame) -> DataFrame:
    return locations.select("id_location").distinct().withColumn("_known", F.lit(True))


def clean_requests(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Deduplicate and route requests.

    Columns: request_id, id_location, status, request_time, request_ts,
    arrival_ts, status_ok, known_location, reason (null when accepted).
    """
    reqs = distinct_requests(requests).join(known_location_ids(locations), "id_location", "left")
    status_ok = F.coalesce(F.col("status") == F.lit(EXPECTED_REQUEST_STATUS), F.lit(False))
    known = F.coalesce(F.col("_known"), F.lit(False))
    return reqs.select(
        "request_id",
        "id_location",
        "status",
        "request_time",
        parse_stamp("request_time").alias("request_ts"),
        "arrival_ts",
        status_ok.alias("status_ok"),
        known.alias("known_location"),
        F.when(~status_ok, F.lit("bad_status"))
        .when(~known, F.lit("unknown_location"))
        .alias("reason"),
    )


def accepted_requests(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("reason").isNull())


def start_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests whose status is exactly ``'START'``, with the parsed stamp."""
    return (
        distinct_requests(requests)
        .filter(F.col("status") == F.lit(EXPECTED_REQUEST_STATUS))
        .withColumn("request_ts", parse_stamp("request_time"))
    )
