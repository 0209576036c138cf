"""Forecast reuse as requests arrive: the 30-minute rule in order of arrival.

A location's anchor is its latest-timed miss. Requests less than 30 minutes
away from it reuse its forecast. The anchor only ever moves to a request at least
30 minutes later, and no earlier arrival can be later than that one. So
anchors are found among the arrivals that are later than all before them. These
are in order of time, and there the rule of ``cache.cache_replay`` holds.

What came before a request is found minute by minute of arrival and then
within its minute, so a busy location is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.time import ntz_micros
from aerocast.operators.cache import MAX_AGE_MINUTES, cache_replay

ANCHORS = "id_location long, anchor_id long, anchor_ts timestamp_ntz"


def _greatest_so_far(rows: DataFrame, value: str, name: str, last: int) -> DataFrame:
    """Add the greatest ``value`` among earlier arrivals of the location; ``last`` 0 includes the row itself, -1 doesn't."""
    earlier = Window.partitionBy("id_location").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy("id_location", "minute").agg(F.max(value).alias("_top"))
    minutes = minutes.select("id_location", "minute", F.max("_top").over(earlier).alias("_before"))
    within = Window.partitionBy("id_location", "minute").orderBy("arrival_us", "request_id").rowsBetween(Window.unboundedPreceding, last)
    joined = rows.withColumn("_within", F.max(value).over(within)).join(minutes, ["id_location", "minute"])
    return joined.withColumn(name, F.greatest("_within", "_before")).drop("_within", "_before")


def arrival_gate(requests: DataFrame, anchors: DataFrame, max_age_min: int = MAX_AGE_MINUTES) -> tuple[DataFrame, DataFrame]:
    """Decide on ``requests`` (request_id, id_location, request_ts, arrival_ts), starting from ``anchors``.

    Returns the requests with ``is_hit`` and ``served_by``, and the anchors
    after them. No ``request_id`` may be repeated or be that of an anchor.
    """
    columns = ["request_id", "id_location", "request_ts"]
    start = anchors.select(F.col("anchor_id").alias("request_id"), "id_location", F.col("anchor_ts").alias("request_ts"), F.lit(0).cast("long").alias("arrival_us"))
    rows = requests.select(*columns, F.unix_micros("arrival_ts").alias("arrival_us")).unionByName(start)
    rows = rows.withColumn("us", ntz_micros("request_ts")).withColumn("minute", F.floor(F.col("arrival_us") / 60_000_000))

    latest = _greatest_so_far(rows, "us", "_latest", -1).where(F.col("_latest").isNull() | (F.col("us") > F.col("_latest")))
    misses = cache_replay(latest.select(*columns), max_age_min).where("not is_hit").select("request_id", F.lit(True).alias("_miss"))
    misses = misses.checkpoint()

    marked = rows.join(misses, "request_id", "left").withColumn("_anchor", F.when(F.col("_miss"), F.struct("us", "request_id")))
    decided = _greatest_so_far(marked, "_anchor", "_serves", 0)
    near = F.abs(F.col("us") - F.col("_serves.us")) < F.lit(max_age_min * 60_000_000)
    is_hit = near & (F.col("_serves.request_id") != F.col("request_id"))
    decided = decided.select("request_id", "id_location", is_hit.alias("is_hit"), F.when(is_hit, F.col("_serves.request_id")).otherwise(F.col("request_id")).alias("served_by"))

    newest = rows.join(misses, "request_id", "left_semi").groupBy("id_location").agg(F.max(F.struct("us", "request_id", "request_ts")).alias("a"))
    newest = newest.select("id_location", F.col("a.request_id").alias("anchor_id"), F.col("a.request_ts").alias("anchor_ts"))
    return requests.join(decided.drop("id_location"), "request_id"), newest
