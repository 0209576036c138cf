"""Health of the fetch stage: dispatches matched with their acknowledgements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.operators.messages import (
    ACK_TIMEOUT_MINUTES,
    acknowledgements,
    decode_messages,
    dispatches,
    distinct_messages,
    fetch_health_daily,
    match_acknowledgements,
)
from aerocast.session import prepare
from aerocast.sources.tables import Tables


def request_status(spark: SparkSession, root: str, timeout_min: int = ACK_TIMEOUT_MINUTES) -> DataFrame:
    """Each dispatched request with its acknowledgement status and latency, or 'timeout'."""
    prepare(spark)
    decoded = decode_messages(distinct_messages(Tables(spark, root).status_messages))
    return match_acknowledgements(dispatches(decoded), acknowledgements(decoded), timeout_min)


def ack_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily dispatches, successes, failures, timeouts and acknowledgement latency."""
    return fetch_health_daily(request_status(spark, root))
