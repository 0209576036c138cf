"""Dispatch/acknowledgement matching as a stream, with event-time timeouts.

Dispatches (``starter``) meet the acknowledgements (``data_status``) that follow
within the time limit in a stream-stream outer join. Once the watermark has
passed the limit, the earliest of them gives the status and latency; none
gives ``'timeout'``. State lasts as long as the limit and the watermark delay.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.time import stamp_date
from aerocast.operators.messages import ACK_TIMEOUT_MINUTES, ACK_TOPIC, DISPATCH_TOPIC
from aerocast.streaming.ledger import DATE, store_batch, unseen

WATERMARK_DELAY = "10 minutes"


def request_status_stream(
    decoded: DataFrame, timeout_min: int = ACK_TIMEOUT_MINUTES, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Match dispatches with acknowledgements from a stream of decoded messages, one row per dispatch message."""
    named = decoded.filter(F.col("request_id").isNotNull()).withWatermark("ts", delay)
    # Messages of both topics move the time on, so that dispatches time out even if no acknowledgement ever comes.
    # For that the filters must stay above the watermark, which they do as long as they read its column.
    topic = F.when(F.col("ts").isNotNull(), F.col("topic"))
    start = F.when(F.col("accepted"), topic) == DISPATCH_TOPIC
    ack = F.when(F.col("parse_ok"), topic) == ACK_TOPIC
    starts = named.filter(start).select("request_id", "id_location", stamp_date("request_time").alias(DATE), F.col("ts").alias("start_ts"))
    acks = named.filter(ack).select(
        F.col("request_id").alias("ack_request_id"), "ts", F.unix_micros("ts").alias("ack_us"), "msg_id", "status"
    )
    in_time = (F.col("ts") >= F.col("start_ts")) & (F.col("ts") <= F.col("start_ts") + F.lit(timedelta(minutes=timeout_min)))
    joined = starts.join(acks, (F.col("request_id") == F.col("ack_request_id")) & in_time, "leftOuter").drop("ts")
    first = F.min_by(F.struct("ack_us", "status"), F.struct("ack_us", "msg_id"))
    matched = joined.groupBy("request_id", "id_location", DATE, "start_ts").agg(first.alias("_ack"))
    found = F.col("_ack.ack_us").isNotNull()
    return matched.select(
        "request_id",
        "id_location",
        "start_ts",
        F.when(found, F.col("_ack.status")).otherwise(F.lit("timeout")).alias("ack_status"),
        ((F.col("_ack.ack_us") - F.unix_micros("start_ts")) / F.lit(1e6)).alias("latency_s"),
        DATE,
    )


def status_batch(sink: str):
    """``foreachBatch`` body: the status of each request's first dispatch, in ``<sink>/status``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        first = F.row_number().over(Window.partitionBy("request_id").orderBy("start_ts"))
        once = batch.withColumn("_rank", first).where("_rank = 1").drop("_rank")
        store_batch(unseen(once, [f"{sink}/status"], batch_id, ["request_id"]), f"{sink}/status", batch_id)

    return run
