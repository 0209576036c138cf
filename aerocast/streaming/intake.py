"""Request intake and the per-location cache gate, as micro-batches.

A request is taken in once, however late it or a copy of it arrives: a
micro-batch drops the requests that earlier ones have stored (see ``ledger``).
Nothing waits for a watermark, so no late request is lost.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.functions.time import parse_stamp, stamp_date
from aerocast.operators.cache import MAX_AGE_MINUTES
from aerocast.operators.gate import ANCHORS, arrival_gate
from aerocast.operators.requests import EXPECTED_REQUEST_STATUS, known_location_ids
from aerocast.sources.zones import read_stored
from aerocast.streaming.ledger import DATE, store_batch, unseen


def routed_requests(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Requests with request_ts and reason (null when accepted), routed as in the batch log cleaning.

    Works on streams too. Extra columns of ``requests`` are kept.
    """
    joined = requests.join(known_location_ids(locations), "id_location", "left")
    status_ok = F.coalesce(F.col("status") == F.lit(EXPECTED_REQUEST_STATUS), F.lit(False))
    reason = F.when(~status_ok, F.lit("bad_status")).when(F.col("_known").isNull(), F.lit("unknown_location"))
    own = ("request_id", "id_location", "status", "request_time", "arrival_ts")
    return joined.select(
        "request_id", "id_location", parse_stamp("request_time").alias("request_ts"), "arrival_ts", reason.alias("reason"),
        *[c for c in requests.columns if c not in own],
    )


def _new_requests(batch: DataFrame, locations: DataFrame, stored: list[str], batch_id: int) -> DataFrame:
    once = batch.dropDuplicates(["request_id"]).withColumn(DATE, stamp_date("request_time"))
    return routed_requests(unseen(once, stored, batch_id, ["request_id"]), locations)


def intake_batch(locations: DataFrame, sink: str):
    """``foreachBatch`` body: new requests go to ``<sink>/accepted`` or, with their reason, ``<sink>/rejected``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        paths = [f"{sink}/accepted", f"{sink}/rejected"]
        routed = _new_requests(batch, locations, paths, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        store_batch(routed.where("reason is null").drop("reason"), paths[0], batch_id)
        store_batch(routed.where("reason is not null"), paths[1], batch_id)
        routed.unpersist()

    return run


def gate_batch(locations: DataFrame, sink: str, max_age_min: int = MAX_AGE_MINUTES):
    """``foreachBatch`` body: reuse or recomputation of each new accepted request, in ``<sink>/gate``.

    The anchor of each location (its latest-timed miss) is a small table with
    one version per micro-batch. The next one starts from it.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        schema = T.StructType.fromDDL(ANCHORS)
        anchors = read_stored(spark, f"{sink}/anchors/batch={batch_id - 1}", schema)
        anchors = spark.createDataFrame([], schema) if anchors is None else anchors
        routed = _new_requests(batch, locations, [f"{sink}/gate"], batch_id)
        accepted = routed.where("reason is null and request_ts is not null").persist(StorageLevel.MEMORY_AND_DISK)
        decided, newest = arrival_gate(accepted, anchors, max_age_min)
        store_batch(decided.select("request_id", "id_location", "is_hit", "served_by", DATE), f"{sink}/gate", batch_id)
        newest.write.mode("overwrite").parquet(f"{sink}/anchors/batch={batch_id}")
        accepted.unpersist()

    return run
