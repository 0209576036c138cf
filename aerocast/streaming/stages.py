"""Fetch and forecast stages driven by broker messages.

For each micro-batch of accepted messages the batch operators run on just
the requests the batch names: documents are filtered to those request ids
before the first-document choice, so a micro-batch costs in proportion to
its own requests. A request is handled once: messages that repeat one, however
late, find it in what earlier micro-batches stored (see ``ledger``).
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.functions.time import stamp_date
from aerocast.operators.forecast import forecast_inputs, live_forecast
from aerocast.operators.messages import encode_status
from aerocast.operators.reports import response_message
from aerocast.operators.requests import clean_requests, location_dimension
from aerocast.sources.schemas import TABLES
from aerocast.sources.tables import Tables
from aerocast.sources.zones import read_partitions
from aerocast.streaming.ledger import DATE, store_batch, stored_by, unseen

FEEDS = ("traffic", "air", "weather")


def accepted_on(decoded: DataFrame, topic: str) -> DataFrame:
    """Accepted messages of one topic that name a request."""
    return decoded.filter((F.col("topic") == topic) & F.col("accepted") & F.col("request_id").isNotNull())


def _new_requests(messages: DataFrame, stored: list[str], batch_id: int) -> DataFrame:
    """The first message of each request that no earlier micro-batch has handled."""
    first = F.row_number().over(Window.partitionBy("request_id").orderBy("ts", "msg_id"))
    once = messages.withColumn("_rank", first).where("_rank = 1")
    once = once.select("request_id", "id_location", "request_time", stamp_date("request_time").alias(DATE))
    return unseen(once, stored, batch_id, ["request_id"])


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents of the given requests; Spark's size check picks broadcast or shuffle."""
    return docs.join(ids, "request_id", "left_semi")


def ingest_batch(tables: Tables, raw_root: str):
    """``foreachBatch`` body of the fetch stage: look up, land documents, acknowledge.

    Each feed is read once, to land what it holds for the requests; whether a
    request is complete follows from what has landed.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dim = location_dimension(tables.locations).select("id_location", "localita", "lat", "lon", F.lit(True).alias("_known"))
        starts = _new_requests(batch, [f"{raw_root}/acks"], batch_id).join(dim, "id_location", "left").persist(StorageLevel.MEMORY_AND_DISK)
        known = starts.where("_known").select("request_id")
        landed = []
        for feed in FEEDS:
            docs = _only(getattr(tables, f"{feed}_docs"), known).withColumn(DATE, stamp_date("request_time"))
            store_batch(docs, f"{raw_root}/{feed}", batch_id)
            landed.append(stored_by(spark, f"{raw_root}/{feed}", starts.select("request_id").schema, batch_id).distinct())
        complete = reduce(lambda a, b: a.join(b, "request_id", "left_semi"), landed).withColumn("_complete", F.lit(True))
        status = (
            F.when(F.col("_known").isNull(), F.lit("unknown_location"))
            .when(F.col("_complete"), F.lit("GREAT"))
            .otherwise(F.lit("missing_feed"))
        )
        rows = starts.join(complete, "request_id", "left").select(
            "request_id", "id_location", "request_time", "localita", "lat", "lon", status.alias("status"), DATE
        ).persist(StorageLevel.MEMORY_AND_DISK)
        encode_status(rows, F.col("status")).write.mode("overwrite").parquet(f"{raw_root}/messages/batch={batch_id}")
        store_batch(rows, f"{raw_root}/acks", batch_id)
        rows.unpersist()
        starts.unpersist()

    return run


def _dated(spark: SparkSession, path: str, schema: T.StructType, dates: list) -> DataFrame:
    """The rows of a stored table for some request dates; other dates are not read."""
    found = read_partitions(spark, path, T.StructType([*schema.fields, T.StructField(DATE, T.DateType())]), DATE, dates)
    return spark.createDataFrame([], schema) if found is None else found.select(schema.names)


def forecast_batch(tables: Tables, out_root: str, raw_root: str | None = None, log_root: str | None = None):
    """``foreachBatch`` body of the forecast stage: prepare, forecast, store and emit.

    With ``raw_root`` the documents come from the raw zone, and with
    ``log_root`` the requests from the stored request log. Both are partitioned
    by request date, and only the dates of the micro-batch are read.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        predictions, rejects = f"{out_root}/predictions", f"{out_root}/rejects"
        new = _new_requests(batch, [predictions, rejects], batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        ids = new.select("request_id")
        dates = [row[0] for row in new.select(DATE).distinct().collect()]
        feeds = [
            getattr(tables, f"{feed}_docs") if raw_root is None else _dated(spark, f"{raw_root}/{feed}", TABLES[f"{feed}_docs"], [*dates, None])
            for feed in FEEDS
        ]
        requests = tables.requests if log_root is None else _dated(spark, log_root, TABLES["requests"], dates)
        clean = clean_requests(_only(requests, ids), tables.locations)
        rows = forecast_inputs(clean, *[_only(docs, ids) for docs in feeds], tables.traffic_profile)
        rows = rows.withColumn(DATE, stamp_date("request_time")).persist(StorageLevel.MEMORY_AND_DISK)
        forecasts = live_forecast(rows).drop("h0").persist(StorageLevel.MEMORY_AND_DISK)
        response_message(forecasts).write.mode("overwrite").parquet(f"{out_root}/messages/batch={batch_id}")
        store_batch(forecasts.withColumn(DATE, stamp_date("request_time")), predictions, batch_id)
        store_batch(rows.filter(F.col("reason").isNotNull()).select("request_id", "id_location", "reason", DATE), rejects, batch_id)
        for df in (forecasts, rows, new):
            df.unpersist()

    return run
