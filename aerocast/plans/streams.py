"""Streaming jobs over the landed tables read as file streams.

Each job takes its source, sink and checkpoint folders as arguments (the
``*_job`` functions) and can be stopped and restarted on the same checkpoint
without loss or duplicates.  The registered wrappers run a job over a data
folder's tables until everything available is processed, in a fresh folder
under the session's checkpoint folder, and return what the sink holds.

Watermarked operators emit a result only once it can no longer change.  A
bounded input ends before the watermark passes its last windows, so the
wrappers for the two windowed jobs also report, from the same operators
applied as a batch, the windows that the last watermark had not passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.time import stamp_date
from aerocast.operators.messages import ACK_TIMEOUT_MINUTES, ACK_TOPIC, DISPATCH_TOPIC, decode_messages
from aerocast.operators.reports import response_message
from aerocast.operators.requests import accepted_requests, clean_requests
from aerocast.plans.fetch_health import request_status
from aerocast.plans.serving import responses
from aerocast.plans.storage import write_raw_zone
from aerocast.session import fresh_path, prepare
from aerocast.sources.tables import Tables
from aerocast.sources.zones import overwrite_partitions, zone_path
from aerocast.streaming.common import batch_outputs, landed_stream, last_watermark_ms, read_output, run_to_end
from aerocast.streaming.intake import gate_batch, intake_batch, routed_requests
from aerocast.streaming.stages import accepted_on, forecast_batch, ingest_batch
from aerocast.streaming.status import request_status_stream, status_batch
from aerocast.streaming.volume import volume_batch, volume_stream, watermark_delay, with_window


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_path(spark, "streams", name)
    return f"{base}/sink", f"{base}/checkpoint"


def _source(spark, source, table):
    """A stream DataFrame as given, or the table of the data folder ``source``."""
    return source if isinstance(source, DataFrame) else landed_stream(spark, source, table)


def intake_job(spark, source, locations, sink, checkpoint):
    """Requests stream -> each request once, routed; rejects go to ``<sink>/rejected``."""
    requests = _source(spark, source, "requests")
    return run_to_end(requests.writeStream.foreachBatch(intake_batch(locations, sink)), checkpoint, "request_intake")


def stream_request_intake(spark: SparkSession, root: str) -> DataFrame:
    """Consume the request log as a stream; return the accepted requests."""
    prepare(spark)
    sink, ckpt = _folders(spark, "request_intake")
    intake_job(spark, root, Tables(spark, root).locations, sink, ckpt)
    return read_output(spark, sink, "accepted").select("request_id", "id_location", "request_ts", "arrival_ts")


def gate_job(spark, source, locations, sink, checkpoint):
    """Requests stream -> per-location reuse decision; each location's last miss is stored between micro-batches."""
    requests = _source(spark, source, "requests")
    return run_to_end(requests.writeStream.foreachBatch(gate_batch(locations, sink)), checkpoint, "cache_gate")


def stream_cache_gate(spark: SparkSession, root: str) -> DataFrame:
    """Decide per location, as requests stream in, between reuse and recomputation."""
    prepare(spark)
    sink, ckpt = _folders(spark, "cache_gate")
    gate_job(spark, root, Tables(spark, root).locations, sink, ckpt)
    return read_output(spark, sink, "gate")


def _still_open(query, time: Column) -> Column:
    """True for results whose event time the last watermark of ``query`` has not passed."""
    mark = last_watermark_ms(query)
    return F.lit(True) if mark is None else F.unix_millis(time) >= F.lit(mark)


def volume_job(spark, source, locations, sink, checkpoint):
    """Requests stream -> hourly counts per location, each window emitted once."""
    timed = with_window(_source(spark, source, "requests")).withWatermark("window_ts", watermark_delay())
    routed = routed_requests(timed.dropDuplicates(["request_id", "window_ts"]), locations)
    counts = volume_stream(routed.filter(F.col("reason").isNull()))
    return run_to_end(
        counts.writeStream.outputMode("append").foreachBatch(batch_outputs(sink, {"windows": lambda b: b})),
        checkpoint,
        "request_volume",
    )


def stream_request_volume(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests per location in hourly event-time windows, tolerating late arrivals."""
    prepare(spark)
    t = Tables(spark, root)
    sink, ckpt = _folders(spark, "request_volume")
    query = volume_job(spark, root, t.locations, sink, ckpt)
    closed = read_output(spark, sink, "windows")
    rest = volume_batch(accepted_requests(clean_requests(t.requests, t.locations)))
    rest = rest.where(_still_open(query, F.col("window_start").cast("timestamp")))
    return closed.unionByName(rest.join(closed, ["id_location", "window_start"], "left_anti"))


def _messages(spark, source) -> DataFrame:
    return decode_messages(_source(spark, source, "status_messages"))


def status_job(spark, source, sink, checkpoint):
    """Messages stream -> one status row per dispatched request, emitted when its time limit has passed."""
    matched = request_status_stream(_messages(spark, source))
    return run_to_end(matched.writeStream.foreachBatch(status_batch(sink)), checkpoint, "request_status")


def stream_request_status(spark: SparkSession, root: str) -> DataFrame:
    """Match each dispatch with its acknowledgement within 10 minutes: status or timeout."""
    prepare(spark)
    sink, ckpt = _folders(spark, "request_status")
    query = status_job(spark, root, sink, ckpt)
    closed = read_output(spark, sink, "status")
    limit = F.col("start_ts") + F.make_dt_interval(mins=F.lit(ACK_TIMEOUT_MINUTES))
    rest = request_status(spark, root).where(_still_open(query, limit))
    return closed.unionByName(rest.join(closed, "request_id", "left_anti"))


def ingest_job(spark, source, tables: Tables, sink, checkpoint):
    """Dispatch stream -> location lookup, landed documents and one acknowledgement per request."""
    starts = accepted_on(_messages(spark, source), DISPATCH_TOPIC)
    return run_to_end(starts.writeStream.foreachBatch(ingest_batch(tables, sink)), checkpoint, "fetch_ingest")


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """For each dispatch: look up the location, land the three documents and acknowledge."""
    prepare(spark)
    sink, ckpt = _folders(spark, "ingest")
    ingest_job(spark, root, Tables(spark, root), sink, ckpt)
    return read_output(spark, sink, "acks")


def forecast_job(spark, source, tables: Tables, sink, checkpoint, raw_root: str | None = None, log_root: str | None = None):
    """Acknowledgement stream -> prepared inputs, stored forecasts, rejects and response messages.

    ``raw_root`` and ``log_root`` name the raw zone and the stored request log
    (both partitioned by request date) to read from; without them the landed
    tables are read.
    """
    acks = accepted_on(_messages(spark, source), ACK_TOPIC)
    return run_to_end(acks.writeStream.foreachBatch(forecast_batch(tables, sink, raw_root, log_root)), checkpoint, "forecast")


def stream_forecast(spark: SparkSession, root: str) -> DataFrame:
    """For each fetch acknowledgement: prepare, forecast, store and emit the result.

    Documents and requests are read from stored tables, by the request dates
    of each micro-batch.
    """
    prepare(spark)
    t = Tables(spark, root)
    sink, ckpt = _folders(spark, "forecast")
    raw, log = zone_path(spark, root, "raw"), zone_path(spark, root, "requests")
    write_raw_zone(spark, root, raw)
    overwrite_partitions(t.requests.withColumn("request_date", stamp_date("request_time")), log, "request_date")
    forecast_job(spark, root, t, sink, ckpt, raw_root=raw, log_root=log)
    return read_output(spark, sink, "predictions")


def publish_job(spark, responses_path, sink, checkpoint, fmt: str = "parquet", **options: str):
    """Responses stream -> output messages keyed by location.

    The default is Spark's exactly-once file sink at ``sink``.  With
    ``fmt="kafka"`` (where the connector is installed) the ``key`` and
    ``value`` columns go to the topic named in ``options``.
    """
    schema = spark.read.parquet(responses_path).schema
    messages = response_message(spark.readStream.schema(schema).parquet(responses_path))
    writer = messages.writeStream.format(fmt).options(**options)
    if fmt == "parquet":
        writer = writer.option("path", sink)
    return run_to_end(writer, checkpoint, "publish")


def stream_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every computed or cached response to the output sink, keyed by location."""
    prepare(spark)
    sink, ckpt = _folders(spark, "publish")
    staged = sink.rsplit("/", 1)[0] + "/responses"
    responses(spark, root).write.mode("overwrite").parquet(staged)
    publish_job(spark, staged, sink, ckpt)
    return spark.read.parquet(sink)
