"""Ingest jobs: landed tables to typed rows, dimensions, raw and prepared zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.functions.aqi import weather_effect as effect_expr
from aerocast.functions.time import (
    add_hours,
    floor_hour,
    instant_micros,
    ntz_micros,
    parse_hour_key,
    parse_stamp,
    weekday_name,
)
from aerocast.functions.traffic import DEFAULT_HOLIDAYS, SUNDAY_ONLY, day_type as day_type_expr, traffic_level as level_expr
from aerocast.operators import documents as D
from aerocast.operators.messages import decode_messages, distinct_messages
from aerocast.operators.requests import (
    EXPECTED_REQUEST_STATUS,
    clean_requests,
    distinct_requests,
    location_dimension,
)
from aerocast.operators.traffic import profile_cells
from aerocast.operators.weather import weather_flatten as flatten_rows
from aerocast.session import prepare
from aerocast.sources.tables import Tables
from aerocast.sources.zones import overwrite_partitions, read_back, zone_path

FALLBACK_CITY = "Aula 16"


def location_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the location list into a dimension with one current row per id; store and return it."""
    prepare(spark)
    path = zone_path(spark, root, "dimension", "locations")
    location_dimension(Tables(spark, root).locations).write.mode("overwrite").parquet(path)
    return read_back(spark, path)


def traffic_profile_load(spark: SparkSession, root: str) -> DataFrame:
    """The typical-congestion profile as one row per day type and hour of day."""
    prepare(spark)
    return profile_cells(Tables(spark, root).traffic_profile)


def traffic_doc_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per landed traffic-flow document, with its congestion level."""
    prepare(spark)
    return D.traffic_document_rows(Tables(spark, root).traffic_docs)


def air_doc_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed air-quality document with its reading count and seed reading."""
    prepare(spark)
    return D.air_document_rows(Tables(spark, root).air_docs)


def weather_doc_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed weather bulletin with its day and hour counts."""
    prepare(spark)
    return D.weather_document_rows(Tables(spark, root).weather_docs)


def request_log_clean(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate and route the request log; each is stored once, with its route (accepted or rejected)."""
    prepare(spark)
    t = Tables(spark, root)
    clean = clean_requests(t.requests, t.locations).select(
        "request_id", "id_location", "request_ts", "arrival_ts", "status_ok", "known_location", "reason"
    )
    path = zone_path(spark, root, "request_log")
    dated = clean.withColumn("request_date", F.coalesce(F.to_date("request_ts"), F.lit("1970-01-01").cast("date")))
    overwrite_partitions(
        dated.withColumn("route", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")),
        path,
        "request_date",
    )
    return read_back(spark, path).select(
        "request_id", "id_location", "request_ts", "arrival_ts", "status_ok", "known_location", "reason"
    )


def message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode broker messages and check each against its topic's expected status.

    Messages that do not parse or carry the wrong status are stored in the
    message quarantine with their raw value; all messages are returned.
    """
    prepare(spark)
    decoded = decode_messages(distinct_messages(Tables(spark, root).status_messages))
    decoded.filter(~F.col("accepted")).select(
        "msg_id", "topic", "ts", "value", "parse_ok", "status"
    ).write.mode("overwrite").parquet(zone_path(spark, root, "quarantine", "messages"))
    return decoded.select(
        "msg_id", "topic", "ts", "request_id", "id_location", "request_time", "status", "parse_ok", "accepted"
    )


def request_select(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and request: the first landed document and how many landed."""
    prepare(spark)
    t = Tables(spark, root)
    return D.request_select({"traffic": t.traffic_docs, "air": t.air_docs, "weather": t.weather_docs})


def weather_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per bulletin hour with typed, renamed fields."""
    prepare(spark)
    return flatten_rows(Tables(spark, root).weather_docs).select(
        "doc_id", "request_id", "day_pos", "hour_pos", "data", "ora", "hour_ts", "precip", "prob_prec", "wind"
    )


def hour_key(spark: SparkSession, root: str) -> DataFrame:
    """The validated, zero-padded hour key of every bulletin hour."""
    prepare(spark)
    return flatten_rows(Tables(spark, root).weather_docs).select(
        "doc_id", "day_pos", "hour_pos", F.col("hour_valid").alias("valid"), F.col("hour_text"), "hour_ts"
    )


def weather_effect(spark: SparkSession, root: str) -> DataFrame:
    """The weather-only model's hourly change for every bulletin hour."""
    prepare(spark)
    return flatten_rows(Tables(spark, root).weather_docs).select(
        "doc_id", "day_pos", "hour_pos", effect_expr("precip", "prob_prec", "wind").alias("effect")
    )


def _readings(air_docs: DataFrame) -> DataFrame:
    return air_docs.select(
        "doc_id", "request_id", "id_location", "landed_at", F.posexplode("data").alias("pos", "r")
    ).withColumn("pos", F.col("pos").cast("int"))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Date, hour of day and weekday name of every air reading's hour key."""
    prepare(spark)
    rows = _readings(Tables(spark, root).air_docs).withColumn("_h", parse_hour_key(F.col("r.datetime")))
    return rows.select(
        "doc_id",
        "pos",
        F.to_date("_h").alias("reading_date"),
        F.hour("_h").alias("hour"),
        weekday_name("_h").alias("day_of_week"),
    )


def air_project(spark: SparkSession, root: str) -> DataFrame:
    """Hour key and AQI of every reading of each request's first air document."""
    prepare(spark)
    first = D.first_documents(Tables(spark, root).air_docs)
    return _readings(first).select(
        "request_id", "pos", F.col("r.datetime").alias("hour_key"), F.col("r.aqi").alias("aqi")
    )


def aqi_seed(spark: SparkSession, root: str) -> DataFrame:
    """The starting AQI of each request: element 0 of its first air document."""
    prepare(spark)
    first = D.first_documents(Tables(spark, root).air_docs)
    seed = F.get(F.col("data"), 0)
    return first.select(
        "request_id", "doc_id", seed.getField("datetime").alias("seed_datetime"), seed.getField("aqi").alias("aqi0")
    )


def traffic_level(spark: SparkSession, root: str) -> DataFrame:
    """Congestion level of every stored traffic sample from its two speeds."""
    prepare(spark)
    hist = Tables(spark, root).traffic_history.dropDuplicates(["sample_id"])
    return hist.select(
        "sample_id",
        "id_location",
        level_expr("request_data.currentSpeed", "request_data.freeFlowSpeed").alias("level"),
    )


def day_type(spark: SparkSession, root: str) -> DataFrame:
    """Working day or holiday of every traffic sample, with the default and the Sunday-only rule."""
    prepare(spark)
    hist = Tables(spark, root).traffic_history.dropDuplicates(["sample_id"])
    ts = parse_stamp("request_time")
    return hist.select("sample_id", ts.alias("sample_ts")).select(
        "sample_id",
        "sample_ts",
        day_type_expr("sample_ts", DEFAULT_HOLIDAYS).alias("day_type"),
        day_type_expr("sample_ts", SUNDAY_ONLY).alias("day_type_sunday"),
    )


def horizon_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each request's forecast window: the request hour and 96 hours later."""
    prepare(spark)
    reqs = distinct_requests(Tables(spark, root).requests)
    ts = parse_stamp("request_time")
    return reqs.select("request_id", ts.alias("request_ts")).select(
        "request_id",
        "request_ts",
        floor_hour("request_ts").alias("lo"),
        add_hours(floor_hour("request_ts"), 96).alias("hi"),
    )


def feed_completeness(spark: SparkSession, root: str) -> DataFrame:
    """For every request, documents landed per feed and whether the set is complete."""
    prepare(spark)
    t = Tables(spark, root)
    reqs = distinct_requests(t.requests).select("request_id", "id_location")
    counts = reqs
    for name, docs in (("traffic_docs", t.traffic_docs), ("air_docs", t.air_docs), ("weather_docs", t.weather_docs)):
        counts = counts.join(D.document_counts(docs, name), "request_id", "left")
    counts = counts.fillna(0, subset=["traffic_docs", "air_docs", "weather_docs"])
    c = [F.col("traffic_docs"), F.col("air_docs"), F.col("weather_docs")]
    return counts.select(
        "request_id",
        "id_location",
        *c,
        ((c[0] >= 1) & (c[1] >= 1) & (c[2] >= 1)).alias("complete"),
        ((c[0] > 1) | (c[1] > 1) | (c[2] > 1)).alias("duplicated"),
    )


def _feed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests with the first document id of each feed (null when missing)."""
    t = Tables(spark, root)
    acc = clean_requests(t.requests, t.locations).filter(F.col("reason").isNull()).select("request_id", "id_location")
    for feed, docs in (("traffic", t.traffic_docs), ("air", t.air_docs), ("weather", t.weather_docs)):
        acc = acc.join(
            D.first_documents(docs).select("request_id", F.col("doc_id").alias(f"{feed}_doc_id")),
            "request_id",
            "left",
        )
    return acc


def request_feeds_join(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted request with the first document of all three feeds; incomplete ones are reported apart."""
    prepare(spark)
    rows = _feed_documents(spark, root)
    complete = F.col("traffic_doc_id").isNotNull() & F.col("air_doc_id").isNotNull() & F.col("weather_doc_id").isNotNull()
    missing = rows.filter(~complete).withColumn("reason", F.lit("missing_feed"))
    missing.write.mode("overwrite").parquet(zone_path(spark, root, "quarantine", "missing_feed"))
    return rows.filter(complete).select("request_id", "id_location", "traffic_doc_id", "air_doc_id", "weather_doc_id")


def city_coordinates_join(spark: SparkSession, root: str) -> DataFrame:
    """Name and coordinates each request is fetched for; unknown locations are quarantined."""
    prepare(spark)
    t = Tables(spark, root)
    reqs = distinct_requests(t.requests).filter(F.col("status") == EXPECTED_REQUEST_STATUS).select("request_id", "id_location")
    dim = location_dimension(t.locations).select("id_location", "localita", "lat", "lon")
    unknown = reqs.join(dim, "id_location", "left_anti").withColumn("reason", F.lit("unknown_location"))
    unknown.write.mode("overwrite").parquet(zone_path(spark, root, "quarantine", "unknown_location"))
    return reqs.join(dim, "id_location", "inner").select("request_id", "id_location", "localita", "lat", "lon")


def city_name_join(spark: SparkSession, root: str, fallback: str = FALLBACK_CITY) -> DataFrame:
    """A display name for every request, with a fixed fallback for unknown locations."""
    prepare(spark)
    t = Tables(spark, root)
    reqs = distinct_requests(t.requests).select("request_id", "id_location")
    dim = location_dimension(t.locations).select("id_location", "localita")
    return reqs.join(dim, "id_location", "left").select(
        "request_id", "id_location", F.coalesce(F.col("localita"), F.lit(fallback)).alias("city")
    )


def late_arrival_audit(spark: SparkSession, root: str, threshold_s: float = 600.0) -> DataFrame:
    """Requests that landed more than ``threshold_s`` seconds after they were stamped."""
    prepare(spark)
    reqs = distinct_requests(Tables(spark, root).requests).withColumn("request_ts", parse_stamp("request_time"))
    delay = (instant_micros("arrival_ts") - ntz_micros("request_ts")) / F.lit(1e6)
    return reqs.select("request_id", "id_location", "request_ts", "arrival_ts", delay.alias("delay_s")).filter(
        F.col("delay_s") > F.lit(threshold_s)
    )


def _accepted_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return clean_requests(t.requests, t.locations).filter(F.col("reason").isNull())


def request_volume_hourly(spark: SparkSession, root: str, late_after_s: float = 600.0) -> DataFrame:
    """Accepted requests per location and request hour, and how many landed late."""
    prepare(spark)
    acc = _accepted_requests(spark, root)
    late = (instant_micros("arrival_ts") - ntz_micros("request_ts")) > F.lit(late_after_s * 1e6)
    return acc.groupBy("id_location", floor_hour("request_ts").alias("request_hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(late, 1)).alias("late")
    )


def busiest_locations(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` locations with the most accepted requests (ties to the smaller id)."""
    prepare(spark)
    t = Tables(spark, root)
    counts = _accepted_requests(spark, root).groupBy("id_location").agg(F.count(F.lit(1)).alias("requests"))
    leaders = counts.orderBy(F.col("requests").desc(), F.col("id_location")).limit(top)
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("id_location")))
    )
    dim = location_dimension(t.locations).select("id_location", "localita")
    return ranked.join(dim, "id_location", "left").select(
        F.col("rank").cast("int").alias("rank"), "id_location", "localita", "requests"
    )


def daily_active_locations_approx(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Per request date: approximate distinct locations requesting and the exact request count."""
    prepare(spark)
    acc = _accepted_requests(spark, root)
    return acc.groupBy(F.to_date("request_ts").alias("request_date")).agg(
        F.approx_count_distinct("id_location", rsd).alias("locations"), F.count(F.lit(1)).alias("requests")
    )
