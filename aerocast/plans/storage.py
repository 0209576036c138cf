"""Storage jobs: the raw zone, the prepared zone and the traffic history table.

All writes are idempotent: the prepared tables replace exactly the partitions
they write (by request date); the raw and history tables append only documents
and samples whose id they do not hold yet.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.time import add_hours, floor_hour, parse_hour_key, parse_stamp, weekday_name
from aerocast.operators import documents as D
from aerocast.operators.forecast import forecast_inputs
from aerocast.operators.requests import clean_requests
from aerocast.operators.weather import FORECAST_HOURS, HORIZON_HOURS
from aerocast.session import prepare
from aerocast.sources.schemas import PREPARED_WEATHER
from aerocast.sources.tables import Tables
from aerocast.sources.zones import append_new, overwrite_partitions, read_back, zone_path

_UNDATED = "1970-01-01"


def _request_date(col: str = "request_time"):
    return F.coalesce(F.to_date(parse_stamp(col)), F.lit(_UNDATED).cast("date"))


def write_raw_zone(spark: SparkSession, root: str, out: str) -> None:
    """Store every landed document of the three feeds under ``out/<feed>``, by request date."""
    t = Tables(spark, root)
    for feed, docs in (("traffic", t.traffic_docs), ("air", t.air_docs), ("weather", t.weather_docs)):
        append_new(
            docs.withColumn("request_date", F.to_date(parse_stamp("request_time"))), f"{out}/{feed}", "doc_id", "request_date"
        )


def raw_zone_write(spark: SparkSession, root: str) -> DataFrame:
    """Append the three feeds to raw tables partitioned by request date; report each partition."""
    prepare(spark)
    out = zone_path(spark, root, "raw")
    write_raw_zone(spark, root, out)
    parts = []
    for feed in ("traffic", "air", "weather"):
        stored = read_back(spark, f"{out}/{feed}")
        parts.append(
            stored.groupBy(F.col("request_date").cast("date").alias("request_date")).agg(
                F.count(F.lit(1)).alias("documents"), F.count_distinct("request_id").alias("requests")
            ).select(F.lit(feed).alias("feed"), "request_date", "documents", "requests")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _prepared_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests with a document in every feed, and their inputs."""
    t = Tables(spark, root)
    rows = forecast_inputs(
        clean_requests(t.requests, t.locations), t.traffic_docs, t.air_docs, t.weather_docs, t.traffic_profile
    )
    return rows.filter(
        F.col("status_ok")
        & F.col("known_location")
        & F.col("traffic_doc_id").isNotNull()
        & F.col("air_doc_id").isNotNull()
        & F.col("weather_doc_id").isNotNull()
    )


def write_prepared_zone(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Store the prepared weather, traffic and air series of every complete accepted request.

    Returns the per-request series lengths.
    """
    t = Tables(spark, root)
    rows = (
        _prepared_requests(spark, root)
        .withColumn("request_date", _request_date())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return _write_series(t, rows, out)
    finally:
        rows.unpersist()


def _write_series(t: Tables, rows: DataFrame, out: str) -> DataFrame:
    kept = F.filter("hours", lambda h: h.getField("hour_ts").between(F.col("h0"), add_hours(F.col("h0"), HORIZON_HOURS)))
    weather = rows.select(
        "request_id", "id_location", "request_time", "request_date",
        F.transform(
            kept,
            lambda h: F.struct(
                F.date_format(h.getField("hour_ts"), "yyyy-MM-dd:HH").alias("datetime"),
                h.getField("precip").alias("precipitazioni"),
                h.getField("prob_prec").alias("prob_prec"),
                h.getField("wind").alias("wind"),
            ),
        ).alias("forecasts"),
    )
    overwrite_partitions(weather, f"{out}/weather", "request_date")

    traffic = rows.select(
        "request_id", "id_location", "request_time", "request_date",
        F.transform(
            F.sequence(F.lit(0), F.lit(HORIZON_HOURS)),
            lambda i: F.struct(
                F.date_format(add_hours(F.col("h0"), i), "yyyy-MM-dd:HH").alias("datetime"),
                weekday_name(add_hours(F.col("h0"), i)).alias("day_of_week"),
                F.get(F.col("traffic"), i).alias("actual_traffic"),
            ),
        ).alias("forecasts"),
    )
    overwrite_partitions(traffic, f"{out}/traffic", "request_date")

    air_first = D.first_documents(t.air_docs).select(
        "request_id",
        F.coalesce(
            F.transform(
                "data", lambda r: F.struct(r.getField("datetime").alias("datetime"), r.getField("aqi").alias("aqi"))
            ),
            F.array().cast("array<struct<datetime:string,aqi:int>>"),
        ).alias("forecasts"),
    )
    air = rows.select("request_id", "id_location", "request_time", "request_date").join(air_first, "request_id")
    overwrite_partitions(air, f"{out}/air", "request_date")

    counts = rows.select(
        "request_id",
        "id_location",
        F.col("n_kept").cast("int").alias("weather_hours"),
        F.lit(FORECAST_HOURS).alias("traffic_hours"),
        F.col("n_readings").cast("int").alias("air_readings"),
        "request_date",
    )
    overwrite_partitions(counts, f"{out}/lengths", "request_date")
    return read_back(t.spark, f"{out}/lengths").drop("request_date")


def feed_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Prepare and store each request's three hourly series; report each series' length."""
    prepare(spark)
    return write_prepared_zone(spark, root, zone_path(spark, root, "prepared"))


def prepared_weather_scan(
    spark: SparkSession, path: str, request_ids: DataFrame | None = None, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read stored prepared weather under its explicit schema, one row per request and hour.

    ``fmt`` and ``options`` name the store (Parquet by default; JSON, or a
    document store whose Spark connector is installed).  When ``request_ids``
    is given, requests are selected on their key before unnesting, so the
    filter reaches the scan instead of the exploded rows.
    """
    stored = spark.read.format(fmt).options(**options).schema(PREPARED_WEATHER).load(path)
    if request_ids is not None:
        stored = stored.join(request_ids.select("request_id").distinct(), "request_id", "left_semi")
    return stored.select("request_id", F.posexplode("forecasts").alias("pos", "h")).select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        parse_hour_key(F.col("h.datetime")).alias("hour_ts"),
        F.col("h.precipitazioni").alias("precip"),
        F.col("h.prob_prec").alias("prob_prec"),
        F.col("h.wind").alias("wind"),
    )


def prepared_zone_scan(spark: SparkSession, root: str) -> DataFrame:
    """Store the prepared series, then read the weather series back unnested."""
    prepare(spark)
    out = zone_path(spark, root, "prepared")
    write_prepared_zone(spark, root, out)
    return prepared_weather_scan(spark, f"{out}/weather")


def history_samples(traffic_history: DataFrame) -> DataFrame:
    """Landed samples to history rows: one per ``sample_id``, parsed time and hour, speeds."""
    ts = parse_stamp("request_time")
    return traffic_history.dropDuplicates(["sample_id"]).select(
        "sample_id",
        "id_location",
        ts.alias("sample_ts"),
        floor_hour(ts).alias("sample_hour"),
        "traffic_level",
        F.col("request_data.currentSpeed").alias("current_speed"),
        F.col("request_data.freeFlowSpeed").alias("free_flow_speed"),
    ).withColumn("sample_date", F.to_date("sample_ts"))


def append_history(spark: SparkSession, samples: DataFrame, path: str) -> None:
    """Append samples the table does not hold yet (by sample_date and sample_id)."""
    append_new(samples, path, "sample_id", "sample_date")


def traffic_history_append(spark: SparkSession, root: str) -> DataFrame:
    """Store each hourly traffic sample once in the history table, partitioned by sample date."""
    prepare(spark)
    path = zone_path(spark, root, "history", "traffic")
    append_history(spark, history_samples(Tables(spark, root).traffic_history), path)
    return read_back(spark, path).select(
        "sample_id", "id_location", "sample_ts", "sample_hour", "traffic_level", "current_speed", "free_flow_speed"
    )
