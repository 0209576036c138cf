"""Serving jobs: forecast reuse, cached answers and the latest-prediction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aerocast.functions.time import parse_stamp
from aerocast.operators import cache as C
from aerocast.operators.requests import start_requests
from aerocast.plans.forecasting import computed_forecasts
from aerocast.session import prepare
from aerocast.sources.tables import Tables
from aerocast.sources.zones import read_stored, zone_path

RESPONSE_COLUMNS = [
    "request_id", "id_location", "request_time", "status", "source", "predictions", "exp_traffic",
]


def cache_replay(spark: SparkSession, root: str) -> DataFrame:
    """Apply the 30-minute reuse rule to the whole request log."""
    prepare(spark)
    reqs = start_requests(Tables(spark, root).requests).select("request_id", "id_location", "request_ts")
    return C.cache_replay(reqs)


def cache_hit_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per location and day, how often the reuse rule saves a recomputation."""
    rows = cache_replay(spark, root)
    return rows.groupBy("id_location", F.to_date("request_ts").alias("request_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("is_hit"), 1)).alias("hits"),
        F.count(F.when(~F.col("is_hit"), 1)).alias("misses"),
    ).withColumn("hit_rate", F.col("hits") / F.col("requests"))


def latest_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored prediction of every location."""
    prepare(spark)
    return C.latest_predictions(Tables(spark, root).prediction_store).select("id_location", "pred_id", "request_ts")


def _fresh(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    t = Tables(spark, root)
    reqs = start_requests(t.requests).select("request_id", "id_location", "request_time", "request_ts")
    return C.fresh_lookup(reqs, C.latest_predictions(t.prediction_store))


def fresh_prediction_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each request with its location's newest stored prediction and whether it can be reused."""
    return _fresh(spark, root).select("request_id", "id_location", "pred_id", "age_s", "is_fresh")


def _route(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    fresh = _fresh(spark, root)
    hits = fresh.filter("is_fresh").select(
        "request_id", "id_location", "request_time", "pred_id", F.lit("GREAT").alias("status"),
        "predictions", "exp_traffic",
    )
    misses = fresh.filter(~F.col("is_fresh")).select("request_id", "id_location", "request_time")
    return hits, misses


def cache_route(spark: SparkSession, root: str) -> DataFrame:
    """Answer fresh requests from the store under their own request time; forward the rest."""
    hits, misses = _route(spark, root)
    misses.write.mode("overwrite").parquet(zone_path(spark, root, "serving", "to_compute"))
    return hits


def responses(spark: SparkSession, root: str) -> DataFrame:
    """Cached answers for fresh requests and computed forecasts for the others, in one shape."""
    hits, misses = _route(spark, root)
    cached = hits.select(
        "request_id", "id_location", "request_time", "status", F.lit("cache").alias("source"),
        "predictions", "exp_traffic",
    )
    computed = computed_forecasts(spark, root).join(misses.select("request_id"), "request_id", "left_semi").select(
        "request_id", "id_location", "request_time", F.lit("GREAT").alias("status"),
        F.lit("computed").alias("source"), "predictions", "exp_traffic",
    )
    return cached.unionByName(computed)


def response_union(spark: SparkSession, root: str) -> DataFrame:
    """One response stream of one shape: cached and computed answers."""
    return responses(spark, root).select(*RESPONSE_COLUMNS)


def merge_latest(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep each location's newest prediction: newest stamp, then computed over stored, then greater id.

    Both inputs have id_location, request_ts, source, ref_id, predictions.
    Merging the same candidates twice gives the same table.
    """
    rank = F.when(F.col("source") == "computed", 0).otherwise(1)
    best = Window.partitionBy("id_location").orderBy(
        F.col("request_ts").desc_nulls_last(), rank, F.col("ref_id").desc()
    )
    return (
        state.unionByName(candidates)
        .withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def latest_prediction_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert computed forecasts into the latest-prediction-per-location table and return it."""
    prepare(spark)
    stored = C.latest_predictions(Tables(spark, root).prediction_store).select(
        "id_location", "request_ts", F.lit("store").alias("source"), F.col("pred_id").alias("ref_id"), "predictions"
    )
    computed = computed_forecasts(spark, root).select(
        "id_location",
        parse_stamp("request_time").alias("request_ts"),
        F.lit("computed").alias("source"),
        F.col("request_id").alias("ref_id"),
        "predictions",
    )
    path = zone_path(spark, root, "serving", "latest_predictions")
    merged = merge_latest(stored, computed)
    # Each merge makes a new version from the newest one, which readers can go on using.
    versioned = StructType([*merged.schema.fields, StructField("version", LongType())])
    table, version = read_stored(spark, path, versioned), 0
    if table is not None:
        version = table.agg(F.max("version")).first()[0] or 0
        merged = merge_latest(table.filter(F.col("version") == version).drop("version"), merged)
    merged.write.mode("overwrite").parquet(f"{path}/version={version + 1}")
    return spark.read.schema(merged.schema).parquet(f"{path}/version={version + 1}")
