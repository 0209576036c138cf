"""Landed feed documents: choosing each request's document and typed views of them.

A request may land more than one document per feed; its document is the
first to land (earliest ``landed_at``, ties to the smaller ``doc_id``) and
later ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.arrays import last_element, length_or_zero
from aerocast.functions.time import parse_stamp
from aerocast.functions.traffic import traffic_level

FEEDS = ("traffic", "air", "weather")


def first_documents(docs: DataFrame) -> DataFrame:
    """Each request's first landed document.

    ``row_number() == 1`` lets Spark run a per-partition top-1 before the
    shuffle, so a request's later copies never cross the network.
    """
    first = Window.partitionBy("request_id").orderBy(F.col("landed_at"), F.col("doc_id"))
    return docs.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1).drop("_rank")


def document_counts(docs: DataFrame, name: str) -> DataFrame:
    """``(request_id, <name>)``: documents landed per request."""
    return docs.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias(name))


def request_select(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per (feed, request_id): the first document and how many landed."""
    parts = []
    for feed, docs in feeds.items():
        key = F.struct(F.col("landed_at"), F.col("doc_id"))
        parts.append(
            docs.groupBy("request_id")
            .agg(
                F.min_by(F.struct("doc_id", "landed_at"), key).alias("_first"),
                F.count(F.lit(1)).cast("int").alias("n_docs"),
            )
            .select(
                F.lit(feed).alias("feed"),
                "request_id",
                F.col("_first.doc_id").alias("doc_id"),
                F.col("_first.landed_at").alias("landed_at"),
                "n_docs",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def traffic_document_rows(traffic_docs: DataFrame) -> DataFrame:
    """One typed row per traffic document, with its unclamped congestion level."""
    cur = F.col("request_data.currentSpeed")
    free = F.col("request_data.freeFlowSpeed")
    return traffic_docs.select(
        "doc_id",
        "request_id",
        "id_location",
        parse_stamp("request_time").alias("request_ts"),
        "landed_at",
        cur.alias("current_speed"),
        free.alias("free_flow_speed"),
        traffic_level(cur, free).alias("traffic_level"),
    )


def air_document_rows(air_docs: DataFrame) -> DataFrame:
    """One row per air document: reading count, element 0 as stored, newest hour key."""
    data = F.col("data")
    first = F.get(data, 0)
    return air_docs.select(
        "doc_id",
        "request_id",
        "id_location",
        parse_stamp("request_time").alias("request_ts"),
        "landed_at",
        length_or_zero(data).cast("int").alias("n_readings"),
        first.getField("datetime").alias("first_datetime"),
        first.getField("aqi").alias("first_aqi"),
        F.array_max(F.transform(data, lambda r: r.getField("datetime"))).alias("newest_datetime"),
    )


def weather_document_rows(weather_docs: DataFrame) -> DataFrame:
    """One row per bulletin: day and hour counts, first and last day as stored."""
    days = F.col("localita.previsione_giorno")
    n_hours = F.aggregate(
        F.coalesce(days, F.array()),
        F.lit(0),
        lambda acc, d: acc + length_or_zero(d.getField("previsione_oraria")),
    )
    return weather_docs.select(
        "doc_id",
        "request_id",
        "id_location",
        parse_stamp("request_time").alias("request_ts"),
        "landed_at",
        length_or_zero(days).cast("int").alias("n_days"),
        n_hours.cast("int").alias("n_hours"),
        F.get(days, 0).getField("data").alias("first_date"),
        last_element(days).getField("data").alias("last_date"),
    )
