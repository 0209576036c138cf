"""Landing the vendors' raw JSON responses in the raw zone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.arrays import length_or_zero
from aerocast.functions.json import is_json_object
from aerocast.functions.time import stamp_date
from aerocast.session import fresh_path
from aerocast.sources.landed import parse_bodies
from aerocast.sources.zones import append_new, read_back

#: The column of each feed's documents that holds what the vendor sent.
PAYLOAD = {"traffic": "request_data", "air": "data", "weather": "localita"}


def _entries(feed: str) -> Column:
    """How much a landed document holds: readings, or hours over all days; one for traffic."""
    if feed == "traffic":
        return F.lit(1)
    if feed == "air":
        return length_or_zero("data")
    days = F.coalesce("localita.previsione_giorno", F.array())
    return F.aggregate(days, F.lit(0), lambda n, day: n + length_or_zero(day.getField("previsione_oraria")))


def check_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Typed documents of one feed's responses, with ``body``, ``reason`` (null if it may land) and ``entries``.

    ``responses`` has the document keys (doc_id, request_id, id_location,
    request_time, landed_at) and the response text ``body``. A body that isn't
    exactly one complete JSON object is ``not_json``; one without the feed's
    payload, or with null in its place, is ``no_payload``.
    """
    typed = parse_bodies(responses.withColumn("_text", F.col("body")), feed, "_text")
    reason = F.when(~is_json_object("body"), F.lit("not_json")).when(F.col(PAYLOAD[feed]).isNull(), F.lit("no_payload"))
    return typed.withColumn("reason", reason).withColumn("entries", F.when(F.col("reason").isNull(), _entries(feed)).cast("int"))


def land_responses(responses: dict[str, DataFrame], raw: str, quarantine: str) -> DataFrame:
    """Land each feed's responses (see ``check_responses``) and report one row per response.

    Accepted documents are added to ``<raw>/<feed>`` and refused texts with
    their reason to ``<quarantine>/<feed>``, both by request date. What is there
    already, by ``doc_id``, is not added again. Each text is parsed once: its
    checked row is stored, and everything else reads that.
    """
    reports = []
    for feed, texts in responses.items():
        checked = check_responses(texts, feed).withColumn("request_date", stamp_date("request_time"))
        path = fresh_path(texts.sparkSession, "responses", feed)
        checked.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).write.parquet(path)
        checked = read_back(texts.sparkSession, path, checked.schema)
        dates = [row[0] for row in checked.select("request_date").distinct().collect()]
        keys = ["doc_id", "request_id", "id_location"]
        append_new(checked.where("reason is null").drop("body", "reason", "entries"), f"{raw}/{feed}", "doc_id", "request_date", dates)
        refused = checked.where("reason is not null").select(*keys, "request_time", "landed_at", "reason", "body", "request_date")
        append_new(refused, f"{quarantine}/{feed}", "doc_id", "request_date", dates)
        reports.append(checked.select(F.lit(feed).alias("feed"), *keys, "reason", "entries"))
    return reduce(DataFrame.unionByName, reports)
