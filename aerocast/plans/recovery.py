"""Requests whose fetch stage was cut short, and the messages that set it going again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators.messages import ACK_TOPIC, DISPATCH_TOPIC, EXPECTED_STATUS, decode_messages, encode_status
from aerocast.operators.requests import accepted_requests, clean_requests
from aerocast.session import prepare
from aerocast.sources.tables import Tables
from aerocast.sources.zones import read_back, zone_path


def unfinished_requests(accepted: DataFrame, messages: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """The accepted requests without a complete fetch, and the first step that is missing.

    ``messages`` are decoded broker messages, ``feeds`` the documents by feed.
    Every trace of a request (a message or document) is reduced to one row per
    request before it meets the requests, so copies cost little and change
    nothing. ``resume_at`` is ``dispatch`` without an accepted dispatch,
    ``fetch`` when a feed has no document, ``acknowledge`` without an accepted
    acknowledgement.
    """
    ok = messages.where("accepted")
    traces = {
        "dispatched": ok.where(F.col("topic") == DISPATCH_TOPIC),
        "acknowledged": ok.where(F.col("topic") == ACK_TOPIC),
        **feeds,
    }
    rows = [found.select("request_id", *[F.lit(name == other).alias(other) for other in traces]) for name, found in traces.items()]
    seen = reduce(DataFrame.union, rows).groupBy("request_id").agg(*[F.bool_or(name).alias(name) for name in traces])
    joined = accepted.join(seen, "request_id", "left").fillna(False, list(traces))
    fetched = reduce(lambda a, b: a & b, [F.col(feed) for feed in feeds])
    resume = (
        F.when(~F.col("dispatched"), F.lit("dispatch"))
        .when(~fetched, F.lit("fetch"))
        .when(~F.col("acknowledged"), F.lit("acknowledge"))
    )
    missing = [(~F.col(feed)).alias(f"{feed}_missing") for feed in feeds]
    return joined.select("request_id", "id_location", "request_time", resume.alias("resume_at"), *missing).where("resume_at is not null")


def request_recovery(spark: SparkSession, root: str) -> DataFrame:
    """After a stop: every accepted request with an unfinished fetch, where it resumes, and the feeds it lacks.

    Stores the messages that make it resume: a new dispatch for requests to
    dispatch or fetch, an acknowledgement for those that lack nothing else.
    """
    prepare(spark)
    t = Tables(spark, root)
    accepted = accepted_requests(clean_requests(t.requests, t.locations))
    feeds = {"traffic": t.traffic_docs, "air": t.air_docs, "weather": t.weather_docs}
    out = zone_path(spark, root, "recovery")
    unfinished_requests(accepted, decode_messages(t.status_messages), feeds).write.mode("overwrite").parquet(f"{out}/requests")
    rows = read_back(spark, f"{out}/requests")
    to_acknowledge = F.col("resume_at") == "acknowledge"
    for topic, which in ((DISPATCH_TOPIC, ~to_acknowledge), (ACK_TOPIC, to_acknowledge)):
        encode_status(rows.where(which), EXPECTED_STATUS[topic]).write.mode("overwrite").parquet(f"{out}/messages/{topic}")
    return rows
