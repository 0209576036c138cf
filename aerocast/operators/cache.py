"""Forecast reuse: the 30-minute rule over a request log, and prediction lookups.

The rule, per location in time order: the first request is a miss; a later
request is a hit when it comes less than 30 minutes after the latest miss;
hits do not extend the window.  Whether a request is a miss depends on the
whole chain of earlier misses, so the chain is computed without putting a
location's requests in one task:

* Time is cut into 30-minute buckets.  Two misses are at least 30 minutes
  apart, so a bucket holds at most one miss, and a hit's serving miss lies
  in its own bucket or the one before.
* A request with no other request in the 30 minutes before it is a miss
  whatever came earlier (a *reset*); resets split each location's log into
  independent segments.
* Within a segment the misses are a chain: after miss ``m`` the next miss is
  the first request at least 30 minutes later (``next``).  ``next`` is found
  with running windows over minutes and over per-minute heads, and the chain is walked by pointer
  doubling: jump tables for 1, 2, 4, ... steps are built by self-joins until
  no jump remains, then expanded from the resets.  The number of rounds is
  the logarithm of the longest segment's miss count, and every round is an
  equi-join partitioned by request id, so no group is ever held whole.

Lineage is cut after every round with a reliable checkpoint in the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.time import ntz_micros, parse_stamp
from aerocast.session import checkpoint_dir

MAX_AGE_MINUTES = 30


def _window_us(max_age_min: int) -> int:
    return max_age_min * 60 * 1_000_000


def _buckets(reqs: DataFrame, width: int) -> DataFrame:
    """Per (location, bucket): head and tail request, the neighbouring non-empty buckets."""
    per_bucket = reqs.groupBy("id_location", "bucket").agg(
        F.min(F.struct("us", "request_id")).alias("head"),
        F.max(F.struct("us", "request_id")).alias("tail"),
    )
    order = Window.partitionBy("id_location").orderBy("bucket")
    per_bucket = per_bucket.withColumn("prev_tail", F.lag("tail").over(order)).withColumn(
        "head_reset",
        F.col("prev_tail").isNull() | (F.col("prev_tail.us") <= F.col("head.us") - F.lit(width)),
    )
    after = F.struct("bucket", "head", "head_reset")
    return per_bucket.withColumn("next1", F.lead(after, 1).over(order)).withColumn(
        "next2", F.lead(after, 2).over(order)
    )


def _first_at_or_after(actual: DataFrame, probes: DataFrame, partition: list[str], tie_first: int) -> DataFrame:
    """For each probe row, the smallest ``act`` at or after its ``key`` within its partition.

    Both inputs have the ``partition`` columns, ``key``, ``request_id`` and
    ``act``; probes carry a null ``act``.  Rows are ordered by ``key``
    descending with a running frame, so the last ``act`` seen before a probe
    is the smallest one at or after its key.  ``tie_first`` = 1 lets an actual
    row with the probe's own key count, 0 makes the search strictly after it.
    """
    kind_order = F.col("kind").desc() if tie_first else F.col("kind").asc()
    frame = (
        Window.partitionBy(*partition)
        .orderBy(F.col("key").desc(), kind_order, F.col("request_id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = actual.withColumn("kind", F.lit(1)).unionByName(probes.withColumn("kind", F.lit(0)))
    return rows.withColumn("cand", F.last("act", ignorenulls=True).over(frame)).filter(F.col("kind") == 0)


def _next_pointers(reqs: DataFrame, buckets: DataFrame, width: int, minute: int) -> DataFrame:
    """``(request_id, nxt)``: the first request at least ``width`` later, unless that starts a new segment.

    The threshold ``us + width`` falls in the next bucket.  The answer is the
    first request at or after it in the threshold's own minute, else the head
    of the next non-empty minute of that bucket, else the head of the first
    non-empty bucket after it.  Windows are partitioned by (location, minute)
    and by (location, bucket) over at most one row per minute, so a burst of
    requests is spread over its minutes.
    """
    act = F.struct("us", "request_id")
    null_act = F.lit(None).cast(reqs.select(act.alias("a")).schema["a"].dataType)
    timed = reqs.withColumn("minute", F.floor(F.col("us") / F.lit(minute)).cast("long"))
    threshold = F.col("us") + F.lit(width)
    probes = timed.select(
        "id_location",
        "request_id",
        "bucket",
        (F.col("bucket") + 1).alias("next_bucket"),
        threshold.alias("key"),
        F.floor(threshold / F.lit(minute)).cast("long").alias("minute"),
    )

    in_minute = _first_at_or_after(
        timed.select("id_location", "minute", F.col("us").alias("key"), "request_id", act.alias("act")),
        probes.select("id_location", "minute", "key", "request_id", null_act.alias("act")),
        ["id_location", "minute"],
        tie_first=1,
    ).select("request_id", F.col("cand").alias("in_minute"))

    minute_heads = timed.groupBy("id_location", "bucket", "minute").agg(F.min(act).alias("act"))
    probe_minutes = probes.select(
        "id_location", F.col("next_bucket").alias("bucket"), "minute"
    ).distinct()
    later_minute = _first_at_or_after(
        minute_heads.select("id_location", "bucket", F.col("minute").alias("key"), F.lit(0).cast("long").alias("request_id"), "act"),
        probe_minutes.select("id_location", "bucket", F.col("minute").alias("key"), F.lit(0).cast("long").alias("request_id"), null_act.alias("act")),
        ["id_location", "bucket"],
        tie_first=0,
    ).select("id_location", F.col("bucket").alias("next_bucket"), F.col("key").alias("minute"), F.col("cand").alias("later_minute"))

    nb = buckets.select("id_location", "bucket", "next1", "next2")
    joined = (
        probes.join(in_minute, "request_id", "left")
        .join(later_minute, ["id_location", "next_bucket", "minute"], "left")
        .join(nb, ["id_location", "bucket"], "left")
    )
    near = F.coalesce(F.col("in_minute"), F.col("later_minute"))
    beyond = F.when(F.col("next1.bucket") >= F.col("bucket") + 2, F.col("next1")).otherwise(F.col("next2"))
    target = F.coalesce(near, beyond.getField("head"))
    target_reset = F.when(
        near.isNotNull(),
        (F.col("next1.bucket") == F.col("bucket") + 1) & (F.col("next1.head") == near) & F.col("next1.head_reset"),
    ).otherwise(F.coalesce(beyond.getField("head_reset"), F.lit(False)))
    return joined.select(
        "request_id", F.when(~F.coalesce(target_reset, F.lit(False)), target.getField("request_id")).alias("nxt")
    ).filter(F.col("nxt").isNotNull())


def _expand_chains(starts: DataFrame, jumps0: DataFrame) -> DataFrame:
    """All nodes reachable from ``starts`` by following ``nxt``, by pointer doubling."""
    checkpoint_dir(starts.sparkSession)
    jumps = []
    current = jumps0.checkpoint()
    while not current.isEmpty():
        jumps.append(current)
        a, b = current.alias("a"), current.alias("b")
        current = (
            a.join(b, F.col("a.nxt") == F.col("b.request_id"))
            .select(F.col("a.request_id").alias("request_id"), F.col("b.nxt").alias("nxt"))
            .checkpoint()
        )
    reached = starts.select("request_id").checkpoint()
    for jump in reversed(jumps):
        stepped = reached.join(jump, "request_id").select(F.col("nxt").alias("request_id"))
        reached = reached.unionByName(stepped).checkpoint()
    return reached


def cache_replay(requests: DataFrame, max_age_min: int = MAX_AGE_MINUTES) -> DataFrame:
    """Apply the reuse rule to ``(request_id, id_location, request_ts)`` rows, one per request.

    Returns request_id, id_location, request_ts, is_hit, served_by, age_s.
    Requests without a parsable stamp cannot be ordered; they count as misses
    serving themselves.
    """
    width = _window_us(max_age_min)
    timed = requests.filter(F.col("request_ts").isNotNull()).withColumn("us", ntz_micros("request_ts"))
    timed = timed.withColumn("bucket", F.floor(F.col("us") / F.lit(width)).cast("long")).select(
        "request_id", "id_location", "request_ts", "us", "bucket"
    )
    buckets = _buckets(timed, width)
    resets = buckets.filter("head_reset").select(F.col("head.request_id").alias("request_id"))
    misses = _expand_chains(resets, _next_pointers(timed, buckets, width, 60 * 1_000_000))

    miss_rows = timed.join(misses, "request_id", "left_semi").select(
        "id_location", "bucket", F.struct("us", "request_id").alias("m")
    )
    same = miss_rows.withColumnRenamed("m", "m_same")
    before = miss_rows.select("id_location", (F.col("bucket") + 1).alias("bucket"), F.col("m").alias("m_before"))
    me = F.struct("us", "request_id")
    placed = timed.join(same, ["id_location", "bucket"], "left").join(before, ["id_location", "bucket"], "left")
    serving = F.when(F.col("m_same").isNotNull() & (F.col("m_same") <= me), F.col("m_same")).otherwise(F.col("m_before"))
    resolved = placed.withColumn("_srv", serving).select(
        "request_id",
        "id_location",
        "request_ts",
        (F.col("_srv.request_id") != F.col("request_id")).alias("is_hit"),
        F.col("_srv.request_id").alias("served_by"),
        ((F.col("us") - F.col("_srv.us")) / F.lit(1e6)).alias("age_s"),
    )
    untimed = requests.filter(F.col("request_ts").isNull()).select(
        "request_id",
        "id_location",
        "request_ts",
        F.lit(False).alias("is_hit"),
        F.col("request_id").alias("served_by"),
        F.lit(0.0).alias("age_s"),
    )
    return resolved.unionByName(untimed)


def latest_predictions(store: DataFrame) -> DataFrame:
    """The newest stored prediction of every location (greatest stamp, then greatest pred_id).

    ``row_number() == 1`` lets Spark keep one row per location in each
    partition before the shuffle, so a location with many stored predictions
    costs no more than one row per partition.
    """
    ts = parse_stamp("request_time")
    newest = Window.partitionBy("id_location").orderBy(F.col("request_ts").desc_nulls_last(), F.col("pred_id").desc())
    return (
        store.withColumn("request_ts", ts)
        .withColumn("_rank", F.row_number().over(newest))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def fresh_lookup(requests: DataFrame, latest: DataFrame, max_age_min: int = MAX_AGE_MINUTES) -> DataFrame:
    """Each request with its location's newest prediction and whether it is fresh enough to reuse.

    The series of the prediction come along; a reader that does not select them does not load them.
    """
    pred = latest.select("id_location", "pred_id", F.col("request_ts").alias("pred_ts"), "predictions", "exp_traffic")
    joined = requests.join(pred, "id_location", "left")
    age = F.abs(ntz_micros("request_ts") - ntz_micros("pred_ts")) / F.lit(1e6)
    return joined.withColumn("age_s", age).withColumn(
        "is_fresh", F.coalesce(F.col("age_s") < F.lit(max_age_min * 60.0), F.lit(False))
    )
