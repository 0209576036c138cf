"""Observed series: merging overlapping landed documents into one series per location.

Air documents of one location overlap in time; for each (location, hour)
the reading of the latest-landed document wins (ties to the greater
``doc_id``; a document holding the hour twice uses its first by position).
The merge is one keyed aggregation over (location, hour), so a location
with many documents is spread over its hours rather than sent to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.time import parse_hour_key


def air_readings(air_docs: DataFrame, pollutants: Sequence[str] = ()) -> DataFrame:
    """Each document's hours: the first reading with an aqi and a well-formed hour key, with ``pollutants``."""
    reading = lambda r: F.struct(r.getField("datetime").alias("datetime"), *[r.getField(f).alias(f) for f in ("aqi", *pollutants)])
    counted = F.filter(F.transform("data", reading), lambda r: r.getField("aqi").isNotNull() & r.getField("datetime").isNotNull())
    # Well-formed keys are equal exactly if their hours are.
    keys = F.transform("_counted", lambda r: r.getField("datetime"))
    first = F.filter("_counted", lambda r, i: F.array_position("_keys", r.getField("datetime")) == i + 1)
    rows = air_docs.withColumn("_counted", counted).withColumn("_keys", keys).select("doc_id", "id_location", "landed_at", F.explode(first).alias("r"))
    return rows.withColumn("obs_hour", parse_hour_key(F.col("r.datetime"))).where("obs_hour is not null")


def observed_hourly(air_docs: DataFrame, pollutants: Sequence[str] = ()) -> DataFrame:
    """One row per (id_location, obs_hour): chosen reading, documents covering it, extremes.

    Columns: id_location, obs_hour, aqi, n_docs, aqi_min, aqi_max, reading
    (the chosen reading struct with its aqi and the named ``pollutants``).
    Readings are merged within each task before they are shuffled.
    """
    return air_readings(air_docs, pollutants).groupBy("id_location", "obs_hour").agg(
        F.max_by(F.col("r"), F.struct("landed_at", "doc_id")).alias("reading"),
        F.count(F.lit(1)).alias("n_docs"),
        F.min("r.aqi").alias("aqi_min"),
        F.max("r.aqi").alias("aqi_max"),
    ).select(
        "id_location", "obs_hour", F.col("reading.aqi").alias("aqi"), "n_docs", "aqi_min", "aqi_max", "reading"
    )


def pollutant_daily_means(observed: DataFrame) -> DataFrame:
    """Daily means of the chosen hourly readings per location, each ignoring its own nulls."""
    return observed.groupBy("id_location", F.to_date("obs_hour").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("reading.aqi").alias("mean_aqi"),
        F.avg("reading.pm25").alias("mean_pm25"),
        F.avg("reading.pm10").alias("mean_pm10"),
        F.avg("reading.no2").alias("mean_no2"),
        F.avg("reading.o3").alias("mean_o3"),
    )


def weather_latest_hourly(flat: DataFrame) -> DataFrame:
    """The latest bulletin's forecast of each (location, hour), over all bulletins covering it."""
    rows = flat.filter(F.col("hour_ts").isNotNull()).repartition("id_location", "hour_ts")
    per_doc = rows.groupBy("id_location", "hour_ts", "doc_id").agg(
        F.min_by(F.struct("precip", "prob_prec", "wind"), F.struct("day_pos", "hour_pos")).alias("w"),
        F.first("landed_at").alias("landed_at"),
    )
    return per_doc.groupBy("id_location", "hour_ts").agg(
        F.max_by(F.col("w"), F.struct("landed_at", "doc_id")).alias("w"),
        F.count(F.lit(1)).alias("n_bulletins"),
    ).select(
        "id_location",
        "hour_ts",
        F.col("w.precip").alias("precip"),
        F.col("w.prob_prec").alias("prob_prec"),
        F.col("w.wind").alias("wind"),
        "n_bulletins",
    )


def aqi_response_fit(observed: DataFrame, samples: DataFrame) -> DataFrame:
    """Least squares ``aqi[h] = intercept + coef_prev * aqi[h-1] + coef_traffic * traffic``.

    Training rows join each observed hour with the previous hour and the mean
    traffic level of the location's samples in that hour.  The fit reduces
    all rows to sums of products in one aggregation and solves the 3 x 3
    normal equations in closed form on the centred sums; a singular system
    gives null coefficients.
    """
    prev = observed.select(
        "id_location",
        F.timestamp_add("HOUR", F.lit(1), F.col("obs_hour")).alias("obs_hour"),
        F.col("aqi").cast("double").alias("x1"),
    )
    traffic = samples.groupBy("id_location", F.col("sample_hour").alias("obs_hour")).agg(
        F.avg("traffic_level").alias("x2")
    )
    rows = (
        observed.select("id_location", "obs_hour", F.col("aqi").cast("double").alias("y"))
        .join(prev, ["id_location", "obs_hour"])
        .join(traffic, ["id_location", "obs_hour"])
        .filter(F.col("x2").isNotNull())
    )
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x1").alias("s1"), F.sum("x2").alias("s2"), F.sum("y").alias("sy"),
        F.sum(F.col("x1") * F.col("x1")).alias("s11"),
        F.sum(F.col("x2") * F.col("x2")).alias("s22"),
        F.sum(F.col("x1") * F.col("x2")).alias("s12"),
        F.sum(F.col("x1") * F.col("y")).alias("s1y"),
        F.sum(F.col("x2") * F.col("y")).alias("s2y"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    n = F.when(F.col("n") > 0, F.col("n").cast("double"))
    c11 = F.col("s11") - F.col("s1") * F.col("s1") / n
    c22 = F.col("s22") - F.col("s2") * F.col("s2") / n
    c12 = F.col("s12") - F.col("s1") * F.col("s2") / n
    c1y = F.col("s1y") - F.col("s1") * F.col("sy") / n
    c2y = F.col("s2y") - F.col("s2") * F.col("sy") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    s = s.select(
        "n", "s1", "s2", "sy",
        c11.alias("c11"), c22.alias("c22"), c12.alias("c12"), c1y.alias("c1y"), c2y.alias("c2y"), cyy.alias("cyy"),
    )
    det = F.col("c11") * F.col("c22") - F.col("c12") * F.col("c12")
    solvable = (F.col("n") >= 3) & (det > F.lit(1e-12) * F.col("c11") * F.col("c22")) & (F.col("c11") > 0) & (F.col("c22") > 0)
    b1 = F.when(solvable, (F.col("c22") * F.col("c1y") - F.col("c12") * F.col("c2y")) / det)
    b2 = F.when(solvable, (F.col("c11") * F.col("c2y") - F.col("c12") * F.col("c1y")) / det)
    fit = s.withColumn("b1", b1).withColumn("b2", b2)
    intercept = (F.col("sy") - F.col("b1") * F.col("s1") - F.col("b2") * F.col("s2")) / F.col("n")
    sse = F.col("cyy") - F.col("b1") * F.col("c1y") - F.col("b2") * F.col("c2y")
    return fit.select(
        intercept.alias("intercept"),
        F.col("b1").alias("coef_prev"),
        F.col("b2").alias("coef_traffic"),
        F.col("n").cast("long").alias("n_rows"),
        F.when(F.col("b1").isNotNull(), F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("n"))).alias("rmse"),
    )
