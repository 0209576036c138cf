"""An hourly AQI forecast learned from past readings and traffic.

AQI mostly follows the hour of day around a level that moves slowly. For each
lead time a linear model weighs what a request's own air document shows for
the valid hour's hour of day, how far the newest reading is from its usual value,
and the typical traffic of the valid hour. All rows are reduced to sums of
products per lead time, so the fit itself is small whatever the history.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.time import add_hours, floor_hour, parse_hour_key, parse_stamp
from aerocast.functions.traffic import HOLIDAY, SUNDAY_ONLY, WORKING_DAY, day_type

#: Longest lead time in hours.
LEADS = 97
#: Weights of a lead time without any training pair: the latest reading of the same hour of day.
DEFAULT_WEIGHTS = (0.0, 1.0, 0.0, 0.0, 0.0)
#: Added to the diagonal of the normal equations, so that features that never vary do no harm.
_RIDGE = 1e-6


def air_features(first_air: DataFrame) -> DataFrame:
    """``request_id``, ``id_location``, ``h0`` and what each request's air document says of its location.

    ``latest`` and ``usual`` hold the latest and the mean AQI for each hour of
    day, ``newest`` the newest reading and ``drift`` how far it is from the mean
    of its hour. Documents without a usable reading are left out.
    """
    reading = lambda r: F.struct(parse_hour_key(r.getField("datetime")).alias("ts"), r.getField("aqi").cast("double").alias("aqi"))
    valid = F.filter(F.transform("data", reading), lambda r: r.getField("ts").isNotNull() & r.getField("aqi").isNotNull())
    rows = first_air.select("request_id", "id_location", floor_hour(parse_stamp("request_time")).alias("h0"), valid.alias("r"))
    rows = rows.where(F.col("h0").isNotNull() & (F.size("r") > 0))
    by_hour = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda g: F.filter("r", lambda r: F.hour(r.getField("ts")) == g))
    mean = lambda rs: F.try_divide(F.aggregate(rs, F.lit(0.0), lambda a, r: a + r.getField("aqi")), F.size(rs))
    rows = rows.withColumn("hours", by_hour).select(
        "request_id", "id_location", "h0", F.array_max("r").alias("top"),
        F.transform("hours", lambda rs: F.array_max(rs).getField("aqi")).alias("latest"),
        F.transform("hours", mean).alias("usual"),
    )
    newest = F.col("top.aqi")
    return rows.select(
        "request_id", "id_location", "h0", "latest", "usual", newest.alias("newest"),
        (newest - F.get("usual", F.hour("top.ts"))).alias("drift"),
    )


def typical_traffic(samples: DataFrame) -> list[float]:
    """Mean level of 24 hours on working days, then of 24 on Sundays, from ``sample_ts`` and ``traffic_level``; 0 without samples."""
    cell = F.when(day_type("sample_ts", SUNDAY_ONLY) == HOLIDAY, 24).otherwise(0) + F.hour("sample_ts")
    means = samples.where("sample_ts is not null").groupBy(cell.alias("cell")).agg(F.avg("traffic_level").alias("level"))
    levels = {row.cell: row.level for row in means.collect()}  # 48 cells at most
    return [levels.get(i) or 0.0 for i in range(48)]


def _inputs(lead: Column, traffic: list[float]) -> list[Column]:
    """The features for ``lead``; the first one is constant."""
    valid = add_hours("h0", lead)
    hour = F.hour(valid)
    level = F.get(F.array(*[F.lit(x) for x in traffic]), F.when(day_type(valid, SUNDAY_ONLY) == WORKING_DAY, 0).otherwise(24) + hour)
    same = lambda name: F.coalesce(F.get(name, hour), "newest")
    return [F.lit(1.0), same("latest"), same("usual"), F.col("drift"), level]


def observed_days(observed: DataFrame) -> DataFrame:
    """``observed`` (id_location, obs_hour, aqi) with the hours of a day in one row."""
    hours = F.collect_list(F.struct("obs_hour", F.col("aqi").cast("double").alias("aqi"))).alias("observed")
    return observed.groupBy("id_location", F.to_date("obs_hour").alias("day")).agg(hours)


def with_observed(rows: DataFrame, days: DataFrame, values: Callable[[Column], list[Column]]) -> DataFrame:
    """``lead``, ``observed`` and ``values`` of each lead time (1 to ``LEADS`` hours after ``h0``) whose AQI was observed.

    Rows meet whole days, so the join moves up to six rows for each instead of
    one for each hour. Values are taken there too, so that the arrays of a row
    are not repeated for each hour.
    """
    span = F.sequence(F.to_date(add_hours("h0", 1)), F.to_date(add_hours("h0", LEADS)))
    met = rows.withColumn("day", F.explode(span)).join(days, ["id_location", "day"])
    lead = lambda o: F.timestamp_diff("HOUR", F.col("h0"), o.getField("obs_hour")).cast("int")
    hours = F.filter("observed", lambda o: lead(o).between(1, LEADS))
    pairs = F.transform(hours, lambda o: F.struct(lead(o).alias("lead"), o.getField("aqi").alias("observed"), *values(lead(o))))
    # Without "outer" the pairs are built once more, to leave out empty lists.
    return met.select(F.inline_outer(pairs)).where("lead is not null")


def fit_weights(features: DataFrame, days: DataFrame, traffic: list[float]) -> list[list[float]]:
    """Least-squares weights of the features for each lead time."""
    pairs = with_observed(features, days, lambda lead: [x.alias(f"x{i}") for i, x in enumerate(_inputs(lead, traffic))])
    pairs = pairs.withColumnRenamed("observed", "y")
    names = [c for c in pairs.columns if c not in ("lead", "y")] + ["y"]
    products = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = pairs.groupBy("lead").agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in products])
    weights = [list(DEFAULT_WEIGHTS) for _ in range(LEADS)]
    for row in sums.collect():  # one row for each lead time
        gram = np.zeros((len(names), len(names)))
        for a, b in products:
            gram[names.index(a), names.index(b)] = gram[names.index(b), names.index(a)] = row[f"{a}_{b}"]
        left = gram[:-1, :-1] + _RIDGE * row["x0_x0"] * np.eye(len(names) - 1)
        weights[row.lead - 1] = np.linalg.solve(left, gram[:-1, -1]).tolist()
    return weights


def learned_forecast(features: DataFrame, weights: list[list[float]], traffic: list[float]) -> DataFrame:
    """Add ``learned``: the AQI 1 to ``LEADS`` hours after ``h0``, not below 0."""
    table = F.array(*[F.array(*[F.lit(w) for w in row]) for row in weights])

    def value(lead: Column) -> Column:
        own = F.get(table, lead - 1)
        return F.greatest(F.lit(0.0), sum((F.get(own, F.lit(i)) * x for i, x in enumerate(_inputs(lead, traffic))), F.lit(0.0)))

    return features.withColumn("learned", F.transform(F.sequence(F.lit(1), F.lit(LEADS)), value))
