"""Bulletin hours within the horizon, on made-up bulletins."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from aerocast.functions.time import floor_hour, parse_stamp
from aerocast.operators.weather import bulletin_horizon, bulletin_hours, horizon_hours
from aerocast.plans import forecasting
from aerocast.sources.tables import Tables
from tests import builders as B

TIME = "2023-06-21T06:30:00"


@pytest.fixture()
def root(spark, tmp_path):
    hours = B.plain_hours() | {10: (10, 0.5, 30, "2,5"), 11: (24, 0.5, 30, "1.0"), 12: (12, None, 30, B.NO_VENTO)}
    B.write_tables(spark, str(tmp_path), {
        "requests": [B.request_row(1, 7, TIME), B.request_row(2, 7, TIME)],
        "locations": [B.location_row(7)], "traffic_profile": B.profile_rows(),
        "traffic_docs": [B.traffic_doc(1, 7, TIME), B.traffic_doc(2, 7, TIME)],
        "weather_docs": [B.weather_doc(1, 7, TIME, "2023-06-21", hours), B.weather_doc(2, 7, TIME, "2023-06-21", {}), B.weather_doc(3, 7, "soon", "2023-06-21", hours)],
    })
    return str(tmp_path)


def test_hours_outside_the_horizon_are_dropped_before_their_values_are_read(spark, root):
    docs = Tables(spark, root).weather_docs.withColumn("h0", floor_hour(parse_stamp("request_time")))
    want = F.transform(horizon_hours(bulletin_hours("localita"), F.col("h0")), lambda h: F.struct(*[h.getField(c).alias(c) for c in ("hour_ts", "precip", "prob_prec", "wind")]))
    rows = docs.select("request_id", bulletin_horizon("h0").alias("got"), want.alias("want")).collect()
    assert all(r.got == r.want for r in rows)
    assert {r.request_id: len(r.got) for r in rows} == {1: 96, 2: 0, 3: 0}


@pytest.mark.parametrize("job, rows", [
    ("horizon_filter", 96),
    ("feature_align_datetime", 96),
    ("forecast_nest", 3),
])
def test_whole_bulletins_are_not_shuffled(spark, root, job, rows):
    result = getattr(forecasting, job)(spark, root)
    assert result.count() == rows
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    # The bulletin is read below the choice of each request's first document only.
    assert "previsione_giorno" not in plan[: plan.rindex("Window [row_number()")]


@pytest.mark.parametrize("job", ["horizon_filter", "feature_align_datetime", "forecast_nest"])
def test_hours_are_read_after_rows_are_spread_over_tasks(spark, root, job):
    plan = getattr(forecasting, job)(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    chosen = plan.rindex("Window [row_number()")
    spread = plan.index("RepartitionByExpression", chosen)
    # A table in one file with one row group is read by a single task.
    assert "previsione_oraria" in plan[chosen:spread] and "previsione_oraria" not in plan[spread:]


def test_hours_are_not_measured_again_once_bulletins_are_chosen(spark, root):
    plan = forecasting.feature_align_datetime(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" in plan and not re.search(r"timestampdiff\([^()]*lambda", plan[: plan.rindex("Window [row_number()")])


def test_packed_hours_take_their_text_from_the_day(spark, root):
    packed = forecasting.forecast_nest(spark, root)
    assert "date_format" not in packed._jdf.queryExecution().optimizedPlan().toString()
    hours = {r.request_id: [h.datetime for h in r.forecasts] for r in packed.collect()}
    assert hours[1][:2] == ["2023-06-21:06", "2023-06-21:07"] and hours[2] == []
