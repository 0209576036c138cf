"""Approximate quantiles against exact ranks: each value must sit within 1% of n of ceil(p * n)."""

import math

import pytest

from aerocast.plans import observations, reports
from aerocast.plans.forecasting import computed_forecasts
from aerocast.operators.observed import observed_hourly
from aerocast.sources.tables import Tables


def check(got, values_by_key):
    for row in got:
        values = sorted(values_by_key[row.id_location])
        n = len(values)
        assert row.n == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (row.id_location, p, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (row.id_location, p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_quantiles_within_rank_error(spark, data_root, folder):
    root = str(data_root / folder)
    values = {}
    for r in computed_forecasts(spark, root).select("id_location", "predictions").collect():
        values.setdefault(r.id_location, []).extend(r.predictions)
    check(reports.forecast_aqi_quantiles(spark, root).collect(), values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_observed_quantiles_within_rank_error(spark, data_root, folder):
    root = str(data_root / folder)
    values = {}
    for r in observed_hourly(Tables(spark, root).air_docs).select("id_location", "aqi").collect():
        values.setdefault(r.id_location, []).append(r.aqi)
    check(observations.observed_aqi_quantiles(spark, root).collect(), values)
