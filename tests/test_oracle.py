"""Spark jobs against reference SQL run by DuckDB over the same tables.

Every constant ``NAME`` in a plan module's ``*_sql`` companion is the
reference for the job ``name`` of that module.
"""

import importlib

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck

MODULES = ["forecasting", "reports", "ingest", "serving", "observations", "fetch_health", "storage", "streams", "recovery"]


def cases():
    out = []
    for name in MODULES:
        plans = importlib.import_module(f"aerocast.plans.{name}")
        sql = importlib.import_module(f"aerocast.plans.{name}_sql")
        for const in sorted(dir(sql)):
            if const.isupper() and not const.startswith("_") and hasattr(plans, const.lower()):
                out.append(pytest.param(getattr(plans, const.lower()), getattr(sql, const), id=f"{name}.{const.lower()}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", cases())
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    root = str(data_root / folder)
    actual = job(spark, root).toPandas()
    expected = duck(root).execute(sql).df()
    assert_same_rows(actual, expected[list(actual.columns)])


def test_forecast_is_bit_exact_with_the_recursive_sql(spark, data_root):
    from aerocast.plans import forecasting, forecasting_sql

    root = str(data_root / "sf0.01")
    actual = forecasting.aqi_forecast(spark, root).toPandas().sort_values(["request_id", "step"])
    expected = duck(root).execute(forecasting_sql.AQI_FORECAST).df().sort_values(["request_id", "step"])
    assert (actual["aqi"].values == expected["aqi"].values).all()
