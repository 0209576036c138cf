"""Physical plans: no Python in the forecast, bounded broadcasts, pruned scans."""

import contextlib
import io

from aerocast.plans import forecasting, serving


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_forecast_runs_without_python_and_without_single_partition_exchange(spark, sf001):
    text = plan(forecasting.computed_forecasts(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    assert "SinglePartition" not in text
    assert "BroadcastExchange" in text


def test_series_are_computed_once(spark, sf001):
    for job in (forecasting.aqi_forecast_additive, forecasting.aqi_forecast):
        text = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        lines = [line for line in text.splitlines() if "aggregate(" in line]
        assert lines and not any("Filter" in line for line in lines)


def test_first_documents_limit_before_the_shuffle(spark, sf001):
    text = plan(forecasting.computed_forecasts(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(forecasting.computed_forecasts(spark, sf001))
    traffic_scan = [line for line in text.splitlines() if "ReadSchema" in line and "currentSpeed" in line]
    assert traffic_scan and all("confidence" not in line for line in traffic_scan)


def test_cache_replay_keeps_no_location_in_one_partition(spark, sf001):
    text = plan(serving.cache_replay(spark, sf001))
    assert "SinglePartition" not in text
    assert "FlatMapGroupsInPandas" not in text
