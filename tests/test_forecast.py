"""The forecast on a worked case and on the edge cases of its input checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerocast.functions.traffic import SUNDAY_ONLY
from aerocast.plans import forecasting, reports
from tests import builders as B

WORKED_TIME = "2023-06-21T06:15:00.000001"  # a Wednesday
LOC = 10


def worked_hours(skip=None, swap=None, null_wind_at=None):
    """Bulletin hours from 2023-06-21 00:00; kept index i = k - 6 carries the worked features."""
    hours = {}
    for k in range(24 * 5):
        i = k - 6
        wind = 1 + 0.5 * (i % 5) if 0 <= i <= 96 else 1.0
        precip, prob = (2.0, 80) if 40 <= i < 52 else (0.0, 10)
        hours[k] = (k % 24, precip, prob, repr(float(wind)))
    if null_wind_at is not None:
        ora, p, q, _ = hours[null_wind_at]
        hours[null_wind_at] = (ora, p, q, None)
    if swap is not None:
        a, b = swap
        hours[a], hours[b] = hours[b], hours[a]
    if skip:
        for k in skip:
            hours.pop(k)
    return hours


@pytest.fixture(scope="module")
def worked_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("worked"))
    reqs, traffic, air, weather = [], [], [], []

    def add(rid, loc=LOC, time=WORKED_TIME, status="START", speeds=(30.0, 40.0), aqis=(59, 60, 61),
            hours=None, first_date="2023-06-21", with_air=True):
        reqs.append(B.request_row(rid, loc, time, status=status))
        traffic.append(B.traffic_doc(rid, loc, time, current=speeds[0], free=speeds[1]))
        if with_air:
            air.append(B.air_doc(rid, loc, time, list(aqis) if aqis is not None else None))
        weather.append(B.weather_doc(rid, loc, time, first_date, hours if hours is not None else worked_hours()))

    add(1)
    add(2, hours={k: v for k, v in worked_hours().items() if k < 96})  # 4 days: 90 hours in the horizon
    add(3, hours=worked_hours(null_wind_at=50))
    add(4, aqis=(None, 60))
    add(5, status="STOP")
    add(6, loc=999)
    add(7, speeds=(30.0, 0.0))
    add(8, with_air=False)
    add(9, hours=worked_hours(swap=(30, 31)))
    add(10, time="2023-06-21T23:59:00")
    add(11, aqis=(0, 70))
    add(12, speeds=(None, 40.0))
    add(13, hours=worked_hours(skip=[120 - 1]) | {119: (24, 0.0, 0, "1.0")})
    B.write_tables(spark, root, {
        "requests": reqs + [B.request_row(1, LOC, WORKED_TIME)],  # a redelivered copy
        "locations": [B.location_row(LOC)],
        "traffic_docs": traffic,
        "air_docs": air,
        "weather_docs": weather,
        "traffic_profile": B.profile_rows(),
    })
    return root


def series(spark, root, holidays=None):
    f = forecasting.computed_forecasts(spark, root, holidays) if holidays else forecasting.computed_forecasts(spark, root)
    return {r.request_id: (list(r.predictions), list(r.exp_traffic)) for r in f.collect()}


@pytest.mark.parametrize(
    "holidays,checks,total,floor_steps,traffic_sum",
    [
        (None, {0: 59, 1: 62.65, 2: 66.25, 3: 70.55, 25: 76.38, 26: 76.28, 40: 75.525, 52: 1, 60: 3.355, 97: 20.795},
         3917.09, list(range(50, 60)), 4.415),
        (SUNDAY_ONLY, {0: 59, 1: 62.65, 26: 80.03, 40: 92.01, 52: 3.675, 60: 4.58, 97: 22.02}, 4315.7, [], 5.468),
    ],
)
def test_worked_forecast(spark, worked_root, holidays, checks, total, floor_steps, traffic_sum):
    pred, traffic = series(spark, worked_root, holidays)[1]
    assert len(pred) == 98 and len(traffic) == 98
    for step, value in checks.items():
        assert pred[step] == pytest.approx(value, abs=1e-6), step
    assert sum(pred) == pytest.approx(total, abs=1e-6)
    assert [k for k in range(1, 98) if pred[k] == 1.0] == floor_steps
    assert sum(traffic) == pytest.approx(traffic_sum, abs=1e-6)
    assert traffic[0] == traffic[1] == pytest.approx(0.25)


def test_reject_reasons(spark, worked_root):
    got = {r.request_id: r.reason for r in forecasting.forecast_rejects(spark, worked_root).collect()}
    assert got == {
        2: "short_horizon",
        3: "bad_feature",
        4: "missing_seed",
        5: "bad_status",
        6: "unknown_location",
        7: "zero_free_flow",
        8: "missing_feed",
        12: "bad_feature",
        13: "bad_feature",
    }


def test_accepted_plus_rejected_is_every_request(spark, worked_root):
    forecast = forecasting.computed_forecasts(spark, worked_root).count()
    rejected = forecasting.forecast_rejects(spark, worked_root).count()
    assert forecast + rejected == 13


def test_seed_zero_is_kept_and_later_steps_are_floored(spark, worked_root):
    pred, _ = series(spark, worked_root)[11]
    assert pred[0] == 0.0
    assert min(pred[1:]) >= 1.0


def test_swapped_hours_pair_by_position(spark, worked_root):
    rows = forecasting.feature_align_positional(spark, worked_root).filter("request_id = 9").collect()
    off = [r for r in rows if r.hour_ts != r.weather_hour_ts]
    assert len(rows) == 97 and len(off) == 2
    by_time = forecasting.feature_align_datetime(spark, worked_root).filter("request_id = 9")
    assert by_time.count() == 97
    assert by_time.filter(F.col("hour_ts").isNull()).count() == 0


def test_horizon_ends_at_the_last_hour(spark, worked_root):
    kept = forecasting.horizon_filter(spark, worked_root).filter("request_id = 10").orderBy("pos").collect()
    assert len(kept) == 97
    assert kept[0].hour_ts == dt.datetime(2023, 6, 21, 23)
    assert kept[-1].hour_ts == dt.datetime(2023, 6, 25, 23)


def test_long_rows_match_arrays(spark, worked_root):
    rows = forecasting.aqi_forecast(spark, worked_root).filter("request_id = 1").orderBy("step").collect()
    pred, _ = series(spark, worked_root)[1]
    assert [r.aqi for r in rows] == pred
    assert rows[5].valid_hour == dt.datetime(2023, 6, 21, 11)


def test_report_truncates_and_bands(spark, worked_root):
    rows = reports.forecast_report(spark, worked_root).filter("request_id = 1").orderBy("step").collect()
    assert len(rows) == 98
    assert rows[0].label == "8.00 21/6/2023" and rows[0].aqi_int == 59 and rows[0].band == 1
    assert rows[0].city == "Test place"


def test_weather_only_never_rises_without_negative_inputs(spark, worked_root):
    rows = forecasting.aqi_forecast_weather_only(spark, worked_root).filter("request_id = 1").orderBy("step").collect()
    values = [r.aqi for r in rows]
    assert len(values) == 98 and values[0] == 50.0
    assert all(b <= a for a, b in zip(values, values[1:]))


def test_additive_step_uses_previous_feature_row(spark, worked_root):
    rows = forecasting.aqi_forecast_additive(spark, worked_root).filter("request_id = 1").orderBy("step").collect()
    values = [r.aqi for r in rows]
    assert len(values) == 97
    # Step 1 uses feature row 0: traffic 0.25, precip 0, prob 10, wind 1.0.
    assert values[1] - values[0] == pytest.approx(0.25 * 1.0 + (0.0 + 10) * -0.1 + 1.0 * -0.5)
