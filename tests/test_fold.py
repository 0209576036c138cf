"""The ordered fold against a plain Python loop and against the closed window form.

Series here are random and made up; traffic is often negative so the floor
is reached and left many times.
"""

import datetime as dt
import random

import pytest

from aerocast.operators.forecast import live_forecast


def python_loop(seed, traffic, weather):
    out = [float(seed)]
    for t, (p, q, w) in zip(traffic, weather):
        out.append(max(1.0, out[-1] + t * 15.0 + (p * q) * -0.05 + w * -0.1))
    return out


def window_form(seed, traffic, weather):
    """aqi[n] = S[n] + max(seed, 1 - min(S[1..n])) with S the running sum of changes."""
    s, low, out = 0.0, float("inf"), [float(seed)]
    for t, (p, q, w) in zip(traffic, weather):
        s += t * 15.0 + (p * q) * -0.05 + w * -0.1
        low = min(low, s)
        out.append(s + max(float(seed), 1.0 - low))
    return out


@pytest.fixture(scope="module")
def random_inputs(spark):
    rnd = random.Random(3)
    rows, expected = [], {}
    h0 = dt.datetime(2024, 3, 4, 8)
    for rid in range(1, 301):
        seed = rnd.choice([0, 1, 5, 40, 90, 200])
        traffic = [rnd.uniform(-3.0, 1.0) for _ in range(97)]
        weather = [(rnd.choice([0.0, 0.5, 2.0]), rnd.randint(0, 100), rnd.uniform(0.0, 12.0)) for _ in range(97)]
        used = [(h0 + dt.timedelta(hours=i), p, q, w) for i, (p, q, w) in enumerate(weather)]
        rows.append((rid, 1, "2024-03-04T08:00:00", h0, None, seed, traffic, used))
        expected[rid] = (seed, traffic, weather)
    schema = (
        "request_id long, id_location long, request_time string, h0 timestamp_ntz, reason string, seed int, "
        "traffic array<double>, used array<struct<hour_ts: timestamp_ntz, precip: double, prob_prec: int, wind: double>>"
    )
    return spark.createDataFrame(rows, schema), expected


def test_fold_equals_the_python_loop_bit_for_bit(random_inputs):
    df, expected = random_inputs
    got = {r.request_id: list(r.predictions) for r in live_forecast(df).collect()}
    assert len(got) == len(expected)
    for rid, (seed, traffic, weather) in expected.items():
        assert got[rid] == python_loop(seed, traffic, weather)


def test_fold_agrees_with_the_window_form(random_inputs):
    df, expected = random_inputs
    got = {r.request_id: list(r.predictions) for r in live_forecast(df).collect()}
    floors = 0
    for rid, (seed, traffic, weather) in expected.items():
        ref = window_form(seed, traffic, weather)
        assert got[rid][1:] == pytest.approx(ref[1:], abs=1e-9)
        floors += sum(1 for v in got[rid][1:] if v == 1.0)
    assert floors > 100
