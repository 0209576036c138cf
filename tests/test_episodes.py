"""Worked cases for pollution episodes. All readings and forecasts are made up."""

from __future__ import annotations

import datetime as dt

from aerocast.operators.episodes import pollution_episodes, with_warnings

DAY = dt.datetime(2024, 3, 4)


def at(hour):
    return DAY + dt.timedelta(hours=hour)


def test_runs_end_at_clean_and_missing_hours(spark):
    bad = {10: 101, 11: 180, 12: 100, 13: 140, 15: 120}
    rows = [(1, at(h), v) for h, v in bad.items()] + [(2, at(12), 300), (3, at(0), 20)]
    observed = spark.createDataFrame(rows, "id_location long, obs_hour timestamp_ntz, aqi int")
    got = sorted(map(tuple, pollution_episodes(observed).collect()))
    assert got == [(1, at(10), at(11), 2, 180), (1, at(13), at(13), 1, 140), (1, at(15), at(15), 1, 120), (2, at(12), at(12), 1, 300)]


def test_only_earlier_forecasts_that_reach_the_episode_count(spark):
    observed = spark.createDataFrame([(1, at(h), 150) for h in (200, 201)], "id_location long, obs_hour timestamp_ntz, aqi int")

    def forecast(h0, bad_hour=None, location=1):
        return location, at(h0), [101.0 if h0 + k == bad_hour else 100.0 for k in range(98)]

    rows = [
        forecast(102, 199), forecast(103, 200), forecast(150, 201), forecast(150), forecast(199, 202),
        forecast(200, 201), forecast(150, 200, location=2),
    ]
    forecasts = spark.createDataFrame(rows, "id_location long, h0 timestamp_ntz, predictions array<double>")
    episodes = pollution_episodes(observed)
    assert [r[5:] for r in with_warnings(episodes, forecasts).collect()] == [(4, 2, 97)]
    assert [r[5:] for r in with_warnings(episodes, forecasts.limit(0)).collect()] == [(0, 0, None)]
