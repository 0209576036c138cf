"""The 30-minute reuse rule against a plain sequential replay, and prediction lookups.

Request logs here are made up: dense bursts build long chains of misses so
that the pointer doubling runs several rounds.
"""

import datetime as dt
import random

import pytest

from aerocast.operators.cache import cache_replay, fresh_lookup, latest_predictions

T0 = dt.datetime(2024, 3, 4, 8, 0)


def brute_force(rows, max_age_s=1800):
    out = {}
    by_loc = {}
    for rid, loc, ts in rows:
        by_loc.setdefault(loc, []).append((ts, rid))
    for loc, items in by_loc.items():
        anchor = None
        for ts, rid in sorted(items):
            if anchor is not None and (ts - anchor[0]).total_seconds() < max_age_s:
                out[rid] = (True, anchor[1], (ts - anchor[0]).total_seconds())
            else:
                anchor = (ts, rid)
                out[rid] = (False, rid, 0.0)
    return out


def run(spark, rows):
    df = spark.createDataFrame(rows, "request_id long, id_location long, request_ts timestamp_ntz")
    return {r.request_id: (r.is_hit, r.served_by, r.age_s) for r in cache_replay(df).collect()}


def test_documented_chain(spark):
    rows = [(i + 1, 7, T0 + dt.timedelta(minutes=m)) for i, m in enumerate([0, 20, 30, 40, 59])]
    got = run(spark, rows)
    assert [got[i][0] for i in range(1, 6)] == [False, True, False, True, True]
    assert [got[i][1] for i in range(1, 6)] == [1, 1, 3, 3, 3]


def test_exactly_thirty_minutes_is_a_miss_and_ties_break_by_id(spark):
    rows = [
        (1, 1, T0),
        (2, 1, T0),  # same instant, larger id: a hit served by 1
        (3, 1, T0 + dt.timedelta(minutes=30)),
        (4, 2, T0 + dt.timedelta(minutes=29, seconds=59, microseconds=999999)),
        (5, 2, T0),
    ]
    got = run(spark, rows)
    assert got[1] == (False, 1, 0.0)
    assert got[2] == (True, 1, 0.0)
    assert got[3][0] is False
    assert got[4][:2] == (True, 5)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dense_logs_match_sequential_replay(spark, seed):
    rnd = random.Random(seed)
    rows = []
    rid = 0
    for loc in range(4):
        t = T0
        # One hot location with a continuous stream, others sparse with bursts.
        n = 600 if loc == 0 else 120
        for _ in range(n):
            step = rnd.choice([0, 1, 2, 5, 7, 11, 29, 30, 31, 45, 90]) if loc else rnd.randint(0, 9)
            t = t + dt.timedelta(minutes=step, seconds=rnd.randint(0, 59))
            rid += 1
            rows.append((rid, loc, t))
    rnd.shuffle(rows)
    assert run(spark, rows) == brute_force(rows)


def test_unparsable_stamps_are_misses(spark):
    rows = [(1, 1, None), (2, 1, T0)]
    got = run(spark, rows)
    assert got[1] == (False, 1, 0.0)
    assert got[2] == (False, 2, 0.0)


def _store(spark, rows):
    return spark.createDataFrame(
        rows, "pred_id long, request_time string, id_location long, predictions array<double>, exp_traffic array<double>"
    )


def test_future_predictions_and_only_the_newest_counts(spark):
    store = _store(spark, [
        (1, "2024-03-04T08:10:00", 1, [1.0], [0.0]),   # 10 minutes ahead: fresh
        (2, "2024-03-04T07:55:00", 2, [1.0], [0.0]),   # 5 minutes behind, but not the newest
        (3, "2024-03-04T08:40:00", 2, [1.0], [0.0]),   # newest, 40 minutes ahead: stale
        (4, "2024-03-04T08:30:00", 3, [1.0], [0.0]),   # exactly 30 minutes: stale
    ])
    reqs = spark.createDataFrame(
        [(10, 1, T0), (11, 2, T0), (12, 3, T0), (13, 4, T0)], "request_id long, id_location long, request_ts timestamp_ntz"
    )
    got = {r.request_id: (r.pred_id, r.is_fresh) for r in fresh_lookup(reqs, latest_predictions(store)).collect()}
    assert got == {10: (1, True), 11: (3, False), 12: (4, False), 13: (None, False)}


def test_latest_prediction_ties_go_to_the_greater_id(spark):
    store = _store(spark, [
        (1, "2024-03-04T08:00:00", 1, [1.0], [0.0]),
        (2, "2024-03-04T08:00:00.000000", 1, [1.0], [0.0]),
        (3, "2024-03-04T07:00:00", 1, [1.0], [0.0]),
    ])
    assert [r.pred_id for r in latest_predictions(store).collect()] == [2]


def test_burst_within_one_bucket_matches_sequential_replay(spark):
    # Made-up burst: one location, 1,500 requests within 50 minutes, many at the same instant.
    rnd = random.Random(11)
    rows = []
    for rid in range(1, 1501):
        t = T0 + dt.timedelta(seconds=rnd.randint(0, 3000), microseconds=rnd.choice([0, 0, 250000]))
        rows.append((rid, 5, t))
    rows.append((1501, 6, T0))
    assert run(spark, rows) == brute_force(rows)
