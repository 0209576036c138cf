"""The reuse rule in order of arrival against a plain loop over made-up requests."""

from __future__ import annotations

import datetime as dt
import random

from aerocast.operators.gate import ANCHORS, arrival_gate

DAY = dt.datetime(2024, 3, 4)
AGE = dt.timedelta(minutes=30)


def plain(requests, anchors):
    anchors, out = dict(anchors), {}
    for rid, location, ts, _ in sorted(requests, key=lambda r: (r[3], r[0])):
        anchor = anchors.get(location)
        hit = anchor is not None and abs(ts - anchor[1]) < AGE
        out[rid] = (hit, anchor[0] if hit else rid)
        if not hit and (anchor is None or ts >= anchor[1]):
            anchors[location] = (rid, ts)
    return out, anchors


def test_gate_matches_a_loop_over_several_batches_with_late_requests(spark):
    rng = random.Random(8)
    anchors, number = {}, 0
    for batch in range(3):
        requests = []
        for _ in range(500):
            number += 1
            arrival = DAY + dt.timedelta(hours=12 * batch, seconds=rng.randrange(12 * 3600))
            late = rng.choice([0, 0, 0, 60, 3000, 20_000])
            requests.append((number, rng.choice([1, 1, 1, 2, 3]), arrival - dt.timedelta(seconds=late), arrival.replace(tzinfo=dt.timezone.utc)))
        want, after = plain(requests, anchors)
        start = spark.createDataFrame([(location, rid, ts) for location, (rid, ts) in anchors.items()], ANCHORS)
        decided, newest = arrival_gate(spark.createDataFrame(requests, "request_id long, id_location long, request_ts timestamp_ntz, arrival_ts timestamp"), start)
        assert {r.request_id: (r.is_hit, r.served_by) for r in decided.collect()} == want
        anchors = {r.id_location: (r.anchor_id, r.anchor_ts) for r in newest.collect()}
        assert anchors == after
