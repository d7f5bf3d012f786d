"""Waits, overlaps, weekly change, public routes and histories against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest

from tests.compare import rows_of
from tripwise.functions.h3 import cell_parent
from tripwise.operators import cleaning, movement
from tripwise.operators.enrich import enriched_trips
from tripwise.operators.report import hotspot_report
from tripwise.plans import jobs, stages
from tripwise.schema import DROPOFF_CELL, FEED_COLUMNS, PICKUP_CELL, TRIP_COLUMNS
from tripwise.sources.tables import read_trip_feed, read_trips
from tripwise.streaming import feed
from pyspark.sql import functions as F

HOUR, ZERO = dt.timedelta(hours=1), dt.timedelta(0)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def enriched(spark, folder):
    return enriched_trips(read_trips(spark, folder)).collect()


def percentile(values, share):
    return sorted(values)[math.ceil(share * len(values)) - 1] if values else None


def test_next_pickup_after_dropoff(spark, folder, enriched):
    pickups, waits = defaultdict(set), defaultdict(list)
    for r in enriched:
        if r[PICKUP_CELL] and r["pickup_datetime"]:
            pickups[r[PICKUP_CELL]].add(r["pickup_datetime"])
    for r in enriched:
        a, b = r["pickup_datetime"], r["dropoff_datetime"]
        if r[DROPOFF_CELL] and a and b and b >= a:
            waits[r[DROPOFF_CELL]].append(min((p for p in pickups[r[DROPOFF_CELL]] if p > b), default=None) and (
                min(p for p in pickups[r[DROPOFF_CELL]] if p > b) - b) // dt.timedelta(seconds=1))
    want = Counter()
    for cell, found in waits.items():
        known = [w for w in found if w is not None]
        want[cell, len(found), len(known), percentile(known, 0.5)] += 1
    assert rows_of(movement.next_pickup_after_dropoff_job(spark, folder)) == want


def test_trips_under_way(spark, folder):
    spans = [
        (r["pickup_datetime"], r["dropoff_datetime"]) for r in jobs.clean_trips(spark, folder).collect()
        if r["pickup_datetime"] and r["dropoff_datetime"] and r["dropoff_datetime"] > r["pickup_datetime"]
    ]
    want = Counter()
    for h in range(168):
        start = dt.datetime(2014, 3, 1) + h * HOUR
        inside = [(max(a, start), min(b, start + HOUR)) for a, b in spans if a < start + HOUR and b > start]
        peak = max((sum(a <= t < b for a, b in inside) for t, _ in inside), default=0)
        want[start, peak, round(sum((b - a for a, b in inside), ZERO) / HOUR, 6)] += 1
    assert rows_of(movement.trips_under_way_by_hour_job(spark, folder)) == want


def test_week_change(spark, folder):
    rows = enriched_trips(read_trips(spark, folder), "2014-02-22", "2014-03-07").select(PICKUP_CELL, "pickup_datetime").collect()
    now = Counter(r[0] for r in rows if r[1] >= dt.datetime(2014, 3, 1))
    before = Counter(r[0] for r in rows if r[1] < dt.datetime(2014, 3, 1))
    rank = lambda counts, c: 1 + sum(n > counts[c] for n in counts.values()) if counts[c] else None
    want = Counter((c, now[c], before[c], now[c] - before[c], rank(now, c), rank(before, c)) for c in {*now, *before})
    assert rows_of(movement.pickup_cell_week_change_job(spark, folder)) == want


def test_private_routes(spark, folder, enriched):
    cells = sorted({r[c] for r in enriched for c in (PICKUP_CELL, DROPOFF_CELL) if r[c]})
    frame = spark.createDataFrame([(c,) for c in cells], "c string")
    up = {r["c"]: r for r in frame.select("c", *(cell_parent("c", n).alias(str(n)) for n in range(5, 10))).collect()}
    left = [(r[PICKUP_CELL], r[DROPOFF_CELL], r["pickup_datetime"].date()) for r in enriched]
    want, hidden = Counter(), Counter(d for a, b, d in left if not (a and b))
    left = [r for r in left if r[0] and r[1]]
    for n in range(9, 4, -1):
        key = lambda r: (n, up[r[0]][str(n)], up[r[1]][str(n)], r[2])
        counts = Counter(map(key, left))
        want.update((*k, v) for k, v in counts.items() if v >= 10)
        left = [r for r in left if counts[key(r)] < 10]
    hidden.update(d for _, _, d in left)
    want.update((None, None, None, d, n) for d, n in hidden.items())
    assert rows_of(movement.publish_private_routes_job(spark, folder)) == want


def test_travel_times_by_hour(spark, data_root):
    rides = spark.read.parquet(f"{data_root}/sf0.01/station_rides.parquet")
    ends = rides.distinct().filter("dropoff_datetime >= pickup_datetime").select(
        *(cell_parent(movement.hex_cell(f"{e}_longitude", f"{e}_latitude"), 7) for e in ("pickup", "dropoff")), "pickup_datetime", "dropoff_datetime"
    )
    groups = defaultdict(list)
    for a, b, start, end in ends.collect():
        if a and b:
            groups[a, b, start.hour].append((end - start) // dt.timedelta(seconds=1))
    want = Counter((*k, len(v), percentile(v, 0.5), percentile(v, 0.9)) for k, v in groups.items())
    assert rows_of(movement.route_hour_travel_times_job(spark, f"{data_root}/sf0.01")) == want


def test_conflicting_versions_and_totals(spark, folder):
    rows = jobs.clean_trips(spark, folder).collect()
    value = lambda v: "NaN" if v != v else v + 0.0 if isinstance(v, float) else v
    versions = defaultdict(list)
    for r in rows:
        versions[tuple(value(r[c]) for c in cleaning.TRIP_IDENTITY)].append(r)
    want = Counter()
    for key, group in versions.items():
        if len(group) > 1:
            odd = tuple(c for c in TRIP_COLUMNS if c not in cleaning.TRIP_IDENTITY and len({r[c] for r in group}) > 1)
            want[(*(round(v, 6) if isinstance(v, float) else v for v in key), len(group), odd)] += 1
    assert rows_of(jobs.conflicting_trip_records(spark, folder)) == want
    totals = Counter()
    for r in rows:
        parts = sum(r[c] or 0 for c in cleaning.FARE_PARTS)
        if r["total_amount"] is not None and r["total_amount"] != parts:
            totals[r["total_amount"], parts, r["total_amount"] - parts] += 1
    found = jobs.fare_total_mismatches(spark, folder)
    assert Counter(map(tuple, found.select("total_amount", "parts_total", "difference").collect())) == totals


def test_revision_history(spark, folder, scratch):
    first = {}
    for r in read_trip_feed(spark, folder).select(*FEED_COLUMNS[:5]).collect():
        if r["msg_id"] not in first or r["received_at"] < first[r["msg_id"]]["received_at"]:
            first[r["msg_id"]] = r
    trips, want = defaultdict(list), Counter()
    for r in first.values():
        if r["trip_ref"] is not None:
            trips[r["trip_ref"]].append(r)
    for ref, rows in trips.items():
        current = []
        for at in sorted({r["received_at"] for r in rows}):
            best = max((r for r in rows if r["received_at"] <= at), key=lambda r: (r["revision"], r["received_at"], r["msg_id"]))
            if not current or current[-1] is not best:
                current.append(best)
        for r, after in zip(current, [*current[1:], None]):
            if r["action"] != "void":
                want[ref, r["received_at"], after and after["received_at"], r["revision"], r["msg_id"]] += 1
    found = feed.trip_revision_history(spark, folder, tempfile.mkdtemp(prefix="history-", dir=scratch))
    assert rows_of(found.select("trip_ref", "valid_from", "valid_to", "revision", "msg_id")) == want


def test_weekly_reports_equal_single_reports(spark, folder, scratch):
    trips, location = read_trips(spark, folder), tempfile.mkdtemp(prefix="weekly-", dir=scratch)
    stages.backfill_weekly_reports(trips, location, "2014-03-06", "2014-03-08")
    for _ in range(2):
        table = stages.backfill_weekly_reports(trips, location, "2014-03-07", "2014-03-09")
    assert {r[0].day for r in table.select("window_end").distinct().collect()} == {6, 7, 8, 9}
    for day in (6, 9):
        start, end = dt.date(2014, 3, day) - dt.timedelta(days=6), dt.date(2014, 3, day)
        assert rows_of(table.filter(F.col("window_end") == end).drop("window_end")) == rows_of(
            hotspot_report(enriched_trips(trips, start, end)).select(*table.columns[1:])
        )
