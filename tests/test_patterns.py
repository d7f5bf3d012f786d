"""Zone connections, demand changes, trait rules and map rectangles against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tripwise.functions.h3 import cell_parent, hex_cell
from tripwise.operators import movement, traits
from tripwise.operators.enrich import enriched_trips
from tripwise.schema import ENRICHED_COLUMNS, ENRICHED_SCHEMA, PICKUP_CELL
from tripwise.sources import map_tiles
from tripwise.sources.tables import read_table, read_trips


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def enriched(spark, folder):
    return enriched_trips(read_trips(spark, folder), "2014-02-22", "2014-03-14").checkpoint()


def test_fastest_zone_connections(spark, folder):
    rides = read_table(spark, folder, "station_rides")
    zone = lambda end: cell_parent(hex_cell(f"{end}_longitude", f"{end}_latitude"), 7).alias(end)
    times = defaultdict(list)
    for r in rides.distinct().select("*", zone("pickup"), zone("dropoff")).collect():
        if r.pickup and r.dropoff and r.pickup != r.dropoff and r.pickup_datetime and r.dropoff_datetime:
            seconds = (r.dropoff_datetime - r.pickup_datetime) // dt.timedelta(seconds=1)
            if seconds >= 1:
                times[r.pickup, r.dropoff].append(seconds)
    legs = {pair: sorted(t)[(len(t) + 1) // 2 - 1] for pair, t in times.items()}
    best = {pair: (s, 1) for pair, s in legs.items()}
    zones = {z for pair in legs for z in pair}
    for via, a, b in itertools.product(zones, zones, zones):
        if a != b and (a, via) in best and (via, b) in best:
            way = tuple(map(sum, zip(best[a, via], best[via, b])))
            best[a, b] = min(best.get((a, b), way), way)
    expected = {(*pair, *way, legs.get(pair)) for pair, way in best.items()}
    found = [tuple(r) for r in movement.fastest_zone_connections(rides).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_cell_demand_change(enriched):
    counts = defaultdict(Counter)
    for cell, at in enriched.filter(F.col(PICKUP_CELL).isNotNull()).select(PICKUP_CELL, "pickup_datetime").collect():
        counts[cell][at.date()] += 1
    total = sum(counts.values(), Counter())
    fit = lambda c, t: c * math.log(c / t) if c else 0
    found = {r[0]: tuple(r[1:]) for r in movement.cell_demand_change(enriched).collect()}
    assert set(found) == set(counts)
    first, last = min(total), max(total)
    for cell, own in counts.items():
        scores = []
        for day in (first + dt.timedelta(days=i + 1) for i in range((last - first).days)):
            c1, t1 = (sum(n for d, n in by_day.items() if d < day) for by_day in (own, total))
            c2, t2 = own.total() - c1, total.total() - t1
            scores.append((day, c1 / t1, c2 / t2, fit(c1, t1) + fit(c2, t2) - fit(c1 + c2, t1 + t2)))
        best = next(s for s in scores if s[3] >= max(x[3] for x in scores) - 1e-9)
        assert found[cell][0] == best[0] and found[cell][1:] == pytest.approx(best[1:], abs=1e-9)


def test_no_change_within_one_day(enriched):
    one_day = enriched.filter(F.to_date("pickup_datetime") == dt.date(2014, 3, 1))
    assert one_day.count() > 0 and movement.cell_demand_change(one_day).count() == 0


def test_trait_rules(spark, enriched):
    percent = 15  # fewer sets than by default, so that all can be tried
    trips = [frozenset(r[0]) for r in enriched.select(traits.trip_traits()).collect()]
    assert all(len({t.split("=")[0] for t in trip}) == len(trip) for trip in trips)
    counts = Counter()
    for trip, n in Counter(trips).items():
        for size in range(len(trip) + 1):
            for some in itertools.combinations(sorted(trip), size):
                counts[some] += n
    n_all, expected = len(trips), {}
    confidence = lambda some, then: Fraction(counts[tuple(sorted((*some, then)))], counts[some])
    for items, n in counts.items():
        if len(items) > 1 and n * 100 >= percent * n_all:
            for then in items:
                given = tuple(i for i in items if i != then)
                own = confidence(given, then)
                if all(own >= Fraction(6, 5) * confidence(s, then) for k in range(len(given)) for s in itertools.combinations(given, k)):
                    expected[given, then] = (n, float(own), float(own / confidence((), then)))
    found = {(tuple(r[0]), r[1]): tuple(r[2:]) for r in traits.trait_rules(enriched, percent).collect()}
    assert expected and set(found) == set(expected)
    assert all(found[rule] == pytest.approx(values) for rule, values in expected.items())


def test_frequent_sets_are_sought_among_numbers_of_frequent_traits(enriched, monkeypatch):
    sought = []

    class Watched(traits.FPGrowth):
        def fit(self, trips):
            sought.append(trips)
            return super().fit(trips)

    monkeypatch.setattr(traits, "FPGrowth", Watched)
    traits.trait_rules(enriched, 15)
    (trips,) = sought
    assert trips.schema["items"].dataType.simpleString() == "array<int>" and trips.count() == enriched.count()
    counts = trips.select(F.explode("items").alias("item")).groupBy("item").count().collect()
    assert counts and all(r["count"] * 100 >= 15 * enriched.count() for r in counts)


def test_map_rectangles(spark, enriched, scratch):
    location = os.path.join(scratch, f"by_place_{enriched.count()}")
    row = dict.fromkeys(ENRICHED_SCHEMA.names)
    places = [(179.99, 10.0), (-179.99, 10.0), (180.0, 10.5), (float("nan"), 40.81), (-73.94, None), (-73.95, 40.80), (-73.93, 40.82)]
    edges = spark.createDataFrame([tuple((row | {"pickup_longitude": x, "pickup_latitude": y}).values()) for x, y in places], ENRICHED_SCHEMA)
    trips = enriched.unionByName(edges)
    map_tiles.store_by_place(trips, location)
    rows = [r for r in trips.collect() if None not in (r.pickup_longitude, r.pickup_latitude)]
    for west, south, east, north in [(-73.95, 40.80, -73.93, 40.82), (-180, -90, 180, 90), (179.9, 0, -179.9, 20), (-73.95, 40.82, -73.93, 40.80)]:
        within = lambda x: west <= x <= east if west <= east else x >= west or x <= east
        expected = Counter(map(str, (r for r in rows if within(r.pickup_longitude) and south <= r.pickup_latitude <= north)))
        found = map_tiles.read_map_rectangle(spark, location, west, south, east, north)
        assert found.columns == ENRICHED_COLUMNS and Counter(map(str, found.collect())) == expected
    small = map_tiles.read_map_rectangle(spark, location, -73.95, 40.80, -73.93, 40.82)
    plan = small._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "tile_x" in filters and "tile_y" in filters
