"""Hand-written rows at the edges of every rule. All trips here are made up
for the test: one valid in-window trip, changed in one field at a time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripwise.operators import cleaning, enrich, report, window
from tripwise.schema import TRIP_COLUMNS, TRIP_SCHEMA

BASE = dict(
    vendor_id="2",
    pickup_datetime=dt.datetime(2014, 3, 3, 10, 0, 0),
    dropoff_datetime=dt.datetime(2014, 3, 3, 10, 20, 0),
    store_and_fwd_flag="N",
    rate_code=1,
    pickup_longitude=-73.95,
    pickup_latitude=40.78,
    dropoff_longitude=-73.90,
    dropoff_latitude=40.75,
    passenger_count=1,
    trip_distance=Decimal("3.10"),
    fare_amount=Decimal("12.50"),
    extra=Decimal("0.50"),
    mta_tax=Decimal("0.50"),
    tip_amount=Decimal("2.00"),
    tolls_amount=Decimal("0.00"),
    ehail_fee=None,
    total_amount=Decimal("15.50"),
    payment_type=1,
    distance_between_service=None,
    time_between_service=None,
    trip_type=1,
    imp_surcharge=None,
)


def trip(**changes):
    row = dict(BASE)
    row.update(changes)
    return tuple(row[c] for c in TRIP_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_window_ends_are_inclusive(spark):
    rows = [
        trip(pickup_datetime=dt.datetime(2014, 3, 1, 0, 0, 0)),
        trip(pickup_datetime=dt.datetime(2014, 3, 7, 23, 59, 59, 999999)),
        trip(pickup_datetime=dt.datetime(2014, 2, 28, 23, 59, 59, 999999)),
        trip(pickup_datetime=dt.datetime(2014, 3, 8, 0, 0, 0)),
        trip(pickup_datetime=None),
    ]
    out = window.extract_date_range(frame(spark, rows), "2014-03-01", "2014-03-07").collect()
    assert sorted(r.pickup_datetime for r in out) == [rows[0][1], rows[1][1]]


def test_reversed_window_is_empty_with_full_schema(spark):
    out = window.extract_date_range(frame(spark, [trip()]), "2014-03-07", "2014-03-01")
    assert out.count() == 0 and out.columns == TRIP_COLUMNS


@pytest.mark.parametrize(
    "change,removed",
    [
        (dict(rate_code=0), True), (dict(rate_code=7), True), (dict(rate_code=99), True), (dict(rate_code=None), False),
        (dict(payment_type=0), True), (dict(payment_type=7), True), (dict(payment_type=None), False),
        (dict(trip_type=0), True), (dict(trip_type=3), True), (dict(trip_type=None), False),
        (dict(passenger_count=0), True), (dict(passenger_count=-1), True), (dict(passenger_count=9), False),
        (dict(passenger_count=None), False),
        (dict(pickup_longitude=0.0), True), (dict(dropoff_longitude=-0.0), True),
        (dict(pickup_latitude=0.0), True), (dict(dropoff_latitude=-0.0), True),
        (dict(pickup_longitude=None, dropoff_longitude=0.0), True),
        (dict(pickup_longitude=None), False), (dict(pickup_latitude=408.1), False),
        (dict(fare_amount=Decimal("-5.00")), False),
        (dict(dropoff_datetime=dt.datetime(2014, 3, 3, 9, 0, 0)), False),
    ],
)
def test_each_rule_removes_only_true_tests(spark, change, removed):
    out = cleaning.clean_trips(frame(spark, [trip(**change)]), "2014-03-01", "2014-03-07").count()
    assert out == (0 if removed else 1)


def test_bad_rows_outside_the_window_stay_for_single_rules(spark):
    rows = [trip(rate_code=99, pickup_datetime=dt.datetime(2014, 2, 20, 8, 0, 0))]
    kept = cleaning.clean_rule(frame(spark, rows), "rate_code", "2014-03-01", "2014-03-07").count()
    assert kept == 1
    assert cleaning.clean_trips(frame(spark, rows), "2014-03-01", "2014-03-07").count() == 0


def test_zero_distance_rule_is_opt_in(spark):
    same_place = trip(dropoff_longitude=-73.95, dropoff_latitude=40.78)
    zero_meter = trip(trip_distance=Decimal("0.00"))
    df = frame(spark, [same_place, zero_meter, trip()])
    assert cleaning.clean_trips(df, "2014-03-01", "2014-03-07").count() == 3
    assert cleaning.clean_rule(df, "zero_distance", "2014-03-01", "2014-03-07").count() == 1


def test_dedup_matches_nulls_and_keeps_any_difference(spark):
    rows = [trip(), trip(), trip(tip_amount=Decimal("2.01")), trip(vendor_id="2 ")]
    out = cleaning.dedup_trips(frame(spark, rows), "2014-03-01", "2014-03-07")
    assert out.count() == 3


def test_rules_commute_and_are_idempotent(spark, sf001):
    from tripwise.sources.tables import read_trips

    trips = read_trips(spark, sf001)
    names = ["rate_code", "longitude", "trip_type"]
    a = trips
    for n in names:
        a = cleaning.clean_rule(a, n)
    b = trips
    for n in reversed(names):
        b = cleaning.clean_rule(b, n)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    once = cleaning.clean_trips(trips)
    twice = cleaning.clean_trips(once)
    assert once.exceptAll(twice).count() == 0 and twice.count() == once.count()


def test_daypart_edges(spark):
    hours = [0, 5, 6, 11, 12, 17, 18, 23]
    rows = [trip(pickup_datetime=dt.datetime(2014, 3, 3, h, 30, 0)) for h in hours] + [trip(pickup_datetime=None)]
    out = enrich.enrich_daypart(frame(spark, rows)).collect()
    got = {(r.pickup_datetime.hour if r.pickup_datetime else None): r.daypart_of_pickup for r in out}
    assert got == {0: "Night", 5: "Night", 6: "Morning", 11: "Morning", 12: "Noon", 17: "Noon",
                   18: "Evening", 23: "Evening", None: None}


def test_cells_null_for_missing_or_impossible_points(spark):
    rows = [trip(pickup_latitude=None), trip(pickup_latitude=91.0), trip(dropoff_longitude=float("nan")), trip()]
    out = enrich.enrich_hex_cells(frame(spark, rows)).collect()
    assert [r.pickup_hexagon_r9 is None for r in out] == [True, True, False, False]
    assert [r.dropoff_hexagon_r9 is None for r in out] == [False, False, True, False]
    assert all(len(r.dropoff_hexagon_r9) == 15 for r in out if r.dropoff_hexagon_r9)


def test_rankings_date_by_pickup_and_break_ties(spark):
    late = trip(pickup_datetime=dt.datetime(2014, 3, 3, 23, 55), dropoff_datetime=dt.datetime(2014, 3, 4, 0, 10))
    enriched = enrich.enriched_trips(frame(spark, [late]), "2014-03-01", "2014-03-07")
    rows = report.hotspot_report(enriched, 10).collect()
    assert {r.report_date for r in rows} == {dt.date(2014, 3, 3)}
    assert sorted(r.label for r in rows) == ["TOP_10_DROPOFF_HEXAGONS", "TOP_10_PICKUP_HEXAGONS", "TOP_10_ROUTES"]


def test_routes_are_directed(spark):
    a = dict(pickup_longitude=-73.95, pickup_latitude=40.78)
    b = dict(dropoff_longitude=-73.90, dropoff_latitude=40.75)
    ab = trip(**a, **b)
    ba = trip(pickup_longitude=-73.90, pickup_latitude=40.75, dropoff_longitude=-73.95, dropoff_latitude=40.78,
              tip_amount=Decimal("1.00"))
    aa = trip(**a, dropoff_longitude=-73.95, dropoff_latitude=40.78, tip_amount=Decimal("3.00"))
    enriched = enrich.enriched_trips(frame(spark, [ab, ba, aa]))
    assert report.count_routes(enriched).count() == 3


def test_top_n_ties_go_to_earlier_dates_then_cells(spark):
    # eleven equal groups: one trip per day and per point, N = 10
    rows = []
    for d in range(1, 8):
        rows.append(trip(pickup_datetime=dt.datetime(2014, 3, d, 9, 0), pickup_longitude=-73.95))
    for n in range(4):
        rows.append(trip(pickup_datetime=dt.datetime(2014, 3, 1, 9, 0), pickup_longitude=-73.90 + 0.01 * n))
    enriched = enrich.enriched_trips(frame(spark, rows))
    top = report.top_pickup_cells(enriched, 10).collect()
    counts = report.count_pickup_cells(enriched).orderBy("report_date", F.asc_nulls_first("pickup_hexagon_r9"))
    want = [(r.pickup_hexagon_r9, r.report_date) for r in counts.collect()][:10]
    assert sorted((r.pickup_hexagon_r9, r.report_date) for r in top) == sorted(want)


def test_window_ignores_the_session_time_zone(spark):
    rows = [trip(pickup_datetime=dt.datetime(2014, 3, 1, 0, 30)), trip(pickup_datetime=dt.datetime(2014, 3, 7, 23, 30)),
            trip(pickup_datetime=dt.datetime(2014, 2, 28, 23, 30))]
    df = frame(spark, rows)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = window.extract_date_range(df).count()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = window.extract_date_range(df).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ny == tokyo == 2
