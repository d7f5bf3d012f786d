"""Properties of cleaning, counting and ranking on generated trips (the rows
are made up for the test), and independence from partitioning."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripwise.operators import cleaning, enrich, report
from tripwise.plans import jobs
from tripwise.schema import TRIP_SCHEMA

codes = st.one_of(st.none(), st.sampled_from([0, 1, 2, 3, 6, 7, 99]))
coord_lon = st.one_of(st.none(), st.just(0.0), st.just(-0.0), st.sampled_from([-73.95, -73.90, -73.85]))
coord_lat = st.one_of(st.none(), st.just(0.0), st.sampled_from([40.70, 40.75, 40.80]))
moment = st.builds(
    lambda d, h: dt.datetime(2014, 2, 27) + dt.timedelta(days=d, hours=h),
    st.integers(0, 11), st.integers(0, 23),
)

trip_rows = st.builds(
    lambda vendor, pick, rate, plon, plat, dlon, dlat, pax, pay, ttype, tip: (
        vendor, pick, pick + dt.timedelta(minutes=15), "N", rate, plon, plat, dlon, dlat, pax,
        Decimal("2.50"), Decimal("10.00"), None, None, tip, None, None, Decimal("12.00"), pay,
        None, None, ttype, None,
    ),
    st.sampled_from(["1", "2", " 2"]), moment, codes, coord_lon, coord_lat, coord_lon, coord_lat,
    st.one_of(st.none(), st.integers(-1, 3)), codes, st.one_of(st.none(), st.sampled_from([1, 2, 3])),
    st.sampled_from([Decimal("0.00"), Decimal("1.00")]),
)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trip_rows, min_size=1, max_size=25).map(lambda r: r + r[:3]))
def test_rules_commute_are_idempotent_and_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    rules = cleaning.default_rules()
    forward = cleaning.apply_rules(df, rules)
    backward = df
    for r in reversed(rules):
        backward = cleaning.delete_in_window(backward, r.test)
    assert _same(forward, backward)
    assert _same(cleaning.apply_rules(forward, rules), forward)
    cleaned = cleaning.clean_trips(df)
    assert _same(cleaning.clean_trips(cleaned), cleaned)
    enriched = enrich.add_enrichment(cleaned)
    n = enriched.count()
    for counts in (report.count_pickup_cells(enriched), report.count_dropoff_cells(enriched),
                   report.count_routes(enriched)):
        assert (counts.groupBy().sum("hit_count").first()[0] or 0) == n
    summary = cleaning.daily_trip_summary(df).collect()
    assert all(r.raw_rows == r.rejected_rows + r.duplicate_rows + r.kept_rows for r in summary)
    assert sum(r.kept_rows for r in summary) == cleaned.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = jobs.hotspot_report(spark, sf001).collect()
        ones = jobs.daily_trip_summary(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = jobs.hotspot_report(spark, sf001).collect()
        manys = jobs.daily_trip_summary(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter(map(tuple, one)) == Counter(map(tuple, many))
    assert Counter(map(tuple, ones)) == Counter(map(tuple, manys))
