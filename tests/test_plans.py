"""Physical plans keep the properties the design relies on."""

from __future__ import annotations

import datetime as dt

import pytest

from tripwise.plans import jobs, stages
from tripwise.sources.tables import read_trips


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_is_pushed_into_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        p = plan(jobs.extract_date_range(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime," in p
    assert "LessThan(pickup_datetime," in p


def test_cleaning_is_one_filter_and_one_shuffle(spark, sf001):
    p = plan(jobs.clean_trips(spark, sf001))
    assert p.count("Exchange hashpartitioning") == 1


def test_top_n_has_no_global_sort(spark, sf001):
    p = plan(jobs.top_pickup_cells(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "Exchange rangepartitioning" not in p


def test_report_is_one_grouping_and_pushes_its_limit(spark, sf001):
    p = plan(jobs.hotspot_report(spark, sf001))
    assert "Expand" in p and "WindowGroupLimit" in p
    assert p.count("Scan parquet") == 1


def test_only_the_largest_counts_of_a_day_join_the_weeks(spark, sf001):
    p = plan(stages.weekly_reports(read_trips(spark, sf001), dt.date(2014, 3, 7), dt.date(2014, 3, 9)))
    # the plan is printed from its end, so what stands below the windows comes before them
    days = p[p.index("Generate explode"):]
    assert "WindowGroupLimit [report_date" in days and "WindowGroupLimit [window_end" not in days


@pytest.mark.parametrize("name", ["enrich_hex_cells", "hotspot_report", "count_routes", "cell_neighbor_counts"])
def test_no_row_at_a_time_python(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in p


def test_cells_are_computed_after_dedup(spark, sf001):
    p = plan(jobs.count_routes(spark, sf001))
    # the Arrow UDF sits above the dedup aggregate, so it sees deduplicated rows
    assert p.index("ArrowEvalPython") < p.rindex("HashAggregate")


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(jobs.code_domain_violations(spark, sf001))
    scan = [line for line in p.splitlines() if "ReadSchema" in line and "rate_code" in line][0]
    assert "pickup_longitude" not in scan and "fare_amount" not in scan
