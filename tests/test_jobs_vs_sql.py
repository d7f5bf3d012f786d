"""Jobs whose result SQL can state, checked row for row against DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tripwise.plans import jobs, reference_sql as R
from tripwise.sources import archive, partitioned
from tripwise.streaming import feed

CASES = {
    "extract_date_range": R.EXTRACT_DATE_RANGE_SQL,
    "slice_day": R.SLICE_DAY_SQL,
    "clean_rate_code": R.CLEAN_RATE_CODE_SQL,
    "clean_passenger_count": R.CLEAN_PASSENGER_COUNT_SQL,
    "clean_longitude": R.CLEAN_LONGITUDE_SQL,
    "clean_latitude": R.CLEAN_LATITUDE_SQL,
    "clean_payment_type": R.CLEAN_PAYMENT_TYPE_SQL,
    "clean_trip_type": R.CLEAN_TRIP_TYPE_SQL,
    "clean_zero_distance": R.CLEAN_ZERO_DISTANCE_SQL,
    "delete_in_window": R.DELETE_NEGATIVE_FARES_SQL,
    "dedup_trips": R.DEDUP_TRIPS_SQL,
    "clean_trips": R.CLEAN_TRIPS_SQL,
    "quarantine_rejected_trips": R.QUARANTINE_REJECTED_TRIPS_SQL,
    "rejection_breakdown": R.REJECTION_BREAKDOWN_SQL,
    "daily_trip_summary": R.DAILY_TRIP_SUMMARY_SQL,
    "duplicate_groups": R.DUPLICATE_GROUPS_SQL,
    "code_domain_violations": R.CODE_DOMAIN_VIOLATIONS_SQL,
    "enrich_daypart": R.ENRICH_DAYPART_SQL,
    "geo_distance": R.GEO_DISTANCE_SQL,
    "invalid_point_rows": R.INVALID_POINT_ROWS_SQL,
    "vendor_daily_summary": R.VENDOR_DAILY_SUMMARY_SQL,
    "payment_mix_daily": R.PAYMENT_MIX_DAILY_SQL,
    "trip_duration_histogram": R.TRIP_DURATION_HISTOGRAM_SQL,
    "profile_trip_columns": R.PROFILE_TRIP_COLUMNS_SQL,
    "pickup_date": R.PICKUP_DATE_SQL,
    "truncate_to_day": R.TRUNCATE_TO_DAY_SQL,
    "pickup_hour": R.PICKUP_HOUR_SQL,
    "daily_archive_paths": R.DAILY_ARCHIVE_PATHS_SQL,
    "rate_code_daily_mix": R.RATE_CODE_DAILY_MIX_SQL,
}


# jobs that store their result and return the stored rows
STORED = {
    "refresh_day_partitioned": (partitioned.refresh_day_partitioned_job, R.STORED_WINDOW_SQL),
    "read_partition_range": (partitioned.read_partition_range_job, R.STORED_WINDOW_SQL),
    "rewrite_table_rows": (partitioned.rewrite_table_rows_job, R.REWRITTEN_ROWS_SQL),
    "export_daily_csv": (archive.export_daily_csv_job, R.EXPORTED_DAYS_SQL),
    "stream_dedup_messages": (feed.stream_dedup_messages_job, R.FEED_EARLIEST_COPIES_SQL),
    "stream_late_arrivals": (feed.stream_late_arrivals_job, R.LATE_ARRIVALS_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, con, name):
    assert_same(getattr(jobs, name)(spark, sf001), con, CASES[name])


@pytest.mark.parametrize("name", ["clean_trips", "daily_trip_summary", "rejection_breakdown", "duplicate_groups"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), CASES[name])


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_job_matches_reference_sql(spark, sf001, con, name):
    job, sql = STORED[name]
    assert_same(job(spark, sf001), con, sql)
