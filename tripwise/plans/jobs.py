"""Runnable jobs: each takes a session and the folder holding the source
tables, applies the operators with their default parameters (window
2014-03-01 to 2014-03-07, N = 10, resolution 9) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls; the operators
themselves live in :mod:`tripwise.operators` and take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.geo import coordinate_is_bad, trip_distance_m
from tripwise.functions.h3 import DEFAULT_RESOLUTION, cell_center, cell_parent, cell_ring, hex_cell
from tripwise.operators import analytics, cleaning, enrich, report, window
from tripwise.schema import DROPOFF_CELL, PICKUP_CELL, REPORT_DATE, TRIP_COLUMNS
from tripwise.sources.tables import read_trip_codes, read_trips

START, END = window.DEFAULT_START, window.DEFAULT_END


def _enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich.enriched_trips(read_trips(spark, sf_dir), START, END)


def _cleaned(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_trips(read_trips(spark, sf_dir), START, END)


# --- extraction and cleaning -------------------------------------------------


def extract_date_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    return window.extract_date_range(read_trips(spark, sf_dir), START, END)


def slice_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return window.slice_day(read_trips(spark, sf_dir), START)


def clean_rate_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_rule(read_trips(spark, sf_dir), "rate_code", START, END)


def clean_passenger_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_rule(read_trips(spark, sf_dir), "passenger_count", START, END)


def clean_longitude(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_rule(read_trips(spark, sf_dir), "longitude", START, END)


def clean_latitude(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_rule(read_trips(spark, sf_dir), "latitude", START, END)


def clean_payment_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_rule(read_trips(spark, sf_dir), "payment_type", START, END)


def clean_trip_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_rule(read_trips(spark, sf_dir), "trip_type", START, END)


def clean_zero_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_rule(read_trips(spark, sf_dir), "zero_distance", START, END)


def delete_in_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Example condition: trips whose fare is negative (refunds)."""
    return cleaning.delete_in_window(read_trips(spark, sf_dir), F.col("fare_amount") < 0, START, END)


def dedup_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.dedup_trips(read_trips(spark, sf_dir), START, END)


def clean_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _cleaned(spark, sf_dir)


def quarantine_rejected_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.quarantine_rejected_trips(read_trips(spark, sf_dir), START, END)


def rejection_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.rejection_breakdown(read_trips(spark, sf_dir), START, END)


def daily_trip_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.daily_trip_summary(read_trips(spark, sf_dir), START, END)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.duplicate_groups(read_trips(spark, sf_dir), START, END)


def profile_trip_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.profile_trip_columns(read_trips(spark, sf_dir))


def code_domain_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.code_domain_violations(read_trips(spark, sf_dir), read_trip_codes(spark, sf_dir))


# --- enrichment ----------------------------------------------------------------


def enrich_daypart(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich.enrich_daypart(read_trips(spark, sf_dir))


def enrich_hex_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich.enrich_hex_cells(read_trips(spark, sf_dir))


def enrich_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich.enrich_trips(read_trips(spark, sf_dir), START, END)


def geo_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_trips(spark, sf_dir).select(*TRIP_COLUMNS, trip_distance_m().alias("distance_m"))


def invalid_point_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows with a NaN or out-of-range coordinate, tagged by which end."""
    bad_pickup = coordinate_is_bad("pickup_longitude", 180.0) | coordinate_is_bad("pickup_latitude", 90.0)
    bad_dropoff = coordinate_is_bad("dropoff_longitude", 180.0) | coordinate_is_bad("dropoff_latitude", 90.0)
    bad_end = (
        F.when(bad_pickup & bad_dropoff, F.lit("both"))
        .when(bad_pickup, F.lit("pickup"))
        .when(bad_dropoff, F.lit("dropoff"))
    )
    return read_trips(spark, sf_dir).select(*TRIP_COLUMNS, bad_end.alias("bad_end")).filter(F.col("bad_end").isNotNull())


def hex_index_points(spark: SparkSession, sf_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Cell of every distinct pickup point; -0.0 and 0.0 are one point.

    The distinct runs before the cell lookup, so each point is indexed once.
    """
    lon = F.col("pickup_longitude") + F.lit(0.0)
    lat = F.col("pickup_latitude") + F.lit(0.0)
    points = (
        read_trips(spark, sf_dir)
        .filter(F.col("pickup_longitude").isNotNull() & F.col("pickup_latitude").isNotNull())
        .select(lon.alias("pickup_longitude"), lat.alias("pickup_latitude"))
        .distinct()
    )
    return points.select(
        "pickup_longitude",
        "pickup_latitude",
        F.lit(resolution).cast("int").alias("resolution"),
        hex_cell("pickup_longitude", "pickup_latitude", resolution).alias("cell"),
    )


def hex_parent_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        _enriched(spark, sf_dir)
        .groupBy(cell_parent(PICKUP_CELL, 7).alias("parent_cell"), F.to_date("pickup_datetime").alias(REPORT_DATE))
        .agg(F.count(F.lit(1)).alias("hit_count"))
    )


def cell_neighbor_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Own and ring counts per (pickup cell, day), in one aggregation.

    Each (cell, day) count is emitted once as its own count and once to each
    of its six neighbours as ring count (an explode of the small daily-count
    table, not of trips); one grouped sum then gives both, and cells that only
    appear as neighbours are dropped.
    """
    daily = (
        _enriched(spark, sf_dir)
        .filter(F.col(PICKUP_CELL).isNotNull())
        .groupBy(PICKUP_CELL, F.to_date("pickup_datetime").alias(REPORT_DATE))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    mine = F.struct(F.col(PICKUP_CELL).alias("cell"), F.col("n").alias("own"), F.lit(0).cast("long").alias("ring"))
    sent = F.transform(cell_ring(PICKUP_CELL), lambda c: F.struct(c.alias("cell"), F.lit(0).cast("long").alias("own"),
                                                                  F.col("n").alias("ring")))
    parts = daily.select(REPORT_DATE, F.explode(F.concat(F.array(mine), sent)).alias("e"))
    return (
        parts.groupBy(F.col("e.cell").alias(PICKUP_CELL), REPORT_DATE)
        .agg(F.sum("e.own").cast("long").alias("own_count"), F.sum("e.ring").cast("long").alias("ring_count"))
        .filter(F.col("own_count") > 0)
    )


# --- counts and rankings -------------------------------------------------------


def count_pickup_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return report.count_pickup_cells(_enriched(spark, sf_dir))


def count_dropoff_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return report.count_dropoff_cells(_enriched(spark, sf_dir))


def count_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return report.count_routes(_enriched(spark, sf_dir))


def top_pickup_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return report.top_pickup_cells(_enriched(spark, sf_dir))


def top_dropoff_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return report.top_dropoff_cells(_enriched(spark, sf_dir))


def top_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return report.top_routes(_enriched(spark, sf_dir))


def hotspot_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return report.hotspot_report(_enriched(spark, sf_dir))


def report_cell_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = report.hotspot_report(_enriched(spark, sf_dir))
    cells = (
        rows.select(F.explode(F.array(PICKUP_CELL, DROPOFF_CELL)).alias("cell"))
        .filter(F.col("cell").isNotNull())
        .distinct()
    )
    return cells.select("cell", cell_center("cell").alias("c")).select(
        "cell", F.col("c.lat").alias("center_latitude"), F.col("c.lng").alias("center_longitude")
    )


def top_cells_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.top_cells_per_day(report.count_pickup_cells(_enriched(spark, sf_dir)))


def top_destinations_per_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.top_destinations_per_origin(_enriched(spark, sf_dir))


def daypart_cell_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.daypart_cell_counts(_enriched(spark, sf_dir))


def hourly_pickup_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.hourly_pickup_counts(_enriched(spark, sf_dir))


def cell_flow_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.cell_flow_balance(_enriched(spark, sf_dir))


def route_pair_symmetry(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.route_pair_symmetry(_enriched(spark, sf_dir))


def rolling_cell_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.rolling_cell_counts(_enriched(spark, sf_dir))


def busiest_hour_per_cell(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.busiest_hour_per_cell(_enriched(spark, sf_dir))


def cell_activity_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.cell_activity_days(_enriched(spark, sf_dir))


def same_cell_route_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.same_cell_route_share(_enriched(spark, sf_dir))


def daypart_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.daypart_daily_counts(_enriched(spark, sf_dir))


def route_fare_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.route_fare_summary(_enriched(spark, sf_dir))


def cross_midnight_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.cross_midnight_trips(_enriched(spark, sf_dir))


def vendor_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.vendor_daily_summary(_cleaned(spark, sf_dir))


def payment_mix_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.payment_mix_daily(_cleaned(spark, sf_dir), read_trip_codes(spark, sf_dir))


def trip_duration_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.trip_duration_histogram(_cleaned(spark, sf_dir))


# --- column functions applied to the whole trips table ---------------------------


def pickup_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every trip with the calendar date of its pickup (no time zone)."""
    from tripwise.functions.temporal import pickup_date as day

    return read_trips(spark, sf_dir).select(*TRIP_COLUMNS, day("pickup_datetime").alias("pickup_date"))


def truncate_to_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every trip with the midnight of its pickup day (the partition key)."""
    from tripwise.functions.temporal import truncate_to_day as midnight

    return read_trips(spark, sf_dir).select(*TRIP_COLUMNS, midnight("pickup_datetime").alias("pickup_day_start"))


def pickup_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every trip with the hour of day (0-23) of its pickup."""
    from tripwise.functions.temporal import pickup_hour as hour

    return read_trips(spark, sf_dir).select(*TRIP_COLUMNS, hour("pickup_datetime").alias("pickup_hour"))


def geo_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every trip with its two end points as (lon, lat) structs; a missing or
    impossible coordinate gives a NULL point (the strict form raises)."""
    from tripwise.functions.geo import geo_point as point

    return read_trips(spark, sf_dir).select(
        *TRIP_COLUMNS,
        point("pickup_longitude", "pickup_latitude", strict=False).alias("pickup_point"),
        point("dropoff_longitude", "dropoff_latitude", strict=False).alias("dropoff_point"),
    )


def conflicting_trip_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned trips of the window that are stored in several versions."""
    return cleaning.conflicting_trip_records(_cleaned(spark, sf_dir))


def fare_total_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned trips of the window whose total differs from the sum of its parts."""
    return cleaning.fare_total_mismatches(_cleaned(spark, sf_dir))


def daily_archive_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each day of the window, empty days included, with the zero-padded path
    parts of its archive location and the number of raw trips it holds."""
    s, e = window.parse_window(START, END)
    days = spark.range(1).select(
        F.explode(F.when(F.lit(s) <= F.lit(e), F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY")))).alias("archive_date")
    )
    counts = (
        window.extract_date_range(read_trips(spark, sf_dir), s, e)
        .groupBy(F.to_date("pickup_datetime").alias("archive_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return days.join(counts, "archive_date", "left").select(
        "archive_date",
        F.date_format("archive_date", "yyyy").alias("year"),
        F.date_format("archive_date", "MM").alias("month"),
        F.date_format("archive_date", "dd").alias("day"),
        F.concat_ws("/", F.date_format("archive_date", "yyyy"), F.date_format("archive_date", "MM"),
                    F.date_format("archive_date", "dd")).alias("archive_path"),
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
    )


# --- further reports over the given tables --------------------------------------


def rate_code_daily_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.rate_code_daily_mix(_cleaned(spark, sf_dir), read_trip_codes(spark, sf_dir))


def route_travel_time_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.route_travel_time_percentiles(_enriched(spark, sf_dir))


def feed_correction_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    from tripwise.sources.tables import read_trip_feed

    return analytics.feed_correction_lag(read_trip_feed(spark, sf_dir))


def tip_rate_by_daypart_and_cell(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.tip_rate_by_daypart_and_cell(_enriched(spark, sf_dir))
