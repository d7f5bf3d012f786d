"""Day-partitioned trip tables: full refresh, bounded reads and rewrites.

Tables are stored as Parquet partitioned by ``pickup_date`` (a column of our
own, derived from ``pickup_datetime`` and dropped again from results). Every
replacement publishes a new snapshot (see :mod:`tripwise.sources.snapshots`),
so readers see either all old rows or all new rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.h3 import DEFAULT_RESOLUTION
from tripwise.functions.temporal import DateLike, parse_date, parse_window
from tripwise.operators.cleaning import Rule, apply_rules, clean_trips, default_rules
from tripwise.operators.enrich import add_enrichment
from tripwise.operators.window import DEFAULT_END, DEFAULT_START, extract_date_range
from tripwise.schema import ENRICHED_COLUMNS, PICKUP_DATE, TRIP_COLUMNS
from tripwise.session import table_path
from tripwise.sources import snapshots
from tripwise.sources.tables import read_trips


# Rows per output file: caps file size however large a day gets.
MAX_RECORDS_PER_FILE = 5_000_000


def write_day_partitioned(df: DataFrame, location: str) -> str:
    """Publish ``df`` (without the partition column) as the table's new snapshot."""
    return publish_days(df.withColumn(PICKUP_DATE, F.to_date("pickup_datetime")), location)


def publish_days(df: DataFrame, location: str, replaces: tuple[dt.date, dt.date] | None = None) -> str:
    """Publish rows that carry the partition column.

    Rows are rebalanced by day before the write: adaptive execution joins small days
    in one task and splits large ones, so files follow the data's size and not the
    number of tasks that hold some of a day. ``replaces`` limits the change to a
    range of days (see :func:`snapshots.publish`).
    """
    return snapshots.publish(
        df.hint("rebalance", F.col(PICKUP_DATE)), location, [PICKUP_DATE],
        options={"maxRecordsPerFile": str(MAX_RECORDS_PER_FILE)}, replaces=replaces,
    )


def read_table_rows(spark: SparkSession, location: str) -> DataFrame:
    """All rows of a day-partitioned table, without the partition column."""
    df = snapshots.read_current(spark, location)
    return df.drop(PICKUP_DATE)


def refresh_day_partitioned(
    trips: DataFrame, location: str, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END
) -> DataFrame:
    """Replace the table with exactly the window's trips; a missing table is
    no error and a reversed window leaves an empty, readable table."""
    s, e = parse_window(start, end)
    write_day_partitioned(extract_date_range(trips, s, e), location)
    return read_table_rows(trips.sparkSession, location)


def read_partition_range(spark: SparkSession, location: str, date_from: DateLike | None, date_to: DateLike | None) -> DataFrame:
    """Rows of a table partitioned by date -- raw or enriched trips, or the report --
    whose date lies in [date_from, date_to]; both bounds are required. The bound
    is on the partition column, so only partitions in the range are listed and
    read (``PartitionFilters`` in the plan)."""
    if date_from is None or date_to is None:
        raise ValueError("a partitioned read needs both a lower and an upper pickup date")
    lo, hi = parse_date(date_from), parse_date(date_to)
    df = snapshots.read_current(spark, location)
    (day,) = snapshots.partition_columns(spark, location)
    return df.filter(F.col(day).between(F.lit(lo), F.lit(hi))).drop(PICKUP_DATE)


def rewrite_table_rows(
    spark: SparkSession,
    location: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    rules: list[Rule] | None = None,
) -> DataFrame:
    """Replace the table's rows by the cleaning rules applied to themselves
    (inside the window; no dedup), keeping columns and partitioning."""
    s, e = parse_window(start, end)
    current = read_table_rows(spark, location)
    cleaned = apply_rules(current, default_rules() if rules is None else rules, s, e)
    write_day_partitioned(cleaned.select(*TRIP_COLUMNS), location)
    return read_table_rows(spark, location)


def replace_table_schema(spark: SparkSession, location: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Replace the table under the same location by its enriched version
    (daypart first, the trip columns, both cells), one row per stored row."""
    current = read_table_rows(spark, location)
    wider = add_enrichment(current.select(*TRIP_COLUMNS), resolution)
    write_day_partitioned(wider, location)
    return read_table_rows(spark, location).select(*ENRICHED_COLUMNS)


# --- jobs over the source tables ---------------------------------------------------


def refresh_day_partitioned_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    location = table_path(spark, sf_dir, "refresh_day_partitioned/raw_trips")
    return refresh_day_partitioned(read_trips(spark, sf_dir), location, DEFAULT_START, DEFAULT_END)


def read_partition_range_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loads the whole trip period (2014-02-22 to 2014-03-14), then reads the
    default window back through the bounded reader."""
    location = table_path(spark, sf_dir, "read_partition_range/raw_trips")
    refresh_day_partitioned(read_trips(spark, sf_dir), location, "2014-02-22", "2014-03-14")
    return read_partition_range(spark, location, DEFAULT_START, DEFAULT_END)


def rewrite_table_rows_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    location = table_path(spark, sf_dir, "rewrite_table_rows/raw_trips")
    refresh_day_partitioned(read_trips(spark, sf_dir), location, DEFAULT_START, DEFAULT_END)
    return rewrite_table_rows(spark, location, DEFAULT_START, DEFAULT_END)


def replace_table_schema_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    location = table_path(spark, sf_dir, "replace_table_schema/trips")
    write_day_partitioned(clean_trips(read_trips(spark, sf_dir), DEFAULT_START, DEFAULT_END), location)
    return replace_table_schema(spark, location)


def materialize_overwrite(df: DataFrame, location: str) -> DataFrame:
    """Write a query result as the table at ``location``, replacing what it
    held (atomically, as a new snapshot), and return the stored rows."""
    snapshots.publish(df, location)
    return snapshots.read_current(df.sparkSession, location)


def materialize_overwrite_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores the window's cleaned trips as a table and reads them back."""
    location = table_path(spark, sf_dir, "materialize_overwrite/clean_trips")
    return materialize_overwrite(clean_trips(read_trips(spark, sf_dir), DEFAULT_START, DEFAULT_END), location)


def quarantine_split(
    trips: DataFrame, location: str, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END
) -> DataFrame:
    """Store the window's rows apart by verdict in one pass: rows broken by a
    cleaning rule (with the names of the rules) under ``verdict=rejected``,
    the others under ``verdict=kept``. Returns the stored rejected rows."""
    from tripwise.operators.cleaning import rule_reasons

    s, e = parse_window(start, end)
    rows = extract_date_range(trips, s, e).select(*TRIP_COLUMNS, rule_reasons().alias("reasons"))
    verdict = F.when(F.size("reasons") > 0, F.lit("rejected")).otherwise(F.lit("kept"))
    snapshots.publish(rows.withColumn("verdict", verdict), location, ["verdict"])
    stored = snapshots.read_current(trips.sparkSession, location)
    return stored.filter(F.col("verdict") == "rejected").select(*TRIP_COLUMNS, "reasons")


def quarantine_rejected_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    location = table_path(spark, sf_dir, "quarantine_rejected_trips/trips_by_verdict")
    return quarantine_split(read_trips(spark, sf_dir), location, DEFAULT_START, DEFAULT_END)
