"""Readers for the source tables, with explicit schemas where layout matters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.schema import TRIP_COLUMNS


def table_location(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_location(base, name))


def read_trips(spark: SparkSession, base: str) -> DataFrame:
    """Raw trips, 23 columns in source order."""
    return read_table(spark, base, "trips").select(*TRIP_COLUMNS)


def read_trip_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trip_feed")


def read_archive_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "archive_lines")


def read_trip_codes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trip_codes")
