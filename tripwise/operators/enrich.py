"""Add the pickup daypart and the hexagon cells of both trip ends."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripwise.functions.h3 import DEFAULT_RESOLUTION, hex_cell
from tripwise.functions.temporal import DateLike, daypart
from tripwise.operators.cleaning import clean_trips
from tripwise.operators.window import DEFAULT_END, DEFAULT_START, in_window
from tripwise.schema import DAYPART, TRIP_COLUMNS


def cell_column_names(resolution: int = DEFAULT_RESOLUTION) -> tuple[str, str]:
    return f"pickup_hexagon_r{resolution}", f"dropoff_hexagon_r{resolution}"


def enrich_daypart(trips: DataFrame) -> DataFrame:
    """Prefix each trip with the part of day of its pickup hour."""
    return trips.select(daypart("pickup_datetime").alias(DAYPART), *TRIP_COLUMNS)


def hex_cell_columns(resolution: int = DEFAULT_RESOLUTION):
    pickup, dropoff = cell_column_names(resolution)
    return [
        hex_cell("pickup_longitude", "pickup_latitude", resolution).alias(pickup),
        hex_cell("dropoff_longitude", "dropoff_latitude", resolution).alias(dropoff),
    ]


def enrich_hex_cells(trips: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Append the cells of the pickup and dropoff points (NULL for a missing
    or impossible point). Both cells are computed in one Arrow pass."""
    return trips.select(*TRIP_COLUMNS, *hex_cell_columns(resolution))


def add_enrichment(trips: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """The 26-column enriched shape: daypart, the 23 trip columns, two cells."""
    return trips.select(daypart("pickup_datetime").alias(DAYPART), *TRIP_COLUMNS, *hex_cell_columns(resolution))


def enrich_trips(
    trips: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Window rows, uncleaned and with repeats, in the enriched shape."""
    return add_enrichment(trips.filter(in_window(start, end)), resolution)


def enriched_trips(
    trips: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Cleaned, deduplicated window rows in the enriched shape.

    The costly cell lookup runs after cleaning and dedup, on the fewest rows.
    """
    return add_enrichment(clean_trips(trips, start, end), resolution)
