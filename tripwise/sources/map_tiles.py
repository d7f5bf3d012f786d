"""Enriched trips stored by pickup place, so that a map reads only what it shows.

The table is partitioned by map tile, a square of ``TILE`` degrees. Rows are written in the order of a
Z-curve, which runs through one tile after the other and keeps near places together within each:
Parquet can then skip parts of a tile's files by their least and greatest coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.enrich import enriched_trips
from tripwise.schema import ENRICHED_COLUMNS
from tripwise.session import table_path
from tripwise.sources import snapshots
from tripwise.sources.partitioned import MAX_RECORDS_PER_FILE
from tripwise.sources.tables import read_trips

TILE = 0.02
TILE_COLUMNS = {"tile_x": "pickup_longitude", "tile_y": "pickup_latitude"}
#: Bits of each coordinate in the curve: 9 for the position in the tile, the others for the tile.
_FINE, _BITS = 512, 24


def tile_number(degrees: Column) -> Column:
    """The tile's number along one axis; NULL for a coordinate that is NULL or NaN."""
    return F.when(~F.isnan(degrees), F.floor(degrees / TILE))


def _spread(number: Column) -> Column:
    """Put a zero bit between each two bits."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def curve_position(lon: Column, lat: Column) -> Column:
    """Place along the Z-curve; NULL if either coordinate is NULL or NaN."""
    cell = lambda degrees, least: F.floor((F.when(~F.isnan(degrees), degrees) - least) / TILE * _FINE).bitwiseAND(F.lit((1 << _BITS) - 1))
    return _spread(cell(lon, -180)).bitwiseOR(F.shiftleft(_spread(cell(lat, -180)), 1))


def store_by_place(enriched: DataFrame, location: str) -> None:
    """Replace the table at ``location``. A place with very many trips is split by their times."""
    order = [curve_position(F.col("pickup_longitude"), F.col("pickup_latitude")), F.col("pickup_datetime")]
    rows = enriched.withColumns({tile: tile_number(F.col(c)) for tile, c in TILE_COLUMNS.items()})
    in_files = rows.repartitionByRange(*order).sortWithinPartitions(*TILE_COLUMNS, *order)
    snapshots.publish(in_files, location, list(TILE_COLUMNS), options={"maxRecordsPerFile": str(MAX_RECORDS_PER_FILE)})


def read_map_rectangle(spark: SparkSession, location: str, west: float, south: float, east: float, north: float) -> DataFrame:
    """The stored trips picked up inside a rectangle, edges included. With west beyond east it crosses the 180-degree meridian."""
    lon, lat, x, y = (F.col(c) for c in ("pickup_longitude", "pickup_latitude", *TILE_COLUMNS))

    def inside(value: Column, tile: Column, low: float | None, high: float | None) -> Column:
        found = ~F.isnan(value)
        if low is not None:
            found = found & (value >= low) & (tile >= tile_number(F.lit(float(low))))
        if high is not None:
            found = found & (value <= high) & (tile <= tile_number(F.lit(float(high))))
        return found

    across = inside(lon, x, west, east) if west <= east else inside(lon, x, west, None) | inside(lon, x, None, east)
    return snapshots.read_current(spark, location).filter(across & inside(lat, y, south, north)).select(*ENRICHED_COLUMNS)


def read_map_rectangle_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores the default window's enriched trips by place, then reads a rectangle two kilometres across."""
    location = table_path(spark, sf_dir, "read_map_rectangle/trips")
    store_by_place(enriched_trips(read_trips(spark, sf_dir)), location)
    return read_map_rectangle(spark, location, -73.95, 40.80, -73.93, 40.82)
