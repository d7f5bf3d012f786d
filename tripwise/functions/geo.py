"""Point validity and great-circle distance as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def coordinate_is_bad(value: str | Column, limit: float) -> Column:
    """TRUE for a non-NULL coordinate that is NaN or beyond +-limit."""
    v = _c(value)
    return v.isNotNull() & (F.isnan(v) | (F.abs(v) > F.lit(limit)))


def point_is_valid(lon: str | Column, lat: str | Column) -> Column:
    """TRUE when both coordinates are present and describe a place on Earth."""
    x, y = _c(lon), _c(lat)
    return (
        x.isNotNull()
        & y.isNotNull()
        & ~F.isnan(x)
        & ~F.isnan(y)
        & (F.abs(x) <= F.lit(180.0))
        & (F.abs(y) <= F.lit(90.0))
    )


def geo_point(lon: str | Column, lat: str | Column, strict: bool = True) -> Column:
    """A (lon, lat) point struct, longitude first. NULL in gives NULL; an
    impossible coordinate raises when ``strict`` and gives NULL otherwise."""
    x, y = _c(lon), _c(lat)
    present = x.isNotNull() & y.isNotNull()
    point = F.struct(x.alias("lon"), y.alias("lat"))
    if strict:
        return F.when(
            present,
            F.when(point_is_valid(x, y), point).otherwise(
                F.raise_error(F.concat(F.lit("impossible point: "), x.cast("string"), F.lit(", "), y.cast("string")))
            ),
        )
    return F.when(point_is_valid(x, y), point)


def haversine_m(
    lon1: str | Column, lat1: str | Column, lon2: str | Column, lat2: str | Column, radius: float = EARTH_RADIUS_M
) -> Column:
    """Great-circle distance in metres; NULL unless both points are valid.

    Haversine keeps identical points at exactly 0, unlike the spherical law of
    cosines, and the ``asin`` argument is clamped only after NULLs are ruled out.
    """
    x1, y1, x2, y2 = (_c(c) for c in (lon1, lat1, lon2, lat2))
    p1 = F.radians(y1)
    p2 = F.radians(y2)
    dphi = F.radians(y2 - y1)
    dlmb = F.radians(x2 - x1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    dist = F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
    return F.when(point_is_valid(x1, y1) & point_is_valid(x2, y2), dist)


def trip_distance_m(radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance between a trip's pickup and dropoff points."""
    return haversine_m("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", radius)
