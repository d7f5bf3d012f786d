"""H3 hexagon cells as Spark columns.

Point-to-cell indexing runs in executors as an Arrow-batched pandas UDF over
the NumPy implementation in :mod:`tripwise.functions.h3core`; every other cell
operation that is plain bit arithmetic (resolution, parent) stays JVM-side.

Cell ids travel as ``bigint`` inside a plan and as 15 lowercase hexadecimal
characters in outputs.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

import tripwise
from tripwise.functions import h3core

# Executors need the grid code but may not have this package installed:
# pickle its functions by value so each UDF carries the code it runs.
cloudpickle.register_pickle_by_value(tripwise)

DEFAULT_RESOLUTION = 9


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


@functools.lru_cache(maxsize=None)
def _latlng_to_cell_udf(resolution: int):
    if not 0 <= resolution <= 15:
        raise ValueError(f"resolution must be 0..15, got {resolution}")

    @F.pandas_udf(T.LongType())
    def latlng_to_cell(lon: pd.Series, lat: pd.Series) -> pd.Series:
        ids = h3core.latlng_to_cell(lat.to_numpy(dtype="float64", na_value=np.nan),
                                    lon.to_numpy(dtype="float64", na_value=np.nan), resolution)
        return pd.Series(pd.array(ids, dtype="Int64")).mask(ids == 0)

    return latlng_to_cell


def hex_cell_id(lon: str | Column, lat: str | Column, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """H3 cell id (bigint) of the point (lon, lat); NULL when either
    coordinate is NULL or the point is impossible."""
    return _latlng_to_cell_udf(int(resolution))(_c(lon), _c(lat))


def cell_to_string(cell_id: str | Column) -> Column:
    """15 lowercase hexadecimal characters of a cell id."""
    return F.lower(F.hex(_c(cell_id)))


def string_to_cell(cell: str | Column) -> Column:
    """Cell id (bigint) from its hexadecimal text."""
    return F.conv(_c(cell), 16, 10).cast("long")


def hex_cell(lon: str | Column, lat: str | Column, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """H3 cell of the point (lon, lat) as 15 lowercase hex characters."""
    return cell_to_string(hex_cell_id(lon, lat, resolution))


def cell_resolution(cell: str | Column) -> Column:
    """Resolution field of a cell given as hex text."""
    return F.shiftright(string_to_cell(cell), 52).bitwiseAND(F.lit(0xF)).cast("int")


def cell_parent(cell: str | Column, parent_resolution: int) -> Column:
    """Ancestor of a cell (hex text) at a coarser resolution, JVM-side:
    set the resolution field and mark the finer digits unused."""
    if not 0 <= parent_resolution <= 15:
        raise ValueError(f"resolution must be 0..15, got {parent_resolution}")
    h = string_to_cell(cell)
    res_mask = 0xF << 52
    unused = (1 << (3 * (15 - parent_resolution))) - 1
    parent = h.bitwiseAND(F.lit(~res_mask)).bitwiseOR(F.lit(parent_resolution << 52)).bitwiseOR(F.lit(unused))
    return F.when(cell_resolution(cell) >= parent_resolution, cell_to_string(parent))


@F.pandas_udf(T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())]))
def _cell_center_udf(cells: pd.Series) -> pd.DataFrame:
    ids = h3core.string_to_cell(cells.fillna("").tolist())
    lat = np.full(len(ids), np.nan)
    lng = np.full(len(ids), np.nan)
    ok = ids != 0
    if ok.any():
        res = h3core.get_resolution(ids[ok])
        out_lat = np.empty(res.shape)
        out_lng = np.empty(res.shape)
        for r in np.unique(res):
            m = res == r
            out_lat[m], out_lng[m] = h3core.cell_to_latlng(ids[ok][m])
        lat[ok], lng[ok] = out_lat, out_lng
    return pd.DataFrame({"lat": lat, "lng": lng})


def cell_center(cell: str | Column) -> Column:
    """Centre of a cell (hex text) as struct<lat double, lng double>, degrees."""
    return _cell_center_udf(_c(cell))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _neighbors_udf(cells: pd.Series) -> pd.Series:
    ids = cells.to_numpy()
    res = h3core.get_resolution(ids)
    rings = np.zeros((len(ids), 6), dtype=np.int64)
    for r in np.unique(res):
        rings[res == r] = h3core.cell_neighbors(ids[res == r])
    return pd.Series(list(rings))


def cell_ring(cell: str | Column) -> Column:
    """Cells at grid distance exactly one (six, or five around a pentagon), in
    the order of their ids; NULL for no cell."""
    own = string_to_cell(cell)
    # Ids need all their bits, which pandas loses in a column with NULLs.
    near = F.filter(_neighbors_udf(F.coalesce(own, F.lit(0))), lambda n: (n != 0) & (n != own))
    return F.when(own.isNotNull(), F.transform(F.array_sort(F.array_distinct(near)), cell_to_string))
