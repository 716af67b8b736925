"""Arrow UDFs for polygon operations that native Spark expressions cannot implement.

An *outline* is an unordered array of directed edges with the interior on their left. Outlines can
be concatenated, so Spark can slice, group and merge them freely. *Valid* coordinates have
counter-clockwise shells and clockwise holes that do not cross. Degrees are treated as planar
coordinates throughout, and only areas are measured on the ellipsoid.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    concat,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from seaquilt.functions.geometry import COORDS
from seaquilt.kernels import shapes as kernels

_ENDS = [StructField(name, DoubleType()) for name in ("x0", "y0", "x1", "y1")]
_OUTLINE = ArrayType(StructType([*_ENDS, StructField("label", LongType())]))
_REGION = (
    StructType()
    .add("coords", COORDS)
    .add("piece_km2", ArrayType(DoubleType()))
    .add("km2", DoubleType())
)
_BANDS = (
    StructType()
    .add("south", DoubleType())
    .add("height", DoubleType())
    .add("starting", ArrayType(_OUTLINE))
    .add("continuing", ArrayType(_OUTLINE))
)

# Search padding in degrees, so that neighbouring edges are not missed due to rounding error.
SEARCH_MARGIN = 1e-9


def even_odd_outline(coords: Column) -> Column:
    """Build an outline from arbitrary, possibly self-intersecting rings using the even-odd rule."""
    return _batched(kernels.even_odd_outline, _OUTLINE)(coords)


def union_outline(outlines: Column) -> Column:
    """Return the outline of the union of several concatenated outlines."""
    return _batched(kernels.union_outline, _OUTLINE)(outlines)


def incremental_union(outlines: Column) -> Column:
    """Union an array of outlines in small batches to avoid intersecting all edges at once."""
    return _batched(kernels.stepwise_union, _OUTLINE)(outlines)


def intersection_outline(outline: Column, other: Column) -> Column:
    """Intersect two outlines. ``other`` only needs its edges in ``outline``'s latitude range."""
    return _batched(kernels.shared_outline, _OUTLINE)(outline, other)


def region(outline: Column) -> Column:
    """Polygonize an outline into valid ``coords``, total ``km2`` and per-polygon ``piece_km2``."""
    return _batched(kernels.polygons, _REGION)(outline)


def polygon_km2(coords: Column) -> Column:
    """Return the area of valid polygon coordinates."""
    return _batched(kernels.polygon_km2, DoubleType())(coords)


def outline_km2(edges: Column) -> Column:
    """Return the edges' contribution to their region's area, additive over any outline split."""
    return _batched(kernels.outline_km2, DoubleType())(edges)


def simplify_coords(coords: Column, tolerance: float) -> Column:
    """Simplify each ring independently with the Douglas-Peucker algorithm."""
    return _batched(kernels.make_simplifier(tolerance), COORDS)(coords)


def build_latitude_index(coords: Column) -> Column:
    """Index the edges of valid coordinates by latitude band for :func:`query_latitude_index`.

    Each edge is labelled with a hash of its coordinates.
    """
    return _batched(kernels.latitude_bands, _BANDS)(coords)


def query_latitude_index(index: Column, bounds: Column) -> Column:
    """Return each edge in the bands overlapping ``bounds`` once, without scanning other bands."""
    n_bands = array_size(index.starting)

    def to_band(latitude: Column) -> Column:
        band = floor((latitude - index.south) / index.height * n_bands)
        return least(greatest(band, lit(0)), n_bands - 1).cast("int")

    first = to_band(bounds.ymin - SEARCH_MARGIN)
    last = to_band(bounds.ymax + SEARCH_MARGIN)
    starting_edges = flatten(F.slice(index.starting, first + 1, last - first + 1))
    return concat(get(index.continuing, first), starting_edges)


def _batched(
    kernel: Callable[..., pa.Array], result: DataType
) -> Callable[..., Column]:
    # The kernels are deterministic, but marking them nondeterministic stops Catalyst from inlining
    # the UDF into each filter on its result, which would evaluate it twice.
    return arrow_udf(kernel, result).asNondeterministic()
