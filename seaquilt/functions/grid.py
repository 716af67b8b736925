"""Cell indexing and bounding boxes for the 0.1-degree fishing effort grid."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, pmod, rint

CELLS_PER_DEGREE = 10
MAX_LAT_BIN = 90 * CELLS_PER_DEGREE
MIN_LON_BIN = -180 * CELLS_PER_DEGREE
MAX_LON_BIN = 180 * CELLS_PER_DEGREE - 1
N_COLUMNS = 360 * CELLS_PER_DEGREE


class BoundingBox(NamedTuple):
    """Inclusive bounds in degrees. The box crosses the antimeridian if ``west > east``."""

    west: float
    east: float
    south: float
    north: float

    def contains(self, lon_col: str = "lon", lat_col: str = "lat") -> Column:
        within_west = col(lon_col) >= self.west
        within_east = col(lon_col) <= self.east
        in_lon_range = (
            within_west & within_east
            if self.west <= self.east
            else within_west | within_east
        )
        return in_lon_range & col(lat_col).between(self.south, self.north)


WORLD = BoundingBox(west=-180, east=180, south=-90, north=90)


def to_degrees(bins: Column) -> Column:
    """Return the bin centre. Division gives the nearest double; multiplying by 0.1 may not."""
    return bins / CELLS_PER_DEGREE


def to_bin(degrees_col: str) -> Column:
    return rint(col(degrees_col) * CELLS_PER_DEGREE).cast("long")


def cell_id(north_offset: Column | int = 0, east_offset: Column | int = 0) -> Column:
    """Return the id of the cell at (``lat``, ``lon``), optionally offset by a number of cells.

    Ids are ordered by latitude, then longitude. Longitude wraps at the antimeridian.
    """
    lon_index = pmod(to_bin("lon") + east_offset - MIN_LON_BIN, lit(N_COLUMNS))
    return (to_bin("lat") + north_offset + MAX_LAT_BIN) * N_COLUMNS + lon_index


def one_degree_cell() -> list[Column]:
    """Return ``lat_deg`` and ``lon_deg``, the south-west corner of the enclosing 1-degree cell."""
    return [floor(axis).cast("int").alias(f"{axis}_deg") for axis in ("lat", "lon")]
