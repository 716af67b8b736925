"""Sparse rasters, represented as a DataFrame of cell values plus grid metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
)

from seaquilt.functions import grid
from seaquilt.functions.geometry import WGS84

NODATA = -3.4e38


def extent_columns() -> list[Column]:
    """Return aggregates for the size and bounds of the smallest grid covering the cell centres."""
    (south, north), (west, east) = [
        (F.min(grid.to_bin(axis)), F.max(grid.to_bin(axis))) for axis in ("lat", "lon")
    ]
    bounds = {
        "xmin": west - 0.5,
        "ymin": south - 0.5,
        "xmax": east + 0.5,
        "ymax": north + 0.5,
    }
    return [
        (north - south + 1).cast("int").alias("nrows"),
        (east - west + 1).cast("int").alias("ncols"),
        *(grid.to_degrees(bound).alias(name) for name, bound in bounds.items()),
    ]


def summarize_bands(cells: DataFrame, band_col: str, value_col: str) -> DataFrame:
    """Return each band's grid extent, value count and range, nodata value and CRS."""
    return cells.groupBy(band_col).agg(
        *extent_columns(),
        count(value_col).alias("n_values"),
        F.min(value_col).alias("minvalue"),
        F.max(value_col).alias("maxvalue"),
        lit(NODATA).alias("nodatavalue"),
        lit(WGS84).alias("crs"),
    )


@dataclass(frozen=True)
class RasterGrid:
    """A rectangular window of the effort grid, indexed from its northwest corner."""

    nrows: int = 0
    ncols: int = 0
    xmin: float = 0.0
    ymin: float = 0.0
    xmax: float = 0.0
    ymax: float = 0.0
    nodatavalue: float = NODATA
    crs: str = WGS84

    @classmethod
    def spanning(cls, cells: DataFrame) -> RasterGrid:
        extent = cells.agg(*extent_columns()).first()
        return cls(*extent) if extent.nrows else cls()

    def place(self, cells: DataFrame) -> DataFrame:
        """Prepend ``grid_row`` and ``grid_col`` indices computed from ``lat`` and ``lon``."""

        def to_index(degrees: Column) -> Column:
            return floor(degrees * grid.CELLS_PER_DEGREE).cast("int")

        row = to_index(self.ymax - col("lat"))
        column = to_index(col("lon") - self.xmin)
        return cells.select(row.alias("grid_row"), column.alias("grid_col"), "*")

    def band(self, cells: DataFrame, value_col: str) -> DataFrame:
        """Return each grid row as a dense float32 ``values`` array, filling gaps with nodata."""

        def nodata_sql(length: str) -> str:
            return f"array_repeat(CAST({self.nodatavalue}D AS FLOAT), {length})"

        cell = struct("grid_col", col(value_col).cast("float").alias("value"))
        non_null = cells.filter(col(value_col).isNotNull()).select(
            "grid_row", cell.alias("cell")
        )
        all_rows = cells.sparkSession.range(self.nrows).selectExpr(
            "CAST(id AS INT) AS grid_row"
        )
        left_pad = nodata_sql(
            "c.grid_col - coalesce(get(cells, i - 1).grid_col, -1) - 1"
        )
        right_pad = nodata_sql(
            f"{self.ncols} - coalesce(array_max(cells.grid_col), -1) - 1"
        )
        padded_cells = (
            f"flatten(transform(cells, (c, i) -> array_append({left_pad}, c.value)))"
        )
        values_sql = f"concat({padded_cells}, {right_pad})"
        return (
            all_rows.unionByName(non_null, allowMissingColumns=True)
            .groupBy("grid_row")
            .agg(sort_array(collect_list("cell")).alias("cells"))
            .select("grid_row", expr(values_sql).alias("values"))
        )

    def cells(self, band: DataFrame, value_col: str) -> DataFrame:
        """Explode a band into one row per cell, dropping nodata. Inverse of :meth:`band`."""
        north = round(self.ymax * grid.CELLS_PER_DEGREE - 0.5)
        west = round(self.xmin * grid.CELLS_PER_DEGREE + 0.5)
        return (
            band.select("grid_row", posexplode("values").alias("grid_col", value_col))
            .filter(col(value_col) != lit(self.nodatavalue).cast("float"))
            .select(
                "grid_row",
                "grid_col",
                grid.to_degrees(north - col("grid_row")).alias("lat"),
                grid.to_degrees(west + col("grid_col")).alias("lon"),
                col(value_col).cast("double"),
            )
        )
