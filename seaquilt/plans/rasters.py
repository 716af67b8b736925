"""Georeferenced rasters of fishing effort for a single year."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from seaquilt.jobs import job
from seaquilt.operators.raster import RasterGrid, summarize_bands
from seaquilt.plans import study
from seaquilt.plans.effort import aggregate_cell_totals
from seaquilt.session import materialize
from seaquilt.sources.effort import read_effort
from seaquilt.sources.store import Product, ProductStore


def publish_raster(
    cells: DataFrame, value_col: str, name: str, store: ProductStore
) -> DataFrame:
    """Publish a dense band with its grid metadata, and return the cells with their grid indices."""
    cells = materialize(cells)
    grid = RasterGrid.spanning(cells)
    indexed_cells = grid.place(cells)
    store.publish_table(
        name, grid.band(indexed_cells, value_col), grid=asdict(grid), band=value_col
    )
    return indexed_cells


def raster_cells(product: Product) -> DataFrame:
    """Read the cells of a stored raster, excluding nodata cells."""
    return RasterGrid(**product.notes["grid"]).cells(
        product.read(), product.notes["band"]
    )


def publish_annual_raster(
    effort: DataFrame, year: int, store: ProductStore
) -> DataFrame:
    cells = aggregate_cell_totals(effort.filter(col("year") == year))
    return publish_raster(cells, "total_fishing_hours", "annual_effort_raster", store)


def monthly_means(effort: DataFrame, year: int, whole_year: bool = False) -> DataFrame:
    """Compute each cell's total and mean monthly fishing hours for a year.

    The mean is over the months with non-null hours, or all twelve if ``whole_year`` is set.
    """
    total = F.sum("total_fishing_hours")
    n_months = count("total_fishing_hours")
    return (
        aggregate_cell_totals(effort.filter(col("year") == year), "month")
        .groupBy("lat", "lon")
        .agg(
            total.alias("total_fishing_hours"),
            n_months.alias("n_months"),
            try_divide(total, lit(12) if whole_year else n_months).alias(
                "mean_fishing_hours"
            ),
        )
    )


@job
def annual_effort_raster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = study.LAST_YEAR,
) -> DataFrame:
    """Publish one year's fishing hours as a global raster.

    The grid spans the bounding box of the year's cells, with row 0 in the north. The stored band is
    dense, while the returned DataFrame contains only the cells present in the input.
    """
    return publish_annual_raster(
        read_effort(spark, data_dir), year, ProductStore(spark, out_dir)
    )


@job
def monthly_mean_raster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = study.LAST_YEAR,
    whole_year: bool = False,
) -> DataFrame:
    """Publish one year's mean monthly fishing hours on the same grid as the annual raster."""
    means = monthly_means(read_effort(spark, data_dir), year, whole_year)
    cells = means.drop("total_fishing_hours")
    store = ProductStore(spark, out_dir)
    return publish_raster(cells, "mean_fishing_hours", "monthly_mean_raster", store)


@job
def raster_summary(
    spark: SparkSession, data_dir: str, year: int = study.LAST_YEAR
) -> DataFrame:
    """Summarise the size, extent and value range of a year's total and monthly mean rasters."""
    stack_expr = (
        "stack(2, 'total', total_fishing_hours, 'monthly_mean', mean_fishing_hours)"
    )
    cells = monthly_means(read_effort(spark, data_dir), year)
    band_values = cells.selectExpr("lat", "lon", f"{stack_expr} AS (raster, value)")
    return summarize_bands(band_values, "raster", "value")
