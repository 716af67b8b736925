"""Fishing hotspot analysis: vessel counts, effort quantiles and contiguous fishing grounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    percentile_approx,
)

from seaquilt.functions import grid
from seaquilt.functions.periods import day_bitmask
from seaquilt.jobs import job
from seaquilt.operators.components import connected_components
from seaquilt.plans.effort import aggregate_cell_totals
from seaquilt.session import materialize
from seaquilt.sources.effort import read_effort

# HLL sketches with 2**13 registers have a standard error near 1%, and are exact for small counts.
_SKETCH_BITS = 13
# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000
# (north, east) offsets to a cell's forward neighbours. The other four generate their edge to it.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
# Edges are first partitioned by latitude band, so most components resolve within one partition.
_BELT_DEGREES = 5


def find_fishing_grounds(effort: DataFrame, min_days: int) -> DataFrame:
    """Find connected components of cells that were each fished on at least ``min_days`` days.

    Each component is identified by the coordinates of the cell with the lowest ID.
    """
    active = materialize(
        effort.filter("fishing_hours > 0")
        .groupBy("lat", "lon", "year", "month")
        .agg(
            bit_count(day_bitmask()).alias("n_days"),
            F.sum("fishing_hours").alias("hours"),
        )
        .groupBy("lat", "lon")
        .agg(F.sum("n_days").alias("n_days"), F.sum("hours").alias("hours"))
        .filter(col("n_days") >= min_days)
        .withColumn("node", grid.cell_id())
    )
    neighbours = array(
        *(grid.cell_id(north, east) for north, east in _FORWARD_NEIGHBOUR_OFFSETS)
    )
    edges = (
        active.select(
            col("node").alias("origin"), explode(neighbours).alias("node"), "lat"
        )
        .join(active, "node", "semi")
        .repartition(floor(col("lat") / _BELT_DEGREES))
    )
    components = connected_components(edges, "origin", "node")
    return (
        active.join(components, "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            min_by("lat", "node").alias("lat"),
            min_by("lon", "node").alias("lon"),
            count("*").alias("n_cells"),
            F.sum("hours").alias("hours"),
        )
        .select("lat", "lon", "n_cells", "hours")
    )


@job
def fishing_grounds(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    """Cluster adjacent cells that were fished repeatedly into contiguous fishing grounds.

    Cells are adjacent if they share an edge or a corner, including across the antimeridian. Each
    ground is identified by its southernmost cell, breaking ties by taking the westernmost.
    """
    return find_fishing_grounds(read_effort(spark, data_dir), min_days)


@job
def approx_vessel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vessel count per one-degree cell, by year and overall.

    The overall count merges the yearly HyperLogLog sketches, so no row is counted twice.
    """
    yearly_sketches = (
        read_effort(spark, data_dir)
        .filter("mmsi IS NOT NULL")
        .groupBy("year", *grid.one_degree_cell())
        .agg(
            count("*").alias("n_points"),
            hll_sketch_agg("mmsi", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "period", expr("explode(array(CAST(year AS STRING), 'all'))")
        )
        .groupBy("period", "lat_deg", "lon_deg")
        .agg(
            F.sum("n_points").alias("n_points"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_vessels"),
        )
    )


@job
def approx_effort_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (5, 25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate quantiles of yearly hours per fished cell, for map scales and hotspot thresholds."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("total_fishing_hours", probabilities, _RANK_ACCURACY)
    percentile_hours = arrays_zip(lit(list(percentiles)).alias("percentile"), "hours")
    return (
        aggregate_cell_totals(
            read_effort(spark, data_dir).filter("fishing_hours > 0"), "year"
        )
        .groupBy("year")
        .agg(count("*").alias("n_cells"), estimates.alias("hours"))
        .select("year", "n_cells", inline(percentile_hours))
        .select("year", "percentile", "n_cells", "hours")
    )
