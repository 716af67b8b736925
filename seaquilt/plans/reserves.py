"""Site selection for new protected areas.

A square grid divides the national waters of each ecoregion into *planning units*. A unit's benefit
is its unprotected area, and its cost is the fishing effort that protecting it would displace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    first,
    floor,
    hypot,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from seaquilt.functions import geometry as G
from seaquilt.functions import shapes
from seaquilt.jobs import job
from seaquilt.operators.cell_cover import CellCover, rasterize_runs
from seaquilt.operators.evaluation import spread
from seaquilt.operators.features import explode_pieces
from seaquilt.operators.spatial_join import SLIVER_KM2, PolygonLayer
from seaquilt.plans import study
from seaquilt.plans.coverage import read_footprints, with_union_protection
from seaquilt.plans.effort import mean_yearly_hours
from seaquilt.plans.layers import publish_layer
from seaquilt.plans.protected_areas import PIECE_KEY
from seaquilt.plans.zones import (
    dissolve_zones_by_ecoregion,
    read_zones,
    build_zone_cover,
)
from seaquilt.session import run_concurrently, materialize
from seaquilt.sources.effort import read_effort

UNIT_KEY = ["ecoregion", "south", "west"]


def build_planning_units(waters: DataFrame, unit_degrees: float) -> DataFrame:
    """Split each ecoregion's waters on a square grid, keyed by each square's south-west corner."""
    box = col("box")

    def explode_grid_indices(low: Column, high: Column) -> Column:
        return explode(sequence(floor(low / unit_degrees), floor(high / unit_degrees)))

    squares = (
        explode_pieces(waters)
        .select(G.envelope(col("geom")).alias("box"))
        .withColumn("column", explode_grid_indices(box.xmin, box.xmax))
        .select("column", explode_grid_indices(box.ymin, box.ymax).alias("row"))
        .transform(spread, "column", "row")
        .distinct()
        .withColumn("box", G.square(col("column"), col("row"), unit_degrees))
        .withColumn("geom", G.make_polygon_geometry(G.rectangle(box)))
        .select(box.ymin.alias("south"), box.xmin.alias("west"), "geom")
        .withColumn("area_km2", shapes.polygon_km2(col("geom.coords")))
    )
    return PolygonLayer(waters.select("ecoregion", "geom")).clip(squares)


def compute_unprotected_hours(
    waters: DataFrame, footprints: DataFrame, cells: DataFrame, unit_degrees: float
) -> DataFrame:
    """Sum mean yearly hours per unit over the cells not covered by any footprint."""
    protected_cover = CellCover.of_any(rasterize_runs(footprints), "closed")
    indices = {
        "south": floor(col("lat") / unit_degrees),
        "west": floor(col("lon") / unit_degrees),
    }
    return (
        build_zone_cover(waters, ["ecoregion"], half_open=True)
        .tag(protected_cover.tag(cells, "left").filter("closed IS NULL"))
        .groupBy(
            "ecoregion",
            *((idx * unit_degrees).alias(name) for name, idx in indices.items()),
        )
        .agg(F.sum("mean_fishing_hours").alias("displaced_hours"))
    )


def compute_unit_metrics(
    waters: DataFrame, footprints: DataFrame, cells: DataFrame, unit_degrees: float
) -> DataFrame:
    """Return every unit with its ``area_km2``, ``protected_km2`` and ``displaced_hours``."""

    def build_units() -> DataFrame:
        return materialize(build_planning_units(waters, unit_degrees))

    units, displaced_hours = run_concurrently(
        waters.sparkSession,
        lambda: with_union_protection(footprints, build_units, UNIT_KEY),
        lambda: materialize(
            compute_unprotected_hours(waters, footprints, cells, unit_degrees)
        ),
    )
    return units.join(displaced_hours, UNIT_KEY, "left").fillna(0.0, "displaced_hours")


def rank_units(units: DataFrame) -> DataFrame:
    """Return the units with unprotected area, adding ``added_km2`` and a ``rank`` per ecoregion.

    Units with the fewest displaced hours per km2 rank first. Ties go to units that extend an
    existing reserve, then to those nearest a seed unit, to keep the selection contiguous.
    """
    added_km2 = col("added_km2")
    sort_keys = [col("displaced_hours") / added_km2, desc(col("protected_km2") > 0)]
    seed = first(struct("south", "west")).over(
        _ecoregion_window().orderBy(
            *sort_keys, desc(F.round(added_km2)), "south", "west"
        )
    )
    distance = hypot(col("south") - col("seed.south"), col("west") - col("seed.west"))
    rank = row_number().over(
        _ecoregion_window().orderBy(*sort_keys, distance, "south", "west")
    )
    return (
        units.withColumn("added_km2", col("area_km2") - col("protected_km2"))
        .filter(added_km2 > SLIVER_KM2)
        .withColumn("seed", seed)
        .withColumn("rank", rank)
        .drop("seed")
    )


def select_units(units: DataFrame, target: float) -> DataFrame:
    """Greedily select units in rank order for each ecoregion below the target.

    The greedy pass stops just short of the target and is optimal for the area it adds. The
    remaining gap is filled by the cheapest single unit that covers it, with ties broken by the
    smallest overshoot.
    """
    added_km2 = col("added_km2")
    sea_km2 = col("sea_km2")
    totals = {
        "sea_km2": F.sum("area_km2").over(_ecoregion_window()),
        "before_km2": F.sum("protected_km2").over(_ecoregion_window()),
    }
    cumulative_km2 = F.sum(added_km2).over(_ecoregion_window().orderBy("rank"))
    needed_km2 = target * sea_km2 - col("before_km2")
    below_target = col("so_far") < needed_km2
    gap_km2 = needed_km2 - zeroifnull(
        F.max(when(below_target, col("so_far"))).over(_ecoregion_window())
    )
    candidate = when(
        ~below_target & (added_km2 >= col("gap")),
        struct("displaced_hours", added_km2, "rank"),
    )
    return (
        rank_units(units.withColumns(totals).filter(needed_km2 > 0))
        .withColumn("so_far", cumulative_km2)
        .withColumn("gap", gap_km2)
        .withColumn("closer", F.min(candidate).over(_ecoregion_window()))
        .filter(below_target | (col("rank") == col("closer.rank")))
        .withColumn("pick", row_number().over(_ecoregion_window().orderBy("rank")))
        .withColumn("fraction_before", col("before_km2") / sea_km2)
        .withColumn("fraction_after", (col("before_km2") + cumulative_km2) / sea_km2)
        .drop("before_km2", "rank", "so_far", "gap", "closer")
    )


def _ecoregion_window() -> WindowSpec:
    """Return a window partitioned by ecoregion. The planning grid bounds the partition size."""
    return Window.partitionBy("ecoregion")


@job
def reserve_network_design(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: float = study.PROTECTION_TARGET,
    unit_degrees: float = 0.5,
) -> DataFrame:
    """Propose reserves that bring every ecoregion to the target while displacing the least fishing.

    Returns one row per selected unit, with ``pick`` giving the selection order. ``fraction_before``
    is the share of the ecoregion's national waters currently protected, and ``fraction_after`` is
    the cumulative share once this unit is added.
    """
    footprints, waters = run_concurrently(
        spark,
        lambda: materialize(
            read_footprints(spark, data_dir).select(*PIECE_KEY, "geom")
        ),
        lambda: dissolve_zones_by_ecoregion(read_zones(spark, data_dir)),
    )
    cells = mean_yearly_hours(read_effort(spark, data_dir))
    selected = select_units(
        compute_unit_metrics(waters, footprints, cells, unit_degrees), target
    )
    metrics = (
        "added_km2",
        "displaced_hours",
        "sea_km2",
        "fraction_before",
        "fraction_after",
    )
    return publish_layer(selected, "proposed_reserves", out_dir).select(
        *UNIT_KEY, "pick", *metrics
    )
