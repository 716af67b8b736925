"""Protected-area coverage and gap analysis for species ranges.

A species' *range* is the union of its features, and the protected area is the union of all
footprints, so overlapping or duplicate geometries count once in both layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from seaquilt.jobs import job
from seaquilt.operators.cell_cover import CellCover, rasterize_runs
from seaquilt.operators.dissolve import dissolve
from seaquilt.operators.evaluation import spread
from seaquilt.operators.features import explode_pieces, repair_geometries
from seaquilt.operators.spatial_join import SLIVER_KM2, PolygonLayer, zero_if_sliver
from seaquilt.plans.coverage import read_footprints, with_union_protection
from seaquilt.plans.effort import mean_yearly_hours
from seaquilt.plans.protected_areas import PIECE_KEY
from seaquilt.plans.zones import read_zones
from seaquilt.session import run_concurrently, materialize, small_batches
from seaquilt.sources.effort import read_effort
from seaquilt.sources.tables import read_layer, read_table

_PLACE_COLUMNS = ("ecoregion", "iso3", "realm", "province")
_RANGE_PIECE_KEY = ["species_id", "piece"]


def read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read species ranges, dissolved into one valid geometry per ``species_id``.

    Run overlays on the individual pieces of a range, since they can be very far apart.
    """
    with small_batches(spark):
        return materialize(
            dissolve(read_layer(spark, data_dir, "species_ranges"), ["species_id"])
        )


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all zones and whole ecoregions (null ``iso3``), each with a unique ``place`` id."""
    ecoregions = repair_geometries(
        read_table(spark, data_dir, "ecoregions")
    ).withColumn("iso3", lit(None))
    zones = read_zones(spark, data_dir).select(*_PLACE_COLUMNS, "geom")
    places = zones.unionByName(ecoregions.select(*zones.columns))
    return materialize(places.withColumn("place", monotonically_increasing_id()))


@job
def species_gap_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the protected fraction of each species' range and the fishing effort in the rest.

    ``hours`` sums the mean yearly hours of cells whose centres lie in the range, including the high
    seas. ``unprotected_hours`` counts only centres outside every footprint. Species with zero area
    are kept, with a null ``protected_fraction``.
    """
    footprints, ranges = run_concurrently(
        spark,
        lambda: materialize(
            read_footprints(spark, data_dir).select(*PIECE_KEY, "geom")
        ),
        lambda: read_ranges(spark, data_dir),
    )
    pieces = explode_pieces(ranges).select(*_RANGE_PIECE_KEY, "geom")

    def compute_species_hours() -> DataFrame:
        hours = col("mean_fishing_hours")
        cells = mean_yearly_hours(read_effort(spark, data_dir)).filter(hours > 0)
        tagged_cells = CellCover.of_any(rasterize_runs(footprints), "closed").tag(
            cells, "left"
        )
        by_species = (
            CellCover.of(pieces, ["species_id"]).tag(tagged_cells).groupBy("species_id")
        )
        unprotected_hours = F.sum(when(col("closed").isNull(), hours)).alias(
            "unprotected_hours"
        )
        return materialize(
            by_species.agg(F.sum(hours).alias("hours"), unprotected_hours)
        )

    coverage, species_hours = run_concurrently(
        spark,
        lambda: with_union_protection(footprints, lambda: pieces, _RANGE_PIECE_KEY),
        compute_species_hours,
    )
    protected_area = coverage.groupBy("species_id").agg(
        F.sum("protected_km2").alias("protected_km2")
    )
    return (
        ranges.selectExpr("species_id", "area_km2 AS range_km2")
        .join(protected_area, "species_id", "left")
        .select(
            "species_id", zero_if_sliver("range_km2"), zero_if_sliver("protected_km2")
        )
        .withColumn("protected_fraction", try_divide("protected_km2", "range_km2"))
        .join(species_hours, "species_id", "left")
        .fillna(0.0, ["hours", "unprotected_hours"])
    )


@job
def species_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and protected species for every ecoregion and zone.

    A species is counted if its range overlaps the place by more than a sliver, and is protected if
    footprints cover more than a sliver of that overlap. A null ``iso3`` denotes a whole ecoregion.
    """
    places, ranges = run_concurrently(
        spark,
        lambda: read_places(spark, data_dir),
        lambda: read_ranges(spark, data_dir),
    )

    def clip_ranges_to_places() -> DataFrame:
        pieces = spread(explode_pieces(ranges), *_RANGE_PIECE_KEY)
        return materialize(
            PolygonLayer(places.select("place", "geom"), 16.0).clip(pieces)
        )

    footprints = read_footprints(spark, data_dir)
    counts = (
        with_union_protection(
            footprints, clip_ranges_to_places, ["place", *_RANGE_PIECE_KEY]
        )
        .groupBy("place", "species_id")
        .agg((F.sum("protected_km2") > SLIVER_KM2).alias("protected"))
        .groupBy("place")
        .agg(count("*").alias("n_species"), count_if("protected").alias("n_protected"))
    )
    return (
        places.join(counts, "place", "left")
        .select(*_PLACE_COLUMNS, "n_species", "n_protected")
        .fillna(0)
        .withColumn("protected_share", try_divide("n_protected", "n_species"))
    )
