"""Protected area coverage per zone, computed by spatial overlay of footprints and zones."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    greatest,
    grouping_id,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from seaquilt.functions import geometry as G
from seaquilt.functions.projection import latitude_band_km2
from seaquilt.jobs import job
from seaquilt.operators.cell_cover import pack_runs, rasterize_runs, strip_masks
from seaquilt.operators.dissolve import dissolve
from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.operators.features import explode_pieces
from seaquilt.operators.spatial_join import PolygonLayer, zero_if_sliver
from seaquilt.operators.tiled_union import TiledUnion
from seaquilt.plans import study
from seaquilt.plans.layers import publish_layer
from seaquilt.plans.protected_areas import (
    PIECE_KEY,
    build_footprints,
    read_sites,
    build_unrepaired_footprints,
)
from seaquilt.plans.zones import ZONE_KEY, dissolve_zones_by_ecoregion, read_zones
from seaquilt.session import run_concurrently, materialize, small_batches
from seaquilt.sources.tables import read_layer


def read_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_footprints(*read_sites(spark, data_dir))


def read_footprints_and_zones(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: read_footprints(spark, data_dir),
        lambda: read_zones(spark, data_dir),
    )


def clip_to_zones(
    shapes: DataFrame, zones: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Clip each footprint to every zone it overlaps, regardless of the footprint's country."""
    zone_layer = PolygonLayer(zones.select(*ZONE_KEY, "geom"))
    return zone_layer.clip(shapes.select(*keep, "area_km2", "geom"))


def with_summed_protection(zones: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add each zone's footprint count and total footprint area in km2 (null area if it has none).

    Overlapping footprints are counted separately, so the ``percent_protected`` ratio may exceed 1.
    """
    with small_batches(shapes.sparkSession):
        protection = materialize(
            clip_to_zones(shapes, zones)
            .groupBy(*ZONE_KEY)
            .agg(
                count("*").alias("n_footprints"),
                F.sum("area_km2").alias("total_protected"),
            )
        )
    return zones.join(protection, ZONE_KEY, "left").withColumns(
        {
            "n_footprints": zeroifnull("n_footprints"),
            "percent_protected": col("total_protected") / col("eez_ecoregion_area"),
        }
    )


def with_union_protection(
    shapes: DataFrame, build_areas: Callable[[], DataFrame], key: Sequence[str]
) -> DataFrame:
    """Return the areas with ``protected_km2``, their overlap with the union of all footprints.

    ``build_areas`` runs concurrently with the footprint union.
    """

    def prepare_areas() -> tuple[DataFrame, PolygonLayer]:
        areas = build_areas()
        return areas, PolygonLayer(areas.select(*key, "geom"))

    spark = shapes.sparkSession
    with small_batches(spark):
        union, (areas, layer) = run_concurrently(
            spark, lambda: TiledUnion(shapes), prepare_areas
        )
        coverage = union.area_within(layer, "protected_km2")
    return areas.join(coverage, list(key), "left").fillna(0.0, "protected_km2")


def _sample_runs(
    polygons: DataFrame, key_cols: Sequence[str], per_degree: int
) -> DataFrame:
    return rasterize_runs(
        polygons.select(*key_cols, "geom"), per_degree, shift=0.5, half_open=True
    )


def rasterize_protected_points(shapes: DataFrame, per_degree: int) -> DataFrame:
    """Rasterize footprints onto a fine point grid, stored as ``protected`` bitmasks.

    A bitwise OR removes overlaps before the shuffle, so sites need no repair, clipping or union.
    """
    masks = pack_runs(_sample_runs(shapes, PIECE_KEY, per_degree), [])
    return broadcast_if_small(masks.withColumnRenamed("mask", "protected"))


def estimate_zone_protection(
    masks: DataFrame, zones: DataFrame, per_degree: int
) -> DataFrame:
    """Estimate each zone's protected fraction from :func:`rasterize_protected_points` bitmasks.

    A zone's runs never overlap, so the join can drop unprotected water before any aggregation.
    """
    n_points = bit_count(col("mask").bitwiseAND(col("protected")))
    point_km2 = (
        latitude_band_km2(col("row") / per_degree, (col("row") + 1) / per_degree)
        / per_degree
    )
    coverage = (
        strip_masks(_sample_runs(zones, ZONE_KEY, per_degree), ZONE_KEY)
        .join(masks, ["row", "strip"])
        .groupBy(*ZONE_KEY)
        .agg(F.sum(n_points * point_km2).alias("km2"))
    )
    fraction = least(zeroifnull("km2") / col("eez_ecoregion_area"), lit(1.0))
    estimates = zones.join(coverage, ZONE_KEY, "left")
    return estimates.select(*ZONE_KEY, fraction.alias("approx_fraction"))


@job
def polygon_overlay_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clip every footprint to each zone that it overlaps."""
    shapes, zones = read_footprints_and_zones(spark, data_dir)
    clipped = clip_to_zones(shapes, zones, keep=[*PIECE_KEY, "wdpaid"]).select(
        *PIECE_KEY,
        *ZONE_KEY,
        "wdpaid",
        col("area_km2").alias("cropped_mpa_area"),
        "geom",
    )
    with small_batches(spark):
        return publish_layer(clipped, "clipped_footprints", out_dir).drop(
            "geom", *G.BOUNDS
        )


@job
def coverage_by_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the clipped footprint areas per zone without removing overlaps."""
    shapes, zones = read_footprints_and_zones(spark, data_dir)
    zones = zones.select(*ZONE_KEY, "eez_ecoregion_area", "geom")
    return with_summed_protection(zones, shapes).drop("geom")


@job
def coverage_by_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's protected fraction, counting overlaps once."""
    shapes = read_footprints(spark, data_dir)
    zones = with_union_protection(shapes, lambda: read_zones(spark, data_dir), ZONE_KEY)
    fraction_expr = "protected_km2 / eez_ecoregion_area AS protected_fraction"
    return zones.selectExpr(
        *ZONE_KEY, "eez_ecoregion_area", "protected_km2", fraction_expr
    )


@job
def approx_zone_coverage(
    spark: SparkSession, data_dir: str, per_degree: int = 100
) -> DataFrame:
    """Estimate each zone's protected fraction by sampling a grid (about 1 km by default)."""
    shapes = build_unrepaired_footprints(*read_sites(spark, data_dir))
    masks, zones = run_concurrently(
        spark,
        lambda: rasterize_protected_points(shapes, per_degree),
        lambda: read_zones(spark, data_dir),
    )
    return estimate_zone_protection(masks, zones, per_degree)


@job
def cumulative_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative protected area by ecoregion and year. Undated sites count as year 0."""
    shapes, zones = read_footprints_and_zones(spark, data_dir)
    with small_batches(spark):
        yearly_additions = materialize(
            clip_to_zones(shapes, zones, keep=["status_yr"])
            .groupBy("ecoregion", greatest("status_yr", lit(0)).alias("year"))
            .agg(F.sum("area_km2").alias("added_km2"))
        )
    ecoregions = zones.groupBy("ecoregion", "realm", "province").agg(
        F.sum("eez_ecoregion_area").alias("km2")
    )
    running_total = F.sum("added_km2").over(
        Window.partitionBy("ecoregion").orderBy("year")
    )
    return yearly_additions.join(ecoregions, "ecoregion").select(
        "ecoregion",
        "year",
        "realm",
        "province",
        "added_km2",
        running_total.alias("cumulative_km2"),
        (running_total / col("km2")).alias("cumulative_fraction"),
    )


@job
def protection_gaps(
    spark: SparkSession, data_dir: str, target: float = study.PROTECTION_TARGET
) -> DataFrame:
    """Compare coverage and shortfall from the target across countries that share an ecoregion.

    Excludes disputed waters, then any ecoregion left with only one country.
    """
    ecoregion_window = Window.partitionBy("ecoregion")
    shortfall = col("eez_ecoregion_area") * target - col("protected_km2")
    return (
        coverage_by_union(spark, data_dir)
        .filter(col("iso3") != study.NO_COUNTRY)
        .select(
            "ecoregion",
            "iso3",
            count("*").over(ecoregion_window).alias("n_countries"),
            "protected_fraction",
            F.max("protected_fraction").over(ecoregion_window).alias("best_fraction"),
            F.min("protected_fraction").over(ecoregion_window).alias("worst_fraction"),
            greatest(shortfall, lit(0.0)).alias("shortfall_km2"),
        )
        .filter("n_countries > 1")
    )


@job
def protection_by_region(
    spark: SparkSession, data_dir: str, target: float = study.PROTECTION_TARGET
) -> DataFrame:
    """Roll up the protected fraction of national waters by ecoregion, province, realm and world.

    The shortfall is summed over ecoregions, so a surplus in one cannot offset a deficit in another.
    """
    ecoregion_coverage = with_union_protection(
        read_footprints(spark, data_dir),
        lambda: dissolve_zones_by_ecoregion(read_zones(spark, data_dir)),
        ["ecoregion"],
    )
    area = col("area_km2")
    protected = col("protected_km2")
    levels = lit(["ecoregion", "province", "realm", "world"])
    return ecoregion_coverage.rollup("realm", "province", "ecoregion").agg(
        levels[bit_count(grouping_id())].alias("level"),
        F.sum(area).alias("sea_km2"),
        F.sum(protected).alias("protected_km2"),
        (F.sum(protected) / F.sum(area)).alias("protected_fraction"),
        F.sum(greatest(area * target - protected, lit(0.0))).alias("shortfall_km2"),
    )


@job
def mpa_land_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the land area and land fraction of each site with a polygon boundary.

    Parcels are dissolved per site and countries into one land layer, so overlaps count once.
    ``land_share`` is null for sites with zero area.
    """

    def read_dissolved(table: str, keys: Sequence[str]) -> DataFrame:
        return dissolve(read_layer(spark, data_dir, table), keys)

    sites, land = run_concurrently(
        spark,
        lambda: materialize(read_dissolved("mpa_polygons", ["wdpaid"])),
        lambda: PolygonLayer(
            explode_pieces(read_dissolved("world_countries", [])).select("geom")
        ),
    )
    land_by_site = land.clip(explode_pieces(sites)).groupBy("wdpaid")
    return (
        sites.join(
            land_by_site.agg(F.sum("area_km2").alias("land_km2")), "wdpaid", "left"
        )
        .select("wdpaid", zero_if_sliver("area_km2"), zero_if_sliver("land_km2"))
        .withColumn("land_share", try_divide("land_km2", "area_km2"))
    )
