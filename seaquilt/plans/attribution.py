"""Centroid-based attribution of reported site areas to zones, and audits of its failure cases.

The method is fast but approximate: every piece of a site contributes the site's full reported area,
and a centroid may fall on land. See :mod:`seaquilt.plans.coverage` for accurate coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from seaquilt.functions.totals import sum_if_complete
from seaquilt.jobs import job
from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.operators.nearest import nearest_boundary
from seaquilt.operators.spatial_join import PolygonLayer
from seaquilt.plans.protected_areas import PIECE_KEY, compute_site_centroids, read_sites
from seaquilt.plans.zones import REALM_ZONE_KEY, ZONE_KEY, read_realm_zones, read_zones
from seaquilt.session import run_concurrently, materialize

_SHARE_COLUMNS = ("rep_area", "own_share", "zone_share")


def read_centroids(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    points = compute_site_centroids(*read_sites(spark, data_dir))
    return points.select(*PIECE_KEY, "wdpaid", *extra_cols, "rep_area", "lon", "lat")


def read_centroids_and_zones(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> list[DataFrame]:
    """Read and materialize the site centroids and zones concurrently."""
    return run_concurrently(
        spark,
        lambda: materialize(read_centroids(spark, data_dir, *extra_cols)),
        lambda: read_zones(spark, data_dir),
    )


def attribute_to_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Join points to all covering zones, adding per-point and total shares of the zone's area."""
    area = col("eez_ecoregion_area")
    attributed = materialize(
        PolygonLayer(zones.select(*ZONE_KEY, area, "geom")).locate(points)
    )
    totals = attributed.groupBy(*ZONE_KEY).agg(
        sum_if_complete("rep_area").alias("zone_total")
    )
    shares = {
        "own_share": col("rep_area") / area,
        "zone_share": col("zone_total") / area,
    }
    return (
        attributed.join(broadcast_if_small(totals), ZONE_KEY)
        .withColumns(shares)
        .drop("zone_total")
    )


def find_points_outside_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return points that match no zone: on land, on the high seas, or outside every ecoregion."""
    matched = PolygonLayer(zones.select("geom")).locate(
        points.select(*PIECE_KEY, "lon", "lat")
    )
    return points.join(matched, list(PIECE_KEY), "anti")


@job
def coverage_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each site's reported area to the zone that contains its centroid.

    ``zone_share`` is null if any site in the zone has no reported area.
    """
    attributed = attribute_to_zones(*read_centroids_and_zones(spark, data_dir))
    return attributed.select(*PIECE_KEY, *ZONE_KEY, "wdpaid", *_SHARE_COLUMNS)


@job
def realm_coverage_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum reported areas per realm zone by centroid, dropping zones with any missing site area."""
    zones = read_realm_zones(spark, data_dir).select(
        *REALM_ZONE_KEY, "area_km2", "geom"
    )
    return (
        PolygonLayer(zones)
        .locate(read_centroids(spark, data_dir))
        .groupBy(*REALM_ZONE_KEY, "area_km2")
        .agg(
            count("*").alias("n_points"),
            sum_if_complete("rep_area").alias("protected_area"),
        )
        .filter("protected_area IS NOT NULL")
        .withColumn("norm_protected_area", col("protected_area") / col("area_km2"))
    )


@job
def overcoverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites whose individual or combined attributed area exceeds their zone's area."""
    extra_cols = ("wdpa_pid", "orig_name")
    attributed = attribute_to_zones(
        *read_centroids_and_zones(spark, data_dir, *extra_cols)
    )
    return attributed.filter("own_share > 1 OR zone_share > 1").select(
        *PIECE_KEY,
        *ZONE_KEY,
        "wdpaid",
        *extra_cols,
        "eez_ecoregion_area",
        *_SHARE_COLUMNS,
    )


@job
def unassigned_mpas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites left unattributed because no zone covers their centroid."""
    return find_points_outside_zones(*read_centroids_and_zones(spark, data_dir))


@job
def nearest_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each site with an unmatched centroid to the nearest zone, with no distance limit."""
    points, zones = read_centroids_and_zones(spark, data_dir)
    assigned = nearest_boundary(
        find_points_outside_zones(points, zones), zones.select(*ZONE_KEY, "geom")
    )
    return assigned.select(*PIECE_KEY, *ZONE_KEY, "distance_deg")
