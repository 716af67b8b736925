"""Geometries, footprints, centroids and overlaps of marine protected areas.

Some sites are mapped as polygons, and others only as points with a reported area. A *footprint*
is a single repaired part of a polygon site, or a circular buffer around one point of a point site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    every,
    expr,
    lit,
    min_by,
    some,
    struct,
    when,
)

from seaquilt.functions import geometry as G
from seaquilt.functions.projection import EQUAL_AREA, dense_ring_area_km2, reproject
from seaquilt.jobs import job
from seaquilt.operators import features
from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.operators.overlaps import Overlaps
from seaquilt.plans import study
from seaquilt.plans.layers import publish_layer
from seaquilt.session import materialize
from seaquilt.sources.geojson import from_feature_lines, to_feature_lines
from seaquilt.sources.store import ProductStore
from seaquilt.sources.tables import read_layer, read_table

# Composite key that uniquely identifies a footprint or centroid.
PIECE_KEY = ("source", "feature_id", "piece")


def read_sites(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the MPA polygon and point layers."""
    return read_layer(spark, data_dir, "mpa_polygons"), read_layer(
        spark, data_dir, "mpa_points"
    )


def buffer_points(points: DataFrame) -> DataFrame:
    """Buffer each point of the sites with a reported area, and add the measured ``area_km2``."""
    buffers = features.buffer_points(features.explode_points(points), "rep_area").drop(
        "lon", "lat"
    )
    return buffers.withColumn("area_km2", dense_ring_area_km2(col("geom.coords")[0][0]))


def build_footprints(polygons: DataFrame, points: DataFrame) -> DataFrame:
    """Return one valid polygon per row, with its feature attributes and measured ``area_km2``."""
    return _union_site_layers(
        features.repair_and_explode(polygons), buffer_points(points).drop("radius")
    )


def build_footprint_layer(polygons: DataFrame, points: DataFrame) -> DataFrame:
    """Build the footprints and select the columns of the published layer."""
    area = expr("IF(source = 'points', rep_area, area_km2)").alias("mpa_area")
    attributes = "wdpaid", "name", "iso3", "iucn_cat"
    return build_footprints(polygons, points).select(
        *PIECE_KEY, *attributes, area, "geom"
    )


def build_unrepaired_footprints(polygons: DataFrame, points: DataFrame) -> DataFrame:
    """Build the same coverage as :func:`build_footprints`, for callers that accept invalid polygons."""
    return _union_site_layers(polygons, buffer_points(points)).select(
        *PIECE_KEY, "geom"
    )


def compute_piece_centroids(polygons: DataFrame) -> DataFrame:
    return features.to_centroids(features.repair_and_explode(polygons))


def compute_site_centroids(polygons: DataFrame, points: DataFrame) -> DataFrame:
    """Return a centroid, with ``lon`` and ``lat``, per polygon part and point of categorised sites.

    Sites with a null category are included. All output geometries are of kind ``MULTIPOINT``.
    """
    category_filter = col("iucn_cat").isNull() | ~col("iucn_cat").isin(
        *study.UNCATEGORISED
    )
    centroids = _union_site_layers(
        compute_piece_centroids(polygons.filter(category_filter)).drop("geom"),
        features.explode_points(points.filter(category_filter)),
    )
    return centroids.withColumn("geom", G.point(kind="MULTIPOINT"))


def merge_sites(polygons: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per site, with attributes from its first feature, preferring polygons."""
    attributes = ("name", "iso3", "iucn_cat", "status_yr")
    is_point = col("source") == "points"
    presence = (
        when(every(is_point), "points")
        .when(some(is_point), "both")
        .otherwise("polygons")
    )
    sites = (
        _union_site_layers(polygons, points)
        .groupBy("wdpaid")
        .agg(
            presence.alias("presence"),
            count_if(~is_point).alias("n_polygon_features"),
            count_if(is_point).alias("n_point_features"),
            min_by(struct(*attributes), struct(is_point, "feature_id")).alias(
                "details"
            ),
        )
    )
    return sites.select("*", "details.*").drop("details")


def proposed_closures(vertices: DataFrame) -> DataFrame:
    """Return one row per manually entered outline. ``geom`` is null unless it is ``accepted``."""
    outlines = features.assemble_polygons(vertices, "outline_id")
    return outlines.withColumn("accepted", col("geom").isNotNull())


def _union_site_layers(from_polygons: DataFrame, from_points: DataFrame) -> DataFrame:
    return from_polygons.withColumn("source", lit("polygons")).unionByName(
        from_points.withColumn("source", lit("points")), allowMissingColumns=True
    )


@job
def mpa_layer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the polygon and point layers into one table of protected sites."""
    polygons = read_table(spark, data_dir, "mpa_polygons")
    return merge_sites(polygons, read_table(spark, data_dir, "mpa_points"))


@job
def repair_polygons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair invalid site polygons and identify degenerate geometries.

    ``dimension`` is 2 for an area, 1 for a line, 0 for a point and null if there is no geometry.
    """
    geom = col("geom")
    sites = read_layer(spark, data_dir, "mpa_polygons")
    repaired = features.repair_geometries(
        sites.withColumn("dimension", G.degenerate_dimension(geom))
    )
    dimension = when(G.n_polygons(geom) > 0, 2).otherwise(col("dimension"))
    published = publish_layer(
        repaired.withColumn("dimension", dimension), "repaired_mpas", out_dir
    )
    counts = G.n_polygons(geom).alias("n_pieces"), G.n_holes(geom).alias("n_holes")
    return published.select("feature_id", "dimension", *counts, "area_km2")


@job
def boundary_rings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode site polygons into boundary rings, numbered across the whole layer."""
    sites = read_table(spark, data_dir, "mpa_polygons").select("feature_id", "geom")
    published = publish_layer(
        features.explode_rings(sites, "feature_id"), "mpa_boundaries", out_dir
    )
    n_vertices = G.n_vertices(col("geom")).alias("n_vertices")
    return published.select(
        "ring_id", "feature_id", "polygon_no", "ring_no", n_vertices, *G.BOUNDS
    )


@job
def reproject_equal_area(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reproject site polygons from degrees to the cylindrical equal-area projection."""
    geom = col("geom")
    sites = read_table(spark, data_dir, "mpa_polygons")
    reprojected = sites.withColumn("geom", reproject(geom, EQUAL_AREA))
    published = publish_layer(reprojected, "equal_area_mpas", out_dir)
    return published.select(
        "feature_id", G.n_vertices(geom).alias("n_vertices"), *G.BOUNDS
    )


@job
def mpa_piece_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the area and centroid of each polygon part as a point layer.

    Parts are numbered from west to east. The centroid of a concave part may lie outside it.
    """
    centroids = compute_piece_centroids(read_layer(spark, data_dir, "mpa_polygons"))
    published = publish_layer(centroids, "mpa_piece_centroids", out_dir)
    return published.select("feature_id", "piece", "wdpaid", "area_km2", "lon", "lat")


@job
def mpa_centroids(
    spark: SparkSession, data_dir: str, marine_only: bool = False
) -> DataFrame:
    """Combine the polygon centroids and points of all categorised sites into one point layer.

    With ``marine_only``, only sites with a positive reported marine area are included.
    """
    sites = read_sites(spark, data_dir)
    if marine_only:
        sites = tuple(layer.filter("rep_m_area > 0") for layer in sites)
    columns = ("wdpaid", "iucn_cat", "rep_area", "rep_m_area", "area_km2", "lon", "lat")
    return compute_site_centroids(*sites).select(*PIECE_KEY, *columns)


@job
def buffer_area_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the measured area of each point buffer with the site's reported area.

    Buffers match the reported area at the equator but are twice as large at 60 degrees latitude,
    so coverage derived from them can be overstated.
    """
    audit_exprs = "area_km2 AS test_area", "area_km2 - rep_area AS diff"
    buffers = buffer_points(read_layer(spark, data_dir, "mpa_points"))
    return buffers.selectExpr("feature_id", "piece", "rep_area", "radius", *audit_exprs)


@job
def mpa_footprints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all footprints as one layer. Point buffers use reported rather than measured area."""
    layer = build_footprint_layer(*read_sites(spark, data_dir))
    return publish_layer(layer, "mpa_footprints", out_dir).drop("geom", *G.BOUNDS)


@job
def layer_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    product: str | None = None,
) -> DataFrame:
    """Export the footprints, or any layer stored in ``out_dir``, as GeoJSON for GIS tools.

    Returns one row per feature read back from the export, with attributes, vertex count and bounds.
    """
    store = ProductStore(spark, out_dir)
    if product:
        layer = store.read(product).drop(*G.BOUNDS)
    else:
        product = "mpa_footprints"
        layer = build_footprint_layer(*read_sites(spark, data_dir))
    lines = store.publish_text(f"{product}_geojson", to_feature_lines(layer)).read()
    exported = from_feature_lines(lines, layer.drop("geom").schema)
    with_counts = exported.withColumn("n_vertices", G.n_vertices(col("geom")))
    return features.with_bounds(with_counts).drop("geom")


@job
def polygons_from_vertices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build proposed closure polygons from vertex lists, rejecting invalid lists."""
    geom = col("geom")
    outlines = proposed_closures(read_table(spark, data_dir, "outline_vertices"))
    published = publish_layer(outlines, "proposed_closures", out_dir)
    with_counts = published.withColumns(
        {"n_rings": G.n_rings(geom), "n_vertices": G.n_vertices(geom)}
    )
    metrics = ("n_rings", "n_vertices", "area_km2")
    return features.with_area(with_counts).select(
        "outline_id",
        "accepted",
        *(when(col("accepted"), col(m)).alias(m) for m in metrics),
    )


@job
def mpa_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of overlapping site polygons, whose shared area summed coverage double-counts.

    ``share_of_smaller`` is 1 when one feature contains the other. n mutually overlapping features
    produce O(n^2) pairs; :func:`mpa_overlap_groups` summarises them without listing every pair.
    """
    polygons = read_table(spark, data_dir, "mpa_polygons")
    sites = polygons.select("feature_id", "wdpaid")
    return (
        Overlaps(polygons, "feature_id")
        .pairs()
        .join(sites.toDF("feature_a", "site_a"), "feature_a")
        .join(sites.toDF("feature_b", "site_b"), "feature_b")
        .selectExpr(
            "feature_a",
            "feature_b",
            "site_a = site_b AS same_site",
            "shared_km2",
            "try_divide(shared_km2, smaller_km2) AS share_of_smaller",
        )
    )


@job
def mpa_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site polygons that overlap, directly or transitively, into connected components."""
    polygons = read_table(spark, data_dir, "mpa_polygons")
    groups = (
        Overlaps(polygons, "feature_id")
        .groups()
        .withColumnRenamed("feature", "feature_id")
    )
    members = materialize(
        groups.join(polygons.select("feature_id", "wdpaid"), "feature_id")
    )
    sizes = members.groupBy("group_id").agg(
        count("*").alias("n_features"), count_distinct("wdpaid").alias("n_sites")
    )
    return members.join(broadcast_if_small(sizes), "group_id").select(
        "feature_id", *sizes.columns
    )
