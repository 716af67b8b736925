"""Operators over feature tables: DataFrames with attributes and one ``geom`` column."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    cos,
    count,
    count_if,
    every,
    expr,
    get,
    lit,
    posexplode,
    radians,
    some,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from seaquilt.functions import geometry as G
from seaquilt.functions import shapes
from seaquilt.functions.grid import WORLD
from seaquilt.functions.totals import sum_or_zero
from seaquilt.operators.ordering import total_before

KM_PER_DEGREE = 111.32


def with_area(features: DataFrame) -> DataFrame:
    """Add ``area_km2`` using the even-odd rule, or 0 if there is no area. ``geom`` is unchanged."""
    signed_area = shapes.outline_km2(shapes.even_odd_outline(col("geom.coords")))
    return features.withColumn("area_km2", F.abs(signed_area))


def with_region(features: DataFrame, outline: Column) -> DataFrame:
    """Polygonize an outline into a valid ``geom``, and add ``area_km2`` and ``piece_km2``."""
    region = col("_region")
    columns = {
        "geom": G.make_polygon_geometry(region.coords),
        "area_km2": region.km2,
        "piece_km2": region.piece_km2,
    }
    polygonized = features.withColumn("_region", shapes.region(outline))
    return polygonized.withColumns(columns).drop("_region")


def repair_geometries(features: DataFrame) -> DataFrame:
    """Rebuild each geometry as valid polygons using the even-odd rule, and add ``area_km2``.

    Self-intersecting rings (bow-ties) are split, and spikes and degenerate rings are removed. A
    geometry with no area becomes empty.
    """
    return _with_repaired_region(features).drop("piece_km2")


def repair_and_explode(features: DataFrame) -> DataFrame:
    """Repair geometries and return one row per connected polygon; see :func:`explode_pieces`."""
    return explode_pieces(_with_repaired_region(features))


def _with_repaired_region(features: DataFrame) -> DataFrame:
    return with_region(features, shapes.even_odd_outline(col("geom.coords")))


def explode_pieces(regions: DataFrame) -> DataFrame:
    """Explode :func:`with_region` output to one row per polygon, with ``piece`` and ``area_km2``."""
    pieces = arrays_zip(
        col("geom.coords").alias("rings"), col("piece_km2").alias("km2")
    )
    attributes = regions.drop("geom", "area_km2", "piece_km2").columns
    return regions.select(
        *attributes, posexplode(pieces).alias("_index", "_piece")
    ).select(
        *attributes,
        (col("_index") + 1).alias("piece"),
        col("_piece.km2").alias("area_km2"),
        G.geometry("POLYGON", array("_piece.rings")).alias("geom"),
    )


def explode_points(features: DataFrame) -> DataFrame:
    """Return one row per point, replacing ``geom`` with a ``piece`` number, ``lon`` and ``lat``."""
    attributes = features.drop("geom").columns
    points = posexplode(G.vertices(col("geom"))).alias("_index", "_point")
    return features.select(*attributes, points).select(
        *attributes,
        (col("_index") + 1).alias("piece"),
        col("_point.x").alias("lon"),
        col("_point.y").alias("lat"),
    )


def to_centroids(polygons: DataFrame, decimals: int = 6) -> DataFrame:
    """Replace valid polygons with their planar centroids, also added as ``lon`` and ``lat``."""
    coord_cols = {
        "lon": F.round("_centre.x", decimals),
        "lat": F.round("_centre.y", decimals),
    }
    centroids = polygons.withColumn("_centre", G.centroid(col("geom"))).withColumns(
        coord_cols
    )
    return centroids.withColumn("geom", G.point()).drop("_centre")


def buffer_points(points: DataFrame, area_km2_col: str) -> DataFrame:
    """Buffer each point that has a positive area into a circle, and add its ``radius`` in degrees.

    The radius corrects for degrees of longitude shrinking with latitude but applies to both axes,
    so circles are oversized towards the poles. Circles that would reach a pole are dropped.
    """
    lon, lat = col("lon"), col("lat")
    radius = sqrt(col(area_km2_col) / math.pi) / (cos(radians(lat)) * KM_PER_DEGREE)
    return (
        points.filter(col(area_km2_col) > 0)
        .withColumn("radius", radius)
        .filter(F.abs(lat) + F.abs("radius") < 90)
        .withColumn("geom", G.geometry("POLYGON", G.circle(lon, lat, col("radius"))))
    )


def simplify(features: DataFrame, tolerance: float) -> DataFrame:
    """Simplify every ring and drop degenerate ones. Dropping a shell also drops its holes."""

    def has_enough_vertices(ring: Column) -> Column:
        return array_size(ring) >= 4

    polygons = F.filter(
        "_thinned", lambda polygon: has_enough_vertices(get(polygon, 0))
    )
    coords = transform(polygons, lambda polygon: F.filter(polygon, has_enough_vertices))
    simplified = features.withColumn(
        "_thinned", shapes.simplify_coords(col("geom.coords"), tolerance)
    )
    return simplified.withColumn("geom", G.make_polygon_geometry(coords)).drop(
        "_thinned"
    )


def explode_rings(features: DataFrame, key: str) -> DataFrame:
    """Return one linestring per stored ring, with zero-based ``polygon_no`` and ``ring_no``.

    ``ring_id`` is a one-based sequence across the whole table, ordered by the unique ``key``.
    """
    attributes = features.drop("geom").columns
    ring_counts = features.select(key, G.n_rings(col("geom")).alias("n"))
    offsets = total_before(ring_counts, [key], col("n"), "_before").drop("n")
    rings = expr(
        """flatten(transform(geom.coords, (polygon, i) -> transform(polygon, (ring, j) ->
            struct(i AS polygon_no, j AS ring_no, ring AS path))))"""
    )
    line = G.geometry("LINESTRING", G.ring_to_coords(col("_ring.path")), col("crs"))
    return (
        features.join(offsets, key)
        .select(
            *attributes,
            "_before",
            "geom.crs",
            posexplode(rings).alias("_index", "_ring"),
        )
        .select(
            (col("_before") + col("_index") + 1).alias("ring_id"),
            *attributes,
            "_ring.polygon_no",
            "_ring.ring_no",
            line.alias("geom"),
        )
    )


def fill_rings(lines: DataFrame) -> DataFrame:
    """Convert each linestring from :func:`explode_rings` to the valid polygon it encloses."""
    return repair_geometries(
        lines.withColumn("geom", G.make_polygon_geometry(col("geom.coords")))
    )


def assemble_polygons(vertices: DataFrame, key: str) -> DataFrame:
    """Build one polygon per ``key`` from rows of ``ring_no``, ``seq``, ``lon`` and ``lat``.

    Rings are closed where needed. ``geom`` is null if there is no ring 0, if a coordinate is null
    or out of bounds, or if a ring has fewer than three distinct points.
    """
    indexed_vertex = struct("seq", G.vertex(col("lon"), col("lat")).alias("place"))
    rings = vertices.groupBy(key, "ring_no").agg(
        sort_array(collect_set(indexed_vertex)).place.alias("path"),
        every(coalesce(WORLD.contains(), lit(False))).alias("on_globe"),
    )
    first_vertex = get("path", 0)
    other_vertices = array_remove("path", first_vertex)
    has_three_points = (
        array_size(array_remove(other_vertices, get(other_vertices, 0))) > 0
    )
    ring = struct("ring_no", G.closed(col("path")).alias("path"))
    is_valid = every(col("on_globe") & has_three_points) & some(col("ring_no") == 0)
    polygon = G.geometry("POLYGON", array(sort_array(collect_list(ring)).path))
    return rings.groupBy(key).agg(when(is_valid, polygon).alias("geom"))


def with_bounds(features: DataFrame) -> DataFrame:
    """Add ``xmin``, ``ymin``, ``xmax`` and ``ymax`` to enable data skipping on stored layers."""
    with_bbox = features.withColumn("_box", G.envelope(col("geom")))
    return with_bbox.select(*features.columns, "_box.*")


def describe_layer(features: DataFrame) -> DataFrame:
    """Return a one-row summary of a layer's size and extent, as stored."""
    geom = col("geom")
    return with_bounds(features).agg(
        count("*").alias("n_rows"),
        lit(len(features.columns)).alias("n_columns"),
        count_if(G.n_vertices(geom) == 0).alias("n_empty"),
        sum_or_zero(G.n_rings(geom)).alias("n_rings"),
        sum_or_zero(G.n_vertices(geom)).alias("n_vertices"),
        *(F.min(bound).alias(bound) for bound in ("xmin", "ymin")),
        *(F.max(bound).alias(bound) for bound in ("xmax", "ymax")),
    )
