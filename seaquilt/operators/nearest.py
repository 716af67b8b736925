"""An exact nearest-boundary join with no maximum search radius."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    lit,
    sequence,
    struct,
)

from seaquilt.functions import geometry as G
from seaquilt.operators.box_join import TILE_KEYS, box_join
from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.session import materialize

# Distances that differ by no more than this many degrees are a tie.
TIE_TOLERANCE_DEGREES = 1e-9

_PATCH_DEGREES = 0.25
_EDGES_PER_SEGMENT = 16
_PATH_BYTES = 40 * _EDGES_PER_SEGMENT
# At the coarsest size, a tile and its neighbours cover the whole globe.
_TILE_SIZES = (1, 2, 4, 8, 16, 32, 64, 128, 256)


def nearest_boundary(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each point (``lon``, ``lat``) to the nearest polygon boundary by planar distance.

    Adds ``distance_deg`` and the polygon's non-geometry columns, whose sort order breaks ties. The
    added columns are null if there are no polygons. The search runs once per patch (a small grid
    cell) that contains points, and each point is then compared only with its patch's candidates.
    """
    keys = polygons.drop("geom").columns
    x, y = col("lon"), col("lat")
    patch = G.square(
        floor(x / _PATCH_DEGREES), floor(y / _PATCH_DEGREES), _PATCH_DEGREES
    )
    points = materialize(points)
    distinct_points = points.select(x, y, patch.alias("_patch")).distinct()
    candidates = _find_candidate_segments(
        distinct_points.select("_patch").distinct(), materialize(_stretches(polygons))
    )

    min_distance = F.min("_distance").over(Window.partitionBy(x, y))
    nearest = (
        distinct_points.join(
            broadcast_if_small(
                candidates.select("_patch", *keys, "_path"), _PATH_BYTES
            ),
            "_patch",
        )
        .select(x, y, *keys, explode(G.ring_edges(col("_path"))).alias("_edge"))
        .groupBy(x, y, *keys)
        .agg(F.min(G.distance_to_edge(x, y, col("_edge"))).alias("_distance"))
        .withColumn("distance_deg", min_distance)
        .filter(col("_distance") <= col("distance_deg") + TIE_TOLERANCE_DEGREES)
        .groupBy(x, y)
        .agg(F.min(struct(*keys, "distance_deg")).alias("_best"))
        .select(x, y, "_best.*")
    )
    return points.join(broadcast_if_small(nearest), ["lon", "lat"], "left").select(
        *points.columns, *keys, "distance_deg"
    )


def _stretches(polygons: DataFrame) -> DataFrame:
    """Split polygon boundaries into short segments, each with its bounding box."""
    keys = polygons.drop("geom").columns
    segments_sql = f"""transform(sequence(1, size(_ring) - 1, {_EDGES_PER_SEGMENT}),
        first -> slice(_ring, first, {_EDGES_PER_SEGMENT + 1}))"""
    return (
        polygons.select(*keys, explode(G.rings(col("geom"))).alias("_ring"))
        .select(*keys, explode(expr(segments_sql)).alias("_path"))
        .withColumn("_path_box", G.bounding_box(col("_path")))
    )


def _find_candidate_segments(patches: DataFrame, segments: DataFrame) -> DataFrame:
    """For each patch, find the segments that could be nearest to some point in it."""
    patch, bbox = col("_patch"), col("_path_box")
    bbox_distance = hypot(
        greatest(bbox.xmin - patch.xmax, patch.xmin - bbox.xmax, lit(0.0)),
        greatest(bbox.ymin - patch.ymax, patch.ymin - bbox.ymax, lit(0.0)),
    )
    search_bbox = G.expand_bounds(patch, col("_reach"))
    search_areas = _with_search_radius(patches, segments).withColumn(
        "_area", search_bbox
    )
    refined_radius = F.min(_reach(patch, col("_path")[0])).over(
        Window.partitionBy("_patch")
    )
    return (
        box_join(search_areas, "_area", segments, "_path_box", _TILE_SIZES[1:6:2])
        .filter(bbox_distance <= col("_reach"))
        .withColumn("_reach", refined_radius)
        .filter(bbox_distance <= col("_reach"))
    )


def _with_search_radius(patches: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute an upper bound on the distance from each patch to its nearest boundary.

    Picks one representative boundary vertex per tile at each tile size, then joins each patch to
    the vertices of its own and neighbouring tiles.
    """
    tile_sizes = explode(lit(list(_TILE_SIZES))).alias("_side")
    tile_vertices = (
        segments.select(col("_path")[0].alias("_vertex"), tile_sizes)
        .selectExpr(
            "*",
            "floor(_vertex.x / _side) AS _column",
            "floor(_vertex.y / _side) AS _row",
        )
        .groupBy(*TILE_KEYS)
        .agg(F.min("_vertex").alias("_vertex"))
    )

    def explode_neighbour_indices(coordinate: str) -> Column:
        tile_index = floor(col(coordinate) / col("_side"))
        return explode(sequence(tile_index - 1, tile_index + 1))

    return (
        patches.select("_patch", tile_sizes)
        .withColumn("_column", explode_neighbour_indices("_patch.xmin"))
        .withColumn("_row", explode_neighbour_indices("_patch.ymin"))
        .join(tile_vertices, list(TILE_KEYS))
        .groupBy("_patch")
        .agg(F.min(_reach(col("_patch"), col("_vertex"))).alias("_reach"))
    )


def _reach(bbox: Column, vertex: Column) -> Column:
    """Return the distance from a vertex to the farthest corner of a box, plus a margin for ties."""
    dx = greatest(vertex.x - bbox.xmin, bbox.xmax - vertex.x)
    dy = greatest(vertex.y - bbox.ymin, bbox.ymax - vertex.y)
    return hypot(dx, dy) + 2 * TIE_TOLERANCE_DEGREES
