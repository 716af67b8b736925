"""Point-in-polygon and overlay joins against a layer of large polygons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    exists,
    expr,
    monotonically_increasing_id,
    when,
)

from seaquilt.functions import geometry as G
from seaquilt.functions import shapes
from seaquilt.kernels.edges import TOLERANCE
from seaquilt.operators.box_join import box_join
from seaquilt.operators.evaluation import (
    salted_join,
    materialize_and_check_size,
    with_columns_once,
)
from seaquilt.session import materialize

# Shapes that overlap by at most one square metre are treated as only touching.
SLIVER_KM2 = 1e-6

_BYTES_PER_VERTEX = 128
_BYTES_PER_TILE = 192


class PolygonLayer:
    """A layer of valid polygons, prepared once for reuse across spatial joins.

    Candidate pairs come from a tile join on bounding boxes only. Each pair then selects just the
    edges in its latitude range, so a detailed coastline is never copied to the many small shapes
    along it. All layer columns except ``geom`` are included in the results.
    """

    def __init__(self, polygons: DataFrame, tile_degrees: float = 4.0):
        geom = col("geom")
        self.attributes = polygons.drop("geom").columns
        self._tile_degrees = tile_degrees
        prepared = polygons.filter(G.n_polygons(geom) > 0).select(
            *self.attributes,
            monotonically_increasing_id().alias("_polygon"),
            G.envelope(geom).alias("_polygon_box"),
            G.n_vertices(geom).cast("long").alias("_n_vertices"),
            geom.coords.alias("_coords"),
        )
        tile_bytes = self._tile_bytes(col("_polygon_box"))
        row_bytes = col("_n_vertices") * _BYTES_PER_VERTEX + tile_bytes
        materialized, self._is_small = materialize_and_check_size(prepared, row_bytes)
        # The index is twice the size of the coordinates and cheap to build, so it is not stored.
        lat_index = shapes.build_latitude_index(col("_coords"))
        self._polygons = materialized.withColumn("_bands", lat_index).drop("_coords")
        boxes = materialized.select("_polygon", "_polygon_box")
        self._has_few_tiles = True
        if not self._is_small:
            boxes, self._has_few_tiles = materialize_and_check_size(boxes, tile_bytes)
        self._boxes = boxes.hint("broadcast" if self._has_few_tiles else "merge")

    def locate(self, points: DataFrame, half_open: bool = False) -> DataFrame:
        """Join each point (``lon``, ``lat``) to every polygon that covers it, boundary included.

        If ``half_open``, a point on a shared border matches only the polygon north or east of it.
        """
        x, y = col("lon"), col("lat")
        covered = G.contains_point(col("_edges"), x, y)
        if not half_open:
            covered |= exists(
                "_edges", lambda edge: G.distance_to_edge(x, y, edge) <= TOLERANCE
            )
        with_bbox = points.withColumn(
            "_box", G.expand_bounds(G.box(x, y, x, y), TOLERANCE)
        )
        candidates = self._with_bands(self.partners(with_bbox))
        return _with_candidate_edges(candidates).filter(covered).drop("_box", "_edges")

    def clip(self, polygons: DataFrame) -> DataFrame:
        """Intersect ``polygons`` with the layer, returning one row per pair and dropping slivers.

        The input needs a valid ``geom`` and its ``area_km2``. Both are updated to the intersection.
        """
        with_bbox = with_columns_once(polygons, _box=G.envelope(col("geom")))
        return clip_pairs(self._candidates(with_bbox)).filter(
            col("area_km2") > SLIVER_KM2
        )

    def partners(self, df: DataFrame) -> DataFrame:
        """Join each row to every ``_polygon`` ID whose bounding box intersects its ``_box``."""
        pairs = box_join(df, "_box", self._boxes, "_polygon_box", [self._tile_degrees])
        return pairs.select(*df.columns, "_polygon")

    def with_crossing_edges(self, boxes: DataFrame) -> DataFrame:
        """Join each row to the attributes and edges of every polygon intersecting its ``_box``.

        Input rows should be narrow. ``_edges`` holds the edges that an eastward ray from the box
        can intersect, and is null if the polygon covers the whole box.
        """
        margin = f"{shapes.SEARCH_MARGIN}D"
        edges_sql = f"""filter(_edges, e -> greatest(e.x0, e.x1) >= _box.xmin - {margin}
            AND least(e.y0, e.y1) <= _box.ymax + {margin}
            AND greatest(e.y0, e.y1) >= _box.ymin - {margin})"""
        pairs = _filter_inside_or_crossed(self._box_candidates(boxes))
        return pairs.withColumn(
            "_edges", expr(f"IF(_crossed, {edges_sql}, NULL)")
        ).drop("_crossed")

    def _tile_bytes(self, box: Column) -> Column:
        """Estimate the bytes that a bounding box adds to the tile join."""
        width = box.xmax - box.xmin
        height = box.ymax - box.ymin
        tile_size = self._tile_degrees
        return (width / tile_size + 2) * (height / tile_size + 2) * _BYTES_PER_TILE

    def _box_candidates(self, boxes: DataFrame) -> DataFrame:
        """Like :meth:`_candidates`, but broadcast small inputs to avoid shuffling a large layer."""
        if not self._is_small:
            boxes, is_small = materialize_and_check_size(
                boxes, self._tile_bytes(col("_box"))
            )
            if is_small:
                tile_sizes = [self._tile_degrees]
                pairs = box_join(
                    self._polygons, "_polygon_box", broadcast(boxes), "_box", tile_sizes
                )
                return pairs.select(*boxes.columns, *self.attributes, "_bands")
        return self._with_bands(self.partners(boxes))

    def _candidates(self, df: DataFrame) -> DataFrame:
        """Join shapes to polygons on bounding box intersection and attach the polygons' edges.

        A shape can span many tiles. If the tile join needs a shuffle, only the shape's ID and
        bounding box are replicated, and its vertices are joined back afterwards.
        """
        if self._has_few_tiles:
            return self._with_bands(self.partners(df))
        with_ids = materialize(df.withColumn("_shape", monotonically_increasing_id()))
        pairs = self.partners(with_ids.select("_shape", "_box")).drop("_box")
        return self._with_bands(with_ids.join(pairs, "_shape").drop("_shape"))

    def _with_bands(self, pairs: DataFrame) -> DataFrame:
        """Replace the ``_polygon`` ID with the polygon's attributes and edge index, ``_bands``."""
        edges = self._polygons.select("_polygon", *self.attributes, "_bands")
        if self._is_small:
            joined = pairs.join(broadcast(edges), "_polygon")
        else:
            joined = salted_join(edges.hint("merge"), materialize(pairs), ["_polygon"])
        return joined.select(
            *pairs.drop("_polygon").columns, *self.attributes, "_bands"
        )


def zero_if_sliver(km2: str) -> Column:
    """Replace null or sliver-sized areas with 0, preserving the column name."""
    return when(col(km2) > SLIVER_KM2, col(km2)).otherwise(0.0).alias(km2)


def clip_pairs(pairs: DataFrame) -> DataFrame:
    """Clip ``geom`` to the region in ``_bands`` and update ``area_km2``. Requires ``_box``."""
    crossed = col("_crossed")
    clipped = col("_cut")
    columns = {
        "geom": when(crossed, G.make_polygon_geometry(clipped.coords)).otherwise(
            col("geom")
        ),
        "area_km2": when(crossed, clipped.km2).otherwise(col("area_km2")),
    }
    return (
        _filter_inside_or_crossed(pairs)
        .withColumn(
            "_cut",
            shapes.region(
                _intersection_if_crossed(G.boundary_edges(col("geom.coords")))
            ),
        )
        .withColumns(columns)
        .drop("_box", "_edges", "_crossed", "_cut")
    )


def _filter_inside_or_crossed(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose ``_box`` is inside the region or is ``_crossed`` by its ``_edges``.

    If no edge intersects the box, the shape is entirely inside or entirely outside. This is the
    common case, and it is resolved without serializing any vertices to Python.
    """
    crossed = expr(
        """exists(_edges, e -> least(e.x0, e.x1) <= _box.xmax AND greatest(e.x0, e.x1) >= _box.xmin
            AND least(e.y0, e.y1) <= _box.ymax AND greatest(e.y0, e.y1) >= _box.ymin)"""
    )
    inside = G.contains_point(col("_edges"), col("_box.xmin"), col("_box.ymin"))
    flagged = with_columns_once(_with_candidate_edges(pairs), _crossed=crossed)
    return flagged.filter(col("_crossed") | inside)


def _intersection_if_crossed(outline: Column) -> Column:
    crossed = col("_crossed")
    return shapes.intersection_outline(
        when(crossed, outline), when(crossed, col("_edges"))
    )


def _with_candidate_edges(pairs: DataFrame) -> DataFrame:
    edges = shapes.query_latitude_index(col("_bands"), col("_box"))
    return with_columns_once(pairs, _edges=edges).drop("_bands")
