"""Distributed polygon union, partitioned by tile so that no task holds the whole geometry."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seaquilt.functions import geometry as G
from seaquilt.functions import shapes
from seaquilt.functions.shapes import SEARCH_MARGIN
from seaquilt.kernels.arrays import zip_lists
from seaquilt.kernels.edges import SEAM, UNLABELLED, Edges
from seaquilt.kernels.tiles import Tile
from seaquilt.operators.dissolve import merge_outlines, shape_salt
from seaquilt.operators.evaluation import (
    cogroup_by_keys,
    broadcast_if_small,
    spread,
    materialize_and_check_size,
    with_columns_once,
)
from seaquilt.operators.spatial_join import SLIVER_KM2, PolygonLayer
from seaquilt.session import materialize

# Offset the grid so tile borders avoid the round coordinates on which boundaries are often drawn.
_TILE_ORIGIN = 0.0123456789
_BOX_BYTES = 40
_STRETCH_BYTES = 56
_POLYGONS_PER_BLOCK = 2048
_VERTICES_PER_BLOCK = 1 << 16
# A shape counts as small if its tile is at least this many times as wide.
_SMALL_PER_SIDE = 8
# Lower bound on shape size in degrees, which keeps tiles much larger than the search margin.
_LEAST_SIZE = 1e-6

_ENDS = ("x0", "y0", "x1", "y1")
_SHARE = """_km2 double,
    _severed array<struct<x0 double, y0 double, x1 double, y1 double, label long>>,
    _breaks array<struct<x0 double, y0 double, x1 double, y1 double, x double, y double,
        step long>>"""


class TiledUnion:
    """The geometric union of a set of valid polygons, partitioned by tile.

    Polygons are clipped to tiles, and each tile is merged independently. A tile with more than
    ``tile_vertices`` vertices is split if that clips few shapes. If its small shapes alone exceed
    three times that limit, it is always split, recursively if needed, because its union is passed
    to Python as a single row.
    """

    def __init__(
        self,
        polygons: DataFrame,
        tile_degrees: float = 1.0,
        tile_vertices: int = 20_000,
    ):
        geom = F.col("geom")
        prepared = polygons.where(G.n_polygons(geom) > 0).select(
            shape_salt(),
            G.envelope(geom).alias("_box"),
            G.n_vertices(geom).alias("_n_vertices"),
            geom.coords.alias("_coords"),
        )
        materialized = materialize(prepared).withColumn("_fineness", lit(1))
        box = F.col("_box")
        tile_size = lit(tile_degrees)
        tiled_boxes = _explode_to_tiles(materialized.drop("_coords"), box, tile_size)
        splits, loads = _plan_tile_splits(tiled_boxes, tile_degrees, tile_vertices)

        indexed = materialized.withColumn(
            "_bands", shapes.build_latitude_index(F.col("_coords"))
        )
        tiled = _explode_to_tiles(indexed.drop("_coords"), box, tile_size)
        candidate_edges = shapes.query_latitude_index(F.col("_bands"), F.col("_tile"))
        tiled = with_columns_once(tiled, _edges=candidate_edges).drop("_bands")
        for skewed_tiles in splits:
            tiled = _split_skewed_tiles(tiled, skewed_tiles, tile_degrees)
        tiles = _merge_tiles(_clip_to_tiles(tiled), loads)
        outline = F.col("_outline")
        vertices = arrays_zip(outline.x0.alias("x"), outline.y0.alias("y"))
        self._boxes = with_columns_once(tiles, _box=G.bounding_box(vertices)).select(
            "_number", "_box"
        )
        border_edges = broadcast_if_small(
            _stretches(tiles), array_size("_stretches") * _STRETCH_BYTES
        )
        self._tiles = tiles.join(border_edges, "_number", "left")

    def area_within(self, layer: PolygonLayer, name: str) -> DataFrame:
        """Return the attributes and covered area (km2) of each layer polygon the union overlaps.

        Nearby polygon edges are shuffled to the tiles, so each tile outline is shuffled only once
        per block of polygons.
        """
        n_blocks = ceil(count("*") / _POLYGONS_PER_BLOCK).alias("_copies")
        block_counts = (
            layer.partners(self._boxes).groupBy("_number", "_box").agg(n_blocks)
        )
        boxes, is_small = materialize_and_check_size(
            spread(block_counts, "_number"), _BOX_BYTES
        )
        tiles = self._tiles.join(
            boxes.hint("broadcast" if is_small else "merge"), "_number"
        )
        tiles = tiles.withColumn(
            "_block", explode(sequence(lit(0), F.col("_copies") - 1))
        )
        polygons = _assign_blocks(layer.with_crossing_edges(boxes), layer.attributes)
        contributions = _compute_tile_contributions(tiles, polygons, layer.attributes)
        areas = _merge_tile_areas(materialize(contributions), layer.attributes)
        return areas.where(F.col("_km2") > SLIVER_KM2).withColumnRenamed("_km2", name)


def _explode_to_tiles(df: DataFrame, box: Column, tile_size: Column) -> DataFrame:
    """Explode each row into one row per ``_tile`` that its bounding box intersects."""

    def explode_indices(low: Column, high: Column) -> Column:
        return explode(
            sequence(
                *(floor((bound - _TILE_ORIGIN) / tile_size) for bound in (low, high))
            )
        )

    return (
        df.withColumn("_column", explode_indices(box.xmin, box.xmax))
        .withColumn("_row", explode_indices(box.ymin, box.ymax))
        .withColumn(
            "_tile", G.square(F.col("_column"), F.col("_row"), tile_size, _TILE_ORIGIN)
        )
        .drop("_column", "_row")
    )


def _plan_tile_splits(
    tiled: DataFrame, tile_size: float, max_vertices: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the tiles to split per pass and the final materialized :func:`_estimate_tile_loads`."""
    splits = []
    skewed_tiles = _find_skewed_tiles(tiled, tile_size, max_vertices)
    target_parts = ceil(sqrt(F.col("_n_small") / (3 * max_vertices)))
    n_parts = least(target_parts, lit(_SMALL_PER_SIDE)).alias("_parts")
    while True:
        splits.append(broadcast_if_small(skewed_tiles, _BOX_BYTES))
        tiled = _split_skewed_tiles(tiled, splits[-1], tile_size)
        loads = materialize(_estimate_tile_loads(tiled))
        skewed_tiles = loads.select("_tile", n_parts).where("_parts > 1")
        if not skewed_tiles.count():
            return splits, loads


def _find_skewed_tiles(
    tiled: DataFrame, tile_size: float, max_vertices: int
) -> DataFrame:
    """Return the tiles to split, with the number of subdivisions per side in ``_parts``.

    Splitting helps only while the subtiles remain larger than the shapes. Large overlapping shapes
    are left to the tree reduction, which shrinks them at every level.
    """
    shape_size = least(G.max_side_length(F.col("_box")), lit(tile_size))
    target_parts = ceil(sqrt(F.sum("_n_vertices") / max_vertices))
    max_parts = floor(
        try_divide(lit(tile_size / 4), sqrt(avg(shape_size * shape_size)))
    )
    n_parts = least(target_parts, max_parts).alias("_parts")
    return tiled.groupBy("_tile").agg(n_parts).where("_parts > 1")


def _estimate_tile_loads(tiled: DataFrame) -> DataFrame:
    """Estimate each tile's vertex count (``_n_vertices``) and merge block count (``_blocks``).

    ``_n_small`` counts the vertices that belong to small shapes.
    """
    n_blocks = least(ceil(F.sum("_n_vertices") / _VERTICES_PER_BLOCK), count("*"))
    tile_size = G.max_side_length(F.col("_tile"))
    shape_size = G.max_side_length(F.col("_box"))
    size_ratio = tile_size / greatest(shape_size, tile_size)
    is_small = greatest(shape_size, lit(_LEAST_SIZE)) * _SMALL_PER_SIDE <= tile_size
    return tiled.groupBy("_tile").agg(
        ceil(F.sum(F.col("_n_vertices") * size_ratio * size_ratio)).alias(
            "_n_vertices"
        ),
        F.sum(when(is_small, F.col("_n_vertices")).otherwise(0)).alias("_n_small"),
        n_blocks.alias("_blocks"),
    )


def _split_skewed_tiles(
    tiled: DataFrame, skewed_tiles: DataFrame, tile_size: float
) -> DataFrame:
    """Reassign each shape in a skewed tile to the subtiles that its bounding box intersects.

    ``_fineness`` is the cumulative subdivision factor relative to the original ``tile_size``.
    """
    box = F.col("_box")
    parent_tile = G.expand_bounds(F.col("_whole"), -SEARCH_MARGIN)

    def clamp_bound(name: str) -> Column:
        axis = name[0]
        return least(
            greatest(box[name], parent_tile[f"{axis}min"]), parent_tile[f"{axis}max"]
        )

    joined = tiled.join(skewed_tiles, "_tile", "left").withColumnRenamed(
        "_tile", "_whole"
    )
    joined = joined.withColumn(
        "_fineness", F.col("_fineness") * coalesce("_parts", lit(1))
    )
    subtiles = _explode_to_tiles(
        joined, G.box(*map(clamp_bound, G.BOUNDS)), tile_size / F.col("_fineness")
    )
    return subtiles.drop("_whole", "_parts")


def _clip_to_tiles(tiled: DataFrame) -> DataFrame:
    """Return each shape's ``_outline`` within its tile, clipping only shapes that cross a border.

    Labels are used to reconnect edges across tile borders and compress poorly, so they are cleared
    for interior shapes.
    """
    edges = F.col("_edges")
    clearance = expr("""least(_box.xmin - _tile.xmin, _tile.xmax - _box.xmax,
        _box.ymin - _tile.ymin, _tile.ymax - _box.ymax)""")
    needs_clip = clearance < 0
    is_interior = clearance > 2 * SEARCH_MARGIN
    empty_labels = array_repeat(lit(UNLABELLED).cast("long"), array_size(edges)).alias(
        "label"
    )
    unlabelled = arrays_zip(*(edges[name].alias(name) for name in _ENDS), empty_labels)
    tile_edges = G.boundary_edges(G.rectangle(F.col("_tile")))
    border = transform(tile_edges, lambda edge: edge.withField("label", lit(SEAM)))
    clipped = shapes.intersection_outline(
        when(needs_clip, border), when(needs_clip, edges)
    )
    outline = when(needs_clip, clipped).when(is_interior, unlabelled).otherwise(edges)
    return tiled.select("_tile", "_salt", outline.alias("_outline"))


def _merge_tiles(outlines: DataFrame, loads: DataFrame) -> DataFrame:
    """Materialize the union of each non-empty tile's outlines, with a unique ID in ``_number``.

    Outlines are shuffled once into salted blocks of bounded size. Most tiles fit in a single block
    and need no further work. The rest go through a tree reduction after each block is merged.
    """
    max_blocks, n_vertices = loads.agg(F.max("_blocks"), F.sum("_n_vertices")).first()
    block_counts = broadcast_if_small(
        loads.where("_blocks > 1").select("_tile", "_blocks"), _BOX_BYTES
    )
    salted = outlines.join(block_counts, "_tile", "left").fillna(1, "_blocks")
    salted = salted.withColumn("_salt", pmod("_salt", "_blocks"))
    blocks = materialize(
        spread(salted, "_tile", "_salt", n_rows=n_vertices or 0)
        .groupBy("_tile", "_salt", "_blocks")
        .agg(sort_array(collect_set("_outline")).alias("_outline"))
        .withColumn("_outline", shapes.incremental_union(F.col("_outline")))
        .withColumn("_number", monotonically_increasing_id())
    )
    tiles = blocks.where("_blocks = 1").select("_tile", "_outline", "_number")
    if max_blocks and max_blocks > 1:
        merged = merge_outlines(blocks.where("_blocks > 1"), ["_tile"], max_blocks)
        tile_id = (-1 - monotonically_increasing_id()).alias("_number")
        tiles = tiles.unionByName(
            materialize(merged.select("_tile", "_outline", tile_id))
        )
    return tiles.where("size(_outline) > 0")


def _stretches(tiles: DataFrame) -> DataFrame:
    """Collect the ``position`` and unclipped endpoints of the edges touching each tile's border."""
    touches_border = f"""least(
        least(e.x0, e.x1) - _tile.xmin, _tile.xmax - greatest(e.x0, e.x1),
        least(e.y0, e.y1) - _tile.ymin, _tile.ymax - greatest(e.y0, e.y1)) <= {SEARCH_MARGIN}D"""
    fragments = (
        tiles.select("_number", "_tile", posexplode("_outline").alias("position", "e"))
        .where(f"e.label != {SEAM} AND {touches_border}")
        .select("_number", "position", "e.*")
    )
    window = Window.partitionBy("label", "_stretch")
    endpoints = (
        agg.over(window).alias(name) for name, agg in _endpoint_aggregates().items()
    )
    return (
        _group_contiguous_fragments(fragments, [])
        .select("_number", "position", *endpoints)
        .groupBy("_number")
        .agg(collect_list(struct("position", *_ENDS)).alias("_stretches"))
    )


def _assign_blocks(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash each polygon to a ``_block`` of its tile and prune columns before the shuffle.

    Edges are encoded as four coordinate arrays, in which shared endpoints compress well. Their
    labels are recomputed per tile.
    """
    edges = F.col("_edges")
    endpoints = when(
        edges.isNotNull(), struct(*(edges[name].alias(name) for name in _ENDS))
    )
    block_id = pmod(xxhash64(*keys, edges), "_copies")
    return pairs.select(
        "_number", block_id.alias("_block"), *keys, endpoints.alias("_edges")
    )


def _compute_tile_contributions(
    tiles: DataFrame, polygons: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each tile's contribution to each polygon's covered area.

    A polygon with null ``_edges`` contains the tile's entire outline.
    """
    schema = StructType(
        [*polygons.select(*keys).schema, *StructType.fromDDL(_SHARE)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def measure_block(tile_row: pa.Table, block: pa.Table) -> pa.Table:
        if not len(block):
            return arrow_schema.empty_table()
        bounds = tile_row["_tile"][0].as_py()
        box = tile_row["_box"][0].as_py()
        outline = Edges.from_arrow(tile_row["_outline"].combine_chunks())
        border_edges = tile_row["_stretches"].combine_chunks().flatten()
        tile = Tile(bounds, box, outline, border_edges, SEARCH_MARGIN)
        containing = block.filter(block["_edges"].is_null())
        crossing = block.filter(block["_edges"].is_valid())
        null_arrays = (
            pa.nulls(len(containing), dtype) for dtype in arrow_schema.types[-2:]
        )
        chunks = [(pa.repeat(tile.km2(), len(containing)), *null_arrays)]
        chunks += tile.shares(zip_lists(crossing["_edges"].combine_chunks()))
        key_arrays = pa.concat_tables([containing, crossing]).select(keys).columns
        return pa.table(
            [*key_arrays, *map(pa.concat_arrays, zip(*chunks))], schema=arrow_schema
        )

    return cogroup_by_keys(tiles, polygons, "_number", "_block").applyInArrow(
        measure_block, schema
    )


def _merge_tile_areas(contributions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the per-tile area contributions, correcting for clipping at tile borders.

    An edge is measured along the geodesic between its endpoints, so splitting it changes the area.
    Tile borders are therefore dropped, and edges that touch one are reconnected first.
    """
    merged_edges = _merge_fragments(
        contributions.select(*keys, inline("_severed")), keys
    )
    corrections = _build_correction_edges(
        contributions.select(*keys, inline("_breaks")), keys
    )
    return (
        merged_edges.unionByName(corrections)
        .select(*keys, shapes.outline_km2(array("_edge")).alias("_km2"))
        .unionByName(contributions.select(*keys, "_km2"))
        .groupBy(*keys)
        .agg(F.sum("_km2").alias("_km2"))
    )


def _build_correction_edges(crossings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build area correction edges for edges of the union that are only partly inside a polygon.

    An edge that starts inside has already been counted in full, so its reverse cancels it out.
    """
    window = Window.partitionBy(*keys, *_ENDS).orderBy(expr("hypot(x - x0, y - y0)"))

    def make_edge(*coord_cols: str) -> Column:
        return struct(*(F.col(col).alias(name) for col, name in zip(coord_cols, _ENDS)))

    entry_edges = array(make_edge("x", "y", "_next_x", "_next_y"))
    exit_edges = array(
        make_edge("x0", "y0", "x", "y"), make_edge("x1", "y1", "x0", "y0")
    )
    edges = when(F.col("step") > 0, entry_edges).when(F.col("_is_first"), exit_edges)
    next_xy = {
        f"_next_{axis}": coalesce(lead(axis).over(window), f"{axis}1") for axis in "xy"
    }
    return (
        crossings.repartition(*keys, *_ENDS)
        .groupBy(*keys, *_ENDS, "x", "y")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
        .withColumns({"_is_first": row_number().over(window) == 1, **next_xy})
        .select(*keys, explode(edges).alias("_edge"))
    )


def _merge_fragments(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group of contiguous fragments into a single ``_edge``."""
    edge = struct(*(agg.alias(name) for name, agg in _endpoint_aggregates().items()))
    grouped = _group_contiguous_fragments(fragments, keys).groupBy(
        *keys, "label", "_stretch"
    )
    return grouped.agg(edge.alias("_edge")).select(*keys, "_edge")


def _group_contiguous_fragments(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign a ``_stretch`` ID to each run of contiguous fragments of a labelled edge."""
    edge_window = Window.partitionBy(*keys, "label")
    dx, dy = (
        F.sum(F.col(f"{axis}1") - F.col(f"{axis}0")).over(edge_window) for axis in "xy"
    )
    ordered = edge_window.orderBy("_progress")
    gap = hypot(
        F.col("x0") - lag("x1").over(ordered), F.col("y0") - lag("y1").over(ordered)
    )
    return (
        fragments.withColumn("_progress", F.col("x0") * dx + F.col("y0") * dy)
        .withColumn("_opens", when(gap <= SEARCH_MARGIN, 0).otherwise(1))
        .withColumn("_stretch", F.sum("_opens").over(ordered))
    )


def _endpoint_aggregates() -> dict[str, Column]:
    """Return aggregates for the start of a group's first fragment and the end of its last."""
    agg_funcs = min_by, min_by, max_by, max_by
    return {
        name: agg_func(name, "_progress") for name, agg_func in zip(_ENDS, agg_funcs)
    }
