"""Bounding box overlap joins, implemented as equi-joins on grid tiles (Patel and DeWitt 1996).

No single tile size suits boxes of very different sizes, so multiple grid levels are supported. A
box's *home level* is the finest grid whose tiles are at least as large as the box, and the box is
replicated to all coarser levels. Two boxes are matched at the larger one's home level, and only in
the tile containing the south-west corner of their intersection. Each pair is therefore emitted
once, and small boxes that share a coarse tile are never joined to each other at that level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from seaquilt.operators.evaluation import salted_join

TILE_KEYS = ("_side", "_column", "_row")


def box_join(
    left: DataFrame,
    left_box: str,
    right: DataFrame,
    right_box: str,
    tile_sizes: Sequence[float],
    salted: bool = False,
) -> DataFrame:
    """Inner join on boxes that overlap or touch. ``tile_sizes`` must be in ascending order.

    Set ``salted`` to mitigate skew when boxes on both sides can cluster in the same tile.
    """
    # One equi-join covers both cases: the left box is at its home level, or the right one must be.
    left_tiles = explode_to_tiles(left, left_box, tile_sizes).withColumnRenamed(
        "_home", "_left_home"
    )
    left_home_flags = expr("explode(IF(_home, array(true, false), array(true)))")
    right_tiles = explode_to_tiles(right, right_box, tile_sizes).withColumn(
        "_left_home", left_home_flags
    )
    join_keys = [*TILE_KEYS, "_left_home"]
    if salted:
        candidates = salted_join(left_tiles, right_tiles, join_keys)
    else:
        candidates = left_tiles.join(right_tiles, join_keys)
    return candidates.filter(overlaps_in_tile(left_box, right_box)).drop(
        *join_keys, "_home"
    )


def explode_to_tiles(
    df: DataFrame, box_col: str, tile_sizes: Sequence[float]
) -> DataFrame:
    """Return one row per tile that a box touches at its ``_home`` level and all coarser levels."""
    grids = ", ".join(
        f"struct({size}D AS _side, {finer_size}D AS _finer)"
        for finer_size, size in zip([-1, *tile_sizes], tile_sizes)
    )
    box_size = f"least(greatest({box_col}.xmax - {box_col}.xmin, {box_col}.ymax - {box_col}.ymin), {tile_sizes[-1]}D)"

    def explode_tile_indices(axis: str) -> Column:
        first = _tile_index(f"{box_col}.{axis}min")
        last = _tile_index(f"{box_col}.{axis}max")
        return expr(f"explode(sequence({first}, {last}))")

    return (
        df.selectExpr("*", f"inline(array({grids}))")
        .filter(f"{box_size} <= _side")
        .withColumn("_home", expr(f"{box_size} > _finer"))
        .withColumn("_column", explode_tile_indices("x"))
        .withColumn("_row", explode_tile_indices("y"))
        .drop("_finer")
    )


def overlaps_in_tile(a: str, b: str) -> Column:
    """Test whether two boxes intersect with the intersection's south-west corner in the row's tile."""
    x = f"greatest({a}.xmin, {b}.xmin)"
    y = f"greatest({a}.ymin, {b}.ymin)"
    return expr(
        f"""{x} <= least({a}.xmax, {b}.xmax) AND {y} <= least({a}.ymax, {b}.ymax)
        AND {_tile_index(x)} = _column AND {_tile_index(y)} = _row"""
    )


def _tile_index(degrees: str) -> str:
    """Return SQL for a tile index, clamping far out-of-range values such as metres read as degrees."""
    return f"floor(least(greatest({degrees}, -200D), 200D) / _side)"
