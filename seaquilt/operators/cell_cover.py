"""Point-in-polygon joins for points on a grid, without a geometry test per point.

Polygons are rasterized by scanline into runs of covered grid points, and the runs are packed into
bitmasks over strips of 32 adjacent cells. Tagging an effort row then takes one hash lookup and one
bit test. The geometry cost depends only on the shapes, and all processing stays in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from seaquilt.functions import geometry as G
from seaquilt.functions import grid, sphere
from seaquilt.kernels.edges import TOLERANCE
from seaquilt.operators.evaluation import broadcast_if_small, spread, with_columns_once
from seaquilt.session import materialize_as_parquet

_STRIP_BITS = 5
_STRIP_WIDTH = 1 << _STRIP_BITS
_STRIPS_PER_ROW = 1 << 12
# Edges through the same point are collinear if their slopes match within this relative tolerance.
_SLOPE_TOLERANCE = 1e-8


def rasterize_runs(
    shapes: DataFrame,
    cells_per_degree: int = grid.CELLS_PER_DEGREE,
    shift: float = 0.0,
    half_open: bool = False,
) -> DataFrame:
    """Rasterize shapes into runs of covered grid points: a ``row`` and columns ``first`` to ``last``.

    Grid point ``(column, row)`` lies at ``(column + shift, row + shift) / cells_per_degree``.
    Coverage follows the even-odd rule and includes the boundary, so invalid shapes need no repair.
    If ``half_open``, the north and east boundaries are excluded. Columns other than ``geom`` are
    preserved and must uniquely identify each shape. A shape's runs may overlap.
    """
    scanline_keys = *shapes.drop("geom").columns, "row"
    crossings = _scanline_crossings(shapes, cells_per_degree, shift)

    # A boundary point has interior just north or just south of it, so evaluate each scanline from
    # both sides. A pair of crossings with the same position and slope is a zero-area spike.
    north, south = (
        f"sort_array(filter(_hits, c -> c.goes_{side}))" for side in ("north", "south")
    )
    north_only = f"{half_open} OR forall(_hits, c -> c.goes_north AND c.goes_south)"
    sides = f"IF({north_only}, array({north}), array({north}, {south}))"
    pairs = """transform(sequence(0, size(_side) - 2, 2),
        i -> struct(_side[i] AS _in, _side[i + 1] AS _out))"""
    last = "ceil(_out.x) - 1" if half_open else "floor(_out.x)"
    return (
        crossings.groupBy(*scanline_keys)
        .agg(collect_list("_hit").alias("_hits"))
        .selectExpr(*scanline_keys, f"explode({sides}) AS _side")
        .filter("size(_side) > 1")
        .selectExpr(*scanline_keys, f"inline({pairs})")
        .filter(
            f"_in.x < _out.x OR _out.slope - _in.slope > {_SLOPE_TOLERANCE}D * (1 + abs(_in.slope))"
        )
        .selectExpr(*scanline_keys, "ceil(_in.x) AS first", f"{last} AS last")
        .filter("first <= last")
    )


def _scanline_crossings(
    shapes: DataFrame, cells_per_degree: int, shift: float
) -> DataFrame:
    """Return one ``_hit`` per intersection of an edge with a grid ``row``, in grid units."""
    id_cols = shapes.drop("geom").columns

    def snap_to_grid(value: str) -> str:
        within_tolerance = (
            f"abs({value} - rint({value})) < {TOLERANCE * cells_per_degree}D"
        )
        return f"IF({within_tolerance}, rint({value}), {value})"

    def to_grid_units(degrees: str) -> Column:
        return F.expr(snap_to_grid(f"({degrees} * {cells_per_degree} - {shift}D)"))

    x = snap_to_grid("(_from + (row - _south) * _slope)")
    crossing = f"struct({x} AS x, _slope AS slope, row < _north goes_north, row > _south goes_south)"
    return (
        shapes.select(*id_cols, explode(G.rings(col("geom"))).alias("_ring"))
        .select(*id_cols, inline(G.ring_edges(col("_ring"))))
        .transform(
            with_columns_once,
            _south=to_grid_units("least(y0, y1)"),
            _north=to_grid_units("greatest(y0, y1)"),
            _from=to_grid_units("IF(y0 < y1, x0, x1)"),
            _to=to_grid_units("IF(y0 < y1, x1, x0)"),
        )
        .filter("_south < _north AND ceil(_south) <= floor(_north)")
        .selectExpr("*", "(_to - _from) / (_north - _south) AS _slope")
        .selectExpr("*", "explode(sequence(ceil(_south), floor(_north))) AS row")
        .selectExpr(*id_cols, "row", f"{crossing} AS _hit")
    )


def vertex_cell_runs(shapes: DataFrame) -> DataFrame:
    """Return runs of the effort cells containing a vertex, for shapes that cover no cell centre."""
    id_cols = shapes.drop("geom").columns
    vertices = shapes.select(*id_cols, inline(G.vertices(col("geom"))))
    run_bounds = (grid.to_bin("x").alias(bound) for bound in ("first", "last"))
    return vertices.select(
        *id_cols, grid.to_bin("y").alias("row"), *run_bounds
    ).distinct()


def clip_runs(runs: DataFrame, box: grid.BoundingBox) -> DataFrame:
    """Clip runs on the effort grid to a bounding box."""
    spans = (
        [(box.west, box.east)]
        if box.west <= box.east
        else [(box.west, 180), (-180, box.east)]
    )

    def clip_to_span(west: float, east: float) -> Column:
        first = math.ceil(round(west * grid.CELLS_PER_DEGREE, 9))
        last = math.floor(round(east * grid.CELLS_PER_DEGREE, 9))
        return F.expr(
            f"struct(greatest(first, {first}) AS first, least(last, {last}) AS last)"
        )

    clipped_bounds = inline(array(*(clip_to_span(*span) for span in spans)))
    return (
        runs.filter(grid.to_degrees(col("row")).between(box.south, box.north))
        .select(*runs.drop("first", "last").columns, clipped_bounds)
        .filter("first <= last")
    )


def buffer_runs(runs: DataFrame, km_col: str) -> DataFrame:
    """Buffer runs on the effort grid by ``km_col`` kilometres, wrapping across the antimeridian."""
    row_radius = floor(
        F.degrees(col(km_col) / sphere.EARTH_RADIUS_KM) * grid.CELLS_PER_DEGREE
    )
    max_lon_offset = sphere.max_longitude_offset(
        grid.to_degrees(col("_origin")), grid.to_degrees(col("row")), col(km_col)
    )
    column_radius = floor(max_lon_offset * grid.CELLS_PER_DEGREE)
    wrap_offsets = array(*(lit(wrap * grid.N_COLUMNS) for wrap in (-1, 0, 1)))
    buffered = (
        runs.withColumnRenamed("row", "_origin")
        .withColumn(
            "row",
            explode(sequence(col("_origin") - row_radius, col("_origin") + row_radius)),
        )
        .transform(with_columns_once, _columns=column_radius)
        .filter("_columns IS NOT NULL")
        .withColumn("_turn", explode(wrap_offsets))
        .withColumn("first", F.expr("first - _columns + _turn"))
        .withColumn("last", F.expr("last + _columns + _turn"))
    )
    return clip_runs(buffered.select(*runs.columns), grid.WORLD)


def pack_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's runs into one bit ``mask`` per ``row`` and ``strip``."""
    by_strip = strip_masks(runs, keys).groupBy(*keys, "row", "strip")
    return by_strip.agg(bit_or("mask").alias("mask"))


def strip_masks(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each run into one bit ``mask`` per ``strip`` that it overlaps in its ``row``."""
    blocks = f"explode(sequence(shiftright(first, {_STRIP_BITS}), shiftright(last, {_STRIP_BITS})))"
    start = f"_block * {_STRIP_WIDTH}"
    mask = f"""shiftleft(2L, CAST(least(last - {start}, {_STRIP_WIDTH - 1}) AS INT))
        - shiftleft(1L, CAST(greatest(first - {start}, 0) AS INT))"""
    strip = _strip(col("row"), col("_block")).alias("strip")
    exploded = runs.withColumn("_block", F.expr(blocks))
    return exploded.select(*keys, "row", strip, F.expr(mask).alias("mask"))


class CellCover:
    """A bitmask index of the effort cells covered by each key of a polygon layer, used for joins."""

    def __init__(self, masks: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._masks = masks.selectExpr(*keys, "strip AS _strip", "mask AS _mask")

    @classmethod
    def of(
        cls, shapes: DataFrame, keys: Sequence[str], least: Sequence[str] = ()
    ) -> CellCover:
        """Rasterize shapes and call :meth:`of_runs`. Non-geometry columns must form a unique key."""
        return cls.of_runs(rasterize_runs(shapes), keys, least)

    @classmethod
    def of_runs(
        cls, runs: DataFrame, keys: Sequence[str], least: Sequence[str] = ()
    ) -> CellCover:
        """Build a cover of each key's distinct cells, keeping the minimum ``least`` tuple per cell."""
        masks = pack_runs(runs, [*keys, *least])
        if least:
            window = Window.partitionBy(*keys, "strip").orderBy(*least)
            preceding_mask = bit_or("mask").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            remaining_mask = col("mask").bitwiseAND(
                bitwise_not(zeroifnull(preceding_mask))
            )
            masks = masks.withColumn("mask", remaining_mask).filter("mask != 0")
        return cls(broadcast_if_small(masks.drop("row")), [*keys, *least])

    @classmethod
    def of_any(cls, runs: DataFrame, flag_col: str) -> CellCover:
        """Build a cover of the union of all runs, which sets ``flag_col`` to true on covered rows."""
        return cls(
            _merge_masks_by_strip(pack_runs(runs, [])).withColumn(flag_col, lit(True)),
            [flag_col],
        )

    def keys_on_grid(self) -> DataFrame:
        """Return the keys that cover at least one cell centre."""
        return self._masks.select(*self.keys).distinct()

    def strips_per_key(self, tile_size: int) -> DataFrame:
        """Return each key's ``strips``, and the id of the tile containing the first as ``square``.

        Tiles are ``tile_size`` cells per side. Bit ``i`` of a strip's ``mask`` represents the cell
        whose :func:`cell_position` is ``start + i``.
        """
        start = (col("_strip") * _STRIP_WIDTH).alias("start")
        strips = collect_list(struct(start, col("_mask").alias("mask"))).alias("strips")
        first_strip = F.min("_strip") + _STRIPS_PER_ROW // 2
        row = first_strip / _STRIPS_PER_ROW
        column = pmod(first_strip, _STRIPS_PER_ROW) * _STRIP_WIDTH
        tile_id = xxhash64(floor(row / tile_size), floor(column / tile_size))
        return self._masks.groupBy(*self.keys).agg(strips, tile_id.alias("square"))

    def regrouped(self, key_mapping: DataFrame, keys: Sequence[str]) -> CellCover:
        """Regroup the cover by the new ``keys`` that ``key_mapping`` assigns to the current keys."""
        mapped_masks = self._masks.join(
            key_mapping.select(*self.keys, *keys), self.keys
        )
        by_strip = mapped_masks.groupBy(*keys, col("_strip").alias("strip"))
        return CellCover(
            broadcast_if_small(by_strip.agg(bit_or("_mask").alias("mask"))), keys
        )

    def tag(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to every key that covers its cell centre, given by ``lat`` and ``lon``."""
        return df.join(self._masks, _is_covered(), how).drop("_strip", "_mask")

    def tag_totals(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        keep_together: bool = False,
        **aggregations: Column,
    ) -> DataFrame:
        """Aggregate the covered rows by cell and ``group_cols``, then :meth:`tag` the results.

        Prefer this for layers that can grow large. Uncovered rows are filtered out before any
        shuffle, and hot cells, such as busy harbours, are pre-aggregated before the join fans them
        out to every site that covers them.

        Set ``keep_together`` to repartition by ``group_cols`` when there are very many rows to sum
        per key. Partitions are then sized by the tagged row count, and a broadcast cover lets tasks
        sum those rows without another shuffle. Computing the count takes one extra scan.
        """
        covered = df.join(self._any_key(), _is_covered(), "semi")
        if keep_together:
            cell_counts = covered.groupBy("lat", "lon").count()
            n_tagged = self.tag(cell_counts).agg(F.sum("count")).first()[0] or 0
            covered = spread(covered, *group_cols, n_rows=n_tagged)
        agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
        return self.tag(covered.groupBy("lat", "lon", *group_cols).agg(*agg_exprs))

    def inside_and_anywhere(
        self, df: DataFrame, group_cols: Sequence[str], value_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Sum ``value_col`` by ``group_cols``, both per key and over all rows, in a single scan."""
        cells = self.cell_sums(df, group_cols, value_col)
        total = F.sum(value_col).alias(value_col)
        return self.tag(cells).groupBy(*self.keys, *group_cols).agg(
            total
        ), cells.groupBy(*group_cols).agg(total)

    def cell_sums(
        self, df: DataFrame, group_cols: Sequence[str], value_col: str
    ) -> DataFrame:
        """Sum ``value_col`` by cell and ``group_cols``, and materialize the result.

        Uncovered rows get a null ``lat`` and ``lon`` first, so they collapse to one row per group.
        """
        is_covered = col("_strip").isNotNull()
        cell_cols = (when(is_covered, col(axis)).alias(axis) for axis in ("lat", "lon"))
        joined = df.join(self._any_key(), _is_covered(), "left")
        return materialize_as_parquet(
            joined.groupBy(*cell_cols, *group_cols).agg(
                F.sum(value_col).alias(value_col)
            )
        )

    def _any_key(self) -> DataFrame:
        merged_masks = self._masks.groupBy("_strip").agg(bit_or("_mask").alias("_mask"))
        return _merge_masks_by_strip(merged_masks)


def cell_position() -> Column:
    """Return the linear index of the cell at ``lat`` and ``lon``, consecutive within a strip."""
    return grid.to_bin("lat") * (_STRIPS_PER_ROW * _STRIP_WIDTH) + grid.to_bin("lon")


def _merge_masks_by_strip(masks: DataFrame) -> DataFrame:
    """Broadcast masks already merged by strip. This is safe: the effort grid has only 200,000 strips."""
    return broadcast(masks)


def _is_covered() -> Column:
    column = grid.to_bin("lon")
    strip = _strip(grid.to_bin("lat"), shiftright(column, _STRIP_BITS))
    bit = getbit("_mask", column.bitwiseAND(_STRIP_WIDTH - 1).cast("int"))
    return (strip == col("_strip")) & (bit == 1)


def _strip(row: Column, block: Column) -> Column:
    return row * _STRIPS_PER_ROW + block
