"""Built-in expressions over geometry columns.

A geometry is ``struct<kind, crs, coords>``, where ``coords`` nests polygons, rings and vertices.
The first ring of a polygon is its shell. A line is stored as one ring, and a point as a ring of
one vertex.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    col,
    exists,
    expr,
    flatten,
    get,
    greatest,
    hypot,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

WGS84 = "EPSG:4326"
BOUNDS = ("xmin", "ymin", "xmax", "ymax")
CIRCLE_VERTICES = 120

VERTEX = StructType().add("x", DoubleType()).add("y", DoubleType())
COORDS = ArrayType(ArrayType(ArrayType(VERTEX)))


def geometry(kind: Column | str, coords: Column, crs: Column | str = WGS84) -> Column:
    return struct(
        lit(kind).alias("kind"), lit(crs).alias("crs"), coords.alias("coords")
    )


def make_polygon_geometry(coords: Column) -> Column:
    """A POLYGON, or a MULTIPOLYGON if there are several."""
    return geometry(
        when(array_size(coords) > 1, "MULTIPOLYGON").otherwise("POLYGON"), coords
    )


def vertex(x: Column, y: Column) -> Column:
    return struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def point(lon: str = "lon", lat: str = "lat", kind: str = "POINT") -> Column:
    return geometry(kind, ring_to_coords(array(vertex(col(lon), col(lat)))))


def ring_to_coords(ring: Column) -> Column:
    return array(array(ring))


def closed(ring: Column) -> Column:
    """A path with its first vertex appended, unless it already ends there."""
    first = get(ring, 0)
    is_closed = first == get(ring, array_size(ring) - 1)
    return when(is_closed, ring).otherwise(array_append(ring, first))


def rectangle(bounds: Column) -> Column:
    """Coordinates of a box, counter-clockwise."""
    corners = [("xmin", "ymin"), ("xmax", "ymin"), ("xmax", "ymax"), ("xmin", "ymax")]
    return ring_to_coords(
        array(*(vertex(bounds[x], bounds[y]) for x, y in corners + corners[:1]))
    )


def circle(lon: Column, lat: Column, radius: Column) -> Column:
    """Coordinates of a regular polygon that starts due east and runs counter-clockwise."""
    angles = [
        2 * math.pi * step / CIRCLE_VERTICES for step in range(CIRCLE_VERTICES)
    ] + [0.0]
    spokes = ", ".join(
        f"array({math.cos(angle)!r}D, {math.sin(angle)!r}D)" for angle in angles
    )
    ring = transform(
        expr(f"array({spokes})"),
        lambda spoke: vertex(lon + radius * spoke[0], lat + radius * spoke[1]),
    )
    return ring_to_coords(ring)


def rings(geom: Column) -> Column:
    return flatten(geom.coords)


def vertices(geom: Column) -> Column:
    return flatten(rings(geom))


def n_polygons(geom: Column) -> Column:
    return zeroifnull(array_size(geom.coords))


def n_rings(geom: Column) -> Column:
    return zeroifnull(array_size(rings(geom)))


def n_holes(geom: Column) -> Column:
    return n_rings(geom) - n_polygons(geom)


def n_vertices(geom: Column) -> Column:
    return zeroifnull(array_size(vertices(geom)))


def box(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    sides = zip((xmin, ymin, xmax, ymax), BOUNDS)
    return struct(*(side.cast("double").alias(name) for side, name in sides))


def square(
    column: Column, row: Column, side: Column | float, origin: float = 0.0
) -> Column:
    """The box of one tile in a grid of squares."""
    return box(*(index * side + origin for index in (column, row, column + 1, row + 1)))


def expand_bounds(bounds: Column, margin: Column | float) -> Column:
    return box(
        bounds.xmin - margin,
        bounds.ymin - margin,
        bounds.xmax + margin,
        bounds.ymax + margin,
    )


def max_side_length(bounds: Column) -> Column:
    return greatest(bounds.xmax - bounds.xmin, bounds.ymax - bounds.ymin)


def bounding_box(points: Column) -> Column:
    x, y = points.x, points.y
    return box(array_min(x), array_min(y), array_max(x), array_max(y))


def envelope(geom: Column) -> Column:
    """The box around all vertices. Its sides are null if there is none."""
    return bounding_box(vertices(geom))


def degenerate_dimension(geom: Column) -> Column:
    """What is left of a shape without area: 1 for lines, 0 for points, null for nothing."""
    has_line = exists(
        rings(geom), lambda ring: exists(ring, lambda v: v != get(ring, 0))
    )
    return when(has_line, 1).when(n_vertices(geom) > 0, 0)


def centroid(geom: Column) -> Column:
    """The plane centre of area of valid polygons, as a vertex."""
    origin = geom.coords[0][0][0]

    def add_triangle(total: Column, corner: Column) -> Column:
        x, y = corner.x - total.x0, corner.y - total.y0
        area = total.x * y - x * total.y
        moments = total.mx + area * (total.x + x), total.my + area * (total.y + y)
        return state(total.x0, total.y0, x, y, total.area + area, *moments)

    def state(*values: Column) -> Column:
        names = ("x0", "y0", "x", "y", "area", "mx", "my")
        return struct(*(value.alias(name) for value, name in zip(values, names)))

    def finish(total: Column) -> Column:
        x = try_divide(total.mx, 3 * total.area)
        y = try_divide(total.my, 3 * total.area)
        return vertex(total.x0 + x, total.y0 + y)

    # Returning to the origin after each ring joins the rings into one path and adds no area.
    path = flatten(transform(rings(geom), lambda ring: array_append(ring, origin)))
    return aggregate(
        path, state(origin.x, origin.y, *[lit(0.0)] * 5), add_triangle, finish
    )


def ring_edges(ring: Column) -> Column:
    """The edges of a ring or line, as an array of ``struct<x0, y0, x1, y1>``."""
    size = greatest(array_size(ring) - 1, lit(0))
    ends = [
        F.slice(ring[axis], 1 + i, size).alias(f"{axis}{i}")
        for i in (0, 1)
        for axis in "xy"
    ]
    return arrays_zip(*ends)


def boundary_edges(coords: Column) -> Column:
    """The edges of all rings together."""
    return flatten(transform(flatten(coords), ring_edges))


def distance_to_edge(x: Column, y: Column, edge: Column) -> Column:
    """Plane distance from a point to the nearest place on an edge."""
    run = edge.x1 - edge.x0
    rise = edge.y1 - edge.y0
    dx = x - edge.x0
    dy = y - edge.y0
    along = try_divide(dx * run + dy * rise, run * run + rise * rise)
    along = least(greatest(along, lit(0.0)), lit(1.0))
    return hypot(dx - along * run, dy - along * rise)


def contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Whether a ray eastwards from a point crosses the edges an odd number of times.

    Points on a south or west boundary are inside, and those on a north or east one are not.
    """

    def crossed(edge: Column) -> Column:
        side = (edge.x1 - edge.x0) * (y - edge.y0) - (edge.y1 - edge.y0) * (x - edge.x0)
        return ((edge.y0 > y) != (edge.y1 > y)) & (side * (edge.y1 - edge.y0) > 0)

    return array_size(F.filter(edges, crossed)) % 2 == 1
