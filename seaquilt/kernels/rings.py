"""Polygon rings: Arrow conversion, simplification and polygonization of boundary edges."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from seaquilt.kernels import arrays
from seaquilt.kernels.arrays import cross, dot
from seaquilt.kernels.edges import UNLABELLED, Edges, cast_rays_east, build_nodes
from seaquilt.kernels.ellipsoid import signed_area_km2

# Distances that differ by less than this many degrees are treated as equal.
_TIE_TOLERANCE = 1e-13


class Rings(NamedTuple):
    """A batch's flattened vertices, with indices from vertex to ring to polygon to row."""

    point: np.ndarray
    ring: np.ndarray
    polygon: np.ndarray
    row: np.ndarray

    @classmethod
    def from_arrow(cls, coords: pa.Array) -> Rings:
        row, polygons = arrays.unnest(coords)
        polygon, rings = arrays.unnest(polygons)
        ring, vertices = arrays.unnest(rings)
        return cls(arrays.points(vertices), ring, polygon, row)

    def to_arrow(self, size: int) -> pa.Array:
        vertices = arrays.struct(x=self.point.real, y=self.point.imag)
        rings = arrays.nest(vertices, self.ring, len(self.polygon))
        return arrays.nest(
            arrays.nest(rings, self.polygon, len(self.row)), self.row, size
        )

    def edges(self) -> Edges:
        """Return the edges between consecutive distinct vertices, closing any open rings."""
        end = np.roll(self.point, -1)
        end[arrays.run_ends(self.ring)] = self.point[arrays.run_starts(self.ring)]
        row = self.row[self.polygon][self.ring]
        edges = Edges(
            row, self.point, end, np.full_like(row, UNLABELLED), np.ones_like(row)
        )
        return edges.take(self.point != end)


def simplify_rings(rings: Rings, tolerance: float) -> Rings:
    """Apply Douglas-Peucker simplification, vectorizing each recursion level across all rings."""
    point = rings.point
    keep = arrays.run_starts(rings.ring) | arrays.run_ends(rings.ring)
    pending = np.flatnonzero(~keep)
    while len(pending):
        retained = np.flatnonzero(keep)
        segment = np.searchsorted(retained, pending)
        anchor = point[retained[segment - 1]]
        chord = point[retained[segment]] - anchor
        offset = point[pending] - anchor
        fraction = np.clip(
            dot(offset, chord) / np.where(chord == 0, 1, dot(chord, chord)), 0, 1
        )
        distance = np.abs(offset - fraction * chord)
        max_distance = np.zeros(len(retained))
        np.maximum.at(max_distance, segment, distance)
        splits = max_distance[segment] > tolerance
        farthest = np.flatnonzero(
            splits & (distance >= max_distance[segment] - _TIE_TOLERANCE)
        )
        keep[pending[farthest[arrays.run_starts(segment[farthest])]]] = True
        pending = pending[splits & ~keep[pending]]
    return rings._replace(point=point[keep], ring=rings.ring[keep])


def polygonize(edges: Edges) -> tuple[Rings, np.ndarray]:
    """Build valid polygons from boundary edges and return them with their areas in km2.

    Edges must have the interior on their left. Each row's polygons are sorted by their minimum
    vertex, with ties broken by descending area.
    """
    start, end, node_coords = build_nodes(edges)
    order = np.argsort(start)
    start, end = start[order], end[order]
    edges = edges.take(order)._replace(start=node_coords[start], end=node_coords[end])

    head, steps_to_head = _trace_rings(edges, start, end)
    is_head = steps_to_head == 0
    first = np.flatnonzero(is_head)
    ring = (np.cumsum(is_head) - 1)[head]

    origin = edges.start[head]
    planar_area = np.bincount(ring, cross(edges.start - origin, edges.end - origin))
    km2 = np.copysign(
        np.bincount(ring, signed_area_km2(edges.start, edges.end)), planar_area
    )
    shell = find_enclosing_shells(edges, ring, planar_area)
    km2 = np.maximum(np.bincount(shell, km2, len(shell)), 0.0)

    is_shell = planar_area > 0
    ring_order = np.lexsort((~is_shell, shell, -km2[shell], start[first][shell]))
    shells = ring_order[is_shell[ring_order]]
    ring_rank = np.argsort(ring_order)
    vertex_ring = np.concatenate([ring_rank, ring_rank[ring]])
    steps_remaining = np.concatenate([np.bincount(ring), steps_to_head])
    vertex_order = np.argsort(vertex_ring * (len(ring) + 1) - steps_remaining)
    rings = Rings(
        point=np.concatenate([edges.start[first], edges.start])[vertex_order],
        ring=vertex_ring[vertex_order],
        polygon=np.cumsum(is_shell[ring_order]) - 1,
        row=edges.row[first][shells],
    )
    return rings, km2[shells]


def find_enclosing_shells(
    edges: Edges, ring: np.ndarray, area: np.ndarray
) -> np.ndarray:
    """Map each hole to its smallest enclosing shell, and every other ring to itself.

    ``ring`` holds the ring index of each edge. Shells are the rings with positive ``area``.
    """
    shell = np.arange(len(area))
    shell_edges = np.flatnonzero(area[ring] > 0)
    hole_edges = np.flatnonzero(area[ring] <= 0)
    height = np.abs((edges.end - edges.start).imag[hole_edges])
    hole_edges = hole_edges[np.lexsort((height, ring[hole_edges]))]
    hole_edges = hole_edges[arrays.run_ends(ring[hole_edges])]
    shell_edges = shell_edges[np.isin(edges.row[shell_edges], edges.row[hole_edges])]

    midpoint = (edges.start[hole_edges] + edges.end[hole_edges]) / 2
    hits = cast_rays_east(edges.take(shell_edges), edges.row[hole_edges], midpoint)
    pairs = [
        ring[hole_edges[ray]] * len(area) + ring[shell_edges[edge]]
        for edge, ray in hits
    ]
    pairs, crossings = np.unique(np.concatenate(pairs), return_counts=True)
    hole, enclosing = np.divmod(pairs[crossings % 2 == 1], len(area))
    smallest = np.lexsort((area[enclosing], hole))
    smallest = smallest[arrays.run_starts(hole[smallest])]
    shell[hole[smallest]] = enclosing[smallest]
    return shell


def _trace_rings(
    edges: Edges, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first edge of each edge's ring and the number of forward steps to reach it.

    Edges must be sorted by start node.
    """
    degree = np.bincount(start)
    if not np.array_equal(degree, np.bincount(end)):
        raise ArithmeticError("a polygon boundary does not close")
    successor = (np.cumsum(degree) - degree)[end]
    incoming = np.flatnonzero(degree[end] > 1)
    outgoing = np.flatnonzero(degree[start] > 1)
    in_angle = np.angle((edges.start - edges.end)[incoming])
    out_angle = np.angle((edges.end - edges.start)[outgoing])

    def link_edges(in_node: np.ndarray, out_node: np.ndarray, outside: bool) -> None:
        """Link each incoming edge to an adjacent outgoing edge. The two alternate around a node."""
        in_order = np.lexsort((in_angle, in_node))
        out_order = np.lexsort((out_angle, out_node))
        node = out_node[out_order]
        first = np.searchsorted(node, node, "left")
        stop = np.searchsorted(node, node, "right")
        shift = int(outside) - (in_angle[in_order[first]] < out_angle[out_order[first]])
        adjacent = first + (np.arange(len(node)) - first + shift) % (stop - first)
        successor[incoming[in_order]] = outgoing[out_order[adjacent]]

    # Following the interior at every junction separates polygons that touch at a point. Following
    # the exterior within each resulting cycle then separates holes from the shells they touch.
    if len(incoming):
        link_edges(end[incoming], start[outgoing], outside=False)
        cycle_offset = _find_cycles(successor)[0] * len(degree)
        link_edges(
            (cycle_offset + end)[incoming],
            (cycle_offset + start)[outgoing],
            outside=True,
        )
    return _find_cycles(successor)


def _find_cycles(successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of a permutation, return its cycle's minimum and the steps to reach it."""
    cycle_min = np.arange(len(successor))
    steps = np.zeros_like(successor)
    stride = 1
    while (found_smaller := cycle_min[successor] < cycle_min).any():
        steps = np.where(found_smaller, stride + steps[successor], steps)
        cycle_min = np.where(found_smaller, cycle_min[successor], cycle_min)
        successor = successor[successor]
        stride = 2 * stride
    return cycle_min, steps
