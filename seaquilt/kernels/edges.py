"""Polygon overlay: split edges at intersections and keep those separating interior from exterior.

Repair, union and intersection differ only in which winding numbers count as inside.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from seaquilt.kernels import arrays
from seaquilt.kernels.arrays import cross, dot

# Point-on-edge tolerance in degrees: about a micrometre, and well above rounding error.
TOLERANCE = 1e-11
UNLABELLED = 0
# Label for tile boundary edges. Merging coincident edges keeps the smallest label.
SEAM = np.iinfo(np.int64).max
_MAX_PASSES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Edges(NamedTuple):
    """The directed edges of a batch of geometries.

    ``row`` is each edge's row index in the batch and ``weight`` is its multiplicity.
    ``label`` identifies the input edge that it was split from.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    label: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_arrow(cls, outlines: pa.Array) -> Edges:
        row, values = arrays.unnest(outlines)
        start = arrays.points(values, "x0", "y0")
        end = arrays.points(values, "x1", "y1")
        has_label = "label" in values.type.names
        label = (
            values.field("label").to_numpy()
            if has_label
            else np.full_like(row, UNLABELLED)
        )
        return cls(row, start, end, label, np.ones_like(row))

    @classmethod
    def concat(cls, parts: Sequence[Edges]) -> Edges:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, index: np.ndarray) -> Edges:
        return self._make(field[index] for field in self)

    def fingerprinted(self) -> Edges:
        """Label each edge with a hash of its endpoints that is deterministic across tasks."""
        hashes = np.zeros(len(self.row), np.uint64)
        for coordinate in (
            self.start.real,
            self.start.imag,
            self.end.real,
            self.end.imag,
        ):
            hashes = (hashes ^ coordinate.view(np.uint64)) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        return self._replace(label=hashes.view(np.int64))

    def latitude_span(self) -> tuple[np.ndarray, np.ndarray]:
        y0, y1 = self.start.imag, self.end.imag
        return np.minimum(y0, y1), np.maximum(y0, y1)

    def longitude_span(self) -> tuple[np.ndarray, np.ndarray]:
        x0, x1 = self.start.real, self.end.real
        return np.minimum(x0, x1), np.maximum(x0, x1)

    def to_arrow(self, n_rows: int) -> pa.Array:
        row, start, end, label, _ = self.take(np.argsort(self.row, kind="stable"))
        values = arrays.struct(
            x0=start.real, y0=start.imag, x1=end.real, y1=end.imag, label=label
        )
        return arrays.nest(values, row, n_rows)


def boundary(
    edges: Edges,
    inside: Callable[[np.ndarray], np.ndarray],
    omitted: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Edges:
    """Return the boundary of the area whose winding number satisfies ``inside``.

    Output edges have the interior on their left. Input edges that split no others can be excluded
    if ``omitted`` returns their winding number contribution by row and point.
    """
    edges = _planarize(edges)
    midpoint = (edges.start + edges.end) / 2
    is_northward = edges.end.imag > edges.start.imag
    winding_delta = np.where(is_northward, edges.weight, -edges.weight)

    # A midpoint ray gives the winding number east of an edge, or north of a horizontal edge.
    left_winding = np.where(midpoint.imag < edges.end.imag, edges.weight, 0)
    for edge, ray in cast_rays_east(edges, edges.row, midpoint):
        left_winding += np.bincount(
            ray, winding_delta[edge] * (edge != ray), len(left_winding)
        ).astype(np.int64)
    if omitted:
        left_winding += omitted(edges.row, midpoint)

    left_inside = inside(left_winding)
    right_inside = inside(left_winding - edges.weight)
    return edges._replace(
        start=np.where(left_inside, edges.start, edges.end),
        end=np.where(left_inside, edges.end, edges.start),
        weight=np.ones_like(edges.weight),
    ).take(left_inside != right_inside)


def merge_seam_edges(edges: Edges) -> Edges:
    """Merge contiguous segments on each tile side, which would otherwise accumulate over unions."""
    seams = edges.take(edges.label == SEAM)
    direction = np.round(np.sign(seams.end - seams.start))
    order = np.lexsort(
        (dot(direction, seams.start), direction.real, direction.imag, seams.row)
    )
    seams = seams.take(order)
    direction = direction[order]
    is_run_start = arrays.run_starts(seams.row)
    is_run_start[1:] |= (direction[1:] != direction[:-1]) | (
        seams.start[1:] != seams.end[:-1]
    )
    merged = seams.take(is_run_start)._replace(end=seams.end[np.roll(is_run_start, -1)])
    return Edges.concat([edges.take(edges.label != SEAM), merged])


def cast_rays_east(
    edges: Edges, row: np.ndarray, origin: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of ``(edge, ray)`` hit indices for rays cast east just above each origin."""
    south, north = edges.latitude_span()
    upward = (edges.end - edges.start) * np.sign(edges.end.imag - edges.start.imag)
    for edge, ray in arrays.latitude_range_join(
        edges.row, south, north, row, origin.imag
    ):
        point = origin[ray]
        hit = (south[edge] <= point.imag) & (point.imag < north[edge])
        hit &= cross(upward[edge], point - edges.start[edge]) > 0
        yield edge[hit], ray[hit]


def build_nodes(edges: Edges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end node ids of each edge, and the position of each node.

    Nearly coincident points snap to one node. Node ids are ordered by row, longitude and latitude.
    """
    row = np.tile(edges.row, 2)
    point = np.concatenate([edges.start, edges.end])
    node_ids = _cluster(_cluster(row, point.real), point.imag)
    position = np.empty(node_ids.max(initial=-1) + 1, complex)
    position[node_ids] = point
    return *np.split(node_ids, 2), position


def _cluster(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Cluster nearly equal values within each group, assigning cluster ids in sort order."""
    rank = np.empty_like(group_ids)
    rank[np.argsort(values)] = np.arange(len(values))
    order = np.argsort(group_ids * len(values) + rank)
    has_gap = np.diff(values[order], prepend=-np.inf) > 4 * TOLERANCE
    cluster_ids = np.empty_like(group_ids)
    cluster_ids[order] = np.cumsum(has_gap | arrays.run_starts(group_ids[order])) - 1
    return cluster_ids


def _planarize(edges: Edges) -> Edges:
    """Split edges until those in the same row intersect only at their endpoints."""
    converged = []
    for _ in range(_MAX_PASSES):
        edges = _merge_coincident(edges)
        edge, point = _find_split_points(edges)
        converged.append(edges.take(~np.isin(edges.row, edges.row[edge])))
        if not len(edge):
            return Edges.concat(converged)
        segments = _cut(edges, edge, point)
        edges = segments.take(np.isin(segments.row, edges.row[edge]))
    raise ArithmeticError(
        f"polygon edges near {point[0].real}, {point[0].imag} keep crossing"
    )


def _merge_coincident(edges: Edges) -> Edges:
    """Merge into one eastward edge per node pair, summing signed weights and dropping zeros."""
    start, end, position = build_nodes(edges)
    low = np.minimum(start, end)
    high = np.maximum(start, end)
    pair_key = low * len(position) + high
    order = np.argsort(pair_key)
    run_offsets = np.flatnonzero(arrays.run_starts(pair_key[order]))
    weight = np.add.reduceat((edges.weight * np.sign(end - start))[order], run_offsets)
    label = np.minimum.reduceat(edges.label[order], run_offsets)
    first = order[run_offsets]
    merged = Edges(
        edges.row[first], position[low[first]], position[high[first]], label, weight
    )
    return merged.take(weight != 0)


def _find_split_points(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge index and point wherever another edge crosses an edge or ends on it."""
    south, north = edges.latitude_span()
    west, east = edges.longitude_span()
    east = east + TOLERANCE
    splits = []
    for a, b in arrays.latitude_range_join(
        edges.row, south, north + TOLERANCE, edges.row, south
    ):
        lon_overlaps = (west[a] <= east[b]) & (west[b] <= east[a])
        a, b = a[lon_overlaps], b[lon_overlaps]
        dedup_mask = (south[a] < south[b]) | (a < b)
        a, b = a[dedup_mask], b[dedup_mask]
        straddles_a, touches_a = _classify_intersections(edges, a, b)
        straddles_b, touches_b = _classify_intersections(edges, b, a)
        a = a[straddles_a & straddles_b]
        b = b[straddles_a & straddles_b]
        point = _intersection_points(edges.take(a), edges.take(b))
        splits += [(a, point), (b, point), *touches_a, *touches_b]
    edge, point = map(np.concatenate, zip(*splits))
    return edge, point


def _classify_intersections(
    edges: Edges, edge: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return whether ``other`` straddles the line of ``edge``, and its endpoints on ``edge``."""
    start, end = edges.start[edge], edges.end[edge]
    direction = end - start
    scaled_tolerance = TOLERANCE * np.abs(direction)
    sides, touches = [], []
    for point in (edges.start[other], edges.end[other]):
        offset = cross(direction, point - start)
        side = np.sign(offset) * (np.abs(offset) > scaled_tolerance)
        on_edge = (
            (side == 0)
            & (dot(direction, point - start) > 0)
            & (dot(direction, point - end) < 0)
        )
        sides.append(side)
        touches.append((edge[on_edge], point[on_edge]))
    return sides[0] * sides[1] < 0, touches


def _intersection_points(a: Edges, b: Edges) -> np.ndarray:
    """Return edge intersections, preserving the exact coordinate of meridians and parallels."""
    u, v = a.end - a.start, b.end - b.start
    point = a.start + u * (cross(b.start - a.start, v) / cross(u, v))
    x = np.where(v.real == 0, b.start.real, point.real)
    y = np.where(v.imag == 0, b.start.imag, point.imag)
    return x + 1j * y


def _cut(edges: Edges, edge: np.ndarray, point: np.ndarray) -> Edges:
    parent_idx = np.concatenate([np.arange(len(edges.row)), edge])
    start = np.concatenate([edges.start, point])
    order = np.lexsort((np.abs(start - edges.start[parent_idx]), parent_idx))
    parent_idx = parent_idx[order]
    start = start[order]
    end = np.where(
        arrays.run_ends(parent_idx), edges.end[parent_idx], np.roll(start, -1)
    )
    return edges.take(parent_idx)._replace(start=start, end=end)
