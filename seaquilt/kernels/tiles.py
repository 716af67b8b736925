"""Intersect one tile of a union with many regions without copying its outline per region.

A *stretch* is an original edge of the union, before tile borders split it into fragments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from seaquilt.kernels import arrays
from seaquilt.kernels.edges import SEAM, TOLERANCE, Edges, boundary, cast_rays_east
from seaquilt.kernels.ellipsoid import signed_area_km2

_EDGES_PER_PATCH = 32
_FLAGS_PER_SLICE = 1 << 20
_REGIONS_PER_SLICE = 256


class Tile:
    """A union's outline clipped to the tile ``bounds``, with the original edge of each fragment.

    ``box`` is the outline's bounding box. Geometry within ``margin`` of a tile border or an edge
    is treated as touching it.
    """

    def __init__(
        self,
        bounds: dict,
        box: dict,
        outline: Edges,
        stretches: pa.Array,
        margin: float,
    ):
        self._bounds = bounds
        self._box = box
        self._outline = outline
        self._margin = margin
        fragment = stretches.field("position").to_numpy()
        self._origin = outline.start.copy()
        self._goal = outline.end.copy()
        self._origin[fragment] = arrays.points(stretches, "x0", "y0")
        self._goal[fragment] = arrays.points(stretches, "x1", "y1")
        self._severed = np.isin(np.arange(len(outline.row)), fragment)
        is_first = (outline.label != SEAM) & (outline.start == self._origin)
        self._km2 = np.where(is_first, signed_area_km2(self._origin, self._goal), 0.0)
        self._patches = _Patches(outline)

    def km2(self) -> float:
        """Return the tile's area contribution to a region that fully contains it.

        Each stretch is counted in the tile where it starts.
        """
        return float(self._km2.sum())

    def shares(
        self, regions: pa.Array
    ) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
        """Yield partial intersection results for each slice of ``regions``.

        Each region is given by its edges that overlap the bounding box's latitude range. A result
        has three values per region: the area in km2 resolved in this tile, the region's own edges
        that touch a tile border, and the points where a stretch enters (``step`` 1) or leaves (-1)
        the region.
        """
        slice_size = min(max(_FLAGS_PER_SLICE // len(self._km2), 1), _REGIONS_PER_SLICE)
        for offset in range(0, len(regions), slice_size):
            yield self._measure(regions.slice(offset, slice_size))

    def _measure(self, regions: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        size = len(regions)
        region_edges = Edges.from_arrow(regions).fingerprinted()
        near, touched = self._patches.near(region_edges, size, self._margin)
        uncut = self._patches.enclosed(region_edges, touched) & ~near
        clipped, source = self._cut(region_edges, near)
        row, fragment = np.nonzero(uncut & self._severed)
        parts = Edges.concat([clipped, self._outline.take(fragment)._replace(row=row)])
        source = np.concatenate([source, fragment])

        inner = ~(self._on_border(parts.start) | self._on_border(parts.end))
        on_stretch = ~inner & (source >= 0) & (parts.label != SEAM)
        is_first = on_stretch & (
            np.abs(parts.start - self._origin[source]) <= 8 * TOLERANCE
        )
        km2 = np.where(
            inner, signed_area_km2(parts.start, parts.end), self._km2[source] * is_first
        )
        km2 = np.bincount(parts.row, km2, size) + (
            (uncut & ~self._severed) * self._km2
        ).sum(axis=1)
        crossings = self._breaks(parts.take(on_stretch), source[on_stretch], size)
        return (
            pa.array(km2),
            parts.take(~inner & (source < 0)).to_arrow(size),
            crossings,
        )

    def _cut(self, region_edges: Edges, near: np.ndarray) -> tuple[Edges, np.ndarray]:
        """Return the intersection outlines, excluding tile edges not flagged in ``near``.

        Also return the source tile edge index of each output edge, or -1 if it came from a region.
        """
        outline, (row, edge) = self._outline, np.nonzero(near)
        direction = np.sign(outline.end.imag - outline.start.imag)

        def compute_far_winding(region: np.ndarray, point: np.ndarray) -> np.ndarray:
            winding = np.zeros(len(point))
            for hit, ray in cast_rays_east(outline, np.zeros_like(region), point):
                winding += np.bincount(
                    ray, direction[hit] * ~near[region[ray], hit], len(point)
                )
            return winding.astype(np.int64)

        edges = Edges.concat([outline.take(edge)._replace(row=row), region_edges])
        source = np.concatenate([edge, np.full_like(region_edges.row, -1)])
        order = np.argsort(edges.label, kind="stable")
        ranked = edges.take(order)._replace(label=np.arange(len(order)))
        overlap = boundary(ranked, lambda winding: winding > 1, compute_far_winding)
        overlap = overlap.take(
            _signed_distance_to_box((overlap.start + overlap.end) / 2, self._box)
            >= -20 * TOLERANCE
        )
        parent = order[overlap.label]
        return overlap._replace(label=edges.label[parent]), source[parent]

    def _breaks(self, parts: Edges, source: np.ndarray, size: int) -> pa.Array:
        """Return the endpoints of ``parts``, excluding tile border points and stretch endpoints."""
        point = np.concatenate([parts.start, parts.end])
        original = np.concatenate([self._origin[source], self._goal[source]])
        row = np.tile(parts.row, 2)
        step = np.repeat([1, -1], len(source))
        idx = np.flatnonzero(
            (np.abs(point - original) > 8 * TOLERANCE) & ~self._on_border(point)
        )
        idx = idx[np.argsort(row[idx])]
        point, edge = point[idx], np.tile(source, 2)[idx]
        start, end = self._origin[edge], self._goal[edge]
        stretch = {"x0": start.real, "y0": start.imag, "x1": end.real, "y1": end.imag}
        crossings = arrays.struct(**stretch, x=point.real, y=point.imag, step=step[idx])
        return arrays.nest(crossings, row[idx], size)

    def _on_border(self, point: np.ndarray) -> np.ndarray:
        return _signed_distance_to_box(point, self._bounds) <= self._margin


class _Patches:
    """A spatial index that groups an outline's neighbouring edges into patches.

    Most patches can be classified as inside or outside a region with a single test.
    """

    def __init__(self, outline: Edges):
        self._middle = (outline.start + outline.end) / 2
        n_edges = len(outline.row)
        edges_per_strip = _EDGES_PER_PATCH * math.ceil(
            math.sqrt(n_edges / _EDGES_PER_PATCH)
        )
        strip = np.argsort(np.argsort(self._middle.imag)) // edges_per_strip
        self._order = np.lexsort((self._middle.real, strip))
        self._patch = np.argsort(self._order) // _EDGES_PER_PATCH
        self._first = np.arange(0, n_edges, _EDGES_PER_PATCH)
        self._stop = np.minimum(self._first + _EDGES_PER_PATCH, n_edges)
        self._low, self._high = _edge_bounds(outline.take(self._order))
        self._patch_low = np.minimum.reduceat(self._low, self._first, axis=1)[:, None]
        self._patch_high = np.maximum.reduceat(self._high, self._first, axis=1)[:, None]

    def near(
        self, region_edges: Edges, size: int, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flag, per region, the edges and patches whose bounding boxes overlap a region edge's."""
        near = np.zeros((size, len(self._order)), bool)
        touched = np.zeros((size, len(self._first)), bool)
        slice_size = max(_FLAGS_PER_SLICE // len(self._order), 1)
        for offset in range(0, len(region_edges.row), slice_size):
            batch = region_edges.take(slice(offset, offset + slice_size))
            low, high = _edge_bounds(batch)
            low, high = low - margin, high + margin
            overlaps = (self._patch_low <= high[..., None]) & (
                self._patch_high >= low[..., None]
            )
            query, patch = np.nonzero(overlaps.all(axis=0))
            touched[batch.row[query], patch] = True
            pair, edge = arrays.expand_ranges(self._first[patch], self._stop[patch])
            query = query[pair]
            overlaps = (self._low[:, edge] <= high[:, query]) & (
                self._high[:, edge] >= low[:, query]
            )
            overlaps = overlaps.all(axis=0)
            near[batch.row[query[overlaps]], self._order[edge[overlaps]]] = True
        return near, touched

    def enclosed(self, region_edges: Edges, touched: np.ndarray) -> np.ndarray:
        """Test whether each edge's midpoint is inside each region.

        A patch that the region's boundary does not touch needs only one ray cast.
        """
        stop = np.where(touched, self._stop, self._first + 1)
        pair, edge = arrays.expand_ranges(
            np.tile(self._first, len(touched)), stop.ravel()
        )
        region = pair // len(self._first)
        edge = self._order[edge]
        crossings = np.zeros(len(edge), np.int64)
        for _, ray in cast_rays_east(region_edges, region, self._middle[edge]):
            crossings += np.bincount(ray, minlength=len(edge))
        inside = np.zeros((len(touched), len(self._order)), bool)
        inside[region, edge] = crossings & 1
        return inside | (inside[:, self._order[self._first]] & ~touched).take(
            self._patch, axis=1
        )


def _edge_bounds(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum (longitude, latitude) of each edge as two (2, n) arrays."""
    low, high = map(np.stack, zip(edges.longitude_span(), edges.latitude_span()))
    return low, high


def _signed_distance_to_box(point: np.ndarray, box: dict) -> np.ndarray:
    """Return each point's distance to the box boundary: positive inside, negative outside."""
    x, y = point.real, point.imag
    return np.min(
        [x - box["xmin"], box["xmax"] - x, y - box["ymin"], box["ymax"] - y], axis=0
    )
