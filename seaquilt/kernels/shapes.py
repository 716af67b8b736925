"""Arrow kernels that implement the column functions in :mod:`seaquilt.functions.shapes`."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa

from seaquilt.kernels import arrays
from seaquilt.kernels.edges import TOLERANCE, Edges, boundary, merge_seam_edges
from seaquilt.kernels.ellipsoid import signed_area_km2
from seaquilt.kernels.rings import Rings, polygonize, simplify_rings

FAN_IN = 16

_BYTES_PER_SLICE = 1 << 19
_EDGES_PER_BAND = 16


def _apply_in_slices(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Wrap a kernel to process each batch in slices, so temporary arrays fit in the CPU cache."""

    @wraps(function)
    def wrapper(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(*batch_slice) for batch_slice in _split_batch(columns)]
        )

    return wrapper


def _split_batch(columns: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    """Recursively halve a batch until each slice fits the byte limit or has a single row.

    Size is checked per slice because large rows are often clustered.
    """
    size = len(columns[0])
    if size <= 1 or sum(column.nbytes for column in columns) <= _BYTES_PER_SLICE:
        yield columns
    else:
        yield from _split_batch([column.slice(0, size // 2) for column in columns])
        yield from _split_batch([column.slice(size // 2) for column in columns])


@_apply_in_slices
def even_odd_outline(coords: pa.Array) -> pa.Array:
    edges = Rings.from_arrow(coords).edges()
    return boundary(edges, lambda winding: winding % 2 == 1).to_arrow(len(coords))


@_apply_in_slices
def union_outline(outlines: pa.Array) -> pa.Array:
    union_edges = boundary(Edges.from_arrow(outlines), lambda winding: winding > 0)
    return merge_seam_edges(union_edges).to_arrow(len(outlines))


@_apply_in_slices
def stepwise_union(groups: pa.Array) -> pa.Array:
    (group, outlines), results = arrays.unnest(groups), []
    while True:
        is_merged = np.bincount(group)[group] == 1
        edges = Edges.from_arrow(outlines.filter(is_merged))
        results.append(edges._replace(row=group[is_merged][edges.row]))
        if is_merged.all():
            return Edges.concat(results).to_arrow(len(groups))
        group, (parent, values) = group[~is_merged], arrays.unnest(
            outlines.filter(~is_merged)
        )
        starts = (np.arange(len(group)) - np.searchsorted(group, group)) % FAN_IN == 0
        outlines = union_outline(
            arrays.nest(values, (np.cumsum(starts) - 1)[parent], starts.sum())
        )
        group = group[starts]


@_apply_in_slices
def shared_outline(outlines: pa.Array, others: pa.Array) -> pa.Array:
    size = len(outlines)
    sides = Edges.from_arrow(outlines), Edges.from_arrow(others)
    souths, norths = zip(
        *(_extent_per_row(side.row, *side.latitude_span(), size) for side in sides)
    )
    wests, _ = zip(
        *(_extent_per_row(side.row, *side.longitude_span(), size) for side in sides)
    )
    south = np.maximum(*souths)
    north = np.minimum(*norths)
    west = np.maximum(*wests)

    # Winding numbers use eastward rays, so edges north, south or west of the shared bounding box
    # can be pruned. After pruning, the winding numbers are only valid inside that box.
    edges = Edges.concat(sides)
    (low, high), (_, right) = edges.latitude_span(), edges.longitude_span()
    gap = np.max(
        [south[edges.row] - high, low - north[edges.row], west[edges.row] - right],
        axis=0,
    )
    overlap = boundary(edges.take(gap <= 40 * TOLERANCE), lambda winding: winding > 1)
    (low, high), (left, _), row = (
        overlap.latitude_span(),
        overlap.longitude_span(),
        overlap.row,
    )
    overshoot = np.max([south[row] - low, high - north[row], west[row] - left], axis=0)
    return overlap.take(overshoot <= 20 * TOLERANCE).to_arrow(size)


@_apply_in_slices
def polygons(outlines: pa.Array) -> pa.Array:
    size = len(outlines)
    rings, km2 = polygonize(Edges.from_arrow(outlines))
    areas = arrays.nest(pa.array(km2, pa.float64()), rings.row, size)
    total_km2 = np.bincount(rings.row, km2, size).astype(float)
    return arrays.struct(coords=rings.to_arrow(size), piece_km2=areas, km2=total_km2)


@_apply_in_slices
def polygon_km2(coords: pa.Array) -> pa.Array:
    edges = Rings.from_arrow(coords).edges()
    return pa.array(np.abs(_signed_area_per_row(edges, len(coords))))


@_apply_in_slices
def outline_km2(outlines: pa.Array) -> pa.Array:
    return pa.array(_signed_area_per_row(Edges.from_arrow(outlines), len(outlines)))


@_apply_in_slices
def latitude_bands(coords: pa.Array) -> pa.Array:
    size = len(coords)
    edges = Rings.from_arrow(coords).edges().fingerprinted()
    row, (low, high) = edges.row, edges.latitude_span()
    south, north = _extent_per_row(row, low, high, size)
    height = np.maximum(north - south, TOLERANCE)

    # Cap the band count so that replicating edges across bands at most doubles the shape's size.
    avg_crossings = np.bincount(row, high - low, size) / height
    n_bands = np.bincount(row, minlength=size) // np.maximum(
        avg_crossings, _EDGES_PER_BAND
    )
    n_bands = np.maximum(n_bands.astype(np.int64), 1)

    def get_band_index(latitude: np.ndarray) -> np.ndarray:
        band = ((latitude - south[row]) / height[row] * n_bands[row]).astype(np.int64)
        return (np.cumsum(n_bands) - n_bands)[row] + np.minimum(band, n_bands[row] - 1)

    def group_by_band(band_edges: Edges, band: np.ndarray) -> pa.Array:
        bands = band_edges._replace(row=band).to_arrow(n_bands.sum())
        return arrays.nest(bands, np.repeat(np.arange(size), n_bands), size)

    first_band = get_band_index(low)
    continuing_idx, continuing_band = arrays.expand_ranges(
        first_band + 1, get_band_index(high) + 1
    )
    return arrays.struct(
        south=south,
        height=height,
        starting=group_by_band(edges, first_band),
        continuing=group_by_band(edges.take(continuing_idx), continuing_band),
    )


def make_simplifier(tolerance: float) -> Callable[[pa.Array], pa.Array]:
    @_apply_in_slices
    def simplify(coords: pa.Array) -> pa.Array:
        return simplify_rings(Rings.from_arrow(coords), tolerance).to_arrow(len(coords))

    return simplify


def _signed_area_per_row(edges: Edges, size: int) -> np.ndarray:
    return np.bincount(edges.row, signed_area_km2(edges.start, edges.end), size).astype(
        float
    )


def _extent_per_row(
    row: np.ndarray, low: np.ndarray, high: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    row_min = np.full(size, np.inf)
    row_max = np.full(size, -np.inf)
    np.minimum.at(row_min, row, low)
    np.maximum.at(row_max, row, high)
    return row_min, row_max
