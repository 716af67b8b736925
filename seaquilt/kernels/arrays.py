"""Flat views of nested Arrow columns for vectorized batch processing.

Points are complex numbers: longitude is the real part and latitude the imaginary part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each pair uses about 100 bytes of temporary arrays, in every Python worker on an executor.
PAIRS_PER_BLOCK = 1 << 17


def unnest(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array, returning each element's parent list index and value."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def nest(values: pa.Array, parent_idx: np.ndarray, n_lists: int) -> pa.ListArray:
    """Build ``n_lists`` lists from values sorted by ``parent_idx``. Inverse of :func:`unnest`."""
    offsets = np.searchsorted(parent_idx, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def zip_lists(lists: pa.StructArray) -> pa.ListArray:
    """Convert structs of equal-length lists to lists of structs."""
    parents, values = zip(*map(unnest, lists.flatten()))
    return nest(struct(**dict(zip(lists.type.names, values))), parents[0], len(lists))


def points(
    values: pa.StructArray, x_field: str = "x", y_field: str = "y"
) -> np.ndarray:
    return values.field(x_field).to_numpy() + 1j * values.field(y_field).to_numpy()


def cross(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return 2D cross products, positive where ``v`` points to the left of ``u``."""
    return u.real * v.imag - u.imag * v.real


def dot(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return u.real * v.real + u.imag * v.imag


def run_starts(labels: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal, non-negative labels."""
    return np.diff(labels, prepend=-1) != 0


def run_ends(labels: np.ndarray) -> np.ndarray:
    """Return a mask of the last element in each run of equal, non-negative labels."""
    return np.diff(labels, append=-1) != 0


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``start[i] <= j < stop[i]``."""
    counts = stop - start
    index = np.repeat(np.arange(len(start)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - stop, counts)


def latitude_range_join(
    row: np.ndarray,
    min_lat: np.ndarray,
    max_lat: np.ndarray,
    probe_row: np.ndarray,
    probe_lat: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join latitude intervals to the probe latitudes they contain within the same row.

    Yields index pairs in bounded-size blocks. Rounding may match probes just outside an interval.
    """

    def sort_key(rows: np.ndarray, latitudes: np.ndarray) -> np.ndarray:
        return rows * 1024.0 + np.clip(latitudes, -500.0, 500.0)

    probe_keys = sort_key(probe_row, probe_lat)
    order = np.argsort(probe_keys)
    probe_keys = probe_keys[order]
    start = np.searchsorted(probe_keys, sort_key(row, min_lat), "left")
    stop = np.searchsorted(probe_keys, sort_key(row, max_lat), "right")
    block_ids = np.cumsum(stop - start) // PAIRS_PER_BLOCK
    for begin, end in pairwise([0, *np.flatnonzero(np.diff(block_ids)) + 1, len(row)]):
        interval_idx, match_idx = expand_ranges(start[begin:end], stop[begin:end])
        yield interval_idx + begin, order[match_idx]
