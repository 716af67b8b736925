"""Binary parsing of ESRI shapefiles (1998 technical description) and their dBASE III tables.

:func:`read_layout` parses the headers, :func:`read_chunk` reads the raw bytes of a record range,
and :func:`decode_chunk` decodes them, so Spark can split a large shapefile across many tasks. Files
are accessed only through ``len`` and slicing, so they do not have to be loaded into memory.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from seaquilt.functions.names import clean_names
from seaquilt.kernels import arrays
from seaquilt.kernels.rings import Rings, find_enclosing_shells

RECORDS_PER_CHUNK = 256
# Exceptions raised by corrupt input, such as a truncated buffer or an unknown encoding.
DECODING_ERRORS = (ValueError, LookupError, struct.error)

_FILE_CODE = 9994
_HEADER_BYTES = 100
_RECORD_HEADER_BYTES = 8
_INDEX_ENTRY_BYTES = 8
_SHAPE_KINDS = {0: None, 1: "POINT", 5: "POLYGON", 8: "MULTIPOINT"}
_FIELD_BYTES = 32
_END_OF_FIELDS = 0x0D
_DELETED = b"*"


def read_layout(shp: bytes, shx: bytes, dbf: bytes, encoding: str) -> dict:
    """Validate the file headers and return the record count and dbf field layout."""
    code, n_words = struct.unpack_from(">i20xi", shp[:_HEADER_BYTES])
    if code != _FILE_CODE:
        raise ValueError("the shp file is no shapefile")
    if 2 * n_words != len(shp):
        raise ValueError(
            f"the shp file has {len(shp)} bytes, but its header says {2 * n_words}"
        )

    n_records, table_start, row_bytes = struct.unpack_from("<4xIHH", dbf[:_FIELD_BYTES])
    n_shapes = (len(shx) - _HEADER_BYTES) / _INDEX_ENTRY_BYTES
    if n_records != n_shapes or table_start + n_records * row_bytes > len(dbf):
        raise ValueError("the dbf file does not hold one row per shape")
    header, names, widths = dbf[:table_start], [], []
    for offset in range(_FIELD_BYTES, table_start - _FIELD_BYTES, _FIELD_BYTES):
        if header[offset] == _END_OF_FIELDS:
            break
        name, width = struct.unpack_from("11s5xB", header, offset)
        names.append(name.partition(b"\0")[0].decode(encoding))
        widths.append(width)
    if 1 + sum(widths) > row_bytes:
        raise ValueError("the dbf fields are wider than its rows")
    sizes = {"n_records": n_records, "table_start": table_start, "row_bytes": row_bytes}
    return {
        "encoding": encoding,
        "fields": clean_names(names),
        "widths": widths,
    } | sizes


def read_chunk(shp: bytes, shx: bytes, dbf: bytes, layout: dict, first: int) -> dict:
    """Return ``layout`` plus a chunk's raw ``shapes`` and ``rows``, from record ``first`` on."""
    bounds = np.array(
        [first - 1, min(first - 1 + RECORDS_PER_CHUNK, layout["n_records"])]
    )
    entries = np.frombuffer(
        shx[slice(*_HEADER_BYTES + _INDEX_ENTRY_BYTES * bounds)], ">u4"
    )
    offsets, lengths = 2 * entries.astype(np.int64).reshape(-1, 2).T
    spans = np.stack([offsets, offsets + lengths], axis=1) + _RECORD_HEADER_BYTES
    # Editors move enlarged shapes to the end of the file, so issue one read per contiguous run.
    breaks = np.flatnonzero(offsets[1:] != spans[:-1, 1]) + 1
    shapes = []
    for run in filter(len, np.split(spans, breaks)):
        raw = shp[run[0, 0] : run[-1, 1]]
        shapes += [raw[start:end] for start, end in run - run[0, 0]]

    row_bytes = layout["row_bytes"]
    table = dbf[slice(*layout["table_start"] + row_bytes * bounds)]
    rows = [
        table[offset : offset + row_bytes] for offset in range(0, len(table), row_bytes)
    ]
    return layout | {"first": first, "shapes": shapes, "rows": rows}


def decode_chunk(chunk: dict) -> Iterator[dict]:
    """Yield the decoded records of a chunk, skipping those marked as deleted."""
    ends = np.cumsum([1, *chunk["widths"]]).tolist()
    for record_no, (shape, row) in enumerate(
        zip(chunk["shapes"], chunk["rows"]), chunk["first"]
    ):
        if not row.startswith(_DELETED):
            texts = (
                row[start:end].decode(chunk["encoding"])
                for start, end in zip(ends, ends[1:])
            )
            attributes = [
                (f, text.strip(" \0") or None)
                for f, text in zip(chunk["fields"], texts)
            ]
            yield {"record_no": record_no, "attributes": attributes} | _decode_shape(
                shape
            )


def coordinate_column(records: list[list]) -> pa.ListArray:
    """Build one Arrow array from the records' decoded ``coords`` by concatenating buffers."""
    polygons = [polygon for record in records for polygon in record]
    rings = [ring for polygon in polygons for ring in polygon]
    points = np.concatenate([np.empty(0, complex), *rings])
    nested = arrays.struct(x=points.real, y=points.imag)
    for level in (rings, polygons, records):
        nested = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, level)], dtype=np.int32), nested
        )
    return nested


def _decode_shape(content: bytes) -> dict:
    (shape_type,) = struct.unpack_from("<i", content)
    if shape_type not in _SHAPE_KINDS:
        raise ValueError(f"shape type {shape_type} is not supported")
    kind = _SHAPE_KINDS[shape_type]
    polygons = []
    n_shells = 0
    n_holes = 0
    if kind == "POINT":
        polygons = _read_points(content, 4, 1).reshape(-1, 1, 1)
    elif kind == "MULTIPOINT":
        polygons = _read_points(
            content, 40, *struct.unpack_from("<I", content, 36)
        ).reshape(-1, 1, 1)
    elif kind == "POLYGON":
        n_rings, n_points = struct.unpack_from("<II", content, 36)
        starts = np.frombuffer(content, "<i4", n_rings, 44)
        polygons, n_shells = _polygons(
            _read_points(content, 44 + 4 * n_rings, n_points), starts
        )
        n_holes = n_rings - n_shells
    return {"kind": kind, "n_shells": n_shells, "n_holes": n_holes, "coords": polygons}


def _read_points(content: bytes, offset: int, count: int) -> np.ndarray:
    points = np.frombuffer(content, "<c16", count, offset)
    if not np.isfinite(points).all():
        raise ValueError("a coordinate is not finite")
    return points


def _polygons(points: np.ndarray, starts: np.ndarray) -> tuple[list, int]:
    """Group rings into polygons and return them with the number of shells (clockwise rings).

    Each hole is assigned to its enclosing shell, or becomes its own polygon if it has none.
    """
    ring_ids = np.arange(len(starts))
    vertex_ring = np.repeat(ring_ids, np.diff(starts, append=len(points)))
    if len(vertex_ring) != len(points):
        raise ValueError("the rings of a polygon leave out vertices")
    edges = Rings(points, vertex_ring, ring_ids, ring_ids).edges()
    origin = points[starts[edges.row]]
    cross_products = arrays.cross(edges.end - origin, edges.start - origin)
    area = np.bincount(edges.row, cross_products, len(ring_ids))
    shell = ring_ids
    if (area <= 0).any():
        shell = find_enclosing_shells(
            edges._replace(row=np.zeros_like(edges.row)), edges.row, area
        )

    rings = np.split(points, starts[1:])
    polygons = {i: [rings[i]] for i in ring_ids[shell == ring_ids]}
    for hole in ring_ids[shell != ring_ids]:
        polygons[shell[hole]].append(rings[hole])
    return list(polygons.values()), int((area > 0).sum())
