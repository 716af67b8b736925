"""Property tests for polygon kernels on self-intersecting rings with shared vertices and edges."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_type

from seaquilt.functions.geometry import COORDS
from seaquilt.kernels import shapes
from seaquilt.kernels.edges import SEAM
from tests import brute_force
from tests.support import box, polygon

vertex_strategy = st.tuples(st.integers(0, 6), st.integers(0, 6)).map(
    lambda point: (-175.3 + point[0] / 10, 41.7 + point[1] / 10)
)
rings_strategy = st.lists(
    st.lists(vertex_strategy, min_size=1, max_size=8), min_size=1, max_size=3
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def column(*rows):
    return pa.array(
        [polygon(*rings)["coords"] for rings in rows], to_arrow_type(COORDS)
    )


def repair_coords(coords):
    return shapes.polygons(shapes.even_odd_outline(coords)).field("coords")


def planar_area(coords, row=0):
    return brute_force.plane_area(brute_force.edges_of({"coords": coords[row].as_py()}))


def layout(*rings):
    """Return the number of rings in each repaired polygon."""
    return [len(rings) for rings in repair_coords(column(rings))[0].as_py()]


@hypothesis_settings
@given(rings_strategy)
def test_repair_preserves_even_odd_area(rings):
    expected = brute_force.boundary([[brute_force.edges_of(polygon(*rings))]])
    area = planar_area(repair_coords(column(rings)))
    assert area == pytest.approx(brute_force.plane_area(expected), abs=1e-9)


@hypothesis_settings
@given(rings_strategy)
def test_repair_returns_simple_oriented_rings_and_is_idempotent(rings):
    repaired = repair_coords(column(rings))
    assert repair_coords(repaired).to_pylist() == repaired.to_pylist()
    for part in repaired[0].as_py():
        for ring_index, ring in enumerate(
            brute_force.extract_rings({"coords": [part]})
        ):
            assert len(np.unique(ring, axis=0)) == len(ring) - 1
            assert (brute_force.plane_area(brute_force.edges_of([ring])) > 0) == (
                ring_index == 0
            )


@hypothesis_settings
@given(rings_strategy, rings_strategy)
def test_union_and_intersection_areas_satisfy_inclusion_exclusion(first, second):
    repaired = repair_coords(column(first, second))
    a, b = outlines = shapes.even_odd_outline(repaired)
    intersection = shapes.polygons(
        shapes.shared_outline(outlines[:1], outlines[1:])
    ).field("coords")
    union = shapes.union_outline(pa.array([a.as_py() + b.as_py()], outlines.type))
    total = planar_area(intersection) + planar_area(
        shapes.polygons(union).field("coords")
    )
    assert total == pytest.approx(
        planar_area(repaired, 0) + planar_area(repaired, 1), abs=1e-9
    )


@hypothesis_settings
@given(st.lists(rings_strategy, min_size=2, max_size=5))
def test_batch_rows_are_repaired_independently(rows):
    repaired = repair_coords(column(*rows))
    for row, rings in enumerate(rows):
        assert planar_area(repaired, row) == pytest.approx(
            planar_area(repair_coords(column(rings)))
        )


@hypothesis_settings
@given(
    st.lists(vertex_strategy, min_size=3, max_size=30),
    st.sampled_from([0.013, 0.13, 0.27]),
)
def test_simplification_matches_recursive_douglas_peucker(ring, tolerance):
    (coords,) = shapes.make_simplifier(tolerance)(column([ring])).to_pylist()
    (actual,) = brute_force.extract_rings({"coords": coords})
    expected = brute_force.douglas_peucker(np.array([*ring, ring[0]]), tolerance)
    assert actual.tolist() == expected.tolist()


def test_repair_returns_expected_parts_and_holes():
    assert layout([(0, 0), (2, 2), (2, 0), (0, 2)]) == [1, 1]
    assert layout(box(0, 0, 1, 1), box(1, 1, 2, 2)) == [1, 1]
    assert layout(box(0, 0, 1, 1), box(1, 0, 2, 1)) == [1]
    assert layout(box(0, 0, 4, 4), [(0, 2), (2, 1), (2, 3)]) == [2]
    assert layout(box(0, 0, 4, 4), [(0, 2), (2, 1), (4, 2), (2, 3)]) == [1, 1]
    assert layout(box(0, 0, 5, 5), box(1, 1, 2, 2), box(2, 2, 3, 3)) == [3]
    assert layout(*(box(k, k, 9 - k, 9 - k) for k in range(4))) == [2, 2]
    assert layout(box(0, 0, 1, 1), box(0, 0, 1, 1)) == []


def test_parts_with_same_min_vertex_are_sorted_by_descending_area():
    region = shapes.polygons(
        shapes.even_odd_outline(
            column([[(0, 0), (1, -1), (1, -0.5)], [(0, 0), (3, 1), (3, 3)]])
        )
    )
    larger, smaller = region.field("piece_km2")[0].as_py()
    assert larger > smaller


def test_union_does_not_fragment_tile_seams():
    rectangles = column(*([box(x, 0, x + 2, 1)] for x in (0, 1, 1.5, 7)))
    edges = [
        edge | {"label": SEAM if edge["y0"] == edge["y1"] == 0 else index}
        for index, edge in enumerate(
            shapes.even_odd_outline(rectangles).flatten().to_pylist()
        )
    ]
    (union,) = shapes.union_outline(pa.array([edges])).to_pylist()
    assert [(e["x0"], e["x1"]) for e in union if e["label"] == SEAM] == [
        (0, 3.5),
        (7, 9),
    ]


def test_repair_returns_empty_coords_for_null_and_empty_geometries():
    coords = pa.array([None, [], [[]], [[[]]]], to_arrow_type(COORDS))
    assert repair_coords(coords).to_pylist() == [[]] * 4
    assert repair_coords(coords[:0]).to_pylist() == []


@pytest.mark.parametrize(
    ("bounds", "geodesic_km2"),
    [
        ((0, 0, 1, 1), 12308.778),
        ((0, 60, 1, 61), 6122.943),
        ((0, 20, 10, 30), 1118167.3),
    ],
)
def test_area_matches_exact_geodesic_area(bounds, geodesic_km2):
    (area,) = shapes.polygon_km2(column([box(*bounds)])).to_pylist()
    assert area == pytest.approx(geodesic_km2, rel=5e-8)


@pytest.mark.parametrize(
    "ring",
    [
        [(0, 20), (10, 30), (0, 22)],
        [(0, -40), (15, -41.5), (30, -40)],
        box(0, 70, 60, 80),
    ],
)
def test_area_of_long_thin_polygons_uses_geodesic_edges(ring):
    (area,) = shapes.polygon_km2(column([ring])).to_pylist()
    expected = brute_force.km2_under_geodesics(brute_force.edges_of(polygon(ring)))
    assert area == pytest.approx(abs(expected), rel=1e-5)


@pytest.mark.parametrize("pole", [-90, 90])
def test_equator_ring_closed_at_pole_has_hemisphere_area(pole):
    equator = [(lon, 0) for lon in range(-180, 181, 10)]
    (area,) = shapes.polygon_km2(
        column([[*equator, (180, pole), (-180, pole)]])
    ).to_pylist()
    assert area == pytest.approx(510_065_621.724 / 2)


def test_consecutive_large_rows_are_processed_in_small_slices(monkeypatch):
    angles = np.linspace(0, 2 * np.pi, 4000, endpoint=False)
    circle = [list(zip(np.cos(angles), np.sin(angles)))]
    square = [box(0, 0, 1, 1)]
    coords = pa.concat_arrays([column(square)] * 2000 + [column(circle)] * 30)
    original_boundary = shapes.boundary
    edge_counts = []
    monkeypatch.setattr(
        shapes,
        "boundary",
        lambda e, inside: edge_counts.append(len(e.row))
        or original_boundary(e, inside),
    )
    assert (
        shapes.even_odd_outline(coords).value_lengths().tolist()
        == [4] * 2000 + [4000] * 30
    )
    assert max(edge_counts) < 33_000


def test_union_of_full_block_has_bounded_peak_memory():
    ring = np.exp(2j * np.pi * np.arange(40) / 40) / 3
    rows = (
        [list(zip(ring.real + x, ring.imag + y))] for x in range(100) for y in range(15)
    )
    outlines = shapes.even_odd_outline(column(*rows))
    block = pa.ListArray.from_arrays([0, len(outlines)], outlines)
    tracemalloc.start()
    try:
        union = shapes.stepwise_union(block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert union.value_lengths().tolist() == [60_000]
    assert peak_bytes < 40 << 20
