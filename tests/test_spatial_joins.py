"""Tests for point, box, overlay and nearest joins against brute force on synthetic geometries."""

from itertools import product

import numpy as np
import pytest

from seaquilt.functions.grid import BoundingBox
from seaquilt.operators import spatial_join
from seaquilt.operators.box_join import box_join, explode_to_tiles
from seaquilt.operators.cell_cover import (
    CellCover,
    clip_runs,
    buffer_runs,
    rasterize_runs,
)
from seaquilt.operators.features import repair_geometries
from seaquilt.operators.nearest import nearest_boundary
from seaquilt.operators.spatial_join import PolygonLayer
from tests import brute_force
from tests.brute_force import edges_of
from tests.support import box, make_dataframe, layer, polygon, collect_row_set

POLYGON_WITH_HOLE = polygon(box(0, 0, 4, 4), box(1, 1, 3, 3))
POINTS_SCHEMA = "lon double, lat double"


def make_self_intersecting_polygons(seed, count, west=-37, south=-4, size=9):
    """Generate random polygons with vertices on cell centres and rings that may self-intersect."""
    rng = np.random.default_rng(seed)
    vertex_offsets = (
        rng.integers(0, size, (rng.integers(3, 8), 2)) for _ in range(2 * count)
    )
    rings = [((ring + [west, south]) / 10).tolist() for ring in vertex_offsets]
    return [polygon(*rings[2 * i : 2 * i + 1 + i % 2]) for i in range(count)]


def make_repaired_layer(spark, geoms, key="id"):
    return repair_geometries(layer(spark, geoms, key)).drop("area_km2")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_on_a_cluster")


def test_cell_cover_and_polygon_point_joins_match_brute_force(spark, either_join):
    geoms = make_self_intersecting_polygons(1, 30)
    centres = [(x / 10, y / 10) for x, y in product(range(-38, -27), range(-5, 6))]
    expected = {
        (x, y, geom_id)
        for geom_id, edges in enumerate(map(edges_of, geoms))
        for x, y in centres
        if brute_force.covers([edges], x, y)
    }
    points_df = make_dataframe(spark, centres, POINTS_SCHEMA)
    tagged_df = CellCover.of(layer(spark, geoms), ["id"]).tag(points_df)
    located_df = PolygonLayer(
        make_repaired_layer(spark, geoms), tile_degrees=0.25
    ).locate(points_df)
    assert (
        sorted(tagged_df.collect()) == sorted(located_df.collect()) == sorted(expected)
    )


def test_adjacent_half_open_polygons_share_no_points(spark):
    geoms = [
        polygon(box(0, 0, 1, 1)),
        polygon(box(1, 0, 2, 1)),
        polygon(box(0, 1, 2, 2)),
    ]
    points_df = make_dataframe(
        spark, [(0, 0), (1, 0.5), (1, 1), (2, 0.5), (0.5, 2)], POINTS_SCHEMA
    )
    tagged_df = CellCover.of_runs(
        rasterize_runs(layer(spark, geoms), half_open=True), ["id"]
    ).tag(points_df)
    located_df = PolygonLayer(make_repaired_layer(spark, geoms)).locate(
        points_df, half_open=True
    )
    assert (
        collect_row_set(tagged_df)
        == collect_row_set(located_df)
        == {(0, 0, 0), (1, 0.5, 1), (1, 1, 2)}
    )


def test_rasterize_ignores_spikes_and_degenerate_polygons(spark):
    spike = [
        (0, 0),
        (0.1, 0),
        (0.1, 0.1),
        (0.4, 0.7),
        (0.25, 0.4),
        (0.1, 0.1),
        (0, 0.1),
    ]
    geoms = [
        polygon(spike),
        polygon([(1, 1), (1, 2)]),
        polygon([(1, 1), (2, 1)]),
        polygon(),
        None,
    ]
    assert collect_row_set(rasterize_runs(layer(spark, geoms))) == {
        (0, 0, 0, 1),
        (0, 1, 0, 1),
    }


def test_cell_cover_resolves_overlaps_to_minimum_key(spark):
    geoms = [(2010, polygon(box(0, 0, 2, 1))), (2005, polygon(box(1, 0, 9, 1)))]
    cover = CellCover.of(layer(spark, geoms, "since"), [], least=["since"])
    tagged_df = cover.tag(
        make_dataframe(spark, [(0.9, 0), (1, 0), (9, 1), (9.1, 1)], POINTS_SCHEMA),
        "left",
    )
    assert sorted(tagged_df.collect()) == [
        (0.9, 0, 2010),
        (1, 0, 2005),
        (9, 1, 2005),
        (9.1, 1, None),
    ]


def test_runs_are_clipped_and_buffered_across_antimeridian(spark):
    runs_df = make_dataframe(
        spark, [(0, -1800, 1799), (11, 0, 0)], "row long, first long, last long"
    )
    clipped_df = clip_runs(
        runs_df, BoundingBox(west=170.1, east=-145.1, south=-1, north=1)
    )
    assert collect_row_set(clipped_df) == {(0, 1701, 1799), (0, -1800, -1451)}
    edge_run_df = make_dataframe(
        spark, [(0, 1799, 1799, 12)], "row long, first long, last long, km int"
    )
    points_df = make_dataframe(
        spark,
        list(product([179.7, 179.8, 179.9, -180, -179.9], [0, 0.1, 0.2])),
        POINTS_SCHEMA,
    )
    tagged_df = CellCover.of_any(buffer_runs(edge_run_df, "km"), "near").tag(points_df)
    assert collect_row_set(tagged_df, "lon", "lat") == {
        (179.8, 0),
        (179.9, 0),
        (-180, 0),
        (179.9, 0.1),
    }


def test_box_join_returns_each_intersecting_pair_once_across_box_sizes(spark):
    rng = np.random.default_rng(2)
    corners = rng.integers(-64, 64, (300, 2)) / 16
    sizes = 2.0 ** rng.integers(-6, 5, (300, 2))
    boxes = np.hstack([corners, corners + sizes])
    rows = [(box_id, tuple(bounds)) for box_id, bounds in enumerate(boxes)]
    schema = (
        "{0} long, box_{0} struct<xmin double, ymin double, xmax double, ymax double>"
    )
    left_df = make_dataframe(spark, rows[:150], schema.format("a"))
    right_df = make_dataframe(spark, rows[150:], schema.format("b"))
    pairs_df = box_join(left_df, "box_a", right_df, "box_b", [1 / 16, 0.5, 4]).select(
        "a", "b"
    )
    assert sorted(pairs_df.collect()) == [
        (a, b)
        for a, b in product(range(150), range(150, 300))
        if brute_force.intersect_boxes(boxes[a], boxes[b]) is not None
    ]


def test_overlay_matches_brute_force(spark, either_join):
    angles = np.linspace(0, 2 * np.pi, 400, endpoint=False)
    star = (
        (1 + 0.4 * np.sin(9 * angles)) * np.array([np.cos(angles), np.sin(angles)]) / 2
    )
    zone_geoms = [
        polygon((star.T + [-3.2, 0]).tolist()),
        polygon(box(-9, -9, 9, 9)),
        *make_self_intersecting_polygons(3, 4),
    ]
    geoms = make_self_intersecting_polygons(4, 12) + make_self_intersecting_polygons(
        5, 6, west=-33, south=-1, size=3
    )
    clipped_df = PolygonLayer(make_repaired_layer(spark, zone_geoms, "zone"), 0.5).clip(
        repair_geometries(layer(spark, geoms))
    )
    areas = {
        (a, b): brute_force.km2([edges_of(geoms[a])], [edges_of(zone_geoms[b])])
        for a, b in product(range(len(geoms)), range(len(zone_geoms)))
    }
    expected = {pair: area for pair, area in areas.items() if area > 1e-6}
    actual = {(row.id, row.zone): row.area_km2 for row in clipped_df.collect()}
    assert actual == pytest.approx(expected, rel=1e-6)


def test_clip_ignores_touching_polygons_and_returns_multipart_overlap_as_one_row(spark):
    geoms = [
        polygon(box(-1, 1.5, 5, 2.5)),
        polygon(box(4, 0, 5, 1)),
        polygon(box(1, 1, 3, 3)),
    ]
    (row,) = (
        PolygonLayer(make_repaired_layer(spark, [POLYGON_WITH_HOLE], "zone"))
        .clip(repair_geometries(layer(spark, geoms)))
        .collect()
    )
    assert (row.id, row.geom.kind, len(row.geom.coords)) == (0, "MULTIPOLYGON", 2)


def test_shuffled_tile_join_input_excludes_vertices(
    spark, as_on_a_cluster, monkeypatch
):
    def box_join_spy(left_df, *args):
        input_columns.append(left_df.columns)
        return box_join(left_df, *args)

    input_columns = []
    monkeypatch.setattr(spatial_join, "box_join", box_join_spy)
    zones = PolygonLayer(
        make_repaired_layer(spark, [POLYGON_WITH_HOLE], "zone"), tile_degrees=0.5
    )
    clipped_df = zones.clip(
        repair_geometries(layer(spark, [polygon(box(-1, -1, 5, 5))] * 2))
    )
    assert sorted(clipped_df.select("id", "zone").collect()) == [(0, 0), (1, 0)]
    assert input_columns == [["_shape", "_box"]]


def test_nearest_boundary_matches_brute_force_at_any_distance(spark, either_join):
    rng = np.random.default_rng(6)
    geoms = [
        POLYGON_WITH_HOLE,
        polygon(box(6, 0, 7, 4)),
        polygon(box(-170, -80, 170, -79)),
        *make_self_intersecting_polygons(7, 5),
    ]
    points = [(2.0, 2.5), (5.0, 2.0), (180.0, 90.0)]
    points += (rng.uniform(-90, 90, (60, 2)) * [2, 1]).tolist()
    points += rng.uniform(-6, 8, (60, 2)).tolist()
    nearest_rows = nearest_boundary(
        make_dataframe(spark, points, POINTS_SCHEMA), layer(spark, geoms)
    ).collect()
    assert len(nearest_rows) == len(points)
    for row in nearest_rows:
        distances = np.array(
            [brute_force.distance(edges_of(g), row.lon, row.lat) for g in geoms]
        )
        assert row.distance_deg == pytest.approx(distances.min())
        assert row.id == np.argmax(distances <= distances.min() + 1e-9)


def test_nearest_boundary_returns_nulls_for_empty_layer(spark):
    nearest_df = nearest_boundary(
        make_dataframe(spark, [(1, 2)], POINTS_SCHEMA), layer(spark, [])
    )
    assert collect_row_set(nearest_df) == {(1, 2, None, None)}


def test_tile_count_is_bounded_for_box_exceeding_global_extent(spark):
    boxes_df = spark.sql(
        "SELECT named_struct('xmin', 0D, 'ymin', 0D, 'xmax', 1e7, 'ymax', 1e7) AS b"
    )
    assert explode_to_tiles(boxes_df, "b", [4.0]).count() == 51 * 51
    assert box_join(boxes_df, "b", boxes_df.toDF("c"), "c", [4.0]).count() == 1
