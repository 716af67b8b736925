"""Tests for feature table operators against hand-calculated results."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from seaquilt.functions import geometry as G
from seaquilt.functions.projection import EQUAL_AREA, reproject
from seaquilt.operators import features
from seaquilt.plans import layers, protected_areas
from tests.brute_force import extract_rings
from tests.support import (
    SCHEMAS,
    box,
    make_dataframe,
    layer,
    points,
    polygon,
    collect_row_set,
    write_tables,
)

BOW_TIE = [(0, 0), (2, 2), (2, 0), (0, 2)]


def test_repair_distinguishes_polygons_from_degenerate_geometries(spark, tmp_path):
    spiked_ring = [(0, 0), (1, 0), (1, 0), (1, 1), (3, 3), (1, 1), (0, 1)]
    geoms = [
        polygon(spiked_ring),
        polygon(BOW_TIE),
        polygon(box(0, 0, 4, 4), box(1, 1, 3, 3)),
    ]
    geoms += [polygon([(0, 0), (1, 1), (3, 3)]), polygon([(5, 5)] * 3), polygon(), None]
    sites = [
        {"feature_id": feature_id, "geom": geom}
        for feature_id, geom in enumerate(geoms)
    ]
    repaired_df = protected_areas.repair_polygons(
        spark, write_tables(tmp_path, mpa_polygons=sites)
    )
    rows = sorted(repaired_df.collect())
    expected = [
        (2, 1, 0),
        (2, 2, 0),
        (2, 1, 1),
        (1, 0, 0),
        (0, 0, 0),
        (None, 0, 0),
        (None, 0, 0),
    ]
    assert [row[1:4] for row in rows] == expected
    assert rows[0].area_km2 == pytest.approx(12308.78, abs=0.01)
    assert {row.area_km2 for row in rows[3:]} == {0}


def test_centroids_account_for_holes_and_may_lie_outside_polygon(spark):
    geoms = [polygon(BOW_TIE), polygon(box(0, 0, 4, 4), box(1, 1, 3, 3))]
    geoms.append(polygon(box(0, 0, 6, 3), box(1, 1, 3, 2)))
    centroids_df = features.to_centroids(
        features.repair_and_explode(layer(spark, geoms))
    )
    assert collect_row_set(centroids_df, "id", "piece", "lon", "lat") == {
        (0, 1, 0.333333, 1),
        (0, 2, 1.666667, 1),
        (1, 1, 2, 2),
        (2, 1, 3.125, 1.5),
    }


def test_point_buffer_area_increases_with_latitude(spark, tmp_path):
    sites = [
        {
            "feature_id": 1,
            "rep_area": 100,
            "geom": points((0, 0), (179.99, 60), (0, 89.5)),
        }
    ]
    sites += [
        {"feature_id": 2, "rep_area": area, "geom": points((0, 0))}
        for area in (0, -1, None)
    ]
    sites += [{"feature_id": 3, "rep_area": 100}]
    audit_df = protected_areas.buffer_area_audit(
        spark, write_tables(tmp_path, mpa_points=sites)
    )
    equator, north = sorted(audit_df.collect())
    assert equator[:5] == pytest.approx((1, 1, 100, 0.0506818, 99.284), rel=1e-5)
    assert north[:5] == pytest.approx((1, 2, 100, 0.1013636, 200.578), rel=1e-5)


def test_uncategorised_filter_requires_exact_match(spark):
    categories = ["II", "Not Reported", "not reported", "Not Assigned ", None]
    sites = [{"iucn_cat": category, "geom": points((1, 2))} for category in categories]
    site_dfs = (
        make_dataframe(spark, rows, SCHEMAS["mpa_points"]) for rows in ([], sites)
    )
    actual = collect_row_set(
        protected_areas.compute_site_centroids(*site_dfs), "iucn_cat"
    )
    assert actual == {
        (category,) for category in categories if category != "Not Reported"
    }


def test_simplify_drops_collapsed_shell_and_its_holes(spark):
    concave_geom = polygon(
        [(0, 0), (1, 0.05), (2, 0), (2, 2), (0, 2)], box(1, 1, 1.01, 1.01)
    )
    tiny_shell_geom = polygon(box(0, 0, 0.01, 0.01), box(5, 5, 9, 9))
    simplified = sorted(
        features.simplify(
            layer(spark, [concave_geom, tiny_shell_geom, None]), 0.1
        ).collect()
    )
    assert simplified[0].geom.asDict(True) == polygon(box(0, 0, 2, 2))
    assert simplified[1].geom.coords == simplified[2].geom.coords == []


def test_reprojection_round_trip(spark):
    geom = points((10, 20), (-180, -89.9), (179.9, 0), (3, 75.123456))
    projected_df = layer(spark, [geom]).select(
        reproject(col("geom"), EQUAL_AREA).alias("geom")
    )
    assert projected_df.first().geom.crs == EQUAL_AREA
    assert projected_df.first().geom.coords[0][0][0] == pytest.approx(
        (788468.351, 3060851.049), abs=1e-3
    )
    restored_geom = projected_df.select(reproject(col("geom"))).first()[0]
    for actual, expected in zip(
        extract_rings(restored_geom), extract_rings(geom), strict=True
    ):
        assert actual == pytest.approx(expected, abs=1e-7)


def test_rejects_unknown_crs(spark, tmp_path):
    countries = [(1, "PER", "", polygon(box(0, 0, 1, 1), crs="EPSG:3857"))]
    with pytest.raises(PySparkException, match="unknown coordinate system: EPSG:3857"):
        layers.coastline_layer(spark, write_tables(tmp_path, world_countries=countries))


def test_polygons_from_vertices_orders_closes_and_validates_rings(spark, tmp_path):
    square = [(0, 30, 1, 1), (0, 10, 0, 0), (0, 10, 0, 0), (0, 45, 0, 1), (0, 20, 1, 0)]
    outlines = {
        1: square,
        2: square
        + [(0, 99, 0, 0), (1, 1, 0.2, 0.2), (1, 2, 0.4, 0.2), (1, 3, 0.2, 0.4)],
        3: [(1, *rest) for _, *rest in square],
        4: square + [(0, 50, None, 1)],
        5: square + [(0, 50, 181, 1)],
        6: square + [(1, 1, 0.2, 0.2), (1, 2, 0.4, 0.2), (1, 3, 0.2, 0.2)],
    }
    rows = [
        (outline_id, *vertex)
        for outline_id, vertices in outlines.items()
        for vertex in vertices
    ]
    data_dir = write_tables(tmp_path, outline_vertices=rows)
    polygons_df = protected_areas.polygons_from_vertices(spark, data_dir)
    without_hole, with_hole, *rejected = sorted(polygons_df.collect())
    assert without_hole == (1, True, 1, 5, pytest.approx(12308.78, abs=0.01))
    assert with_hole[:4] == (2, True, 2, 9)
    assert rejected == [
        (outline_id, False, None, None, None) for outline_id in (3, 4, 5, 6)
    ]


def test_extracts_islands_with_optional_country_filter(spark):
    geom_with_hole = polygon(box(0, 0, 4, 4), box(1, 1, 3, 3))
    rows = [
        (1, "", "PER", geom_with_hole),
        (2, "", "KIR", None),
        (3, "", "KIR", geom_with_hole),
    ]
    eez_df = make_dataframe(spark, rows, SCHEMAS["eez"])
    assert collect_row_set(layers.islands(eez_df), "ring_id", "feature_id") == {
        (2, 1),
        (4, 3),
    }
    filtered_df = features.with_bounds(layers.islands(eez_df, ["KIR"]))
    assert collect_row_set(filtered_df, "feature_id", "geom.kind", *G.BOUNDS) == {
        (3, "POLYGON", 1, 1, 3, 3)
    }
