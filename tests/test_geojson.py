"""Check that GeoJSON exports parse as standard JSON and round-trip losslessly."""

import json
from pathlib import Path

from seaquilt.plans import protected_areas
from seaquilt.sources.geojson import from_feature_lines, to_feature_lines
from seaquilt.sources.store import ProductStore
from tests.support import (
    GEOM_TYPE,
    box,
    make_dataframe,
    points,
    polygon,
    collect_row_set,
    write_tables,
)


def test_round_trip_preserves_geometries_and_attributes(spark):
    multipolygon = polygon(box(0, 0, 1 / 3, 1e-7), box(0.1, 2e-8, 0.2, 4e-8)) | {
        "kind": "MULTIPOLYGON"
    }
    multilinestring = polygon([(-180, 0.1), (179.9, 0.2)]) | {"kind": "MULTILINESTRING"}
    rows = [
        (1, 'Bahía "Norte",\n],[', multipolygon),
        (2, None, points((1, 2), (-3.5, 4))),
        (3, "", multilinestring),
        (4, " NA ", None),
    ]
    layer_df = make_dataframe(spark, rows, f"id long, name string, geom {GEOM_TYPE}")
    restored_df = from_feature_lines(
        to_feature_lines(layer_df), layer_df.drop("geom").schema
    )
    assert restored_df.collect() == layer_df.collect()


def test_export_writes_one_geojson_feature_per_footprint(spark, tmp_path):
    bow_tie = polygon([(0, 0), (2, 2), (2, 0), (0, 2)])
    data_dir = write_tables(
        tmp_path,
        mpa_polygons=[
            {"feature_id": 1, "geom": bow_tie},
            {"feature_id": 2, "geom": polygon()},
        ],
        mpa_points=[{"feature_id": 1, "rep_area": 10, "geom": points((5, 5))}],
    )
    exported_df = protected_areas.layer_export(spark, data_dir, tmp_path / "out")
    assert collect_row_set(exported_df, "source", "piece", "n_vertices") == {
        ("polygons", 1, 4),
        ("polygons", 2, 4),
        ("points", 1, 121),
    }
    export_dir = Path(
        ProductStore(spark, tmp_path / "out").get("mpa_footprints_geojson").path
    )
    lines = [
        line
        for part in export_dir.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    features = list(map(json.loads, lines))
    types = [(feature["type"], feature["geometry"]["type"]) for feature in features]
    assert types == [("Feature", "MultiPolygon")] * 3
    assert all(feature["properties"]["name"] is None for feature in features)


def test_export_reprojects_equal_area_layer_to_wgs84(spark, tmp_path):
    sites = [{"feature_id": 1, "geom": polygon(box(0, 0, 10, 20))}, {"feature_id": 2}]
    data_dir = write_tables(tmp_path, mpa_polygons=sites)
    out_dir = tmp_path / "out"
    protected_areas.reproject_equal_area(spark, data_dir, out_dir)
    exported_df = protected_areas.layer_export(
        spark, data_dir, out_dir, "equal_area_mpas"
    )
    bounds_df = exported_df.selectExpr("feature_id", "round(xmax, 6)", "round(ymax, 6)")
    assert collect_row_set(bounds_df) == {(1, 10, 20), (2, None, None)}
