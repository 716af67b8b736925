"""Tests for dissolve, tiled union areas and overlap detection within a layer."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from seaquilt.operators import evaluation, tiled_union
from seaquilt.operators import overlaps as overlap_steps
from seaquilt.operators.components import connected_components
from seaquilt.operators.dissolve import FAN_IN, dissolve
from seaquilt.operators.features import repair_geometries
from seaquilt.operators.overlaps import Overlaps
from seaquilt.operators.spatial_join import PolygonLayer, clip_pairs
from seaquilt.operators.tiled_union import TiledUnion
from tests import brute_force
from tests.brute_force import edges_of, km2
from tests.support import box, make_dataframe, layer, polygon, collect_row_set


def make_random_triangles(seed, count, spread, size):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(0, spread, (count, 1, 2)) + [20, 50]
    return [
        polygon(ring.tolist()) for ring in centres + rng.uniform(0, size, (count, 3, 2))
    ]


def test_dissolve_removes_shared_borders_and_preserves_holes(spark):
    squares = [
        (x, y) for x in range(7) for y in range(7) if (x, y) not in [(2, 2), (3, 3)]
    ]
    assert len(squares) > FAN_IN
    geoms = [
        (1, polygon(box(x, y, x + 1, y + 1))) for x, y in [*squares, (0, 0), (7, 7)]
    ]
    dissolved_row, empty_row = sorted(
        dissolve(layer(spark, geoms + [(2, None)]), ["id"]).collect()
    )
    assert [len(rings) for rings in dissolved_row.geom.coords] == [3, 1]
    assert dissolved_row.n_features == len(geoms)
    assert dissolved_row.area_km2 == pytest.approx(
        km2([edges_of(geom) for _, geom in geoms])
    )
    assert (empty_row.n_features, empty_row.area_km2, empty_row.geom.coords) == (
        1,
        0,
        [],
    )


@pytest.mark.parametrize(
    "tile_degrees, tile_vertices", [(30.0, 10**6), (1.0, 10**6), (1.0, 40)]
)
def test_union_area_is_independent_of_tiling(spark, tile_degrees, tile_vertices):
    geoms = [
        polygon(box(0, 55, 9, 62), box(2, 57, 4, 59)),
        polygon([(3, 50), (12, 66), (1, 58)]),
    ]
    geoms += make_random_triangles(
        1, 300, spread=0.9, size=0.06
    ) + make_random_triangles(2, 2, spread=0.2, size=1.5)
    duplicates = geoms[2:6] * 80
    regions = [
        polygon(box(-9, 40, 40, 70)),
        polygon([(5, 49), (20.6, 49), (20.3, 61), (5, 62)]),
    ]
    regions += [polygon(box(5.2, 58, 5.3, 58.1)), polygon(box(-3, 55, 0, 62))]
    edges = [edges_of(geom) for geom in geoms]
    expected = {
        region_id: km2(edges, [edges_of(regions[region_id])]) for region_id in range(3)
    }

    union = TiledUnion(
        repair_geometries(layer(spark, geoms + duplicates)), tile_degrees, tile_vertices
    )
    areas_df = union.area_within(
        PolygonLayer(repair_geometries(layer(spark, regions)).drop("area_km2")), "km2"
    )
    assert dict(areas_df.collect()) == pytest.approx(expected, rel=1e-9)


def test_union_outlines_are_not_checkpointed_per_overlapping_region(
    spark, as_on_a_cluster, monkeypatch
):
    geoms = make_random_triangles(7, 30, spread=1.5, size=0.3) + make_random_triangles(
        8, 3, spread=0.5, size=3
    )
    regions = make_random_triangles(9, 60, spread=0.5, size=2.5)
    edges = [edges_of(geom) for geom in geoms]
    expected = {
        region_id: km2(edges, [edges_of(region)])
        for region_id, region in enumerate(regions)
    }
    expected = {region_id: area for region_id, area in expected.items() if area > 1e-6}
    union = TiledUnion(repair_geometries(layer(spark, geoms)))
    region_layer = PolygonLayer(
        repair_geometries(layer(spark, regions)).drop("area_km2")
    )

    dataframe_cls = type(spark.range(0))
    checkpointed_columns = []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or checkpoint(df),
    )
    assert dict(union.area_within(region_layer, "km2").collect()) == pytest.approx(
        expected, rel=1e-8
    )
    assert "_outline" not in checkpointed_columns


def count_shuffles_with_column(column, plans):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    return sum(f"{column}#" in columns for columns in exchange_inputs)


def test_outlines_are_shuffled_once_and_bands_are_never_shuffled_or_checkpointed(
    spark, settings, stored
):
    geoms = make_random_triangles(10, 40, spread=0.8, size=0.15)
    regions = make_random_triangles(11, 30, spread=0.5, size=2)
    edges = [edges_of(geom) for geom in geoms]
    expected = {
        region_id: km2(edges, [edges_of(region)])
        for region_id, region in enumerate(regions)
    }
    expected = {region_id: area for region_id, area in expected.items() if area > 1e-6}

    # This broadcast threshold fits the tile bounding boxes, but not the regions.
    settings({"spark.seaquilt.broadcastBytes": "10000"})
    union = TiledUnion(repair_geometries(layer(spark, geoms)))
    areas_df = union.area_within(
        PolygonLayer(repair_geometries(layer(spark, regions)).drop("area_km2")), "km2"
    )
    assert dict(areas_df.collect()) == pytest.approx(expected, rel=1e-8)
    columns, plans = zip(*stored)
    assert not any("_bands" in names for names in columns)
    assert (
        count_shuffles_with_column("_bands", plans)
        == count_shuffles_with_column("_coords", plans)
        == 0
    )
    assert (
        count_shuffles_with_column("_outline", plans[:-1])
        == count_shuffles_with_column("_outline", plans[-1:])
        == 1
    )


def test_union_handles_mix_of_multi_block_and_single_block_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiled_union, "_VERTICES_PER_BLOCK", 8)
    geoms = make_random_triangles(12, 50, spread=0.1, size=0.8) + make_random_triangles(
        13, 4, spread=2, size=2
    )
    region = polygon([(19, 49), (25, 50.2), (20.4, 55)])
    union = TiledUnion(repair_geometries(layer(spark, geoms + geoms[:5])))
    areas_df = union.area_within(
        PolygonLayer(repair_geometries(layer(spark, [region])).drop("area_km2")), "km2"
    )
    expected = km2([edges_of(geom) for geom in geoms], [edges_of(region)])
    assert dict(areas_df.collect()) == pytest.approx({0: expected}, rel=1e-9)


def test_overlaps_match_brute_force_for_duplicate_chained_and_touching_polygons(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(evaluation, "ROWS_PER_BLOCK", 2)
    geoms = make_random_triangles(4, 40, spread=1, size=0.3) + make_random_triangles(
        5, 2, spread=0.1, size=3
    )
    geoms += [polygon(box(x, 0, x + 1.5, 1)) for x in range(12)] + [
        polygon(box(0, 1, 1, 2))
    ]
    geoms += (
        [polygon(box(40, 0, 41, 1))] * 5 + [polygon([(0, 0), (1, 1)])] * 2 + [None] * 2
    )
    edges = [edges_of(geom) for geom in geoms]
    expected_areas = {
        (a, b): km2([edges[a]], [edges[b]])
        for a, b in combinations(range(len(geoms)), 2)
    }
    expected_areas = {
        pair: area for pair, area in expected_areas.items() if area > 1e-6
    }

    overlaps = Overlaps(layer(spark, geoms), "id")
    pairs = overlaps.pairs().collect()
    assert len(pairs) == len(expected_areas)
    assert {row[:2]: row.shared_km2 for row in pairs} == pytest.approx(expected_areas)
    assert dict(overlaps.groups().collect()) == brute_force.components(
        range(len(geoms)), expected_areas
    )


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_clipping_heavily_overlapping_polygons_avoids_partition_skew(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(evaluation, "ROWS_PER_BLOCK", 8)
    clip_inputs = []
    monkeypatch.setattr(
        overlap_steps, "clip_pairs", lambda df: clip_inputs.append(df) or clip_pairs(df)
    )
    overlapping_df = layer(
        spark, [polygon(box(0.1, 0.1, 0.5 + n / 1000, 0.5)) for n in range(400)]
    )
    assert collect_row_set(Overlaps(overlapping_df, "id").groups(), "group_id") == {
        (0,)
    }
    partition_sizes = count_rows_per_partition(clip_inputs[0])
    assert sum(partition_sizes) == 399 and max(partition_sizes) < 120

    zone = PolygonLayer(
        repair_geometries(layer(spark, [polygon(box(0, 0, 0.3, 1))])).select("geom")
    )
    partition_sizes = count_rows_per_partition(
        zone.clip(repair_geometries(overlapping_df))
    )
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 120


def test_connected_components_on_long_chains_and_star_graphs(spark, as_on_a_cluster):
    nodes = np.random.default_rng(6).permutation(3000).tolist()
    edges = list(zip(nodes[:1000], nodes[1:1001])) + [
        (nodes[1500], n) for n in nodes[1500:2500]
    ]
    edges += [(n, n + 1) for n in range(-500, -1)]
    expected = brute_force.components(range(-500, 3000), edges)
    components_df = connected_components(
        make_dataframe(spark, edges, "a long, b long").repartition(8), "a", "b"
    )
    assert collect_row_set(components_df) == {
        (node, min_node) for node, min_node in expected.items() if node != min_node
    }
    assert components_df.count() == len(collect_row_set(components_df))
