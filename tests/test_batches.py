"""Check that geometry UDFs receive small Arrow batches regardless of partition size."""

import math
from functools import partial

import pytest

from seaquilt import session
from seaquilt.functions import shapes
from seaquilt.operators import tiled_union
from seaquilt.plans import coverage
from tests.brute_force import edges_of, km2
from tests.support import box, polygon, write_tables

N_SITES = 240
BATCH_BYTES = 2048


def site(index):
    """Build one of a series of equal-sized, disjoint circular sites near the equator."""
    angles = [2 * math.pi * step / 40 for step in range(40)]
    return polygon(
        [(index / 50 + math.cos(a) / 200, 0.5 + math.sin(a) / 200) for a in angles]
    )


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    """Write a synthetic dataset in which one EEZ and one ecoregion contain all the sites."""
    return write_tables(
        tmp_path_factory.mktemp("world"),
        eez=[(1, "", "AAA", polygon(box(-1, -1, 6, 2)))],
        ecoregions=[("Reefs", "Tropics", "Warm", polygon(box(-2, -2, 7, 3)))],
        mpa_polygons=[
            {"feature_id": n, "wdpaid": n, "geom": site(n)} for n in range(N_SITES)
        ],
    )


@pytest.fixture
def all_sites_km2():
    return pytest.approx(N_SITES * km2([edges_of(site(0))]))


@pytest.fixture
def large_batches_fail(monkeypatch):
    """Make geometry UDFs raise if a batch, excluding its last row, exceeds the size limit."""
    original_batched = shapes._batched
    max_bytes = 2 * BATCH_BYTES

    def batched_with_limit(kernel, return_type):
        def run(*columns):
            size = sum(column[:-1].nbytes for column in columns)
            if size > max_bytes:
                raise MemoryError(f"a batch of {size} bytes")
            return kernel(*columns)

        return original_batched(run, return_type)

    monkeypatch.setattr(shapes, "_batched", batched_with_limit)
    monkeypatch.setattr(session, "SHAPE_BATCH_BYTES", BATCH_BYTES, raising=False)


def test_coverage_by_union_limits_batch_size(
    spark, world, large_batches_fail, all_sites_km2
):
    original_conf = spark.conf.getAll
    (zone,) = coverage.coverage_by_union(spark, world).collect()
    assert zone.protected_km2 == all_sites_km2
    assert spark.conf.getAll == original_conf
    assert spark.sparkContext.getLocalProperty(session.BATCH_SETTING) is None


def test_protection_by_region_limits_batch_size(
    spark, world, large_batches_fail, all_sites_km2
):
    regions = coverage.protection_by_region(spark, world).collect()
    expected = dict.fromkeys(["ecoregion", "province", "realm", "world"], all_sites_km2)
    assert {row.level: row.protected_km2 for row in regions} == expected


def test_skewed_tile_with_long_polygon_has_bounded_row_size(
    spark, tmp_path, monkeypatch
):
    """Synthetic sites cluster in one tile corner, crossed by a sliver and an ecoregion boundary."""
    corners = [
        (0.2 + column / 500, 0.3 + row / 500)
        for column in range(20)
        for row in range(20)
    ]
    sites = [
        polygon([(x, y), (x + 0.0013, y + 2e-4), (x + 4e-4, y + 0.001)])
        for x, y in corners
    ]
    sites += [polygon([(-0.5, 0.25), (1.5, 0.44), (1.5, 0.45)])] * 9
    regions = {
        "West": polygon([(-2, -2), (0.1, -2), (0.36, 3), (-2, 3)]),
        "East": polygon([(0.1, -2), (3, -2), (3, 3), (0.36, 3)]),
    }
    data_dir = write_tables(
        tmp_path,
        eez=[(1, "", "AAA", polygon(box(-3, -3, 4, 4)))],
        ecoregions=[(name, "Tropics", "Warm", geom) for name, geom in regions.items()],
        mpa_polygons=[
            {"feature_id": n, "wdpaid": n, "geom": geom} for n, geom in enumerate(sites)
        ],
    )
    original_merge = tiled_union._merge_tiles
    merged_dfs = []
    max_vertices = 50

    def merge_spy(*args):
        merged_dfs.append(original_merge(*args))
        return merged_dfs[-1]

    monkeypatch.setattr(tiled_union, "_merge_tiles", merge_spy)
    monkeypatch.setattr(
        coverage, "TiledUnion", partial(coverage.TiledUnion, tile_vertices=max_vertices)
    )
    rows = (
        coverage.protection_by_region(spark, data_dir)
        .filter("level = 'ecoregion'")
        .collect()
    )

    edges = [edges_of(geom) for geom in sites]
    expected = {name: km2(edges, [edges_of(geom)]) for name, geom in regions.items()}
    assert {row.ecoregion: row.protected_km2 for row in rows} == pytest.approx(
        expected, rel=1e-8
    )
    assert (
        merged_dfs[0].selectExpr("max(size(_outline))").first()[0] <= 4 * max_vertices
    )


def test_coverage_by_overlay_limits_batch_size(
    spark, world, large_batches_fail, all_sites_km2, stored
):
    (zone,) = coverage.coverage_by_overlay(spark, world).collect()
    assert (zone.n_footprints, zone.total_protected) == (N_SITES, all_sites_km2)
    slow_operators = "Cartesian", "NestedLoop", "SinglePartition"
    assert not any(
        operator in plan for _, plan in stored for operator in slow_operators
    )


def test_other_overlay_jobs_limit_batch_size(
    spark, world, large_batches_fail, all_sites_km2
):
    assert (
        coverage.cumulative_protection(spark, world).first().cumulative_km2
        == all_sites_km2
    )
    intersections = coverage.polygon_overlay_join(spark, world).collect()
    assert sum(row.cropped_mpa_area for row in intersections) == all_sites_km2
