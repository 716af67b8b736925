"""Tests for the zone jobs on synthetic boxes along the equator, including edge-case rows."""

import pytest

from seaquilt.plans import (
    attribution,
    coverage,
    layers,
    masterdata,
    policy,
    rasters,
    zones,
)
from tests.support import (
    box,
    points,
    polygon,
    make_effort_record,
    collect_row_set,
    write_tables,
)

WEST = polygon(box(0, 0, 2, 2))
ATOLL = polygon(box(2, 0, 4, 2), box(2.5, 0.5, 3.7, 1.7))


def site(feature_id, iso3, rep_area, geom):
    return {
        "feature_id": feature_id,
        "wdpaid": 1,
        "iso3": iso3,
        "rep_area": rep_area,
        "geom": geom,
    }


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    hours_by_cell = {(1, 1): 4, (1, 2): 2, (1, 3): 100, (1, 4.5): 0, (1, 9): 100}
    return write_tables(
        tmp_path_factory.mktemp("world"),
        effort_raw=[
            make_effort_record("2014-01-01", *cell, None, hours)
            for cell, hours in hours_by_cell.items()
        ],
        eez=[
            (1, "", "AAA", WEST),
            (2, "", "AAA", polygon(box(0.5, 0.5, 1.5, 1.5))),
            (3, "", "BBB", ATOLL),
            (4, "", None, polygon(box(4, 0, 5, 2))),
            (5, "", "CCC", None),
        ],
        ecoregions=[
            ("Reefs", "Tropics", "Warm", polygon(box(-1, -1, 4, 3))),
            ("Banks", "Tropics", "Warm", polygon(box(4, -1, 6, 3))),
            ("Nowhere", "Poles", "Cold", polygon()),
        ],
        country_regions=[
            ("AAA", "North America"),
            ("BBB", "North America"),
            ("NA", None),
        ],
        mpa_polygons=[
            site(1, "AAA", 10, WEST),
            site(2, "BBB", None, WEST),
            site(3, "AAA;BBB", 5, ATOLL),
            site(4, "AAA", 5, None),
        ],
        mpa_points=[site(1, None, 0, points((2, 1), (8, 6)))],
    )


def test_masterdata_counts_border_cells_in_both_zones_and_only_same_country_sites(
    spark, world
):
    masterdata_df = masterdata.zone_masterdata(spark, world)
    assert sorted(
        masterdata_df.select("eez_ecoregion", "hours", "percent_protected").collect()
    ) == [
        ("AAA_Reefs", 6, pytest.approx(2)),
        ("BBB_Reefs", 2, None),
    ]


def test_union_coverage_deduplicates_sites_and_ignores_touching_sites(spark, world):
    rows = coverage.coverage_by_union(spark, world).collect()
    assert {row[:2]: row.protected_fraction for row in rows} == pytest.approx(
        {("AAA", "Reefs"): 1, ("BBB", "Reefs"): 1, ("NA", "Banks"): 0}
    )


def test_realms_are_dissolved_and_unfished_zones_have_null_hours(spark, world):
    realms_df = layers.dissolve_realms(spark, world).drop("area_km2")
    assert collect_row_set(realms_df) == {("Warm", 2, 1, 0), ("Cold", 1, 0, 0)}
    realm_effort = collect_row_set(
        zones.effort_by_realm(spark, world), "eez_realm", "n_cells", "hours"
    )
    assert realm_effort == {
        ("AAA Warm", 2, 6),
        ("BBB Warm", 1, 2),
        ("NA Warm", 0, None),
    }


def test_zone_share_is_null_if_any_reported_area_is_null(spark, world):
    coverage_df = attribution.coverage_by_centroid(spark, world)
    assert collect_row_set(
        coverage_df, "source", "feature_id", "iso3", "zone_share"
    ) == {
        ("polygons", 1, "AAA", None),
        ("polygons", 2, "AAA", None),
        ("points", 1, "AAA", None),
        ("points", 1, "BBB", 0),
    }


def test_unmatched_centroids_are_assigned_to_nearest_zone(spark, world):
    assert sorted(attribution.nearest_zone_assignment(spark, world).collect()) == [
        ("points", 1, 2, "NA", "Banks", 5),
        ("polygons", 3, 1, "BBB", "Reefs", pytest.approx(0.44375)),
    ]


@pytest.mark.parametrize(
    "job",
    [
        zones.build_zones,
        policy.policy_effect,
        policy.robust_se,
        rasters.monthly_mean_raster,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
