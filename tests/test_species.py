"""Tests for the overlap of species ranges and land with protected sites, on synthetic boxes."""

import pytest

from seaquilt.plans import coverage, species
from tests.brute_force import edges_of, km2
from tests.support import box, polygon, make_effort_record, write_tables


def area(*bounds):
    return pytest.approx(km2([edges_of(polygon(box(*bounds)))]), rel=1e-4)


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    sites = [(1, box(1, 0, 2, 1)), (1, box(1, 0, 2, 1)), (1, box(1, 0.5, 2, 2))]
    sites += [(2, box(20, 0, 21, 1)), (3, None)]
    ranges = [
        (1, polygon(box(0, 0, 2, 1))),
        (1, polygon(box(0, 0, 2, 1))),
        (1, polygon(box(0, 0.5, 2, 2))),
        (2, polygon(box(2, 0, 3, 1))),
        (2, polygon(box(20, 0, 21, 1))),
        (3, polygon(box(0.5, -1, 2.5, 3), box(1, 0, 2, 2))),
        (4, None),
        (4, polygon([(0, 0), (1, 1)])),
    ]
    hours_by_cell = {
        (1, 0): 1,
        (1, 1): 2,
        (0.5, 2): 4,
        (0.5, 2.8): 8,
        (0.5, 1.5): 16,
        (9, 9): 32,
    }
    return write_tables(
        tmp_path_factory.mktemp("world"),
        effort_raw=[
            make_effort_record("2014-01-01", *cell, None, hours)
            for cell, hours in hours_by_cell.items()
        ],
        eez=[
            (1, "", "AAA", polygon(box(-1, -2, 1, 4))),
            (2, "", None, polygon(box(1, -2, 5, 4))),
        ],
        ecoregions=[
            ("Reefs", "Tropics", "Warm", polygon(box(-2, -3, 6, 5))),
            ("Nowhere", "Poles", "Cold", polygon()),
        ],
        mpa_polygons=[
            {
                "feature_id": feature_id,
                "wdpaid": site_id,
                "geom": ring and polygon(ring),
            }
            for feature_id, (site_id, ring) in enumerate(sites)
        ],
        species_ranges=[
            (feature_id, *feature) for feature_id, feature in enumerate(ranges)
        ],
        world_countries=[
            (feature_id, None, "", polygon(ring))
            for feature_id, ring in enumerate(
                [box(0, 1.5, 9, 9), box(0, 1.7, 5, 5), box(21, 0, 22, 1)]
            )
        ],
    )


def test_gap_analysis_counts_overlaps_once_and_includes_boundary_cells(spark, world):
    overlapping, disjoint, with_hole, empty = sorted(
        species.species_gap_analysis(spark, world).collect()
    )
    half = pytest.approx(0.5, rel=1e-3)
    assert overlapping == (1, area(0, 0, 2, 2), area(1, 0, 2, 2), half, 23, 1)
    assert disjoint == (2, area(2, 0, 4, 1), area(20, 0, 21, 1), half, 12, 8)
    assert with_hole[2:] == (0, 0, 6, 0)
    assert empty == (4, 0, 0, None, 0, 0)


def test_species_protection_counts_only_overlaps_within_each_region(
    spark, world, as_on_a_cluster
):
    rows = species.species_protection(spark, world).drop("realm", "province").collect()
    assert {row[:2]: row[2:] for row in rows} == {
        ("Reefs", None): (3, 1, 1 / 3),
        ("Reefs", "AAA"): (2, 0, 0),
        ("Reefs", "NA"): (3, 1, 1 / 3),
        ("Nowhere", None): (0, 0, None),
    }


def test_protected_geometry_is_not_checkpointed_per_range(
    spark, world, settings, monkeypatch
):
    settings({"spark.seaquilt.broadcastBytes": "-1"})
    dataframe_cls = type(spark.range(0))
    checkpointed_columns = []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_columns.append(df.columns) or checkpoint(df),
    )
    assert (
        sum(
            row.n_protected
            for row in species.species_protection(spark, world).collect()
        )
        == 2
    )
    assert not any(
        {"_outline", "_polygon"} <= set(columns) for columns in checkpointed_columns
    )


def test_land_share_counts_overlapping_parcels_and_countries_once(spark, world):
    assert sorted(coverage.mpa_land_share(spark, world).collect()) == [
        (1, area(1, 0, 2, 2), area(1, 1.5, 2, 2), pytest.approx(0.25, rel=1e-3)),
        (2, area(20, 0, 21, 1), 0, 0),
        (3, 0, 0, None),
    ]
