"""Tests for reserve network design."""

import pytest

from seaquilt.plans import reserves
from tests.support import (
    box,
    make_dataframe,
    polygon,
    make_effort_record,
    to_pandas,
    collect_row_set,
    write_tables,
)


def test_selects_least_fished_unprotected_units(spark, tmp_path):
    hours = [0, 90, 80, 70, 5, 60, 50, 1, 40, 30]
    records = [
        make_effort_record("2014-01-01", 0.5, x + 0.7, 1, value)
        for x, value in enumerate(hours)
    ]
    data_dir = write_tables(
        tmp_path,
        effort_raw=records + [make_effort_record("2014-01-01", 0.5, 7.2, 1, 999)],
        eez=[
            (1, "", "AAA", polygon(box(0, 0, 12, 1))),
            (2, "", "BBB", polygon(box(5, 0, 12, 1))),
        ],
        ecoregions=[
            ("Open", "", "", polygon(box(-5, -5, 10, 5))),
            ("Safe", "", "", polygon(box(10, -5, 20, 5))),
        ],
        mpa_polygons=[
            {"feature_id": feature_id, "geom": polygon(box(west, 0, east, 1))}
            for feature_id, (west, east) in enumerate(
                [(0, 1), (0, 1), (7, 7.5), (10, 11)]
            )
        ],
    )
    selected_df = reserves.reserve_network_design(
        spark, data_dir, target=0.25, unit_degrees=1.0
    )
    picks = collect_row_set(selected_df, "ecoregion", "pick", "west", "displaced_hours")
    assert picks == {("Open", 1, 7, 1), ("Open", 2, 4, 5)}
    last_pick = selected_df.where("pick = 2").first()
    assert (last_pick.fraction_before, last_pick.fraction_after) == pytest.approx(
        (0.15, 0.3), abs=1e-4
    )


def test_final_pick_is_cheapest_unit_that_reaches_target(spark):
    candidates = [(8, 0), (50, 25), (3, 6), (1, 1), (38, 99)]
    rows = [
        ("Sea", 0, west, km2, 0, hours) for west, (km2, hours) in enumerate(candidates)
    ]
    schema = """ecoregion string, south double, west double,
        area_km2 double, protected_km2 double, displaced_hours double"""
    selected_df = reserves.select_units(make_dataframe(spark, rows, schema), target=0.1)
    assert collect_row_set(selected_df, "pick", "west", "fraction_after") == {
        (1, 0, 0.08),
        (2, 2, 0.11),
    }


def test_selection_stops_once_each_ecoregion_reaches_target(spark, data_dir):
    selected_pdf = to_pandas(
        reserves.reserve_network_design(spark, data_dir)
    ).sort_values("pick")
    assert (selected_pdf["added_km2"] > 0).all()
    for _, picks in selected_pdf.groupby("ecoregion"):
        *earlier_fractions, final_fraction = (
            picks["fraction_before"].iloc[0],
            *picks["fraction_after"],
        )
        assert list(picks["pick"]) == list(range(1, len(picks) + 1))
        assert max(earlier_fractions) < 0.1 <= final_fraction
