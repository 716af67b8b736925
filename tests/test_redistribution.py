"""Tests for post-protection effort redistribution and fleet composition on hand-computed cases."""

import math
from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, explode

from seaquilt.functions.periods import day_bitmask, bitmask_to_dates
from seaquilt.plans import cohort, costs, fleet, movement, policy, redistribution
from seaquilt.plans.study import CLOSURE
from tests.support import (
    box,
    make_dataframe,
    polygon,
    make_effort_record,
    collect_row_set,
    write_tables,
)

TWO_YEARS = {"first_year": 2013, "last_year": 2014}


def parcels(*sites):
    return [
        {
            "feature_id": feature_id,
            "wdpaid": site,
            "status_yr": year,
            "geom": ring and polygon(ring),
        }
        for feature_id, (site, year, ring) in enumerate(sites)
    ]


def haversine_km(a, b):
    (lat0, lon0), (lat1, lon1) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat0) * math.cos(lat1) * math.sin((lon1 - lon0) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat1 - lat0) / 2) ** 2 + lon_term))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_effort_redistribution_classifies_site_outcomes(spark, tmp_path):
    sites = [
        (site, 2014, box(site * 10, 0, site * 10 + 1, 1)) for site in (1, 1, 2, 3, 4)
    ]
    sites += [(5, 2014, None), (6, 0, box(10, 0, 11, 1)), (7, 2013, box(10, 0, 11, 1))]
    sites += [(8, 2014, box(10.01, 0.01, 10.02, 0.02))]
    before = [(10, 1, 10), (20, 2, 10), (30, 3, 10)]
    before += [(40, 1, 0), (40, None, 5), (40, 8, 5), (-100, 8, 5)]
    after = [(10, 1, 12), (-50, 2, 6), (-50, 2, 6), (30, 3, None), (40, 9, 70)]
    records = [make_effort_record("2013-05-01", 0, *row) for row in before]
    records += [make_effort_record("2014-05-01", 0, *row) for row in after]
    data_dir = write_tables(tmp_path, effort_raw=records, mpa_polygons=parcels(*sites))
    result_df = redistribution.effort_redistribution(
        spark, data_dir, **TWO_YEARS, drop_shared_ids=True
    )
    assert sorted(result_df.drop("start_year").collect()) == [
        (1, 1, 10, 12, 10, 12, 0.8, "unchanged"),
        (2, 1, 10, 0, 10, 12, 0.8, "redistributed"),
        (3, 1, 10, 0, 10, 0, 0.8, "reduced"),
        (4, 0, 0, 0, 0, 0, 0.8, "unfished"),
        (5, 0, 0, 0, 0, 0, 0.8, "too_small"),
        (8, 0, 0, 0, 0, 0, 0.8, "too_small"),
    ]


def test_spillover_bands_match_brute_force_distances(spark, tmp_path):
    corners = {1: (600, 1797), 2: (602, 1790)}
    sites = [
        (site, 2014, box(x / 10, y / 10, x / 10 + 0.25, y / 10 + 0.25))
        for site, (y, x) in corners.items()
    ]
    sites += [(3, 2014, box(179.11, 60.01, 179.12, 60.02)), (4, 2014, None)]
    grid_coords = product(
        range(588, 616, 2), [*range(1770, 1800, 3), *range(-1800, -1775, 3)]
    )
    cell_hours = {(y / 10, x / 10): 1 + (y + x) % 7 for y, x in grid_coords}
    records = [
        make_effort_record(f"{2013 + n % 2}-01-01", *cell, None, n)
        for cell, n in cell_hours.items()
    ]
    data_dir = write_tables(tmp_path, effort_raw=records, mpa_polygons=parcels(*sites))

    expected = Counter()
    centres = {
        site: [((y + i) / 10, (x + j) / 10) for i, j in product(range(3), repeat=2)]
        for site, (y, x) in corners.items()
    }
    centres[3] = [(60, 179.1)]
    for (site, site_centres), (cell, hours) in product(
        centres.items(), cell_hours.items()
    ):
        km, bands = (
            min(haversine_km(cell, centre) for centre in site_centres),
            (0, 25, 100)[site == 3 :],
        )
        if km <= 100:
            expected[
                site, min(band for band in bands if km <= band), hours % 2
            ] += hours
    rows = redistribution.mpa_spillover(spark, data_dir, **TWO_YEARS).collect()
    assert sorted((row[0], row[2]) for row in rows) == [
        *product(range(1, 5), (0, 25, 100))
    ]
    for site, _, band, before, after, _, share_after in rows:
        assert (before, after) == (expected[site, band, 0], expected[site, band, 1])
        total_after = sum(expected[site, km, 1] for km in (0, 25, 100))
        assert share_after == (
            None if site == 4 else pytest.approx(after / total_after)
        )


def test_exposure_is_measured_against_worldwide_hours(spark, tmp_path, caplog):
    outlines = {1: box(0, 0, 1, 1), 2: box(5, 5, 6, 6), 3: [(0, 0), (1, 1)]}
    vertices = [
        (n, 0, seq, *xy) for n, ring in outlines.items() for seq, xy in enumerate(ring)
    ]
    rows = [
        (0, 1, 1),
        (9, 1, 19),
        (1, 2, 3),
        (9, 2, 1),
        (0, 3, 0),
        (0, 8, 8),
        (90, 8, 12),
    ]
    records = [make_effort_record("2014-01-01", 0, *row) for row in rows]
    data_dir = write_tables(tmp_path, effort_raw=records, outline_vertices=vertices)
    assert sorted(
        redistribution.proposed_closure_exposure(spark, data_dir).collect()
    ) == [
        (1, 3, 2, 11, pytest.approx(0.4), 0.75),
        (2, 0, 0, 0, 0, 0),
    ]
    filtered_df = redistribution.proposed_closure_exposure(
        spark, data_dir, drop_shared_ids=True
    )
    assert min(filtered_df.collect()) == (1, 2, 1, 3, 0.4, 0.75)
    assert "set aside 1 shared vessel ids with 2 rows and 20 hours" in caplog.text


def test_id_is_flagged_as_shared_only_if_positions_conflict_on_most_days(
    spark, tmp_path
):
    positions = [(1, 1, 0), (1, 1, 90), (2, 1, 0), (2, 1, 90), (2, 2, 0), (3, 1, 179.9)]
    positions += [(3, 1, -180), (None, 1, 0), (None, 1, 90)]
    records = [
        make_effort_record(f"2014-01-0{day}", 0, lon, mmsi, None)
        for mmsi, day, lon in positions
    ]
    ids_df = fleet.shared_vessel_ids(spark, write_tables(tmp_path, effort_raw=records))
    assert collect_row_set(ids_df) == {(1, 1, 1, True), (2, 2, 1, False)}


def test_turnover_counts_skipped_year_as_exit_and_reentry(spark, tmp_path):
    vessel_years = [
        (1, 2012, 5),
        (1, 2014, 7),
        (2, 2012, None),
        (2, 2013, 2),
        (2, 2014, 1),
    ]
    vessel_years += [(None, 2013, 4), (None, 2014, 6)]
    records = [
        make_effort_record(f"{year}-01-01", 0, 0, mmsi, hours)
        for mmsi, year, hours in vessel_years
    ]
    turnover_df = fleet.fleet_turnover(
        spark, write_tables(tmp_path, effort_raw=records), last_year=2014
    )
    assert collect_row_set(turnover_df, "year", "status", "change") == {
        (2013, "left", -5),
        (2013, "stayed", 2),
        (2014, "entered", 7),
        (2014, "stayed", -1),
        (2013, "unidentified", 4),
        (2014, "unidentified", 2),
    }


def test_day_bitmask_round_trip(spark):
    days = [date(2016, 1, 1), date(2016, 1, 31), date(2016, 1, 31), date(2016, 2, 29)]
    df = make_dataframe(
        spark, [(d, d.year, d.month) for d in days], "date date, year int, month int"
    )
    monthly_df = df.groupBy("year", "month").agg(day_bitmask().alias("days"))
    decoded = monthly_df.select(explode(bitmask_to_dates(col("days")))).collect()
    assert sorted(day for (day,) in decoded) == sorted(set(days))


def test_fishing_range_is_weighted_by_hours_and_handles_antimeridian(spark, tmp_path):
    site = parcels((CLOSURE.site, 2015, box(-175, -5, -170, -1)))
    before = [
        (-3, -173, 1, 0),
        (0, 179, 1, 2),
        (0, -177, 1, 2),
        (0, 0, 2, 1),
        (0, 0, 3, 0),
    ]
    after = [(0, 170, 1, 9), (50, 50, 1, None), (0, 0, 3, 1)]
    records = [make_effort_record("2014-01-01", *row) for row in before]
    records += [make_effort_record("2015-01-01", *row) for row in after]
    data_dir = write_tables(tmp_path, effort_raw=records, mpa_polygons=site)
    (row,) = movement.fishing_range_shift(spark, data_dir).collect()
    range_km = 6371 * math.sin(math.radians(2))
    shift_km = haversine_km((0, -179), (0, 170))
    assert row[:2] == (1, True)
    assert row[2:9] == pytest.approx((0, -179, range_km, 0, 170, 0, shift_km), abs=1e-3)


def test_outlier_position_inflates_range_but_not_core_range(spark, tmp_path):
    base_rows = [(0, 10, 1, 3), (0, 11, 1, 4), (0, 13, 1, 3)]
    records = [
        make_effort_record(day, *row)
        for day in ("2014-01-01", "2015-01-01")
        for row in base_rows
    ]
    records.append(make_effort_record("2015-01-02", 40, -120, 1, 1))
    row = movement.fishing_range_shift(
        spark, write_tables(tmp_path, effort_raw=records)
    ).first()
    assert row.after_range_km > 20 * row.before_range_km
    assert row.before_core_km == row.after_core_km == 111.195


@pytest.mark.parametrize(
    "job",
    [
        redistribution.effort_redistribution,
        cohort.matched_pair_effect,
        policy.closure_event_study,
        costs.search_time_effect,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
