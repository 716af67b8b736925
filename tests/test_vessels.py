"""Tests for cohorts, control matching, trips, distances and fuel costs on hand-computed cases."""

import pytest

from seaquilt.plans import cohort, costs, movement
from seaquilt.plans.study import CLOSURE
from tests.brute_force import dummies, least_squares
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    box,
    make_dataframe,
    polygon,
    make_effort_record,
    to_pandas,
    collect_row_set,
    write_tables,
)

PARCELS = [
    {"feature_id": 1, "wdpaid": CLOSURE.site, "geom": polygon(box(-175, -5, -160, -1))},
    {"feature_id": 2, "wdpaid": CLOSURE.site, "geom": polygon(box(-174, -4, -172, -2))},
]


def test_cohort_contains_vessels_inside_area_before_closure(spark, tmp_path):
    records = [
        make_effort_record("2014-01-01", -3, -173, 529000001, 5),
        make_effort_record("2016-01-01", 40, 40, 529000001, 2),
        make_effort_record("2014-01-01", -1, -175, 52900001, None),
        make_effort_record("2015-01-01", -3, -173, 3, 1),
        make_effort_record("2014-01-01", -3, -165, 4, 1),
        make_effort_record("2014-01-01", -3, -173, None, 1),
    ]
    data_dir = write_tables(tmp_path, effort_raw=records, mpa_polygons=PARCELS)
    assert cohort.vessels_inside_area(spark, data_dir).collect() == [
        (3, 2015, 1, 1, 1),
        (52900001, 2014, 1, 0, 1),
        (529000001, 2014, 1, 5, 1),
        (None, 2014, 1, 1, 1),
    ]
    panel_df = cohort.vessel_month_panel(spark, data_dir)
    assert collect_row_set(panel_df, "mmsi", "post", "kir", "in_cohort") == {
        (529000001, False, True, True),
        (529000001, True, True, True),
        (52900001, False, False, True),
        (3, True, False, False),
        (4, False, False, False),
    }


def test_missing_geofence_gives_empty_cohort_and_distance_bands(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, effort_raw=[make_effort_record("2014-01-01", -3, -173, 1, 5)]
    )
    assert cohort.cohort_summary(spark, data_dir).collect() == [(0, 0, 0, None, None)]
    assert movement.effort_by_distance_band(spark, data_dir).isEmpty()


def test_controls_match_on_gear_then_month_count_then_mmsi(spark):
    treated = [
        (1, "seine", 10),
        (2, "seine", 30),
        (3, "trawl", 10),
        (4, None, 10),
        (5, "seine", 8),
    ]
    eligible = [(22, "seine", 8), (21, "seine", 8), (20, "seine", 12), (23, None, 10)]
    rows = [(*row, True, False) for row in treated] + [
        (*row, False, True) for row in eligible
    ]
    schema = (
        "mmsi long, geartype string, n_months long, in_cohort boolean, eligible boolean"
    )
    matches_df = cohort.match_controls(make_dataframe(spark, rows, schema))
    assert dict(collect_row_set(matches_df, "mmsi", "control_mmsi")) == {
        1: 20,
        2: 20,
        3: None,
        4: None,
        5: 21,
    }


def test_gap_over_three_days_ends_trip(spark, tmp_path):
    hours_by_day = {"2013-12-30": 1, "2014-01-02": 2, "2014-01-04": 0, "2014-01-06": 4}
    records = [
        make_effort_record(day, 0, 0, 1, hours) for day, hours in hours_by_day.items()
    ] * 2
    trips_df = movement.vessel_trips(spark, write_tables(tmp_path, effort_raw=records))
    assert collect_row_set(trips_df, "trip_no", "n_days", "n_cells", "hours") == {
        (1, 2, 1, 6),
        (2, 1, 1, 8),
    }


def test_moves_cross_antimeridian_and_require_two_positions(spark, tmp_path):
    positions = [
        (1, 179.5),
        (1, -179.5),
        (1, -179.5),
        (2, -179),
        (3, 0),
        (3, -180),
        (4, 0),
        (6, 1),
    ]
    records = [
        make_effort_record(f"2014-01-0{day}", 0, lon, 1, 0) for day, lon in positions
    ]
    distances_df = movement.vessel_distance_monthly(
        spark, write_tables(tmp_path, effort_raw=records)
    )
    assert distances_df.collect() == [(1, 2014, 1, 5, 1, 111.195)]


def test_fuel_cost_is_estimated_from_vessel_size_and_activity(spark):
    registry = [
        (1, "", "seine", 10, 100),
        (2, "", "seine", 40, 1600),
        (3, "", "trawl", 30, None),
    ]
    registry += [(4, "", "seine", None, 0), (5, "", "trawl", None, None)]
    travel_df = spark.range(1, 7).selectExpr(
        "id AS mmsi", "10D AS hours", "180D AS distance_km"
    )
    model = costs.FuelModel(kw_at_one_ton=10, tonnage_exponent=0.5, fishing_load=0.25)
    vessels_df = make_dataframe(
        spark, registry, f"{SCHEMAS['vessels']}, engine_kw double"
    )
    fuel_costs = costs.with_fuel_cost(travel_df, vessels_df, model)
    fuel_costs = to_pandas(fuel_costs).sort_values("mmsi")
    assert list(fuel_costs["size_source"]) == [
        "tonnage",
        "tonnage",
        "length",
        "gear",
        "fleet",
        "fleet",
    ]
    assert list(fuel_costs["engine_kw"]) == pytest.approx(
        [100, 400, 300, 200, 200, 200]
    )
    assert list(fuel_costs["fuel_cost_usd"]) == pytest.approx(
        list(fuel_costs["engine_kw"] * 10 * 210e-6 * 750)
    )


def test_long_move_is_excluded_only_when_max_move_km_is_set(spark, tmp_path):
    records = [
        make_effort_record(f"2014-01-0{day}", 0, lon, 1, 4)
        for day, lon in [(1, 0), (2, 13.5), (3, 14.5)]
    ]
    data_dir = write_tables(
        tmp_path,
        effort_raw=records,
        vessel_engines=[(1, 1000)],
        fuel_prices=[(201401, 500)],
    )
    model = costs.FuelModel(
        fishing_load=0.5, steaming_load=1, steaming_kmh=10, grams_per_kwh=200
    )
    columns = (
        "size_source",
        "distance_km",
        "ignored_km",
        "fuel_cost_usd",
        "market_cost_usd",
    )
    for max_move_km, distance_km, ignored_km in [
        (None, 1612.326, 0),
        (1000, 111.195, 1501.132),
    ]:
        result_df = costs.fuel_cost_effect(
            spark, data_dir, model=model, max_move_km=max_move_km
        )
        fuel_tonnes = 0.2 * (12 * 0.5 + distance_km / 10)
        expected = (
            "reported",
            distance_km,
            ignored_km,
            fuel_tonnes * 750,
            fuel_tonnes * 500,
        )
        assert result_df.select(*columns).collect() == [pytest.approx(expected)]


def test_fuel_costs_cover_all_panel_rows_and_report_pre_post_change(spark, data_dir):
    costs_pdf = to_pandas(costs.fuel_cost_effect(spark, data_dir))
    assert len(costs_pdf) == cohort.read_panel(spark, data_dir, CLOSURE).count()
    travel_df = movement.vessel_distance_monthly(spark, data_dir).drop(
        "n_days", "n_moves"
    )
    assert_same_rows(costs_pdf[travel_df.columns], travel_df, atol=0.002)
    assert costs_pdf["fuel_cost_usd"].between(0, 1e9).all()
    mean_costs = costs_pdf.pivot_table("fuel_cost_usd", "mmsi", "post")
    expected = costs_pdf["mmsi"].map(mean_costs[True] - mean_costs[False])
    assert list(costs_pdf["cost_change"]) == pytest.approx(list(expected), nan_ok=True)


def test_distance_and_fuel_effects_match_reference_estimates(spark, data_dir):
    travel_df = costs.read_travel(spark, data_dir, CLOSURE)
    vessels_df = costs.read_vessel_registry(spark, data_dir)
    costs_pdf = to_pandas(
        costs.with_fuel_cost(travel_df, vessels_df, costs.FuelModel())
    )
    pre_mean, post_mean = (
        costs_pdf[costs_pdf["in_cohort"]].groupby("post")["distance_km"].mean()
    )
    baseline_filter = "sample = 'all' AND model = 1 AND term = 'post'"
    effect = costs.distance_effect(spark, data_dir).where(baseline_filter).first()
    assert effect.estimate == pytest.approx(post_mean - pre_mean)

    costs_pdf = costs_pdf.query("in_cohort or eligible").eval(
        "period = year * 100 + month"
    )
    regressors = (
        {"intercept": 1} | dummies(costs_pdf, "mmsi") | dummies(costs_pdf, "period")
    )
    regressors["post"] = costs_pdf.eval("post & in_cohort")
    fit, _, _ = least_squares(regressors, costs_pdf["fuel_cost_usd"])
    effect = (
        costs.fuel_cost_difference(spark, data_dir).where("model = 'pooled'").first()
    )
    assert effect.estimate == pytest.approx(fit["post"][0])
