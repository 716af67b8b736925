"""Tests for refreshing the full study and resuming an interrupted run."""

import pyarrow.parquet as pq
import pytest

from seaquilt.functions.projection import EQUAL_AREA
from seaquilt.plans import policy
from seaquilt.plans.refresh import study_refresh
from seaquilt.plans.site_studies import closure_study_by_site
from seaquilt.plans.study import CLOSURE
from seaquilt.sources.tables import MissingColumnsError
from tests.support import (
    box,
    polygon,
    make_effort_record,
    collect_row_set,
    write_tables,
)

INPUT_TABLES = {
    "effort_raw": [
        make_effort_record("2014-01-01", -3, -173, 1, 2),
        make_effort_record("2016-01-01", 0, -90, 1, 8),
        make_effort_record("2015-01-01", 0, -90, 2, 4),
        make_effort_record("2016-02-01", 20, -110, 2, None),
    ],
    "eez": [(1, "", "ECU", polygon(box(-95, -5, -85, 5)))],
    "ecoregions": [("Islands", "East", "Pacific", polygon(box(-100, -9, -80, 9)))],
    "country_regions": [("ECU", "Latin America and Caribbe")],
    "mpa_polygons": [
        {
            "feature_id": 1,
            "wdpaid": CLOSURE.site,
            "geom": polygon(box(-175, -5, -170, -1)),
        }
    ],
    "world_countries": [(1, "ECU", "", polygon(box(0, 0, 1e5, 1e5), crs=EQUAL_AREA))],
}
EXPECTED_PRODUCTS = {
    ("mean_yearly_effort", 3, 8),
    ("galapagos_monthly_effort", 2, 12),
    ("central_pacific_monthly_effort", 1, 2),
    ("mexican_pacific_monthly_effort", 1, None),
    ("annual_effort_raster", 1, 8),
    ("vessels_inside_area", 1, 2),
    ("mpa_piece_centroids", 1, None),
    ("coastline_layer", 1, None),
    ("zone_masterdata", 1, 6),
    ("policy_effect", 8, None),
}


def get_completed_products(out_dir):
    return {path.parts[-3:-1] for path in out_dir.glob("*/*/_product.json")}


def test_only_incomplete_or_stale_products_are_rebuilt(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path / "data", **INPUT_TABLES)
    out_dir = tmp_path / "out"

    def fail_after_partial_write(*_):
        spark.range(99).write.parquet(f"{out_dir}/policy_effect/v00000001")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(policy, "cohort_effect", fail_after_partial_write)
        study_refresh(spark, data_dir, out_dir)
    before_resume = get_completed_products(out_dir)

    for _ in range(2):
        assert (
            collect_row_set(study_refresh(spark, data_dir, out_dir))
            == EXPECTED_PRODUCTS
        )
        assert get_completed_products(out_dir) - before_resume == {
            ("policy_effect", "v00000002")
        }

    before_option_change = get_completed_products(out_dir)
    rows = collect_row_set(
        study_refresh(spark, data_dir, out_dir, CLOSURE._replace(site=7), year=2015)
    )
    assert {("annual_effort_raster", 1, 4), ("vessels_inside_area", 0, None)} <= rows
    assert {
        name for name, _ in get_completed_products(out_dir) - before_option_change
    } == {
        *(
            "annual_effort_raster",
            "vessel_activity",
            "vessels_inside_area",
            "policy_effect",
        )
    }

    write_tables(
        data_dir, **INPUT_TABLES | {"effort_raw": INPUT_TABLES["effort_raw"][:1]}
    )
    assert ("mean_yearly_effort", 1, 2) in collect_row_set(
        study_refresh(spark, data_dir, out_dir)
    )


def test_missing_input_column_fails_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **INPUT_TABLES)
    path = f"{data_dir}/world_countries.parquet"
    pq.write_table(pq.read_table(path).drop_columns("iso_a3"), path)
    with pytest.raises(MissingColumnsError, match="iso_a3"):
        study_refresh(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_site_study_rebuilds_only_products_affected_by_site_or_year_changes(
    spark, tmp_path
):
    sites = [
        {
            "feature_id": n,
            "wdpaid": n,
            "status_yr": 2014,
            "geom": polygon(box(n, 0, n + 0.5, 1)),
        }
        for n in (1, 2)
    ]
    monthly_effort = [(2012, 1, 0), (2013, 9, 4), (2014, 2, 11)]
    records = [
        make_effort_record(f"{year}-01-01", 0, lon, 7, hours)
        for year, lon, hours in monthly_effort
    ]
    data_dir = write_tables(tmp_path, effort_raw=records, mpa_polygons=sites)
    out_dir = tmp_path / "o"

    def collect_baseline_estimates(site_years):
        result_df = closure_study_by_site(spark, data_dir, out_dir, site_years).filter(
            "model = 1"
        )
        return result_df.selectExpr(
            "wdpaid", "start_year", "round(estimate, 9)", "n"
        ).collect()

    assert collect_baseline_estimates([(1, 2014), (2, 2014)]) == [(1, 2014, 9, 3)]
    before = get_completed_products(out_dir)
    assert collect_baseline_estimates([[2, 2014], [1, 2013]]) == [(1, 2013, 7.5, 3)]
    rebuilt = {name for name, _ in get_completed_products(out_dir) - before}
    assert rebuilt == {"site_cohorts", "site_samples", "site_effects"}
    assert collect_baseline_estimates([]) == []
