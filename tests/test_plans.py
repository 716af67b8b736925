"""Tests for the physical plans of queries over the large tables."""

import re

import pytest

from seaquilt.operators import evaluation
from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.plans import cohort, costs, coverage, effort, movement, zones
from seaquilt.plans.study import CLOSURE
from seaquilt.sources.effort import read_effort
from tests.support import (
    box,
    polygon,
    make_effort_record,
    collect_row_set,
    write_daily_files,
    write_tables,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_filters_do_not_duplicate_column_parsing(spark, data_dir, plan_of):
    plan = plan_of(
        read_effort(spark, data_dir).filter("year = 2014 AND fishing_hours > 0")
    )
    assert plan.count("try_cast(fishing_hours") == plan.count("as date)") == 1


def test_archive_scan_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(effort.mean_yearly_hours(read_effort(spark, data_dir)))
    assert (
        "struct<date:string,lat_bin:string,lon_bin:string,fishing_hours:string>" in plan
    )


def test_read_effort_uses_normalized_table_unless_stale(spark, tmp_path, plan_of):
    write_daily_files(
        tmp_path,
        [make_effort_record(f"{year}-01-01", 0, 5, 1, 1) for year in (2013, 2014)],
    )
    effort.normalize_effort(spark, tmp_path, tmp_path)
    df = read_effort(spark, tmp_path).filter("year = 2014 AND lon > 3").select("lat")
    plan = plan_of(df)
    assert re.search(r"PartitionFilters: [^]]*= 2014", plan)
    assert "GreaterThan(lon,3.0)" in plan and "struct<lat:double,lon:double>" in plan
    assert df.count() == 1

    write_daily_files(tmp_path, [make_effort_record("2015-01-01", 0, 5, 1, 1)])
    assert read_effort(spark, tmp_path).count() == 3


def test_read_zones_uses_stored_table_unless_partial_or_stale(spark, tmp_path):
    eez = [
        (n, "", code, polygon(box(n, 0, n + 1, 1)))
        for n, code in enumerate(["AAA", "BBB"])
    ]
    ecoregions = [("Reefs", "", "", polygon(box(-1, -1, 5, 5)))]
    data_dir = write_tables(tmp_path, eez=eez, ecoregions=ecoregions)
    zones.build_zones(spark, data_dir, data_dir, countries=["AAA"])
    assert zones.build_zones(spark, data_dir, data_dir).count() == 2
    assert "/zones/v00000002/" in zones.read_zones(spark, data_dir).inputFiles()[0]

    write_tables(tmp_path, eez=eez[1:], ecoregions=ecoregions)
    assert collect_row_set(zones.read_zones(spark, data_dir), "iso3") == {("BBB",)}


def test_panel_scans_archive_once_without_python_udfs(spark, data_dir, plan_of):
    plan = plan_of(cohort.read_panel(spark, data_dir, CLOSURE))
    assert plan.count("FileScan parquet [date") == 1
    assert "Python" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job", [movement.vessel_trips, costs.fuel_cost_effect, effort.effort_quality_report]
)
def test_branching_job_scans_archive_once(spark, data_dir, plan_of, monkeypatch, job):
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: plans.append(plan_of(df)) or checkpoint(df)
    )
    plans.append(plan_of(job(spark, data_dir)))
    assert "".join(plans).count("FileScan parquet [date") == 1


def test_quality_report_partitions_scale_with_row_count(
    spark, tmp_path, plan_of, monkeypatch
):
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", 2)
    records = [
        make_effort_record("2014-01-01", 0, 0, mmsi, 1) for mmsi in range(1, 141)
    ]
    records += [
        records[0],
        make_effort_record("2014-01-01", 0, 0, 2, 1, filed="2014-01-02"),
    ]
    report_df = effort.effort_quality_report(
        spark, write_tables(tmp_path, effort_raw=records)
    )
    plan = plan_of(report_df)
    assert not re.search(r"Aggregate\(keys?=[^]]*mmsi", plan)
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) >= 71
    expected = [
        ("2014-01-01.csv", 141, 0, 0, 0, 0, 1),
        ("2014-01-02.csv", 1, 0, 0, 0, 1, 1),
    ]
    assert sorted(report_df.collect()) == expected


def test_join_with_aggregate_splits_skewed_partition(spark, plan_of, settings):
    settings(
        {
            "spark.seaquilt.broadcastBytes": "0",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 200_000, 1, 8).selectExpr("id", "IF(id % 10 = 0, id, 1) AS key")
    joined_df = df.join(broadcast_if_small(df.groupBy("key").count()), "key", "left")
    assert joined_df.toArrow().num_rows == 200_000
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


@pytest.mark.parametrize(
    "job", [coverage.coverage_by_overlay, movement.effort_by_distance_band]
)
def test_spatial_joins_are_equi_joins(spark, data_dir, plan_of, job):
    plan = plan_of(job(spark, data_dir))
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "SinglePartition")
    )
