"""Tests for running jobs from the command line."""

import pytest

from seaquilt.__main__ import parse_job_options, main
from seaquilt.plans.cohort import vessels_inside_area
from seaquilt.plans.study import CLOSURE
from tests.support import make_effort_record, collect_row_set, write_tables


def test_options_override_only_specified_fields():
    assignments = ["out_dir=/out", 'closure={"site":7,"box":{"west":1}}']
    options = parse_job_options(vessels_inside_area, assignments)
    closure = CLOSURE._replace(site=7, box=CLOSURE.box._replace(west=1))
    assert options == {"out_dir": "/out", "closure": closure}


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["vessel_trips", "data", "gap=9"])
    assert "takes max_gap_days, not gap" in capsys.readouterr().err


def test_runs_job_and_saves_result(spark, tmp_path):
    records = [
        make_effort_record(day, 0, 0, 1, 1) for day in ("2014-01-01", "2014-01-09")
    ]
    data_dir = write_tables(tmp_path, effort_raw=records)
    main(["vessel_trips", data_dir, "max_gap_days=9", "--save", f"{tmp_path}/trips"])
    assert collect_row_set(
        spark.read.parquet(f"{tmp_path}/trips"), "trip_no", "n_days"
    ) == {(1, 2)}
