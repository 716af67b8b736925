"""Tests for grouped regression on synthetic panel data."""

import numpy as np
import pytest

from seaquilt.operators import grouped_regression
from seaquilt.plans.site_studies import site_effects
from tests.support import assert_same_rows, make_dataframe

SAMPLE_SCHEMA = "wdpaid long, start_year int, mmsi long, year int, month int, post boolean, hours double"


@pytest.fixture
def samples(spark):
    rng = np.random.default_rng(3)
    rows = [
        (site, 2015, mmsi, year, month, year >= 2015, rng.uniform(0, 99))
        for site, n_vessels in enumerate([1, 3, 9])
        for mmsi in range(n_vessels)
        for year in range(2013, 2017)
        for month in (1, 2, 3)
        if rng.uniform() < 0.8
    ]
    # No vessel here fishes both pre- and post-closure, so one vessel dummy is dropped as collinear.
    rows += [
        (3, 2015, mmsi, 2014 + mmsi % 2, month, mmsi % 2 == 1, rng.uniform(0, 99))
        for mmsi in range(8)
        for month in range(1, 7)
    ]
    return make_dataframe(spark, rows, SAMPLE_SCHEMA)


def test_small_groups_are_shuffled_once(samples, capsys):
    effects_df = site_effects(samples)
    assert len(effects_df.collect()) == 16
    effects_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert plan.count("- Exchange") == plan.count("- ReusedExchange") == 1


def test_splitting_large_groups_into_blocks_preserves_estimates(samples, monkeypatch):
    expected = site_effects(samples).toArrow()
    monkeypatch.setattr(grouped_regression, "UNITS_PER_BLOCK", 2)
    monkeypatch.setattr(grouped_regression, "ROWS_PER_SMALL_GROUP", 40)
    assert_same_rows(site_effects(samples), expected)
