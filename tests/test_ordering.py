"""Tests for running totals, row slicing, exact quantiles and kernel density estimation."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from seaquilt.operators.density import kernel_density
from seaquilt.operators.ordering import exact_quantiles, slice_rows, total_before
from tests import brute_force
from tests.support import make_dataframe, to_pandas, collect_row_set


def test_running_totals_accumulate_across_range_partitions(spark, as_on_a_cluster):
    totals_df = total_before(
        spark.range(1000).repartition(5), ["id"], col("id"), "before"
    )
    assert collect_row_set(totals_df) == {(n, n * (n - 1) // 2) for n in range(1000)}


def test_slice_is_truncated_at_last_row(spark):
    assert collect_row_set(slice_rows(spark.range(10, 50, 10), ["id"], 3, 5)) == {
        (30, 3),
        (40, 4),
    }


def test_quantiles_are_exact(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    groups = {
        "ties": rng.integers(0, 9, 500),
        "spread": rng.normal(size=998),
        "one": [4],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    counts_df = (
        make_dataframe(spark, rows, "group string, value double")
        .groupBy("group", "value")
        .count()
    )
    probabilities = {"least": 0, "lower": 0.25, "odd": 0.613, "greatest": 1}
    for name, *quantiles in exact_quantiles(counts_df, probabilities).collect():
        assert quantiles == pytest.approx(
            np.quantile(groups.pop(name), list(probabilities.values()))
        )
    assert not groups


def test_kernel_density_handles_nulls_and_degenerate_groups(spark):
    groups = {
        None: [10, 12, 14, 20, 4, 6, 11],
        "peaked": [5] * 9 + [6],
        "flat": [900] * 3,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    curves = to_pandas(
        kernel_density(
            make_dataframe(spark, rows, "name string, value double"), ["name"]
        )
    )
    assert len(curves) == 2 * 512
    for name in (None, "peaked"):
        curve = curves[curves["name"].isin([name])].sort_values("point_no")
        expected, bandwidth = brute_force.density(
            groups[name], np.linspace(4, 900, 512)
        )
        assert list(curve["density"]) == pytest.approx(expected, rel=1e-9, abs=0)
        assert list(curve["bandwidth"]) == pytest.approx([bandwidth] * 512)
