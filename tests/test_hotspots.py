"""Check approximate aggregates against exact values, and fishing grounds against a flood fill."""

import math
from itertools import product

import numpy as np
import pandas as pd

from seaquilt.plans import hotspots
from seaquilt.plans.effort_sql import EFFORT_CTE
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_effort_record,
    to_pandas,
    collect_row_set,
    write_tables,
)


def test_approx_vessel_counts_are_within_tolerance(spark, data_dir, duck):
    exact_counts = duck.sql(
        f"""WITH {EFFORT_CTE}
        SELECT coalesce(year::VARCHAR, 'all') AS period, floor(lat)::INT AS lat_deg,
               floor(lon)::INT AS lon_deg, count(*) AS n_points, count(DISTINCT mmsi) AS n_vessels
        FROM effort WHERE mmsi IS NOT NULL GROUP BY lat_deg, lon_deg, ROLLUP (year)"""
    ).df()
    joined = to_pandas(hotspots.approx_vessel_counts(spark, data_dir)).merge(
        exact_counts, how="outer"
    )
    error = (joined["approx_vessels"] - joined["n_vessels"]).abs()
    assert (error <= np.maximum(2, 0.05 * joined["n_vessels"])).all()


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, duck):
    totals = duck.sql(f"""WITH {EFFORT_CTE}
        SELECT year, sum(fishing_hours) AS hours FROM effort GROUP BY year, lat, lon
        HAVING hours > 0 ORDER BY hours""").df()
    rows = hotspots.approx_effort_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * totals["year"].nunique()
    for year, percentile, n_cells, hours in rows:
        values = totals["hours"][totals["year"] == year].to_numpy()
        min_rank = max(math.floor((percentile / 100 - 0.001) * n_cells), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.001) * n_cells) + 1, n_cells)
        assert n_cells == len(values)
        assert values[min_rank - 1] - 1e-9 <= hours <= values[max_rank - 1] + 1e-9


def test_fishing_grounds_match_flood_fill(spark, data_dir, duck):
    active_cells = duck.sql(
        f"""WITH {EFFORT_CTE}
        SELECT round(lat * 10)::INT, round(lon * 10)::INT, sum(fishing_hours) FROM effort
        WHERE fishing_hours > 0 GROUP BY ALL HAVING count(DISTINCT date) > 1"""
    ).fetchall()
    hours = {(row, column): total for row, column, total in active_cells}
    offsets = list(product([-1, 0, 1], repeat=2))
    edges = (
        ((row, column), (row + dy, (column + dx + 1800) % 3600 - 1800))
        for row, column in hours
        for dy, dx in offsets
    )
    labels = brute_force.components(hours, (edge for edge in edges if edge[1] in hours))
    cells = pd.DataFrame(
        [(*np.divide(labels[cell], 10), total) for cell, total in hours.items()]
    )
    expected = cells.groupby([0, 1])[2].agg(n_cells="count", hours="sum")
    expected = expected.reset_index(names=["lat", "lon"])
    assert_same_rows(hotspots.fishing_grounds(spark, data_dir), expected)


def test_fishing_ground_can_cross_antimeridian(spark, tmp_path):
    cells = [(0, 179.9), (0.1, -180), (0.3, -180)]
    records = [
        make_effort_record(day, *cell, 1, 1)
        for cell in cells
        for day in ("2014-01-01", "2014-01-02")
    ]
    records += [make_effort_record("2014-01-01", 0.2, -180, 1, 1)] * 2 + [
        make_effort_record("2014-01-02", 0.2, -180, 1, 0)
    ]
    grounds_df = hotspots.fishing_grounds(
        spark, write_tables(tmp_path, effort_raw=records)
    )
    assert collect_row_set(grounds_df) == {(0, 179.9, 2, 4), (0.3, -180, 1, 2)}
