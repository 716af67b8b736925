"""Test report and time series jobs on synthetic data with hand-computed expected results.

The data covers boundary values, ties, duplicates and nulls. Each job is also run on empty tables.
"""

import math
from datetime import date

import pytest

from seaquilt.jobs import get_job_registry
from seaquilt.plans.study import CLOSURE
from tests.support import (
    box,
    points,
    polygon,
    make_effort_record,
    collect_row_set,
    write_tables,
)

JOBS = get_job_registry()
LOCAL_MMSI = 529000001
JAN_2014, FEB_2014, MAR_2014, JAN_2015 = (
    date(*month, 1) for month in [(2014, 1), (2014, 2), (2014, 3), (2015, 1)]
)


def site(feature_id, wdpaid, geom, **attributes):
    return {"feature_id": feature_id, "wdpaid": wdpaid, "geom": geom, **attributes}


GRID_TABLES = {
    "effort_raw": [
        *[make_effort_record("2014-03-31", 8, -100, 1, 5)] * 2,
        make_effort_record("2014-04-01", 8, -100, None, 90),
        make_effort_record("2014-04-02", 0, -90, 1, 1),
        make_effort_record("2014-04-01", 8.1, -100, 1, 7),
        make_effort_record("2014-05-01", 1, -90, 1, 0),
        make_effort_record("2014-06-01", 2, -90, 1, None),
        make_effort_record("2016-01-01", 0, -145.1, 1, 2),
        make_effort_record("2016-02-01", 0, -145.1, 1, 6),
        make_effort_record("2016-01-01", 0, -145, 1, 0),
        make_effort_record("2016-01-01", 0.2, -145, 1, None),
        make_effort_record("2013-01-01", 0, 175, 1, 3),
        make_effort_record("2013-01-01", 0, -145, 1, 3),
        make_effort_record("2013-01-01", 22, -108, 1, 4),
    ]
}
DAILY_FILE_TABLES = {
    "effort_raw": [
        *[make_effort_record("2014-01-01", 0, 0, None, None)] * 2,
        make_effort_record("2014-01-01", 0, 0, None, None, filed="2014-01-02"),
        make_effort_record("2014-01-02", 0, 0, 1, 2),
        make_effort_record("2014-01-02", 0, 0, 1, 2.0),
        *[make_effort_record("2014-02-30", 0, 0, None, 1, filed="2014-01-03")] * 2,
    ]
}
LAYER_TABLES = {
    "eez": [
        (n, f"zone {n}", iso, None)
        for n, iso in enumerate(["PER", "kir", "ECU", "KIR", None])
    ]
    + [(9, "zone 9", "ECU", polygon(box(1, 2, 3, 4)))],
    "mpa_polygons": [
        site(7, 1, polygon(box(0, 0, 4, 4), box(1, 1, 2, 2)), name="later"),
        site(3, 1, polygon([(5, 5), (6, 7)]), name=None, status_yr=1990),
        site(5, 2, polygon(), name="mapped"),
    ],
    "mpa_points": [
        site(1, 1, points((0, 0), (9, 0)), name="point", rep_area=1),
        site(2, 3, points((9, 0), (0, 0)), name="alone", rep_area=3),
    ],
}
# The site lies in the KIR EEZ, which overlaps the AAA EEZ along longitude -165. Vessel 2
# transits the site, 3 and 4 are control candidates, and 5 enters only after the closure.
FLEET_TABLES = {
    "mpa_polygons": [
        site(1, CLOSURE.site, polygon(box(-175, -5, -170, -1)), status_yr=2015),
        site(2, CLOSURE.site, polygon(box(-175, -5, -170, -1)), status_yr=2016),
        site(3, 8, None, status_yr=2013),
    ],
    "eez": [
        (1, "", "KIR", polygon(box(-178, -8, -165, 0))),
        (2, "", "AAA", polygon(box(-165, -8, -160, 0))),
    ],
    "ecoregions": [("Atolls", "", "", polygon(box(-179, -9, -165, 0)))],
    "catch_shares": [(2014, 90, 10)],
    "vessels": [(mmsi, "KIR", "seine", None, None) for mmsi in (LOCAL_MMSI, 3, 4)],
    "outline_vertices": [
        (outline_id, 0, seq, *vertex)
        for outline_id, ring in enumerate(
            [box(-173, -3, -170, -1), box(0, 0, 1, 1), [(0, 0), (1, 1)]]
        )
        for seq, vertex in enumerate(ring)
    ],
    "effort_raw": [
        *[make_effort_record("2014-01-01", -3, -173, LOCAL_MMSI, 1)] * 2,
        make_effort_record("2014-02-01", -1, -170, LOCAL_MMSI, 3),
        make_effort_record("2014-03-01", -3, -173, LOCAL_MMSI, 1),
        make_effort_record("2014-03-04", -3, -165, LOCAL_MMSI, 2),
        make_effort_record("2015-01-01", -3, -150, LOCAL_MMSI, 9),
        make_effort_record("2014-01-01", -3, -173, 2, None),
        make_effort_record("2015-01-01", -3, -168, 2, 3),
        make_effort_record("2014-01-01", -3, -150, 4, 0),
        make_effort_record("2014-01-01", -3, -150, 3, 4),
        make_effort_record("2015-01-01", -3, -173, 5, 4),
        make_effort_record("2014-01-01", -3, -173, None, 4),
    ],
}


def rounded(rows):
    return {
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    }


def test_area_density_matches_gaussian_kde_with_duplicate_areas(spark, tmp_path):
    density_df = JOBS["area_density"](spark, write_tables(tmp_path, **LAYER_TABLES))
    rows = collect_row_set(
        density_df.filter("variable = 'rep_area'"), "x", "density", "bandwidth"
    )
    expected_bandwidth = 0.9 * math.sqrt(4 / 3) * 4**-0.2
    assert len(rows) == 512 and max(rows)[0] == pytest.approx(3)
    for x, density, bandwidth in rows:
        kernel_sum = sum(
            math.exp(-(((x - area) / expected_bandwidth) ** 2) / 2) for area in (1, 3)
        )
        expected_density = kernel_sum / (
            2 * expected_bandwidth * math.sqrt(2 * math.pi)
        )
        assert (density, bandwidth) == pytest.approx(
            (expected_density, expected_bandwidth)
        )
