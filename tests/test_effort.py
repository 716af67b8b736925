"""Tests for ingesting dirty daily effort files and building grids and rasters from them."""

import datetime
from pathlib import Path

import numpy as np
import pytest

from seaquilt.operators.raster import NODATA
from seaquilt.plans import effort, rasters
from seaquilt.sources.effort import (
    parse_effort_rows,
    get_quarantined_lines,
    read_effort,
)
from seaquilt.sources.store import ProductStore
from seaquilt.sources.tables import MissingColumnsError
from tests.support import (
    SCHEMAS,
    make_dataframe,
    make_effort_record,
    collect_row_set,
    write_daily_files,
    write_tables,
)

# The malformed values in this file are synthetic test data.
NUMBER_PARSING_CASES = {
    "12": 12,
    " 12 ": 12,
    "+12": 12,
    "012": 12,
    "12.": 12,
    "12.0": 12,
    "1.2e1": 12,
    ".5": 0.5,
    "0": 0,
    "-0": 0,
    "-1": -1,
    "901": 901,
    "1000000000": 1e9,
    "9" * 23: 1e23,
} | dict.fromkeys(
    [
        None,
        "",
        " ",
        "-",
        ".",
        "NA",
        "NaN",
        " nan",
        "Infinity",
        "+inf",
        "1e999",
        "1,5",
        "1 2",
    ]
    + ["4x", "1d", "1F", "0x10", "0x1p3", "1e", "1_0", "#" * 300, "١٢"]
)
INVALID_DATES = [
    None,
    "",
    "date",
    "2015-02-29",
    "2016-13-01",
    "2016-07",
    "2016-7-1",
    "17/03/2013",
]
INVALID_DATES += [
    "2016-07-1T",
    "2016-07-01T00",
    "2016-07-01 12",
    "02016-7-01",
    "0000-01-01",
    "20160701",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_strictly(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    records = [
        ("2016-02-29", "0", "0", text, text, repr(text))
        for text in NUMBER_PARSING_CASES
    ]
    parsed_df = parse_effort_rows(make_dataframe(spark, records, SCHEMAS["effort_raw"]))
    assert collect_row_set(parsed_df, "source_file", "mmsi", "fishing_hours") == {
        (
            repr(text),
            value if value in (12, 901) else None,
            None if value == -1 else value,
        )
        for text, value in NUMBER_PARSING_CASES.items()
    }
    records = [
        ("2016-02-29", text, "0", "1", "1", text) for text in NUMBER_PARSING_CASES
    ]
    parsed_df = parse_effort_rows(make_dataframe(spark, records, SCHEMAS["effort_raw"]))
    assert collect_row_set(parsed_df, "source_file", "lat") == {
        (text, value / 10)
        for text, value in NUMBER_PARSING_CASES.items()
        if value in (12, 0, -1)
    }


def test_drops_rows_with_invalid_dates_or_coordinates(spark):
    records = [(day, "0", "0", "1", "1", "f") for day in INVALID_DATES]
    cells = [
        ("900", "1799"),
        ("-900", "-1800"),
        ("-901", "0"),
        ("0", "1800"),
        ("0", "-1801"),
    ]
    records += [(" 2016-02-29 ", lat, lon, "1", "1", "f") for lat, lon in cells]
    parsed_df = parse_effort_rows(make_dataframe(spark, records, SCHEMAS["effort_raw"]))
    day = datetime.date(2016, 2, 29)
    assert collect_row_set(parsed_df, "date", "lat", "lon") == {
        (day, 90, 179.9),
        (day, -90, -180),
    }


def test_load_quarantines_invalid_records_and_is_idempotent(spark, tmp_path):
    valid = [make_effort_record("2013-05-01", 1, 2, 7, 1.5)] * 2 + [
        make_effort_record("2014-05-01", 1, 2, None, None)
    ]
    invalid = [("date", "lat_bin", "lon_bin", "mmsi", "hours", "2013-05-01.csv")]
    invalid += [("2014-05-01", "950", "1", "7", "1", "2014-05-01.csv")]
    write_daily_files(tmp_path, valid + invalid)
    for _ in range(2):
        normalized_df = effort.normalize_effort(spark, tmp_path, tmp_path / "out")
        assert normalized_df.count() == 3
    product = ProductStore(spark, tmp_path / "out").get("effort")
    assert collect_row_set(
        get_quarantined_lines(product.read()), "lat_bin", "source_file", "reason"
    ) == {
        ("lat_bin", "2013-05-01.csv", "invalid date"),
        ("950", "2014-05-01.csv", "invalid lat_bin"),
    }
    assert spark.read.parquet(f"{product.path}/usable=true/year=2013").count() == 2


def test_column_order_comes_from_header(spark, tmp_path):
    (tmp_path / "effort_raw").mkdir()
    text = "mmsi,fishing_hours,lon_bin,lat_bin,date\n7,1.5,20,10,2013-05-01\n"
    (tmp_path / "effort_raw" / "2013-05-01.csv").write_text(text)
    effort_df = read_effort(spark, tmp_path)
    assert collect_row_set(effort_df, "mmsi", "lat", "lon", "source_file") == {
        (7, 1, 2, "2013-05-01.csv")
    }


def test_rejects_files_missing_required_column(spark, tmp_path):
    (tmp_path / "effort_raw").mkdir()
    (tmp_path / "effort_raw" / "2013-05-01.csv").write_text(
        "date,lat_bin,lon_bin,mmsi\n"
    )
    with pytest.raises(MissingColumnsError, match="fishing_hours"):
        read_effort(spark, tmp_path)


def test_yearly_mean_ignores_years_with_only_null_hours(spark, tmp_path):
    daily_hours = [
        ("2012-01-01", 2),
        ("2012-06-01", 4),
        ("2013-01-01", None),
        ("2014-01-01", 10),
    ]
    records = [make_effort_record(day, 0, 0, 1, hours) for day, hours in daily_hours]
    records += [
        make_effort_record("2012-01-01", 1, 1, 1, 0),
        make_effort_record("2013-01-01", 1, 1, None, 6),
    ]
    write_daily_files(
        tmp_path, records + [make_effort_record("2012-01-01", 2, 2, 1, "NA")]
    )
    means_df = effort.mean_yearly_effort(spark, tmp_path, tmp_path / "out")
    assert collect_row_set(means_df) == {(0, 0, 8), (1, 1, 3), (2, 2, None)}
    product = ProductStore(spark, tmp_path / "out").get("mean_yearly_effort")
    (csv_path,) = Path(product.path).glob("*.csv")
    assert csv_path.read_text().startswith("lat,lon,mean_fishing_hours\n")


def test_central_pacific_bbox_crosses_antimeridian_with_exclusive_lon_bounds(
    spark, tmp_path
):
    records = [
        make_effort_record("2014-03-01", 10, lon, 1, 1)
        for lon in (-180, -145.1, -145, 0, 170, 170.1)
    ]
    grid_df = effort.central_pacific_monthly_effort(
        spark, write_tables(tmp_path, effort_raw=records)
    )
    assert collect_row_set(grid_df, "lon") == {(-180,), (-145.1,), (170.1,)}


def test_raster_is_stored_as_dense_georeferenced_grid(spark, tmp_path):
    cells = [(0, 0, 1), (0, 0.2, 2), (0.3, 0.1, 3), (0.1, 0.3, None)]
    records = [
        make_effort_record("2016-03-01", lat, lon, 1, hours)
        for lat, lon, hours in cells
    ]
    data_dir = write_tables(
        tmp_path, effort_raw=records + [make_effort_record("2015-03-01", 9, 9, 1, 1)]
    )
    raster_df = rasters.annual_effort_raster(spark, data_dir, tmp_path / "out")
    assert collect_row_set(raster_df, "grid_row", "grid_col") == {
        (3, 0),
        (3, 2),
        (0, 1),
        (2, 3),
    }

    product = ProductStore(spark, tmp_path / "out").get("annual_effort_raster")
    _ = NODATA
    expected = np.float32([[_, 3, _, _], [_, _, _, _], [_, _, _, _], [1, _, 2, _]])
    assert [
        row["values"] for row in sorted(product.read().collect())
    ] == expected.tolist()
    extent = {
        "nrows": 4,
        "ncols": 4,
        "xmin": -0.05,
        "ymin": -0.05,
        "xmax": 0.35,
        "ymax": 0.35,
    }
    assert product.notes["grid"] == extent | {"nodatavalue": NODATA, "crs": "EPSG:4326"}
    assert collect_row_set(rasters.raster_cells(product)) == collect_row_set(
        raster_df.dropna()
    )


def test_whole_year_option_averages_over_twelve_months(spark, tmp_path):
    records = [
        make_effort_record("2016-03-01", 0, 0, 1, 24),
        make_effort_record("2016-04-01", 0, 0, 1, 0),
    ]
    effort_df = read_effort(spark, write_tables(tmp_path, effort_raw=records))
    assert rasters.monthly_means(effort_df, 2016).first().mean_fishing_hours == 12
    assert (
        rasters.monthly_means(effort_df, 2016, whole_year=True)
        .first()
        .mean_fishing_hours
        == 2
    )
