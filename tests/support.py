"""Test data builders and table comparison helpers."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seaquilt.sources.effort import DAILY_COLUMNS
from seaquilt.sources.tables import OPTIONAL_TABLES

GEOM_TYPE = "struct<kind string, crs string, coords array<array<array<struct<x double, y double>>>>>"
SITES_SCHEMA = f"""feature_id long, wdpaid long, wdpa_pid string, name string, orig_name string,
    iso3 string, iucn_cat string, rep_area double, rep_m_area double, status_yr int, geom {GEOM_TYPE}"""
SCHEMAS = {
    "effort_raw": ", ".join(
        f"{name} string" for name in (*DAILY_COLUMNS, "source_file")
    ),
    "vessels": "mmsi long, flag string, geartype string, length_m double, tonnage double",
    "mpa_polygons": SITES_SCHEMA,
    "mpa_points": SITES_SCHEMA,
    "outline_vertices": "outline_id long, ring_no int, seq int, lon double, lat double",
    "layer_files": "layer string, shp binary, shx binary, dbf binary, prj string, cpg string",
    "eez": f"feature_id long, geoname string, iso_ter1 string, geom {GEOM_TYPE}",
    "ecoregions": f"ecoregion string, province string, realm string, geom {GEOM_TYPE}",
    "world_countries": f"feature_id long, iso_a3 string, name string, geom {GEOM_TYPE}",
    "country_regions": "iso3v10 string, epi_regions string",
    "catch_shares": "year long, eez_percent double, high_seas_percent double",
    "species_ranges": f"feature_id long, species_id long, geom {GEOM_TYPE}",
    "sea_days": "mmsi long, date date, hours_at_sea double",
    **OPTIONAL_TABLES,
}


def box(xmin, ymin, xmax, ymax):
    return [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax)]


def polygon(*rings, crs="EPSG:4326"):
    """Build a polygon geometry from unclosed rings."""
    coords = [
        [
            [{"x": float(x), "y": float(y)} for x, y in [*ring, ring[0]]]
            for ring in rings
        ]
    ]
    return {"kind": "POLYGON", "crs": crs, "coords": coords if rings else []}


def points(*positions):
    coords = [[[{"x": float(x), "y": float(y)}]] for x, y in positions]
    return {"kind": "MULTIPOINT", "crs": "EPSG:4326", "coords": coords}


def layer(spark, geoms, key="id"):
    """Build a feature DataFrame from (id, geometry) pairs, or from geometries numbered from 0."""
    rows = geoms if geoms and isinstance(geoms[0], tuple) else list(enumerate(geoms))
    return make_dataframe(spark, rows, f"{key} long, geom {GEOM_TYPE}")


def make_dataframe(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_effort_record(date, lat, lon, mmsi, hours, filed=None):
    """Build a raw effort record. Its file is named after ``date``, or ``filed`` for late data."""
    values = date, round(lat * 10), round(lon * 10), mmsi, hours
    return (
        *(None if value is None else str(value) for value in values),
        f"{filed or date}.csv",
    )


def write_daily_files(data_dir, records):
    """Write one CSV file per ``source_file`` to the ``effort_raw`` subdirectory."""
    raw_dir = Path(data_dir) / "effort_raw"
    raw_dir.mkdir(parents=True, exist_ok=True)
    for name in sorted({record[-1] for record in records}):
        lines = [
            DAILY_COLUMNS,
            *(record[:-1] for record in records if record[-1] == name),
        ]
        text = "".join(",".join(value or "" for value in line) + "\n" for line in lines)
        (raw_dir / name).write_text(text)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_row_set(df, *columns):
    return {tuple(row) for row in (df.select(*columns) if columns else df).collect()}


def to_pandas(table):
    if isinstance(table, DataFrame):
        table = table.toArrow()
    elif isinstance(table, duckdb.DuckDBPyRelation):
        table = pa.table(table)
    return table.to_pandas() if isinstance(table, pa.Table) else table


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-9):
    """Assert that columns and rows match, ignoring row order. Floats use the given tolerances."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [name for name in actual if actual[name].dtype.kind == "f"]
    float_cols.sort(key=lambda name: name not in ("lat", "lon", "mmsi"))
    sort_cols = [name for name in actual if name not in float_cols] + float_cols

    def normalize(table):
        table = table.astype(dict.fromkeys(float_cols, float))
        return table.sort_values(sort_cols).reset_index(drop=True)

    pd.testing.assert_frame_equal(
        normalize(actual), normalize(expected), check_dtype=False, rtol=rtol, atol=atol
    )
