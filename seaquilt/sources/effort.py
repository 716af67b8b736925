"""Read daily fishing effort and parse the raw lines into typed rows.

An *effort row* records the hours a vessel fished in one grid cell on one day. A line with an
invalid date or coordinates is unusable. Other invalid values become null, and duplicates are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month, struct, substring, trim, year

from seaquilt.functions import grid, parsing
from seaquilt.operators.evaluation import pushdown_barrier
from seaquilt.sources.files import Files
from seaquilt.sources.tables import (
    validate_columns,
    find_current_product,
    read_table,
    table_path,
)

DAILY_COLUMNS = ("date", "lat_bin", "lon_bin", "mmsi", "fishing_hours")
EFFORT_COLUMNS = (
    "date",
    "year",
    "month",
    "lat",
    "lon",
    "mmsi",
    "fishing_hours",
    "source_file",
)
MAX_MMSI = 999_999_999
TYPED_TABLE = "effort"

# Fail the read if a file's header differs from the others, to avoid misaligned columns.
CSV_OPTIONS = {"header": True, "enforceSchema": False, "escape": '"'}


def daily_folder(data_dir: str) -> str:
    return f"{str(data_dir).rstrip('/')}/effort_raw"


def effort_path(spark: SparkSession, data_dir: str) -> str:
    """Return the ``effort_raw`` CSV folder if it exists, otherwise the path of the raw table."""
    folder = daily_folder(data_dir)
    return folder if Files(spark).exists(folder) else table_path(data_dir, "effort_raw")


def read_effort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive as unparsed strings, with each line's ``source_file``."""
    path = effort_path(spark, data_dir)
    if path == table_path(data_dir, "effort_raw"):
        return read_table(spark, data_dir, "effort_raw")
    return read_daily_files(spark, [path])


def read_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the effort rows from a data folder.

    Uses the typed table if it was published to the data folder and the daily files have not
    changed since. Filters on year and location can then skip whole files and pages.
    """
    product = find_current_product(
        spark, data_dir, TYPED_TABLE, [effort_path(spark, data_dir)]
    )
    return (
        usable(product.read())
        if product
        else parse_effort_rows(read_effort_lines(spark, data_dir))
    )


def read_daily_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files with all columns as strings, taking column names from the header."""
    lines = spark.read.options(**CSV_OPTIONS).csv(list(paths))
    return validate_columns(with_source_file(lines), "effort_raw")


def with_source_file(lines: DataFrame) -> DataFrame:
    """Add ``source_file`` from the file metadata. Multi-day files already have this column."""
    if "source_file" in lines.columns:
        return lines
    return lines.withColumn("source_file", col("_metadata.file_name"))


def file_day() -> Column:
    """Parse the date from the ``source_file`` name."""
    return substring("source_file", 1, 10).try_cast("date")


def parse_effort_rows(lines: DataFrame) -> DataFrame:
    return usable(parse_lines(lines))


def usable(parsed: DataFrame) -> DataFrame:
    """Filter parsed lines to the usable effort rows."""
    return parsed.filter("usable").select(*EFFORT_COLUMNS)


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw values of unusable lines, with ``source_file`` and rejection ``reason``."""
    return parsed.filter("NOT usable").select("line.*", "source_file", "reason")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every line into typed columns; see :func:`usable` and :func:`get_quarantined_lines`."""
    # Every job needs the latitude, so a pushdown barrier on it stops the optimizer from copying
    # any of the parsing expressions into filters.
    parsed = lines.withColumn("_day_text", trim("date")).withColumns(
        {
            "_date": parsing.parse_iso_date("_day_text"),
            "_lat_bin": pushdown_barrier(parsing.parse_decimal_fast("lat_bin")),
            "_lon_bin": parsing.parse_decimal_fast("lon_bin"),
            "_mmsi": parsing.parse_decimal_fast("mmsi"),
            "_hours": parsing.parse_decimal("fishing_hours"),
        }
    )
    lat_bin = parsing.integer_or_null(
        col("_lat_bin"), -grid.MAX_LAT_BIN, grid.MAX_LAT_BIN
    )
    lon_bin = parsing.integer_or_null(
        col("_lon_bin"), grid.MIN_LON_BIN, grid.MAX_LON_BIN
    )
    typed = parsed.select(
        col("_date").alias("date"),
        year("_date").alias("year"),
        month("_date").alias("month"),
        grid.to_degrees(lat_bin).alias("lat"),
        grid.to_degrees(lon_bin).alias("lon"),
        parsing.integer_or_null(col("_mmsi"), 1, MAX_MMSI).alias("mmsi"),
        parsing.non_negative_or_null(col("_hours")).alias("fishing_hours"),
        "source_file",
        struct(*DAILY_COLUMNS).alias("line"),
    )
    is_usable = "date IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"
    return typed.selectExpr(
        *EFFORT_COLUMNS,
        f"{is_usable} AS usable",
        """CASE WHEN date IS NULL THEN 'invalid date' WHEN lat IS NULL THEN 'invalid lat_bin'
            WHEN lon IS NULL THEN 'invalid lon_bin' END AS reason""",
        f"IF({is_usable}, NULL, line) AS line",
    )
