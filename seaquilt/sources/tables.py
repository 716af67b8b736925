"""Read input tables from a data folder.

A table is either stored as ``<name>.parquet`` or published in the folder as a product of that name,
such as the layers built from shapefiles. Geometries are reprojected to WGS84 on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, xxhash64
from pyspark.sql.types import StructType

from seaquilt import __version__
from seaquilt.functions.projection import reproject
from seaquilt.sources.files import Files
from seaquilt.sources.store import Product, ProductStore

_SITE_COLUMNS = "feature_id wdpaid wdpa_pid name orig_name iso3 iucn_cat rep_area rep_m_area status_yr geom"

REQUIRED_COLUMNS = {
    "effort_raw": "date lat_bin lon_bin mmsi fishing_hours source_file",
    "vessels": "mmsi flag geartype length_m tonnage",
    "mpa_polygons": _SITE_COLUMNS,
    "mpa_points": _SITE_COLUMNS,
    "outline_vertices": "outline_id ring_no seq lon lat",
    "layer_files": "layer shp shx dbf prj cpg",
    "eez": "feature_id geoname iso_ter1 geom",
    "ecoregions": "ecoregion province realm geom",
    "world_countries": "feature_id iso_a3 name geom",
    "country_regions": "iso3v10 epi_regions",
    "catch_shares": "",
    "species_ranges": "feature_id species_id geom",
    "sea_days": "mmsi date hours_at_sea",
}
OPTIONAL_TABLES = {
    "vessel_engines": "mmsi long, engine_kw double",
    "fuel_prices": "year_month long, usd_per_tonne double",
}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path, preferring ``<name>.parquet`` over a published product."""
    path = table_path(data_dir, name)
    product = (
        None
        if Files(spark).exists(path)
        else ProductStore(spark, data_dir).latest(name)
    )
    return product.path if product else path


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. Fail fast with :class:`MissingColumnsError` if columns are missing."""
    return validate_columns(spark.read.parquet(input_path(spark, data_dir, name)), name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and reproject any geometries to WGS84. An unknown CRS fails the job."""
    df = read_raw_table(spark, data_dir, name)
    return df.withColumn("geom", reproject(col("geom"))) if "geom" in df.columns else df


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the :data:`OPTIONAL_TABLES`, or return an empty DataFrame if it is missing."""
    path = table_path(data_dir, name)
    schema = StructType.fromDDL(OPTIONAL_TABLES[name])
    if not Files(spark).exists(path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.parquet(path).select(*schema.names).to(schema)


def read_layer(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for geometry processing, repartitioning if it has too few partitions."""
    layer_df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * layer_df.rdd.getNumPartitions() > parallelism:
        return layer_df
    return layer_df.repartition(parallelism, "feature_id")


def validate_columns(df: DataFrame, name: str) -> DataFrame:
    missing = [
        column for column in REQUIRED_COLUMNS[name].split() if column not in df.columns
    ]
    if missing:
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing)}")
    return df


def open_store_for_inputs(
    spark: SparkSession, root: str | None, input_paths: Sequence[str]
) -> ProductStore:
    """Open a store whose products become stale when any of the input files change."""
    return ProductStore(
        spark, root, f"{__version__}/{_fingerprint(spark, input_paths)}"
    )


def find_current_product(
    spark: SparkSession, data_dir: str, name: str, input_paths: Sequence[str]
) -> Product | None:
    """Return a product from the data folder, or ``None`` if it is missing or its inputs changed."""
    if not ProductStore(spark, data_dir).latest(name):
        return None
    return open_store_for_inputs(spark, data_dir, input_paths).latest(name)


def _fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of each file under ``paths`` without opening it."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]
