"""Load multiple shapefiles into a single WGS84 feature table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    get,
    greatest,
    lit,
    regexp_extract,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from seaquilt.functions import geometry as G
from seaquilt.functions.projection import STANDARD_PARALLEL, equal_area_to_degrees
from seaquilt.kernels.shapefile import (
    DECODING_ERRORS,
    RECORDS_PER_CHUNK,
    coordinate_column,
    decode_chunk,
    read_chunk,
    read_layout,
)
from seaquilt.operators.evaluation import spread
from seaquilt.session import materialize
from seaquilt.sources.byte_ranges import can_read_ranges, opened
from seaquilt.sources.files import Files
from seaquilt.sources.tables import read_table

DEFAULT_ENCODING = "ISO-8859-1"

_BINARY_PARTS = ("shp", "shx", "dbf")
_TEXT_PARTS = ("prj", "cpg")
_LAYOUT_SCHEMA = """encoding string, fields array<string>, widths array<int>, n_records long,
    table_start int, row_bytes int"""
_PATHS_SCHEMA = ", ".join(f"{part} string" for part in _BINARY_PARTS)
_CHUNK_SCHEMA = f"{_LAYOUT_SCHEMA}, first int, shapes array<binary>, rows array<binary>"
_RECORD_SCHEMA = f"""record_no int, kind string, n_shells int, n_holes int,
    attributes array<struct<field string, value string>>, coords {G.COORDS.simpleString()}"""

# Equal-area projection parameters, with defaults for those missing from the .prj file.
_EQUAL_AREA_PARAMETERS = {
    "Standard_Parallel_1": STANDARD_PARALLEL,
    "Central_Meridian": 0.0,
    "False_Easting": 0.0,
    "False_Northing": 0.0,
}


def read_layer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shapefiles from the ``layer_files`` folder, falling back to the table of that name."""
    folder = f"{str(data_dir).rstrip('/')}/layer_files"
    if Files(spark).exists(folder):
        return read_shapefile_folder(spark, folder)
    return read_table(spark, data_dir, "layer_files")


def read_shapefile_folder(
    spark: SparkSession, folder: str, use_range_reads: bool | None = None
) -> DataFrame:
    """Return one row per ``layer`` (the file stem), with a column for each component file.

    ``prj`` and ``cpg`` contain text. With ``use_range_reads``, the other columns contain paths, so
    each decoding task reads only its own records. This is the default if Arrow can open the folder.
    Otherwise they contain the full file contents. Both forms decode to the same rows.
    """
    if use_range_reads is None:
        use_range_reads = can_read_ranges(Files(spark).qualified(str(folder)))

    def load_parts(parts: tuple[str, ...], value: Column) -> DataFrame:
        pattern = f"*.{{{','.join(parts)}}}"
        files_df = spark.read.load(str(folder), "binaryFile", pathGlobFilter=pattern)
        layer, part = (
            regexp_extract("path", r"([^/]*)\.([a-z]+)$", group) for group in (1, 2)
        )
        columns = (when(part == name, value).alias(name) for name in parts)
        return files_df.select(layer.alias("layer"), *columns)

    binary_df = load_parts(_BINARY_PARTS, col("path" if use_range_reads else "content"))
    text_df = load_parts(_TEXT_PARTS, col("content").cast("string"))
    by_layer = binary_df.unionByName(text_df, allowMissingColumns=True).groupBy("layer")
    return by_layer.agg(
        *(first(part, True).alias(part) for part in _BINARY_PARTS + _TEXT_PARTS)
    )


def decode_sets(
    shapefiles_df: DataFrame, with_shapes: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the features of valid shapefiles, and each rejected ``layer`` with its ``reason``.

    Each feature has ``layer``, ``record_no``, ``kind`` (geometry type), ``n_shells``, ``n_holes``,
    ``attributes`` as (field, value) pairs and, if ``with_shapes`` is set, a WGS84 ``geom``.
    A single invalid record causes the entire shapefile to be rejected.
    """
    missing = concat_ws(
        ", ", *(when(col(part).isNull(), part) for part in _BINARY_PARTS)
    )
    reason = when(missing != "", concat(lit("missing "), missing))
    prj = col("prj")
    is_geographic = prj.isNull() | prj.rlike(r"^\s*GEOGCS")
    checked_df = shapefiles_df.withColumn(
        "projection", _equal_area_parameters(prj)
    ).withColumn(
        "reason",
        reason.when(~is_geographic & col("projection").isNull(), "unknown projection"),
    )
    has_paths = isinstance(shapefiles_df.schema["shp"].dataType, StringType)
    records_df = (
        _decode_records_from_files(checked_df)
        if has_paths
        else _decode_records_from_contents(checked_df)
    )
    if with_shapes:
        records_df = records_df.withColumn("geom", _geometry())
    records_df = materialize(records_df.drop("coords", "projection"))

    errors_df = records_df.where("reason IS NOT NULL")
    rejected_df = errors_df.groupBy("layer").agg(F.min("reason").alias("reason"))
    return records_df.join(rejected_df, "layer", "anti").drop("reason"), rejected_df


def get_attribute(field: str) -> Column:
    """Return the (field, value) pair for a normalized field name, or null if the layer lacks it."""
    return get(F.filter("attributes", lambda pair: pair.field == field), 0)


def _equal_area_parameters(prj: Column) -> Column:
    """Parse the :data:`_EQUAL_AREA_PARAMETERS` values, or return null for any other type of CRS."""
    parsed_values = (
        regexp_extract(prj, rf'(?i)"{name}"\s*,([^\]]+)', 1).try_cast("double")
        for name in _EQUAL_AREA_PARAMETERS
    )
    values = list(
        map(coalesce, parsed_values, map(lit, _EQUAL_AREA_PARAMETERS.values()))
    )
    is_equal_area = prj.rlike(r"^\s*PROJCS") & prj.contains("Cylindrical_Equal_Area")
    return when(is_equal_area & (F.abs(values[0]) < 90), array(*values))


def _geometry() -> Column:
    projection = col("projection")
    coords = col("coords")
    parameters = (projection[i] for i in range(len(_EQUAL_AREA_PARAMETERS)))
    reprojected = when(
        projection.isNotNull(), equal_area_to_degrees(coords, *parameters)
    )
    kind = expr("IF(kind = 'POLYGON' AND size(coords) > 1, 'MULTIPOLYGON', kind)")
    return when(
        col("kind").isNotNull(), G.geometry(kind, reprojected.otherwise(coords))
    )


def _decode_records_from_files(shapefiles_df: DataFrame) -> DataFrame:
    """Decode using range reads. Only record ranges are shuffled, and tasks load one at a time."""

    def read_metadata(shapefile: dict) -> list[dict]:
        paths = {part: shapefile[part] for part in _BINARY_PARTS}
        with opened(paths.values()) as parts:
            return [paths | read_layout(*parts, _encoding(shapefile))]

    def decode_range(record_range: dict) -> Iterator[dict]:
        with opened(record_range[part] for part in _BINARY_PARTS) as parts:
            return decode_chunk(read_chunk(*parts, record_range, record_range["first"]))

    layouts_df = _flat_map_with_errors(
        spread(shapefiles_df, "layer"),
        read_metadata,
        f"{_PATHS_SCHEMA}, {_LAYOUT_SCHEMA}",
    )
    range_starts = sequence(
        lit(1), greatest("n_records", lit(1)), lit(RECORDS_PER_CHUNK)
    )
    ranges_df = layouts_df.withColumn("first", explode(range_starts))
    return _flat_map_with_errors(
        spread(ranges_df, "layer", "first"), decode_range, _RECORD_SCHEMA
    )


def _decode_records_from_contents(shapefiles_df: DataFrame) -> DataFrame:
    """Split each row's shapefile contents into chunks and decode them in parallel."""

    def split_into_chunks(shapefile: dict) -> Iterator[dict]:
        parts = [shapefile[part] for part in _BINARY_PARTS]
        layout = read_layout(*parts, _encoding(shapefile))
        for first_record in range(1, layout["n_records"] + 1, RECORDS_PER_CHUNK):
            yield read_chunk(*parts, layout, first_record)

    return _flat_map_with_errors(
        _flat_map_with_errors(shapefiles_df, split_into_chunks, _CHUNK_SCHEMA).hint(
            "rebalance"
        ),
        decode_chunk,
        _RECORD_SCHEMA,
    )


def _encoding(shapefile: dict) -> str:
    return (shapefile["cpg"] or "").strip() or DEFAULT_ENCODING


def _flat_map_with_errors(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], output_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, emitting one row with a ``reason`` for each failed input."""
    schema = StructType.fromDDL(
        f"layer string, projection array<double>, reason string, {output_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_column(results: list[dict], field: pa.Field) -> pa.Array:
        if field.name == "coords":
            return coordinate_column([result.get("coords", ()) for result in results])
        return pa.array([result.get(field.name) for result in results], field.type)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                try:
                    results = (
                        [{"reason": row["reason"]}]
                        if row["reason"]
                        else list(func(row))
                    )
                except DECODING_ERRORS as error:
                    results = [{"reason": str(error)}]
                layer_metadata = {
                    "layer": row["layer"],
                    "projection": row["projection"],
                }
                results = [layer_metadata | result for result in results]
                arrays = [build_column(results, field) for field in arrow_schema]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)
