"""Convert feature tables to and from newline-delimited GeoJSON (RFC 7946), readable by GIS tools.

Unlike a shapefile, the format has no header or index, so it can be read and written in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    flatten,
    format_string,
    from_json,
    lit,
    replace,
    struct,
    to_json,
    transform,
    upper,
    when,
)
from pyspark.sql.types import StructType

from seaquilt.functions import geometry as G
from seaquilt.functions.projection import reproject

_COORDINATES_SCHEMA = "array<array<array<array<double>>>>"


def to_feature_lines(layer_df: DataFrame) -> DataFrame:
    """Serialize each feature to a GeoJSON line in WGS84, with non-geometry columns as properties.

    Geometries are promoted to their multi-part type. Empty geometries are written as null.
    """
    properties = struct(*layer_df.drop("geom").columns).alias("properties")
    polygons = expr(
        "transform(geom.coords, p -> transform(p, ring -> transform(ring, v -> array(v.x, v.y))))"
    )

    def serialize_feature(geom_type: str, coordinates: Column) -> Column:
        shape = struct(lit(geom_type).alias("type"), coordinates.alias("coordinates"))
        geometry = when(G.n_vertices(col("geom")) > 0, shape).alias("geometry")
        feature = struct(lit("Feature").alias("type"), properties, geometry)
        return to_json(feature, {"ignoreNullFields": "false"})

    kind = col("geom.kind")
    line = (
        when(
            kind.endswith("POINT"),
            serialize_feature("MultiPoint", flatten(flatten(polygons))),
        )
        .when(
            kind.endswith("LINESTRING"),
            serialize_feature("MultiLineString", flatten(polygons)),
        )
        .otherwise(serialize_feature("MultiPolygon", polygons))
    )
    return layer_df.withColumn("geom", reproject(col("geom"))).select(
        line.alias("value")
    )


def from_feature_lines(lines_df: DataFrame, properties_schema: StructType) -> DataFrame:
    """Parse :func:`to_feature_lines` output into a feature table, failing on malformed lines."""
    geometry_schema = StructType.fromDDL("type string, coordinates string")
    schema = (
        StructType()
        .add("properties", properties_schema)
        .add("geometry", geometry_schema)
    )
    json_options = {"mode": "FAILFAST"}
    features_df = lines_df.select(
        from_json("value", schema, json_options).alias("feature")
    )

    # Pad every geometry type to MultiPolygon nesting depth, treating each point as its own polygon.
    kind = upper("feature.geometry.type")
    coords_json = col("feature.geometry.coordinates")
    points_json = replace(coords_json, lit("],["), lit("]]],[[["))
    nested_json = (
        when(kind == "MULTIPOINT", format_string("[[%s]]", points_json))
        .when(kind == "MULTILINESTRING", format_string("[%s]", coords_json))
        .otherwise(coords_json)
    )

    def to_vertices(ring: Column) -> Column:
        return transform(ring, lambda position: G.vertex(position[0], position[1]))

    polygons = from_json(nested_json, _COORDINATES_SCHEMA, json_options)
    coords = transform(polygons, lambda polygon: transform(polygon, to_vertices))
    geom = when(kind.isNotNull(), G.geometry(kind, coords))
    return features_df.select("feature.properties.*", geom.alias("geom"))
