"""Base spatial layers: downloaded shapefiles, economic zones (EEZs), ecoregions and coastlines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, posexplode

from seaquilt.functions import geometry as G
from seaquilt.functions import parsing
from seaquilt.jobs import job
from seaquilt.operators import features
from seaquilt.operators.dissolve import dissolve
from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.operators.ordering import slice_rows, total_before
from seaquilt.plans import study
from seaquilt.session import run_concurrently
from seaquilt.sources.shapefiles import get_attribute, decode_sets, read_layer_files
from seaquilt.sources.store import ProductStore
from seaquilt.sources.tables import read_raw_table, read_table

SPATIAL_TABLES = ("eez", "ecoregions", "mpa_polygons", "mpa_points", "world_countries")

_ZONE_FIELDS = ("geoname", "iso_ter1")
_SITE_FIELDS = (
    "wdpaid wdpa_pid name orig_name iso3 iucn_cat rep_area rep_m_area status_yr".split()
)


def publish_layer(layer: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a feature table with bounding box columns and return the published table."""
    store = ProductStore(layer.sparkSession, out_dir)
    return store.publish_table(name, features.with_bounds(layer)).read()


def coastlines(countries: DataFrame) -> DataFrame:
    """Select country outlines, renaming ``iso_a3`` to ``iso3`` to match the other layers."""
    return countries.select("feature_id", col("iso_a3").alias("iso3"), "name", "geom")


def build_typed_layers(records: DataFrame) -> dict[str, DataFrame]:
    """Split decoded shapefile records into ``eez``, ``mpa_polygons`` and ``mpa_points`` tables.

    Polygons in layers with an ``iso_ter1`` field are EEZs. Geometries in other layers are protected
    areas if the layer has a ``rep_area`` field. Missing fields and invalid numbers become null.
    ``feature_id`` is assigned in order of layer name and record number. A missing ``wdpaid`` falls
    back to the negated ``feature_id``.
    """
    layer_sizes = records.groupBy("layer").agg(F.max("record_no").alias("n"))
    offsets = broadcast_if_small(
        total_before(layer_sizes, ["layer"], col("n"), "before")
    )
    flattened = records.join(offsets, "layer").select(
        (col("before") + col("record_no")).alias("feature_id"),
        get_attribute("iso_ter1").isNotNull().alias("is_zone"),
        get_attribute("rep_area").isNotNull().alias("is_site"),
        *(
            get_attribute(name).value.alias(name)
            for name in (*_ZONE_FIELDS, *_SITE_FIELDS)
        ),
        "kind",
        "geom",
    )
    site_id = parsing.integer_or_null(parsing.parse_decimal("wdpaid"), 0, 1 << 53)
    numeric_cols = {
        "wdpaid": coalesce(site_id, -col("feature_id")),
        "status_yr": parsing.integer_or_null(
            parsing.parse_decimal("status_yr"), 0, 9999
        ).cast("int"),
        "rep_area": parsing.finite_or_null(parsing.parse_decimal("rep_area")),
        "rep_m_area": parsing.finite_or_null(parsing.parse_decimal("rep_m_area")),
    }
    zones = flattened.filter("is_zone")
    sites = flattened.filter("is_site AND NOT is_zone")
    sites = sites.withColumns(numeric_cols)
    is_polygon = col("kind") == "POLYGON"
    return {
        "eez": zones.filter(is_polygon).select("feature_id", *_ZONE_FIELDS, "geom"),
        "mpa_polygons": sites.filter(is_polygon).select(
            "feature_id", *_SITE_FIELDS, "geom"
        ),
        "mpa_points": sites.filter(~is_polygon).select(
            "feature_id", *_SITE_FIELDS, "geom"
        ),
    }


def publish_typed_layers(
    shapefile_sets: DataFrame, store: ProductStore
) -> dict[str, DataFrame]:
    """Publish the :func:`build_typed_layers` tables and ``rejected_layers``; return them by name."""
    records, rejected = decode_sets(shapefile_sets)
    tables = build_typed_layers(records) | {"rejected_layers": rejected}
    publish_tasks = (
        partial(store.publish_table, name, df) for name, df in tables.items()
    )
    products = run_concurrently(store.spark, *publish_tasks)
    return {name: product.read() for name, product in zip(tables, products)}


def realms(ecoregions: DataFrame) -> DataFrame:
    """Dissolve ecoregions into one geometry per realm."""
    return dissolve(ecoregions, ["realm"]).drop("piece_km2")


def islands(eez: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Convert EEZ interior rings to polygons. Rings are numbered after filtering by country."""
    zones = eez.select("feature_id", col("iso_ter1").alias("iso3"), "geom")
    if countries is not None:
        zones = zones.filter(col("iso3").isin(*countries))
    holes = features.explode_rings(zones, "feature_id").filter("ring_no > 0")
    return features.fill_rings(
        holes.withColumn("n_vertices", G.n_vertices(col("geom")))
    )


@job
def layer_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all shapefile sets into one WGS84 feature table, recording why any were rejected.

    Returns one row per record not marked as deleted, with its ring counts and bounds in degrees.
    ``record_no`` is the record's original position in the file.
    """
    records, rejected = decode_sets(read_layer_files(spark, data_dir))
    store = ProductStore(spark, out_dir)
    store.publish_table("rejected_layers", rejected)
    return publish_layer(records, "ingested_layers", store.root).select(
        "layer", "record_no", "kind", "n_shells", "n_holes", _n_vertices(), *G.BOUNDS
    )


@job
def import_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the shapefile sets to typed layers for downstream jobs and return their row counts.

    If ``out_dir`` is the data directory, jobs fall back to these layers for any missing tables.
    """
    tables = publish_typed_layers(
        read_layer_files(spark, data_dir), ProductStore(spark, out_dir)
    )
    counts = (
        table.agg(lit(name).alias("product"), count("*").alias("n_rows"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


@job
def layer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode shapefile records into one row per attribute, with normalized, unique field names."""
    records, _ = decode_sets(read_layer_files(spark, data_dir), with_shapes=False)
    attrs = records.select(
        "layer", "record_no", posexplode("attributes").alias("index", "pair")
    )
    return attrs.select(
        "layer", "record_no", (col("index") + 1).alias("field_no"), "pair.*"
    )


@job
def eez_layer_union(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    countries: Sequence[str] = study.PACIFIC_MAP_COUNTRIES,
) -> DataFrame:
    """Union the given countries' EEZs with all downloaded layers that have an ``iso_ter1`` field."""
    selected_zones = (
        read_table(spark, data_dir, "eez")
        .filter(col("iso_ter1").isin(*countries))
        .selectExpr(
            "'eez' source",
            "'eez' layer",
            "feature_id record_no",
            "iso_ter1 iso3",
            "geom",
        )
    )
    records, _ = decode_sets(read_layer_files(spark, data_dir))
    downloaded_zones = (
        records.withColumn("territory", get_attribute("iso_ter1"))
        .filter("territory IS NOT NULL")
        .selectExpr(
            "'layer_files' source", "layer", "record_no", "territory.value iso3", "geom"
        )
    )
    combined = features.with_area(selected_zones.unionByName(downloaded_zones))
    published = publish_layer(combined, "stacked_eez", out_dir)
    return published.select("source", "layer", "record_no", "iso3", "area_km2")


@job
def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size and extent of each spatial table as a sanity check before expensive jobs.

    Counts reflect the raw data, without geometry repair. Bounds are in each layer's native units.
    """
    tables = {name: read_raw_table(spark, data_dir, name) for name in SPATIAL_TABLES}
    summaries = (
        features.describe_layer(table).select(lit(name).alias("layer"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)


@job
def feature_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the zones for the Kiribati and Galapagos maps by position in ``feature_id`` order."""
    eez = read_table(spark, data_dir, "eez").select("feature_id", "iso_ter1", "geoname")

    def select_slice(
        name: str, countries: Sequence[str], first: int, last: int
    ) -> DataFrame:
        selected_zones = eez.filter(col("iso_ter1").isin(*countries))
        sliced = slice_rows(selected_zones, ["feature_id"], first, last)
        return sliced.select(lit(name).alias("slice"), "position", *eez.columns)

    return select_slice("kir", ["KIR"], 1, 2).unionByName(
        select_slice("ecu_per", ["ECU", "PER"], 3, 5)
    )


@job
def geodesic_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ellipsoidal area of each EEZ and ecoregion in square kilometres."""

    def read_labelled_layer(name: str, key: str) -> DataFrame:
        label_cols = lit(name).alias("layer"), col(key).cast("string").alias("feature")
        return read_table(spark, data_dir, name).select(*label_cols, "geom")

    geometries = read_labelled_layer("eez", "feature_id").unionByName(
        read_labelled_layer("ecoregions", "ecoregion")
    )
    return features.with_area(geometries).drop("geom")


@job
def simplify_polygons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = study.SIMPLIFY_DEGREES,
) -> DataFrame:
    """Simplify the EEZ polygons using a tolerance in degrees.

    Rings are simplified independently, so shared boundaries may no longer align and small islands
    are dropped. The counts and area describe the simplified geometry.
    """
    simplified = features.simplify(read_table(spark, data_dir, "eez"), tolerance)
    published = publish_layer(simplified, "simplified_eez", out_dir)
    n_rings = G.n_rings(col("geom")).alias("n_rings")
    return features.with_area(published).select(
        "feature_id", n_rings, _n_vertices(), "area_km2"
    )


@job
def islands_from_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Extract islands from EEZ interior rings, since low-resolution coastlines omit them.

    ``ring_id`` is assigned across all rings in the layer, so gaps correspond to exterior rings.
    """
    polygons = islands(read_table(spark, data_dir, "eez"), countries)
    published = publish_layer(polygons, "islands", out_dir)
    return published.select("ring_id", "feature_id", "iso3", "n_vertices", "area_km2")


@job
def coastline_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the projected country outlines as a WGS84 layer."""
    outlines = coastlines(read_table(spark, data_dir, "world_countries"))
    count_cols = G.n_polygons(col("geom")).alias("n_polygons"), _n_vertices("long")
    published = publish_layer(outlines, "coastline_layer", out_dir)
    return published.select("feature_id", "iso3", "name", *count_cols, *G.BOUNDS)


@job
def dissolve_coastline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    countries: Sequence[str] = study.LATIN_AMERICA,
) -> DataFrame:
    """Dissolve the given countries' outlines into one coastline, with one row per land mass."""
    outlines = coastlines(read_table(spark, data_dir, "world_countries"))
    dissolved = dissolve(outlines.filter(col("iso3").isin(*countries)), [])
    published = publish_layer(
        features.explode_pieces(dissolved), "merged_coastline", out_dir
    )
    n_holes = G.n_holes(col("geom")).alias("n_holes")
    return published.select("piece", "n_features", n_holes, "area_km2", *G.BOUNDS)


@job
def dissolve_realms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dissolve the ecoregions into one geometry per marine realm and publish the result."""
    published = publish_layer(
        realms(read_table(spark, data_dir, "ecoregions")), "realms", out_dir
    )
    return published.select(
        "realm",
        col("n_features").alias("n_ecoregions"),
        G.n_polygons(col("geom")).alias("n_pieces"),
        G.n_holes(col("geom")).alias("n_holes"),
        "area_km2",
    )


def _n_vertices(data_type: str = "int") -> Column:
    return G.n_vertices(col("geom")).cast(data_type).alias("n_vertices")
