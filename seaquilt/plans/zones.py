"""Build zones and compute their fishing pressure.

A country's *waters* are the union of its exclusive economic zones (EEZs). A *zone* is their
intersection with one marine ecoregion, and a *realm zone* is their intersection with a whole realm.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    try_divide,
    zeroifnull,
)

from seaquilt.functions.grid import BoundingBox
from seaquilt.jobs import job
from seaquilt.operators import features
from seaquilt.operators.cell_cover import CellCover, rasterize_runs
from seaquilt.operators.dissolve import dissolve
from seaquilt.operators.spatial_join import PolygonLayer
from seaquilt.plans import study
from seaquilt.plans.effort import mean_yearly_effort, mean_yearly_hours
from seaquilt.plans.layers import publish_layer, realms
from seaquilt.session import run_concurrently, materialize
from seaquilt.sources.effort import read_effort
from seaquilt.sources.tables import (
    input_path,
    find_current_product,
    read_table,
    open_store_for_inputs,
)

ZONE_KEY = ["iso3", "ecoregion"]
ZONE_COLUMNS = (*ZONE_KEY, "eez_ecoregion", "realm", "province", "eez_ecoregion_area")
REALM_ZONE_KEY = ["iso3", "realm"]

# Filters a layer to the requested countries by its ``iso3`` column.
CountryFilter = Callable[[DataFrame], DataFrame]


def build_claims(eez: DataFrame) -> DataFrame:
    """Return the EEZs with their country code as ``iso3``, including disputed waters."""
    country = coalesce("iso_ter1", lit(study.NO_COUNTRY)).alias("iso3")
    return eez.select("feature_id", country, "geom")


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_claims(read_table(spark, data_dir, "eez"))


def build_ecoregion_zones(claims: DataFrame, ecoregions: DataFrame) -> DataFrame:
    """Intersect claims with ecoregions and materialize the resulting zones with their ``geom``."""
    regions = features.repair_geometries(ecoregions).select(
        "ecoregion", "realm", "province", "geom"
    )
    zones = (
        _clip_claims_to_regions(claims, regions)
        .withColumn("eez_ecoregion", concat_ws("_", *ZONE_KEY))
        .withColumnRenamed("area_km2", "eez_ecoregion_area")
    )
    return materialize(zones.select(*ZONE_COLUMNS, "geom"))


def build_realm_zones(claims: DataFrame, ecoregions: DataFrame) -> DataFrame:
    """Intersect claims with realms and materialize the resulting zones with their ``geom``."""
    zones = _clip_claims_to_regions(claims, realms(ecoregions).select("realm", "geom"))
    label = concat_ws(" ", *REALM_ZONE_KEY).alias("eez_realm")
    return materialize(zones.select(*REALM_ZONE_KEY, label, "area_km2", "geom"))


def _clip_claims_to_regions(claims: DataFrame, regions: DataFrame) -> DataFrame:
    waters, region_layer = run_concurrently(
        claims.sparkSession,
        lambda: materialize(
            dissolve(claims, ["iso3"]).select("iso3", "area_km2", "geom")
        ),
        lambda: PolygonLayer(regions, tile_degrees=32.0),
    )
    return region_layer.clip(waters)


def dissolve_zones_by_ecoregion(zones: DataFrame) -> DataFrame:
    """Dissolve zones into one geometry per ecoregion, so overlapping claims count once."""
    return materialize(dissolve(zones, ["realm", "province", "ecoregion"]))


def read_zones(
    spark: SparkSession,
    data_dir: str,
    country_filter: CountryFilter = lambda layer: layer,
) -> DataFrame:
    """Read the :func:`build_zones` output from ``data_dir``, or compute it if missing or stale."""
    product = find_current_product(
        spark, data_dir, "zones", _zone_input_paths(spark, data_dir)
    )
    if product:
        return country_filter(product.read()).select(*ZONE_COLUMNS, "geom")
    claims = country_filter(read_claims(spark, data_dir))
    return build_ecoregion_zones(claims, read_table(spark, data_dir, "ecoregions"))


def _zone_input_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return [input_path(spark, data_dir, name) for name in ("eez", "ecoregions")]


def read_realm_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_realm_zones(
        read_claims(spark, data_dir), read_table(spark, data_dir, "ecoregions")
    )


def build_zone_cover(
    zones: DataFrame, keys: Sequence[str], half_open: bool = False
) -> CellCover:
    """Rasterize zones into a cell cover.

    A cell centre on a shared border belongs to both zones unless ``half_open`` is set.
    """
    return CellCover.of_runs(
        rasterize_runs(zones.select(*keys, "geom"), half_open=half_open), keys
    )


def with_fishing_pressure(
    zones: DataFrame, cover: CellCover, cells: DataFrame, area_col: str
) -> DataFrame:
    """Add each zone's fished cell count (``n_cells``), mean yearly ``hours`` and hours per km2.

    ``hours`` is null for zones with no fished cells.
    """
    tagged_cells = cover.tag(cells.filter("mean_fishing_hours > 0"))
    totals = tagged_cells.groupBy(*cover.keys).agg(
        count("*").alias("n_cells"), F.sum("mean_fishing_hours").alias("hours")
    )
    return zones.join(totals, cover.keys, "left").withColumns(
        {"n_cells": zeroifnull("n_cells"), "norm_hours": try_divide("hours", area_col)}
    )


@job
def build_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Split the waters of all or selected countries by marine ecoregion.

    Waters claimed by two countries count for both, and disputed waters get the code ``NA``.
    If ``out_dir`` is the data folder, other jobs reuse the all-countries layer published there.
    """
    if countries is not None:
        zones = read_zones(
            spark, data_dir, lambda df: df.filter(col("iso3").isin(*countries))
        )
        return publish_layer(zones, "zones", out_dir).select(*ZONE_COLUMNS)
    store = open_store_for_inputs(spark, out_dir, _zone_input_paths(spark, data_dir))
    layer = features.with_bounds(read_zones(spark, data_dir))
    return store.publish_table("zones", layer).read().select(*ZONE_COLUMNS)


@job
def point_in_polygon_join(
    spark: SparkSession, data_dir: str, half_open: bool = False
) -> DataFrame:
    """Tag every fished cell with each zone that covers its centre."""
    zone_cols = [*ZONE_KEY, "realm", "province"]
    fished_cells = mean_yearly_hours(read_effort(spark, data_dir)).filter(
        "mean_fishing_hours > 0"
    )
    cells, cover = run_concurrently(
        spark,
        lambda: materialize(fished_cells),
        lambda: build_zone_cover(read_zones(spark, data_dir), zone_cols, half_open),
    )
    return cover.tag(cells).select("lat", "lon", *zone_cols, "mean_fishing_hours")


@job
def effort_by_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute mean yearly fishing hours by zone, in total and per square kilometre."""
    cells, zones = run_concurrently(
        spark,
        lambda: mean_yearly_effort(spark, data_dir, out_dir),
        lambda: read_zones(spark, data_dir).select(
            *ZONE_KEY, "eez_ecoregion_area", "geom"
        ),
    )
    cover = build_zone_cover(zones, ZONE_KEY)
    return with_fishing_pressure(zones, cover, cells, "eez_ecoregion_area").drop("geom")


@job
def effort_by_realm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute mean yearly fishing hours by realm zone, in total and per square kilometre."""
    cells, zones = run_concurrently(
        spark,
        lambda: mean_yearly_effort(spark, data_dir, out_dir),
        lambda: read_realm_zones(spark, data_dir),
    )
    return with_fishing_pressure(
        zones, build_zone_cover(zones, REALM_ZONE_KEY), cells, "area_km2"
    ).drop("geom")


@job
def realm_profile(
    spark: SparkSession,
    data_dir: str,
    realm: str = study.PROFILE_REALM,
    box: BoundingBox = study.PROFILE_BOX,
    sites: Sequence[int] = study.PROFILE_SITES,
) -> DataFrame:
    """Compare fishing density with coverage by selected large reserves, per ecoregion of a realm.

    Uses whole ecoregions, including the high seas. Overlapping reserves are counted separately.
    """
    ecoregions = read_table(spark, data_dir, "ecoregions").filter(col("realm") == realm)
    regions = materialize(
        features.repair_geometries(ecoregions.select("ecoregion", "geom"))
    )
    reserves = read_table(spark, data_dir, "mpa_polygons").filter(
        col("wdpaid").isin(*sites)
    )
    protected_area = (
        PolygonLayer(regions.drop("area_km2"))
        .clip(features.repair_and_explode(reserves.select("geom")))
        .groupBy("ecoregion")
        .agg(F.sum("area_km2").alias("protected_km2"))
    )
    cells = mean_yearly_hours(read_effort(spark, data_dir).filter(box.contains()))
    fraction = zeroifnull(try_divide("protected_km2", "area_km2")).alias(
        "protected_fraction"
    )
    return (
        with_fishing_pressure(
            regions, build_zone_cover(regions, ["ecoregion"]), cells, "area_km2"
        )
        .join(protected_area, "ecoregion", "left")
        .select(
            "ecoregion", "area_km2", "hours", "norm_hours", "protected_km2", fraction
        )
    )
