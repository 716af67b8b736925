"""Master tables combining fishing pressure and protected area coverage for each zone.

Geometry processing does not depend on the effort archive, so jobs process the two concurrently.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, lit, when

from seaquilt.functions.grid import BoundingBox
from seaquilt.jobs import job
from seaquilt.operators.cell_cover import CellCover
from seaquilt.operators.features import simplify
from seaquilt.plans import study
from seaquilt.plans.coverage import read_footprints, with_summed_protection
from seaquilt.plans.effort import mean_yearly_effort
from seaquilt.plans.layers import publish_typed_layers
from seaquilt.plans.protected_areas import build_footprints, read_sites
from seaquilt.plans.zones import (
    ZONE_COLUMNS,
    ZONE_KEY,
    CountryFilter,
    build_ecoregion_zones,
    read_claims,
    read_zones,
    with_fishing_pressure,
    build_zone_cover,
)
from seaquilt.session import run_concurrently, materialize
from seaquilt.sources.shapefiles import read_layer_files
from seaquilt.sources.store import ProductStore
from seaquilt.sources.tables import read_table

_RATIO_COLUMNS = ["norm_hours", "percent_protected"]


class ProtectedZones(NamedTuple):
    """Selected countries' zones, the km2 protected by their sites, and the zones' cell cover."""

    zones: DataFrame
    cover: CellCover

    @classmethod
    def of(cls, zones: DataFrame, footprints: DataFrame) -> ProtectedZones:
        protected, cover = run_concurrently(
            zones.sparkSession,
            lambda: materialize(with_summed_protection(zones, footprints)),
            lambda: build_zone_cover(zones, ZONE_KEY),
        )
        return cls(protected, cover)

    def master_table(self, cells: DataFrame) -> DataFrame:
        """Return total and per-km2 fishing hours and protected area by zone, preserving nulls."""
        table = with_fishing_pressure(
            self.zones, self.cover, cells, "eez_ecoregion_area"
        )
        return table.select(
            *ZONE_COLUMNS, "hours", "total_protected", *_RATIO_COLUMNS, "geom"
        )


def build_region_zones(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = study.AMERICAS
) -> ProtectedZones:
    countries = (
        read_table(spark, data_dir, "country_regions")
        .filter(col("epi_regions").isin(*regions))
        .select(col("iso3v10").alias("iso3"))
    )
    return _build_protected_zones(
        spark, data_dir, lambda layer: layer.join(countries, "iso3", "semi")
    )


def build_simplified_zones(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = study.LATIN_AMERICA,
    tolerance: float = study.SIMPLIFY_DEGREES,
) -> ProtectedZones:
    in_countries = col("iso3").isin(*countries)
    return _build_protected_zones(
        spark, data_dir, lambda layer: layer.filter(in_countries), tolerance
    )


def _build_protected_zones(
    spark: SparkSession,
    data_dir: str,
    country_filter: CountryFilter,
    tolerance: float | None = None,
) -> ProtectedZones:
    """Build :class:`ProtectedZones`, filtering by country before any geometry processing."""

    def build_zones() -> DataFrame:
        if tolerance is None:
            return read_zones(spark, data_dir, country_filter)
        simplified_claims = simplify(
            country_filter(read_claims(spark, data_dir)), tolerance
        )
        return build_ecoregion_zones(
            simplified_claims, read_table(spark, data_dir, "ecoregions")
        )

    zones, footprints = run_concurrently(
        spark,
        build_zones,
        lambda: build_footprints(*map(country_filter, read_sites(spark, data_dir))),
    )
    return ProtectedZones.of(zones, footprints)


def publish_master_table(
    zones: ProtectedZones, cells: DataFrame, store: ProductStore
) -> DataFrame:
    return store.publish_table("zone_masterdata", zones.master_table(cells)).read()


def build_filled_master_table(
    zones: ProtectedZones, cells: DataFrame, box: BoundingBox
) -> DataFrame:
    """Build the master table from the cells in a bounding box, filling null ratios with 0."""
    return zones.master_table(cells.filter(box.contains())).fillna(0.0, _RATIO_COLUMNS)


@job
def zone_masterdata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regions: Sequence[str] = study.AMERICAS,
) -> DataFrame:
    """Publish fishing pressure and protected area coverage for each zone in the Americas.

    ``hours`` is the sum of mean yearly hours over the zone's cells. ``total_protected`` is the sum
    of the selected countries' footprint areas in km2, with overlaps counted once per footprint.
    ``norm_hours`` and ``percent_protected`` are these totals divided by the zone's area.
    """
    cells, zones = run_concurrently(
        spark,
        lambda: mean_yearly_effort(spark, data_dir, out_dir),
        lambda: build_region_zones(spark, data_dir, regions),
    )
    return publish_master_table(zones, cells, ProductStore(spark, out_dir)).drop("geom")


@job
def masterdata_from_shapefiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the master table for all zones and sites in the downloaded shapefile sets.

    The sets may use different projections. They are first published as typed layers, as in
    ``import_layers``. All countries and footprints are included, and overlaps are counted once per
    footprint.
    """
    store = ProductStore(spark, out_dir)

    def import_protected_zones() -> ProtectedZones:
        publish_typed_layers(read_layer_files(spark, data_dir), store)
        zones = build_ecoregion_zones(
            read_claims(spark, store.root), read_table(spark, data_dir, "ecoregions")
        )
        return ProtectedZones.of(zones, read_footprints(spark, store.root))

    cells, zones = run_concurrently(
        spark,
        lambda: mean_yearly_effort(spark, data_dir, store.root),
        import_protected_zones,
    )
    table = store.publish_table("shapefile_masterdata", zones.master_table(cells))
    return table.read().drop("eez_ecoregion", "geom")


@job
def latin_america_masterdata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    countries: Sequence[str] = study.LATIN_AMERICA,
    tolerance: float = study.SIMPLIFY_DEGREES,
    box: BoundingBox = study.LATIN_AMERICAN_SEAS,
) -> DataFrame:
    """Build the master table for Latin American Pacific countries using simplified geometries."""
    cells, zones = run_concurrently(
        spark,
        lambda: mean_yearly_effort(spark, data_dir, out_dir),
        lambda: build_simplified_zones(spark, data_dir, countries, tolerance),
    )
    return build_filled_master_table(zones, cells, box).drop("geom")


@job
def protection_vs_pressure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify zones by the protection targets they meet and flag above-average fishing density.

    The Americas scope excludes density outliers and zones with coverage of 100% or more, which
    overlapping footprints can produce.
    """
    cells, americas, latin_america = run_concurrently(
        spark,
        lambda: mean_yearly_effort(spark, data_dir, out_dir),
        lambda: build_region_zones(spark, data_dir),
        lambda: build_simplified_zones(spark, data_dir),
    )
    published = publish_master_table(americas, cells, ProductStore(spark, out_dir))
    scopes = {
        "americas": published.filter("norm_hours < 3 AND percent_protected < 1"),
        "latin_america": build_filled_master_table(
            latin_america, cells, study.LATIN_AMERICAN_SEAS
        ),
    }
    americas_df, latin_america_df = (
        table.select(lit(scope).alias("scope"), *ZONE_KEY, *_RATIO_COLUMNS)
        for scope, table in scopes.items()
    )
    protection = (
        when(col("percent_protected") < study.PROTECTION_TARGET, "under_10")
        .when(col("percent_protected") < study.AMBITIOUS_TARGET, "10_to_30")
        .otherwise("30_or_more")
    )
    return (
        americas_df.unionByName(latin_america_df)
        .withColumn("protection", protection)
        .withColumn(
            "mean_norm_hours", avg("norm_hours").over(Window.partitionBy("scope"))
        )
        .withColumn("high_pressure", col("norm_hours") > col("mean_norm_hours"))
    )
