"""Rebuild all stored products of the study in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from seaquilt.jobs import job
from seaquilt.operators.features import with_bounds
from seaquilt.plans import cohort, effort, layers, masterdata, policy, rasters, study
from seaquilt.plans.protected_areas import compute_piece_centroids
from seaquilt.plans.study import Closure
from seaquilt.session import run_concurrently
from seaquilt.sources.effort import effort_path, read_effort
from seaquilt.sources.store import ProductStore
from seaquilt.sources.tables import input_path, read_table, open_store_for_inputs

INPUTS = (
    "eez",
    "ecoregions",
    "mpa_polygons",
    "mpa_points",
    "country_regions",
    "world_countries",
)
SHARED_RESULTS = ("cell_months", "vessel_activity")

_CLOSURE_PRODUCTS = ("vessel_activity", "vessels_inside_area", "policy_effect")
_HOURS_COLUMNS = ("mean_fishing_hours", "total_fishing_hours", "hours")
_log = logging.getLogger(__name__)


class RefreshPipeline:
    """Builds each product unless the store has a complete version for the same inputs and options.

    Only the :data:`SHARED_RESULTS` read the daily archive. They are persisted like products, so a
    run that resumes after them does not rescan the archive.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        closure: Closure,
        year: int,
    ):
        # Reading validates each input's columns before anything is written.
        self._spark = spark
        self._data_dir = data_dir
        self._closure = closure
        self._year = year
        self._effort = read_effort(spark, data_dir)
        self._inputs = {name: read_table(spark, data_dir, name) for name in INPUTS}
        paths = [input_path(spark, data_dir, name) for name in INPUTS]
        self._store = open_store_for_inputs(
            spark, out_dir, [effort_path(spark, data_dir), *paths]
        )
        self._of_closure, self._of_year = map(self._store.for_options, (closure, year))

    def stages(self) -> list[dict[str, Callable[[], None]]]:
        """Return each stage's publish functions by product. Stages depend only on earlier ones."""
        publish_monthly = self._publish_monthly_grid
        return [
            {
                "cell_months": self._publish_cell_months,
                "vessel_activity": self._publish_activity,
                "mpa_piece_centroids": self._publish_centroids,
                "coastline_layer": self._publish_coastlines,
            },
            {
                "mean_yearly_effort": self._publish_yearly_means,
                "galapagos_monthly_effort": partial(publish_monthly, "galapagos"),
                "central_pacific_monthly_effort": partial(
                    publish_monthly, "central_pacific"
                ),
                "mexican_pacific_monthly_effort": partial(
                    publish_monthly, "mexican_pacific"
                ),
                "annual_effort_raster": self._publish_raster,
                "vessels_inside_area": self._publish_inside_months,
            },
            {
                "zone_masterdata": self._publish_master_table,
                "policy_effect": self._publish_policy_effect,
            },
        ]

    def run(self) -> DataFrame:
        """Build missing or stale products, then summarize every product from its stored data."""
        stages = self.stages()
        for stage in stages:
            pending = {
                name: stage[name]
                for name in stage
                if not self._store_of(name).latest(name)
            }
            if pending:
                _log.info("building %s", ", ".join(pending))
                run_concurrently(self._spark, *pending.values())
        products = (
            name for stage in stages for name in stage if name not in SHARED_RESULTS
        )
        return reduce(DataFrame.unionByName, map(self._describe, products))

    def _store_of(self, name: str) -> ProductStore:
        if name in _CLOSURE_PRODUCTS:
            return self._of_closure
        return self._of_year if name == "annual_effort_raster" else self._store

    def _publish_cell_months(self) -> None:
        self._store.publish_table("cell_months", effort.cell_months(self._effort))

    def _publish_activity(self) -> None:
        geofence = cohort.build_geofence(self._inputs["mpa_polygons"], self._closure)
        activity = cohort.vessel_activity(
            geofence.tag(self._effort, "left"), self._closure
        )
        self._of_closure.publish_table("vessel_activity", activity)

    def _publish_centroids(self) -> None:
        centroids = compute_piece_centroids(self._inputs["mpa_polygons"])
        self._store.publish_table("mpa_piece_centroids", with_bounds(centroids))

    def _publish_coastlines(self) -> None:
        coastlines = layers.coastlines(self._inputs["world_countries"])
        self._store.publish_table("coastline_layer", with_bounds(coastlines))

    def _publish_yearly_means(self) -> None:
        effort.publish_mean_yearly_hours(self._store.read("cell_months"), self._store)

    def _publish_monthly_grid(self, region: str) -> None:
        cells = self._store.read("cell_months")
        effort.publish_monthly_grid(cells, region, study.REGIONS[region], self._store)

    def _publish_raster(self) -> None:
        rasters.publish_annual_raster(
            self._store.read("cell_months"), self._year, self._of_year
        )

    def _publish_inside_months(self) -> None:
        inside_months = cohort.inside_months(self._of_closure.read("vessel_activity"))
        cohort.publish_inside_months(inside_months, self._of_closure)

    def _publish_master_table(self) -> None:
        zones = masterdata.build_region_zones(self._spark, self._data_dir)
        masterdata.publish_master_table(
            zones, self._store.read("mean_yearly_effort"), self._store
        )

    def _publish_policy_effect(self) -> None:
        inside_months, activity = map(
            self._of_closure.read, ("vessels_inside_area", "vessel_activity")
        )
        effects = policy.cohort_effect(inside_months, activity, self._closure)
        self._of_closure.publish_table("policy_effect", effects)

    def _describe(self, name: str) -> DataFrame:
        product = self._store_of(name).get(name)
        df = (
            rasters.raster_cells(product) if "grid" in product.notes else product.read()
        )
        hours = next((col(c) for c in _HOURS_COLUMNS if c in df.columns), lit(None))
        return df.agg(
            lit(name).alias("product"),
            count("*").alias("n_rows"),
            F.sum(hours.cast("double")).alias("total_hours"),
        )


@job
def study_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    closure: Closure = study.CLOSURE,
    year: int = study.LAST_YEAR,
) -> DataFrame:
    """Rebuild every stored product that is missing, incomplete or built from different input files.

    Changing ``closure`` or the raster's ``year`` rebuilds only the affected products.
    Returns one row per product, with the row count and total hours read back from the store.
    """
    return RefreshPipeline(spark, data_dir, out_dir, closure, year).run()
