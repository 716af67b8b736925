"""Run the closure study, from geofencing to regressions, for multiple sites at once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from seaquilt.jobs import job
from seaquilt.operators.grouped_regression import fit_groups
from seaquilt.plans import study
from seaquilt.plans.cohort import aggregate_global_hours
from seaquilt.plans.geofence import newly_protected, site_vessel_months
from seaquilt.plans.policy import nested_models
from seaquilt.sources.effort import effort_path, read_effort
from seaquilt.sources.store import ProductStore
from seaquilt.sources.tables import input_path, read_table, open_store_for_inputs

_SITE_KEY = ["wdpaid", "start_year"]


def site_cohorts(site_months: DataFrame, closures: DataFrame) -> DataFrame:
    """Return the distinct vessels seen in each site before its closure, regardless of hours."""
    pre_closure = site_months.join(closures, "wdpaid").filter("year < start_year")
    return pre_closure.select(*_SITE_KEY, "mmsi").distinct()


def site_samples(cohorts: DataFrame, vessel_months: DataFrame) -> DataFrame:
    """Join each cohort to its global vessel-months, with ``post`` true from the closure year on."""
    return cohorts.join(vessel_months, "mmsi").withColumn(
        "post", expr("year >= start_year")
    )


def site_effects(samples: DataFrame) -> DataFrame:
    regressors = ["year", "month", "post"]
    return fit_groups(
        samples, _SITE_KEY, "hours", "mmsi", regressors, nested_models, "post"
    ).selectExpr(
        "wdpaid",
        "model",
        "start_year",
        "estimate",
        "robust_se",
        "r2",
        "n",
        "n_units AS n_vessels",
    )


@job
def closure_study_by_site(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sites: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Estimate the change in monthly vessel hours for each site using four nested regressions.

    ``sites`` holds (site id, closure year) pairs and defaults to all sites that became protected
    during the archive period. The models match ``policy_effect``; a site with an empty cohort has
    no rows. Each step is published, and is rebuilt only if its inputs, sites or years have changed.
    """
    effort = read_effort(spark, data_dir)
    polygons = read_table(spark, data_dir, "mpa_polygons")
    if sites is None:
        closures, site_ids = (
            newly_protected(polygons, study.FIRST_YEAR, study.LAST_YEAR),
            None,
        )
    else:
        sites = sorted(set(map(tuple, sites)))
        closures = spark.createDataFrame(sites, "wdpaid long, start_year int")
        if len(site_ids := sorted(dict(sites))) < len(sites):
            raise ValueError("a site can have only one closure year")
    input_paths = [
        effort_path(spark, data_dir),
        input_path(spark, data_dir, "mpa_polygons"),
    ]
    store = open_store_for_inputs(spark, out_dir, input_paths)
    site_store = store.for_options(site_ids)
    closure_store = store.for_options(sites)

    parcels = polygons.join(closures, "wdpaid", "semi")
    vessel_months = _read_or_build(
        store, "vessel_months", lambda: aggregate_global_hours(effort)
    )
    site_months = _read_or_build(
        site_store, "site_vessel_months", lambda: site_vessel_months(effort, parcels)
    )
    cohorts = _read_or_build(
        closure_store, "site_cohorts", lambda: site_cohorts(site_months, closures)
    )
    samples = _read_or_build(
        closure_store, "site_samples", lambda: site_samples(cohorts, vessel_months)
    )
    return _read_or_build(closure_store, "site_effects", lambda: site_effects(samples))


def _read_or_build(
    store: ProductStore, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    return (store.latest(name) or store.publish_table(name, build())).read()
