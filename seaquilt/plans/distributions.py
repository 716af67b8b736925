"""Kernel density estimates of protected area sizes and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seaquilt.jobs import job
from seaquilt.operators.density import kernel_density
from seaquilt.plans.protected_areas import buffer_area_audit, mpa_centroids


@job
def area_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of reported areas with that of their circular buffer areas."""
    areas = buffer_area_audit(spark, data_dir)
    values = areas.unpivot([], ["rep_area", "test_area"], "variable", "value")
    return kernel_density(values, ["variable"])


@job
def marginal_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal longitude and latitude densities of marine sites per IUCN category."""
    marine_sites = mpa_centroids(spark, data_dir).filter("rep_m_area > 0")
    values = marine_sites.unpivot("iucn_cat", ["lon", "lat"], "axis", "value")
    return kernel_density(values, ["iucn_cat", "axis"], same_axis=["axis"])
