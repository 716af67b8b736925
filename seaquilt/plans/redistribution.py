"""Effects of protection on fishing at each site, and the potential impact of proposed closures.

The archive gains vessels every year, so changes must be compared with the fleet-wide trend.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from seaquilt.jobs import job
from seaquilt.operators.cell_cover import (
    CellCover,
    buffer_runs,
    vertex_cell_runs,
    rasterize_runs,
)
from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.operators.visitors import summarise_visitors
from seaquilt.plans import study
from seaquilt.plans.fleet import read_fleet_effort
from seaquilt.plans.geofence import (
    accepted_closures,
    means_around_start,
    newly_protected,
    site_cover,
)
from seaquilt.session import materialize
from seaquilt.sources.effort import read_effort
from seaquilt.sources.tables import read_table

_HOURS_COLUMNS = ("inside_before", "inside_after", "total_before", "total_after")
_IDENTIFIED_FISHING_FILTER = "mmsi IS NOT NULL AND fishing_hours > 0"


def _classify_outcome(min_drop: float) -> Column:
    """Classify a site by whether fishing declined inside it and, if so, was offset elsewhere."""

    def has_declined(scope: str) -> Column:
        expected = col(f"{scope}_before") * col("fleet_trend")
        return col(f"{scope}_after") < (1 - min_drop) * expected

    return (
        when(col("on_grid").isNull(), "too_small")
        .when(col("n_vessels") == 0, "unfished")
        .when(~has_declined("inside"), "unchanged")
        .when(has_declined("total"), "reduced")
        .otherwise("redistributed")
    )


@job
def effort_redistribution(
    spark: SparkSession,
    data_dir: str,
    first_year: int = study.FIRST_YEAR,
    last_year: int = study.LAST_YEAR,
    min_drop: float = 0.25,
    drop_shared_ids: bool = False,
) -> DataFrame:
    """Classify effort at each newly protected site as unchanged, redistributed or reduced.

    A site's vessels are those that fished inside it before its start year. Their mean annual hours
    are reported inside the site and in total, before and after. ``fleet_trend`` is the
    after-to-before ratio for all vessels that fished anywhere before that year. Hours count as
    having declined if they are more than ``min_drop`` below that trend. A site that covers no cell
    centre is labelled ``too_small``, as the grid is too coarse to show whether it was fished.
    """
    polygons = read_table(spark, data_dir, "mpa_polygons")
    sites = newly_protected(polygons, first_year, last_year)
    effort = read_fleet_effort(spark, data_dir, drop_shared_ids).filter(
        _IDENTIFIED_FISHING_FILTER
    )
    effort = effort.filter(col("year").between(first_year, last_year))
    cover = site_cover(polygons.join(sites, "wdpaid", "semi"))
    inside_hours, global_hours = cover.inside_and_anywhere(
        effort, ["mmsi", "year"], "fishing_hours"
    )
    mean_before, mean_after = means_around_start("fishing_hours", first_year, last_year)

    start_years = explode(sequence(lit(first_year), lit(last_year)))
    baseline_fleet = (
        global_hours.withColumn("start_year", start_years)
        .filter(col("start_year") > first_year)
        .groupBy("mmsi", "start_year")
        .agg(mean_before.alias("total_before"), mean_after.alias("total_after"))
        .filter("total_before > 0")
    )
    fleet_trend = (F.sum("total_after") / F.sum("total_before")).alias("fleet_trend")
    site_totals = (
        inside_hours.join(sites, "wdpaid")
        .groupBy("wdpaid", "mmsi", "start_year")
        .agg(mean_before.alias("inside_before"), mean_after.alias("inside_after"))
        .filter("inside_before > 0")
        .join(baseline_fleet, ["mmsi", "start_year"])
        .groupBy("wdpaid")
        .agg(
            count("*").alias("n_vessels"),
            *(F.sum(name).alias(name) for name in _HOURS_COLUMNS),
        )
    )
    return (
        sites.join(site_totals, "wdpaid", "left")
        .fillna(0)
        .join(
            baseline_fleet.groupBy("start_year").agg(fleet_trend), "start_year", "left"
        )
        .join(cover.keys_on_grid().withColumn("on_grid", lit(True)), "wdpaid", "left")
        .withColumn("outcome", _classify_outcome(min_drop))
        .select(*sites.columns, "n_vessels", *_HOURS_COLUMNS, "fleet_trend", "outcome")
    )


@job
def mpa_spillover(
    spark: SparkSession,
    data_dir: str,
    first_year: int = study.FIRST_YEAR,
    last_year: int = study.LAST_YEAR,
    bands_km: Sequence[int] = (25, 100),
) -> DataFrame:
    """Test whether fishing concentrated along the boundary of each newly protected site.

    Returns one row per site and distance band, including unfished bands. Band 0 contains the cells
    whose centres the site covers. Each other band contains the cells within its distance of band 0,
    excluding nearer bands. A parcel too small to cover a cell centre is buffered from the cells
    containing its vertices. The widest band is the local control: effort in a nearer band grew
    relative to it if that band's ``share_after`` exceeds its ``share_before``.
    """
    polygons = read_table(spark, data_dir, "mpa_polygons")
    sites = newly_protected(polygons, first_year, last_year)
    key_cols = sites.columns
    parcels = polygons.join(sites, "wdpaid").select("feature_id", *key_cols, "geom")
    covered_runs = materialize(rasterize_runs(parcels))
    band_km = explode(lit(sorted({0, *bands_km})))
    fallback_runs = vertex_cell_runs(parcels.join(covered_runs, "feature_id", "anti"))
    band_runs = covered_runs.withColumn("band_km", band_km).unionByName(
        fallback_runs.withColumn("band_km", band_km).filter("band_km > 0")
    )
    effort = read_effort(spark, data_dir).filter(
        col("year").between(first_year, last_year) & (col("fishing_hours") > 0)
    )
    mean_before, mean_after = means_around_start("hours", first_year, last_year)
    band_hours = (
        CellCover.of_runs(
            buffer_runs(band_runs, "band_km"), key_cols, least=["band_km"]
        )
        .tag_totals(effort, ["year"], hours=F.sum("fishing_hours"))
        .groupBy(*key_cols, "band_km")
        .agg(mean_before.alias("before_hours"), mean_after.alias("after_hours"))
    )
    bands = (
        sites.withColumn("band_km", band_km)
        .join(band_hours, [*key_cols, "band_km"], "left")
        .fillna(0)
    )
    return bands.selectExpr(
        "*",
        "try_divide(before_hours, sum(before_hours) OVER (PARTITION BY wdpaid)) AS share_before",
        "try_divide(after_hours, sum(after_hours) OVER (PARTITION BY wdpaid)) AS share_after",
    )


@job
def proposed_closure_exposure(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.1,
    drop_shared_ids: bool = False,
) -> DataFrame:
    """Summarise how each proposed closure's impact would be distributed across vessels.

    A vessel's share is the fraction of its global fishing hours inside the outline. Vessels with a
    share of at least ``min_share`` are dependent; ``dependent_hours`` is the hours they would lose.
    """
    closures = accepted_closures(spark, data_dir)
    effort = read_fleet_effort(spark, data_dir, drop_shared_ids).filter(
        _IDENTIFIED_FISHING_FILTER
    )
    cover = CellCover.of(closures, ["outline_id"])
    cells = cover.cell_sums(effort, ["mmsi"], "fishing_hours")
    vessel_totals = cells.groupBy("mmsi").agg(F.sum("fishing_hours").alias("worldwide"))
    visits = cells.filter("lat IS NOT NULL").join(
        broadcast_if_small(vessel_totals), "mmsi"
    )

    def summarise(inside_hours: np.ndarray, worldwide: np.ndarray) -> tuple:
        share = inside_hours / worldwide
        dependent_hours = inside_hours[share >= min_share]
        return (
            len(share),
            len(dependent_hours),
            dependent_hours.sum(),
            share.sum(),
            share.max(),
        )

    schema = "n long, n_dependent long, lost double, shares double, max_share double"
    exposure = (
        summarise_visitors(
            cover, visits, "mmsi", "fishing_hours", summarise, schema, ["worldwide"]
        )
        .groupBy("outline_id")
        .agg(
            F.sum("n").alias("n_vessels"),
            F.sum("n_dependent").alias("n_dependent"),
            F.sum("lost").alias("dependent_hours"),
            (F.sum("shares") / F.sum("n")).alias("mean_share"),
            F.max("max_share").alias("max_share"),
        )
    )
    return closures.select("outline_id").join(exposure, "outline_id", "left").fillna(0)
