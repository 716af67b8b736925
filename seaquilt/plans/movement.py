"""Vessel movement analysis: trips, distance travelled and displacement after a closure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lag,
    lit,
    month,
    sequence,
    some,
    struct,
    when,
    year,
)

from seaquilt.functions import sphere
from seaquilt.functions.totals import sum_or_zero
from seaquilt.jobs import job
from seaquilt.operators.cell_cover import CellCover, buffer_runs, rasterize_runs
from seaquilt.operators.ordering import sessionize_spans, with_weighted_median
from seaquilt.plans import cohort
from seaquilt.plans.fleet import get_fishing_days, read_fleet_effort
from seaquilt.plans.study import CLOSURE, Closure
from seaquilt.plans.zones import read_claims
from seaquilt.session import materialize
from seaquilt.sources.effort import read_effort
from seaquilt.sources.tables import read_table

# Antipodal unit vectors cancel out. Below this norm, their sum has no defined direction.
_MIN_DIRECTION_NORM = 1e-9
_OUT_OF_RANGE_BAND = -1


def aggregate_daily_visits(effort: DataFrame) -> DataFrame:
    """Sum fishing hours by vessel, date and cell, excluding rows with a null MMSI."""
    return (
        effort.filter("mmsi IS NOT NULL")
        .groupBy("mmsi", "date", "lat", "lon")
        .agg(F.sum("fishing_hours").alias("fishing_hours"))
        .withColumns({"year": year("date"), "month": month("date")})
    )


def sessionize_trips(effort: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize each vessel's fishing days into trips, splitting on gaps over ``max_gap_days``."""
    visits = materialize(aggregate_daily_visits(effort.filter("fishing_hours > 0")))
    days = get_fishing_days(visits).selectExpr(
        "*", "date AS start_date", "date AS end_date"
    )
    trip_window = Window.partitionBy("mmsi", "trip_no")
    trip_days = sessionize_spans(days, "mmsi", max_gap_days, "trip_no").select(
        "mmsi", "date", "trip_no", count("*").over(trip_window).alias("n_days")
    )
    return (
        visits.join(trip_days, ["mmsi", "date"])
        .groupBy("mmsi", "trip_no")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.max("n_days").alias("n_days"),
            count_distinct("lat", "lon").alias("n_cells"),
            F.sum("fishing_hours").alias("hours"),
        )
    )


def aggregate_monthly_travel(
    visits: DataFrame, max_move_km: float | None = None
) -> DataFrame:
    """Aggregate observed days and travel between consecutive days by vessel and month.

    ``visits`` is the output of :func:`aggregate_daily_visits`. A vessel's daily position is the
    spherical mean of the cells it visited. If ``max_move_km`` is set, longer moves are excluded
    and summed as ``ignored_km`` instead.
    """
    daily_vectors = visits.groupBy("mmsi", "date").agg(
        sphere.sum_unit_vectors().alias("sum")
    )
    vessel_window = Window.partitionBy("mmsi").orderBy("date")
    is_consecutive = datediff("date", lag("date").over(vessel_window)) == 1
    is_outlier = lit(False) if max_move_km is None else col("km") > max_move_km
    valid_move_km = when(~is_outlier, col("km"))
    position = when(sphere.length(col("sum")) >= _MIN_DIRECTION_NORM, col("sum"))
    return (
        daily_vectors.withColumn("position", position)
        .withColumn("origin", when(is_consecutive, lag("position").over(vessel_window)))
        .withColumn("km", sphere.great_circle_km(col("origin"), col("position")))
        .groupBy("mmsi", year("date").alias("year"), month("date").alias("month"))
        .agg(
            count("*").alias("n_days"),
            count(valid_move_km).alias("n_moves"),
            F.round(sum_or_zero(valid_move_km), 3).alias("distance_km"),
            F.round(sum_or_zero(when(is_outlier, col("km"))), 3).alias("ignored_km"),
        )
    )


def with_core_radius(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``core_km``, the radius around a group's median position that holds half its ``hours``."""
    for axis, component in sphere.unit_vector().items():
        cells = with_weighted_median(cells, keys, component, "hours", axis)
    position = struct(
        *(component.alias(axis) for axis, component in sphere.unit_vector().items())
    )
    distance_km = F.round(sphere.great_circle_km(position, struct("x", "y", "z")), 3)
    return with_weighted_median(cells, keys, distance_km, "hours", "core_km").drop(
        "x", "y", "z"
    )


@job
def vessel_trips(
    spark: SparkSession, data_dir: str, max_gap_days: int = 3
) -> DataFrame:
    """Group each vessel's fishing days into trips. A gap over ``max_gap_days`` ends a trip."""
    return sessionize_trips(read_effort(spark, data_dir), max_gap_days)


@job
def vessel_distance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distance travelled by each vessel, as a proxy for its costs."""
    return aggregate_monthly_travel(
        aggregate_daily_visits(read_effort(spark, data_dir))
    ).drop("ignored_km")


@job
def effort_displacement(
    spark: SparkSession, data_dir: str, closure: Closure = CLOSURE
) -> DataFrame:
    """Aggregate displaced vessels' pre- and post-closure effort by site, country or high seas.

    The site takes precedence. Waters claimed by several countries are assigned to the ISO3 code
    that sorts first.
    """
    geofence_runs = cohort.build_geofence_runs(
        read_table(spark, data_dir, "mpa_polygons"), closure
    )
    eez_runs = rasterize_runs(read_claims(spark, data_dir))
    runs = geofence_runs.selectExpr(
        "false outside", "'fence' place", "row", "first", "last"
    ).unionByName(
        eez_runs.selectExpr("true outside", "iso3 place", "row", "first", "last")
    )
    vessel_effort = (
        CellCover.of_runs(runs, [], least=["outside", "place"])
        .tag(read_effort(spark, data_dir).filter("mmsi IS NOT NULL"), "left")
        .fillna("high_seas", "place")
        .groupBy("mmsi", "outside", "place", cohort.post(closure))
        .agg(F.sum("fishing_hours").alias("hours"))
    )
    in_cohort = some(~col("outside") & ~col("post")).over(Window.partitionBy("mmsi"))
    return (
        vessel_effort.withColumn("in_cohort", in_cohort)
        .filter("in_cohort AND hours > 0")
        .groupBy("place", "post")
        .agg(F.sum("hours").alias("hours"), count("*").alias("n_vessels"))
        .withColumn(
            "share", col("hours") / F.sum("hours").over(Window.partitionBy("post"))
        )
    )


@job
def fishing_range_shift(
    spark: SparkSession,
    data_dir: str,
    closure: Closure = CLOSURE,
    drop_shared_ids: bool = False,
) -> DataFrame:
    """Compare each vessel's fishing centroid and dispersion before and after the closure.

    The centroid is the spherical mean of a vessel's cells, weighted by hours. The range is the
    radius of gyration (RMS Euclidean distance from the centre of mass), which is sensitive to
    outliers. The core radius contains half of the hours and is robust to outliers. All vessels that
    fished in both periods are included, so those not ``in_cohort`` provide a baseline shift.
    """
    is_post = col("post")
    cells = (
        cohort.read_geofence(spark, data_dir, closure)
        .tag(
            read_fleet_effort(spark, data_dir, drop_shared_ids).filter(
                "mmsi IS NOT NULL"
            ),
            "left",
        )
        .groupBy("mmsi", cohort.post(closure), "lat", "lon")
        .agg(
            sum_or_zero("fishing_hours").alias("hours"),
            count("inside").alias("inside_points"),
        )
    )
    periods = {"before": ~is_post, "after": is_post}
    weights = {period: when(cond, col("hours")) for period, cond in periods.items()}
    core_radii = {
        f"{period}_core_km": when(cond, col("core_km"))
        for period, cond in periods.items()
    }
    vessels = (
        with_core_radius(cells, ["mmsi", "post"])
        .groupBy("mmsi")
        .agg(
            some((col("inside_points") > 0) & ~is_post).alias("in_cohort"),
            *(
                sphere.centre_of_mass(weight).alias(period)
                for period, weight in weights.items()
            ),
            *(F.max(radius).alias(name) for name, radius in core_radii.items()),
        )
    )
    metrics = {
        "lat": sphere.latitude,
        "lon": sphere.longitude,
        "range_km": sphere.gyration_km,
    }
    return vessels.select(
        "mmsi",
        "in_cohort",
        *(
            fn(col(period)).alias(f"{period}_{name}")
            for period in periods
            for name, fn in metrics.items()
        ),
        sphere.great_circle_km(col("before"), col("after")).alias("shift_km"),
        *core_radii,
    ).filter("shift_km IS NOT NULL")


@job
def effort_by_distance_band(
    spark: SparkSession,
    data_dir: str,
    closure: Closure = CLOSURE,
    band_km: int = 50,
    max_km: int = 500,
) -> DataFrame:
    """Aggregate yearly hours by distance band to test whether effort concentrated near the site.

    Band 0 is the site itself and band -1 lies beyond ``max_km``. The bands are rasterized once to
    avoid computing a distance for every effort row.
    """
    geofence_runs = materialize(
        cohort.build_geofence_runs(read_table(spark, data_dir, "mpa_polygons"), closure)
    )
    distances = explode(sequence(lit(0), lit(max_km), lit(band_km)))
    runs = buffer_runs(geofence_runs.withColumn("band_km", distances), "band_km")
    effort = read_effort(spark, data_dir).filter(lit(not geofence_runs.isEmpty()))
    return (
        CellCover.of_runs(runs, [], least=["band_km"])
        .tag(effort, "left")
        .groupBy("year", coalesce("band_km", lit(_OUT_OF_RANGE_BAND)).alias("band_km"))
        .agg(
            sum_or_zero("fishing_hours").alias("hours"),
            count_distinct("mmsi").alias("n_vessels"),
        )
    )
