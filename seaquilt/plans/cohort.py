"""Cohort analysis of the vessels displaced by a closure.

The *geofence* is the closed site. The *cohort* is every vessel observed inside it before the
closure, whether or not it fished. The *panel* tracks each vessel's monthly hours worldwide. All
three come from :func:`vessel_activity`, so an analysis scans the daily archive only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    last,
    least,
    lpad,
    some,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from seaquilt.functions.periods import month_start
from seaquilt.functions.totals import sum_or_zero
from seaquilt.jobs import job
from seaquilt.operators.cell_cover import CellCover, clip_runs, rasterize_runs
from seaquilt.plans.study import CLOSURE, RESIDENT_MONTHS, Closure
from seaquilt.session import materialize
from seaquilt.sources.effort import read_effort
from seaquilt.sources.store import ProductStore
from seaquilt.sources.tables import read_table

VESSEL_MONTH_KEY = ("mmsi", "year", "month")

_MMSI_DIGITS = 9


def build_geofence_runs(polygons: DataFrame, closure: Closure) -> DataFrame:
    """Rasterize the closed site's parcels into runs of grid cells, clipped to its bounding box."""
    parcels = polygons.filter(col("wdpaid") == closure.site).select(
        "feature_id", "geom"
    )
    return clip_runs(rasterize_runs(parcels), closure.box).drop("feature_id")


def build_geofence(polygons: DataFrame, closure: Closure) -> CellCover:
    """Build the closed site's cell cover, which tags rows with ``inside``."""
    return CellCover.of_any(build_geofence_runs(polygons, closure), "inside")


def read_geofence(spark: SparkSession, data_dir: str, closure: Closure) -> CellCover:
    return build_geofence(read_table(spark, data_dir, "mpa_polygons"), closure)


def post(closure: Closure) -> Column:
    """Return a boolean column that is true from the closure year onwards."""
    return (col("year") >= closure.year).alias("post")


def aggregate_global_hours(effort: DataFrame) -> DataFrame:
    """Sum fishing ``hours`` per observed vessel-month, excluding rows with a null MMSI."""
    identified = effort.filter("mmsi IS NOT NULL")
    return identified.groupBy(*VESSEL_MONTH_KEY).agg(
        sum_or_zero("fishing_hours").alias("hours")
    )


def vessel_activity(
    tagged: DataFrame, closure: Closure, *extra_aggs: Column
) -> DataFrame:
    """Aggregate total hours, hours inside the geofence and regional presence per vessel-month.

    ``tagged`` is effort tagged by the cover from :func:`build_geofence`. Rows with a null MMSI are
    grouped as one vessel. Any ``extra_aggs`` are computed in the same pass.
    """
    return tagged.groupBy(*VESSEL_MONTH_KEY).agg(
        sum_or_zero("fishing_hours").alias("hours"),
        sum_or_zero(when(col("inside"), col("fishing_hours"))).alias("inside_hours"),
        count("inside").alias("inside_points"),
        some(closure.region.contains()).alias("in_region"),
        *extra_aggs,
    )


def read_activity(spark: SparkSession, data_dir: str, closure: Closure) -> DataFrame:
    tagged = read_geofence(spark, data_dir, closure).tag(
        read_effort(spark, data_dir), "left"
    )
    return vessel_activity(tagged, closure)


def inside_months(activity: DataFrame) -> DataFrame:
    """Return the vessel-months with any record inside the geofence, with or without fishing."""
    return activity.filter("inside_points > 0").selectExpr(
        *VESSEL_MONTH_KEY,
        "inside_hours AS total_fishing_hours",
        "inside_points AS n_points",
    )


def compute_inside_months(
    effort: DataFrame, polygons: DataFrame, closure: Closure
) -> DataFrame:
    """Compute :func:`inside_months` from effort, reading only rows in the site's bounding box."""
    inside_effort = build_geofence(polygons, closure).tag(
        effort.filter(closure.box.contains())
    )
    return inside_months(vessel_activity(inside_effort, closure))


def read_inside_months(
    spark: SparkSession, data_dir: str, closure: Closure
) -> DataFrame:
    polygons = read_table(spark, data_dir, "mpa_polygons")
    return compute_inside_months(read_effort(spark, data_dir), polygons, closure)


def publish_inside_months(
    inside_activity: DataFrame, store: ProductStore, single_file: bool = True
) -> DataFrame:
    sort_cols = [asc_nulls_last(column) for column in VESSEL_MONTH_KEY]
    return store.publish_csv(
        "vessels_inside_area", inside_activity, sort_cols, single_file
    ).read()


def cohort_years(inside_activity: DataFrame, closure: Closure) -> DataFrame:
    """Aggregate each identified vessel's yearly totals inside the geofence before the closure."""
    return (
        inside_activity.filter(col("mmsi").isNotNull() & ~post(closure))
        .groupBy("mmsi", "year")
        .agg(
            F.sum("total_fishing_hours").alias("hours"),
            F.sum("n_points").alias("n_points"),
        )
    )


def build_panel(activity: DataFrame, closure: Closure) -> DataFrame:
    """Return the activity of identified vessels with sample membership flags.

    ``kir`` marks vessels flagged to the closing state. ``eligible`` marks candidate controls:
    vessels that were in the region before the closure but never inside the geofence.
    """
    window = Window.partitionBy("mmsi")
    is_inside = col("inside_points") > 0
    is_pre = ~post(closure)
    eligible = some(col("in_region") & is_pre).over(window) & ~some(is_inside).over(
        window
    )
    return activity.filter("mmsi IS NOT NULL").select(
        "*",
        post(closure),
        is_local_flag(closure),
        some(is_inside & is_pre).over(window).alias("in_cohort"),
        eligible.alias("eligible"),
    )


def is_local_flag(closure: Closure) -> Column:
    """Return whether the MMSI has the closing state's prefix.

    Numeric MMSIs lose their leading zeros, so they are zero-padded first.
    """
    padded_mmsi = lpad(col("mmsi").cast("string"), _MMSI_DIGITS, "0")
    return padded_mmsi.startswith(closure.local_prefix).alias("kir")


def build_panel_from_effort(
    effort: DataFrame, data_dir: str, closure: Closure, *extra_aggs: Column
) -> DataFrame:
    """Tag effort with the geofence in ``data_dir``, aggregate it and apply :func:`build_panel`."""
    tagged = read_geofence(effort.sparkSession, data_dir, closure).tag(effort, "left")
    return build_panel(vessel_activity(tagged, closure, *extra_aggs), closure)


def read_panel(spark: SparkSession, data_dir: str, closure: Closure) -> DataFrame:
    return build_panel_from_effort(read_effort(spark, data_dir), data_dir, closure)


def match_controls(vessels: DataFrame) -> DataFrame:
    """Match each cohort vessel to the ``eligible`` vessel of the same gear nearest in ``n_months``.

    Matching runs on the distinct ``n_months`` values per gear type, which are bounded by the number
    of months in the data. This avoids a pairwise join of vessels.
    """
    candidates = (
        vessels.filter("geartype IS NOT NULL")
        .groupBy("geartype", "n_months")
        .agg(F.min(when(col("eligible"), struct("mmsi", "n_months"))).alias("offer"))
    )

    def find_nearest(order: Column) -> Column:
        candidate = last("offer", True).over(
            Window.partitionBy("geartype").orderBy(order)
        )
        gap = F.abs(candidate.n_months - col("n_months")).alias("gap")
        return when(candidate.isNotNull(), struct(gap, candidate.alias("offer")))

    best = least(
        find_nearest(asc("n_months")), find_nearest(desc("n_months"))
    ).offer.alias("best")
    matches = candidates.select("geartype", "n_months", best)
    return (
        vessels.filter("in_cohort")
        .join(matches, ["geartype", "n_months"], "left")
        .withColumns(
            {"control_mmsi": col("best.mmsi"), "control_months": col("best.n_months")}
        )
        .select("mmsi", "geartype", "n_months", "control_mmsi", "control_months")
    )


def match_panel_controls(panel: DataFrame, registry: DataFrame) -> DataFrame:
    """Apply :func:`match_controls` to :func:`build_panel` output, using registry gear types."""
    vessels = (
        panel.filter("in_cohort OR eligible")
        .groupBy("mmsi", "in_cohort", "eligible")
        .agg(count("*").alias("n_months"))
        .join(registry.select("mmsi", "geartype"), "mmsi", "left")
    )
    return match_controls(materialize(vessels))


@job
def vessels_inside_area(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    closure: Closure = CLOSURE,
    single_file: bool = True,
) -> DataFrame:
    """Publish each vessel's monthly hours and record counts inside the closed site.

    Records without fishing count as presence, and those with a null MMSI form one group.
    """
    inside_activity = read_inside_months(spark, data_dir, closure)
    return publish_inside_months(
        inside_activity, ProductStore(spark, out_dir), single_file
    )


@job
def pre_policy_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    closure: Closure = CLOSURE,
) -> DataFrame:
    """Return yearly totals for the vessels that were inside the site before it closed."""
    return cohort_years(vessels_inside_area(spark, data_dir, out_dir, closure), closure)


@job
def cohort_summary(
    spark: SparkSession, data_dir: str, closure: Closure = CLOSURE
) -> DataFrame:
    """Count all and displaced vessels seen in the site, and summarize yearly pre-closure hours."""
    yearly = (
        read_inside_months(spark, data_dir, closure)
        .filter("mmsi IS NOT NULL")
        .groupBy("mmsi", "year")
        .agg(when(~post(closure), F.sum("total_fishing_hours")).alias("hours_before"))
    )
    return yearly.agg(
        count_distinct("mmsi").alias("n_vessels"),
        count_distinct(when(~post(closure), col("mmsi"))).alias("n_cohort"),
        count("hours_before").alias("n_vessel_years"),
        avg("hours_before").alias("mean_hours"),
        stddev_samp("hours_before").alias("sd_hours"),
    )


@job
def inside_monthly_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    closure: Closure = CLOSURE,
) -> DataFrame:
    """Aggregate monthly hours, records and vessels in the site, showing the pre-closure surge."""
    monthly = (
        vessels_inside_area(spark, data_dir, out_dir, closure)
        .filter("mmsi IS NOT NULL")
        .groupBy(month_start().alias("date"), "month", post(closure))
        .agg(
            *_monthly_aggregates("total_fishing_hours"),
            F.sum("n_points").alias("n_points"),
        )
    )
    return monthly.unpivot(["date", "month", "post"], None, "variable", "value")


@job
def displaced_effort_share(
    spark: SparkSession, data_dir: str, closure: Closure = CLOSURE
) -> DataFrame:
    """Compute the site's yearly share of the wider region's fishing hours."""
    regional = read_effort(spark, data_dir).filter(closure.region.contains())
    return (
        vessel_activity(
            read_geofence(spark, data_dir, closure).tag(regional, "left"), closure
        )
        .groupBy("year", post(closure))
        .agg(
            F.sum("hours").alias("region_hours"),
            F.sum("inside_hours").alias("inside_hours"),
        )
        .withColumn("inside_share", try_divide("inside_hours", "region_hours"))
    )


@job
def vessel_month_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    closure: Closure = CLOSURE,
) -> DataFrame:
    """Publish the regression panel: worldwide hours per vessel-month, with sample flags."""
    columns = *VESSEL_MONTH_KEY, "hours", "post", "kir", "in_cohort"
    panel = read_panel(spark, data_dir, closure).select(*columns)
    return ProductStore(spark, out_dir).publish_csv("vessel_month_panel", panel).read()


@job
def cohort_monthly_series(
    spark: SparkSession, data_dir: str, closure: Closure = CLOSURE
) -> DataFrame:
    """Aggregate monthly worldwide effort for all displaced vessels and for locally flagged ones."""
    samples = expr("explode(IF(kir, array('all', 'kir'), array('all')))")
    monthly = (
        read_panel(spark, data_dir, closure)
        .filter("in_cohort")
        .withColumn("sample", samples)
        .groupBy("sample", month_start().alias("date"), "month", "post")
        .agg(*_monthly_aggregates("hours"))
    )
    return monthly.unpivot(
        ["sample", "date", "month", "post"], None, "variable", "value"
    )


@job
def resident_vessels(
    spark: SparkSession,
    data_dir: str,
    closure: Closure = CLOSURE,
    min_months: int = RESIDENT_MONTHS,
) -> DataFrame:
    """Compute each displaced vessel's share of hours inside the site, and flag residents.

    Only pre-closure years are included. A resident fished inside the site in at least
    ``min_months`` months.
    """
    return (
        read_activity(spark, data_dir, closure)
        .filter(col("mmsi").isNotNull() & ~post(closure))
        .groupBy("mmsi")
        .agg(
            F.sum("inside_hours").alias("inside_hours"),
            F.sum("hours").alias("total_hours"),
            try_divide(F.sum("inside_hours"), F.sum("hours")).alias("inside_share"),
            count_if(col("inside_hours") > 0).alias("n_months"),
            F.sum("inside_points").alias("inside_points"),
        )
        .filter("inside_points > 0")
        .withColumn("resident", col("n_months") >= min_months)
        .drop("inside_points")
    )


@job
def control_vessel_matching(
    spark: SparkSession, data_dir: str, closure: Closure = CLOSURE
) -> DataFrame:
    """Match each displaced vessel to a similar one from the region that never entered the site."""
    registry = read_table(spark, data_dir, "vessels")
    return match_panel_controls(read_panel(spark, data_dir, closure), registry)


@job
def matched_pair_effect(
    spark: SparkSession, data_dir: str, closure: Closure = CLOSURE
) -> DataFrame:
    """Compare each displaced vessel's change in monthly hours with that of its matched control.

    Returns one row per gear type, plus a rollup row with a null gear type for all pairs. A pair is
    included if both vessels were observed before and after the closure. Controls are matched with
    replacement, so pairs may not be independent; interpret ``effect`` alongside ``n_controls``.
    """
    sample = materialize(
        read_panel(spark, data_dir, closure).filter("in_cohort OR eligible")
    )
    changes = (
        sample.groupBy("mmsi")
        .agg(expr("avg(IF(post, hours, NULL)) - avg(IF(post, NULL, hours)) AS change"))
        .filter("change IS NOT NULL")
    )
    return (
        match_panel_controls(sample, read_table(spark, data_dir, "vessels"))
        .join(changes.toDF("mmsi", "own"), "mmsi")
        .groupBy("geartype", "control_mmsi")
        .agg(count("*").alias("n"), F.sum("own").alias("own"))
        .join(changes.toDF("control_mmsi", "control"), "control_mmsi")
        .rollup("geartype")
        .agg(
            F.sum("n").alias("n_pairs"),
            count("*").alias("n_controls"),
            expr("sum(own) / sum(n) AS treated_change"),
            expr("sum(n * control) / sum(n) AS control_change"),
        )
        .withColumn("effect", col("treated_change") - col("control_change"))
    )


def _monthly_aggregates(hours_col: str) -> list[Column]:
    return [
        F.sum(hours_col).alias("total_hours"),
        avg(hours_col).alias("mean_hours"),
        count("*").alias("n_mmsi"),
    ]
