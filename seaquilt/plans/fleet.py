"""Fleet-level diagnostics to review before interpreting trends in the effort archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from seaquilt.functions import sphere
from seaquilt.functions.periods import day_bitmask, bitmask_to_dates
from seaquilt.functions.totals import sum_or_zero
from seaquilt.jobs import job
from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.plans import study
from seaquilt.sources.effort import read_effort
from seaquilt.sources.tables import read_table

_log = logging.getLogger(__name__)


def compute_shared_id_stats(
    effort: DataFrame, max_km: float = study.MAX_DAILY_KM, min_share: float = 0.5
) -> DataFrame:
    """Aggregate rows, hours and days per MMSI and flag shared IDs.

    See :func:`shared_vessel_ids` for the definitions of split days and shared IDs.
    """
    return (
        effort.filter("mmsi IS NOT NULL")
        .groupBy("mmsi", "date")
        .agg(
            (sphere.extent_km() > max_km).alias("split"),
            count("*").alias("n_rows"),
            F.sum("fishing_hours").alias("hours"),
        )
        .groupBy("mmsi")
        .agg(
            count("*").alias("n_days"),
            count_if("split").alias("n_split_days"),
            *(F.sum(name).alias(name) for name in ("n_rows", "hours")),
        )
        .withColumn("shared", col("n_split_days") > min_share * col("n_days"))
    )


def read_fleet_effort(
    spark: SparkSession, data_dir: str, drop_shared_ids: bool
) -> DataFrame:
    """Read the effort rows, optionally excluding IDs shared by multiple vessels.

    Detecting shared IDs requires an extra scan of the archive. Totals for the excluded rows are
    logged as a warning.
    """
    effort = read_effort(spark, data_dir)
    if not drop_shared_ids:
        return effort
    shared_ids = broadcast_if_small(compute_shared_id_stats(effort).filter("shared"))
    totals = shared_ids.agg(
        count("*"), sum_or_zero("n_rows"), sum_or_zero("hours")
    ).first()
    _log.warning("set aside %d shared vessel ids with %d rows and %.0f hours", *totals)
    return effort.join(shared_ids, "mmsi", "anti")


def get_fishing_days(effort: DataFrame) -> DataFrame:
    """Return the distinct dates on which each identified vessel fished."""
    return (
        effort.filter("mmsi IS NOT NULL AND fishing_hours > 0")
        .groupBy("mmsi", "year", "month")
        .agg(day_bitmask().alias("days"))
        .select("mmsi", explode(bitmask_to_dates(col("days"))).alias("date"))
    )


def count_fishing_gaps(effort: DataFrame) -> DataFrame:
    """Count fishing days by vessel and ``gap``, the days since the previous fishing day.

    ``gap`` is null for a vessel's first fishing day.
    """
    previous_date = lag("date").over(Window.partitionBy("mmsi").orderBy("date"))
    return (
        get_fishing_days(effort)
        .withColumn("gap", datediff("date", previous_date))
        .groupBy("mmsi", "gap")
        .agg(count("*").alias("n_days"))
    )


@job
def shared_vessel_ids(
    spark: SparkSession,
    data_dir: str,
    max_km: float = study.MAX_DAILY_KM,
    min_share: float = 0.5,
) -> DataFrame:
    """Find IDs with distant same-day positions, which may be shared by multiple vessels.

    A day is flagged as split if its positions differ by more than ``max_km`` along any of the three
    Earth-centred axes, a lower bound on their true distance. Position outliers cause a few split
    days for most IDs, so an ID is ``shared`` only if more than ``min_share`` of its days are split.
    """
    id_stats = compute_shared_id_stats(read_effort(spark, data_dir), max_km, min_share)
    return id_stats.filter("n_split_days > 0").drop("n_rows", "hours")


@job
def fleet_turnover(
    spark: SparkSession,
    data_dir: str,
    first_year: int = study.FIRST_YEAR,
    last_year: int = study.LAST_YEAR,
    drop_shared_ids: bool = False,
) -> DataFrame:
    """Attribute year-over-year changes in fishing hours to vessels that entered, stayed or left.

    Improved satellite reception appears as entering vessels, so only the change among vessels that
    stayed is likely to reflect actual fishing. Rows without an ID have the status ``unidentified``,
    so each year's changes sum to the archive's, apart from rows excluded by ``drop_shared_ids``.
    """
    yearly_hours = (
        read_fleet_effort(spark, data_dir, drop_shared_ids)
        .groupBy("mmsi", "year")
        .agg(sum_or_zero("fishing_hours").alias("hours"))
    )
    stack_expr = (
        "stack(2, year, hours, NULL, year + 1, NULL, hours) AS (year, hours, previous)"
    )
    status = (
        when(col("mmsi").isNull(), "unidentified")
        .when(col("previous").isNull(), "entered")
        .when(col("hours").isNull(), "left")
        .otherwise("stayed")
    )
    return (
        yearly_hours.selectExpr("mmsi", stack_expr)
        .filter(col("year").between(first_year + 1, last_year))
        .groupBy("mmsi", "year")
        .agg(F.sum("hours").alias("hours"), F.sum("previous").alias("previous"))
        .groupBy("year", status.alias("status"))
        .agg(
            count("mmsi").alias("n_vessels"),
            sum_or_zero("previous").alias("previous_hours"),
            sum_or_zero("hours").alias("hours"),
        )
        .withColumn("change", col("hours") - col("previous_hours"))
    )


@job
def trip_gap_sensitivity(
    spark: SparkSession,
    data_dir: str,
    longest_gap: int = 14,
    drop_shared_ids: bool = False,
) -> DataFrame:
    """Count trips per gear type at each gap threshold, to validate the three-day threshold.

    A good threshold is at the elbow where ``n_trips`` stops falling steeply.
    """
    gear_types = read_table(spark, data_dir, "vessels").select("mmsi", "geartype")
    gap_counts = (
        count_fishing_gaps(read_fleet_effort(spark, data_dir, drop_shared_ids))
        .join(gear_types, "mmsi", "left")
        .fillna("unknown", "geartype")
        .groupBy("geartype", "gap")
        .agg(F.sum("n_days").alias("n_days"))
    )
    n_trips = F.sum(when(col("gap") <= col("max_gap_days"), 0).otherwise(col("n_days")))
    return (
        gap_counts.withColumn(
            "max_gap_days", explode(sequence(lit(1), lit(longest_gap)))
        )
        .groupBy("geartype", "max_gap_days")
        .agg(
            n_trips.alias("n_trips"), (F.sum("n_days") / n_trips).alias("days_per_trip")
        )
    )
