"""Effects of the closure on the fleet's fuel cost, distance travelled and search time.

Distances match ``vessel_distance_monthly``, which includes every move. An outlier position adds
two long moves, so the jobs accept a ``max_move_km`` threshold above which moves are ignored. It is
disabled by default, and ``fuel_cost_effect`` reports the excluded distance as ``ignored_km``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    month,
    regr_intercept,
    regr_slope,
    when,
    year,
    zeroifnull,
)

from seaquilt.functions.periods import day_bitmask
from seaquilt.jobs import job
from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.plans import cohort
from seaquilt.plans.fleet import read_fleet_effort
from seaquilt.plans.movement import aggregate_daily_visits, aggregate_monthly_travel
from seaquilt.plans.policy import fit_before_after_models, fit_diff_in_diff
from seaquilt.plans.study import CLOSURE, Closure
from seaquilt.session import materialize
from seaquilt.sources.effort import read_effort
from seaquilt.sources.tables import read_optional_table, read_table


class FuelModel(NamedTuple):
    """Fuel use as the product of engine power, load, running hours and specific consumption.

    The defaults are rough figures for diesel fishing vessels, and are assumptions rather than
    measurements. They set the scale of the costs and matter much less to relative changes.
    """

    kw_at_one_ton: float = 20.0
    tonnage_exponent: float = 0.62
    fallback_tonnage: float = 300.0
    fishing_load: float = 0.55
    steaming_load: float = 0.75
    steaming_kmh: float = 18.0
    grams_per_kwh: float = 210.0
    usd_per_tonne: float = 750.0


def with_engine_power(vessels: DataFrame, model: FuelModel) -> tuple[DataFrame, float]:
    """Return ``engine_kw`` and ``size_source`` per vessel, and a default power for unlisted ones.

    Power that is not ``reported`` is estimated from tonnage. Missing tonnage is imputed from length
    with a log-log regression on the registry, falling back to the gear type's geometric mean.
    """
    log_tons = log("tonnage")
    log_length = log("length_m")
    aggs = (
        regr_intercept(log_tons, log_length),
        regr_slope(log_tons, log_length),
        exp(avg(log_tons)),
    )
    intercept, slope, geomean_tonnage = vessels.agg(*aggs).first()
    gear_means = vessels.groupBy("geartype").agg(avg(log_tons).alias("gear_size"))
    sources = {
        "tonnage": log_tons,
        "length": log_length * slope + intercept,
        "gear": col("gear_size"),
    }
    estimated_kw = model.kw_at_one_ton * exp(
        model.tonnage_exponent * coalesce(*sources.values())
    )
    source = coalesce(
        *(when(value.isNotNull(), name) for name, value in sources.items())
    )
    is_reported = col("engine_kw") > 0
    engines = vessels.join(gear_means, "geartype", "left").select(
        "mmsi",
        when(is_reported, col("engine_kw")).otherwise(estimated_kw).alias("engine_kw"),
        when(is_reported, "reported").otherwise(source).alias("size_source"),
    )
    default_tonnage = geomean_tonnage or model.fallback_tonnage
    return engines, model.kw_at_one_ton * default_tonnage**model.tonnage_exponent


def with_fuel_cost(
    travel: DataFrame, vessels: DataFrame, model: FuelModel
) -> DataFrame:
    """Add fuel use and cost to vessel-months with fishing ``hours`` and ``distance_km``."""
    engines, default_kw = with_engine_power(vessels, model)
    steaming_hours = col("distance_km") / model.steaming_kmh
    full_load_hours = (
        col("hours") * model.fishing_load + steaming_hours * model.steaming_load
    )
    return (
        travel.join(engines, "mmsi", "left")
        .fillna({"engine_kw": default_kw, "size_source": "fleet"})
        .withColumn(
            "fuel_tonnes",
            col("engine_kw") * full_load_hours * model.grams_per_kwh / 1e6,
        )
        .withColumn("fuel_cost_usd", col("fuel_tonnes") * model.usd_per_tonne)
    )


def read_travel(
    spark: SparkSession,
    data_dir: str,
    closure: Closure,
    sample_filter: str | None = None,
    max_move_km: float | None = None,
) -> DataFrame:
    """Return the panel with ``distance_km``, optionally filtered by ``sample_filter``.

    Building tracks requires a shuffle, so vessels outside the sample are filtered out first.
    Without a filter, the panel and tracks share a single scan instead.
    """
    effort = read_effort(spark, data_dir)
    if sample_filter:
        panel = materialize(
            cohort.build_panel_from_effort(effort, data_dir, closure).filter(
                sample_filter
            )
        )
        sample_ids = broadcast_if_small(panel.select("mmsi").distinct())
        visits = aggregate_daily_visits(effort.join(sample_ids, "mmsi", "semi"))
    else:
        visits = materialize(aggregate_daily_visits(effort))
        panel = cohort.build_panel_from_effort(visits, data_dir, closure)
    return panel.join(
        aggregate_monthly_travel(visits, max_move_km), list(cohort.VESSEL_MONTH_KEY)
    )


def read_vessel_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vessels, outer-joined with ``engine_kw`` from the optional engines table."""
    engines = read_optional_table(spark, data_dir, "vessel_engines")
    return read_table(spark, data_dir, "vessels").join(engines, "mmsi", "full")


@job
def fuel_cost_effect(
    spark: SparkSession,
    data_dir: str,
    closure: Closure = CLOSURE,
    model: FuelModel = FuelModel(),
    max_move_km: float | None = None,
) -> DataFrame:
    """Estimate each vessel's monthly fuel cost, with its mean before and after the closure.

    Running hours are fishing hours plus the steaming time for the distance travelled.
    ``size_source`` records the source of the vessel's engine power. Costs use a fixed price so that
    they change only with behaviour. ``market_cost_usd`` uses the month's quoted price.
    """
    travel = read_travel(spark, data_dir, closure, max_move_km=max_move_km)
    prices = read_optional_table(spark, data_dir, "fuel_prices").filter(
        "usd_per_tonne > 0"
    )
    monthly_costs = with_fuel_cost(
        travel, read_vessel_registry(spark, data_dir), model
    ).join(prices, col("year") * 100 + col("month") == col("year_month"), "left")
    cost = col("fuel_cost_usd")
    window = Window.partitionBy("mmsi")
    mean_before = avg(when(~col("post"), cost)).over(window)
    mean_after = avg(when(col("post"), cost)).over(window)
    return monthly_costs.select(
        *cohort.VESSEL_MONTH_KEY,
        *(
            "post",
            "in_cohort",
            "size_source",
            "engine_kw",
            "hours",
            "distance_km",
            "fuel_tonnes",
        ),
        cost,
        mean_before.alias("mean_cost_before"),
        mean_after.alias("mean_cost_after"),
        (mean_after - mean_before).alias("cost_change"),
        "ignored_km",
        (col("fuel_tonnes") * col("usd_per_tonne")).alias("market_cost_usd"),
    )


@job
def fuel_cost_difference(
    spark: SparkSession,
    data_dir: str,
    closure: Closure = CLOSURE,
    model: FuelModel = FuelModel(),
    max_move_km: float | None = None,
) -> DataFrame:
    """Estimate the closure's effect on monthly fuel cost relative to unaffected control vessels."""
    travel = read_travel(spark, data_dir, closure, "in_cohort OR eligible", max_move_km)
    monthly_costs = with_fuel_cost(travel, read_vessel_registry(spark, data_dir), model)
    return fit_diff_in_diff(monthly_costs, "fuel_cost_usd", closure)


@job
def distance_effect(
    spark: SparkSession,
    data_dir: str,
    closure: Closure = CLOSURE,
    max_move_km: float | None = None,
) -> DataFrame:
    """Estimate the change in displaced vessels' monthly distance using four nested regressions."""
    displaced = read_travel(spark, data_dir, closure, "in_cohort", max_move_km)
    return fit_before_after_models(displaced, "distance_km")


@job
def search_time_effect(
    spark: SparkSession,
    data_dir: str,
    closure: Closure = CLOSURE,
    drop_shared_ids: bool = False,
) -> DataFrame:
    """Estimate whether the displaced vessels spent more days searching than the controls did.

    A search day is one on which a vessel is observed but does not fish. Estimates are in search
    days per month. If hours at sea are available, see also :func:`idle_hours_effect`.
    """
    search_days = bit_count(day_bitmask()) - bit_count(
        day_bitmask(col("fishing_hours") > 0)
    )
    effort = read_fleet_effort(spark, data_dir, drop_shared_ids)
    panel = cohort.build_panel_from_effort(
        effort, data_dir, closure, search_days.cast("double").alias("search_days")
    )
    return fit_diff_in_diff(
        panel.filter("in_cohort OR eligible"), "search_days", closure
    )


@job
def idle_hours_effect(
    spark: SparkSession, data_dir: str, closure: Closure = CLOSURE
) -> DataFrame:
    """Estimate whether the displaced vessels spent more hours at sea without fishing.

    Idle hours are a day's hours in ``sea_days`` minus its fishing hours, floored at zero, so
    transit days count in full. Days whose hours at sea are null or outside 0 to 24 are excluded.
    Estimates are in hours per month at sea, relative to the same controls as the other analyses.
    """
    effort = read_effort(spark, data_dir)
    sample = cohort.build_panel_from_effort(effort, data_dir, closure).filter(
        "in_cohort OR eligible"
    )
    vessels = broadcast_if_small(sample.select("mmsi", "in_cohort").distinct())
    effort_by_day = effort.join(vessels, "mmsi", "semi").groupBy("mmsi", "date")
    idle_hours = greatest(col("hours_at_sea") - zeroifnull("fished"), lit(0.0))
    monthly = (
        read_table(spark, data_dir, "sea_days")
        .filter(col("hours_at_sea").between(0, 24))
        .join(vessels, "mmsi")
        .dropDuplicates(["mmsi", "date"])
        .join(
            effort_by_day.agg(F.sum("fishing_hours").alias("fished")),
            ["mmsi", "date"],
            "left",
        )
        .groupBy(
            "mmsi",
            "in_cohort",
            year("date").alias("year"),
            month("date").alias("month"),
        )
        .agg(F.sum(idle_hours).alias("idle_hours"))
    )
    return fit_diff_in_diff(monthly, "idle_hours", closure)
