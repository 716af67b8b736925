"""Regression models that estimate the change in fishing effort after the closure."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_distinct, count_if, lit, some, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seaquilt.functions import grid
from seaquilt.functions.totals import sum_or_zero
from seaquilt.jobs import job
from seaquilt.operators.moments import t_test_p_value
from seaquilt.operators.regression import STATISTICS, ModelSpec, Panel, encode_dummies
from seaquilt.operators.two_way import fit_two_way
from seaquilt.plans import cohort
from seaquilt.plans.fleet import read_fleet_effort
from seaquilt.plans.study import CLOSURE, RESIDENT_MONTHS, Closure
from seaquilt.session import materialize
from seaquilt.sources.effort import read_effort
from seaquilt.sources.store import ProductStore

# An estimate gets one significance star for each threshold its p-value is below.
SIGNIFICANCE_LEVELS = (0.1, 0.05, 0.01)


def nested_models(cells: pd.DataFrame) -> list[ModelSpec]:
    """Build four nested models: ``post`` only, then adding month, year and vessel fixed effects.

    ``post`` is collinear with the year dummies, so the last year's dummy is dropped. With year
    fixed effects, ``post`` therefore compares the last year with the first.
    """
    base_design = cells.assign(intercept=1.0)[["intercept", "post"]]
    with_months = base_design.join(encode_dummies(cells["month"]))
    with_years = with_months.join(encode_dummies(cells["year"]))
    return [
        ModelSpec(base_design),
        ModelSpec(with_months),
        ModelSpec(with_years),
        ModelSpec(with_years, "last"),
    ]


def fit_before_after_models(rows: DataFrame, outcome: str) -> DataFrame:
    """Fit the four nested models on a cohort's vessel-months and on the locally flagged subset."""
    panel = Panel(rows, outcome, "mmsi", ["year", "month", "post", "kir"])
    samples = {"all": panel.cells, "kir": panel.cells[panel.cells["kir"].astype(bool)]}
    models = {
        (sample, model_no): model
        for sample, cells in samples.items()
        if len(cells)
        for model_no, model in enumerate(nested_models(cells), start=1)
    }
    records = []
    for (sample, model_no), fit in zip(models, panel.fit(list(models.values()))):
        for term in ("intercept", "post"):
            estimate, std_error = fit.terms.loc[term, ["estimate", "se_hc2"]]
            p_value = t_test_p_value(estimate, std_error, fit.freedom)
            stars = "*" * sum(p_value < level for level in SIGNIFICANCE_LEVELS)
            fe_flags = model_no > 1, model_no > 2, model_no > 3
            records.append(
                (
                    sample,
                    model_no,
                    term,
                    estimate,
                    std_error,
                    stars,
                    fit.n,
                    fit.r2,
                    *fe_flags,
                )
            )
    schema = """sample string, model int, term string, estimate double, robust_se double,
        stars string, n long, r2 double, month_fe boolean, year_fe boolean, vessel_fe boolean"""
    return _build_coefficient_table(rows.sparkSession, records, schema)


def cohort_effect(
    inside_months: DataFrame, activity: DataFrame, closure: Closure
) -> DataFrame:
    """Run :func:`fit_before_after_models` on the global hours of the displaced vessels."""
    displaced = activity.join(
        cohort.cohort_years(inside_months, closure), "mmsi", "semi"
    )
    with_indicators = displaced.select(
        "*", cohort.post(closure), cohort.is_local_flag(closure)
    )
    return fit_before_after_models(with_indicators, "hours")


def fit_diff_in_diff(rows: DataFrame, outcome: str, closure: Closure) -> DataFrame:
    """Fit difference-in-differences models with vessel and year-month fixed effects.

    The cohort is the treatment group and all other rows are controls. The ``pooled`` model
    estimates one effect for the whole closure. The ``by_year`` model compares each year with the
    last pre-closure year, so its pre-closure terms test for parallel trends.
    """
    rows = materialize(rows.select(*cohort.VESSEL_MONTH_KEY, "in_cohort", outcome))
    panel = Panel(rows, outcome, "mmsi", ["year", "month", "in_cohort"])
    year = panel.cells["year"]
    treated = panel.cells["in_cohort"].astype(bool)
    years = sorted(set(year) - {closure.year - 1})
    treatment_terms = {
        "pooled": {"post": treated & (year >= closure.year)},
        "by_year": {f"year_{value}": treated & (year == value) for value in years},
    }
    period_dummies = _period_effects(panel.cells)
    models = [
        ModelSpec(period_dummies.assign(**terms), "first")
        for terms in treatment_terms.values()
        if len(year)
    ]
    group_sizes = dict(rows.groupBy("in_cohort").agg(count_distinct("mmsi")).collect())
    n_vessels = group_sizes.get(True, 0), group_sizes.get(False, 0)
    records = [
        (name, term, *fit.terms.loc[term, ["estimate", "se_hc2"]], fit.n, *n_vessels)
        for (name, terms), fit in zip(treatment_terms.items(), panel.fit(models))
        for term in terms
    ]
    schema = """model string, term string, estimate double, robust_se double,
        n long, n_treated long, n_controls long"""
    return _build_coefficient_table(rows.sparkSession, records, schema)


def aggregate_square_months(tagged_effort: DataFrame, closure: Closure) -> DataFrame:
    """Aggregate geofence-tagged effort to hours per vessel, month and one-degree ``square``."""
    observations = materialize(
        tagged_effort.where("mmsi IS NOT NULL")
        .groupBy(*cohort.VESSEL_MONTH_KEY, *grid.one_degree_cell())
        .agg(
            sum_or_zero("fishing_hours").alias("hours"), some("inside").alias("inside")
        )
        .withColumn("square", col("lat_deg") * 360 + col("lon_deg"))
        .select("mmsi", "square", "hours", "inside", cohort.post(closure))
    )
    displaced = observations.where("inside AND NOT post").selectExpr(
        "mmsi", "true AS displaced"
    )
    cohort_post = col("post") & col("displaced").isNotNull()
    with_displaced = observations.join(displaced.distinct(), "mmsi", "left")
    return with_displaced.withColumn("cohort_post", cohort_post)


@job
def policy_effect(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    closure: Closure = CLOSURE,
) -> DataFrame:
    """Estimate the change in displaced vessels' monthly hours with four nested regressions.

    The models are fitted on all displaced vessels and on the locally flagged subset, with HC2
    standard errors. There is no control group; for that, see :func:`difference_in_differences`.
    """
    activity = materialize(cohort.read_activity(spark, data_dir, closure))
    store = ProductStore(spark, out_dir)
    inside_months = cohort.publish_inside_months(cohort.inside_months(activity), store)
    return cohort_effect(inside_months, activity, closure)


@job
def ols_fixed_effects(
    spark: SparkSession, data_dir: str, closure: Closure = CLOSURE
) -> DataFrame:
    """Estimate fleet-wide policy, month and year effects with vessel fixed effects."""
    panel = _build_fleet_panel(spark, data_dir, closure)
    models = nested_models(panel.cells)[-1:] if len(panel.cells) else []
    records = [
        (term, estimate, math.isnan(estimate), fit.n, fit.n_units, fit.r2)
        for fit in panel.fit(models)
        for term, estimate in fit.terms["estimate"].drop("intercept").items()
    ]
    schema = "term string, estimate double, dropped boolean, n long, n_vessels long, r2 double"
    return _build_coefficient_table(spark, records, schema)


@job
def robust_se(
    spark: SparkSession, data_dir: str, closure: Closure = CLOSURE
) -> DataFrame:
    """Compare classical and robust standard errors of the fleet-wide policy coefficient."""
    panel = _build_fleet_panel(spark, data_dir, closure)
    fits = panel.fit(nested_models(panel.cells) if len(panel.cells) else [])
    records = [
        (model_no, *fit.terms.loc["post"]) for model_no, fit in enumerate(fits, start=1)
    ]
    return _build_coefficient_table(
        spark,
        records,
        "model int, " + ", ".join(f"{name} double" for name in STATISTICS),
    )


@job
def difference_in_differences(
    spark: SparkSession, data_dir: str, closure: Closure = CLOSURE
) -> DataFrame:
    """Estimate the closure's effect on hours against regional vessels that never used the site."""
    sample = cohort.read_panel(spark, data_dir, closure).where("in_cohort OR eligible")
    return fit_diff_in_diff(sample, "hours", closure)


@job
def closure_event_study(
    spark: SparkSession,
    data_dir: str,
    closure: Closure = CLOSURE,
    lead_quarters: int = 8,
    drop_shared_ids: bool = False,
) -> DataFrame:
    """Run a quarterly event study comparing displaced vessels with controls.

    Quarter 0 is the first quarter of the closure. The reference period ends ``lead_quarters``
    before it, so that anticipatory fishing does not inflate the baseline. A vessel's monthly
    observations are correlated, so ``p_value`` uses standard errors clustered by vessel.
    """
    effort = read_fleet_effort(spark, data_dir, drop_shared_ids)
    sample = cohort.build_panel_from_effort(effort, data_dir, closure).where(
        "in_cohort OR eligible"
    )
    panel = Panel(sample, "hours", "mmsi", ["year", "month", "in_cohort"])
    cells = panel.cells
    quarter = (cells["year"] - closure.year) * 4 + (cells["month"] - 1) // 3
    event_quarters = sorted(set(quarter[quarter >= -lead_quarters]))
    event_terms = {
        f"quarter_{value}": cells["in_cohort"] & (quarter == value)
        for value in event_quarters
    }
    models = (
        [ModelSpec(_period_effects(cells).assign(**event_terms), "first")]
        if event_terms
        else []
    )
    records = []
    for fit in panel.fit(models):
        for value, term in zip(event_quarters, event_terms):
            estimate, hc2_se = fit.terms.loc[term, ["estimate", "se_hc2"]]
            clustered_se = fit.clustered_se[term]
            p_value = t_test_p_value(estimate, clustered_se, fit.n_units - 1)
            records.append(
                (value, estimate, hc2_se, clustered_se, p_value, fit.n, fit.n_units)
            )
    schema = """quarter int, estimate double, robust_se double, clustered_se double,
        p_value double, n long, n_vessels long"""
    return _build_coefficient_table(spark, records, schema)


@job
def effect_by_dependence(
    spark: SparkSession,
    data_dir: str,
    closure: Closure = CLOSURE,
    min_months: int = RESIDENT_MONTHS,
) -> DataFrame:
    """Estimate the closure's effect separately for the site's resident and transient vessels."""
    months_inside = count_if(~col("post") & (col("inside_hours") > 0))
    is_resident = months_inside.over(Window.partitionBy("mmsi")) >= min_months
    sample = materialize(
        cohort.read_panel(spark, data_dir, closure)
        .where("in_cohort OR eligible")
        .withColumn("dependence", when(is_resident, "resident").otherwise("passer_by"))
    )

    def fit_subgroup(dependence: str) -> DataFrame:
        rows = sample.where(col("eligible") | (col("dependence") == dependence))
        coefficients = fit_diff_in_diff(rows, "hours", closure)
        return coefficients.select(lit(dependence).alias("dependence"), "*")

    return fit_subgroup("resident").unionByName(fit_subgroup("passer_by"))


@job
def vessel_ground_fixed_effects(
    spark: SparkSession,
    data_dir: str,
    closure: Closure = CLOSURE,
    max_passes: int = 200,
) -> DataFrame:
    """Estimate the change in fishing intensity with vessel and grid-square fixed effects.

    Raises :class:`~seaquilt.operators.two_way.ConvergenceError` if the fit does not converge.
    """
    tagged_effort = cohort.read_geofence(spark, data_dir, closure).tag(
        read_effort(spark, data_dir), "left"
    )
    rows = aggregate_square_months(tagged_effort, closure)
    terms = ["post", "cohort_post"]
    fit = fit_two_way(rows, "hours", terms, "mmsi", "square", max_passes=max_passes)
    sample_sizes = fit.n, fit.n_units, fit.n_places
    records = [
        (term, estimate, *sample_sizes)
        for term, estimate in fit.estimates.items()
        if fit.n
    ]
    schema = "term string, estimate double, n long, n_vessels long, n_squares long"
    return _build_coefficient_table(spark, records, schema)


def _period_effects(cells: pd.DataFrame) -> pd.DataFrame:
    return encode_dummies((cells["year"] * 100 + cells["month"]).rename("period"))


def _build_fleet_panel(spark: SparkSession, data_dir: str, closure: Closure) -> Panel:
    rows = cohort.aggregate_global_hours(read_effort(spark, data_dir)).select(
        "*", cohort.post(closure)
    )
    return Panel(rows, "hours", "mmsi", ["year", "month", "post"])


def _build_coefficient_table(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    """Build a DataFrame of coefficients, converting NaN values to null."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    records = [
        {k: v for k, v in zip(schema.names, row) if not pd.isna(v)} for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
