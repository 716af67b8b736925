"""Tests comparing the regressions with dense least squares on explicit dummy variables."""

import math

import numpy as np
import pandas as pd
import pytest

from seaquilt.operators import grouped_regression, two_way
from seaquilt.operators.moments import t_test_p_value
from seaquilt.operators.regression import MAX_CELLS, STATISTICS, ModelSpec, Panel
from seaquilt.operators.two_way import ConvergenceError, fit_two_way
from seaquilt.plans import costs, policy, site_studies
from seaquilt.plans.cohort_sql import (
    COHORT_CTE,
    CONTROLS_CTE,
    RESIDENT_VESSELS,
    VESSEL_MONTH_PANEL,
)
from seaquilt.plans.effort_sql import EFFORT_CTE
from seaquilt.plans.study import CLOSURE
from tests.brute_force import dummies, least_squares
from tests.support import assert_same_rows, make_dataframe, collect_row_set

UNDEFINED_FIT = np.full(6, np.nan)
TOLERANCES = {"rtol": 1e-7, "atol": 1e-7}


def fit_nested_models(pdf):
    columns = {"intercept": 1, "post": pdf["post"]}
    yield least_squares(columns, pdf["hours"])
    for factor in ("month", "year", "mmsi"):
        columns |= dummies(pdf, factor)
        yield least_squares(columns, pdf["hours"])


def fit_before_after(pdf):
    results = []
    for sample, subset in {"all": pdf, "kir": pdf[pdf["kir"]]}.items():
        for model, (terms, r2, _) in enumerate(
            fit_nested_models(subset) if len(subset) else [], start=1
        ):
            for term in ("intercept", "post"):
                estimate, robust_se = terms.get(term, UNDEFINED_FIT)[[0, 4]]
                results.append(
                    (sample, model, term, estimate, robust_se, len(subset), r2)
                )
    columns = ["sample", "model", "term", "estimate", "robust_se", "n", "r2"]
    return pd.DataFrame(results, columns=columns)


def against_controls(pdf):
    pdf = pdf.assign(period=pdf["year"] * 100 + pdf["month"])
    fixed_effects = {"intercept": 1} | dummies(pdf, "mmsi") | dummies(pdf, "period")
    treated = pdf["in_cohort"]
    years = sorted(set(pdf["year"]) - {2014})
    models = {
        "pooled": {"post": treated & pdf["post"]},
        "by_year": {f"year_{year}": treated & (pdf["year"] == year) for year in years},
    }
    sample_sizes = (
        len(pdf),
        pdf["mmsi"][treated].nunique(),
        pdf["mmsi"][~treated].nunique(),
    )
    results = []
    for model, terms in models.items():
        fit, _, _ = least_squares(fixed_effects | terms, pdf["hours"])
        results += [
            (model, term, *fit.get(term, UNDEFINED_FIT)[[0, 4]], *sample_sizes)
            for term in terms
        ]
    columns = ["model", "term", "estimate", "robust_se", "n", "n_treated", "n_controls"]
    return pd.DataFrame(results, columns=columns)


def sparse_panel(seed):
    """Generate a panel small enough that many columns are collinear and many rows have leverage 1."""
    rng = np.random.default_rng(seed)
    n = [3, 8, 14, 20, 30, 45][seed]
    pdf = pd.DataFrame(
        {
            "mmsi": rng.choice([7, 10, 52, 88, 90, 100, 529, 731, 999, 1234], n),
            "year": rng.integers(2012, 2017, n),
            "month": rng.choice([1, 2, 3, 9, 10, 11, 12], n),
            "hours": rng.gamma(2, 20, n),
        }
    ).drop_duplicates(["mmsi", "year", "month"])
    return pdf.eval("post = year >= 2015\nkir = mmsi % 2 == 0\nin_cohort = mmsi < 95")


@pytest.fixture(scope="module")
def panel(duck):
    return duck.sql(VESSEL_MONTH_PANEL).df()


def test_policy_effect(spark, data_dir, panel):
    expected = fit_before_after(panel[panel["in_cohort"]])
    assert_same_rows(
        policy.policy_effect(spark, data_dir).select(*expected), expected, **TOLERANCES
    )


@pytest.mark.parametrize("seed", range(6))
def test_collinear_columns_are_dropped_in_order(spark, seed):
    pdf = sparse_panel(seed)
    expected = fit_before_after(pdf)
    actual = policy.fit_before_after_models(spark.createDataFrame(pdf), "hours")
    assert_same_rows(actual.select(*expected), expected, **TOLERANCES)
    actual = policy.fit_diff_in_diff(spark.createDataFrame(pdf), "hours", CLOSURE)
    assert_same_rows(actual, against_controls(pdf), **TOLERANCES)


def test_post_term_is_kept_when_no_vessel_spans_both_periods(spark):
    pdf = sparse_panel(5).query("post == in_cohort")
    expected = fit_before_after(pdf)
    assert expected.query("model == 4 and term == 'post'")["estimate"].notna().all()
    actual = policy.fit_before_after_models(spark.createDataFrame(pdf), "hours")
    assert_same_rows(actual.select(*expected), expected, **TOLERANCES)


def test_constant_hours_show_no_effect(spark):
    df = spark.createDataFrame(sparse_panel(5).assign(hours=0.3))
    result_df = policy.fit_before_after_models(df, "hours")
    assert collect_row_set(
        result_df.where("term = 'post'"), "estimate", "stars", "r2"
    ) == {(0.0, "", None)}


def test_fleet_wide_fixed_effects_and_standard_errors(
    spark, data_dir, panel, as_on_a_cluster
):
    fits = list(fit_nested_models(panel))
    expected_stats = pd.DataFrame(
        [terms["post"] for terms, _, _ in fits], columns=STATISTICS
    )
    expected_stats.insert(0, "model", range(1, 5))
    assert_same_rows(policy.robust_se(spark, data_dir), expected_stats, **TOLERANCES)

    terms, r2, _ = fits[-1]
    effects = pd.DataFrame(
        {"term": ["post", *dummies(panel, "month"), *dummies(panel, "year")]}
    )
    effects["estimate"] = [
        terms.get(term, UNDEFINED_FIT)[0] for term in effects["term"]
    ]
    effects["dropped"] = effects["term"] == "year_2016"
    effects = effects.assign(n=len(panel), n_vessels=panel["mmsi"].nunique(), r2=r2)
    assert_same_rows(policy.ols_fixed_effects(spark, data_dir), effects, **TOLERANCES)


@pytest.fixture(scope="module")
def comparison(duck):
    return duck.sql(f"""WITH {EFFORT_CTE}, {COHORT_CTE}, {CONTROLS_CTE}
        FROM panel WHERE in_cohort OR mmsi IN (FROM controls)""").df()


def test_difference_in_differences(spark, data_dir, comparison):
    actual = policy.difference_in_differences(spark, data_dir)
    assert_same_rows(actual, against_controls(comparison), **TOLERANCES)


def test_effect_by_dependence(spark, data_dir, duck, comparison):
    is_resident = comparison["mmsi"].isin(
        duck.sql(RESIDENT_VESSELS).df().query("resident")["mmsi"]
    )
    sample_masks = {
        "resident": is_resident | ~comparison["in_cohort"],
        "passer_by": ~is_resident,
    }
    result_df = policy.effect_by_dependence(spark, data_dir)
    for name, mask in sample_masks.items():
        actual = result_df.where(result_df.dependence == name).drop("dependence")
        assert_same_rows(actual, against_controls(comparison[mask]), **TOLERANCES)


def test_event_study_with_errors_clustered_by_vessel(spark, data_dir, comparison):
    pdf = comparison.eval("period = year * 100 + month")
    quarter = (pdf["year"] - 2015) * 4 + (pdf["month"] - 1) // 3
    columns = (
        {"intercept": np.ones(len(pdf))} | dummies(pdf, "mmsi") | dummies(pdf, "period")
    )
    columns |= {
        offset: pdf["in_cohort"] & (quarter == offset) for offset in range(-8, 8)
    }
    terms, _, _ = least_squares(columns, pdf["hours"])

    x = np.column_stack([np.asarray(columns[name], float) for name in terms])
    residual = pdf["hours"].to_numpy() - x @ [stats[0] for stats in terms.values()]
    scores = pd.DataFrame(
        np.linalg.pinv(x).T * residual[:, None], pdf["mmsi"], list(terms)
    )
    vessel_scores = scores.groupby(level=0).sum()
    clustered_se = np.sqrt(
        (vessel_scores**2).sum() * len(vessel_scores) / (len(vessel_scores) - 1)
    )

    results = [
        (offset, *terms[offset][[0, 4]], clustered_se[offset])
        for offset in range(-8, 8)
    ]
    expected = pd.DataFrame(
        results, columns=["quarter", "estimate", "robust_se", "clustered_se"]
    )
    actual = policy.closure_event_study(spark, data_dir).select(*expected)
    assert_same_rows(actual, expected, **TOLERANCES)


def test_search_time_effect(spark, data_dir, duck, comparison):
    search_days = duck.sql(f"""WITH {EFFORT_CTE}
        SELECT mmsi, year, month,
               count(DISTINCT date) - count(DISTINCT date) FILTER (fishing_hours > 0) AS hours
        FROM effort WHERE mmsi IS NOT NULL GROUP BY ALL""").df()
    expected = against_controls(comparison.drop(columns="hours").merge(search_days))
    assert_same_rows(costs.search_time_effect(spark, data_dir), expected, **TOLERANCES)


def test_idle_hours_effect(spark, data_dir, duck, comparison):
    idle_hours = duck.sql(f"""WITH {EFFORT_CTE},
        fished AS (SELECT mmsi, date, sum(fishing_hours) AS fished FROM effort GROUP BY ALL)
        SELECT mmsi, year(date) AS year, month(date) AS month, year(date) >= 2015 AS post,
               sum(greatest(hours_at_sea - coalesce(fished, 0), 0)) AS hours
        FROM (SELECT DISTINCT * FROM sea_days) LEFT JOIN fished USING (mmsi, date)
        WHERE hours_at_sea BETWEEN 0 AND 24 GROUP BY ALL""").df()
    expected = against_controls(
        comparison[["mmsi", "in_cohort"]].drop_duplicates().merge(idle_hours)
    )
    assert_same_rows(costs.idle_hours_effect(spark, data_dir), expected, **TOLERANCES)


def test_sites_are_fitted_independently_across_blocks(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(grouped_regression, "UNITS_PER_BLOCK", 2)
    panels = [*map(sparse_panel, range(6)), sparse_panel(5).query("post == in_cohort")]
    panels += [sparse_panel(0)[:1]]
    site_fits = (
        fit_before_after(pdf).assign(wdpaid=site) for site, pdf in enumerate(panels)
    )
    expected = pd.concat(site_fits).query("sample == 'all' and term == 'post'")
    expected = expected.drop(columns=["sample", "term"])
    samples = pd.concat(pdf.assign(wdpaid=site) for site, pdf in enumerate(panels))
    actual = site_studies.site_effects(
        spark.createDataFrame(samples.assign(start_year=2015))
    )
    assert_same_rows(actual.select(*expected), expected, **TOLERANCES)


def test_standard_errors_match_hand_computed_values(spark):
    rows = [
        (unit, unit > 3, hours) for unit, hours in enumerate([10, 12, 14, 20, 4, 6, 11])
    ]
    panel = Panel(
        make_dataframe(spark, rows, "id int, post boolean, hours double"),
        "hours",
        "id",
        ["post"],
    )
    (fit,) = panel.fit(
        [ModelSpec(panel.cells.assign(intercept=1)[["intercept", "post"]])]
    )
    expected = [-7, 3.093003, 2.527625, 2.990726, 3.0, 3.566822]
    assert list(fit.terms.loc["post"]) == pytest.approx(expected, abs=1e-6)
    assert (fit.r2, fit.freedom) == (pytest.approx(0.506024), 5)


def test_panel_rejects_design_exceeding_max_cells(spark):
    df = spark.range(MAX_CELLS + 1).selectExpr("id", "id AS period", "1D AS hours")
    with pytest.raises(ValueError, match="combinations"):
        Panel(df, "hours", "id", ["period"])


@pytest.mark.parametrize(
    ("t", "freedom", "p"),
    [
        (12.7062, 1, 0.05),
        (2.0150, 5, 0.1),
        (2.75, 30, 0.01),
        (1.959964, 10**8, 0.05),
        (1e6, 9, 0),
    ],
)
def test_p_values_match_the_t_table(t, freedom, p):
    assert t_test_p_value(-2 * t, 2.0, freedom) == pytest.approx(p, abs=1e-5)


def test_p_value_is_nan_without_standard_error():
    assert math.isnan(t_test_p_value(1.0, math.nan, 0))


def test_significance_stars(spark):
    pdf = sparse_panel(5).eval("hours = hours + 500 * post")
    result_df = policy.fit_before_after_models(spark.createDataFrame(pdf), "hours")
    assert collect_row_set(
        result_df.where("sample = 'all' AND term = 'post'"), "stars"
    ) == {("***",)}


def test_vessel_and_grid_square_fixed_effects(spark, data_dir, duck):
    pdf = duck.sql(f"""WITH {EFFORT_CTE}, {COHORT_CTE}
        SELECT mmsi, floor(lat) * 1000 + floor(lon) AS square, coalesce(sum(fishing_hours), 0) AS y,
               year >= 2015 AS post, post AND mmsi IN (SELECT mmsi FROM cohort_years) AS cohort_post
        FROM effort WHERE mmsi IS NOT NULL GROUP BY mmsi, square, year, month""").df()
    variables = (
        pdf[["y", "post", "cohort_post"]]
        .join(pd.get_dummies(pdf["mmsi"]))
        .astype(float)
    )
    demeaned = (
        variables - variables.groupby(pdf["square"]).transform("mean")
    ).to_numpy()
    estimates = np.linalg.lstsq(demeaned[:, 1:], demeaned[:, 0], rcond=1e-9)[0][:2]
    expected = pd.DataFrame(
        {"term": ["post", "cohort_post"], "estimate": estimates}
    ).assign(
        n=len(pdf), n_vessels=pdf["mmsi"].nunique(), n_squares=pdf["square"].nunique()
    )
    assert_same_rows(
        policy.vessel_ground_fixed_effects(spark, data_dir), expected, **TOLERANCES
    )


@pytest.fixture(scope="module")
def two_fleets():
    """Return two fleets with disjoint locations, plus terms absorbed by unit or place fixed effects."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"unit": rng.integers(0, 40, 600), "x": rng.normal(size=600)})
    pdf["place"] = pdf["unit"] // 20 * 100 + pdf["unit"] // 3 + rng.integers(0, 4, 600)
    pdf["y"] = 2 * pdf["x"] + pdf["unit"] % 7 + pdf["place"] % 5 + rng.normal(size=600)
    return pdf.eval("explained = unit % 2 + place % 3\ntwice = 2 * x\nzero = 0")


@pytest.mark.parametrize("group_visits", [10**6, 40])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_two_way_fit_drops_collinear_terms(
    spark, two_fleets, monkeypatch, group_visits
):
    monkeypatch.setattr(two_way, "_MAX_GROUP_VISITS", group_visits)
    terms = ["explained", "x", "twice", "zero"]
    fit = fit_two_way(spark.createDataFrame(two_fleets), "y", terms, "unit", "place")
    fixed_effects = (
        {"intercept": 1} | dummies(two_fleets, "unit") | dummies(two_fleets, "place")
    )
    dense_fit, _, _ = least_squares(
        fixed_effects | {"x": two_fleets["x"]}, two_fleets["y"]
    )
    assert fit.estimates == dict.fromkeys(terms) | {
        "x": pytest.approx(dense_fit["x"][0], rel=1e-8)
    }


def test_two_way_fit_reports_failure_to_converge(spark, two_fleets):
    with pytest.raises(ConvergenceError):
        fit_two_way(
            spark.createDataFrame(two_fleets), "y", ["x"], "unit", "place", max_passes=1
        )
