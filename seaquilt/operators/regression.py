"""Panel least squares with unit fixed effects and robust standard errors.

Fixed effects are absorbed by demeaning within each unit, so the width of the design matrix does
not depend on the number of units. All models share the same passes over the panel, and only
matrices of that width are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    struct,
    var_pop,
    xxhash64,
)

from seaquilt.kernels.arrays import unnest
from seaquilt.operators.moments import independent_columns, sum_arrays
from seaquilt.session import materialize

MAX_CELLS = 4096
STATISTICS = ("estimate", "se_classical", "se_hc0", "se_hc1", "se_hc2", "se_hc3")

_FULL_LEVERAGE = 1 - 1e-9
# Coefficients and residuals below this fraction of the largest absolute outcome are rounding noise.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ModelSpec:
    """The estimation sample and terms of a regression model.

    ``design`` has one row per panel cell in the sample and one column per term. Columns that are
    collinear with earlier ones are dropped, so it matters whether the unit dummies come ``first``
    or ``last``. If they come last, the design starts with an intercept, units are sorted
    lexicographically, and the first unit is the baseline.
    """

    design: pd.DataFrame
    unit_effects: Literal["none", "first", "last"] = "none"


@dataclass(frozen=True)
class FitResult:
    """Regression results, with per-term :data:`STATISTICS` in ``terms``. Undefined values are NaN.

    Robust standard errors follow MacKinnon and White (1985), using leverages from the full model.
    ``clustered_se`` also allows for arbitrary correlation within a unit (Liang and Zeger 1986).
    """

    terms: pd.DataFrame
    clustered_se: pd.Series
    n: int
    n_units: int
    freedom: int
    r2: float


def encode_dummies(values: pd.Series) -> pd.DataFrame:
    """One-hot encode into columns like ``month_7``, dropping the lexicographically first level."""
    return pd.get_dummies(
        values.astype(str), prefix=values.name, drop_first=True, dtype=float
    )


class Panel:
    """Panel data whose regressors are all derived from a few discrete columns, ``cell_cols``.

    Each combination of their values is a row of :attr:`cells`, used to build design matrices. A
    unit should have at most one observation per cell, and no column may contain nulls.
    """

    def __init__(
        self, rows: DataFrame, outcome_col: str, unit: str, cell_cols: Sequence[str]
    ):
        self._units = materialize(group_by_unit(rows, outcome_col, unit, cell_cols))
        summary = summarize_cells(self._units, cell_cols)
        cells = summary.orderBy("cell").take(MAX_CELLS + 1)
        self._cells = pd.DataFrame(cells, columns=summary.columns)
        if len(self._cells) > MAX_CELLS:
            raise ValueError(
                f"{', '.join(cell_cols)} take more than {MAX_CELLS} combinations of values"
            )
        self.cells = self._cells[list(cell_cols)]

    def fit(self, models: Sequence[ModelSpec]) -> list[FitResult]:
        """Fit the given models, each of which must have a non-empty sample."""
        if not models:
            return []
        return PanelEstimator(self._cells, models).run(
            lambda agg: sum_arrays(self._units, *agg)
        )


def group_by_unit(
    rows: DataFrame,
    outcome_col: str,
    unit: str,
    cell_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Collect observations into one row per ``unit`` within each panel identified by ``keys``."""
    observation = struct(
        *cell_cols, xxhash64(*cell_cols).alias("cell"), col(outcome_col).alias("y")
    )
    units = rows.groupBy(*keys, unit).agg(
        collect_list(observation).alias("observations")
    )
    return units.select(*keys, col(unit).cast("string").alias("unit"), "observations")


def summarize_cells(
    units: DataFrame, cell_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    return (
        units.select(*keys, "unit", inline("observations"))
        .groupBy(*keys, "cell", *cell_cols)
        .agg(
            count("*").alias("n"),
            avg("y").alias("mean"),
            var_pop("y").alias("variance"),
            F.min("y").alias("least"),
            F.max("y").alias("greatest"),
            F.min("unit").alias("first_unit"),
            F.max("unit").alias("last_unit"),
        )
    )


class AggregationPass(NamedTuple):
    """A function mapping each :func:`group_by_unit` batch to partial sums, and their shapes."""

    summands: Callable[[pa.RecordBatch], list[np.ndarray]]
    shapes: list[tuple[int, ...]]


class PanelEstimator:
    """Driver-side estimation for one panel, given its :func:`summarize_cells` rows sorted by cell.

    Computes the moments, pools collinear units, recomputes the moments if any were pooled, then
    solves for the coefficients and computes their standard errors.
    """

    def __init__(self, cells: pd.DataFrame, models: Sequence[ModelSpec]):
        self._cells, self._models = cells, models
        self._layouts = [self._layout(model) for model in models]
        self._solutions: list[_Solution] = []

    def run(
        self, aggregate: Callable[[AggregationPass], Sequence[np.ndarray]]
    ) -> list[FitResult]:
        """Fit all models, calling ``aggregate`` to execute each pass over the panel."""
        moments = aggregate(self.moment_pass())
        if self.pool_dependent_units(moments):
            moments = aggregate(self.moment_pass())
        self.solve(moments)
        return self.fits(aggregate(self.error_pass()))

    def moment_pass(self) -> AggregationPass:
        """Build the pass that computes each model's Gram matrix, with the outcome column last."""
        layouts = self._layouts

        def compute_gram_matrices(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [
                values.T @ values
                for values, *_ in (layout.rows(batch) for layout in layouts)
            ]

        return AggregationPass(
            compute_gram_matrices, [(len(layout.terms) + 1,) * 2 for layout in layouts]
        )

    def pool_dependent_units(self, moments: Sequence[np.ndarray]) -> bool:
        """Pool units with collinear dummies into the baseline; return whether any were pooled."""
        old_layouts = self._layouts
        self._layouts = [
            self._pooled(layout, gram) if model.unit_effects == "last" else layout
            for model, layout, gram in zip(self._models, old_layouts, moments)
        ]
        return any(
            new.pooled != old.pooled for new, old in zip(self._layouts, old_layouts)
        )

    def solve(self, moments: Sequence[np.ndarray]) -> None:
        self._solutions = list(map(self._solve, self._layouts, moments))

    def error_pass(self) -> AggregationPass:
        solutions = self._solutions
        return AggregationPass(
            lambda batch: [
                partial for solution in solutions for partial in solution.errors(batch)
            ],
            [
                shape
                for solution in solutions
                for shape in ((3,), (4, len(solution.estimates)))
            ],
        )

    def fits(self, errors: Sequence[np.ndarray]) -> list[FitResult]:
        return list(
            map(self._report, self._models, self._solutions, errors[::2], errors[1::2])
        )

    def _layout(self, model: ModelSpec) -> _ModelLayout:
        design = model.design.sort_index().astype(float)
        cells = self._cells.loc[design.index]
        layout = _ModelLayout(
            cells["cell"].to_numpy(),
            design.to_numpy(),
            np.arange(design.shape[1]),
            absorbs=model.unit_effects != "none",
        )
        if model.unit_effects != "last":
            return layout
        gram = layout.design.T @ (layout.design * cells[["n"]].to_numpy())
        layout = layout.with_columns(independent_columns(gram, gram.diagonal()))
        return replace(layout, pooled=(cells["first_unit"].min(),))

    def _sample(self, layout: _ModelLayout) -> pd.DataFrame:
        return self._cells[self._cells["cell"].isin(layout.cells)]

    def _independent(self, layout: _ModelLayout, gram: np.ndarray) -> np.ndarray:
        scale = self._sample(layout)["n"].to_numpy() @ layout.design**2
        return independent_columns(gram[:-1, :-1], scale)

    def _pooled(self, layout: _ModelLayout, gram: np.ndarray) -> _ModelLayout:
        """Drop the unit dummies that are collinear with earlier columns.

        For each linear combination of terms that is constant within every unit, drop the dummy of
        the last unit for which it is nonzero. This pools that unit with the baseline.
        """
        basis = self._independent(layout, gram)
        collinear = np.setdiff1d(np.arange(len(layout.terms)), basis)
        weights = np.linalg.solve(
            gram[np.ix_(basis, basis)], gram[np.ix_(basis, collinear)]
        )
        unit_constants = layout.design[:, collinear] - layout.design[:, basis] @ weights
        last_unit = self._sample(layout)["last_unit"].to_numpy()
        desc_order = np.argsort(last_unit)[::-1]
        cell_gram = unit_constants[desc_order] @ unit_constants[desc_order].T
        pooled_idx = desc_order[independent_columns(cell_gram, np.ones(len(cell_gram)))]
        return replace(layout, pooled=(*layout.pooled, *last_unit[pooled_idx]))

    def _solve(self, layout: _ModelLayout, gram: np.ndarray) -> _Solution:
        basis = self._independent(layout, gram)
        inverse = np.linalg.inv(gram[np.ix_(basis, basis)])
        estimates = inverse @ gram[basis, -1]
        tol = _NOISE_TOLERANCE * self._sample(layout)[["least", "greatest"]].abs().max(
            axis=None
        )
        estimates[np.abs(estimates) <= tol] = 0.0
        return _Solution(layout.with_columns(basis), estimates, inverse, tol)

    def _report(
        self,
        model: ModelSpec,
        solution: _Solution,
        totals: np.ndarray,
        robust_vars: np.ndarray,
    ) -> FitResult:
        cells = self._sample(solution.layout)
        n, (rss, n_units, n_absorbed) = int(cells["n"].sum()), totals
        dof = n - len(solution.estimates) - int(n_absorbed)

        terms = pd.DataFrame(np.nan, index=model.design.columns, columns=STATISTICS)
        terms.iloc[solution.layout.terms, 0] = solution.estimates
        hc0, hc2, hc3, cluster_var = robust_vars
        if dof:
            classical = solution.inverse.diagonal() * rss / dof
            variances = np.column_stack([classical, hc0, hc0 * n / dof, hc2, hc3])
            terms.iloc[solution.layout.terms, 1:] = np.sqrt(variances)
        cluster_se = pd.Series(np.nan, terms.index)
        if dof and n_units > 1:
            cluster_se.iloc[solution.layout.terms] = np.sqrt(
                cluster_var * n_units / (n_units - 1)
            )

        r2 = np.nan
        if cells["least"].min() < cells["greatest"].max():
            squared_deviation = (
                cells["mean"] - np.average(cells["mean"], weights=cells["n"])
            ) ** 2
            r2 = 1 - rss / (cells["n"] @ (cells["variance"] + squared_deviation))
        return FitResult(terms, cluster_se, n, int(n_units), dof, float(r2))


class _DemeanedBatch(NamedTuple):
    """A batch's unit-demeaned regressors and outcome, with the leverage due to fixed effects."""

    values: np.ndarray
    leverage: np.ndarray
    unit_starts: np.ndarray
    n_absorbed: int


@dataclass(frozen=True)
class _ModelLayout:
    """Executor-side model definition. ``pooled`` units share the intercept and are not absorbed."""

    cells: np.ndarray
    design: np.ndarray
    terms: np.ndarray
    absorbs: bool
    pooled: tuple[str, ...] = ()

    def with_columns(self, indices: np.ndarray) -> _ModelLayout:
        return replace(self, design=self.design[:, indices], terms=self.terms[indices])

    def rows(self, batch: pa.RecordBatch) -> _DemeanedBatch:
        unit, observations = unnest(batch["observations"])
        cell_ids = observations.field("cell").to_numpy()
        in_sample = np.isin(cell_ids, self.cells)
        regressors = self.design[np.searchsorted(self.cells, cell_ids[in_sample])]
        values = np.column_stack(
            [regressors, observations.field("y").to_numpy()[in_sample]]
        )

        unit_idx, starts, sizes = np.unique(
            unit[in_sample], return_index=True, return_counts=True
        )
        is_pooled = pc.is_in(batch["unit"], pa.array(self.pooled, pa.string()))
        is_absorbed = ~is_pooled.to_numpy(zero_copy_only=False)[unit_idx] & self.absorbs
        weights = is_absorbed / sizes
        values -= np.repeat(
            np.add.reduceat(values, starts) * weights[:, None], sizes, axis=0
        )
        return _DemeanedBatch(
            values, np.repeat(weights, sizes), starts, is_absorbed.sum()
        )


@dataclass(frozen=True)
class _Solution:
    layout: _ModelLayout
    estimates: np.ndarray
    inverse: np.ndarray
    noise: float

    def errors(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's residual sum of squares, unit counts and partial robust variances."""
        values, leverage, unit_starts, n_absorbed = self.layout.rows(batch)
        regressors = values[:, :-1]
        outcome = values[:, -1]
        residual = outcome - regressors @ self.estimates
        influence = regressors @ self.inverse
        leverage = leverage + (influence * regressors).sum(axis=1)
        mask = (leverage < _FULL_LEVERAGE) & (np.abs(residual) > self.noise)
        residual_sq = residual[mask] ** 2
        one_minus_h = 1 - leverage[mask]
        weights = np.stack(
            [residual_sq, residual_sq / one_minus_h, residual_sq / one_minus_h**2]
        )
        unit_scores = np.add.reduceat(
            influence * (residual * mask)[:, None], unit_starts
        )
        variances = np.vstack(
            [weights @ influence[mask] ** 2, (unit_scores**2).sum(axis=0)]
        )
        return np.array([residual_sq.sum(), len(unit_starts), n_absorbed]), variances
