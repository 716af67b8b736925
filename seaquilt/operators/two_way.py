"""Least squares with two high-cardinality fixed effects: units (any number) and places.

Unit effects are absorbed exactly. The place effects then solve a linear system that is never
materialized, because a single unit adds an entry for every pair of places it visits. The conjugate
gradient method needs only matrix-vector products, each of which is one pass over the visits table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    struct,
)

from seaquilt.kernels.arrays import unnest
from seaquilt.operators.moments import independent_columns, sum_arrays
from seaquilt.session import materialize

MAX_PLACES = 100_000

_MAX_GROUPS = 1024
_MAX_GROUP_VISITS = 1_000_000
_PLACES_PER_BLOCK = 4096
_RIDGE = 1e-7


class ConvergenceError(RuntimeError):
    """The place effects did not converge within the maximum number of passes."""


@dataclass(frozen=True)
class TwoWayFit:
    """Fit result. An estimate is None if its term is collinear with effects and earlier terms."""

    estimates: dict[str, float | None]
    n: int
    n_units: int
    n_places: int


def fit_two_way(
    rows: DataFrame,
    outcome: str,
    terms: Sequence[str],
    unit: str,
    place: str,
    tolerance: float = 1e-7,
    max_passes: int = 200,
) -> TwoWayFit:
    """Regress ``outcome`` on ``terms`` with fixed effects for ``unit`` and integer ``place``.

    ``tolerance`` is the relative residual at which the place effects are considered converged.
    """
    variables = [*terms, outcome]
    units = materialize(_aggregate_visits_by_unit(rows, variables, unit, place))
    n, n_units, gram, scale = _within_unit_moments(units, len(variables))
    if not n:
        return TwoWayFit(dict.fromkeys(terms), 0, 0, 0)

    place_stats = _PlaceStats.of(units, len(variables))
    effects, residual = _conjugate_gradients(
        lambda directions: _apply_normal_matrix(units, place_stats.ids, directions),
        _build_coarse_preconditioner(units, place_stats),
        place_stats.sums,
        tolerance**2 * scale,
        max_passes,
    )
    # The residual correction makes the estimates' error quadratic in the place effects' error.
    gram -= place_stats.sums.T @ effects + effects.T @ residual
    independent = independent_columns(gram[:-1, :-1], scale)
    coefs = np.linalg.solve(
        gram[np.ix_(independent, independent)], gram[independent, -1]
    )
    estimates = dict.fromkeys(terms) | {
        terms[i]: float(coef) for i, coef in zip(independent, coefs)
    }
    return TwoWayFit(estimates, n, n_units, len(place_stats.ids))


def _aggregate_visits_by_unit(
    rows: DataFrame, variables: Sequence[str], unit: str, place: str
) -> DataFrame:
    """Aggregate to one row per unit, with its sums and one ``visits`` entry per visited place."""
    values = [col(name).cast("double") for name in variables]
    sums = {"n": lit(1)} | {f"sum_{i}": value for i, value in enumerate(values)}
    pairs = product(enumerate(values), repeat=2)
    totals = sums | {f"product_{i}_{j}": a * b for (i, a), (j, b) in pairs}
    visits = rows.groupBy(unit, col(place).cast("long").alias("place")).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    return visits.groupBy(unit).agg(
        *(F.sum(name).alias(name) for name in totals),
        F.max(struct("n", "place")).place.alias("home"),
        collect_list(struct("place", *sums)).alias("visits"),
    )


def _within_unit_moments(
    units: DataFrame, n_vars: int
) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Return the row count, unit count, unit-demeaned Gram matrix and raw sums of squares."""
    pairs = list(product(range(n_vars), repeat=2))
    gram_sql = ", ".join(
        f"sum(product_{i}_{j} - sum_{i} * sum_{j} / n)" for i, j in pairs
    )
    squares_sql = ", ".join(f"sum(product_{i}_{i})" for i in range(n_vars))
    totals = units.selectExpr(
        "sum(n)", "count(*)", f"array({gram_sql})", f"array({squares_sql})"
    )
    n, n_units, gram, scale = totals.first()
    return (
        n,
        n_units,
        np.array(gram, float).reshape(n_vars, n_vars),
        np.array(scale, float),
    )


@dataclass(frozen=True)
class _PlaceStats:
    """Per-place observation counts, resident counts and sums of the unit-demeaned variables.

    A unit is a resident of its ``home``, the place where it has the most observations.
    """

    ids: np.ndarray
    sizes: np.ndarray
    residents: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, units: DataFrame, n_vars: int) -> _PlaceStats:
        sums = [
            expr(f"sum(visit.sum_{i} - visit.n * sum_{i} / n)") for i in range(n_vars)
        ]
        table = (
            units.withColumn("visit", explode("visits"))
            .groupBy("visit.place")
            .agg(F.sum("visit.n"), count_if(col("visit.place") == col("home")), *sums)
            .orderBy("place")
            .limit(MAX_PLACES + 1)
            .toArrow()
        )
        if table.num_rows > MAX_PLACES:
            raise ValueError(f"there are more than {MAX_PLACES} places")
        ids, sizes, residents, *sum_columns = (
            column.to_numpy() for column in table.columns
        )
        return cls(ids, sizes, residents, np.column_stack(sum_columns))


def _apply_normal_matrix(
    units: DataFrame, ids: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Apply the normal matrix by summing unit-demeaned effects over each place's observations."""

    def compute_partial_sums(batch: pa.RecordBatch) -> list[np.ndarray]:
        unit_idx, place_ids = unnest(batch["place"])
        place_idx = np.searchsorted(ids, place_ids.to_numpy())
        weight = batch["n"].flatten().to_numpy()[:, None]
        unit_sizes = _sum_by(unit_idx, weight, batch.num_rows)
        unit_means = (
            _sum_by(unit_idx, weight * effects[place_idx], batch.num_rows) / unit_sizes
        )
        return [
            _sum_by(
                place_idx,
                weight * (effects[place_idx] - unit_means[unit_idx]),
                len(ids),
            )
        ]

    return sum_arrays(
        units.select("visits.place", "visits.n"), compute_partial_sums, [effects.shape]
    )[0]


def _group_visits(units: DataFrame, place_stats: _PlaceStats) -> tuple[pa.Table, int]:
    """Return the observation counts by unit group and place, and the number of groups.

    Units are bucketed by ranges of ``home``. Groups are merged pairwise until the result fits
    within ``_MAX_GROUP_VISITS`` rows, which a single group always does.
    """
    home_ids = place_stats.ids[place_stats.residents > 0]
    n_groups = min(len(home_ids), _MAX_GROUPS)
    lookup = pa.table(
        {
            "home": home_ids,
            "group": np.arange(len(home_ids)) * n_groups // len(home_ids),
        }
    )
    groups = broadcast(units.sparkSession.createDataFrame(lookup))
    visits = units.join(groups, "home").select("group", inline("visits"))
    while True:
        visits = materialize(
            visits.groupBy("group", "place").agg(F.sum("n").alias("n"))
        )
        if n_groups == 1 or visits.count() <= _MAX_GROUP_VISITS:
            return visits.toArrow(), n_groups
        visits = visits.withColumn("group", shiftright("group", 1))
        n_groups = (n_groups + 1) // 2


def _build_coarse_preconditioner(
    units: DataFrame, place_stats: _PlaceStats
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a preconditioner from a coarse problem that treats each group of units as one unit.

    Its size is bounded. It reduces the passes about tenfold and does not affect the solution.
    """
    table, n_groups = _group_visits(units, place_stats)
    group = table["group"].to_numpy()
    weight = table["n"].to_numpy()[:, None]
    place = np.searchsorted(place_stats.ids, table["place"].to_numpy())
    sizes = place_stats.sizes[:, None]

    system = np.diag(_sum_by(group, weight, n_groups)[:, 0] * (1 + _RIDGE) + _RIDGE)
    for start in range(0, len(sizes), _PLACES_PER_BLOCK):
        mask = (start <= place) & (place < start + _PLACES_PER_BLOCK)
        block = np.zeros((_PLACES_PER_BLOCK, n_groups))
        block[place[mask] - start, group[mask]] = (
            weight[mask] / np.sqrt(sizes[place[mask]])
        )[:, 0]
        system -= block.T @ block
    inverse = np.linalg.inv(system)

    def solve(residual: np.ndarray) -> np.ndarray:
        group_effects = inverse @ _sum_by(
            group, weight * (residual / sizes)[place], n_groups
        )
        return (
            residual + _sum_by(place, weight * group_effects[group], len(sizes))
        ) / sizes

    return solve


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    thresholds: np.ndarray,
    max_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for each column of ``rhs`` and return the solution and residual.

    Each column has its own convergence threshold on the squared error.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = np.zeros_like(rhs)
    prev_error = np.ones(rhs.shape[1])
    for iteration in range(max_passes + 1):
        preconditioned = precondition(residual)
        error = (residual * preconditioned).sum(axis=0)
        active = error > thresholds
        if not active.any():
            return solution, residual
        if iteration < max_passes:
            direction = (
                preconditioned + direction * error / np.where(active, prev_error, 1)
            ) * active
            matrix_product = matvec(direction)
            step = error / np.where(
                active, (direction * matrix_product).sum(axis=0), np.inf
            )
            solution += step * direction
            residual -= step * matrix_product
            prev_error = error
    raise ConvergenceError(f"place effects did not converge in {max_passes} passes")


def _sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack([np.bincount(index, column, size) for column in values.T])
