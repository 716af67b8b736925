"""Fixed-size array aggregation over DataFrames, and linear algebra helpers for estimators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A column is collinear if earlier columns leave at most this fraction of its sum of squares
# unexplained.
COLLINEARITY_TOLERANCE = 1e-10
_ROWS_PER_SLICE = 1024


def sum_arrays(
    df: DataFrame,
    compute_summands: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    shapes: Sequence[tuple[int, ...]],
) -> list[np.ndarray]:
    """Sum the arrays of the given shapes that ``compute_summands`` returns for each record batch.

    Per-task partial sums are merged in a shuffle, so only the final arrays are collected.
    """
    sizes = [math.prod(shape) for shape in shapes]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
                summands = compute_summands(batch.slice(start, _ROWS_PER_SLICE))
                total += np.concatenate([np.ravel(summand) for summand in summands])
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            [nonzero_indices, total[nonzero_indices]], names=["position", "value"]
        )

    partial_sums = df.mapInArrow(sum_partition, "position long, value double")
    final_sums = (
        partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(sum(sizes))
    total[final_sums["position"].to_numpy()] = final_sums["value"].to_numpy()
    return unflatten(total, shapes)


def unflatten(
    values: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split a flat array into consecutive arrays of the given shapes."""
    parts = np.split(values, np.cumsum([math.prod(shape) for shape in shapes]))
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def independent_columns(gram: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Return the indices of columns that are linearly independent of the preceding columns.

    ``gram`` is their Gram matrix, and ``scale`` holds each column's reference sum of squares.
    """
    residual, independent = gram.astype(float), []
    for column in range(len(gram)):
        if residual[column, column] > COLLINEARITY_TOLERANCE * scale[column]:
            independent.append(column)
            residual -= (
                np.outer(residual[column], residual[column]) / residual[column, column]
            )
    return np.array(independent, dtype=int)


def t_test_p_value(estimate: float, standard_error: float, dof: int) -> float:
    """Return the two-sided p-value of a coefficient, or NaN if the test is undefined."""
    if dof < 1 or not standard_error >= 0 or estimate == standard_error == 0:
        return math.nan
    # Substituting t = sqrt(dof) tan(angle) turns Student's t density into a power of cos(angle).
    sqrt_dof = math.sqrt(dof)
    upper_limit = min(
        math.atan2(abs(estimate), standard_error * sqrt_dof), 12 / sqrt_dof
    )
    nodes, weights = np.polynomial.legendre.leggauss(48)
    integral = (
        upper_limit / 2 * weights @ np.cos(upper_limit * (nodes + 1) / 2) ** (dof - 1)
    )
    gamma_ratio = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    return max(0.0, 1 - 2 * gamma_ratio * float(integral) / math.sqrt(math.pi))
