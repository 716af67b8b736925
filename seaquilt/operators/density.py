"""Exact Gaussian kernel density estimation (KDE) for large groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    nullifzero,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.operators.ordering import exact_quantiles
from seaquilt.session import materialize

# Densities below this threshold are reported as 0.
DENSITY_FLOOR = 1e-12
# Kernels are truncated below this value, which is too small to affect any reported density.
_KERNEL_CUTOFF = 1e-24


def kernel_density(
    df: DataFrame,
    group_cols: Sequence[str],
    same_axis: Sequence[str] = (),
    n_points: int = 512,
) -> DataFrame:
    """Estimate the ``density`` of ``value`` per group on an evenly spaced grid ``x``.

    Groups with equal ``same_axis`` columns share a grid spanning their combined value range. The
    returned ``bandwidth`` follows Silverman's (1986) rule of thumb. Groups with zero variance
    produce no rows. Null is treated as a regular group key.
    """
    value_counts = materialize(
        df.filter("value IS NOT NULL")
        .groupBy(struct(*group_cols).alias("group"), "value")
        .count()
    )
    kde_params = materialize(_compute_kde_parameters(value_counts, same_axis, n_points))

    value = col("value")
    bandwidth = col("bandwidth")
    step = col("step")
    x = col("origin") + col("point_no") * step
    cutoff_radius = bandwidth * sqrt(2 * log1p(1 / (_KERNEL_CUTOFF * bandwidth)))
    first_index = greatest(
        floor((value - cutoff_radius - col("origin")) / step), lit(0)
    )
    last_index = least(
        ceil((value + cutoff_radius - col("origin")) / step), lit(n_points - 1)
    )
    scaled_distance = (x - value) / bandwidth
    kernel_sums = (
        value_counts.join(broadcast_if_small(kde_params), "group")
        .withColumn(
            "point_no",
            explode(sequence(first_index.cast("int"), last_index.cast("int"))),
        )
        .groupBy("group", "point_no")
        .agg(
            F.sum(col("count") * exp(-scaled_distance * scaled_distance / 2)).alias(
                "kernels"
            )
        )
    )
    density = col("kernels") / (col("n") * bandwidth * math.sqrt(2 * math.pi))
    return (
        kde_params.withColumn("point_no", explode(sequence(lit(0), lit(n_points - 1))))
        .join(kernel_sums, ["group", "point_no"], "left")
        .select(
            "group.*",
            "point_no",
            x.alias("x"),
            when(density >= DENSITY_FLOOR, density).otherwise(0.0).alias("density"),
            bandwidth,
        )
    )


def _compute_kde_parameters(
    value_counts: DataFrame, same_axis: Sequence[str], n_points: int
) -> DataFrame:
    """Compute ``n``, ``bandwidth``, ``origin`` and ``step`` for groups with nonzero variance."""
    quartiles = exact_quantiles(
        value_counts, {"lower": 0.25, "median": 0.5, "upper": 0.75}
    )
    weight = col("count")
    deviation = col("value") - col("median")
    n = F.sum("count")
    sum_of_squares = (
        F.sum(weight * deviation * deviation) - F.pow(F.sum(weight * deviation), 2) / n
    )
    sd = sqrt(try_divide(sum_of_squares, n - 1))
    robust_sd = nullifzero(F.max(col("upper") - col("lower"))) / 1.34
    bandwidths = (
        value_counts.join(quartiles, "group")
        .groupBy("group")
        .agg(
            n.alias("n"),
            (0.9 * least(sd, robust_sd) * F.pow(n, -0.2)).alias("bandwidth"),
        )
        .filter("bandwidth > 0")
    )
    axis_key = struct(lit(True), *(col("group")[name] for name in same_axis)).alias(
        "axis"
    )
    step = (F.max("value") - F.min("value")) / (n_points - 1)
    grids = value_counts.groupBy(axis_key).agg(
        F.min("value").alias("origin"), step.alias("step")
    )
    return bandwidths.select("*", axis_key).join(grids, "axis").drop("axis")
