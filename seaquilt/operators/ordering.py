"""Row numbers, running totals and exact quantiles without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    expr,
    floor,
    lit,
    spark_partition_id,
    when,
)

from seaquilt.session import materialize


def total_before(
    df: DataFrame, order_by: Sequence[str], count: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column ``count``, ordered by ``order_by``.

    Rows are range-partitioned and summed in parallel. Only one total per partition is collected.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = dict(partitioned.groupBy("_range").agg(F.sum(count)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col, offset + F.sum(count).over(window) - count
    ).drop("_range")


def slice_rows(
    df: DataFrame, order_by: Sequence[str], first: int, last: int
) -> DataFrame:
    """Return rows ``first`` to ``last`` (inclusive) in sort order, with a one-based ``position``."""
    head = total_before(df.orderBy(*order_by).limit(last), order_by, lit(1), "position")
    return head.withColumn("position", (col("position") + 1).cast("int")).filter(
        col("position") >= first
    )


def exact_quantiles(
    value_counts: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles per ``group``, interpolating at position ``p * (n - 1)``.

    ``value_counts`` holds the ``count`` of each ``value`` in each non-null ``group``.
    Spark's ``percentile`` would gather all values of a group in one task.
    """
    ranked = total_before(value_counts, ["group", "value"], col("count"), "before")
    group_ranges = ranked.groupBy("group").agg(
        F.min("before").alias("start"), F.sum("count").alias("n")
    )

    def value_at(position: Column) -> Column:
        return F.max(when(col("before") - col("start") <= position, col("value")))

    def interpolate_quantile(p: float) -> Column:
        position = (col("n") - 1) * p
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (position - floor(position)) * (upper - lower)

    quantile_cols = [
        interpolate_quantile(p).alias(name) for name, p in quantiles.items()
    ]
    return (
        ranked.join(group_ranges, "group")
        .groupBy("group", "n")
        .agg(*quantile_cols)
        .drop("n")
    )


def with_weighted_median(
    df: DataFrame, keys: Sequence[str], value: Column, weight_col: str, output_col: str
) -> DataFrame:
    """Add each key's weighted median: the smallest value whose cumulative weight reaches 50%.

    Each key is sorted in a single task, so pre-aggregate to bound the number of rows per key.
    """
    window = Window.partitionBy(*keys)
    reaches_half = 2 * F.sum(weight_col).over(window.orderBy("_value")) >= F.sum(
        weight_col
    ).over(window)
    flagged = df.withColumn("_value", value).withColumn("_reached", reaches_half)
    median = F.min(when(col("_reached"), col("_value"))).over(window)
    return flagged.withColumn(output_col, median).drop("_value", "_reached")


def sessionize_spans(
    spans: DataFrame, key: str, max_gap_days: int, output_col: str
) -> DataFrame:
    """Number each key's sessions from 1, starting a new one when a gap exceeds ``max_gap_days``.

    Spans have ``start_date`` and ``end_date``, and may overlap. Pre-aggregate to daily granularity
    so that the date range bounds the row count of hot keys.
    """
    window = Window.partitionBy(key).orderBy("start_date", "end_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(
        datediff("start_date", prev_max_end) <= max_gap_days, 0
    ).otherwise(1)
    session_no = F.sum("_opens").over(window).cast("int")
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn(output_col, session_no)
        .drop("_opens")
    )
