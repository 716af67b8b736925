"""Per-group panel regressions that scale to any number of groups and units per group.

No group data is collected to the driver. A small group (a few blocks of units) is shuffled once to
a single task, which runs every aggregation pass. A larger group's blocks are distributed across
tasks, and its small state (cell summaries and sums from previous passes) is replicated to each
block for the next pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from seaquilt.operators.evaluation import broadcast_if_small, spread
from seaquilt.operators.moments import unflatten
from seaquilt.operators.regression import (
    PanelEstimator,
    FitResult,
    ModelSpec,
    AggregationPass,
    summarize_cells,
    group_by_unit,
)
from seaquilt.session import materialize

UNITS_PER_BLOCK = 2048
ROWS_PER_SMALL_GROUP = 1 << 20

_PASSES = ("moments", "pooled_moments", "errors")
_RESULT = pa.schema(
    [
        ("model", pa.int32()),
        *((name, pa.float64()) for name in ("estimate", "robust_se", "r2")),
        *((name, pa.int64()) for name in ("n", "n_units")),
    ]
)
_PART = pa.schema([("part", pa.list_(pa.float64()))])


def fit_groups(
    rows: DataFrame,
    keys: Sequence[str],
    outcome: str,
    unit: str,
    cell_cols: Sequence[str],
    make_models: Callable[[pd.DataFrame], Sequence[ModelSpec]],
    term: str,
) -> DataFrame:
    """Return a term's estimate, HC2 standard error and fit statistics per group and ``model``.

    Results match running :class:`~seaquilt.operators.regression.Panel` on each group separately,
    with null for undefined values. Models are numbered from 1. ``make_models`` receives the
    group's cells and runs on the executors.
    """
    keys, cell_cols = list(keys), list(cell_cols)
    rows = rows.select(*keys, unit, *cell_cols, outcome).dropna(subset=keys)
    group_sizes = materialize(rows.groupBy(*keys).count())
    n_rows, max_group_size = group_sizes.agg(F.sum("count"), F.max("count")).first()
    fit_args = keys, outcome, unit, cell_cols, make_models, term
    if (max_group_size or 0) <= ROWS_PER_SMALL_GROUP:
        return _fit_small_groups(spread(rows, *keys, n_rows=n_rows or 0), *fit_args)
    large_keys = broadcast_if_small(
        group_sizes.where(col("count") > ROWS_PER_SMALL_GROUP).select(*keys)
    )
    small_groups = spread(rows.join(large_keys, keys, "anti"), *keys, n_rows=n_rows)
    return _fit_small_groups(small_groups, *fit_args).union(
        _fit_large_groups(rows.join(large_keys, keys, "semi"), *fit_args)
    )


def _fit_small_groups(
    rows: DataFrame,
    keys: list[str],
    outcome: str,
    unit: str,
    cell_cols: list[str],
    make_models: Callable[[pd.DataFrame], Sequence[ModelSpec]],
    term: str,
) -> DataFrame:
    """Run all passes for each group in one task. ``rows`` must be partitioned by ``keys``."""

    def fit_group(units: pa.Table, cells: pa.Table) -> pa.Table:
        cells_pdf = cells.drop_columns(keys).sort_by("cell").to_pandas()
        estimator = PanelEstimator(cells_pdf, make_models(cells_pdf[cell_cols]))
        blocks = units.combine_chunks().to_batches(units_per_block)

        def run_pass(agg_pass: AggregationPass) -> list[np.ndarray]:
            return [
                sum(partial_sums)
                for partial_sums in zip(*map(agg_pass.summands, blocks))
            ]

        return _report(cells.select(keys), estimator.run(run_pass), term)

    units_per_block = UNITS_PER_BLOCK
    units = group_by_unit(rows, outcome, unit, cell_cols, keys)
    cogroup_inputs = units, summarize_cells(units, cell_cols, keys)
    units, cells = (df.toDF(*df.columns).groupBy(*keys) for df in cogroup_inputs)
    return units.cogroup(cells).applyInArrow(
        fit_group, _schema_with_keys(rows, keys, _RESULT)
    )


def _fit_large_groups(
    rows: DataFrame,
    keys: list[str],
    outcome: str,
    unit: str,
    cell_cols: list[str],
    make_models: Callable[[pd.DataFrame], Sequence[ModelSpec]],
    term: str,
) -> DataFrame:
    """Fit groups with one shuffle per pass, distributing each group's blocks across tasks."""
    units = materialize(group_by_unit(rows, outcome, unit, cell_cols, keys))
    n_blocks = ceil(count("*") / UNITS_PER_BLOCK).alias("n_blocks")
    block_counts = broadcast_if_small(units.groupBy(*keys).agg(n_blocks))
    blocks = units.join(block_counts, keys).withColumn(
        "block", pmod(xxhash64("unit"), "n_blocks")
    )
    cell_summary = summarize_cells(units, cell_cols, keys)
    cells = sort_array(collect_list(struct(*cell_summary.drop(*keys).columns))).alias(
        "cells"
    )
    states = materialize(
        cell_summary.groupBy(*keys).agg(cells).join(block_counts, keys)
    )

    def restore_estimator(state: pa.Table) -> tuple[PanelEstimator, AggregationPass]:
        """Rebuild a group's estimator from its stored sums and return it with the next pass."""
        cells_pdf = pa.Table.from_struct_array(state["cells"][0].values).to_pandas()
        estimator = PanelEstimator(cells_pdf, make_models(cells_pdf[cell_cols]))
        if "moments" in state.column_names:
            estimator.pool_dependent_units(
                _unpack_sums(state, "moments", estimator.moment_pass())
            )
        if "pooled_moments" not in state.column_names:
            return estimator, estimator.moment_pass()
        estimator.solve(_unpack_sums(state, "pooled_moments", estimator.moment_pass()))
        return estimator, estimator.error_pass()

    def aggregate_block(block: pa.Table, state: pa.Table) -> pa.Table:
        _, agg_pass = restore_estimator(state)
        if len(block):
            partial_sums = agg_pass.summands(block.combine_chunks().to_batches()[0])
        else:
            partial_sums = list(map(np.zeros, agg_pass.shapes))
        return state.select(keys).append_column(
            "part", [[np.concatenate(partial_sums, axis=None)]]
        )

    def finalize_group(state: pa.Table) -> pa.Table:
        estimator, last_pass = restore_estimator(state)
        fits = estimator.fits(_unpack_sums(state, "errors", last_pass))
        return _report(state.select(keys), fits, term)

    def group_by_block(df: DataFrame) -> GroupedData:
        """Group by key and block, re-aliasing columns because both cogroup sides share lineage."""
        return spread(df.toDF(*df.columns), *keys, "block").groupBy(*keys, "block")

    elementwise_sum = expr("""aggregate(collect_list(part), array(0D),
            (total, part) -> zip_with(total, part, (a, b) -> zeroifnull(a) + b))""")
    for name in _PASSES:
        replicated_states = states.withColumn(
            "block", explode(sequence(lit(0), col("n_blocks") - 1))
        )
        cogrouped = group_by_block(blocks).cogroup(group_by_block(replicated_states))
        partial_sums = cogrouped.applyInArrow(
            aggregate_block, _schema_with_keys(rows, keys, _PART)
        )
        states = materialize(
            states.join(
                partial_sums.groupBy(*keys).agg(elementwise_sum.alias(name)), keys
            )
        )
    return (
        spread(states, *keys)
        .groupBy(*keys)
        .applyInArrow(finalize_group, _schema_with_keys(rows, keys, _RESULT))
    )


def _schema_with_keys(
    rows: DataFrame, keys: Sequence[str], columns: pa.Schema
) -> StructType:
    return StructType([*rows.select(*keys).schema, *from_arrow_schema(columns)])


def _report(key_table: pa.Table, fits: Sequence[FitResult], term: str) -> pa.Table:
    records = [
        (
            model_no,
            *fit.terms.loc[term, ["estimate", "se_hc2"]],
            fit.r2,
            fit.n,
            fit.n_units,
        )
        for model_no, fit in enumerate(fits, start=1)
    ]
    result = key_table.take([0] * len(records))
    for field, values in zip(_RESULT, zip(*records)):
        result = result.append_column(
            field, pa.array(values, field.type, from_pandas=True)
        )
    return result


def _unpack_sums(
    state: pa.Table, name: str, completed_pass: AggregationPass
) -> list[np.ndarray]:
    return unflatten(state[name][0].values.to_numpy(), completed_pass.shapes)
