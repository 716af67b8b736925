"""Query execution helpers: optimizer barriers, repartitioning, broadcast hints and salted joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from seaquilt.session import materialize

BROADCAST_SETTING = "spark.seaquilt.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
ROWS_PER_BLOCK = 256
ROWS_PER_TASK = 1 << 20

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def with_columns_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Catalyst would otherwise inline their expressions into each filter that reads them. A generator
    blocks this, and one that yields a single row stays inside whole-stage code generation.
    """
    computed = frame.select(
        "*", *(column.alias(name) for name, column in columns.items())
    )
    return computed.select(*frame.columns, inline(array(struct(*columns))))


def pushdown_barrier(column: Column) -> Column:
    """Return the same value, but block predicate pushdown through the ``select`` that computes it.

    Catalyst treats the partition ID as nondeterministic. Unlike with :func:`with_columns_once`,
    the other columns of that ``select`` are pruned if unused, and skipped for filtered-out rows.
    """
    return when(spark_partition_id() >= 0, column)


def spread(frame: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Repartition across all cores, for rows that are expensive to process relative to their size.

    A cluster that is still scaling up has few cores, so an explicit shuffle partition setting is
    also a lower bound. Given a total of ``n_rows``, there is at least one partition for every
    ``ROWS_PER_TASK`` rows.
    """
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    min_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    return frame.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions, min_partitions),
        *keys,
    )


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, *keys: str
) -> PandasCogroupedOps:
    """Repartition both sides by key with :func:`spread` and cogroup them. They may share lineage."""
    left, right = (spread(side.toDF(*side.columns), *keys) for side in (left, right))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def broadcast_if_small(frame: DataFrame, nested_bytes: Column | int = 0) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint only if it is small enough.

    Spark's own size estimate is unreliable after an explode. Measuring up front avoids an
    unnecessary shuffle of the large side. Above ``spark.seaquilt.broadcastBytes`` this falls back
    to a sort-merge join, where adaptive query execution (AQE) splits skewed keys. AQE cannot do so
    if an aggregation feeds the join directly, so also use this when joining aggregates back to
    their source rows.

    ``nested_bytes`` is the per-row size of array and struct columns.
    """
    materialized, is_small = materialize_and_check_size(frame, nested_bytes)
    return materialized.hint("broadcast" if is_small else "merge")


def materialize_and_check_size(
    frame: DataFrame, nested_bytes: Column | int = 0
) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is within the broadcast threshold.

    An ``Observation`` would avoid the second job, but using one leaves a Spark 4.1 session unable
    to send fitted ML models to its tasks.
    """
    string_cols = (name for name, dtype in frame.dtypes if dtype == "string")
    string_bytes = sum(zeroifnull(octet_length(name)) for name in string_cols)
    row_bytes = (
        _BYTES_PER_ROW
        + _BYTES_PER_FIELD * len(frame.columns)
        + string_bytes
        + nested_bytes
    )
    materialized = materialize(frame)
    threshold = int(
        frame.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    total_bytes = materialized.agg(F.sum(lit(row_bytes).cast("long"))).first()[0] or 0
    return materialized, total_bytes <= threshold


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a salted inner join, for keys that can have many rows on both sides.

    AQE detects skew from input size, so it misses many-to-many joins where only the output is
    large.
    """
    salted_left, salted_right = salt_join_inputs(left, right, keys)
    return salted_left.join(salted_right, [*keys, "_salt"]).drop("_salt")


def salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_block: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides of a join, for use as an extra join key.

    For each hot key, right rows are hashed into blocks and left rows are replicated to every block.
    """
    keys, rows_per_block = list(keys), rows_per_block or ROWS_PER_BLOCK
    block_counts = right.groupBy(*keys).agg(
        ceil(count("*") / rows_per_block).alias("_blocks")
    )
    hot_keys = broadcast_if_small(block_counts.where("_blocks > 1"))
    n_blocks = coalesce("_blocks", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, keys, "left").select(
            *side.columns, salt.alias("_salt")
        )

    salted_left = add_salt(left, explode(sequence(lit(0), n_blocks - 1)))
    return salted_left, add_salt(right, pmod(xxhash64(*right.columns), n_blocks))
