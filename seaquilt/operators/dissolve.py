"""Large polygon unions computed by tree aggregation, with one shuffle per level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    when,
    xxhash64,
)

from seaquilt.functions import shapes
from seaquilt.kernels.shapes import FAN_IN
from seaquilt.operators.evaluation import spread
from seaquilt.operators.features import with_region


def dissolve(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the even-odd areas of the features into one valid geometry per key.

    Adds ``n_features``, ``area_km2`` and ``piece_km2``. Each result must fit in a single row. For
    layers that may exceed that limit, see :class:`~seaquilt.operators.tiled_union.TiledUnion`.
    """
    max_group_size = features.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    outline = shapes.even_odd_outline(col("geom.coords"))
    outlines = features.select(*keys, shape_salt(), outline.alias("_outline"))
    merged = merge_outlines(outlines, keys, max_group_size)
    return with_region(merged, col("_outline")).drop("_outline")


def shape_salt() -> Column:
    """Hash the geometry into a deterministic salt, so task retries partition rows identically."""
    return xxhash64("geom.coords").alias("_salt")


def merge_outlines(
    outlines: DataFrame, keys: Sequence[str], max_group_size: int
) -> DataFrame:
    """Union the ``_outline`` values per key, given at most ``max_group_size`` rows per key.

    Rows are bucketed by :func:`shape_salt` into groups of about ``FAN_IN``, and the partial unions
    are merged level by level. Identical shapes share a bucket and are deduplicated before the
    shuffle.
    """
    n_buckets = 1
    while n_buckets * FAN_IN < max_group_size:
        n_buckets *= FAN_IN
    merged = outlines.withColumn("n_features", lit(1))
    needs_union = array_size("_members") > 1
    edges = flatten("_members")
    merged_outline = when(
        needs_union, shapes.union_outline(when(needs_union, edges))
    ).otherwise(edges)
    distinct_outlines = collect_set("_outline").alias("_members")
    while n_buckets:
        if n_buckets == 1 and keys:
            merged = spread(merged, *keys)
        merged = (
            merged.groupBy(*keys, pmod("_salt", lit(n_buckets)).alias("_salt"))
            .agg(distinct_outlines, F.sum("n_features").alias("n_features"))
            .withColumn("_outline", merged_outline)
        )
        n_buckets //= FAN_IN
    return merged.select(*keys, "n_features", "_outline")
