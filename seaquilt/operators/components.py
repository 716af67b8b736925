"""Connected components using per-partition contraction and pointer jumping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.session import materialize

_POINTER_SCHEMA = "node long, parent long"
_MAX_PASSES = 100
_MIN_BUFFERED_LINKS = 1 << 20


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component)`` for every linked node except the root of each component.

    The root is the component's smallest node and serves as its id. Links are stored as pointers
    from a node to a smaller parent. Each pass repartitions the pointers by node, contracts every
    partition into star graphs, and redirects each pointer to its grandparent. Pointers are never
    grouped by parent, so a giant component causes no skew, and a long chain converges in a
    logarithmic number of passes.
    """
    endpoints = greatest(src_col, dst_col).cast("long").alias("node"), least(
        src_col, dst_col
    ).cast("long").alias("parent")
    pointers = links.select(*endpoints).mapInArrow(_contract_partition, _POINTER_SCHEMA)
    for _ in range(_MAX_PASSES):
        stars = materialize(
            pointers.repartition("node").mapInArrow(
                _contract_partition, _POINTER_SCHEMA
            )
        )
        if _has_converged(stars):
            return stars.withColumnRenamed("parent", "component")
        grandparents = stars.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        pointers = stars.join(
            broadcast_if_small(grandparents), "parent", "left"
        ).select("node", coalesce("above", "parent").alias("parent"))
    raise RuntimeError(f"components did not settle in {_MAX_PASSES} passes")


def _has_converged(stars: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = stars.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, is_child, is_parent)"
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("is_child") + F.max("is_parent")).alias("ties")
    )
    return role_counts.filter("ties > 1").isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's links to one pointer per node, compacting periodically to limit memory."""
    buffer = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_pending += batch.num_rows
        if n_pending > max(_MIN_BUFFERED_LINKS, buffer[0].shape[1]):
            buffer = [star_links(np.hstack(buffer))]
            n_pending = 0
    yield pa.record_batch(list(star_links(np.hstack(buffer))), names=["node", "parent"])


def star_links(links: np.ndarray) -> np.ndarray:
    """Return a link from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
