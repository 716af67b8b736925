"""Near-duplicate document detection using SimHash and pivot-based candidate pruning.

By the triangle inequality, two fingerprints within Hamming distance ``d`` differ by at most ``d``
in their distance to any pivot. Pairs that exceed this bound for any pivot are pruned, and only the
remaining candidates are compared. To distribute the work across tasks, fingerprints are first
bucketed into overlapping cells of bounded size. Neither step introduces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    xxhash64,
)

from seaquilt.llm.columns import doc_key, let, text_or_empty
from seaquilt.llm.frames import checkpoint_to_storage, unique_column_name
from seaquilt.llm.groups import find_component_leaders
from seaquilt.llm.tasks import make_text_mapper, map_texts
from seaquilt.operators.components import star_links
from seaquilt.session import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    return map_texts(
        text,
        "long",
        make_text_mapper(lambda value: _compute_simhash(value, shingle_words)),
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, signed 64-bit ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Null and empty texts have fingerprint zero and are
    linked like any other. Links depend only on the text, so ids may be duplicated or null. If all
    ids in a component are null, its ``component_id`` is null. Other columns are not read.
    """
    return _assign_component_leaders(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        col("key.id").alias(id_col),
        col("node").alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per component of :func:`group_near_duplicates`, with all its columns.

    The row with the smallest id is kept. Ties are broken by the hash of the text.
    """
    key_col = unique_column_name(docs)
    assignments = _assign_component_leaders(
        docs, shingle_words, max_distance, id_col, text_col
    )
    leaders = assignments.filter("key = leader").select(col("key").alias(key_col))
    distinct_docs = docs.withColumn(key_col, doc_key(id_col, text_col)).dropDuplicates(
        [key_col]
    )
    return distinct_docs.join(leaders.distinct(), key_col, "left_semi").drop(key_col)


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int = 4,
    n_pivots: int = 32,
    cell_rows: int = 1024,
) -> DataFrame:
    """Return links ``(a, b)`` connecting any two distinct ``node`` values within ``max_distance``.

    Each task reduces its pairs to one link per fingerprint, so dense clusters produce few rows.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    pivots = np.frombuffer(np.random.default_rng(0).bytes(8 * n_pivots), np.uint64)

    def find_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, nodes in _rebatch_by_cell(batches):
            links = _find_links_by_pivots(cells, nodes, pivots, max_distance)
            yield pa.record_batch(list(links), names=["a", "b"])

    bucketed = _cells(fingerprints, max_distance, cell_rows)
    by_cell = bucketed.repartition("cell").sortWithinPartitions("cell")
    return by_cell.mapInArrow(find_partition_links, "a long, b long")


def _assign_component_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, its fingerprint as ``node``, and its component's ``leader`` key."""
    node = fingerprint(text_or_empty(text_col), shingle_words)
    doc_nodes = checkpoint_to_storage(
        docs.select(doc_key(id_col, text_col).alias("key"), node.alias("node"))
    )
    nodes = checkpoint_to_storage(
        doc_nodes.groupBy("node").agg(F.min("key").alias("first"))
    )
    leaders = find_component_leaders(nodes, find_hamming_links(nodes, max_distance))
    leader = coalesce("leader", "first").alias("leader")
    return doc_nodes.join(
        checkpoint_to_storage(
            nodes.join(leaders, "node", "left").select("node", leader)
        ),
        "node",
    )


def _compute_simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += batch.size
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _cells(fingerprints: DataFrame, max_distance: int, cell_rows: int) -> DataFrame:
    """Return ``(cell, node)`` rows such that fingerprints within ``max_distance`` share a cell.

    When the bits are split into ``max_distance + 1`` bands, such a pair matches on at least one.
    Oversized cells are split again in the same way, using only the bits that vary within them.
    """
    pending = fingerprints.select("node", lit(0).cast("long").alias("cell"))
    n_bands = max_distance + 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    masks = lit(np.array(band_masks, np.uint64).view(np.int64))
    completed = []
    while True:
        exploded = pending.select("node", "cell", explode(masks).alias("mask"))
        cell = xxhash64("cell", "mask", col("node").bitwiseAND(col("mask")))
        bucketed = exploded.select(cell.alias("cell"), "node")
        varying_bits = bit_or("node").bitwiseXOR(bit_and("node"))
        cell_stats = bucketed.groupBy("cell").agg(
            count("*").alias("rows"), varying_bits.alias("varying")
        )
        oversized = cell_stats.filter(
            (col("rows") > cell_rows) & (bit_count("varying") >= n_bands)
        )
        oversized = materialize(
            oversized.select(
                "cell", _round_robin_masks(col("varying"), n_bands).alias("masks")
            )
        )
        if not oversized.count():
            return reduce(DataFrame.unionByName, completed, bucketed)
        bucketed = checkpoint_to_storage(bucketed.join(oversized, "cell", "left"))
        completed.append(bucketed.filter("masks IS NULL").drop("masks"))
        pending = bucketed.filter("masks IS NOT NULL")
        masks = col("masks")


def _round_robin_masks(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_bands`` masks."""
    single_bit_masks = F.filter(
        lit(1 << np.arange(64)), lambda bit: bits.bitwiseAND(bit) != 0
    )

    def build_mask(set_bits: Column, band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % n_bands == band)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return let(
        single_bit_masks,
        lambda set_bits: array(
            *(build_mask(set_bits, band) for band in range(n_bands))
        ),
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted ``(cell, node)`` rows so that no cell spans multiple batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["node"].to_numpy()]]
        )
        last_cell_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_cell_start]
        buffer = buffer[:, last_cell_start:]
    yield buffer


def _find_links_by_pivots(
    cells: np.ndarray, nodes: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find links in each cell with a sliding window over the sorted distances to the first pivot."""
    distances = np.bitwise_count(nodes.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )
    order = np.lexsort((distances[:, 0], cells))
    cells = cells[order]
    nodes = nodes[order]
    distances = distances[order]
    links = np.empty((2, 0), np.int64)
    left = np.arange(len(nodes))
    offset = 0
    while left.size:
        offset += 1
        left = left[left + offset < len(nodes)]
        in_window = distances[left + offset, 0] - distances[left, 0] <= max_distance
        left = left[in_window & (cells[left + offset] == cells[left])]
        candidates = left[
            np.abs(distances[left + offset] - distances[left]).max(axis=1)
            <= max_distance
        ]
        a, b = pairs = nodes[np.stack([candidates, candidates + offset])]
        is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        links = np.hstack([links, pairs[:, is_match]])
        if links.shape[1] > 4 * len(nodes):
            links = star_links(links)
    return star_links(links)
