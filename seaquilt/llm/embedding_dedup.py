"""Find near-duplicate vectors with random-hyperplane LSH and multi-pass sorted-neighbourhood search.

Each pass sorts the vectors by a signature with one bit per random hyperplane. Similar vectors tend
to share a long prefix, so each is compared with a sliding window of its successors. Prefix buckets
larger than the window are also compared in tiles. Verified pairs from all passes are merged into
connected components, and the links within each component are then counted exactly.

Vectors are shuffled in int8-quantized form, along with their angular quantization error. By the
triangle inequality, this is enough to accept or reject nearly every pair. Full-precision vectors
are fetched only for the pairs that remain undecided.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from seaquilt.llm.columns import hash128, let
from seaquilt.llm.frames import checkpoint_to_storage
from seaquilt.llm.groups import find_component_leaders
from seaquilt.operators.components import star_links
from seaquilt.operators.ordering import total_before
from seaquilt.session import materialize

_SIGNATURE_BITS = 64
_WINDOWS_PER_BLOCK = 8
_TILE_KEYS = ("left_block", "right_block")
# Safety margin in radians, well above the floating-point error of a computed angle.
_ANGLE_MARGIN = 1e-6

# Batches of (row index pairs, cosine similarities).
_PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]
# Takes a block, its unit vectors and a minimum cosine; yields the candidate pairs that meet it.
_PairSearch = Callable[[pa.Table, np.ndarray, float], _PairBatches]


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    window: int = 512,
    recall: float = 0.999,
) -> DataFrame:
    """Group near-duplicate vectors and return the id, ``n_links`` and ``component_id`` of each row.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``threshold``. There are no false positives. The number of passes is chosen so that
    an isolated pair at the threshold is found with probability ``recall`` regardless of data
    density, and closer pairs with higher probability. No link within a component is missed, even if
    the component is far larger than ``window``.

    ``n_links`` is the number of other rows linked directly, and ``component_id`` is the smallest id
    in the connected component. A row has no links if its label is null, or if its vector is null,
    empty, all zeros or contains a null or non-finite value. Duplicate rows link to each other. Rows
    with a null id link as usual but never supply the ``component_id``. Other columns are not read.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window above 0"
        )
    label = col(label_col) if label_col else lit(0)
    vector = col(vector_col)
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    rows = vectors.select(
        col(id_col).alias("id"),
        struct(label.alias("label"), size(vector).alias("length")).alias("space"),
        vector.alias("vector"),
        when(is_valid, hash128(label, vector)).alias("digest"),
    )
    by_digest = rows.filter("digest IS NOT NULL").groupBy("digest")
    nodes = by_digest.agg(
        first("space").alias("space"),
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("id").alias("first"),
    )
    nodes = checkpoint_to_storage(
        nodes.withColumn("node", monotonically_increasing_id())
    )

    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    n_passes = estimate_num_passes(max_space_size, threshold, window, recall)
    signatures = posexplode(_lsh_signatures("vector", n_passes)).alias(
        "sweep", "signature"
    )
    lsh_entries = materialize(
        nodes.select("node", "space", col("digest.high"), signatures)
    )
    components = find_component_leaders(
        nodes, _find_window_links(nodes, lsh_entries, threshold, window)
    )
    buckets = _find_oversized_buckets(
        lsh_entries, components, _prefix_bits(max_space_size, window), window
    )
    if not buckets.isEmpty():
        bucket_links = checkpoint_to_storage(
            _find_bucket_links(
                nodes, _add_dense_cluster_buckets(buckets), threshold, window
            )
        )
        if not bucket_links.isEmpty():
            existing_links = components.selectExpr("node AS a", "component AS b")
            components = find_component_leaders(
                nodes, existing_links.unionByName(bucket_links)
            )
    members = components.join(nodes, "node").select(
        "node", "component", "copies", "vector"
    )
    neighbour_counts = _count_neighbours(members, threshold, tile_rows=2 * window)

    lookup = nodes.join(components, "node", "left").join(
        neighbour_counts, "node", "left"
    )
    n_links = col("copies") - 1 + zeroifnull("partners")
    lookup = checkpoint_to_storage(
        lookup.select(
            "digest", n_links.alias("n_links"), coalesce("leader", "first").alias("top")
        )
    )
    return rows.join(lookup, "digest", "left").select(
        col("id").alias(id_col),
        zeroifnull("n_links").alias("n_links"),
        coalesce("top", "id").alias("component_id"),
    )


def estimate_num_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of LSH passes needed to reach ``recall`` for a pair at the threshold.

    A pair is compared in a pass if it shares a prefix, with a probability set only by its angle.
    """
    if n_vectors <= window:
        return 1
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    collision_prob = bit_match_prob ** _prefix_bits(n_vectors, window)
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _prefix_bits(n_vectors: int, window: int) -> int:
    """Return a prefix length that limits the average bucket size to half a window."""
    return math.ceil(math.log2(max(n_vectors / window, 1))) + 1


def _find_window_links(
    nodes: DataFrame, lsh_entries: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return links connecting all verified pairs that fall within a window in any pass.

    Only the signatures are sorted. The sorted rows are split into equal blocks, each overlapping
    the previous one by a window, so skewed label or group sizes do not unbalance the work.
    """
    sort_cols = ["sweep", "space", "signature", "high"]
    ranked = total_before(lsh_entries, sort_cols, lit(1), "rank").select(
        "node", "sweep", "rank"
    )
    block_size = _WINDOWS_PER_BLOCK * window
    block_ids = sequence(
        expr(f"rank DIV {block_size}"), expr(f"(rank + {window}) DIV {block_size}")
    )
    quantized = nodes.select("node", "space", _quantize("vector").alias("rounded"))
    candidates = ranked.join(quantized, "node").select(
        "sweep", "space", explode(block_ids).alias("block"), "rank", "node", "rounded.*"
    )

    def find_pairs(
        block: pa.Table, unit_vectors: np.ndarray, min_cosine: float
    ) -> _PairBatches:
        rank_order = np.argsort(block["rank"].to_numpy())
        for pairs, cosines in _find_window_pairs(
            unit_vectors[rank_order], min_cosine, window
        ):
            yield rank_order[pairs], cosines

    return _find_verified_links(
        nodes, candidates, ("sweep", "space", "block"), find_pairs, threshold
    )


def _find_oversized_buckets(
    lsh_entries: DataFrame, components: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return the members of each per-pass prefix bucket (``crowd``) larger than ``window``."""
    prefix = shiftrightunsigned("signature", _SIGNATURE_BITS - prefix_bits)
    lsh_entries = lsh_entries.withColumn("prefix", prefix)
    bucket_keys = ["sweep", "space", "prefix"]
    oversized = lsh_entries.groupBy(*bucket_keys).count().filter(col("count") > window)
    oversized = checkpoint_to_storage(
        oversized.withColumn("crowd", monotonically_increasing_id())
    )
    members = lsh_entries.join(oversized, bucket_keys).join(components, "node", "left")
    component = coalesce("component", "node").alias("component")
    return checkpoint_to_storage(
        members.select("space", "crowd", col("count").alias("size"), "node", component)
    )


def _add_dense_cluster_buckets(buckets: DataFrame) -> DataFrame:
    """Return ``(crowd, node, component)`` with an extra bucket for each space's densest region.

    Vectors that collide in many passes would each need more comparisons than there are such
    vectors. They are grouped into a cluster that is compared exhaustively once and treated as a
    single component in all other buckets. Comparison counts are rounded up to powers of two to
    avoid sorting an entire space.
    """
    component_sizes = checkpoint_to_storage(
        buckets.groupBy("crowd", "component").count()
    )
    members = buckets.join(component_sizes, ["crowd", "component"]).groupBy(
        "space", "component", "node"
    )
    members = checkpoint_to_storage(members.agg(expr("sum(size - count) AS due")))
    components = members.groupBy("space", "component").agg(
        count("*").alias("n"), ceil(log2(F.max("due"))).alias("level")
    )
    levels = components.groupBy("space", "level").agg(F.sum("n").alias("n"))
    cumulative_count = F.sum("n").over(
        Window.partitionBy("space").orderBy(desc("level"))
    )
    dense_levels = levels.withColumn("as_busy", cumulative_count).filter(
        "as_busy <= pow(2, level)"
    )
    clusters = dense_levels.groupBy("space").agg(F.min("level").alias("lowest"))
    clusters = checkpoint_to_storage(
        clusters.withColumn("cluster", -1 - monotonically_increasing_id())
    )
    dense_components = components.join(clusters, "space").filter("level >= lowest")
    dense_components = checkpoint_to_storage(
        dense_components.select("component", "cluster")
    )

    cluster_buckets = members.join(dense_components, "component").selectExpr(
        "cluster AS crowd", "node", "component"
    )
    remapped_buckets = buckets.join(dense_components, "component", "left")
    remapped_buckets = remapped_buckets.selectExpr(
        "crowd", "node", "coalesce(cluster, component) AS component"
    )
    return checkpoint_to_storage(cluster_buckets.unionByName(remapped_buckets))


def _find_bucket_links(
    nodes: DataFrame, buckets: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return links connecting all verified cross-component pairs within each bucket.

    A bucket's largest component is its core and is not compared with itself, so a group already
    merged by the window search takes linear time.
    """
    component_sizes = buckets.groupBy("crowd", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    members = buckets.join(
        checkpoint_to_storage(component_sizes.groupBy("crowd").agg(largest)), "crowd"
    )
    members = checkpoint_to_storage(
        members.selectExpr(*buckets.columns, "component = largest AS core")
    )
    block_counts = members.groupBy("crowd").agg(
        *_block_counts(_WINDOWS_PER_BLOCK * window // 2)
    )
    quantized = nodes.select("node", _quantize("vector").alias("rounded"))
    members = members.join(checkpoint_to_storage(block_counts), "crowd").join(
        quantized, "node"
    )
    candidates = _assign_tiles(members, "crowd", "node", "component", "rounded.*")

    def find_pairs(
        tile: pa.Table, unit_vectors: np.ndarray, min_cosine: float
    ) -> _PairBatches:
        (left, right), component = (
            _tile_block_indices(tile),
            tile["component"].to_numpy(),
        )
        right_transposed = unit_vectors[right].T
        for chunk in np.split(left, range(window, len(left), window)):
            cosines = unit_vectors[chunk] @ right_transposed
            is_cross_component = component[chunk, None] != component[right]
            a, b = np.nonzero(is_cross_component & (cosines >= min_cosine))
            yield np.stack([chunk[a], right[b]]), cosines[a, b]

    return _find_verified_links(
        nodes, candidates, ("crowd", *_TILE_KEYS), find_pairs, threshold
    )


def _find_verified_links(
    nodes: DataFrame,
    candidates: DataFrame,
    group_keys: Sequence[str],
    find_pairs: _PairSearch,
    threshold: float,
) -> DataFrame:
    """Search each group of quantized vectors and return links connecting the verified pairs."""
    passthrough_fields = candidates.drop("space", "code", "turn").dtypes
    passthrough_cols = [name for name, _ in passthrough_fields]
    schema = ", ".join(
        [*map(" ".join, passthrough_fields), "root long", "undecided boolean"]
    )

    def screen_block(block: pa.Table) -> pa.Table:
        return _screen_candidates(block, find_pairs, threshold).select(
            [*passthrough_cols, "root", "undecided"]
        )

    def find_exact_links(block: pa.Table) -> pa.Table:
        pair_batches = find_pairs(block, _to_unit_matrix(block["vector"]), threshold)
        links = star_links(np.hstack([star_links(pairs) for pairs, _ in pair_batches]))
        return pa.table(list(block["node"].to_numpy()[links]), names=["a", "b"])

    screened = checkpoint_to_storage(
        candidates.groupBy(*group_keys).applyInArrow(screen_block, schema)
    )
    confirmed_links = screened.filter("node <> root").selectExpr(
        "node AS a", "root AS b"
    )
    undecided = screened.filter("undecided").join(
        nodes.select("node", "space", "vector"), "node"
    )
    return confirmed_links.unionByName(
        undecided.groupBy(*group_keys).applyInArrow(find_exact_links, "a long, b long")
    )


def _screen_candidates(
    block: pa.Table, find_pairs: _PairSearch, threshold: float
) -> pa.Table:
    """Screen a block's candidate pairs using quantized vectors, returning at most one row per member.

    Each member is connected to its ``root`` by confirmed links. It is flagged ``undecided`` if it
    may also link to a neighbour with a different root.
    """
    codes = np.frombuffer(b"".join(block["code"].to_pylist()), np.int8).reshape(
        len(block), -1
    )
    angle_errors = block["turn"].to_numpy().astype(np.float64)
    max_angle = math.acos(threshold)
    min_cosine = math.cos(min(max_angle + 2 * angle_errors.max(), math.pi))
    confirmed_links, undecided_pairs = [], []
    for pairs, cosines in find_pairs(block, _normalize_rows(codes), min_cosine):
        margin = max_angle - np.arccos(np.clip(cosines, -1, 1))
        error_bound = angle_errors[pairs].sum(axis=0)
        confirmed_links.append(star_links(pairs[:, margin > error_bound]))
        undecided_pairs.append(pairs[:, np.abs(margin) <= error_bound])

    root = np.arange(len(block))
    undecided = np.zeros(len(block), bool)
    children, roots = star_links(np.hstack(confirmed_links))
    root[children] = roots
    for pairs in undecided_pairs:
        undecided[pairs[:, root[pairs[0]] != root[pairs[1]]]] = True
    screened = block.append_column("root", block["node"].take(root))
    screened = screened.append_column("undecided", pa.array(undecided))
    return screened.filter(undecided | (root != np.arange(len(block))))


def _find_window_pairs(
    unit_vectors: np.ndarray, min_cosine: float, window: int
) -> _PairBatches:
    """Yield ``(pairs, cosines)`` batches for rows at most ``window`` apart that meet ``min_cosine``."""
    for start in range(0, len(unit_vectors), window):
        cosines = (
            unit_vectors[start : start + window]
            @ unit_vectors[start : start + 2 * window].T
        )
        a, b = pairs = np.stack(np.nonzero(cosines >= min_cosine))
        pairs = pairs[:, (a < b) & (b <= a + window)]
        yield start + pairs, cosines[pairs[0], pairs[1]]


def _count_neighbours(
    members: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Count the rows linked to each member, excluding exact duplicates, without emitting pairs.

    Core members all link to each other, so they are counted without comparison and a tight cluster
    takes linear time. Non-core members are compared with their entire component in bounded tiles.
    """
    members = checkpoint_to_storage(
        _with_core_flag(checkpoint_to_storage(members), threshold)
    )
    is_core = col("core")
    component_stats = members.groupBy("component").agg(
        *_block_counts(tile_rows),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
    )
    members = members.join(checkpoint_to_storage(component_stats), "component")

    def count_tile_neighbours(tile: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_matrix(tile["vector"])
        copies = tile["copies"].to_numpy()
        left, right = _tile_block_indices(tile)
        adjacency = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if np.array_equal(left, right):
            adjacency = np.triu(adjacency, 1)
        neighbour_counts = np.zeros(len(unit_vectors), np.int64)
        neighbour_counts[left] += adjacency @ copies[right]
        neighbour_counts[right] += copies[left] @ adjacency
        return pa.table({"node": tile["node"], "partners": neighbour_counts})

    tiles = _assign_tiles(members, "component", "node", "copies", "vector")
    tile_counts = tiles.groupBy("component", *_TILE_KEYS).applyInArrow(
        count_tile_neighbours, "node long, partners long"
    )
    core_counts = members.filter(is_core).selectExpr(
        "node", "core_copies - copies AS partners"
    )
    return (
        tile_counts.unionByName(core_counts)
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )


def _block_counts(tile_rows: int) -> tuple[Column, Column]:
    """Return aggregates for the number of core and non-core (rim) blocks a group needs."""
    is_core = col("core")
    return (
        ceil(count_if(is_core) / tile_rows).alias("core_blocks"),
        ceil(count_if(~is_core) / tile_rows).alias("rim_blocks"),
    )


def _assign_tiles(members: DataFrame, *columns: str) -> DataFrame:
    """Return one row per member and tile. A tile pairs a non-core block with itself or any other."""
    is_core = col("core")
    node_hash = xxhash64("node")
    rim_blocks = col("rim_blocks")
    core_blocks = col("core_blocks")
    block = when(is_core, rim_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, rim_blocks)
    )
    n_tiles = when(is_core, rim_blocks).otherwise(rim_blocks + core_blocks)
    exploded = members.filter("rim_blocks > 0").select(
        *columns,
        block.alias("block"),
        explode(sequence(lit(0), n_tiles - 1)).alias("other"),
    )
    block_pair = least("block", "other"), greatest("block", "other")
    return exploded.withColumns(dict(zip(_TILE_KEYS, block_pair))).drop("other")


def _tile_block_indices(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of a tile's left and right blocks."""
    return [
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in _TILE_KEYS
    ]


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Flag members within half the threshold angle of their component's centroid as ``core``."""
    coordinates = members.select(
        "component", posexplode(_normalize_vector(col("vector"))).alias("axis", "x")
    )
    means = coordinates.groupBy("component", "axis").agg(avg("x").alias("x"))
    centroid = sort_array(collect_list(struct("axis", "x")))["x"]
    centroids = checkpoint_to_storage(
        means.groupBy("component").agg(_normalize_vector(centroid).alias("centre"))
    )
    cosine = _dot(_normalize_vector(col("vector")), col("centre"))
    is_core = cosine >= math.cos(math.acos(threshold) / 2) + 1e-9
    flagged = members.join(centroids, "component").withColumn(
        "core", is_core.eqNullSafe(True)
    )
    return flagged.drop("centre")


def _lsh_signatures(vector_col: str, n_passes: int) -> Column:
    """Compute one sortable 64-bit random-hyperplane signature per pass."""

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        signatures = np.empty((len(vectors), n_passes), np.int64)
        for mask, unit_vectors in _group_by_dimension(vectors):
            for pass_index in range(n_passes):
                hyperplanes = np.random.default_rng(pass_index).normal(
                    size=(unit_vectors.shape[1], _SIGNATURE_BITS)
                )
                signatures[mask, pass_index] = np.packbits(
                    unit_vectors @ hyperplanes > 0
                ).view(">i8")
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_passes
        return pa.ListArray.from_arrays(offsets, signatures.ravel())

    return arrow_udf(compute_signatures, "array<long>")(vector_col)


def _quantize(vector_col: str) -> Column:
    """Quantize a vector to int8, returning its bytes (``code``) and angular error (``turn``)."""

    def quantize_batch(vectors: pa.Array) -> pa.Array:
        codes = np.empty(len(vectors), object)
        angle_errors = np.empty(len(vectors), np.float32)
        for mask, unit_vectors in _group_by_dimension(vectors):
            quantized = np.rint(
                127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
            ).astype(np.int8)
            chord_lengths = np.linalg.norm(
                _normalize_rows(quantized) - unit_vectors, axis=1
            )
            angle_errors[mask] = 2 * np.arcsin(chord_lengths / 2) + _ANGLE_MARGIN
            codes[mask] = np.array([row.tobytes() for row in quantized], object)
        return pa.StructArray.from_arrays(
            [pa.array(codes, pa.binary()), angle_errors], ["code", "turn"]
        )

    return arrow_udf(quantize_batch, "struct<code binary, turn float>")(vector_col)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the matching unit vectors for each distinct vector dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        mask = dimensions == dimension
        yield mask, _to_unit_matrix(vectors.filter(mask))


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix with L2-normalized rows."""
    return _normalize_rows(
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, scaling first to avoid overflow when squaring."""
    matrix = rows.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_vector(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: transform(values, lambda x: try_divide(x, d)))

    def scale_by_max_abs(values: Column) -> Column:
        return divide(values, greatest(array_max(values), -array_min(values)))

    return let(
        let(vector.cast("array<double>"), scale_by_max_abs),
        lambda values: divide(values, sqrt(_dot(values, values))),
    )


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
