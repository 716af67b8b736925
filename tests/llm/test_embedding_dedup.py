import math

import numpy as np

from seaquilt.llm import queries
from seaquilt.llm.embedding_dedup import group_similar_vectors, estimate_num_passes
from tests.llm.support import to_multiset, min_component_ids, write_corpus
from tests.support import make_dataframe, read_rows

EDGE_CASE_VECTORS = [
    (9001, None, 1),
    (9002, [], 1),
    (9003, [0.0, 0.0], 1),
    (9004, [0.0, 0.0], 1),
    (9005, [1.0, None], 1),
    (9006, [1.0, math.nan], 1),
    (9007, [math.inf, 0.0], 1),
    (9008, [1.0, 0.0], None),
    (9009, [1.0, 0.0], None),
    (9010, [1.0, 0.0], 1),
    (9010, [1.0, 0.0], 1),
    (9011, [2.0**120, 2.0**117], 1),
    (9012, [1.0, 0.0], 2),
    (9013, [1.0, 0.0, 0.0], 1),
    (None, [4.0, 0.0], 1),
    (None, [0.0, 1.0], 1),
]


def brute_force_embedding_dedup(rows, threshold=0.93):
    unit_vectors = np.zeros(
        (len(rows), max(len(vector or ()) for _, vector, _ in rows))
    )
    for unit_vector, (_, vector, label) in zip(unit_vectors, rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            unit_vector[: len(values)] = values / np.linalg.norm(values)
    block_keys = np.array([f"{label} {len(vector or ())}" for _, vector, label in rows])
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        block_keys[:, None] == block_keys
    )
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    return list(
        zip(ids, adjacency.sum(axis=1).tolist(), min_component_ids(ids, adjacency))
    )


def test_edge_case_vectors_match_brute_force(spark, data_dir, tmp_path):
    rows = [
        tuple(row.values()) for row in read_rows(data_dir, "embeddings")
    ] + EDGE_CASE_VECTORS
    expected = [(*row, row[0] == row[2]) for row in brute_force_embedding_dedup(rows)]
    result = queries.embedding_dedup(spark, write_corpus(tmp_path, embeddings=rows))
    assert to_multiset(result) == to_multiset(expected)


def test_finds_isolated_pairs_chains_and_clusters_larger_than_window(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(3)

    def add_noise(centres, noise):
        return centres + noise * rng.normal(size=centres.shape)

    background = rng.normal(size=(1500, 32))
    tight_cluster, loose_cluster = (
        add_noise(background[[i] * 250], noise) for i, noise in enumerate((0.05, 0.23))
    )
    chain = [
        math.cos(t) * background[2] + math.sin(t) * background[3]
        for t in np.arange(0, 3, 0.2)
    ]
    near_duplicates = add_noise(background[100:400], 0.33)
    vectors = np.vstack(
        [
            background,
            near_duplicates,
            tight_cluster,
            loose_cluster,
            loose_cluster[:9],
            chain,
        ]
    )
    rows = [
        (i, vector.tolist(), 7) for i, vector in enumerate(rng.permutation(vectors))
    ]
    df = make_dataframe(spark, rows, "vec_id long, embedding array<double>, label int")
    extra_columns_df = df.selectExpr("*", "0 AS node", "0 AS vector", "0 AS n_links")
    assert to_multiset(
        group_similar_vectors(extra_columns_df, window=16)
    ) == to_multiset(brute_force_embedding_dedup(rows))


def test_finds_links_in_dense_region_much_larger_than_window(spark, as_on_a_cluster):
    rng = np.random.default_rng(11)

    def rotate(unit_vectors, cosine):
        orthogonal = rng.normal(size=unit_vectors.shape)
        orthogonal -= (orthogonal * unit_vectors).sum(
            axis=1, keepdims=True
        ) * unit_vectors
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal

    # Pairwise cosine similarity is about 0.88, so these vectors share prefixes but do not link.
    background = rotate(np.eye(128)[[0] * 1500], 0.94)
    near_duplicates = np.vstack(
        [rotate(background[:60], 0.945), rotate(background[60:80], 0.93 + 1e-9)]
    )
    below_threshold = rotate(background[80:100], 0.93 - 1e-9)
    cluster = rotate(background[[100] * 150], 0.985)
    border_points = rotate(cluster[:20], 0.935)
    vectors = np.vstack(
        [background, near_duplicates, below_threshold, cluster, border_points]
    )
    rows = [
        (i, vector.tolist(), 7) for i, vector in enumerate(rng.permutation(vectors))
    ]
    df = make_dataframe(spark, rows, "vec_id long, embedding array<double>, label int")
    assert to_multiset(group_similar_vectors(df, window=16)) == to_multiset(
        brute_force_embedding_dedup(rows)
    )


def test_borderline_pairs_are_compared_at_full_precision(spark):
    rng, rows = np.random.default_rng(5), []
    for label in range(60):
        # In every other pair one component dominates, so the rest quantize to nearly zero.
        scale = np.r_[300 if label % 2 else 1, np.ones(47)]
        base, orthogonal = np.linalg.qr(rng.normal(size=(48, 2)) * scale[:, None])[0].T
        cosine = 0.93 + (1e-9 if label % 3 else -1e-9)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * label, base.tolist(), label),
            (2 * label + 1, rotated.tolist(), label),
        ]
    df = make_dataframe(spark, rows, "vec_id long, embedding array<double>, label int")
    expected = [(i, 1, 2 * label) if label % 3 else (i, 0, i) for i, _, label in rows]
    assert to_multiset(group_similar_vectors(df)) == to_multiset(expected)


def test_num_passes_increases_with_table_size():
    passes = [
        estimate_num_passes(n, 0.93, 512, 0.999) for n in (500, 10**4, 10**6, 10**9)
    ]
    assert passes == sorted(set(passes)) and passes[0] == 1
