import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seaquilt.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    to_multiset,
    make_docs_with_extra_columns,
    generate_prose,
    read_sample_docs,
    min_component_ids,
    write_corpus,
)
from tests.support import make_dataframe


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 4]), seed=42).intdigest() for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def within_hamming_distance(fingerprints, distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= distance


def test_fingerprints_and_components_match_brute_force(
    spark, data_dir, tmp_path, as_on_a_cluster
):
    docs = [
        *read_sample_docs(data_dir),
        *EDGE_CASE_DOCS,
        (20_001, "One two"),
        (20_002, "a b c d e"),
    ]
    ids = [i for i, _ in docs]
    fingerprints = [reference_simhash(text) for _, text in docs]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        min_component_ids(ids, within_hamming_distance(fingerprints, 4)),
    )
    result = queries.simhash_dedup(spark, write_corpus(tmp_path, documents=docs))
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("distance", [2, 4])
def test_splitting_skewed_buckets_preserves_components(spark, distance):
    rng = np.random.default_rng(5)
    bit_flips = (rng.choice(64, rng.integers(2, 7), replace=False) for _ in range(1200))
    fingerprints = sorted(
        {0xF0E1D2C3B4A59687 ^ sum(1 << int(bit) for bit in bits) for bits in bit_flips}
    )
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = make_dataframe(spark, [(node,) for node in nodes], "node long")

    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for link in (
        simhash.find_hamming_links(nodes_df, distance, cell_rows=200)
        .distinct()
        .collect()
    ):
        adjacency[nodes.index(link.a), nodes.index(link.b)] = True
    expected = min_component_ids(nodes, within_hamming_distance(fingerprints, distance))
    assert min_component_ids(nodes, adjacency | adjacency.T) == expected
    bucket_sizes_df = simhash._cells(nodes_df, distance, 200).groupBy("cell").count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 200


def test_retains_exactly_one_row_per_component(spark):
    text = generate_prose("original", 3000)
    docs = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, ""),
    ]
    rows = simhash.drop_near_duplicates(
        make_docs_with_extra_columns(spark, [*docs, (None, "alone")])
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        [(3, f"{text} more"), (8, None), (None, "alone")]
    )
    assert_extra_columns_preserved(rows)
