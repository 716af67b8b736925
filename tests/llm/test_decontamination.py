import re
from collections import defaultdict

from seaquilt.llm import queries
from seaquilt.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_DOCS,
    ascii_lower,
    assert_extra_columns_preserved,
    to_multiset,
    make_docs_with_extra_columns,
    generate_prose,
    read_sample_docs,
    sha256,
    uses_python_udf,
    write_corpus,
)
from tests.support import make_dataframe, read_rows

TEN_WORDS = "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10"
EDGE_CASE_ITEMS = [
    (1000, None),
    (1001, " ... "),
    (1002, "Zebra"),
    (1003, "red, GREEN; blue"),
    (1003, "u v w x y z É"),
    (99, f"{TEN_WORDS} q11"),
    (99, f"{TEN_WORDS} q11"),
    (100, TEN_WORDS),
    (None, "no name"),
    (1004, "la " * 12),
    (1005, generate_prose("twice", 30)),
]
EDGE_CASE_TEXTS = [
    f"ZEBRA-{TEN_WORDS.upper()}_q11 zebras",
    "q1 q2 q3 q4 q5 q6 q7 q8 q9 and q2 q3 q4 q5 q6 q7 q8 q9 q10",
    "q6 q7 q8 q9 q10 q1 q2 q3 q4 q5",
    "red green blue",
    "u v w x y z é u v w x y z É no name",
    "la " * 30_000,
    "la " * 9,
]


def brute_force_contamination(docs, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    shingle_index = defaultdict(set)
    for item_id, words in ((i, tokenize(text)) for i, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            shingle_index[words[start : start + 10]].add(item_id)
    lengths = set(map(len, shingle_index))
    for doc_id, words in ((i, tokenize(text)) for i, text in docs):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := shingle_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        )


def test_contamination_matches_brute_force(spark, data_dir, tmp_path, as_on_a_cluster):
    docs = [
        *read_sample_docs(data_dir),
        *EDGE_CASE_DOCS,
        *enumerate(EDGE_CASE_TEXTS, 20_000),
    ]
    items = [
        tuple(row.values()) for row in read_rows(data_dir, "benchmark")
    ] + EDGE_CASE_ITEMS
    corpus_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    result = queries.benchmark_contamination(spark, corpus_dir)
    assert to_multiset(result) == to_multiset(brute_force_contamination(docs, items))
    assert not uses_python_udf(result)


def test_large_benchmark_is_broadcast_in_blocks(spark):
    docs_df = make_docs_with_extra_columns(
        spark,
        [(1, f"a b {TEN_WORDS} c"), (2, "q1 q2")],
        "n_words",
        "hit_words",
        "window",
    )
    benchmark_df = make_dataframe(
        spark, [("first", TEN_WORDS), ("second", "b q1")], "item_id string, text string"
    )
    rows = sorted(
        find_contamination(
            docs_df, benchmark_df, shingle_words=2, block_shingles=4
        ).collect()
    )
    assert [(row.n_words, row.hit_words, row.item_ids) for row in rows] == [
        (13, list(range(1, 12)), ["first", "second"]),
        (2, [], []),
    ]
    assert_extra_columns_preserved(rows)
