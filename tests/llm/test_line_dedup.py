import math

import pytest

from seaquilt.llm import queries
from seaquilt.llm.line_dedup import LineIndex, drop_duplicate_lines
from seaquilt.sources.files import Files
from tests.llm.support import (
    EDGE_CASE_DOCS,
    ascii_lower,
    assert_extra_columns_preserved,
    to_multiset,
    make_docs_with_extra_columns,
    read_sample_docs,
    sha256,
    uses_python_udf,
    write_corpus,
)
from tests.support import make_dataframe

TRICKY = [
    (
        20_001,
        "Shared footer\nShared footer\nnine long\nÉÉÉÉÉÉÉÉÉÉ\n" + "\U0001f600" * 9,
    ),
    (
        20_002,
        " \tSHARED FOOTER\r\nnine long\néééééééééé\n\xa0Shared footer\n"
        + "\U0001f600" * 9,
    ),
    (20_003, "shared footer\n" * 50_000),
    (20_004, "ÉÉÉÉÉÉÉÉÉÉ"),
]
LINE_OWNER_SCHEMA = "high long, low long, owner long"


def brute_force_line_dedup(docs):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    ranked = [
        (math.inf if i is None else i, i, (text or "").split("\n")) for i, text in docs
    ]
    owners = {}
    for rank, _, lines in ranked:
        for line in lines:
            owners[normalize(line)] = min(rank, owners.get(normalize(line), rank))
    for rank, doc_id, lines in ranked:
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or owners[normalize(line)] == rank
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), sha256(
            "\n".join(retained_lines)
        )


def test_duplicate_lines_are_retained_only_in_doc_with_min_id(
    spark, data_dir, tmp_path, as_on_a_cluster
):
    docs = [*read_sample_docs(data_dir), *EDGE_CASE_DOCS, *TRICKY]
    result = queries.line_dedup(spark, write_corpus(tmp_path, documents=docs))
    assert to_multiset(result) == to_multiset(brute_force_line_dedup(docs))
    assert not uses_python_udf(result)


def test_later_batch_is_deduplicated_against_index_despite_smaller_ids(spark, tmp_path):
    def dedup_batch(docs):
        index = LineIndex(spark, tmp_path, buckets=2)
        return drop_duplicate_lines(
            make_docs_with_extra_columns(spark, docs, "n_lines"), index, batches=1
        ).collect()

    dedup_batch([(5, "the first long line")])
    (row,) = dedup_batch([(1, "the first long line\nthe second long line")])
    assert (row.text, row.n_lines, row.dropped_lines) == (
        "the second long line",
        2,
        [0],
    )
    assert_extra_columns_preserved([row])


def test_index_compacts_runs_and_handles_failed_or_replayed_batches(
    spark, tmp_path, monkeypatch
):
    def add_batch(owner):
        entries_df = make_dataframe(
            spark, [(0, 0, owner), (owner, 1, owner)], LINE_OWNER_SCHEMA
        )
        return sorted(
            LineIndex(spark, tmp_path, fanout=2, buckets=2).add(entries_df).collect()
        )

    def raise_connection_error(*_):
        raise ConnectionError

    assert add_batch(1) == [(0, 0, 1), (1, 1, 1)]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Files, "create_text", raise_connection_error)
        add_batch(2)
    assert [run.level for run in LineIndex(spark, tmp_path).runs] == [0]
    assert add_batch(2) == [(2, 1, 2)]
    assert add_batch(1) == [(0, 0, 1), (1, 1, 1)]
    index = LineIndex(spark, tmp_path)
    assert [run.level for run in index.runs] == [1, 0]
    compacted_files = [*(tmp_path / "runs" / index.runs[0].name).glob("*.parquet")]
    assert len(compacted_files) <= index.buckets and len(index.superseded()) == 4
    assert spark.catalog.listTables(pattern="lines_*") == []


def test_batch_uses_sort_merge_anti_join_against_bucketed_runs(spark, monkeypatch):
    index, plans = LineIndex(spark, buckets=2), []
    index.add(make_dataframe(spark, [(1, 1, 1)], LINE_OWNER_SCHEMA))
    original_write = LineIndex._write

    def capture_plan(self, entries, level):
        plans.append(entries._jdf.queryExecution().executedPlan().toString())
        return original_write(self, entries, level)

    monkeypatch.setattr(LineIndex, "_write", capture_plan)
    index.add(make_dataframe(spark, [(2, 2, 2)], LINE_OWNER_SCHEMA))
    assert (
        "SortMergeJoin" in plans[0]
        and "LeftAnti" in plans[0]
        and "Bucketed: true" in plans[0]
    )
