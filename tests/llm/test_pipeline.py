import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seaquilt.llm import queries
from seaquilt.llm.vocabularies import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    SCHEMAS,
    INTERNAL_COLUMN_NAMES,
    generate_prose,
    write_corpus,
)
from tests.support import make_dataframe

SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
RESULT_SCHEMAS = {
    queries.secret_scan: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string",
    queries.line_dedup: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.embedding_dedup: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.simhash_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.language_id: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.quality_scores: SCORES_SCHEMA,
    corpus_pipeline.run: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string,"
    "token_ids:binary",
}


@pytest.mark.parametrize("job", RESULT_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, job):
    result = job(spark, write_corpus(tmp_path))
    assert result.schema.simpleString() == f"struct<{RESULT_SCHEMAS[job]}>"
    assert result.collect() == []


def test_pipeline_removes_only_low_quality_duplicate_and_contaminated_text(
    spark, tmp_path
):
    clean = {i: generate_prose(i, 100 + i) for i in range(100)}
    # These documents are deliberately garbled to simulate low-quality text.
    low_quality = {
        i: generate_prose(i, 150).upper().replace(" ", "!!! ") for i in range(100, 130)
    }
    long_line = generate_prose("copied", 2000).replace("\n", " ")
    question = generate_prose("question", 11)
    injected = {
        200: f"{generate_prose(200, 150)}\n{clean[3].splitlines()[0]}",
        201: long_line,
        202: f"{long_line} More.",
        203: f"{generate_prose(203, 150)} {question}",
        204: None,
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=list((clean | low_quality | injected).items()),
        labels=[
            (i, int(i not in low_quality), 0) for i in [*clean, *low_quality, 201, 202]
        ],
        benchmark=[(1, question)],
    )
    decode = Tokenizer.from_file(tokenizer_path(queries.ENCODING_TOKENIZER)).decode
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    texts = {
        row.doc_id: decode(np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    }
    assert texts == clean | {200: generate_prose(200, 150), 201: long_line}


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, generate_prose("no id", 30))])
    names = (*INTERNAL_COLUMN_NAMES, "score", "dropped_lines", "hit_words", "token_ids")
    docs_df = make_dataframe(spark, EDGE_CASE_DOCS, SCHEMAS["documents"]).selectExpr(
        "*", *(f"1 {n}" for n in names)
    )
    results = [stage(spark, docs_df, corpus_dir) for _, stage in corpus_pipeline.STAGES]
    assert [len(result.collect()) for result in results] == [8, 12, 7, 11, 12]
    assert {tuple(result.columns) for result in results[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    assert results[1].filter("n_chars IS NOT NULL").collect() == [
        (None, "", None, None, 0)
    ]
