"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return exactly the ``documents`` columns. Null text is treated as empty,
other nulls pass through, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_PATH
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from seaquilt.llm import bpe
from seaquilt.llm.decontamination import find_contamination
from seaquilt.llm.frames import checkpoint_to_storage
from seaquilt.llm.line_dedup import drop_duplicate_lines
from seaquilt.llm.quality import PASS_SCORE, score_quality
from seaquilt.llm.queries import (
    ENCODING_TOKENIZER,
    train_quality_model,
    read_corpus_table,
)
from seaquilt.llm.simhash import drop_near_duplicates
from seaquilt.llm.vocabularies import tokenizer_path
from seaquilt.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score, using a classifier trained on documents and labels in ``sf_dir``.

    Duplicate rows are either all kept or all dropped.
    """
    scored_df = score_quality(docs, train_quality_model(spark, sf_dir))
    return _select_document_columns(scored_df.filter(col("score") >= PASS_SCORE))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a lower ``doc_id`` and update ``n_chars``.

    All rows are preserved, including duplicates and rows with no remaining lines.
    """
    has_dropped_lines = size("dropped_lines") > 0
    n_chars = when(has_dropped_lines, length("text")).otherwise(col("n_chars"))
    return _select_document_columns(
        drop_duplicate_lines(docs).withColumn("n_chars", n_chars)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ``doc_id`` per group.

    Documents with no words are treated as duplicates of each other.
    """
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=4, max_distance=4
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item.

    Benchmark items shorter than 10 words must appear in full to match.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    annotated_df = find_contamination(docs, benchmark_df, window_words=10)
    return _select_document_columns(annotated_df.filter(size("hit_words") == 0))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids for each row, with SHA-256 hashes of the ids and the decoded text."""
    return bpe.round_trip(docs, tokenizer_path(ENCODING_TOKENIZER)).select(
        "doc_id",
        bpe.count_token_ids("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on documents in ``sf_dir``, checkpointing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out_path", help="a new path for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_path)
