"""Jobs that run the corpus operators on a data directory and return a compact result per row.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label). Long outputs are
reported as SHA-256 digests, so runs can be compared without storing another copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from seaquilt.jobs import job
from seaquilt.llm import bpe, quality
from seaquilt.llm.columns import text_or_empty
from seaquilt.llm.decontamination import find_contamination
from seaquilt.llm.embedding_dedup import group_similar_vectors
from seaquilt.llm.language_id import identify_languages, train_profiles
from seaquilt.llm.line_dedup import drop_duplicate_lines
from seaquilt.llm.secret_scan import (
    RULES,
    find_secrets,
    build_training_samples,
    train_secret_model,
)
from seaquilt.llm.simhash import group_near_duplicates
from seaquilt.llm.token_counts import count_tokens
from seaquilt.llm.toxicity import score_toxicity, train_toxicity_model
from seaquilt.llm.vocabularies import tokenizer_path
from seaquilt.sources.tables import table_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag documents in the holdout fold. Documents with a null id belong to no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a quality model on the documents and training labels in ``data_dir``."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return quality.train_on_labels(_read_documents(spark, data_dir), labels)


@job
def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials and random-looking tokens in each document.

    The counts and ``base_sha256`` cover rule matches only; ``spans`` also has model detections.
    """
    docs = _read_documents(spark, data_dir)
    scanned = find_secrets(docs, train_secret_model(build_training_samples(docs)))
    rule_kinds = [rule.kind for rule in RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


@job
def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in documents with smaller ids, and report line counts and a text hash."""
    return drop_duplicate_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


@job
def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    cache_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    path = tokenizer or tokenizer_path(COUNTING_TOKENIZER)
    counts = count_tokens(_read_documents(spark, data_dir), path, cache_dir)
    over_limit = col("n_tokens") > limit
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


@job
def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Group near-duplicate vectors within each label, marking each group's smallest id as kept."""
    groups = group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


@job
def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


@job
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    items = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


@job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return _select_predictions(
        score_toxicity(docs, train_toxicity_model(docs, labels)), 0.5
    )


@job
def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=4, fold=2)
    predictions = identify_languages(docs, train_profiles(docs.filter(~is_held_out)))
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


@job
def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, and report the token count and both output hashes."""
    path = tokenizer or tokenizer_path(ENCODING_TOKENIZER)
    return bpe.round_trip(_read_documents(spark, data_dir), path).select(
        "doc_id",
        bpe.count_token_ids("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    scored = quality.score_quality(
        _read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, quality.PASS_SCORE)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select("doc_id", held_out(), "score", predicted.alias("predicted"))
