"""Token counting, cached per distinct text and tokenizer version."""

from __future__ import annotations

import hashlib
import json
import os
import re
from importlib.metadata import version

import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)
from tokenizers import Tokenizer

from seaquilt.llm.columns import doc_key, text_or_empty
from seaquilt.llm.frames import checkpoint_to_storage
from seaquilt.llm.tasks import TextFunction, WordCache, map_texts
from seaquilt.llm.vocabularies import read_tokenizer
from seaquilt.session import new_scratch_folder
from seaquilt.sources.files import Files

_CACHE_SCHEMA = "digest binary, n_tokens long"
_WORD_PATTERN = re.compile(r"[^ \t-\r]+")

# Tokenizer normalizers that act on each word independently, and pre-tokenizers that drop whitespace.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_DROPPING_SPLITS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class TokenCounter:
    """Counts tokens using a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file."""

    def __init__(self, spark: SparkSession, path: str):
        content = read_tokenizer(path)
        self._library = (
            "sentencepiece" if str(path).endswith(".model") else "tokenizers"
        )
        self._by_word = self._library == "tokenizers" and _supports_wordwise_counting(
            json.loads(content)
        )
        self._content = spark.sparkContext.broadcast(content)
        library_version = f"{self._library} {version(self._library)}\n".encode()
        self.version = hashlib.sha256(library_version + content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace if doing so is known not to affect the token count."""
        if not self._by_word:
            return text
        return trim(regexp_replace(text, r"[\t-\r]\s*| \s+", " "))

    def count(self, text: Column) -> Column:
        """Count tokens without adding special tokens, truncating or padding."""
        content = self._content
        library = self._library
        by_word = self._by_word

        def make_counter() -> TextFunction:
            count_batch = _make_library_counter(library, content.value)
            if not by_word:
                return count_batch
            cache = WordCache(count_batch)
            return lambda texts: list(
                map(sum, cache.look_up(list(map(_WORD_PATTERN.findall, texts))))
            )

        return map_texts(text, "long", make_counter)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``cached`` flag of each row.

    Counts are cached in ``cache_dir``, keyed by the digests of the tokenizer version and the
    normalised text. Only one text per missing digest is tokenized, and its count is appended to the
    cache. ``cached`` is true if the count was cached before this call. Without a ``cache_dir`` the
    cache starts empty. Duplicate entries from concurrent or repeated runs are deduplicated on read.

    Null and empty texts have zero bytes and zero tokens. Ids may be null or duplicated, and other
    columns are not read.
    """
    spark = docs.sparkSession
    counter = TokenCounter(spark, tokenizer_path)
    cache_path = f"{str(cache_dir or new_scratch_folder(spark)).rstrip('/')}/tokenizer={counter.version}"
    texts = docs.select(
        doc_key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )

    digest = unhex(sha2(counter.normalised(col("text")), 256))
    n_bytes = octet_length("text").cast("long")
    doc_digests = checkpoint_to_storage(
        texts.select("key", digest.alias("digest"), n_bytes.alias("n_bytes"))
    )
    unique_digests = doc_digests.groupBy("digest").agg(F.min("key").alias("key"))
    unique_digests = checkpoint_to_storage(
        unique_digests.join(_read_cached_counts(spark, cache_path), "digest", "left")
    )

    misses = unique_digests.filter("n_tokens IS NULL").select("key", "digest")
    uncached_texts = texts.join(misses, "key").dropDuplicates(["key"])
    new_counts = checkpoint_to_storage(
        uncached_texts.select("digest", counter.count(col("text")).alias("n_tokens"))
    )
    if not new_counts.isEmpty():
        new_counts.write.parquet(cache_path, mode="append")

    hits = (
        unique_digests.filter("n_tokens IS NOT NULL")
        .drop("key")
        .withColumn("cached", lit(True))
    )
    counts = hits.unionByName(new_counts.withColumn("cached", lit(False)))
    return doc_digests.join(counts, "digest").select(
        col("key.id").alias(id_col), "n_bytes", "n_tokens", "cached"
    )


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    paths = [cache_path] if Files(spark).exists(cache_path) else []
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(*paths)
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _make_library_counter(library: str, content: bytes) -> TextFunction:
    """Build a token counter backed by ``library``, single-threaded since each task has one core."""
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = tokenizer.encode_batch_fast
    return lambda texts: list(map(len, encode(texts, add_special_tokens=False)))


def _supports_wordwise_counting(config: dict) -> bool:
    """Return whether a text's token count is known to equal the sum of its per-word counts."""
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_split, *later_splits = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first_split in _SPACE_DROPPING_SPLITS
        and all(step["type"] == "ByteLevel" for step in later_splits)
        and all(
            _WORD_PATTERN.fullmatch(token["content"])
            for token in config.get("added_tokens", ())
        )
    )
