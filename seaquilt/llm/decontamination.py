"""Detect benchmark contamination in training documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, and a document can contain the window
only if it contains every shingle. The prefix filter therefore needs only the window's rarest
shingle, whose occurrences are the match candidates. Candidates are pruned by length and position,
then verified by exact word comparison. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from seaquilt.llm.columns import ascii_lower, doc_key, text_or_empty
from seaquilt.llm.frames import checkpoint_to_storage, left_join_lookup
from seaquilt.operators.evaluation import pushdown_barrier

# Matches any run of characters other than ASCII control characters, spaces and punctuation.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_shingles: int = 4_000_000,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to each document.

    Matching is case-insensitive for ASCII letters only. A window is any ``window_words``
    consecutive words of a benchmark item, or the entire item if it is shorter. ``hit_words`` holds
    the zero-based positions of the words covered by a matching window, and ``item_ids`` lists the
    items those windows belong to. Both arrays are sorted, and are empty for a clean document.

    Null or empty text has no words, in either table. Rows that share an item id are treated as
    separate texts of the same item. Items with a null id contribute to ``hit_words`` but not to
    ``item_ids``. Each document row is evaluated on its own text, even if its id is duplicated or
    null.

    ``shingle_words`` and ``block_shingles`` affect performance only. The benchmark's shingle hashes
    are broadcast in blocks of about ``block_shingles``, and each block costs one document scan.
    """
    shingle_words = min(shingle_words, window_words)
    items = benchmark.select(
        col(item_col).alias("item"), _words(item_text_col).alias("words")
    )
    windows = checkpoint_to_storage(_build_windows(items, window_words))
    shingles = checkpoint_to_storage(_build_window_shingles(windows, shingle_words))

    join_key = doc_key(id_col, text_col)
    tokenized_docs = docs.select(
        pushdown_barrier(join_key).alias("key"), _words(text_col).alias("words")
    )
    postings = checkpoint_to_storage(
        _build_postings(
            tokenized_docs, shingles, window_words, shingle_words, block_shingles
        )
    )
    # Checkpoint so Spark can broadcast a small prefix table, or split skewed shingles if it is large.
    prefixes = checkpoint_to_storage(_select_rarest_shingles(shingles, postings))
    matches = _find_window_matches(postings, prefixes).join(windows, "window")
    matched_positions = transform(
        collect_set(struct("start", "length")),
        lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
    )
    hits = matches.groupBy("key").agg(
        sort_array(array_distinct(flatten(matched_positions))).alias("hit_words"),
        sort_array(collect_set("item")).alias("item_ids"),
    )

    n_words = regexp_count(text_or_empty(text_col), lit(_WORD_PATTERN)).cast("long")
    annotated_docs = left_join_lookup(
        docs.withColumn("n_words", n_words), join_key, checkpoint_to_storage(hits)
    )
    return annotated_docs.withColumns(
        {c: coalesce(c, array()) for c in ("hit_words", "item_ids")}
    )


def _words(text_col: str) -> Column:
    return pushdown_barrier(
        regexp_extract_all(ascii_lower(text_or_empty(text_col)), lit(_WORD_PATTERN), 0)
    )


def _shingle_hash(start: Column, width: Column, max_width: int) -> Column:
    """Hash ``width`` elements of ``words`` from ``start``. Collisions only add extra candidates."""
    words = (when(width > i, get("words", start + i)) for i in range(max_width))
    return xxhash64(width, *words)


def _explode_start_positions(length: Column) -> Column:
    """Emit one row per start position of a ``length``-word span. Requires ``size(words) >= length``."""
    return explode(sequence(lit(0), size("words") - length))


def _build_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return distinct ``(window, item)`` rows, with each window as a space-joined string."""
    length = least(size("words"), lit(window_words))
    exploded = items.filter(size("words") > 0).withColumn(
        "start", _explode_start_positions(length)
    )
    window = array_join(F.slice("words", col("start") + 1, length), " ")
    return exploded.select(window.alias("window"), "item").distinct()


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return each window's ``length`` and shingles, with their ``offset`` and ``width`` in words."""
    tokenized = (
        windows.select("window").distinct().withColumn("words", split("window", " "))
    )
    tokenized = tokenized.withColumn("width", least(size("words"), lit(shingle_words)))
    return tokenized.withColumn(
        "offset", _explode_start_positions(col("width"))
    ).select(
        *("window", "offset", "width"),
        size("words").alias("length"),
        _shingle_hash(col("offset"), col("width"), shingle_words).alias("shingle"),
    )


def _build_postings(
    tokenized_docs: DataFrame,
    shingles: DataFrame,
    window_words: int,
    shingle_words: int,
    block_shingles: int,
) -> DataFrame:
    """Return one posting per occurrence of a benchmark shingle in a document.

    Each posting includes the surrounding words a window could cover and its offset ``at`` within
    them, so candidates can be verified without shuffling or rereading the documents.
    """
    widths, n_shingles = shingles.agg(
        collect_set("width"), count_distinct("shingle")
    ).first()
    with_widths = tokenized_docs.withColumn(
        "width", explode(lit(sorted(widths)).cast("array<int>"))
    )
    exploded = with_widths.filter(size("words") >= col("width"))
    exploded = exploded.withColumn("position", _explode_start_positions(col("width")))

    position = col("position")
    margin = window_words - shingle_words
    context_offset = least(position, lit(margin))
    postings = exploded.select(
        "key",
        "position",
        _shingle_hash(position, col("width"), shingle_words).alias("shingle"),
        context_offset.alias("at"),
        F.slice(
            "words", position - context_offset + 1, context_offset + window_words
        ).alias("context"),
    )
    n_blocks = max(math.ceil(n_shingles / block_shingles), 1)
    hashes = shingles.select("shingle").distinct()
    blocks = (
        hashes.filter(pmod("shingle", lit(n_blocks)) == i) for i in range(n_blocks)
    )
    matched = (
        postings.join(broadcast(block), "shingle", "left_semi") for block in blocks
    )
    return reduce(DataFrame.unionByName, matched)


def _select_rarest_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's rarest shingle in the corpus, dropping the window if that count is zero."""
    frequencies = shingles.join(
        checkpoint_to_storage(postings.groupBy("shingle").count()), "shingle", "left"
    )
    sort_key = struct(zeroifnull("count").alias("count"), "shingle", "offset")
    rarest = frequencies.groupBy("window", "length").agg(
        F.min(sort_key).alias("rarest")
    )
    return rarest.select("window", "length", "rarest.*").filter("count > 0")


def _find_window_matches(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``(key, window, start, length)`` for each exact match of a window in a document."""
    length = col("length")
    context_size = size("context")
    start = col("at") - col("offset")
    in_bounds = (context_size >= length) & start.between(0, context_size - length)
    candidate_text = when(
        in_bounds, array_join(F.slice("context", start + 1, length), " ")
    )
    verified = postings.join(prefixes, "shingle").filter(
        candidate_text == col("window")
    )
    return verified.selectExpr("key", "window", "position - offset AS start", "length")
