"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, including word boundaries.
Each text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from seaquilt.llm.columns import text_or_empty
from seaquilt.llm.frames import with_struct_fields
from seaquilt.llm.tasks import TextFunction, map_texts, text_slices
from seaquilt.session import materialize

UNDETERMINED = "und"
# Profiles are collected and broadcast, so reject label columns with implausibly high cardinality.
MAX_PROFILE_ROWS = 4_000_000

_WORD_BOUNDARY = ord(" ")
_BITS_PER_CHARACTER = 21
# Counting uses about 100 bytes per character, so long texts are chunked at word boundaries.
_CHUNK_PATTERN = re.compile(r".{1,250000}\w*", re.DOTALL)


class LanguageProfiles(NamedTuple):
    """Trained profiles with one entry per language and n-gram, sorted by packed code points."""

    languages: list[str]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray


def train_profiles(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 1000
) -> LanguageProfiles:
    """Build a profile of each language's ``size`` most frequent n-grams across all its documents.

    Rows with a null language or no letters are ignored. Ties are broken by n-gram length, then by
    code points. Counts are pre-aggregated within tasks so a dominant language does not cause skew.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    partial_counts = labelled.dropna().mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    by_frequency = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    ranked = totals.select(
        "lang", "gram", row_number().over(by_frequency).alias("rank")
    )
    ranked = materialize(ranked.filter(col("rank") <= size))
    if ranked.count() > MAX_PROFILE_ROWS:
        raise ValueError(
            f"{lang_col} has too many different values for profiles of size {size}"
        )
    entries = ranked.toArrow().sort_by("gram")
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(), size, entries["gram"].to_numpy(), language_indices, ranks
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    text_grams: int = 300,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` based on each text's ``text_grams`` most frequent n-grams.

    An n-gram's out-of-place distance is the difference between its text and language ranks, or the
    profile size if it is missing from the language profile. The score is
    ``1 - mean distance / profile size``. Ties go to the language that sorts first. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if the profiles are empty.
    Rows are classified independently, without a shuffle.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(tuple(profiles))

    def make_classifier() -> TextFunction:
        model = LanguageProfiles(*broadcast_profiles.value)
        letter_table = _letter_table()
        limit = min(text_grams, model.size)
        return lambda texts: [
            _find_nearest_language(
                _build_text_profile(text, letter_table, limit), model
            )
            for text in texts
        ]

    return with_struct_fields(
        docs,
        map_texts(
            text_or_empty(text_col), "lang_pred string, score double", make_classifier
        ),
    )


def _find_nearest_language(
    text_profile: np.ndarray, model: LanguageProfiles
) -> tuple[str, float]:
    if not (text_profile.size and model.languages):
        return UNDETERMINED, 0.0
    match_starts = np.searchsorted(model.grams, text_profile)
    match_counts = np.searchsorted(model.grams, text_profile, "right") - match_starts
    text_ranks = np.repeat(np.arange(len(text_profile)), match_counts)
    match_indices = (
        np.arange(len(text_ranks))
        + (match_starts - np.cumsum(match_counts) + match_counts)[text_ranks]
    )
    match_scores = model.size - np.abs(model.ranks[match_indices] - text_ranks)
    language_scores = np.bincount(
        model.language_numbers[match_indices], match_scores, len(model.languages)
    )
    return model.languages[language_scores.argmax()], language_scores.max() / (
        model.size * len(text_profile)
    )


def _build_text_profile(text: str, letter_table: np.ndarray, size: int) -> np.ndarray:
    ngrams, counts = _count_text_ngrams(text, letter_table)
    return ngrams[np.argsort(-counts, kind="stable")[:size]]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    letter_table = _letter_table()
    for batch in batches:
        for row_slice, texts in text_slices(batch["text"]):
            by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"][row_slice].to_pylist(), texts, strict=True
            ):
                by_language[language].append(text)
            for language, language_texts in by_language.items():
                ngrams, counts = _count_text_ngrams(
                    " ".join(language_texts), letter_table
                )
                columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, names=["lang", "gram", "count"])


def _count_text_ngrams(
    text: str, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of a text's lowercased words, and their counts."""
    chunk_counts = [
        _count_chunk_ngrams(chunk, letter_table)
        for chunk in _CHUNK_PATTERN.findall(text.lower() or " ")
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_chunk_ngrams(
    text: str, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4").astype(np.int64)
    is_letter = letter_table[code_points]
    code_points[~is_letter] = _WORD_BOUNDARY
    normalized = code_points[is_letter | np.append(True, is_letter[:-1])]
    in_word = normalized != _WORD_BOUNDARY
    bigrams = normalized[:-1] << _BITS_PER_CHARACTER | normalized[1:]
    trigrams = bigrams[:-1] << _BITS_PER_CHARACTER | normalized[2:]
    ngrams = np.concatenate([normalized[in_word], bigrams, trigrams[in_word[1:-1]]])
    return np.unique(ngrams, return_counts=True)


def _letter_table() -> np.ndarray:
    """Return a boolean lookup table marking which Unicode code points are letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
