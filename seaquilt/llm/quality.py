"""A document quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's raw score is linear in its features. The probability that one document is preferred to
another is the logistic function of their raw score difference. Preferences only define a ranking,
so the accept/reject threshold is set at a quantile of the raw scores in the corpus.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, exp, explode, rint, struct

from seaquilt.llm.columns import text_or_empty
from seaquilt.llm.frames import (
    bounded_sample,
    majority_labels,
    checkpoint_to_storage,
    with_struct_fields,
)
from seaquilt.llm.tasks import make_text_mapper, map_texts
from seaquilt.session import materialize

PASS_SCORE = 0.3

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
    "\n",
)
_IN_CLASS = np.array(
    [[chr(b) in members for b in range(256)] for members in _CHARACTER_CLASSES]
)
_PAIRS_PER_DOCUMENT = 8
_RIDGE = 1e-3
_MAX_NEWTON_STEPS = 50
# Raw scores are binned, which bounds the data collected to the driver regardless of corpus size.
_RAW_SCORE_STEP = 0.01
_MAX_RAW_SCORE = 200.0
_QUANTILE_LEVELS = np.linspace(0, 1, 10_001)


class QualityModel(NamedTuple):
    """Feature weights, the intercept (``offset``) and the minimum passing raw score (``cut``)."""

    weights: tuple[float, ...]
    offset: float = 0.0
    cut: float = 0.0

    def merit(self, text: Column) -> Column:
        """Compute the clipped raw score. Blank text gets the minimum score."""
        weights = np.array(self.weights)
        offset = self.offset

        def score_text(content: str) -> float:
            raw_score = (
                features(content) @ weights + offset
                if content.strip()
                else -_MAX_RAW_SCORE
            )
            return min(max(raw_score, -_MAX_RAW_SCORE), _MAX_RAW_SCORE)

        return map_texts(text, "double", make_text_mapper(score_text))


def train_on_preferences(
    docs: DataFrame,
    pairs: DataFrame,
    reject_fraction: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_pairs: int = 100_000,
) -> QualityModel:
    """Train on ``(winner, loser)`` ids, thresholding at quantile ``reject_fraction`` of ``docs``.

    At most ``max_pairs`` pairs are sampled by hash. Pairs with an unknown id are ignored.
    """
    sample = materialize(bounded_sample(pairs.dropna(), max_pairs, "winner", "loser"))
    ids = sample.select(explode(array("winner", "loser")).alias("id")).distinct()
    vectors = materialize(_with_features(ids, docs, id_col, text_col))
    for side in ("winner", "loser"):
        sample = sample.join(vectors.toDF(side, f"{side}_features"), side)
    table = sample.toArrow()
    model = fit_bradley_terry(
        _to_feature_matrix(table["winner_features"]),
        _to_feature_matrix(table["loser_features"]),
    )
    return model._replace(
        cut=float(raw_score_quantiles(docs, model, [reject_fraction], text_col)[0])
    )


def train_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 10_000,
) -> QualityModel:
    """Train on binary labels, treating documents with label 1 as preferred to those with label 0.

    Pairs are built from at most ``max_rows`` labelled documents, sampled by hashed id. The
    threshold is the quantile of all ``docs`` that minimises classification errors on that sample.
    Null ids and labels are ignored, and duplicate labels are resolved by majority vote. If either
    class is missing, all non-blank texts pass with score 0.5.
    """
    sample = bounded_sample(
        checkpoint_to_storage(majority_labels(labels, id_col, label_col)),
        max_rows,
        "id",
    )
    table = _with_features(sample, docs, id_col, text_col).toArrow().sort_by("id")
    vectors = _to_feature_matrix(table["features"])
    is_positive = table["label"].to_numpy() == 1
    positives = vectors[is_positive]
    negatives = vectors[~is_positive]
    if not (len(positives) and len(negatives)):
        return QualityModel((0.0,) * vectors.shape[1], cut=_logit(PASS_SCORE))

    rng = np.random.default_rng(0)
    n_pairs = _PAIRS_PER_DOCUMENT * len(vectors)
    winners, losers = (
        side[rng.permutation(n_pairs) % len(side)] for side in (positives, negatives)
    )
    model = fit_bradley_terry(winners, losers)
    thresholds = raw_score_quantiles(docs, model, _QUANTILE_LEVELS, text_col)
    raw_scores = vectors @ model.weights + model.offset
    return model._replace(
        cut=_select_best_threshold(
            thresholds, raw_scores[is_positive], raw_scores[~is_positive]
        )
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1 that increases with the raw score.

    The score equals :data:`PASS_SCORE` at the model's threshold. Null, empty or blank text gets the
    lowest score, and identical texts score equally. Rows are scored independently, with no shuffle.
    """
    margin = model.merit(text_or_empty(text_col)) - model.cut + _logit(PASS_SCORE)
    return with_struct_fields(docs, struct((1 / (1 + exp(-margin))).alias("score")))


def raw_score_quantiles(
    docs: DataFrame,
    model: QualityModel,
    levels: Sequence[float],
    text_col: str = "text",
) -> np.ndarray:
    """Return a threshold per quantile level, with at most that fraction of documents below it.

    Thresholds lie midway between adjacent raw scores, so tied documents fall on the same side.
    """
    raw_score = model.merit(text_or_empty(text_col))
    bins = docs.select(rint(raw_score / _RAW_SCORE_STEP).cast("int").alias("step"))
    histogram = bins.groupBy("step").count().toArrow().sort_by("step")
    scores = histogram["step"].to_numpy() * _RAW_SCORE_STEP
    counts = histogram["count"].to_numpy()
    if not len(scores):
        return np.full(len(levels), _logit(PASS_SCORE))
    thresholds = np.concatenate(
        [scores[:1] - 1, (scores[:-1] + scores[1:]) / 2, scores[-1:] + 1]
    )
    return thresholds[
        np.searchsorted(np.cumsum(counts) / counts.sum(), levels, "right")
    ]


def features(text: str) -> np.ndarray:
    """Extract language-independent length, repetition and character distribution features."""
    raw = text.encode()
    words = raw.lower().split()
    lines = raw.splitlines()
    n_words = len(words) or 1
    n_trigrams = max(len(words) - 2, 0)
    n_lines = len(lines) or 1
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64)
    class_counts = _IN_CLASS @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    ratios = [
        *class_counts / (len(raw) or 1),
        np.count_nonzero(lengths == 1) / n_words,
        np.count_nonzero(lengths <= 3) / n_words,
        np.count_nonzero(lengths > 20) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.rstrip().endswith((b".", b"?", b'"')) for line in lines) / n_lines,
        1 / n_words,
    ]
    sizes = [len(words), lengths.sum() / n_words, len(words) / n_lines]
    return np.concatenate([ratios, np.sqrt(ratios), np.log1p(sizes)])


def fit_bradley_terry(winners: np.ndarray, losers: np.ndarray) -> QualityModel:
    """Minimise the pairwise logistic loss by Newton's method, with a small L2 penalty."""
    if not len(winners):
        return QualityModel((0.0,) * winners.shape[1])
    scale = np.sqrt(np.mean((winners - losers) ** 2, axis=0)) + 0.01
    differences = (winners - losers) / scale
    weights = np.zeros(len(scale))
    ridge = _RIDGE * len(differences) + _PAIRS_PER_DOCUMENT
    for _ in range(_MAX_NEWTON_STEPS):
        p_error = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        hessian = (
            differences.T * p_error * (1 - p_error)
        ) @ differences + ridge * np.eye(len(scale))
        step = np.linalg.solve(hessian, differences.T @ p_error - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    weights /= scale
    return QualityModel(
        tuple(weights.tolist()), -float(np.mean((winners + losers) @ weights)) / 2
    )


def _select_best_threshold(
    thresholds: np.ndarray, pos_scores: np.ndarray, neg_scores: np.ndarray
) -> float:
    """Return the threshold with the fewest misclassifications, breaking ties by largest margin."""
    errors = np.searchsorted(np.sort(pos_scores), thresholds) - np.searchsorted(
        np.sort(neg_scores), thresholds
    )
    best = thresholds[errors == errors.min()]
    scores = np.sort([-np.inf, *pos_scores, *neg_scores, np.inf])
    upper_idx = np.searchsorted(scores, best)
    return float(
        best[
            np.minimum(scores[upper_idx] - best, best - scores[upper_idx - 1]).argmax()
        ]
    )


def _with_features(
    sample: DataFrame, docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Add a ``features`` column to a bounded sample, using one text per ``id``."""
    texts = docs.select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    vector = map_texts(col("text"), "array<double>", make_text_mapper(features))
    matched = texts.join(broadcast(sample), "id").select(
        *sample.columns, vector.alias("features")
    )
    return matched.groupBy(*sample.columns).agg(F.min("features").alias("features"))


def _to_feature_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, len(features("")))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
