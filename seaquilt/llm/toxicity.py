"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Features are binary indicators of hashed unigrams, bigrams and skip-grams. Each coordinate has its
own learning rate, and L1 regularization leaves nearly all weights at exactly zero, so the model is
cheap to broadcast.

A few words can make a text toxic, regardless of how much benign text surrounds them. Each feature
is therefore scaled by its naive Bayes log-count ratio (Wang and Manning, 2012), and features that
give no evidence of toxicity are disabled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, octet_length, struct

from seaquilt.llm.columns import text_or_empty
from seaquilt.llm.frames import (
    bounded_sample,
    majority_labels,
    checkpoint_to_storage,
    with_struct_fields,
)
from seaquilt.llm.tasks import TextFunction, make_text_mapper, map_texts

_WORD_PATTERN = re.compile(r"[^\W_]+")
# Offsets between paired words: bigrams, and skip-grams that skip one or two words.
_PAIR_GAPS = (1, 2, 3)
# Each feature type has its own index range, so the many pairs never collide with a predictive word.
_SLOT_BITS = 20
_BIAS_INDEX = (1 + len(_PAIR_GAPS)) << _SLOT_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Pairs outnumber words, so more of them appear predictive by chance.
_PAIR_WEIGHT = 0.5
_BIAS_VALUE = 4.0
# Smooth each feature's count ratio as if it had also appeared in this many average documents.
_PRIOR_DOCUMENTS = 5


class FtrlConfig(NamedTuple):
    """Hyperparameters for FTRL-Proximal.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    Training runs for at least ``min_epochs`` epochs and ``min_steps`` updates. ``l1`` and ``l2``
    are the penalties per epoch. Each update drops a ``dropout`` fraction of the features, so that
    toxic terms that co-occur in the training data are also detected individually.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    dropout: float = 0.4
    min_epochs: int = 4
    min_steps: int = 10_000


class ToxicityModel(NamedTuple):
    """Feature indices and their nonzero log-odds weights. The hash space bounds the model size."""

    slots: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
    config: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a model on at most ``max_rows`` labelled documents, sampled by hashed id.

    FTRL is sequential, so the sample's features are collected to the driver. If its texts exceed
    ``max_bytes`` in total, the longest are dropped rather than truncated. Null ids and labels are
    ignored, duplicate labels are resolved by majority vote, and an id with several texts yields one
    example. With no examples, the model scores every text 0.5.
    """
    sampled_labels = bounded_sample(
        checkpoint_to_storage(majority_labels(labels, id_col, label_col)),
        max_rows,
        "id",
    )
    texts = docs.select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    sample = texts.join(broadcast(sampled_labels), "id").groupBy("id", "label")
    sample = checkpoint_to_storage(sample.agg(F.min("text").alias("text")))

    indices = map_texts(col("text"), "array<int>", make_text_mapper(features))
    examples = _limit_total_bytes(sample, max_bytes).select(
        "id", "label", indices.alias("slots")
    )
    table = examples.toArrow().sort_by("id")
    feature_rows = [row.values.to_numpy() for row in table["slots"]]
    return fit_ftrl(feature_rows, table["label"].to_pylist(), config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic.

    Texts with no words, including null and empty ones, are scored on the intercept alone. Rows are
    scored independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make_scorer() -> TextFunction:
        sparse_model = ToxicityModel(*broadcast_model.value)
        weights = np.zeros(_BIAS_INDEX + 1, np.float32)
        weights[sparse_model.slots] = sparse_model.weights
        return lambda texts: [
            _sigmoid(weights[features(text)].sum(dtype=float)) for text in texts
        ]

    return with_struct_fields(
        docs,
        struct(
            map_texts(text_or_empty(text_col), "double", make_scorer).alias("score")
        ),
    )


def features(text: str) -> np.ndarray:
    """Return the distinct feature indices of a text's words and word pairs, plus the intercept."""
    encoded = map(str.encode, _WORD_PATTERN.findall(text.lower()))
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)
    pairs = (
        (words[:-gap] * _HASH_MULTIPLIER + words[gap:]) * _HASH_MULTIPLIER
        for gap in _PAIR_GAPS
    )
    indices = [
        (hashes >> (64 - _SLOT_BITS)).astype(np.int32) + (feature_type << _SLOT_BITS)
        for feature_type, hashes in enumerate([words, *pairs])
    ]
    sorted_indices = np.sort(np.concatenate([*indices, np.int32([_BIAS_INDEX])]))
    return sorted_indices[np.append(True, sorted_indices[1:] != sorted_indices[:-1])]


def fit_ftrl(
    feature_rows: Sequence[np.ndarray], labels: Sequence[int], config: FtrlConfig
) -> ToxicityModel:
    """Fit a model with FTRL-Proximal, shuffling the examples with a fixed seed."""
    alpha, beta, l1, l2, dropout, min_epochs, min_steps = config
    scales = _feature_scales(feature_rows, labels)
    active = np.flatnonzero(scales)
    examples = [np.searchsorted(active, row[scales[row] > 0]) for row in feature_rows]
    scales, (z, sum_sq_grads) = scales[active], np.zeros((2, len(active)))

    def compute_weights(
        z_values: np.ndarray, grad_norms: np.ndarray, epochs: int
    ) -> np.ndarray:
        soft_thresholded = z_values - np.clip(z_values, -l1 * epochs, l1 * epochs)
        return -soft_thresholded / ((beta + grad_norms) / alpha + l2 * epochs)

    n_epochs = (
        max(min_epochs, math.ceil(min_steps / len(feature_rows))) if feature_rows else 1
    )
    rng = np.random.default_rng(0)
    for epoch in range(1, n_epochs + 1):
        for i in rng.permutation(len(examples)):
            indices = examples[i]
            sampled = indices[
                (rng.random(len(indices)) >= dropout) | (active[indices] == _BIAS_INDEX)
            ]
            grad_norms = np.sqrt(sum_sq_grads[sampled])
            weights = compute_weights(z[sampled], grad_norms, epoch)
            gradient = (_sigmoid(weights @ scales[sampled]) - labels[i]) * scales[
                sampled
            ]
            sum_sq_grads[sampled] += gradient**2
            z[sampled] += (
                gradient
                - (np.sqrt(sum_sq_grads[sampled]) - grad_norms) / alpha * weights
            )
    weights = compute_weights(z, np.sqrt(sum_sq_grads), n_epochs) * scales
    return ToxicityModel(active[weights != 0], weights[weights != 0])


def _feature_scales(
    feature_rows: Sequence[np.ndarray], labels: Sequence[int]
) -> np.ndarray:
    """Compute smoothed log-count ratios, clipped at zero. Features seen only once get scale zero."""
    clean_counts, toxic_counts = counts = np.zeros((2, _BIAS_INDEX + 1), np.float32)
    for indices, label in zip(feature_rows, labels, strict=True):
        counts[label, indices] += 1
    toxic_rate = (sum(labels) + 1) / (len(labels) + 2)
    ratio = ((toxic_counts - 1) / toxic_rate + _PRIOR_DOCUMENTS) / (
        clean_counts / (1 - toxic_rate) + _PRIOR_DOCUMENTS
    )
    scales = np.log(np.maximum(ratio, 1))
    scales[1 << _SLOT_BITS :] *= _PAIR_WEIGHT
    scales[_BIAS_INDEX] = _BIAS_VALUE
    return scales


def _limit_total_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the shortest texts of a bounded sample, up to a total size of ``max_bytes``."""
    size = octet_length("text").cast("long")
    sizes = sorted(sample.select(size, "id").collect())
    cutoff = np.searchsorted(np.cumsum([row[0] for row in sizes]), max_bytes, "right")
    if cutoff == len(sizes):
        return sample
    return sample.filter(array(size, "id") < lit(np.int64(sizes[cutoff])))


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
