"""Detect credentials in text using regex rules and a token randomness model.

Two character-level Markov chains, one for random strings and one for ordinary identifiers, give
each token a log-likelihood ratio. Training and scanning use Spark SQL expressions throughout.
"""

from __future__ import annotations

import json
import math
import operator
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    initcap,
    instr,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from seaquilt.llm.columns import let, prefix_scan, text_or_empty
from seaquilt.llm.frames import bounded_sample, with_struct_fields
from seaquilt.session import materialize


class SecretRule(NamedTuple):
    """A regex rule that finds leftmost, non-overlapping matches.

    A match is reported only if its capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
MODEL_KIND = "random"

_SEPARATORS = "+/_-"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    _SEPARATORS,
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Matches adjacent mask segments that each contain an x (/ = separator, x = random, o = other).
_FLAGGED_SEGMENTS_PATTERN = "(?<![ox])o*+x[ox]*+(?:/++o*+x[ox]*+)*+"
# Interpolation weight of the character-class estimate in each transition probability. This avoids
# false positives on identifiers in languages that are missing from the training samples.
_CLASS_WEIGHT = 0.4


class SecretModel(NamedTuple):
    """``log P(b | a, random) - log P(b | a, ordinary)`` for all pairs of token characters."""

    log_ratios: tuple[float, ...]

    def ratios(self, token: Column) -> Column:
        """Return the log-likelihood ratio of each character transition in a token, in nats."""
        table = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        char_ids = transform(split(token, ""), lambda c: instr(lit(_ALPHABET), c) - 1)

        def look_up_ratios(ids: Column) -> Column:
            positions = sequence(lit(1), size(ids) - 1)
            return transform(
                positions, lambda i: table[ids[i - 1] * len(_ALPHABET) + ids[i]]
            )

        return let(char_ids, look_up_ratios)

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio of a token's transitions, in nats."""
        total = aggregate(self.ratios(token), lit(0.0), lambda acc, ratio: acc + ratio)
        return total / (length(token) - 1)


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    min_length: int = 16,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans in code points, end exclusive.

    Every match of :data:`RULES` is reported in full, even where kinds overlap. The model adds the
    kind ``random`` for tokens of at least ``min_length`` characters that score above ``min_score``.
    For other tokens, such as a path containing a key, it scores a sliding window of ``min_length``
    characters and reports the separator-delimited segments that overlap random-looking windows.
    Model spans shorter than ``min_length`` or contained in a rule match are dropped.

    Spans are sorted by start, then by rule order. Null or empty text has no spans. Rows are
    scanned independently, so duplicate rows get the same result and no shuffle is needed.
    """
    if min_length < 2:
        raise ValueError("a token needs two characters to have a transition")
    text = text_or_empty(text_col)
    kinds = lit([*(rule.kind for rule in RULES), MODEL_KIND])
    tokens = _find_regex_matches(
        text, f"{_TOKEN_CHARACTER}{{{min_length},}}", len(RULES)
    )

    def scan_token(token: Column) -> Column:
        full_span = when(model.score(token["value"]) > min_score, array(token))
        return full_span.otherwise(
            _find_random_spans(token, model, min_length, min_score)
        )

    candidates = concat(
        *(_find_rule_matches(text, rule, order) for order, rule in enumerate(RULES)),
        flatten(transform(tokens, scan_token)),
    )

    def drop_contained_model_spans(spans: Column) -> Column:
        def filter_spans(running_max_end: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["order"] < len(RULES))
                | (span["end"] > zeroifnull(get(running_max_end, i - 1))),
            )

        return let(prefix_scan(spans["end"], greatest), filter_spans)

    secrets = transform(
        let(sort_array(candidates), drop_contained_model_spans),
        lambda span: struct(
            kinds[span["order"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return with_struct_fields(docs, struct(secrets.alias("secrets")))


def train_secret_model(
    samples: DataFrame, text_col: str = "text", label_col: str = "is_random"
) -> SecretModel:
    """Fit both Markov chains to labelled strings, collecting only bigram counts to the driver.

    Rows with a null text or label are ignored. With no samples, every token scores zero.
    """
    text = col(text_col)
    positions = samples.filter(length(text) > 1).select(
        col(label_col).cast("boolean").alias("is_random"),
        text.alias("text"),
        explode(sequence(lit(1), length(text) - 1)).alias("position"),
    )
    bigrams = positions.groupBy(
        "is_random", substring("text", col("position"), 2).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    in_alphabet = col("pair").rlike(f"{_TOKEN_CHARACTER}{{2}}")
    for is_random, bigram, count in (
        bigrams.count().filter(in_alphabet).dropna().collect()
    ):
        counts[is_random][bigram] = count
    random_logp = _log_probabilities(counts[True])
    ordinary_logp = _log_probabilities(counts[False])
    return SecretModel(
        tuple(round(r - o, 4) for r, o in zip(random_logp, ordinary_logp, strict=True))
    )


def build_training_samples(
    docs: DataFrame,
    text_col: str = "text",
    max_docs: int = 1_000,
    max_words: int = 20_000,
) -> DataFrame:
    """Generate ``(text, is_random)`` training rows for an unlabelled corpus.

    Negative samples use at most ``max_words`` short words from at most ``max_docs`` documents, both
    unchanged and combined into identifiers. Positive samples are digests in common key encodings.
    """
    text = col("text")
    for rule in RULES:
        text = regexp_replace(text, rule.pattern, " ")
    sample = bounded_sample(
        docs.select(text_or_empty(text_col).alias("text")), max_docs, "text"
    )
    tokens = regexp_extract_all(text, lit(f"{_TOKEN_CHARACTER}+"), 0)
    words = sample.select(explode(tokens).alias("word")).filter(
        length("word").between(2, 15)
    )
    words = bounded_sample(materialize(words.distinct()), max_words, "word")
    word = col("word")
    identifiers = array(
        word,
        concat(lower(word), initcap(word)),
        concat_ws("_", word, word),
        concat(word, lit("/"), word, lit("-"), word),
        upper(concat_ws("_", word, word)),
        when(F.hash(word) % 8 == 0, concat(word, pmod(xxhash64(word), lit(10_000)))),
    )

    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base36 = conv(substring(digest, 1, 15), 16, 36)
    random_keys = array(
        base64, translate(reverse(base64), "+/", "-_"), base36, lower(base36)
    )
    hex_keys = array(substring(digest, 1, 8), upper(substring(digest, 9, 8)))
    seeds = docs.sparkSession.range(max_words // 4)

    def explode_with_label(
        df: DataFrame, strings: Column, is_random: bool
    ) -> DataFrame:
        return df.select(
            explode(strings).alias("text"), lit(is_random).alias("is_random")
        )

    positives = explode_with_label(seeds, concat(random_keys, hex_keys), True)
    return explode_with_label(words, identifiers, False).dropna().unionByName(positives)


def _log_probabilities(counts: Counter) -> list[float]:
    """Compute ``log P(b | a)`` for all character pairs, smoothed with class-level transitions."""
    char_to_class = {
        character: members for members in _CHARACTER_CLASSES for character in members
    }
    char_counts = Counter()
    class_counts = Counter()
    class_pair_counts = Counter()
    for (a, b), count in counts.items():
        char_counts[a] += count
        class_counts[char_to_class[a]] += count
        class_pair_counts[char_to_class[a], char_to_class[b]] += count

    def estimate_probability(a: str, b: str) -> float:
        source = char_to_class[a]
        target = char_to_class[b]
        class_prob = (class_pair_counts[source, target] + 1) / (
            class_counts[source] + len(_CHARACTER_CLASSES)
        )
        class_estimate = class_prob / len(target)
        char_estimate = (counts[a + b] + class_estimate) / (char_counts[a] + 1)
        return _CLASS_WEIGHT * class_estimate + (1 - _CLASS_WEIGHT) * char_estimate

    return [math.log(estimate_probability(a, b)) for a in _ALPHABET for b in _ALPHABET]


def _find_random_spans(
    token: Column, model: SecretModel, window_size: int, min_score: float
) -> Column:
    """Return spans of token segments that overlap a random-looking window, merging adjacent ones.

    To correct for multiple comparisons across ``n`` windows, a span that does not score above
    ``min_score`` overall needs a window whose total gain over ``min_score`` exceeds ``log n`` nats.
    """

    def accumulate_gains(span: Column) -> Column:
        gains = transform(model.ratios(span["value"]), lambda ratio: ratio - min_score)
        return prefix_scan(array_prepend(gains, 0.0), operator.add)

    def score_window(cumsum: Column, start: Column) -> Column:
        return get(cumsum, start + window_size - 1) - cumsum[start]

    def is_significant(cumsum: Column) -> Column:
        max_gain = array_max(
            transform(cumsum, lambda _, start: score_window(cumsum, start))
        )
        return (element_at(cumsum, -1) > 0) | (
            max_gain > log(size(cumsum) - window_size + 1)
        )

    def find_windows(cumsum: Column) -> Column:
        """Return window bounds by start offset, or null where the gain is not positive.

        Each window is trimmed to the positions of its minimum and maximum cumulative gain.
        """

        def trim_window(start: Column) -> Column:
            window = F.slice(cumsum, start + 1, window_size)
            bounds = (
                array_position(window, agg(window)) for agg in (array_min, array_max)
            )
            return sort_array(array(*(start + bound - 1 for bound in bounds)))

        return transform(
            cumsum,
            lambda _, start: when(score_window(cumsum, start) > 0, trim_window(start)),
        )

    def to_document_span(segment: Column) -> Column:
        value = substring(
            token["value"], segment["start"] + 1, segment["end"] - segment["start"]
        )
        start = token["start"] + segment["start"]
        end = token["start"] + segment["end"]
        return (
            segment.withField("start", start)
            .withField("end", end)
            .withField("value", value)
        )

    def find_segments(windows: Column) -> Column:
        def classify_character(character: Column, i: Column) -> Column:
            nearby_windows = F.slice(
                windows, greatest(i - window_size + 2, lit(1)), window_size
            )
            in_window = exists(
                nearby_windows, lambda window: i.between(window[0], window[1])
            )
            is_separator = lit(_SEPARATORS).contains(character)
            return when(is_separator, "/").when(in_window, "x").otherwise("o")

        char_mask = array_join(
            transform(split(token["value"], ""), classify_character), ""
        )
        spans = let(
            char_mask,
            lambda mask: _find_regex_matches(
                mask, _FLAGGED_SEGMENTS_PATTERN, len(RULES)
            ),
        )
        has_window = exists(windows, lambda window: window.isNotNull())
        return when(has_window, transform(spans, to_document_span)).otherwise(array())

    return F.filter(
        let(let(accumulate_gains(token), find_windows), find_segments),
        lambda span: (length(span["value"]) >= window_size)
        & let(accumulate_gains(span), is_significant),
    )


def _find_rule_matches(text: Column, rule: SecretRule, order: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = regexp_extract(match["value"], rule.pattern, rule.group)
        return length(captured) >= rule.min_length

    return F.filter(_find_regex_matches(text, rule.pattern, order), meets_min_length)


def _find_regex_matches(text: Column, pattern: str, order: int) -> Column:
    """Return ``(start, order, end, value)`` per match, with offsets from gap and match lengths."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"),
            lit(order).alias("order"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        spans = zip_with(values, prefix_scan(strides, operator.add), build_span)
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
