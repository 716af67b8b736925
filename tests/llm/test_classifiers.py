"""Test held-out accuracy and edge cases for the toxicity, quality and language classifiers."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seaquilt.llm import language_id, quality, queries, toxicity
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    to_multiset,
    make_docs_with_extra_columns,
    generate_prose,
    write_corpus,
)
from tests.support import make_dataframe, read_rows

# The insults are nonsense words, made up for the test.
INSULTS = ("grobnak", "zurfle", "plovik")
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def assign_fold(doc_id, n_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def make_labelled_corpus():
    """Generate synthetic documents and labels, with some texts garbled or containing insults."""
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(600):
        words = generate_prose(doc_id, rng.randint(30, 400)).split(" ")
        is_low_quality = doc_id % 7 == 0
        is_toxic = doc_id % 4 == 0
        if is_low_quality:
            words = rng.choice([[f"{word}###" for word in words], words[:5] * 30])
        for insult in rng.sample(INSULTS, 2 * is_toxic):
            words.insert(rng.randrange(len(words)), insult)
        docs.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return docs, labels


@pytest.mark.parametrize(
    ("job", "column", "threshold"),
    [(queries.quality_scores, 1, 0.3), (queries.toxicity_scores, 2, 0.5)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, job, column, threshold
):
    docs, labels = make_labelled_corpus()
    flipped = [
        (i, 1 - q, 1 - t) if assign_fold(i, 5) == 0 else (i, q, t) for i, q, t in labels
    ]
    edge_case_labels = [
        (None, 1, 1),
        (9001, None, None),
        (9006, 1, 0),
        (9006, 0, 1),
        (77_777, 0, 1),
    ]
    results = []
    for name, input_labels in (("true", labels), ("false", flipped)):
        (tmp_path / name).mkdir()
        corpus_dir = write_corpus(
            tmp_path / name,
            documents=docs + EDGE_CASE_DOCS,
            labels=input_labels + edge_case_labels,
        )
        results.append(job(spark, corpus_dir).collect())
    rows = results[0]
    expected = {label[0]: label[column] for label in labels}
    assert to_multiset(rows) == to_multiset(results[1])
    assert Counter(row.doc_id for row in rows) == Counter(
        i for i, _ in docs + EDGE_CASE_DOCS
    )
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == (assign_fold(row.doc_id, 5) == 0)
    held_out = [row for row in rows if row.held_out and row.doc_id in expected]
    assert sum(row.predicted == expected[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_sample_tables(spark, data_dir, job, column):
    expected = {row["doc_id"]: row[column] for row in read_rows(data_dir, "labels")}
    rows = job(spark, data_dir).filter("held_out").collect()
    correct = [
        row.predicted == expected[row.doc_id] for row in rows if row.doc_id in expected
    ]
    assert sum(correct) >= 0.9 * len(correct)


def test_toxicity_model_is_sparse_and_does_not_truncate_text(spark):
    docs, labels = make_labelled_corpus()
    model = toxicity.train_toxicity_model(
        make_docs_with_extra_columns(spark, docs),
        make_dataframe(spark, labels, LABELS_SCHEMA),
        max_rows=500,
        max_bytes=400_000,
    )
    assert len(model.slots) < 200
    long_text = generate_prose("long", 60_000)
    test_df = make_docs_with_extra_columns(
        spark, enumerate([None, long_text, f"{long_text} ZURFLE!"]), "score"
    )
    rows = sorted(toxicity.score_toxicity(test_df, model).collect())
    assert [row.score > 0.5 for row in rows] == [False, False, True]
    assert_extra_columns_preserved(rows)


def test_skip_grams_capture_word_order():
    texts = [
        f"{a} filler{i} {b}"
        for i in range(100)
        for a, b in (("up", "down"), ("down", "up"))
    ]
    model = toxicity.fit_ftrl(
        list(map(toxicity.features, texts)), [1, 0] * 100, toxicity.FtrlConfig()
    )
    weights = dict(zip(*model))
    for text, is_toxic in (("up new down", True), ("down new up", False)):
        assert (
            sum(weights.get(slot, 0) for slot in toxicity.features(text)) > 0
        ) == is_toxic


def test_preference_model_rejects_docs_below_quantile(spark):
    # The synthetic text is deliberately noisier for higher ids.
    texts = [
        (i, generate_prose(i, 300).replace(" ", " ## ", 2 * i)) for i in range(100)
    ]
    docs_df = make_docs_with_extra_columns(spark, texts, "score")
    pairs = [(a, b) for a in range(100) for b in range(a + 7, 100, 7)] + [
        (None, 1),
        (1, 555),
    ]
    model = quality.train_on_preferences(
        docs_df, make_dataframe(spark, pairs, "winner long, loser long"), 0.25
    )
    rows = quality.score_quality(docs_df, model).collect()
    rejected_ids = [row.doc_id for row in rows if row.score < quality.PASS_SCORE]
    assert len(rejected_ids) == 25 and min(rejected_ids) >= 70
    assert_extra_columns_preserved(rows)


def test_scores_without_labels_are_neutral_except_blank_text_quality(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, "Some words."), (2, None), (3, " ")]
    )
    scores = dict(
        queries.quality_scores(spark, corpus_dir).select("doc_id", "score").collect()
    )
    assert scores == pytest.approx({1: 0.5, 2: 0, 3: 0})
    assert {
        row.score for row in queries.toxicity_scores(spark, corpus_dir).collect()
    } == {0.5}


def test_language_id_held_out_accuracy(spark, data_dir):
    expected = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    rows = queries.language_id(spark, data_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    correct = [row.lang_pred == expected[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_language_id_does_not_train_on_held_out_rows(spark, tmp_path):
    docs = [(i, "abc", "hidden" if assign_fold(i, 4) == 2 else None) for i in range(20)]
    result = queries.language_id(spark, write_corpus(tmp_path, documents=docs))
    assert set(to_multiset(result.select("lang_pred", "score"))) == {("und", 0)}


def test_language_id_matches_reference_out_of_place_distance(spark):
    def build_profile(text, size):
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        ngrams = Counter()
        for word, count in Counter(words).items():
            for n in (1, 2, 3):
                for ngram in re.findall(f"(?=(.{{{n}}}))", f" {word} "):
                    ngrams[ngram] += count * (ngram != " ")
        return sorted(+ngrams, key=lambda ngram: (-ngrams[ngram], len(ngram), ngram))[
            :size
        ]

    shared_text = generate_prose(1, 900)
    distinct_text = generate_prose(2, 900, ("zé", "ku", "an", "漢"))
    training = {"ab": shared_text, "aa": shared_text, "bb": distinct_text}
    reference_profiles = {
        lang: build_profile(text, 60) for lang, text in sorted(training.items())
    }

    def predict_language(text):
        profile = build_profile(text, 40)
        distances = {
            lang: sum(
                abs(ngrams.index(g) - rank) if g in ngrams else 60
                for rank, g in enumerate(profile)
            )
            for lang, ngrams in reference_profiles.items()
        }
        best = min(distances, key=distances.get)
        return (
            (best, round(1 - distances[best] / (60 * len(profile)), 9))
            if profile
            else ("und", 0)
        )

    rows = [*training.items(), (None, "unlabelled"), ("cc", None), ("dd", "123")]
    profiles = language_id.train_profiles(
        make_dataframe(spark, rows, "lang string, text string"), size=60
    )
    docs = [*EDGE_CASE_DOCS, (1, "Kuzé 漢an"), (2, "qqq")]
    docs_df = make_docs_with_extra_columns(spark, docs, "score")
    result = language_id.identify_languages(docs_df, profiles, text_grams=40)
    actual = result.select("doc_id", "lang_pred", F.round("score", 9))
    assert to_multiset(actual) == to_multiset(
        (doc_id, *predict_language(text)) for doc_id, text in docs
    )
    assert_extra_columns_preserved(result.collect())
