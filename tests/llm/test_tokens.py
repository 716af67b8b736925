"""Test token counts and BPE against the reference tokenizer libraries."""

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seaquilt.llm import bpe, queries
from seaquilt.llm.tasks import WordCache
from seaquilt.llm.token_counts import count_tokens
from seaquilt.llm.vocabularies import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    to_multiset,
    make_docs_with_extra_columns,
    read_sample_docs,
    sha256,
    write_corpus,
)
from tests.support import make_dataframe

BYTE_BPE = tokenizer_path("byte_bpe_50k.json")
WORD_BPE = tokenizer_path("word_bpe_49k.json")
EDGE_CASE_TEXTS = [
    "a" * 30_000,
    " " * 3_000 + "x\n\n  y \t",
    "<|endoftext|><|startoftext|> <|ENDOFTEXT|>  <|endoftext|>\n",
    "I'll 'S don't ́x  　 y​ \x1f\x85z",
    "spaced  out\ttext",
    " spaced out text\n",
]


@pytest.fixture(scope="module")
def docs(data_dir):
    return [
        *read_sample_docs(data_dir),
        *EDGE_CASE_DOCS,
        *enumerate(EDGE_CASE_TEXTS, 20_000),
    ]


@pytest.fixture(scope="module")
def encoders():
    return bpe.Encoder(bpe.load_vocabulary(BYTE_BPE)), Tokenizer.from_file(BYTE_BPE)


def reference_token_ids(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_token_counts_match_reference(spark, docs, tmp_path, as_on_a_cluster):
    ids = reference_token_ids(Tokenizer.from_file(WORD_BPE), [text for _, text in docs])
    expected = [
        (doc_id, len((text or "").encode()), len(tokens), len(tokens) > 2048)
        for (doc_id, text), tokens in zip(docs, ids)
    ]
    assert to_multiset(
        queries.token_counts(spark, write_corpus(tmp_path, documents=docs))
    ) == to_multiset(expected)


def test_only_distinct_cache_misses_are_encoded_and_cached(spark, tmp_path):
    def count_with_cache(texts, path=WORD_BPE):
        counts_df = count_tokens(
            make_docs_with_extra_columns(spark, enumerate(texts), "n_tokens"),
            path,
            tmp_path,
        )
        return [(row.n_tokens, row.cached) for row in sorted(counts_df.collect())]

    assert count_with_cache(["one two", "one two", " one\ttwo\n"]) == [(2, False)] * 3
    assert count_with_cache(["one  two", "three"]) == [(2, True), (1, False)]
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert count_with_cache(["one two", "one  two"], BYTE_BPE) == [
        (2, False),
        (3, False),
    ]


def test_count_tokens_supports_sentencepiece_models(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    expected = map(
        len,
        sentencepiece.SentencePieceProcessor(model_file=path).encode(EDGE_CASE_TEXTS),
    )
    counts_df = count_tokens(
        make_docs_with_extra_columns(spark, enumerate(EDGE_CASE_TEXTS)), path
    )
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(
        enumerate(expected)
    )


def test_word_cache_is_cleared_when_full():
    computed = []
    cache = WordCache(
        lambda words: computed.extend(words) or map(len, words), capacity=2
    )
    for words in (["a", "bb", "a"], ["a", "ccc"], ["a"]):
        assert [list(values) for values in cache.look_up([words])] == [
            list(map(len, words))
        ]
    assert sorted(computed) == ["a", "a", "bb", "ccc"]


def test_token_ids_and_decoded_texts_match_reference(spark, docs, encoders, tmp_path):
    _, reference = encoders
    expected = [
        (
            i,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(reference.decode(ids, False)),
        )
        for (i, _), ids in zip(
            docs, reference_token_ids(reference, [text for _, text in docs])
        )
    ]
    result = queries.bpe_round_trip(spark, write_corpus(tmp_path, documents=docs))
    assert to_multiset(result) == to_multiset(expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.text("ab 's\n\xa0.1") | st.text("aet", min_size=100), max_size=4
    )
)
def test_encoding_arbitrary_text_matches_reference(encoders, texts):
    encoder, reference = encoders
    ids = [np.frombuffer(packed, "<u4").tolist() for packed in encoder.encode(texts)]
    assert ids == reference_token_ids(reference, texts)


def test_encode_decode_round_trip(spark):
    encoded_df = bpe.encode(
        make_docs_with_extra_columns(spark, EDGE_CASE_DOCS, "token_ids", "decoded"),
        BYTE_BPE,
    )
    rows = bpe.decode(encoded_df, BYTE_BPE).collect()
    assert [row.decoded for row in rows] == [text or "" for _, text in EDGE_CASE_DOCS]
    assert_extra_columns_preserved(rows)


def test_decoding_invalid_sequences_matches_reference(spark, encoders):
    sequences = [[], [127], [172, 253, 64], [999_999, 50256]]
    packed = [(np.array(ids, "<u4").tobytes(),) for ids in sequences]
    rows = bpe.decode(
        make_dataframe(spark, [*packed, (None,)], "token_ids binary"), BYTE_BPE
    ).collect()
    assert [row.decoded for row in rows] == [
        *encoders[1].decode_batch(sequences, False),
        "",
    ]


def test_load_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(WORD_BPE)
