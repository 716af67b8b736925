"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers,
which ``numpy.frombuffer(ids, "<u4")`` reads without a copy. Every function works row by row, so
there is no shuffle and duplicate rows are preserved.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from seaquilt.llm.columns import text_or_empty
from seaquilt.llm.frames import with_struct_fields
from seaquilt.llm.merge_tree import REMOVED_TOKEN, MergeTable
from seaquilt.llm.tasks import TextFunction, WordCache, map_texts
from seaquilt.llm.vocabularies import read_tokenizer

ID_TYPE = np.dtype("<u4")

# Unicode whitespace. Pre-tokens never cross the start of a whitespace run, so text can split there.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_PATTERN = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")
# Bytes that map to their own code point in a vocabulary. The rest map to code points from 256 up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column of packed ids. Null or empty text produces no tokens.

    No special tokens are added, but any that appear literally in the text get their own id.
    """
    vocabulary = _broadcast_vocabulary(docs, tokenizer_path)
    ids = map_texts(
        text_or_empty(text_col), "binary", lambda: Encoder(vocabulary.value).encode
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add a ``decoded`` column with the text of the packed ids, including special tokens.

    Null decodes to an empty string. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = _broadcast_vocabulary(df, tokenizer_path)

    def decode_batch(packed: pa.Array) -> pa.Array:
        tokens = vocabulary.value["tokens"]
        return pa.array(
            (_decode_ids(ids.as_py() or b"", tokens) for ids in packed), pa.string()
        )

    return df.withColumn("decoded", arrow_udf(decode_batch, "string")(ids_col))


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in one Python UDF instead of two."""
    vocabulary = _broadcast_vocabulary(docs, tokenizer_path)

    def make_round_trip_fn() -> TextFunction:
        encoder = Encoder(vocabulary.value)
        tokens = vocabulary.value["tokens"]
        return lambda texts: [
            (ids, _decode_ids(ids, tokens)) for ids in encoder.encode(texts)
        ]

    result = map_texts(
        text_or_empty(text_col), "token_ids binary, decoded string", make_round_trip_fn
    )
    return with_struct_fields(docs, result)


def count_token_ids(ids_col: str) -> Column:
    return (octet_length(ids_col) / ID_TYPE.itemsize).cast("long")


class Encoder:
    """A per-task BPE encoder that caches the token ids of each distinct word."""

    def __init__(self, vocabulary: dict):
        self._merges = MergeTable(vocabulary["merges"])
        self._symbol_ids = vocabulary["symbol_ids"]
        self._special = vocabulary["special"]
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: list[str]) -> list[bytes]:
        return list(map(b"".join, self._memo.look_up(list(map(self._words, texts)))))

    def _words(self, text: str) -> list[str]:
        words = []
        for part in self._special_pattern.split(text):
            words += [part] if part in self._special else _WORD_PATTERN.findall(part)
        return words

    def _encode_words(self, words: list[str]) -> list[bytes]:
        pre_tokens = [pre_token for word in words for pre_token, _ in self._split(word)]
        symbols = self._symbol_ids[
            np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        ]
        merged = self._merges.apply(
            symbols, np.fromiter(map(len, pre_tokens), np.int64)
        )
        token_positions = np.flatnonzero(merged != REMOVED_TOKEN)
        packed = merged[token_positions].astype(ID_TYPE).tobytes()
        byte_ends = np.cumsum([0, *(len(word.encode()) for word in words)])
        bounds = pairwise(
            (np.searchsorted(token_positions, byte_ends) * ID_TYPE.itemsize).tolist()
        )
        return [
            self._special.get(word) or packed[a:b]
            for word, (a, b) in zip(words, bounds)
        ]


def load_vocabulary(path: str) -> dict:
    """Load lookup tables from a tokenizers JSON file. Only plain byte-level BPE is accepted."""
    config = json.loads(read_tokenizer(path))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = config["model"]["vocab"]
    added = config["added_tokens"]
    non_printable = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    byte_map = {byte: byte for byte in _VISIBLE_BYTES} | dict(
        enumerate(non_printable, 256)
    )

    tokens = {
        i: token.translate(byte_map).encode("latin-1", "replace")
        for token, i in ids.items()
    }
    tokens |= {token["id"]: token["content"].encode() for token in added}
    symbol_ids = np.full(max(byte_map) + 1, REMOVED_TOKEN)
    symbol_ids[list(byte_map)] = [ids[chr(code_point)] for code_point in byte_map]
    raw_merges = config["model"]["merges"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges)
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    return {
        "tokens": pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary()
        ),
        "symbol_ids": symbol_ids,
        "merges": np.array(merges, np.int64).reshape(-1, 3),
        "special": {
            token["content"]: np.array(token["id"], ID_TYPE).tobytes()
            for token in added
        },
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, options))
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )


def _broadcast_vocabulary(df: DataFrame, path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(load_vocabulary(path))


def _decode_ids(packed: bytes, tokens: pa.Array) -> str:
    ids = np.frombuffer(packed, ID_TYPE)
    pieces = tokens.take(ids[ids < len(tokens)])
    return (
        pieces.buffers()[2][: pieces.total_values_length]
        .to_pybytes()
        .decode(errors="replace")
    )
