"""Helpers for applying Python functions to text columns with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

TextFunction = Callable[[list[str]], Sequence[Any]]


def map_texts(
    text: Column, result_type: str, mapper_factory: Callable[[], TextFunction]
) -> Column:
    """Map each text to one result in an Arrow UDF. Each task calls ``mapper_factory`` once."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            for _, texts in text_slices(batch):
                yield pa.array(mapper(texts), arrow_type)

    return arrow_udf(map_batches, spark_type)(text.cast("binary"))


def make_text_mapper(function: Callable[[str], Any]) -> Callable[[], TextFunction]:
    """Wrap a single-text function that needs no setup as a mapper factory for :func:`map_texts`."""
    return lambda: lambda texts: list(map(function, texts))


def text_slices(encoded: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Decode UTF-8 texts in chunks of about 1 MiB, yielding each chunk's row slice and texts."""
    lengths = pc.binary_length(encoded).to_numpy()
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // SLICE_BYTES, return_index=True
    )
    for start, stop in pairwise([*starts.tolist(), len(encoded)]):
        texts = [
            raw.decode(errors="replace") for raw in encoded[start:stop].to_pylist()
        ]
        yield slice(start, stop), texts


class WordCache:
    """A task-local cache of per-word results, cleared when it exceeds its capacity."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable[Any]], capacity: int = 600_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, Any] = {}
        self._characters = 0

    def look_up(self, texts: list[list[str]]) -> list[Iterator[Any]]:
        """Return an iterator of per-word results for each text. Consume them before the next call."""
        if max(len(self._known), self._characters // 16) > self._capacity:
            self._known, self._characters = {}, 0
        misses = list(set().union(*texts).difference(self._known))
        if misses:
            self._known.update(zip(misses, self._compute(misses), strict=True))
            self._characters += sum(map(len, misses))
        return [map(self._known.__getitem__, words) for words in texts]
