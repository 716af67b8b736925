"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def hash128(*values: Column) -> Column:
    """Return a struct of two 64-bit hashes. A single one would collide over billions of values."""
    return struct(
        xxhash64(*values).alias("high"), xxhash64(lit(1), *values).alias("low")
    )


def doc_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id.

    Keys sort by ``id``, nulls last. Their type matches the one read back from Parquet. Otherwise a
    join would add a cast, and an adjacent aggregation would shuffle the texts a second time.
    """
    doc_id = col(id_col).cast("long")
    key = struct(doc_id.isNull(), doc_id, xxhash64(text_or_empty(text_col)))
    return key.cast("struct<no_id boolean, id long, text_hash long>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` use it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine``.

    Each step doubles the stride. This avoids appending to an array, which copies the whole array.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_step = floor(log2(size(array) + 1)).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)
