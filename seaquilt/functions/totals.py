"""Sum aggregates that handle nulls differently from ``F.sum``, which skips them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, when


def sum_or_zero(col: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(col), lit(0))


def sum_if_complete(col: Column | str) -> Column:
    """Return the sum, or null if any value is null."""
    return when(count(col) == count("*"), F.sum(col))
