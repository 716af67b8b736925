"""Strict parsers for raw string columns. Malformed values become null, even in ANSI mode.

These run on every row of the archive, so they guard Spark's built-in casts with byte
comparisons. Regular expressions would be several times slower.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, rint, when

# Spark's cast also accepts Java literals such as 1d, 1f and 0x1p3; these letters identify them.
_JAVA_LITERAL_LETTERS = "dDfFxX"


def parse_decimal(col_name: str) -> Column:
    """Parse a double with optional sign, fraction and exponent. The result may be non-finite."""
    return _cast_unless_containing(col_name, "DOUBLE", _JAVA_LITERAL_LETTERS)


def parse_decimal_fast(col_name: str) -> Column:
    """Parse like :func:`parse_decimal`, with a fast path for columns of mostly integers."""
    return coalesce(
        _cast_unless_containing(col_name, "BIGINT", "."), parse_decimal(col_name)
    )


def finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)


def non_negative_or_null(value: Column) -> Column:
    """Return the value if it is finite and non-negative, otherwise null."""
    return when((value >= 0) & (value < math.inf), F.abs(value))


def integer_or_null(value: Column, min_value: int, max_value: int) -> Column:
    """Cast to long if the value is an integer within the inclusive bounds, else return null."""
    return when(
        (value == rint(value)) & value.between(min_value, max_value), value.cast("long")
    )


def parse_iso_date(col_name: str) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, rejecting surrounding whitespace."""
    binary_sql = f"CAST(`{col_name}` AS BINARY)"
    well_formed = f"""octet_length(`{col_name}`) = 10 AND `{col_name}` >= '0001'
        AND substr({binary_sql}, 5, 1) = binary('-') AND substr({binary_sql}, 8, 1) = binary('-')
        AND substr({binary_sql}, 10, 1) >= binary('0') AND NOT endswith(`{col_name}`, 'T')"""
    return expr(f"IF({well_formed}, try_cast(`{col_name}` AS DATE), NULL)")


def _cast_unless_containing(col_name: str, sql_type: str, invalid_chars: str) -> Column:
    # A failed cast throws internally, which is slow, so also reject empty strings and words first.
    checks = [f"`{col_name}` > ''", f"`{col_name}` < 'A'"]
    checks += [f"NOT contains(`{col_name}`, '{char}')" for char in invalid_chars]
    return expr(
        f"IF({' AND '.join(checks)}, try_cast(`{col_name}` AS {sql_type}), NULL)"
    )
