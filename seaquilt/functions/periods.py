"""Calendar expressions over ``date``, ``year`` and ``month`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    date_add,
    expr,
    getbit,
    lit,
    make_date,
    sequence,
    transform,
    when,
)


def month_start() -> Column:
    return make_date("year", "month", lit(1))


def day_bitmask(condition: Column | bool = True) -> Column:
    """Aggregate one month's rows into a bitmask of the days on which any row meets the condition.

    This shuffles one row per month, whereas a distinct count of dates would shuffle one per day.
    """
    return bit_or(
        when(lit(condition), expr("shiftleft(1L, day(date) - 1)")).otherwise(0)
    )


def bitmask_to_dates(bitmask: Column) -> Column:
    """Decode a :func:`day_bitmask` into an array of dates in the row's month."""
    offsets = F.filter(sequence(lit(0), lit(30)), lambda bit: getbit(bitmask, bit) == 1)
    return transform(offsets, lambda offset: date_add(month_start(), offset))
