"""Row predicates over many columns and the 32-bit wrap of over-wide counters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _any(conds: list[Column]) -> Column:
    """True when any condition holds; a NULL condition counts as false.

    Written as a count of true conditions rather than a chain of ORs: the optimizer's
    constraint propagation expands a negated OR over dozens of columns into one
    constraint per column and per alias, which can exhaust the driver while planning.
    """
    if not conds:
        return F.lit(False)
    flags = [F.coalesce(c, F.lit(False)).cast("int") for c in conds]
    return reduce(lambda a, b: a + b, flags) > F.lit(0)


def any_null(columns: list[str]) -> Column:
    return _any([F.col(c).isNull() for c in columns])


def any_nan(float_cols: list[str]) -> Column:
    return _any([F.isnan(F.col(c)) for c in float_cols])


def any_infinite(float_cols: list[str]) -> Column:
    return _any([F.col(c).isin(_INF, -_INF) for c in float_cols])


def wrap_int32(c: str | Column) -> Column:
    """Keep the low 32 bits of an integer as a two's-complement int (2^32 + 5 gives 5).

    This is what a non-ANSI cast of bigint to int does; it never fails on wide values.
    """
    col = F.col(c) if isinstance(c, str) else c
    low = F.pmod(col.cast("bigint"), F.lit(4294967296))
    return F.when(low >= F.lit(2147483648), low - F.lit(4294967296)).otherwise(low).cast("int")
