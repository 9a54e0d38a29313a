"""Floating-point helpers for finiteness checks, rounding error and exact literals."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, var_pop, when

# Distances and slopes below this magnitude are rounding error and are treated as 0.
NOISE_FLOOR = 1e-9


def is_finite(value: Column | str) -> Column:
    """Check whether ``value`` is finite, returning null for null input.

    A range check would be pushed down to Parquet statistics, which ignore NaN.
    """
    return F.abs(value) < math.inf


def all_finite(col_names: Iterable[str]) -> Column:
    return expr(
        " AND ".join(f"abs(`{name}`) < {sql_literal(math.inf)}" for name in col_names)
    )


def finite_or_null(col_name: str) -> Column:
    return when(is_finite(col_name), col(col_name))


def zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < NOISE_FLOOR, 0.0).otherwise(value)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``terms``, added from left to right."""
    return reduce(add, terms)


def population_variance(value: Column | str) -> Column:
    """Compute the population variance, which is exactly 0 for equal values however partial aggregates are merged."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def array_literal(values: Iterable) -> Column:
    """Build a possibly nested array literal of doubles in one JVM call, whereas ``lit`` needs one per value."""
    return expr(sql_literal(values))


def sql_literal(value: float | Iterable | None) -> str:
    """Format a double or an array of doubles as a SQL literal that round-trips exactly."""
    if isinstance(value, Iterable):
        return f"array({', '.join(map(sql_literal, value))})"
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"
