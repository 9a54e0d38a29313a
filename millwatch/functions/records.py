"""Helpers for building structs and exploding them into columns and rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, named_struct


def make_struct(**members: Column | str | float) -> Column:
    """Build a struct with the given fields. Non-Column values, including strings, are treated as literals."""
    return named_struct(*(lit(item) for pair in members.items() for item in pair))


def explode_records(records: Iterable[Column | str]) -> Column:
    """Explode ``records`` into one row per struct, with its fields as columns. Use in ``select``."""
    return inline(array(*records))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive ``columns`` in a generator so downstream filters do not recompute them. Use in ``select``.

    The optimizer inlines a regular column's expression into every filter that references it. Generators
    are opaque to it, but filters on other columns are still pushed down.
    """
    return explode_records([make_struct(**columns)])


def first_match(cases: Iterable[tuple[Column, Column | str | int]]) -> Column:
    """Return the value of the first ``(condition, value)`` pair whose condition is true, or null if none match."""
    case_expr = F
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr
