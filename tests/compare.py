"""Compare result tables, ignoring row order and allowing for floating-point error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual, expected = (
        sorted(_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert _is_close(left, right), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _rows(table: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return list(map(tuple, table.collect() if isinstance(table, DataFrame) else table))


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    """Sort by exactly compared values first, so rounding errors cannot reorder rows that differ in them."""
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value:.6g}" if isinstance(value, float) else str(value) for value in row
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
