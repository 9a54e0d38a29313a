"""Feature vectors and Euclidean distances.

Squared terms are always summed in feature order, so every code path produces bit-identical distances.
Distances are built as SQL strings because the Column API makes several JVM calls per term.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr

from millwatch.functions.numbers import sql_literal, total
from millwatch.model import Scaling, Vector

# The JVM does not JIT-compile methods over 8,000 bytes, and generated code above that limit runs
# dozens of times slower. Each term takes about 40 bytes, so this leaves half for other operators.
MAX_INLINE_TERMS = 100


def can_inline_distances(centers: Sequence[Vector]) -> bool:
    """Return whether the distances to all ``centers`` can be inlined as a single flat expression."""
    return len(centers) * len(centers[0]) <= MAX_INLINE_TERMS


def squared_norm(coordinates: Iterable[Column]) -> Column:
    return total(value * value for value in coordinates)


def squared_distance(col_names: Collection[str], center: Vector | str) -> Column:
    """Return the squared distance from the point in ``col_names`` to ``center``, a vector or an array column name."""
    return expr(_squared_distance_sql(col_names, center))


def squared_distances(col_names: Collection[str], centers: Sequence[Vector]) -> Column:
    """Return an array of the squared distances to each of ``centers``."""
    if can_inline_distances(centers):
        return array(*(squared_distance(col_names, center) for center in centers))
    return expr(
        f"transform({sql_literal(centers)}, _center -> {_squared_distance_sql(col_names, '_center')})"
    )


def standardize_features(
    features: Sequence[str], scaling: Scaling | None
) -> list[Column]:
    """Return the feature columns, standardized with the model's ``scaling`` if it has one."""
    values = [col(name) for name in features]
    if scaling is None:
        return values
    # Zero-variance features map to 0, but null values must stay null and non-finite values non-finite.
    return [
        (value - mean) / stddev if stddev else value - value
        for value, mean, stddev in zip(
            values, scaling.means, scaling.stddevs, strict=True
        )
    ]


def _squared_distance_sql(col_names: Collection[str], center: Vector | str) -> str:
    if isinstance(center, str):
        coordinates = [f"`{center}`[{axis}]" for axis in range(len(col_names))]
    else:
        coordinates = map(sql_literal, center)
    diffs = (
        f"(`{name}` - {coordinate})"
        for name, coordinate in zip(col_names, coordinates, strict=True)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)
