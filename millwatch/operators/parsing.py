"""Parse JSON payloads into typed readings. Shared by file, batch and streaming inputs."""

from __future__ import annotations

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    forall,
    isnotnull,
    isnull,
    posexplode,
    posexplode_outer,
    size,
    split,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType

from millwatch.functions import json_values
from millwatch.functions.numbers import is_finite, total
from millwatch.functions.records import first_match, make_struct
from millwatch.sensors import Sensor


class InputError(ValueError):
    """Raised when a job in strict mode encounters a malformed payload or an unusable reading."""


def parse_readings(
    raw_df: DataFrame,
    sensor: Sensor,
    text_column: str = "payload",
    quoted_numbers: bool = False,
) -> DataFrame:
    """Parse payloads into one row per reading, plus one row per payload with no readings. No shuffle is needed.

    The other columns of ``raw_df`` are repeated on each row, followed by:

    * ``item_no``: the reading's position in its payload, or 0 if the payload has no readings;
    * the sensor's columns, each null if it is missing or has the wrong type;
    * ``n_quoted``: the number of quoted features (only with ``quoted_numbers``, which accepts numbers in quotes);
    * ``reason``: null for a usable reading, ``missing_field`` or ``non_finite`` for an unusable one,
      ``empty`` or ``malformed`` for a payload with no readings;
    * ``bad_field``: the first feature to which the reason applies.

    ``text_column`` keeps the raw payload only on its first unusable row, so that a long array
    is not stored once per element.
    """
    json_values.allow_duplicate_keys(raw_df.sparkSession)
    payload = col(text_column)
    readings = col("_readings")
    payload_row_index = when(
        size(readings) > 1, _first_unusable_index(readings, sensor)
    ).otherwise(0)
    exploded = (
        raw_df.withColumn("_readings", _readings(payload, sensor, quoted_numbers))
        .withColumns(
            {"_is_malformed": readings.isNull(), "_keeps_text": payload_row_index}
        )
        .select("*", posexplode_outer(readings).alias("_position", "_reading"))
        .select("*", zeroifnull("_position").alias("item_no"), "_reading.*")
    )

    first_missing = first_match((isnull(name), name) for name in sensor.features)
    first_non_finite = first_match((~is_finite(name), name) for name in sensor.features)
    reason = (
        when(col("_is_malformed"), "malformed")
        .when(isnull("_position"), "empty")
        .when(first_missing.isNotNull(), "missing_field")
        .when(first_non_finite.isNotNull(), "non_finite")
    )
    validation_cols = {
        "reason": reason,
        "bad_field": when(
            isnotnull("_position"), coalesce(first_missing, first_non_finite)
        ),
        text_column: when(
            reason.isNotNull() & (col("item_no") == col("_keeps_text")), payload
        ),
    }
    extra_cols = ["n_quoted"] if quoted_numbers else []
    return exploded.withColumns(validation_cols).select(
        *raw_df.columns, "item_no", *sensor.columns, *extra_cols, "reason", "bad_field"
    )


def is_reading() -> Column:
    """Whether a row of :func:`parse_readings` is a reading, usable or not."""
    return isnull("reason") | isnotnull("bad_field")


def is_usable() -> Column:
    """Whether a row of :func:`parse_readings` is a reading whose features are all finite."""
    return isnull("reason")


def is_reject() -> Column:
    """Whether a row of :func:`parse_readings` is a malformed payload or an unusable reading."""
    return col("reason") != "empty"


def require_no_rejects(parsed: DataFrame, id_column: str) -> None:
    """Raise an :class:`InputError` if ``parsed`` contains a rejected row, identifying it by ``id_column``."""
    rejected_row = (
        parsed.filter(is_reject())
        .select(id_column, "item_no", "reason", "bad_field")
        .first()
    )
    if rejected_row:
        raise InputError(f"unusable input: {rejected_row.asDict()}")


def split_lines(df: DataFrame, text_column: str) -> DataFrame:
    """Explode ``text_column`` into one row per line, with a 1-based ``line_no``."""
    other_cols = [name for name in df.columns if name != text_column]
    lines = df.select(
        *other_cols, posexplode(split(text_column, "\n")).alias("line_no", text_column)
    )
    return lines.withColumn("line_no", col("line_no") + 1)


def extract_scalar_fields(item: Column, sensor: Sensor) -> dict[str, Column]:
    """Extract the scalar fields of a reading in the nested message schema, keyed by output column name."""
    return {field.column: reduce(getitem, field.path, item) for field in sensor.fields}


def _readings(payload: Column, sensor: Sensor, quoted_numbers: bool) -> Column:
    """Parse ``payload`` into an array of readings with the sensor's columns and ``n_quoted``; null if malformed."""
    integer_cols = {
        field.column for field in sensor.fields if isinstance(field.data_type, LongType)
    }

    def extract_raw_values(item: Column) -> Column:
        values = {
            name: (
                json_values.variant_to_long(variant)
                if name in integer_cols
                else to_json(variant)
            )
            for name, variant in extract_scalar_fields(item, sensor).items()
        }
        return make_struct(**values)

    def cast_values(raw: Column) -> Column:
        values = {
            name: (
                raw[name]
                if name in integer_cols
                else json_values.json_to_double(raw[name], quoted_numbers)
            )
            for name in sensor.columns
        }
        quoted_flags = (
            raw[name].startswith('"').cast("int") for name in sensor.features
        )
        return make_struct(
            **values, n_quoted=total(quoted_flags) if quoted_numbers else 0
        )

    schema = sensor.message_schema
    return coalesce(
        json_values.transform_if_valid(
            payload,
            schema,
            lambda item: array(
                make_struct(**extract_scalar_fields(item, sensor), n_quoted=0)
            ),
        ),
        transform(
            transform(
                json_values.items(payload, json_values.to_variant_schema(schema)),
                extract_raw_values,
            ),
            cast_values,
        ),
    )


def _first_unusable_index(readings: Column, sensor: Sensor) -> Column:
    def has_finite_features(reading: Column) -> Column:
        return forall(
            array(*(reading[name] for name in sensor.features)), is_finite
        ).eqNullSafe(True)

    return array_position(transform(readings, has_finite_features), False) - 1
