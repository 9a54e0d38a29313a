"""Strict JSON parsing.

``from_json`` with a typed schema is fast, but it cannot distinguish truncated input from a type mismatch,
and one bad array element invalidates the others. Spark's ``variant`` type rejects malformed JSON outright
and preserves each value's original type, at three times the cost. The typed parser therefore handles
fully valid objects, which make up nearly all device messages, and the rest fall back to variant parsing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_FIRST_CHAR_PATTERN = r"(?s)^[ \t\r\n]*(.?)"
_QUOTED_NUMBER_PATTERN = r'^" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *"$'
_NON_FINITE_PATTERN = r'^"(NaN|-?Infinity)"$'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Maps the first three letters of a Spark type name to its JSON type name.
_TYPE_NAMES = {
    "BIG": "long",
    "DEC": "double",
    "DOU": "double",
    "STR": "string",
    "BOO": "boolean",
    "OBJ": "struct",
    "ARR": "array",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. Spark only supports this as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def transform_if_valid(
    text: Column, schema: StructType, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the leading JSON object in ``text``, or return null if it fails to parse with ``schema``."""
    parse_schema = StructType([*schema, StructField("_fault", StringType())])
    options = _STRICT_JSON_OPTIONS | {
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "_fault",
    }
    result = _bind_once(
        from_json(text, parse_schema, options),
        lambda value: when(value["_fault"].isNull(), func(value)),
    )
    return when(text.startswith("{"), result)


def items(text: Column, item_type: DataType) -> Column:
    """Parse the leading JSON value in ``text`` into an array of items, cast from variant to ``item_type``.

    An object yields one item and an array yields one per element. Blank or null text yields an empty array,
    and anything else yields null.
    """
    first_char = regexp_extract(text, _FIRST_CHAR_PATTERN, 1)

    def to_items(value: Column) -> Column:
        return when(first_char == "[", value.try_cast(ArrayType(item_type))).when(
            (first_char == "{") & value.isNotNull(), array(value.try_cast(item_type))
        )

    return when(
        first_char != "", _bind_once(_parse_first_value(text), to_items)
    ).otherwise(array())


def count_items_if_single_value(text: Column) -> Column:
    """Count the :func:`items` in ``text``, or return null unless it is exactly one JSON object or array.

    The parser ignores trailing content. To detect it, the text is wrapped in an array with its own hash, which it
    cannot contain, as a sentinel. The sentinel is the second element only if there is no trailing content.
    """
    sentinel = md5(text)
    wrapped = _parse_first_value(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    ).try_cast("array<variant>")

    def count_items(values: Column) -> Column:
        n_items = coalesce(
            array_size(get(values, 0).try_cast("array<variant>")), lit(1)
        )
        return when(get(values, 1).try_cast("string") == sentinel, n_items)

    return when(
        regexp_extract(text, _FIRST_CHAR_PATTERN, 1).isin("{", "["),
        _bind_once(wrapped, count_items),
    )


def to_variant_schema(schema: StructType) -> StructType:
    """Recursively replace the type of every non-struct field in ``schema`` with variant."""
    fields = (
        StructField(
            field.name,
            (
                to_variant_schema(field.dataType)
                if isinstance(field.dataType, StructType)
                else VariantType()
            ),
        )
        for field in schema
    )
    return StructType(list(fields))


def variant_to_long(variant: Column) -> Column:
    """Cast a variant to long if it was written as an unquoted 64-bit integer, otherwise return null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.cast("bigint"))


def json_to_double(value_json: Column, allow_quoted_numbers: bool) -> Column:
    """Parse the ``to_json`` output of a variant as a double, or return null if it is not numeric.

    NaN and infinities are accepted with or without quotes. Other numeric strings require ``allow_quoted_numbers``.
    """
    starts_with_sign_or_digit = value_json.between("-", ":")
    quoted_pattern = (
        f"{_QUOTED_NUMBER_PATTERN}|{_NON_FINITE_PATTERN}"
        if allow_quoted_numbers
        else _NON_FINITE_PATTERN
    )
    unquoted = btrim(value_json, lit('" '))
    return (
        when(starts_with_sign_or_digit, value_json)
        .when(value_json.rlike(quoted_pattern), unquoted)
        .cast("double")
    )


def json_type_name(variant: Column) -> Column:
    """Return a variant's JSON type (long, double, string, boolean, struct or array), or null for a null value."""
    type_names = create_map(
        *(lit(item) for pair in _TYPE_NAMES.items() for item in pair)
    )
    return type_names[schema_of_variant(variant).substr(1, 3)]


def _parse_first_value(text: Column) -> Column:
    """Parse the leading JSON value in ``text`` as a variant, or return null if it is malformed.

    Unquoted ``NaN``, ``Infinity`` and ``-Infinity`` are accepted. Spark would also accept ``+INF``,
    ``-INF`` and ``+Infinity``; escaping their ``I`` makes them parse errors without altering string values.
    """
    escaped = regexp_replace(text, r"I(?:(?<=\+I)|(?<=-I)(?=NF))", r"\\u0049")
    return from_json(
        escaped, "root variant", _STRICT_JSON_OPTIONS | {"singleVariantColumn": "root"}
    )["root"]


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]
