"""Input data quality checks: profile senders and files, and find data that the schemas would drop."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    isnotnull,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from millwatch.functions import json_values
from millwatch.functions.numbers import finite_or_null, population_variance, total
from millwatch.functions.records import (
    with_pushdown_barrier,
    first_match,
    explode_records,
    make_struct,
)
from millwatch.operators.parsing import is_reading, is_usable, parse_readings
from millwatch.sensors import Sensor

_OBJECT = MapType(StringType(), VariantType())


def summarize_sender_quality(messages: DataFrame, sensor: Sensor) -> DataFrame:
    """Count messages (total, empty, malformed) and readings (total, usable) per ``message_key``."""
    return (
        parse_readings(messages.select("message_key", "payload"), sensor)
        .groupBy("message_key")
        .agg(
            count_if(col("item_no") == 0).alias("n_messages"),
            count_if(col("reason") == "empty").alias("n_empty"),
            count_if(col("reason") == "malformed").alias("n_malformed"),
            count_if(is_reading()).alias("n_readings"),
            count_if(is_usable()).alias("n_usable"),
        )
    )


def find_unknown_fields(messages: DataFrame, sensor: Sensor) -> DataFrame:
    """Return the fields not in the sensor's schema, with their counts and first and last arrival times."""
    is_known = first_match(
        (col("parent") == parent, col("field_name").isin(names))
        for parent, names in _known_fields_by_parent(sensor).items()
    )
    # Nearly all payloads contain exactly the schema's fields in order, so they can skip parsing.
    nonstandard_messages = messages.filter(
        ~col("payload").rlike(f"^{_build_schema_regex(sensor.message_schema)}")
    )
    return (
        _explode_fields(
            nonstandard_messages.select("arrived_at", "payload"), "payload", sensor
        )
        .filter(~is_known)
        .groupBy("parent", "field_name")
        .agg(
            count("*").alias("n_readings"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def infer_fields(documents: DataFrame, sensor: Sensor) -> DataFrame:
    """Return each field in the documents' readings, with the narrowest type that fits all its values.

    A mix of longs and doubles widens to ``double``. Any other mix, or an all-null field, falls back to ``string``.
    """
    value_type = col("kind")
    inferred_type = (
        when(F.min(value_type) == F.max(value_type), F.min(value_type))
        .when(every(value_type.isin("long", "double")), "double")
        .otherwise("string")
    )
    return (
        _explode_fields(documents.select("content"), "content", sensor)
        .groupBy(
            "parent",
            "field_name",
            json_values.json_type_name(col("value")).alias("kind"),
        )
        .count()
        .groupBy("parent", "field_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("count").alias("n_present"),
            F.sum(when(value_type.isNull(), col("count")).otherwise(0)).alias("n_null"),
        )
    )


def audit_whole_file_reads(documents: DataFrame) -> DataFrame:
    """Count the JSON documents in each file and the readings that follow the first document.

    Blank and single-document files are classified in the JVM, and unreadable files get the status
    ``hidden``. Spark's JSON functions do not report where a value ends, so the remaining files are
    parsed in a Python UDF.
    """

    def audit_content(content: str) -> tuple[str, int, int, int]:
        decoder = json.JSONDecoder(
            object_pairs_hook=len, parse_float=len, parse_int=len
        )
        skip_whitespace = re.compile(r"[ \t\r\n]*").match
        reading_counts = []
        position = skip_whitespace(content).end()
        while content.startswith(("{", "["), position):
            try:
                document, end = decoder.raw_decode(content, position)
            except (ValueError, RecursionError):
                break
            reading_counts.append(len(document) if isinstance(document, list) else 1)
            position = skip_whitespace(content, end).end()
        if not reading_counts:
            return "empty" if position == len(content) else "malformed", 0, 0, 0
        is_complete = len(reading_counts) == 1 and position == len(content)
        return (
            "complete" if is_complete else "partial",
            len(reading_counts),
            reading_counts[0],
            sum(reading_counts[1:]),
        )

    @arrow_udf(
        "struct<status: string, n_documents: bigint, n_first: bigint, n_lost: bigint>"
    )
    def audit_batch(contents: pa.Array) -> pa.Array:
        fields = {
            "status": pa.string(),
            "n_documents": pa.int64(),
            "n_first": pa.int64(),
            "n_lost": pa.int64(),
        }
        results = pa.array(
            list(map(audit_content, contents.drop_null().to_pylist())),
            pa.struct(fields),
        )
        is_resolved = contents.is_null().to_numpy(zero_copy_only=False)
        return results.take(pa.array((~is_resolved).cumsum() - 1, mask=is_resolved))

    def make_result(
        status: str, n_documents: int = 0, n_first: Column | int = 0
    ) -> Column:
        return make_struct(
            status=status, n_documents=n_documents, n_first=n_first, n_lost=0
        )

    json_values.allow_duplicate_keys(documents.sparkSession)
    content = col("content")
    jvm_result = col("settled")
    jvm_audit_expr = (
        when(content.isNull(), make_result("hidden"))
        .when(isnotnull("n_items"), make_result("complete", 1, col("n_items")))
        .when(~content.rlike(r"[^ \t\r\n]"), make_result("empty"))
    )
    return (
        documents.select(
            "*",
            with_pushdown_barrier(
                n_items=json_values.count_items_if_single_value(content)
            ),
        )
        .withColumn("settled", jvm_audit_expr)
        .select(
            "file_id",
            "file_path",
            with_pushdown_barrier(
                settled=jvm_result, rest=when(jvm_result.isNull(), content)
            ),
        )
        .withColumn("audit", coalesce(jvm_result, audit_batch("rest")))
        .select("file_id", "file_path", "audit.*")
    )


def profile_features(readings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Profile each feature: missing values, range, spread and share of the variance in unscaled distances."""

    def build_profile(name: str) -> Column:
        finite_column = f"{name}_finite"
        return make_struct(
            feature=name,
            n_null=count("*") - count(name),
            n_non_finite=count(name) - count(finite_column),
            n_finite=count(finite_column),
            min_value=F.min(finite_column),
            max_value=F.max(finite_column),
            mean_value=avg(finite_column),
            variance=population_variance(finite_column),
        )

    return (
        readings.withColumns(
            {f"{name}_finite": finite_or_null(name) for name in features}
        )
        .agg(*(build_profile(name).alias(name) for name in features))
        .select(
            explode_records(features),
            total(zeroifnull(f"{name}.variance") for name in features).alias("overall"),
        )
        .withColumns(
            {
                "stddev_value": sqrt("variance"),
                "variance_share": try_divide("variance", "overall"),
            }
        )
        .drop("variance", "overall")
    )


def _known_fields_by_parent(sensor: Sensor) -> dict[str, list[str]]:
    """Return the schema's field names keyed by parent field, using '' for the top level."""
    schema = sensor.message_schema
    nested_fields = {
        field.name: field.dataType.names
        for field in schema
        if isinstance(field.dataType, StructType)
    }
    return {"": schema.names, **nested_fields}


def _build_schema_regex(schema: StructType) -> str:
    """Build a regex for a JSON object with exactly the fields of ``schema``, in order, and plain numeric values."""
    field_patterns = (
        rf'"\Q{field.name}\E": ?'
        + (
            _build_schema_regex(field.dataType)
            if isinstance(field.dataType, StructType)
            else r"[-.\d]+"
        )
        for field in schema
    )
    return r"\{" + ", ?".join(field_patterns) + r"\}"


def _explode_fields(df: DataFrame, json_column: str, sensor: Sensor) -> DataFrame:
    """Explode readings and their schema-defined nested objects into ``parent``, ``field_name`` and ``value`` rows."""
    json_values.allow_duplicate_keys(df.sparkSession)
    other_columns = [name for name in df.columns if name != json_column]
    item = col("item")
    objects = (
        make_struct(
            parent=parent, members=item[parent].try_cast(_OBJECT) if parent else item
        )
        for parent in _known_fields_by_parent(sensor)
    )
    return (
        df.select(
            *other_columns,
            explode(json_values.items(col(json_column), _OBJECT)).alias("item"),
        )
        .select(*other_columns, explode_records(objects))
        .select(
            *other_columns, "parent", explode("members").alias("field_name", "value")
        )
    )
