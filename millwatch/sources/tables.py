"""Readers for the plant's data directory, which stores each Parquet table as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from millwatch.model import Model, ModelError
from millwatch.runtime import spread
from millwatch.sensors import PI, PLC, Sensor
from millwatch.sources.documents import read_documents
from millwatch.sources.folders import Folder
from millwatch.sources.registry import Registry, collect_models, get_model
from millwatch.sources.sinks import KeyedTable
from millwatch.sources.topics import MESSAGE_SCHEMA

SCHEMAS = {
    "plc_messages": MESSAGE_SCHEMA,
    "pi_messages": MESSAGE_SCHEMA,
    "plc_documents": "file_id bigint, file_path string, content string",
    "plc_readings": f"reading_id bigint, read_at timestamp_ntz, {PLC.column_ddl}",
    "pi_readings": f"reading_id bigint, read_at timestamp_ntz, machine_id bigint, {PI.column_ddl}",
    "model_centers": "model_name string, cluster_no int, center array<double>",
    "model_thresholds": "model_name string, cluster_no int, threshold double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


@dataclass(frozen=True)
class PlantData:
    """A data directory with optional source overrides. Every job accepts one in place of a path.

    Models in ``registry_dir`` (e.g. published by a training job) take precedence over the directory's
    model tables. ``history_dir`` (e.g. the history written by a stream) replaces ``plc_readings``.
    """

    folder: str
    registry_dir: str | None = None
    history_dir: str | None = None

    @classmethod
    def of(cls, data: Data) -> PlantData:
        return data if isinstance(data, cls) else cls(str(data))


type Data = str | PlantData


def table_path(data_dir: Data, table_name: str) -> str:
    data = PlantData.of(data_dir)
    if table_name == "plc_readings" and data.history_dir:
        return data.history_dir
    return f"{data.folder.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: Data, table_name: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, table_name))
        .select(*schema.names)
    )


def read_landed_readings(
    spark: SparkSession, data_dir: Data, sensor: Sensor
) -> DataFrame:
    return read_table(spark, data_dir, f"{sensor.name}_readings")


def read_training_files(
    spark: SparkSession, data_dir: Data, input_dir: str | None = None
) -> DataFrame:
    """Return one row per training file, from ``input_dir`` if given, otherwise from the documents table."""
    if input_dir:
        return read_documents(spark, input_dir)
    # In a small table, a row group of whole files spans several input splits, but only one split gets its rows.
    return spread(read_table(spark, data_dir, "plc_documents"), splits_per_core=2)


def read_model_tables(
    spark: SparkSession, data_dir: Data
) -> tuple[DataFrame, DataFrame]:
    """Return the saved cluster centers and thresholds."""
    data = PlantData.of(data_dir)
    centers = _read_model_table(
        spark, data, "model_centers", "center", "feature_means", "feature_stddevs"
    )
    return centers, _read_model_table(spark, data, "model_thresholds", "threshold")


def read_all_models(spark: SparkSession, data_dir: Data) -> dict[str, Model]:
    """Load every model that has cluster centers from the two model tables."""
    return collect_models(_read_model_rows(spark, data_dir))


def read_models(spark: SparkSession, data_dir: Data, *names: str) -> list[Model]:
    """Load the named models, raising :class:`ModelError` if any has no cluster centers."""
    models = collect_models(
        _read_model_rows(spark, data_dir).filter(col("model_name").isin(*names))
    )
    return [get_model(models, name) for name in names]


def read_model(spark: SparkSession, data_dir: Data, name: str) -> Model:
    return read_models(spark, data_dir, name)[0]


def get_or_init_registry(
    spark: SparkSession, data_dir: Data, registry_dir: str
) -> Registry:
    """Return the registry at ``registry_dir``, initializing it from the two model tables if it is empty."""
    registry = Registry(spark, registry_dir)
    if not registry.names():
        registry.import_tables(*read_model_tables(spark, data_dir))
    return registry


def stored_anomaly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of anomalies in the landed history, keyed by ``reading_id``."""
    schema = "reading_id bigint, machine_id bigint, cluster_no int, distance double"
    return KeyedTable(spark, path, schema, key=["reading_id"])


def _read_model_rows(spark: SparkSession, data_dir: Data) -> DataFrame:
    centers, thresholds = read_model_tables(spark, data_dir)
    return centers.unionByName(thresholds, allowMissingColumns=True)


def _read_model_table(
    spark: SparkSession, data: PlantData, name: str, value_col: str, *extra_cols: str
) -> DataFrame:
    if data.registry_dir is None:
        return read_table(spark, data, name)
    registry = Registry(spark, data.registry_dir)
    if not registry.names():
        raise ModelError(f"the registry {data.registry_dir} holds no models")
    published = (
        registry.table()
        .filter(isnotnull(value_col))
        .select("model_name", "cluster_no", value_col, *extra_cols)
    )
    if not Folder(spark, table_path(data, name)).exists():
        return published
    unregistered = read_table(spark, data, name).filter(
        ~col("model_name").isin(registry.names())
    )
    return published.unionByName(unregistered, allowMissingColumns=True)
