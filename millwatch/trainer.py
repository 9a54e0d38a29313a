"""Training application: fit and publish a model from a folder of JSON files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from millwatch.operators.kmeans import CLUSTER_SCHEMA
from millwatch.operators.parsing import is_usable, parse_readings, require_no_rejects
from millwatch.operators.thresholds import THRESHOLD_SCHEMA
from millwatch.operators.training import fit
from millwatch.runtime import cached, create_small_dataframe
from millwatch.sensors import Sensor
from millwatch.settings import TrainingSettings
from millwatch.sources.documents import read_documents
from millwatch.sources.registry import Registry
from millwatch.sources.sinks import write_result

TRAINED_SCHEMA = f"{CLUSTER_SCHEMA}, n_trained bigint"


@contextmanager
def document_readings(
    documents: DataFrame, sensor: Sensor, output_dir: str, strict: bool = False
) -> Iterator[DataFrame]:
    """Yield the usable readings from training files, parsed once and cached for the ``with`` block.

    Quoted numbers are accepted. Files without readings and unusable readings are written, with path
    and reason, to the ``rejected_documents`` table in ``output_dir``. With ``strict`` they also fail the
    job, unless the reason is that a file is ``empty`` or ``hidden``.
    """
    flagged = documents.withColumn("is_hidden", isnull("content"))
    df = parse_readings(flagged, sensor, "content", quoted_numbers=True).drop("content")
    # Keep the file path only for rejected rows; otherwise it would take up most of the cache.
    with cached(
        df.withColumn("file_path", when(~is_usable(), col("file_path")))
    ) as parsed:
        reason = (
            when(col("is_hidden"), "hidden").otherwise(col("reason")).alias("reason")
        )
        rejected = parsed.filter(~is_usable()).select(
            "file_id", "file_path", "item_no", reason, "bad_field"
        )
        write_result(rejected, output_dir, "rejected_documents")
        if strict:
            require_no_rejects(parsed, "file_path")
        yield parsed.filter(is_usable())


def train_from_documents(documents: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Fit and publish a model, then reload it from the registry and return one row per centre.

    The thresholds are also written to the single-file ``thresholds`` table in the output folder. If there
    are no usable readings, the result is empty and any previously published model remains current.
    """
    spark = documents.sparkSession
    sensor = settings.sensor
    with document_readings(
        documents, sensor, settings.output_dir, settings.strict
    ) as readings:
        fitted = fit(
            readings.select(*sensor.features),
            settings.k,
            settings.max_rounds,
            settings.seed,
        )
    if not fitted.n_points:
        return create_small_dataframe(spark, [], TRAINED_SCHEMA)

    registry = Registry(spark, settings.registry_dir)
    version = registry.publish(fitted.to_model(settings.model_name))
    counts = fitted.counts()
    thresholds = [
        (i, counts[i], threshold) for i, threshold in fitted.thresholds.items()
    ]
    write_result(
        create_small_dataframe(spark, thresholds, THRESHOLD_SCHEMA).coalesce(1),
        settings.output_dir,
        "thresholds",
    )

    model = registry.load(settings.model_name, version)
    rows = [
        (i, center, counts[i], model.thresholds.get(i), sum(counts))
        for i, center in enumerate(model.centers)
    ]
    return create_small_dataframe(spark, rows, TRAINED_SCHEMA)


def train_from_folder(
    spark: SparkSession,
    input_dir: str,
    settings: TrainingSettings,
    by_line: bool = False,
) -> DataFrame:
    """Train on the files under ``input_dir``: one JSON document per file or, with ``by_line``, one per line."""
    return train_from_documents(read_documents(spark, input_dir, by_line), settings)
