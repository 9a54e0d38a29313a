"""Reader for saved MLlib k-means models, used to migrate them to the registry without retraining."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from millwatch.model import Model, ModelError
from millwatch.sources.folders import Folder
from millwatch.sources.registry import collect_models, get_model


def read_mllib_models(
    spark: SparkSession, models_dir: str, thresholds_dir: str
) -> list[Model]:
    """Load the models in ``models_dir`` with their thresholds from ``thresholds_dir``, matched by name.

    Both contain one subdirectory per model. Each model is a ``KMeansModel`` saved by either MLlib API.
    Its thresholds are a Parquet table with columns ``cluster`` and ``threshold`` (the mean distance).
    """
    names = Folder(spark, models_dir).names()
    if not names:
        raise ModelError(f"no models are saved in {models_dir}")
    return [
        _read(
            name, Folder(spark, models_dir) / name, Folder(spark, thresholds_dir) / name
        )
        for name in names
    ]


def _read(name: str, model_dir: Folder, thresholds_dir: Folder) -> Model:
    for folder in (model_dir / "data", thresholds_dir):
        if not folder.exists():
            raise ModelError(f"model {name!r} is incomplete: {folder.path} is missing")
    # The two MLlib APIs use different column names, but both store the cluster index followed by the center.
    centers_df = model_dir.spark.read.parquet((model_dir / "data").literal_path).toDF(
        "cluster_no", "center"
    )
    thresholds_df = model_dir.spark.read.parquet(thresholds_dir.literal_path).select(
        col("cluster").alias("cluster_no"), "threshold"
    )
    model_df = centers_df.withColumn("center", vector_to_array("center")).unionByName(
        thresholds_df, allowMissingColumns=True
    )
    return get_model(collect_models(model_df.withColumn("model_name", lit(name))), name)
