"""Identify recurring fault types by clustering the directions in which anomalies deviate from their centres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, transform

from millwatch.operators.nearest import with_nearest_center
from millwatch.operators.scoring import lookup_by_cluster
from millwatch.operators.training import fit
from millwatch.runtime import checkpoint_to_shared_folder


def cluster_fault_types(explained: DataFrame, n_features: int, k: int) -> DataFrame:
    """Cluster anomalies by their ``deviations`` into up to ``k`` fault types, numbered by descending frequency.

    ``signature`` is the deviation vector normalized to unit length, which makes it independent of
    severity. Each row gets the ``fault_type`` with the nearest ``type_center``, and that type's size.
    """
    signature = transform("deviations", lambda deviation: deviation / col("distance"))
    anomalies = checkpoint_to_shared_folder(
        explained.select(
            "reading_id",
            "machine_id",
            col("distance").alias("severity"),
            signature.alias("signature"),
        )
    )
    signature_cols = [col("signature")[axis] for axis in range(n_features)]
    fitted = fit(
        anomalies.select(*signature_cols).toDF(
            *(f"axis_{axis}" for axis in range(n_features))
        ),
        k,
    )
    centers, sizes = (
        (fitted.centers.tolist(), fitted.counts())
        if fitted.n_points
        else ([[0.0] * n_features], [0])
    )
    return with_nearest_center(anomalies, centers, signature_cols).select(
        "reading_id",
        "machine_id",
        col("severity").alias("distance"),
        "signature",
        col("cluster_no").alias("fault_type"),
        lookup_by_cluster(centers).alias("type_center"),
        lookup_by_cluster(sizes).cast("bigint").alias("n_in_type"),
    )
