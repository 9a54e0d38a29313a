"""Model registry that stores versioned models and their deployment log under one root directory.

::

    <root>/model=<name>/version=<n>/       cluster centers, thresholds and scaling, as one Parquet table
    <root>/deployments/<sensor>/entry=<n>/ the deployed model version and the time it takes effect

Versions are immutable and published with an atomic rename, so centers and thresholds are always
consistent, and a failed training run leaves the previous version active.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from millwatch.model import Model, ModelError, Scaling
from millwatch.runtime import collect_at_most, create_small_dataframe
from millwatch.sources.folders import Folder, read_folders

_log = logging.getLogger(__name__)

MODEL_SCHEMA = (
    "model_name string, cluster_no int, center array<double>, threshold double, "
    "feature_means array<double>, feature_stddevs array<double>"
)
_DEPLOYMENT_SCHEMA = "model_name string, version int, effective_from timestamp_ntz"

# Loaded models are sent to every task, so loading fails above this many center and threshold rows.
MAX_MODEL_ROWS = 200_000


@dataclass(frozen=True)
class Deployment:
    """A ``model`` deployed to score messages arriving from ``effective_from`` onwards (all messages if None)."""

    model: Model
    effective_from: datetime | None


class Registry:
    """The model registry at ``root``. Supports only one writer per model at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = Folder(spark, root)
        self._deployments: dict[str, Deployment] = {}

    def names(self) -> list[str]:
        entries = (entry for entry in self._root.names() if entry.startswith("model="))
        return sorted(unquote(entry.removeprefix("model=")) for entry in entries)

    def versions(self, name: str) -> list[int]:
        return self._folder(name).numbers("version")

    def publish(self, model: Model) -> int:
        """Publish ``model`` as the latest version under its name and return the version number."""
        centers = {
            cluster_no: list(map(float, center))
            for cluster_no, center in enumerate(model.centers)
        }
        scaling = (
            (model.scaling.means, model.scaling.stddevs)
            if model.scaling
            else (None, None)
        )
        rows = [
            (
                model.name,
                cluster_no,
                centers.get(cluster_no),
                model.thresholds.get(cluster_no),
                *scaling,
            )
            for cluster_no in sorted({*centers, *model.thresholds})
        ]
        version = _publish_next_partition(
            self._folder(model.name),
            "version",
            create_small_dataframe(self._spark, rows, MODEL_SCHEMA),
        )
        _log.info(
            "published version %d of model %r in %s",
            version,
            model.name,
            self._root.path,
        )
        return version

    def import_tables(self, centers_df: DataFrame, thresholds_df: DataFrame) -> None:
        """Publish every model in the given tables as is, even if some centers or thresholds are missing."""
        models_df = centers_df.join(thresholds_df, ["model_name", "cluster_no"], "full")
        # Hex-encode model names so that any name round-trips as a partition value.
        encoded_df = models_df.withColumn(
            "name", concat(lit("0x"), F.hex("model_name"))
        )
        staging = self._root.new_staging_folder()
        encoded_df.repartition("name").write.partitionBy("name").parquet(staging.path)
        for partition in staging.names():
            folder = self._folder(
                bytes.fromhex(partition.removeprefix("name=0x")).decode()
            )
            (staging / partition).move_to(
                folder / f"version={_next_number(folder, 'version')}"
            )

    def table(self) -> DataFrame:
        """Return the latest version of every model as a DataFrame."""
        return self._read(
            [
                (name, version)
                for name in self.names()
                for version in self.versions(name)[-1:]
            ]
        )

    def load(self, name: str, version: int | None = None) -> Model:
        """Load a model by name, defaulting to its latest version."""
        versions = self.versions(name)
        if not versions:
            raise ModelError(
                f"no model {name!r} in {self._root.path}, which holds {self.names()}"
            )
        if version is not None and version not in versions:
            raise ModelError(
                f"model {name!r} has no version {version}, only {versions}"
            )
        return get_model(
            collect_models(self._read([(name, version or versions[-1])])), name
        )

    def load_all(self) -> dict[str, Model]:
        """Load the latest version of every model that has cluster centers."""
        return collect_models(self.table())

    def deploy(
        self, sensor_name: str, model_name: str, effective_from: datetime | None = None
    ) -> None:
        """Deploy the latest model version to score the sensor's messages arriving from ``effective_from`` onwards."""
        self.load(model_name)
        entry = (model_name, self.versions(model_name)[-1], effective_from)
        _publish_next_partition(
            self._deployment_log(sensor_name),
            "entry",
            create_small_dataframe(self._spark, [entry], _DEPLOYMENT_SCHEMA),
        )

    def deployments(self, sensor_name: str) -> list[Deployment]:
        """Return the sensor's deployments, oldest first. Log entries are cached after the first read."""
        log_dir = self._deployment_log(sensor_name)
        entries = [log_dir / f"entry={number}" for number in log_dir.numbers("entry")]
        for entry in entries:
            if entry.path not in self._deployments:
                model_name, version, effective_from = read_folders(
                    self._spark, [entry], _DEPLOYMENT_SCHEMA
                ).first()
                self._deployments[entry.path] = Deployment(
                    self.load(model_name, version), effective_from
                )
        return [self._deployments[entry.path] for entry in entries]

    def _deployment_log(self, sensor_name: str) -> Folder:
        return self._root / "deployments" / sensor_name

    def _folder(self, name: str) -> Folder:
        return self._root / f"model={quote(name, safe='')}"

    def _read(self, model_versions: Sequence[tuple[str, int]]) -> DataFrame:
        folders = [
            self._folder(name) / f"version={version}"
            for name, version in model_versions
        ]
        return read_folders(self._spark, folders, MODEL_SCHEMA)


def collect_models(df: DataFrame) -> dict[str, Model]:
    """Collect ``df`` into models keyed by name, skipping models without cluster centers.

    Expects the columns ``model_name``, ``cluster_no``, ``center`` and ``threshold``.
    """
    rows_by_model = defaultdict(list)
    for row in collect_at_most(
        df.coalesce(1), MAX_MODEL_ROWS, "centres and thresholds to load"
    ):
        rows_by_model[row.model_name].append(row)
    return {
        name: _build_model(name, model_rows)
        for name, model_rows in sorted(rows_by_model.items())
        if any(row.center is not None for row in model_rows)
    }


def get_model(models: Mapping[str, Model], name: str) -> Model:
    if name not in models:
        raise ModelError(f"no centres are saved for model {name!r}")
    return models[name]


def _build_model(name: str, rows: list[Row]) -> Model:
    centers = sorted(
        (row.cluster_no, row.center) for row in rows if row.center is not None
    )
    if [cluster_no for cluster_no, _ in centers] != list(range(len(centers))):
        raise ModelError(
            f"the centres of model {name!r} are not numbered 0 to {len(centers) - 1}"
        )
    thresholds = {
        row.cluster_no: row.threshold for row in rows if row.threshold is not None
    }
    scaling_rows = (
        row for row in rows if "feature_means" in row and row.feature_means is not None
    )
    scaling = next(
        (Scaling(row.feature_means, row.feature_stddevs) for row in scaling_rows), None
    )
    return Model(name, [center for _, center in centers], thresholds, scaling)


def _next_number(folder: Folder, partition_key: str) -> int:
    return max(folder.numbers(partition_key), default=0) + 1


def _publish_next_partition(folder: Folder, partition_key: str, df: DataFrame) -> int:
    """Publish a small ``df`` as one file in the next ``<partition_key>=N`` partition of ``folder`` and return N."""
    number = _next_number(folder, partition_key)
    if not folder.publish(f"{partition_key}={number}", df.coalesce(1)):
        raise OSError(f"someone else is writing to {folder.path}")
    return number
