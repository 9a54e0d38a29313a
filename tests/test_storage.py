"""Test the model registry and streaming sink tables."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from millwatch import Model, ModelError, Scaling
from millwatch.runtime import (
    SHARED_FOLDER_SETTING,
    collect_at_most,
    new_run_folder,
    create_small_dataframe,
)
from millwatch.sources.registry import Registry
from millwatch.sources.sinks import AppendTable, KeyedTable
from tests.compare import assert_same_rows

THREE_CLUSTER_MODEL = Model("three", [[0.0], [1.0], [2.0]], {0: 0.5, 1: 0.25, 2: 4.0})
RAISE_ERROR_EXPR = "raise_error('a failure made up for the test')"


def test_models_round_trip_without_name_collisions(spark, tmp_path):
    root = str(tmp_path / "deep" / "line [1]" / "models")
    names = ["Three", "a/b c+d%20", "_hidden", "..", "ü=*?"]
    other_models = [
        Model(name, [[1.0], [0.1]], {1: 2.0}, Scaling([3.0], [0.0])) for name in names
    ]
    for model in (THREE_CLUSTER_MODEL, *other_models):
        Registry(spark, root).publish(model)
    assert Registry(spark, root).load_all() == {
        model.name: model for model in (THREE_CLUSTER_MODEL, *other_models)
    }


def test_new_version_fully_supersedes_previous_version(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    smaller_model = Model("three", [[9.0]], {0: 1.0})
    assert (
        [registry.publish(THREE_CLUSTER_MODEL), registry.publish(smaller_model)]
        == registry.versions("three")
        == [1, 2]
    )
    assert registry.load("three") == smaller_model
    assert registry.load("three", version=1) == THREE_CLUSTER_MODEL


def test_load_error_identifies_unknown_model_or_version(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    registry.publish(THREE_CLUSTER_MODEL)
    with pytest.raises(ModelError, match=r"no model 'four'.*\['three'\]"):
        registry.load("four")
    with pytest.raises(ModelError, match="no version 2"):
        registry.load("three", version=2)


def test_failed_publish_preserves_previous_model(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    registry.publish(THREE_CLUSTER_MODEL)
    clusters_df = spark.range(1).selectExpr(
        "'three' AS model_name", "int(id) AS cluster_no"
    )
    thresholds_df = clusters_df.withColumn(
        "threshold", expr(f"double({RAISE_ERROR_EXPR})")
    )
    with pytest.raises(PySparkException):
        registry.import_tables(
            clusters_df.withColumn("center", lit([7.0])), thresholds_df
        )
    assert registry.load_all() == {"three": THREE_CLUSTER_MODEL}


def test_deployment_pins_model_version(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    effective_from = datetime(2025, 3, 9, 2, 30)
    registry.publish(THREE_CLUSTER_MODEL)
    registry.deploy("plc", "three", effective_from)
    registry.publish(Model("three", [[9.0]], {}))
    (deployment,) = Registry(spark, str(tmp_path)).deployments("plc")
    assert (deployment.model, deployment.effective_from) == (
        THREE_CLUSTER_MODEL,
        effective_from,
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.last_batch_id() is None and table.read().count() == 0
    with pytest.raises(PySparkException):
        table.write(
            spark.range(4).selectExpr(f"IF(id < 3, id, {RAISE_ERROR_EXPR}) AS id"), 0
        )
    assert table.read().count() == 0
    for batch_id in (0, 0, 1):
        table.write(spark.range(4), batch_id)
    assert table.last_batch_id() == 1 and table.read().count() == 8


def test_keyed_table_handles_upserts_deletes_replays_and_restarts(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "id int, value int", key=["id"], fold_every=2
        )

    rng, table, expected = random.Random(2), open_table(), {0: -1, None: -1}
    table.seed(create_small_dataframe(spark, expected.items(), "id int, value int"))
    for batch_id in (0, 1, 2, 4, 5, 6, 7, 8, 10):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample([None, *range(5)], 3)
        ]
        for _ in range(rng.choice([1, 2])):
            table.write(
                create_small_dataframe(
                    spark, changes, "id int, value int, is_deleted boolean"
                ),
                batch_id,
            )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        table = open_table() if batch_id == 5 else table
        assert_same_rows(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )
    assert table.last_batch_id() == 10
    assert len(table.read().inputFiles()) < len(list(tmp_path.glob("*/*.parquet")))


def test_outputs_default_to_session_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    first_dir = new_run_folder(session, "job")
    second_dir = new_run_folder(session, "job")
    assert first_dir != second_dir and first_dir.startswith(f"{tmp_path}/")


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")
