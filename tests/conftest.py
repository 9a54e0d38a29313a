from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millwatch.operators.timeline import MIN_SLICE_ROWS_SETTING
from tests.plants import Plant, make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The session time zone has a DST transition within the test data's range, which must not affect any result.
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("millwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs and streams; these settings let them reuse compiled code.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_plant() -> Plant:
    return Plant(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_plant(tmp_path_factory) -> Plant:
    return Plant.build(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def idle_plant(tmp_path_factory) -> Plant:
    """A plant with saved models and no data."""
    return Plant.build(tmp_path_factory.mktemp("idle"))


@pytest.fixture(params=["sample", "awkward"])
def plant(request) -> Plant:
    return request.getfixturevalue(f"{request.param}_plant")


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that even timelines of a few dozen rows are split across tasks."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "4")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)
