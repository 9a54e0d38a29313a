"""Tests for compacting streaming output into tables partitioned by arrival date."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from millwatch import PI, PLC
from millwatch.runtime import create_small_dataframe
from millwatch.settings import Feed, StreamSettings
from millwatch.sources.daily import DailyTable
from millwatch.sources.folders import Folder
from millwatch.sources.sinks import AppendTable
from millwatch.sources.tables import get_or_init_registry, table_path
from millwatch.sources.topics import FileTopic
from millwatch.streaming.application import Application
from tests.compare import assert_same_rows
from tests.test_stream_jobs import Stop


def test_rows_are_read_exactly_once_before_during_and_after_compaction(
    spark, tmp_path, monkeypatch, capsys
):
    source = AppendTable(
        spark, str(tmp_path / "batches"), "message_id bigint, arrived_at timestamp_ntz"
    )
    daily_table = DailyTable(spark, str(tmp_path / "daily"), source)
    original_move_to = Folder.move_to
    expected_rows = []

    def write_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            rows = [(batch_id, datetime(2025, 4, day, 23, 59)) for day in (1, 2, 2)]
            source.write(create_small_dataframe(spark, rows, source.schema), batch_id)
            expected_rows.extend((*row, row[1].date()) for row in rows)

    def crash_after_first_partition(folder, target):
        original_move_to(folder, target)
        if "arrival_date=" in target.path:
            raise Stop

    daily_table.take_in()
    assert daily_table.read().isEmpty()
    write_batches(0, 1, 3)
    daily_table.take_in()
    write_batches(4, 6)
    assert_same_rows(daily_table.read(), expected_rows)
    with monkeypatch.context() as patches, pytest.raises(Stop):
        patches.setattr(Folder, "move_to", crash_after_first_partition)
        daily_table.take_in()
    assert daily_table.n_compacted() == 4
    assert_same_rows(daily_table.read(), expected_rows)

    daily_table.take_in()
    daily_table.take_in()
    assert daily_table.n_compacted() == 7 and len(daily_table.read().inputFiles()) == 4
    assert_same_rows(daily_table.read(), expected_rows)
    daily_table.read().filter("arrival_date = '2025-04-02'").explain("formatted")
    assert (
        "= 2025-04-02"
        in capsys.readouterr().out.partition("PartitionFilters")[2].splitlines()[0]
    )


def make_compacting_application(spark, plant, output_dir, **options) -> Application:
    get_or_init_registry(spark, plant.dir, f"{output_dir}/models")
    topics = [
        FileTopic.of_archive(spark, table_path(plant.dir, f"{name}_messages"))
        for name in ("plc", "pi")
    ]
    feeds = [Feed(PLC, topics[0], "plc_live"), Feed(PI, topics[1])]
    return Application(
        spark,
        StreamSettings(
            feeds,
            str(output_dir),
            f"{output_dir}/progress",
            f"{output_dir}/models",
            **options,
        ),
    )


def test_application_compacts_all_tables_after_catching_up(
    spark, awkward_plant, tmp_path
):
    application = make_compacting_application(
        spark, awkward_plant, tmp_path, interval=None, compaction_seconds=3600
    )
    application.run()
    for name in ("plc_landed", "plc_quarantine", "plc_anomalies", "pi_landed"):
        compacted_df = spark.read.parquet(f"{tmp_path}/{name}_by_date").drop(
            "arrival_date", "fold"
        )
        assert_same_rows(
            compacted_df, spark.read.parquet(f"{tmp_path}/{name}").drop("batch_id")
        )
    assert application.tables["pi"].by_date["anomalies"].read().isEmpty()


def test_application_compacts_while_streams_are_running(spark, awkward_plant, tmp_path):
    application = make_compacting_application(
        spark, awkward_plant, tmp_path, compaction_seconds=1
    )
    anomalies = application.tables["plc"].by_date["anomalies"]
    deadline = time.monotonic() + 120
    application.start()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(application.wait)
        try:
            while (
                not anomalies.n_compacted()
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
            assert anomalies.n_compacted() and all(
                query.isActive for query in application.queries
            )
            for query in application.queries:
                query.processAllAvailable()
        finally:
            application.stop()
        future.result()
    assert_same_rows(
        anomalies.read().drop("arrival_date"),
        application.tables["plc"].anomalies.read(),
    )
