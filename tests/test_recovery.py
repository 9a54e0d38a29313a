"""Test reprocessing and completeness after a simulated crash. All readings and malformed payloads are synthetic."""

from __future__ import annotations

from datetime import datetime
from itertools import cycle

import pytest
from pyspark.sql import DataFrameWriter

from millwatch import PLC
from millwatch.plans import streams
from millwatch.runtime import cached
from millwatch.streaming import ingest
from tests.compare import assert_same_rows
from tests.plants import Plant, make_plc_payload
from tests.test_stream_jobs import plc_table

READING = make_plc_payload(1, [10.0] * 6)
BROKEN = "not JSON"
N_MESSAGES = 40


@pytest.fixture(scope="module")
def halves(spark) -> tuple[list[int], list[int]]:
    """Split the message ids into those written before the simulated crash and the rest."""
    first_half = [
        row.id for row in spark.range(N_MESSAGES).filter("xxhash64(id) < 0").collect()
    ]
    return first_half, [
        message_id for message_id in range(N_MESSAGES) if message_id not in first_half
    ]


def make_plant(base_dir, payloads_by_id) -> Plant:
    messages = [
        (message_id, None, None, datetime(2025, 4, 1), payload)
        for message_id, payload in payloads_by_id
    ]
    return Plant.build(base_dir / "plant", plc_messages=messages)


def test_interrupted_run_parses_only_first_half(spark, tmp_path, monkeypatch, halves):
    plant = make_plant(tmp_path, enumerate([READING] * N_MESSAGES))
    parsed_counts = []
    monkeypatch.setattr(
        ingest,
        "cached",
        lambda batch_df: parsed_counts.append(batch_df.count()) or cached(batch_df),
    )
    assert_same_rows(
        streams.stream_plc_land_restart(spark, plant.dir), plc_table(plant)
    )
    assert parsed_counts == [len(halves[0]), N_MESSAGES]


def test_restart_skips_noop_write_for_stored_half(spark, tmp_path, monkeypatch):
    plant = make_plant(tmp_path, enumerate([READING] * N_MESSAGES))
    formats = []
    original_format = DataFrameWriter.format
    monkeypatch.setattr(
        DataFrameWriter,
        "format",
        lambda writer, name: formats.append(name) or original_format(writer, name),
    )
    assert_same_rows(
        streams.stream_plc_land_restart(spark, plant.dir), plc_table(plant)
    )
    assert "noop" not in formats


@pytest.mark.parametrize(
    "in_first, in_second",
    [
        ([READING, BROKEN, None], [READING, BROKEN, "[]"]),
        ([BROKEN], [READING, BROKEN]),
        ([], [READING, BROKEN]),
        ([READING, BROKEN], []),
        ([BROKEN, None], [BROKEN, " "]),
        ([], []),
    ],
    ids=[
        "mixed",
        "first half broken",
        "first half empty",
        "second half empty",
        "no readings",
        "no messages",
    ],
)
def test_readings_and_rejects_are_written_exactly_once(
    spark, tmp_path, halves, in_first, in_second
):
    first_half, second_half = halves
    payloads = [
        *zip(first_half * 2, cycle(in_first)),
        *zip([None, None, *second_half * 2], cycle(in_second)),
    ]
    plant = make_plant(tmp_path, payloads)
    tables = ingest.TopicTables(spark, str(tmp_path), PLC)
    for _ in range(2):
        assert_same_rows(
            streams.stream_plc_land_restart(spark, plant.dir, output_dir=str(tmp_path)),
            plc_table(plant),
        )
        rejected_df = tables.quarantine.read().select("message_id", "payload")
        assert_same_rows(
            rejected_df,
            [
                (message_id, payload)
                for message_id, payload in payloads
                if payload == BROKEN
            ],
        )
