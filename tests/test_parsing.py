"""Check the parser against Python's built-in JSON decoder. All payloads are synthetic, and most are fuzzed."""

from __future__ import annotations

import random

import pytest

from millwatch import PI, PLC
from millwatch.operators.parsing import is_reading, is_reject, parse_readings
from millwatch.runtime import create_small_dataframe
from tests import brute_force as plain
from tests.compare import assert_same_rows
from tests.plants import (
    EDGE_CASE_PI_PAYLOADS,
    EDGE_CASE_PLC_PAYLOADS,
    make_raw_plc_payload,
)

JSON_FRAGMENTS = [
    *'{}[]",:. \n\\-+e07',
    "null",
    "NaN",
    '"speed": 5, ',
    '"_fault": "x", ',
    '"value": {}, ',
    "é",
]


def fuzz_payloads(payloads: list[str | None], n_copies: int) -> list[str | None]:
    """Return ``payloads`` plus ``n_copies`` copies with a few characters randomly deleted or inserted."""
    rng, fuzzed = random.Random(11), []
    for payload in rng.choices(
        [payload for payload in payloads if payload], k=n_copies
    ):
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(["", *JSON_FRAGMENTS])
                + payload[pos + rng.choice([0, 0, 1, 1, 5]) :]
            )
        fuzzed.append(payload)
    return payloads + fuzzed


def make_messages_df(spark, payloads):
    return create_small_dataframe(
        spark, enumerate(payloads), "message_id bigint, payload string"
    )


@pytest.mark.parametrize("quoted", [False, True])
@pytest.mark.parametrize(
    "sensor, odd_texts",
    [(PLC, EDGE_CASE_PLC_PAYLOADS), (PI, EDGE_CASE_PI_PAYLOADS)],
    ids=["plc", "pi"],
)
def test_readings_from_fuzzed_payloads(spark, sensor, odd_texts, quoted):
    payloads = fuzz_payloads(odd_texts + [make_raw_plc_payload()] * 40, 6000)
    parsed_df = parse_readings(
        make_messages_df(spark, payloads), sensor, quoted_numbers=quoted
    ).filter(is_reading())
    id_columns = ["machine_id"] if sensor is PLC else []
    expected = [
        (
            i,
            reading.item_no,
            *(getattr(reading, name) for name in id_columns),
            *reading.vector,
        )
        for i, payload in enumerate(payloads)
        for reading in plain.parse_text_readings(payload, sensor.name, quoted)
    ]
    assert_same_rows(
        parsed_df.select("message_id", "item_no", *id_columns, *sensor.features),
        expected,
    )


def test_rejects_from_fuzzed_payloads(spark):
    payloads = fuzz_payloads(
        EDGE_CASE_PLC_PAYLOADS + [make_raw_plc_payload()] * 40, 6000
    )
    rejected_df = parse_readings(make_messages_df(spark, payloads), PLC).filter(
        is_reject()
    )
    expected = [
        (i, *reject)
        for i, payload in enumerate(payloads)
        for reject in plain.find_rejects(payload)
    ]
    assert_same_rows(
        rejected_df.select("message_id", "item_no", "reason", "bad_field", "payload"),
        expected,
    )


def test_large_array_is_fully_parsed_and_payload_retained_once(spark):
    elements = [
        make_raw_plc_payload("null" if i % 1000 == 999 else str(i))
        for i in range(20_000)
    ]
    payload = f"[{', '.join(elements)}]"
    rows = parse_readings(make_messages_df(spark, [payload]), PLC).collect()
    assert [row.speed for row in rows] == [
        None if i % 1000 == 999 else i for i in range(20_000)
    ]
    assert [(row.item_no, row.payload) for row in rows if row.payload] == [
        (999, payload)
    ]
