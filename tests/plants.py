"""Builders for plant test datasets. All readings and malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
import os
import random
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from millwatch import PI, PLC, Model

_TIME = pa.timestamp("us")
_MESSAGES = {
    "message_id": "int64",
    "message_key": "string",
    "sent_at": _TIME,
    "arrived_at": _TIME,
    "payload": "string",
}
_READINGS = {"reading_id": "int64", "machine_id": "int64", "read_at": _TIME}
_COLUMNS = {
    "plc_messages": _MESSAGES,
    "pi_messages": _MESSAGES,
    "plc_documents": {"file_id": "int64", "file_path": "string", "content": "string"},
    "plc_readings": _READINGS | dict.fromkeys(PLC.features, "float64"),
    "pi_readings": _READINGS | dict.fromkeys(PI.columns, "float64"),
    "model_centers": {
        "model_name": "string",
        "cluster_no": "int32",
        "center": pa.list_(pa.float64()),
    },
    "model_thresholds": {
        "model_name": "string",
        "cluster_no": "int32",
        "threshold": "float64",
    },
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}

# plc_live flags a reading as anomalous at a distance greater than 6. Its centers 1 and 3 are identical.
MODEL_CENTERS = {
    "plc_live": [
        [10.0] * 6,
        [20.0] * 6,
        [10.0, 50.0, 10.0, 10.0, 10.0, 10.0],
        [20.0] * 6,
        [-500.0] * 6,
    ],
    "plc_candidate": [[21.0] * 6, [9.0] * 6],
    "plc_fine": [
        [8.0 + i % 5 * 3, 8.0 + i // 5 * 6, 10.0, 12.0, 14.0, 10.0] for i in range(40)
    ],
    "plc_no thresholds/é [1]": [[15.0] * 6],
    "pi_live": [[40.0, 20.0, 0.0, 0.0], [60.0, 30.0, 0.0, 1.0]],
}
MODEL_THRESHOLDS = {
    "plc_live": {0: 2.0, 1: 1.0, 4: 0.0, 9: 5.0},
    "plc_candidate": {0: 2.5, 1: 3.0},
    "plc_fine": {1: 4.0},
    "plc_retired": {0: 1.0},
    "pi_live": {0: 2.0, 1: 2.0},
}


@dataclass(frozen=True)
class Plant:
    path: Path

    @classmethod
    def build(cls, path: Path, n_files: int = 3, **tables: list[tuple]) -> Plant:
        """Write ``tables`` as Parquet. Model tables default to the models above, and all others to empty."""
        defaults = {
            "model_centers": [
                (name, i, center)
                for name, centers in MODEL_CENTERS.items()
                for i, center in enumerate(centers)
            ],
            "model_thresholds": [
                (name, *entry)
                for name, thresholds in MODEL_THRESHOLDS.items()
                for entry in thresholds.items()
            ],
        }
        plant = cls(path)
        for name in _COLUMNS:
            rows = (defaults | tables).get(name, [])
            for part in range(n_files if rows else 1):
                plant.add_file(name, rows[part::n_files])
        return plant

    @property
    def dir(self) -> str:
        return str(self.path)

    def add_file(
        self, table_name: str, rows: list[tuple], age: timedelta = timedelta(0)
    ) -> None:
        """Atomically add a Parquet file to a table, backdating its modification time by ``age``."""
        table_dir = self.path / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(list(_COLUMNS[table_name].items()))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
        staging_path = self.path / "unfinished"
        pq.write_table(table, staging_path)
        os.utime(staging_path, ((datetime.now() - age).timestamp(),) * 2)
        staging_path.rename(path)

    def rows(self, table_name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(self.path / f"{table_name}.parquet").to_pylist()
        ]

    def model(self, name: str) -> Model:
        centers = sorted(
            (row.cluster_no, row.center)
            for row in self.rows("model_centers")
            if row.model_name == name
        )
        thresholds = {
            row.cluster_no: row.threshold
            for row in self.rows("model_thresholds")
            if row.model_name == name
        }
        return Model(name, [center for _, center in centers], thresholds)

    def sql(self, query: str) -> duckdb.DuckDBPyRelation:
        return _connect_database(self.path).sql(query)


@cache
def _connect_database(path: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
    for name in _COLUMNS:
        connection.from_arrow(pq.read_table(path / f"{name}.parquet")).create(name)
    return connection


def make_plc_payload(machine_id, values) -> str:
    return json.dumps(
        {"Machine Id": machine_id, "value": dict(zip(PLC.features, values))}
    )


def make_raw_plc_payload(
    speed: str = "11", machine_id: str = "3", extra: str = ""
) -> str:
    """Build a PLC payload with the given raw JSON fragments inserted verbatim."""
    other_fields = (
        '"temperature": 10.5, "vibration": 9, "viscosity": 1e1, "weight": 30.25'
    )
    return f'{{"Machine Id": {machine_id}, "value": {{"humidity": 10.0, "speed": {speed}, {other_fields}}}{extra}}}'


_VALID_PLC_PAYLOAD = make_raw_plc_payload()
_EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "[1.5]",
        '{"a": 1, "a": 2}',
        "NaN",
        "Infinity",
        "-Infinity",
        "1e400",
        "-2.5E-3",
        "1" + "0" * 45,
    ),
    *('"NaN"', '"Infinity"', '"-Infinity"', '"+INF"', '"nan"', '" NaN"', '"1e999"'),
    *(
        '"7.5"',
        '"  7.5 "',
        '"+7"',
        '".5"',
        '"5."',
        '"-1E2"',
        '"1,5"',
        '"7 rpm"',
        '"7d"',
        '"0x10"',
        '""',
        '"."',
    ),
    *(r'"\t7"', r'"7\n"', r'"\u0037"', '"٧"'),
    *("+INF", "-INF", "+Infinity", "nan", "07", "+7", ".5", "5.", "'7'"),
]
_EDGE_CASE_IDS = [
    '"3"',
    "3.0",
    "3e0",
    "null",
    "true",
    "-0",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
]

EDGE_CASE_PLC_PAYLOADS = [
    *(make_raw_plc_payload(speed=value) for value in _EDGE_CASE_VALUES),
    *(make_raw_plc_payload(machine_id=value) for value in _EDGE_CASE_IDS),
    *(None, "", " \t\r\n", "\x0b", "\N{BYTE ORDER MARK}" + _VALID_PLC_PAYLOAD),
    *("boot ok", "null", "7", "NaN", '"text"', json.dumps(_VALID_PLC_PAYLOAD)),
    *(
        "[]",
        " [ ] trailing",
        "{}",
        "{,}",
        "}",
        "[",
        f"[{_VALID_PLC_PAYLOAD},]",
        _VALID_PLC_PAYLOAD[:-1],
        _VALID_PLC_PAYLOAD[:40],
        f"[{_VALID_PLC_PAYLOAD}, {_VALID_PLC_PAYLOAD[:50]}",
    ),
    *(
        _VALID_PLC_PAYLOAD + _VALID_PLC_PAYLOAD,
        f"{_VALID_PLC_PAYLOAD}\r\n\n{_VALID_PLC_PAYLOAD},\n[{_VALID_PLC_PAYLOAD}, {_VALID_PLC_PAYLOAD}]",
        f"[{_VALID_PLC_PAYLOAD}] [{_VALID_PLC_PAYLOAD}, 1] {{",
        f"\n {_VALID_PLC_PAYLOAD} ]junk",
    ),
    f'[{_VALID_PLC_PAYLOAD}, null, 5, "x", [{_VALID_PLC_PAYLOAD}], {{}}, {make_raw_plc_payload("NaN")}, {_VALID_PLC_PAYLOAD}]',
    f"[{_VALID_PLC_PAYLOAD}, {make_raw_plc_payload(json.dumps('4'))}]",
    *(
        '{"Machine Id": 3}',
        '{"value": null}',
        '{"value": "offline"}',
        '{"value": [1]}',
        _VALID_PLC_PAYLOAD.replace('"', "'"),
    ),
    *(
        _VALID_PLC_PAYLOAD.replace("speed", "Speed"),
        _VALID_PLC_PAYLOAD.replace("speed", r"sp\u0065ed"),
        _VALID_PLC_PAYLOAD.replace("Machine", "machine"),
    ),
    make_raw_plc_payload('1, "speed": 12'),
    make_raw_plc_payload('1, "speed": "x"'),
    make_raw_plc_payload("NaN").replace("30.25", "null"),
    make_raw_plc_payload(extra=', "value": {"speed": 1}'),
    make_raw_plc_payload(
        extra=', "note": "} ] [ { +I -INF é 🔧", "": 1, "a.b": {"value": {}}, "+Id": 2.0'
    ),
    make_raw_plc_payload(extra=', "note": "raw\nline feed"'),
    json.dumps(json.loads(f"[{_VALID_PLC_PAYLOAD}, {_VALID_PLC_PAYLOAD}]"), indent=2),
]

EDGE_CASE_PI_PAYLOADS = [
    *(
        f'{{"vibration-detected": {value}, "temperature": 21, "Carbon_monoxide-detected": 0.0, "humidity": 90.5}}'
        for value in _EDGE_CASE_VALUES
    ),
    *(
        None,
        " ",
        "[]",
        "{}",
        "[null, 1, {}]",
        '{"humidity": 4',
        '{"vibration-detected": 2, "value": {"x": 1}} {',
    ),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small tables with machine ID skew, repeated timestamps, ties, duplicates, gaps and malformed payloads."""
    rng = random.Random(5)
    plc_history = _generate_plc_readings(rng, datetime(2025, 3, 9, 1, 30), 700)
    plc_live = _generate_plc_readings(rng, datetime(2025, 4, 3, 8), 300)

    def generate_pi_values() -> list[float]:
        vibration = rng.choice([0.0, 0.0, 1.5])
        temperature = round(rng.gauss(22, 3), 1)
        return [
            vibration,
            temperature,
            rng.choice([0.0, 0.25]),
            round(rng.gauss(43, 4), 1),
        ]

    def generate_pi_payload() -> str:
        return json.dumps(dict(zip(PI.message_schema.names, generate_pi_values())))

    time_offsets = [
        timedelta(seconds=seconds) for seconds in (0, 0, 600, 600.000001, -60)
    ]
    pi_history = [
        (machine_id, timestamp - rng.choice(time_offsets), generate_pi_values())
        for machine_id, timestamp, _ in plc_history[::3]
    ]
    pi_history += [
        (7, datetime(1969, 12, 31, 23, 59, 59), generate_pi_values()),
        (7, datetime(1970, 1, 1), generate_pi_values()),
    ]

    plc_events = [
        (machine_id, timestamp, make_plc_payload(machine_id, values))
        for machine_id, timestamp, values in plc_live
    ]
    plc_events += [
        (
            7,
            plc_live[9][1],
            f"[{', '.join(payload for _, _, payload in plc_events[40:70])}]",
        )
    ]
    plc_events += [
        (3, rng.choice(plc_live)[1], payload)
        for payload in EDGE_CASE_PLC_PAYLOADS
        if "0" * 45 not in (payload or "")
    ]
    pi_events = [
        (machine_id, timestamp, generate_pi_payload())
        for machine_id, timestamp, _ in plc_live[::2]
    ]
    pi_events += [
        (3, rng.choice(plc_live)[1], payload) for payload in EDGE_CASE_PI_PAYLOADS
    ]

    file_contents = [payload or "" for _, _, payload in plc_events[150:]]
    vectors = [
        ([rng.gauss(label, 1) for _ in range(64)], label)
        for label in (0, 1, 2, 5)
        for _ in range(8)
    ]
    vectors += [([0.1] * 64, 7)] * 3 + [
        ([0.5] * 64, 9),
        ([0.5] * 64, 8),
        ([1.0] * 64, None),
        (None, 1),
        ([], 1),
    ]
    vectors += [
        ([1.0] * 63, 1),
        ([1.0] * 63 + [None], 1),
        ([1.0] * 63 + [math.nan], 3),
        ([math.inf] * 64, 1),
    ]
    return {
        "plc_readings": _landed(rng, plc_history),
        "pi_readings": _landed(rng, pi_history),
        "plc_messages": _generate_messages(rng, plc_events),
        "pi_messages": _generate_messages(rng, pi_events),
        "plc_documents": [
            (i, f"line [{i % 3}]/file {i}.json", content)
            for i, content in enumerate(file_contents)
        ],
        "embeddings": [(i, *vector) for i, vector in enumerate(vectors)],
    }


def _generate_plc_readings(
    rng: random.Random, start: datetime, n_rows: int
) -> list[tuple[int, datetime, list[float]]]:
    """Generate bursts of readings, skewed so that machine 7 has about half of the rows."""
    intervals = [
        timedelta(seconds=seconds) for seconds in [0] * 3 + [20.000007] * 4 + [300, 420]
    ]
    burst_gaps = [timedelta(hours=hours) for hours in (0, 0, 0, 1, 24)] + [
        timedelta(hours=24, microseconds=1)
    ]
    last_read_at, rows = {}, []
    while len(rows) < n_rows:
        machine_id = rng.choice([7, 7, 7, 1, 2, 2**40])
        last_read_at[machine_id] = (
            last_read_at[machine_id] + rng.choice(burst_gaps)
            if machine_id in last_read_at
            else start
        )
        center, fault_offset = rng.choice(MODEL_CENTERS["plc_live"][:3]), rng.choice(
            [0, 0, 0, 0, 9]
        )
        stuck_value = rng.choice([None, None, None, 0.0, 10.5, 10.5])
        for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 25])):
            values = [round(rng.gauss(value, 1), 2) for value in center]
            values[0] += fault_offset + (200 if rng.random() < 0.02 else 0)
            values[3] = values[3] if stuck_value is None else stuck_value
            last_read_at[machine_id] += rng.choice(intervals)
            rows.append((machine_id, last_read_at[machine_id], values))
    at_threshold = [16.0] + [10.0] * 5
    equidistant = [15.0] * 6
    singleton = [-499.0] * 6
    return rows + [
        (4, start, values)
        for values in (at_threshold, equidistant, equidistant, singleton)
    ]


def _landed(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    """Build landed rows with shuffled IDs, some null or non-finite values, and duplicates (one row many times)."""
    ids = rng.sample(range(10 * len(readings)), len(readings))
    rows = [
        [reading_id, machine_id, timestamp, *values]
        for reading_id, (machine_id, timestamp, values) in zip(ids, readings)
    ]
    for row in rng.sample(rows[:-4], len(rows) // 8):
        column_index = rng.randrange(1, len(row))
        row[column_index] = (
            None
            if column_index < 3
            else rng.choice([None, math.nan, math.inf, -math.inf])
        )
    rows += (
        [[-1] + [None] * (len(rows[0]) - 1)] + rng.sample(rows, 20) + [rows[-3]] * 60
    )
    rng.shuffle(rows)
    return list(map(tuple, rows))


def _generate_messages(rng: random.Random, events: list[tuple]) -> list[tuple]:
    """Generate messages with invalid keys, missing timestamps, clock skew, late arrivals and retries."""
    lags = [
        timedelta(seconds=seconds)
        for seconds in (0, 0, 0, 1, 1, 1, 1.5, -3, 600, 600.000001, 100_000)
    ]
    deliveries = [
        (
            rng.choice(
                [f"machine-{machine_id}"] * 12
                + [None, f"MACHINE-{machine_id}", f"machine-{machine_id} "]
            ),
            None if rng.random() < 0.04 else timestamp,
            timestamp,
            payload,
        )
        for machine_id, timestamp, payload in events
    ]
    deliveries += (
        rng.sample(deliveries, 40)
        + [deliveries[5]] * 25
        + [(None, events[0][1], events[0][1], None)] * 2
    )
    rng.shuffle(deliveries)
    return [
        (i, key, sent_at, timestamp + rng.choice(lags), payload)
        for i, (key, sent_at, timestamp, payload) in enumerate(deliveries)
    ]
