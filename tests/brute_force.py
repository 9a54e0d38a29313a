"""Single-process reference implementations that share no logic with the library."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from types import SimpleNamespace

import numpy as np

from millwatch import Model

PLC_NAMES = ["humidity", "speed", "temperature", "vibration", "viscosity", "weight"]
PI_NAMES = ["vibration-detected", "temperature", "Carbon_monoxide-detected", "humidity"]
PI_VECTOR_NAMES = [
    "humidity",
    "temperature",
    "Carbon_monoxide-detected",
    "vibration-detected",
]
WHITE_SPACE = " \t\r\n"


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_items(text: str | None) -> list | None:
    """Parse the first JSON value into a list of items. Return [] for blank text and None for malformed text."""
    text = (text or "").lstrip(WHITE_SPACE)
    if not text:
        return []
    try:
        value, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return None
    return (
        [value]
        if isinstance(value, dict)
        else value if isinstance(value, list) else None
    )


def as_dict(value) -> dict:
    return value if isinstance(value, dict) else {}


def is_long(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def is_quoted_number(value) -> bool:
    return isinstance(value, str) and bool(
        re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII)
    )


def parse_number(value, quoted: bool = False) -> float | None:
    if (
        type(value) in (int, float)
        or value in ("NaN", "Infinity", "-Infinity")
        or (quoted and is_quoted_number(value))
    ):
        return float(value)
    return None


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def parse_text_readings(
    text: str | None, sensor_type: str = "plc", quoted: bool = False
) -> list[SimpleNamespace]:
    readings = []
    for item_no, item in enumerate(parse_items(text) or []):
        fields = (
            as_dict(as_dict(item).get("value"))
            if sensor_type == "plc"
            else as_dict(item)
        )
        raw_values = [
            fields.get(name)
            for name in (PLC_NAMES if sensor_type == "plc" else PI_VECTOR_NAMES)
        ]
        vector = [parse_number(value, quoted) for value in raw_values]
        machine_id = as_dict(item).get("Machine Id")
        readings.append(
            SimpleNamespace(
                item_no=item_no,
                machine_id=machine_id if is_long(machine_id) else None,
                vector=vector,
                n_quoted=sum(map(is_quoted_number, raw_values)),
                is_usable=all(map(is_finite, vector)),
            )
        )
    return readings


def parse_topic_readings(
    messages: Iterable, sensor_type: str = "plc", quoted: bool = False
) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**vars(message), **vars(reading))
        for message in messages
        for reading in parse_text_readings(message.payload, sensor_type, quoted)
    ]


def find_rejects(text: str | None) -> list[tuple]:
    """Return ``(item_no, reason, bad_field, raw text)`` for each reject in a PLC payload."""
    rejects = [(0, "malformed", None)] if parse_items(text) is None else []
    for reading in parse_text_readings(text):
        missing = [
            name for name, value in zip(PLC_NAMES, reading.vector) if value is None
        ]
        non_finite = [
            name
            for name, value in zip(PLC_NAMES, reading.vector)
            if not is_finite(value)
        ]
        if non_finite:
            rejects.append(
                (
                    reading.item_no,
                    "missing_field" if missing else "non_finite",
                    (missing or non_finite)[0],
                )
            )
    return [(*reject, None if i else text) for i, reject in enumerate(rejects)]


def score_usable_readings(readings: Iterable, model: Model) -> list[SimpleNamespace]:
    usable = [reading for reading in readings if reading.is_usable]
    labels, distances = nearest([reading.vector for reading in usable], model.centers)
    threshold = 3 * model.thresholds.get(0, 0.0)
    return [
        SimpleNamespace(
            **vars(reading),
            cluster_no=label,
            distance=distance,
            is_anomaly=distance > threshold,
        )
        for reading, label, distance in zip(usable, labels.tolist(), distances.tolist())
    ]


def landed_vectors(
    rows: Iterable, features: Iterable[str] = PLC_NAMES
) -> list[SimpleNamespace]:
    """Return landed rows whose features are all finite, with a ``vector`` added, sorted by ``reading_id``."""
    with_vectors = [
        SimpleNamespace(**vars(row), vector=[getattr(row, name) for name in features])
        for row in rows
    ]
    return sorted(
        (row for row in with_vectors if all(map(is_finite, row.vector))),
        key=lambda row: row.reading_id,
    )


def document_vectors(documents: Iterable) -> np.ndarray:
    readings = (
        reading
        for document in documents
        for reading in parse_text_readings(document.content, quoted=True)
    )
    return to_matrix(reading for reading in readings if reading.is_usable)


def to_matrix(rows: Iterable) -> np.ndarray:
    return np.array([row.vector for row in rows])


def nearest(points, centers) -> tuple[np.ndarray, np.ndarray]:
    centers = np.asarray(centers)
    points = np.asarray(points, dtype=float).reshape(-1, centers.shape[1])
    sq_dist = np.array(
        [
            sum((points[:, axis] - value) ** 2 for axis, value in enumerate(center))
            for center in centers
        ]
    )
    return sq_dist.argmin(axis=0), np.sqrt(sq_dist.min(axis=0))


def cost(points, centers) -> float:
    return float((nearest(points, centers)[1] ** 2).sum())


def update_centers(
    points: np.ndarray, centers, keep: np.ndarray | bool = True
) -> np.ndarray:
    """Return the centres after one k-means update, using only the points selected by the ``keep`` mask."""
    labels, _ = nearest(points, centers)
    groups = (
        points[(labels == cluster_no) & keep] for cluster_no in range(len(centers))
    )
    return np.array(
        [
            group.mean(axis=0) if len(group) else center
            for group, center in zip(groups, centers)
        ]
    )


def lloyd(
    points: np.ndarray, centers, max_iterations: int, tolerance: float = 1e-4
) -> tuple[np.ndarray, int]:
    for n_iterations in range(1, max_iterations + 1):
        centers, previous_centers = update_centers(points, centers), centers
        if np.linalg.norm(centers - previous_centers, axis=1).max() <= tolerance:
            break
    return centers, n_iterations


def first_distinct(points: np.ndarray, k: int) -> np.ndarray:
    return np.array(list(dict.fromkeys(map(tuple, points)))[:k])


def cluster_distances(points, centers) -> list[np.ndarray]:
    labels, distances = nearest(points, centers)
    return [distances[labels == cluster_no] for cluster_no in range(len(centers))]


def mean_or_none(values) -> float | None:
    return float(np.mean(values)) if len(values) else None


def clusters(points, centers) -> list[tuple]:
    """Return ``(cluster_no, center, n_points, mean distance)`` for each centre."""
    return [
        (
            cluster_no,
            list(map(float, centers[cluster_no])),
            len(distances),
            mean_or_none(distances),
        )
        for cluster_no, distances in enumerate(cluster_distances(points, centers))
    ]
