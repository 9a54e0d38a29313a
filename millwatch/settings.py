"""Settings for the training and streaming applications, loaded from TOML."""

from __future__ import annotations

import tomllib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from millwatch.model import DEFAULT_RULE, Rule
from millwatch.operators.training import DEFAULT_SEED
from millwatch.sensors import PLC, SENSORS, Sensor
from millwatch.sources.sinks import ConnectorTable, Sink
from millwatch.sources.topics import FileTopic, KafkaTopic, Topic
from millwatch.streaming.runner import DEFAULT_INTERVAL

# Registry names of the plant's models.
LIVE_MODEL = "plc_live"
CANDIDATE_MODEL = "plc_candidate"
FINE_MODEL = "plc_fine"
PI_MODEL = "pi_live"


class SettingsError(ValueError):
    """Raised when a settings file is missing, unreadable or incomplete."""


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for the training application.

    The model is published to ``registry_dir``. Thresholds and rejected records are written to ``output_dir``.
    """

    registry_dir: str
    output_dir: str
    model_name: str = LIVE_MODEL
    sensor: Sensor = PLC
    k: int = 6
    max_rounds: int | None = None
    seed: int = DEFAULT_SEED
    strict: bool = False

    @classmethod
    def from_file(cls, path: str) -> TrainingSettings:
        with _read_section(path, "training") as section:
            return cls(**section | {"sensor": _sensor(section.get("sensor", PLC.name))})


@dataclass(frozen=True)
class Feed:
    """A topic to ingest. ``model_name`` enables scoring, and ``store`` overrides the default Parquet sink."""

    sensor: Sensor
    topic: Topic
    model_name: str | None = None
    store: Sink | None = None


@dataclass(frozen=True)
class StreamSettings:
    """Settings for the streaming application.

    If ``interval`` is None, the streams process all available messages and then stop.
    If ``compaction_seconds`` is set, their tables are compacted by date at that interval and on shutdown.
    """

    feeds: Sequence[Feed]
    output_dir: str
    checkpoint_dir: str
    registry_dir: str | None = None
    interval: str | None = DEFAULT_INTERVAL
    rule: Rule = DEFAULT_RULE
    print_anomalies: bool = False
    quoted_numbers: bool = False
    strict: bool = False
    compaction_seconds: float | None = None

    def __post_init__(self) -> None:
        sensor_names = [feed.sensor.name for feed in self.feeds]
        if not sensor_names or len(set(sensor_names)) < len(sensor_names):
            raise ValueError(
                f"expected one feed each for one or more sensors, not {sensor_names}"
            )

    @classmethod
    def from_file(cls, path: str) -> StreamSettings:
        with _read_section(path, "streaming") as section:
            feeds = [
                _build_feed(name, **feed_config)
                for name, feed_config in section.get("feeds", {}).items()
            ]
            return cls(
                **section | {"feeds": feeds, "rule": Rule(**section.get("rule", {}))}
            )

    def until_caught_up(self) -> StreamSettings:
        return replace(self, interval=None)


@contextmanager
def _read_section(path: str, name: str) -> Iterator[dict[str, Any]]:
    """Yield the TOML table ``name``, merged with the top-level ``registry_dir``.

    Errors from reading or using the section are re-raised as ``SettingsError`` with the file path.
    """
    try:
        with open(path, "rb") as file:
            config = tomllib.load(file)
        if name not in config:
            raise ValueError("there is no such table")
        defaults = (
            {"registry_dir": config["registry_dir"]} if "registry_dir" in config else {}
        )
        yield defaults | config[name]
    except (OSError, TypeError, ValueError) as error:
        raise SettingsError(f"{path}, [{name}]: {error}") from error


def _sensor(name: str) -> Sensor:
    if name not in SENSORS:
        raise ValueError(f"unknown sensor {name!r}; known are {sorted(SENSORS)}")
    return SENSORS[name]


def _build_feed(
    sensor_name: str,
    model_name: str | None = None,
    files: Mapping[str, Any] | None = None,
    kafka: Mapping[str, Any] | None = None,
    cassandra: Mapping[str, str] | None = None,
    connector: Mapping[str, Any] | None = None,
) -> Feed:
    if (files is None) == (kafka is None):
        raise ValueError(f"feed {sensor_name!r} needs either files or kafka")
    if cassandra and connector:
        raise ValueError(
            f"feed {sensor_name!r} cannot have both cassandra and connector"
        )
    topic = KafkaTopic(**kafka) if kafka else FileTopic(**files)
    sink = (
        ConnectorTable.cassandra(**cassandra)
        if cassandra
        else ConnectorTable(**connector) if connector else None
    )
    return Feed(_sensor(sensor_name), topic, model_name, sink)
