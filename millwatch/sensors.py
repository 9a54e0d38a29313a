"""Sensor types and their fixed message schemas."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.types import DataType, DoubleType, LongType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A scalar field of a JSON reading."""

    path: tuple[str, ...]
    data_type: DataType

    @property
    def column(self) -> str:
        """The normalized column name, e.g. ``machine_id`` for ``Machine Id``."""
        return re.sub(r"\W+", "_", self.path[-1]).lower()


@dataclass(frozen=True)
class Sensor:
    """A sensor type, with its message schema and the ingested columns that form its feature vector."""

    name: str
    message_schema: StructType
    features: tuple[str, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        return tuple(_scalar_fields(self.message_schema))

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.column for field in self.fields)

    @property
    def column_ddl(self) -> str:
        return ", ".join(
            f"{field.column} {field.data_type.simpleString()}" for field in self.fields
        )


def _scalar_fields(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[Field]:
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from _scalar_fields(field.dataType, path)
        else:
            yield Field(path, field.dataType)


def _double_schema(*names: str) -> StructType:
    return StructType([StructField(name, DoubleType()) for name in names])


# Field names as they appear in device payloads. They are case-sensitive.
_PLC_MEASURES = ("humidity", "speed", "temperature", "vibration", "viscosity", "weight")
_PI_MEASURES = (
    "vibration-detected",
    "temperature",
    "Carbon_monoxide-detected",
    "humidity",
)

PLC = Sensor(
    name="plc",
    message_schema=StructType()
    .add("Machine Id", LongType())
    .add("value", _double_schema(*_PLC_MEASURES)),
    features=_PLC_MEASURES,
)

PI = Sensor(
    name="pi",
    message_schema=_double_schema(*_PI_MEASURES),
    features=(
        "humidity",
        "temperature",
        "carbon_monoxide_detected",
        "vibration_detected",
    ),
)

SENSORS = {sensor.name: sensor for sensor in (PLC, PI)}
