"""Batch and streaming anomaly detection for machine telemetry on Spark."""

from millwatch.model import Model, ModelError, Rule, Scaling
from millwatch.sensors import PI, PLC, Sensor

__all__ = ["PI", "PLC", "Model", "ModelError", "Rule", "Scaling", "Sensor"]
