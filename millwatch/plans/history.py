"""Shared readers for the jobs that process landed PLC readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.model import DEFAULT_RULE, Model, Rule
from millwatch.operators.scoring import filter_scorable, score
from millwatch.sensors import PLC
from millwatch.sources.tables import Data, read_landed_readings, read_model


def read_usable_history(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Read the landed PLC readings whose six features are all finite."""
    return filter_scorable(read_landed_readings(spark, data_dir, PLC), PLC.features)


def read_scored_history(
    spark: SparkSession, data_dir: Data, model: Model | str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Read the usable PLC readings and score them with ``model``, given as an instance or by name."""
    if isinstance(model, str):
        model = read_model(spark, data_dir, model)
    return score(read_usable_history(spark, data_dir), model, PLC.features, rule)
