"""Retrain a model and promote the candidate only if it outperforms the live model on holdout data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from millwatch.model import Model
from millwatch.operators.kmeans import run_lloyd
from millwatch.operators.scoring import score_live_and_candidate
from millwatch.operators.training import training_points
from millwatch.sources.registry import Registry

TRIAL_SCHEMA = (
    "model_name string, role string, threshold double, n_test bigint, test_mean_distance double, "
    "n_test_anomalies bigint, n_anomalies bigint, is_deployed boolean"
)


class _EvaluationResult(NamedTuple):
    n_test: int
    test_mean_distance: float | None
    n_test_anomalies: int
    n_anomalies: int

    def beats(self, other: _EvaluationResult) -> bool:
        has_lower_distance = (
            self.n_test > 0 and self.test_mean_distance < other.test_mean_distance
        )
        return has_lower_distance and self.n_test_anomalies <= other.n_test_anomalies


def retrain_and_release(
    registry: Registry,
    live: Model,
    readings: DataFrame,
    features: Sequence[str],
    is_test: Column,
) -> list[tuple]:
    """Retrain ``live`` on the training split of the usable ``readings`` and return two :data:`TRIAL_SCHEMA` rows.

    The candidate is saved as ``<name>_retrained`` and reloaded, then both models are evaluated in a single scan.
    It is published under the live model's name if it has a strictly lower mean distance and no higher anomaly
    count on the test split. Promotion is the last step, so a failure leaves the live model in place.
    """
    live.require_features(features)
    fitted, _ = run_lloyd(
        training_points(readings.filter(~is_test), features, live.scaling), live.centers
    )
    candidate_name = f"{live.name}_retrained"
    candidate = registry.load(
        candidate_name, registry.publish(fitted.to_model(candidate_name, live.scaling))
    )

    def build_metrics(role: str) -> Column:
        distance = when(is_test, col(f"{role}_distance"))
        is_anomaly = col(f"{role}_anomaly")
        return struct(
            count(distance),
            avg(distance),
            count_if(is_test & is_anomaly),
            count_if(is_anomaly),
        )

    metrics = (
        score_live_and_candidate(readings, live, candidate, features)
        .agg(build_metrics("live"), build_metrics("candidate"))
        .first()
    )
    live_result, candidate_result = (_EvaluationResult(*values) for values in metrics)
    if should_promote := candidate_result.beats(live_result):
        registry.publish(
            Model(live.name, candidate.centers, candidate.thresholds, candidate.scaling)
        )
    return [
        (
            live.name,
            "stored",
            live.thresholds.get(0, 0.0),
            *live_result,
            not should_promote,
        ),
        (
            live.name,
            "candidate",
            candidate.thresholds.get(0, 0.0),
            *candidate_result,
            should_promote,
        ),
    ]
