"""The k-means model of normal behaviour and the distance-based anomaly rule."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

Vector = Sequence[float]

SCOPES = ("cluster0", "assigned")


class ModelError(LookupError):
    """Raised when a model is missing, inconsistent, or incompatible with the readings."""


@dataclass(frozen=True)
class Scaling:
    """Per-feature standardization. A feature with a standard deviation of 0 is mapped to 0."""

    means: Vector
    stddevs: Vector


@dataclass(frozen=True)
class Model:
    """K-means centres and per-cluster thresholds (the mean distance of each cluster's training readings).

    A centre's index is its cluster number. Clusters that were empty in training have no
    threshold. If ``scaling`` is set, centres and thresholds are in standardized units.
    """

    name: str
    centers: Sequence[Vector]
    thresholds: Mapping[int, float]
    scaling: Scaling | None = None

    def __post_init__(self) -> None:
        if len(self.centers) == 0:
            raise ModelError(f"model {self.name!r} has no centres")
        if len({len(center) for center in self.centers}) > 1:
            raise ModelError(f"the centres of model {self.name!r} differ in length")
        # An infinite threshold would silence every alert.
        if not all(map(math.isfinite, chain(*self.centers, self.thresholds.values()))):
            raise ModelError(
                f"model {self.name!r} is not finite: some training readings are too large to square"
            )

    @property
    def n_features(self) -> int:
        return len(self.centers[0])

    def require_features(self, features: Sequence[str]) -> None:
        if len(features) != self.n_features:
            raise ModelError(
                f"model {self.name!r} has {self.n_features} features, the readings have {len(features)}"
            )


@dataclass(frozen=True)
class Rule:
    """A reading is anomalous if its distance is strictly above ``multiplier`` times a threshold.

    With scope ``cluster0``, every cluster uses the threshold of cluster 0. With ``assigned``,
    each reading uses the threshold of its assigned cluster. Missing thresholds default to 0.
    """

    multiplier: float = 3.0
    scope: str = "cluster0"

    def __post_init__(self) -> None:
        if self.scope not in SCOPES:
            raise ValueError(f"scope must be one of {SCOPES}, not {self.scope!r}")
        if not self.multiplier > 0:
            raise ValueError(f"multiplier must be positive, not {self.multiplier!r}")

    def thresholds(self, model: Model) -> list[float]:
        """Return the threshold that applies to each cluster of ``model``."""
        return [
            model.thresholds.get(cluster_no if self.scope == "assigned" else 0, 0.0)
            for cluster_no in range(len(model.centers))
        ]

    def limits(self, model: Model) -> list[float]:
        """Return the maximum non-anomalous distance for each cluster of ``model``."""
        return [self.multiplier * threshold for threshold in self.thresholds(model)]


DEFAULT_RULE = Rule()
