"""Local hyperparameter search that starts from a low-cost point and moves only on improvement.

It follows the randomized direct search of Wu, Wang and Huang, "Frugal Optimization for
Cost-related Hyperparameters" (AAAI 2021): try a step each way along a random direction from the
best point so far, move if either is better, and reduce the step size if neither is.
"""

import logging
import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Hyperparameters = dict[str, float]

# Step sizes are relative to the search space normalized to the unit cube.
_INITIAL_STEP = 0.5
_STEP_DECAY = 0.8
_MIN_STEP = 0.05
_MAX_DRAWS = 100

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Range:
    """An inclusive range from ``low`` to ``high``, integer-valued if both bounds are integers.

    A ``costly`` hyperparameter makes trials slower as it grows, so its search starts at the lower
    bound and uses a log scale. All others start at the midpoint.
    """

    low: float
    high: float
    costly: bool = False

    def at(self, share: float) -> float:
        """Map ``share``, a fraction from 0 to 1, to a value in the range."""
        is_integer = isinstance(self.low, int) and isinstance(self.high, int)
        upper = self.high + 1 if is_integer else self.high
        if self.costly:
            value = self.low * (upper / self.low) ** share
        else:
            value = self.low + (upper - self.low) * share
        return min(math.floor(value) if is_integer else round(value, 6), self.high)


@dataclass(frozen=True)
class Trial:
    """The hyperparameters, fitted model and error of one trial."""

    settings: Hyperparameters
    model: Any
    error: float


def minimize(
    spark: SparkSession,
    fit: Callable[[Hyperparameters], tuple[Any, float]],
    ranges: Mapping[str, Range],
    trial_count: int,
    seed: int,
) -> list[Trial]:
    """Run trials with distinct hyperparameters, two at a time, and return them in submission order.

    ``fit`` returns a model and its error. Each call runs its own Spark jobs on the whole cluster.
    """
    rng = np.random.default_rng(seed)
    trials: list[Trial] = []
    centre = np.array([0.0 if bounds.costly else 0.5 for bounds in ranges.values()])
    step = _INITIAL_STEP

    with ThreadPoolExecutor(max_workers=2) as pool:
        while len(trials) < trial_count:
            pair = _sample_untried_pair(
                ranges, centre, step, rng, [trial.settings for trial in trials]
            )
            points = pair[: trial_count - len(trials)]
            configs = [_point_to_params(ranges, point) for point in points]
            futures = [
                pool.submit(inheritable_thread_target(spark)(fit), config)
                for config in configs
            ]
            finished = [
                Trial(config, *future.result())
                for config, future in zip(configs, futures)
            ]

            errors = [trial.error for trial in finished]
            if min(errors) < min((trial.error for trial in trials), default=math.inf):
                centre = points[errors.index(min(errors))]
            else:
                step = max(step * _STEP_DECAY, _MIN_STEP)
            for trial in finished:
                trials.append(trial)
                _log.info(
                    "trial %d has error %g with %s",
                    len(trials),
                    trial.error,
                    trial.settings,
                )
    return trials


def _sample_untried_pair(
    ranges: Mapping[str, Range],
    centre: np.ndarray,
    step: float,
    rng: np.random.Generator,
    tried_params: list[Hyperparameters],
) -> list[np.ndarray]:
    """Sample two points on opposite sides of the centre with distinct, untried hyperparameters.

    At the search space boundary one side may be a duplicate, so another direction is sampled.
    """
    points, seen_params = [], list(tried_params)
    for _ in range(_MAX_DRAWS):
        direction = rng.normal(size=len(ranges))
        offset = step * direction / np.linalg.norm(direction)
        for point in np.clip([centre + offset, centre - offset], 0, 1):
            if (params := _point_to_params(ranges, point)) not in seen_params:
                seen_params.append(params)
                points.append(point)
        if len(points) >= 2:
            return points[:2]
    raise ValueError("the ranges hold too few different settings for this many trials")


def _point_to_params(ranges: Mapping[str, Range], point: np.ndarray) -> Hyperparameters:
    return {
        name: bounds.at(coord)
        for (name, bounds), coord in zip(ranges.items(), point.tolist())
    }
