"""Test hyperparameter search with a synthetic objective that needs no training."""

import threading
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.operators.search import Range, minimize

SEARCH_SPACE = {"depth": Range(3, 10, costly=True), "rate": Range(0.01, 0.2)}


def bowl(settings: dict) -> tuple[None, float]:
    return None, (settings["depth"] - 6) ** 2 + 100 * (settings["rate"] - 0.05) ** 2


@given(st.sampled_from(list(SEARCH_SPACE.values())), st.floats(0, 1))
def test_range_values_stay_within_bounds(param_range, fraction):
    assert param_range.low <= param_range.at(fraction) <= param_range.high
    assert isinstance(param_range.at(fraction), type(param_range.low))
    assert (param_range.at(0), param_range.at(1)) == (param_range.low, param_range.high)


def test_search_is_deterministic_and_converges(spark):
    trials = minimize(spark, bowl, SEARCH_SPACE, 31, seed=1)
    assert trials == minimize(spark, bowl, SEARCH_SPACE, 31, seed=1)
    assert len({tuple(trial.settings.values()) for trial in trials}) == 31
    assert min(trial.error for trial in trials) < 0.1


def test_runs_two_trials_concurrently(spark):
    active_threads, concurrency_samples = set(), []

    def fit(settings: dict) -> tuple[None, float]:
        active_threads.add(threading.get_ident())
        time.sleep(0.1)
        concurrency_samples.append(len(active_threads))
        active_threads.remove(threading.get_ident())
        return bowl(settings)

    minimize(spark, fit, SEARCH_SPACE, 6, seed=1)
    assert max(concurrency_samples) == 2


def test_rejects_search_space_smaller_than_trial_count(spark):
    with pytest.raises(ValueError, match="too few"):
        minimize(spark, lambda _: (None, 0.0), {"depth": Range(1, 2)}, 4, seed=1)
