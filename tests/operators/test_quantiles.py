"""Test quantiles computed by histogram refinement against a sort-based reference."""

import bisect
import math
import random
import statistics

import pytest

from millrace.operators import quantiles
from millrace.operators.layout import create_local_dataframe
from tests.samples import INF, NAN

PERCENTILES = (0, 1, 33.3, 50, 99, 100)
SAMPLE_SIZE = 4000

DISTRIBUTIONS = {
    "normal": lambda rng: rng.gauss(0, 1),
    "narrow": lambda rng: 1e9 + rng.random() * 1e-3,
    "neighbours": lambda rng: 1 + rng.randrange(50) * 2**-52,
    "every_magnitude": lambda rng: rng.choice([-1, 1]) * 2 ** rng.uniform(-1070, 1023),
    "tiny": lambda rng: rng.randrange(-900, 900) * 5e-324,
    "one_hot_value": lambda rng: rng.choice([7.25, 7 + rng.random(), 7.25 + 1e-13]),
    "gaps": lambda rng: rng.choice([None, NAN, INF, -INF, 0.0, -0.0, rng.random()]),
    "constant": lambda rng: -3.0,
}


@pytest.fixture(scope="module")
def columns() -> dict[str, list]:
    rng = random.Random(3)
    return {
        name: [sampler(rng) for _ in range(SAMPLE_SIZE)]
        for name, sampler in DISTRIBUTIONS.items()
    }


@pytest.fixture(scope="module")
def frame(spark, columns):
    schema = ", ".join(f"{name} double" for name in columns)
    return create_local_dataframe(spark, zip(*columns.values()), schema).repartition(5)


def sorted_finite_values(values: list) -> list[float]:
    return sorted(
        value for value in values if value is not None and math.isfinite(value)
    )


@pytest.mark.parametrize("buckets", [2**18, 200], ids=["one split", "many splits"])
def test_exact_percentiles(frame, columns, monkeypatch, buckets):
    monkeypatch.setattr(quantiles, "_BUCKETS_PER_SPLIT", buckets)
    for name, actual in quantiles.percentiles(
        frame, list(columns), PERCENTILES
    ).items():
        sorted_values = sorted_finite_values(columns[name])
        ranks = [
            quantiles.percentile_rank(percentile, len(sorted_values))
            for percentile in PERCENTILES
        ]
        assert actual.values == tuple(sorted_values[rank - 1] for rank in ranks), name
        assert (actual.value_count, actual.row_count) == (
            len(sorted_values),
            SAMPLE_SIZE,
        )


def test_exact_medians_and_ranges(frame, columns):
    for name, actual in quantiles.medians(frame, list(columns)).items():
        sorted_values = sorted_finite_values(columns[name])
        assert actual.median == pytest.approx(
            statistics.median(sorted_values), rel=1e-15, abs=1e-323
        )
        assert (actual.low, actual.high) == (sorted_values[0], sorted_values[-1])


def test_approximate_percentiles_are_input_values_within_rank_error(frame, columns):
    for name, actual in quantiles.percentiles(
        frame, list(columns), PERCENTILES, 0.01
    ).items():
        sorted_values = sorted_finite_values(columns[name])
        assert list(actual.values) == sorted(actual.values)
        for percentile, value in zip(PERCENTILES, actual.values):
            lower_rank = bisect.bisect_left(sorted_values, value)
            upper_rank = bisect.bisect_right(sorted_values, value)
            assert lower_rank < upper_rank
            assert lower_rank <= (percentile / 100 + 0.01) * len(sorted_values) + 1
            assert upper_rank >= (percentile / 100 - 0.01) * len(sorted_values) - 1


def test_percentiles_are_never_interpolated(spark):
    actual = quantiles.percentiles(spark.range(1, 1001), ["id"], [1, 7, 50, 99])
    assert actual["id"].values == (10, 70, 500, 990)


@pytest.mark.parametrize("values", [[], [None, NAN]])
def test_median_is_none_for_empty_or_all_missing_column(spark, values):
    actual = quantiles.medians(
        create_local_dataframe(spark, zip(values), "x double"), ["x"]
    )
    assert actual == {"x": quantiles.MedianAndRange(0, len(values), None, None, None)}
