"""Test column profiling: summary statistics and distinct counts."""

import pytest

from millrace.operators import profile
from millrace.operators.layout import create_local_dataframe
from tests.samples import INF, NAN
from tests.support import assert_rows, collect_by_key


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(0.1, 0.0, None, 5.0), (0.1, -0.0, NAN, None), (0.1, 3.0, INF, -INF)]
    return create_local_dataframe(
        spark, rows, "flat double, zeros double, gaps double, single double"
    )


def test_describe_excludes_null_and_non_finite_values_per_column(frame):
    assert_rows(
        profile.describe(frame, frame.columns),
        [
            ("flat", 3, 0.1, 0.0, 0.1, 0.1),
            ("zeros", 3, 1.0, 3**0.5, 0.0, 3.0),
            ("gaps", 0, None, None, None, None),
            ("single", 1, 5.0, None, 5.0, 5.0),
        ],
    )


def test_distinct_counts_treat_signed_zeros_as_equal(frame):
    expected = [("flat", 1), ("zeros", 2), ("gaps", 0), ("single", 1)]
    assert_rows(profile.count_distinct_numbers(frame, frame.columns), expected)
    assert_rows(
        profile.estimate_distinct_numbers(frame, frame.columns),
        [
            ("flat", 3, 1, True),
            ("zeros", 3, 2, False),
            ("gaps", 0, 0, True),
            ("single", 1, 1, True),
        ],
    )


def test_distinct_estimates_distinguish_consecutive_large_ids(spark):
    df = spark.range(200_000).selectExpr(
        f"id + {2**62} AS big", "id % 50000 / 7 AS part"
    )
    estimates = collect_by_key(profile.estimate_distinct_numbers(df, df.columns))
    assert estimates["big"].distinct_estimate == pytest.approx(200_000, rel=0.05)
    assert estimates["part"].distinct_estimate == pytest.approx(50_000, rel=0.05)
