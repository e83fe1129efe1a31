"""Tests for numeric, datetime and dataset split expressions."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from millrace.functions import numeric, splits, times
from tests.samples import INF, NAN
from tests.support import evaluate


def test_nan_and_infinity_are_treated_as_missing(spark):
    values = [1.5, -1.7e308, None, NAN, INF, -INF]
    assert (
        evaluate(spark, numeric.finite_or_null(col("x")), values, "double")
        == values[:2] + [None] * 4
    )
    assert (
        evaluate(spark, numeric.finite_or_default("x", 0.1), values, "double")
        == values[:2] + [0.1] * 4
    )
    counts = evaluate(
        spark, numeric.count_missing(col("x")), [values, [], None], "array<double>"
    )
    assert counts == [4, 0, None]


@pytest.mark.parametrize(
    ("low", "high", "expected"),
    [
        (1.0, 3.0, [-0.5, 1.5, None]),
        (2.0, 2.0, [0.5, 0.5, None]),
        (-1.5e308, 1.5e308, [0.5, 0.5, None]),
        (None, None, [None, None, None]),
    ],
)
def test_min_max_scale(spark, low, high, expected):
    scaled = numeric.min_max_scale(col("x"), low, high)
    assert evaluate(spark, scaled, [0.0, 4.0, None], "double") == expected


def test_one_hot(spark):
    vectors = evaluate(spark, numeric.one_hot(col("x"), 3), [0, 2, 3, None], "int")
    assert vectors == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]
    assert evaluate(spark, numeric.one_hot(col("x"), 0), [None], "int") == [[]]


def test_rush_hour_flag_includes_end_hour(spark):
    timestamps = [datetime(2024, 3, 10, hour, 59, 59) for hour in range(24)]
    flags = evaluate(
        spark, times.rush_hour(col("x")), [*timestamps, None], "timestamp_ntz"
    )
    assert flags == [int(hour in (7, 8, 9, 10, 16, 17, 18, 19)) for hour in range(25)]


def test_format_timestamp_ntz_ignores_session_dst_gap(spark):
    formatted = times.format_timestamp_ntz(col("x"), "EEEE, MMMM dd hh:mm a")
    actual = evaluate(
        spark, formatted, [datetime(2024, 3, 10, 2, 30), None], "timestamp_ntz"
    )
    assert actual == ["Sunday, March 10 02:30 AM", None]


def test_id_bucket_is_reproducible_without_spark(spark):
    ids = [*range(-50, 50), 2**63 - 1]
    expected = [
        int(hashlib.md5(str(row_id).encode()).hexdigest()[:8], 16) % 100
        for row_id in ids
    ]
    assert evaluate(spark, splits.id_bucket(col("x")), ids, "bigint") == expected
