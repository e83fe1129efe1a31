"""Tests for strict string casts. The malformed values are synthetic."""

import itertools
import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.functions import casts
from tests.support import evaluate

INTEGER_CASES = {
    "007": 7,
    " +85 ": 85,
    "-2147483648": -(2**31),
    "0" * 40 + "1": 1,
    **dict.fromkeys(
        ["2147483648", "12.5", "1,204", "1e3", "１２", "\t1", "1\n", "- 1", "", None]
    ),
}

FLOAT_CASES = {
    "3.15e+01": 31.5,
    " .5": 0.5,
    "5.": 5.0,
    "21.51": float(np.float32(21.51)),
    "1e-60": 0.0,
    # Just above halfway between two floats; rounding to a double first would give 1.
    "1.00000005960464477539062500001": 1 + 2**-23,
    **dict.fromkeys(
        ["1e39", "NaN", "Infinity", "31,5", "31 mph", "1f", "0x1p3", ".", "1e", None]
    ),
}

TIMESTAMP_CASES = {
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    " 2024-02-29T23:59:59Z ": datetime(2024, 2, 29, 23, 59, 59),
    "2024-12-31 21:00:00-05:00": datetime(2025, 1, 1, 2),
    "2024-01-01T00:00:00+05:45": datetime(2023, 12, 31, 18, 15),
    "2024-01-01 00:00:00-00:30": datetime(2024, 1, 1, 0, 30),
    "2023-02-29 10:00:00": None,
    "2024-01-01 24:00:00": None,
    "2024-01-01 10:00:60": None,
    "2024-01-01 10:00:00.5": None,
    "2024-01-01 10:00:00+0500": None,
    "2024-1-1 10:00:00": None,
    "2024-01-01": None,
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def evaluate_cases(spark, expression, cases: dict) -> dict:
    return dict(zip(cases, evaluate(spark, expression, list(cases))))


def test_to_integer_accepts_only_valid_integers(spark):
    assert (
        evaluate_cases(spark, casts.to_integer(col("x")), INTEGER_CASES)
        == INTEGER_CASES
    )


def test_to_finite_accepts_only_finite_floats(spark):
    assert (
        evaluate_cases(spark, casts.to_finite(col("x"), "float"), FLOAT_CASES)
        == FLOAT_CASES
    )


def plain_double(text: str) -> float | None:
    try:
        return number if math.isfinite(number := float(text)) else None
    except ValueError:
        return None


def test_to_finite_matches_python_on_short_strings(spark):
    texts = ["".join(chars) for chars in itertools.product("09+-.ed ", repeat=5)]
    assert evaluate(spark, casts.to_finite(col("x")), texts) == list(
        map(plain_double, texts)
    )


def test_to_utc_time_ignores_session_time_zone(spark):
    assert (
        evaluate_cases(spark, casts.to_utc_time(col("x")), TIMESTAMP_CASES)
        == TIMESTAMP_CASES
    )


def test_parse_utc_timestamp_requires_exact_format(spark):
    cases = {
        "2024-11-03T01:30:00Z": datetime(2024, 11, 3, 1, 30),
        " 2024-11-03T01:30:00Z": None,
        "2024-11-03 01:30:00Z": None,
        "2024-11-03T01:30:00+00:00": None,
    }
    assert evaluate_cases(spark, casts.parse_utc_timestamp(col("x")), cases) == cases
