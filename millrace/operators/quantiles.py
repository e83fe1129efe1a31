"""Exact and approximate quantiles of many columns at once, without sorting or collecting values.

Spark's exact ``percentile`` holds every distinct value of a column in one task. Here, the first
scan builds a log-scale histogram to locate the bucket containing each target rank. Each further
scan splits only those buckets, into thousands of sub-buckets, until the rank falls on a bucket's
minimum or maximum. Only bucket counts are shuffled, so a heavily skewed value is just a bucket
with a high count. A trillion distinct values take about four scans; columns of counts or rounded
measurements, and most approximate queries, take one.

Null, NaN and infinite values count as missing and are not ranked. Results never depend on row order.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    signum,
    when,
)

from millrace.functions.numeric import double_array
from millrace.operators.layout import unpivot_numeric

# For up to two columns, the first scan splits each octave finely enough to resolve counts and
# rounded measurements. Wider scans use coarse buckets to keep the hash table small. The limits
# below cap a histogram at about a million buckets, regardless of the data.
_FINE_STEPS, _COARSE_STEPS = 4096, 64
_BUCKETS_PER_SPLIT = 2**18
_SUBDIVIDED_OCTAVES = 32
_MIN_OCTAVE = -1076

RankRule = Callable[[int, int], Sequence[int]]
"""Maps a column's non-missing and missing counts to its target ranks (1-based)."""

_ValueRange = tuple[str, float, float]
"""A column name with the inclusive lower and upper bounds of a range of its values."""


@dataclass(frozen=True)
class RankedValues:
    """A column's counts and its values at the target ranks (None if it has no values)."""

    value_count: int
    missing_count: int
    values: tuple[float | None, ...]

    @property
    def row_count(self) -> int:
        return self.value_count + self.missing_count


@dataclass(frozen=True)
class MedianAndRange:
    """A column's counts and its median, minimum and maximum (None if it has no values)."""

    value_count: int
    missing_count: int
    median: float | None
    low: float | None
    high: float | None


@dataclass(frozen=True)
class _Bracket:
    """A range of ``size`` values from ``low`` to ``high``, with a target ``rank`` relative to it."""

    low: float
    high: float
    size: int
    rank: int

    def answer(self, tolerance: int) -> float | None:
        """Return the nearer bound if it is within ``tolerance`` ranks of the target, else None."""
        below = self.rank - 1
        above = self.size - self.rank
        if self.low == self.high or min(below, above) <= tolerance:
            return self.low if below <= above else self.high
        return None


@dataclass(frozen=True)
class _Histogram:
    """A column's non-empty buckets in ascending order, and its count of missing values."""

    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray
    missing_count: int

    @property
    def value_count(self) -> int:
        return int(self.sizes.sum())

    def bracket(self, rank: int) -> _Bracket:
        idx = int(np.searchsorted(self.sizes.cumsum(), rank))
        low = float(self.lows[idx])
        high = float(self.highs[idx])
        size = int(self.sizes[idx])
        return _Bracket(low, high, size, rank - int(self.sizes[:idx].sum()))


def percentile_rank(percent: float, count: int) -> int:
    """Return the 1-based rank of a percentile among ``count`` values (nearest-rank method)."""
    return max(1, math.ceil(Fraction(str(percent)) * count / 100))


def percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, RankedValues]:
    """Compute each column's percentiles. Results are actual column values, never interpolated."""

    def get_ranks(count: int, _missing_count: int) -> list[int]:
        return [percentile_rank(percent, count) for percent in percents]

    return values_at_ranks(df, dict.fromkeys(columns, get_ranks), rank_error)


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, MedianAndRange]:
    """Compute each column's exact median, averaging the two middle values for an even count."""

    def get_ranks(count: int, _missing_count: int) -> list[int]:
        return [1, (count + 1) // 2, count // 2 + 1, count]

    results = {}
    for name, ranked in values_at_ranks(df, dict.fromkeys(columns, get_ranks)).items():
        low, lower_mid, upper_mid, high = ranked.values
        median = lower_mid if lower_mid == upper_mid else lower_mid / 2 + upper_mid / 2
        results[name] = MedianAndRange(
            ranked.value_count, ranked.missing_count, median, low, high
        )
    return results


def values_at_ranks(
    df: DataFrame, rules: Mapping[str, RankRule], rank_error: float = 0.0
) -> dict[str, RankedValues]:
    """Return the values at the ranks selected by each column's rule in ``rules``.

    ``rank_error`` is the allowed rank error as a fraction of the column's value count. ``df`` may
    be scanned several times, so materialize it first if it is expensive to compute.
    """
    bucket = _logarithmic_bucket(_FINE_STEPS if len(rules) <= 2 else _COARSE_STEPS)
    unpivoted_df = unpivot_numeric(df, list(rules))
    histograms = dict(
        zip(rules, _build_histograms(unpivoted_df, "column_no", bucket, len(rules)))
    )
    target_ranks = {
        name: rules[name](h.value_count, h.missing_count)
        for name, h in histograms.items()
    }
    brackets = {
        (name, rank): histograms[name].bracket(rank)
        for name, ranks in target_ranks.items()
        for rank in ranks
        if histograms[name].value_count
    }

    results: dict[tuple[str, int], float | None] = {}
    while brackets:
        for (name, rank), bracket in brackets.items():
            results[name, rank] = bracket.answer(
                int(rank_error * histograms[name].value_count)
            )
        unresolved = {
            key: bracket for key, bracket in brackets.items() if results[key] is None
        }
        brackets = _refine_brackets(df, unresolved) if unresolved else {}

    return {
        name: RankedValues(
            histogram.value_count,
            histogram.missing_count,
            tuple(results.get((name, rank)) for rank in target_ranks[name]),
        )
        for name, histogram in histograms.items()
    }


def _logarithmic_bucket(steps_per_octave: int) -> Column:
    """Return a bucket ID that is non-decreasing in ``value``. Buckets span at most one octave."""
    value = col("value")
    octave = log2(F.abs(value))
    clamped = greatest(
        least(octave, lit(_SUBDIVIDED_OCTAVES)), lit(-_SUBDIVIDED_OCTAVES)
    )
    step = floor(
        (clamped + _SUBDIVIDED_OCTAVES) * steps_per_octave + octave - _MIN_OCTAVE
    )
    return signum(value) * coalesce(step, lit(0))


def _refine_brackets(
    df: DataFrame, brackets: Mapping[tuple[str, int], _Bracket]
) -> dict[tuple[str, int], _Bracket]:
    """Split the brackets in one scan and return the sub-brackets containing the target ranks.

    Once few enough values remain, each distinct value gets its own bucket, which ends the search.
    """
    sizes = {
        (name, bracket.low, bracket.high): bracket.size
        for (name, _), bracket in brackets.items()
    }
    ranges = sorted(sizes)
    bucket = (
        col("value")
        if sum(sizes.values()) <= _BUCKETS_PER_SPLIT
        else _equal_width_bucket(ranges)
    )
    histograms = _build_histograms(
        _filter_values_in_ranges(df, ranges), "span_no", bucket, len(ranges)
    )
    histograms_by_range = dict(zip(ranges, histograms))
    return {
        (name, rank): histograms_by_range[name, bracket.low, bracket.high].bracket(
            bracket.rank
        )
        for (name, rank), bracket in brackets.items()
    }


def _equal_width_bucket(ranges: Sequence[_ValueRange]) -> Column:
    """Return a bucket ID that splits each range into equal-width buckets."""
    _, lows, highs = zip(*ranges)
    low, high = (double_array(bounds)[col("span_no")] for bounds in (lows, highs))
    return floor(
        (col("value") - low) / (high - low) * max(2, _BUCKETS_PER_SPLIT // len(ranges))
    )


def _filter_values_in_ranges(df: DataFrame, ranges: Sequence[_ValueRange]) -> DataFrame:
    """Return each ``value`` within one of the sorted, disjoint ranges, indexed by ``span_no``.

    Each value is compared only with the ranges for its own column.
    """
    names, lows, highs = zip(*ranges)
    counts = Counter(names)
    offset = lit([names.index(name) for name in counts])[col("column_no")]
    range_count = lit(list(counts.values()))[col("column_no")]
    low = double_array(lows)
    high = double_array(highs)
    matches = [
        when(
            (i < range_count) & col("value").between(low[offset + i], high[offset + i]),
            offset + i,
        )
        for i in range(max(counts.values()))
    ]
    unpivoted_df = unpivot_numeric(df, list(counts)).withColumn(
        "span_no", coalesce(*matches)
    )
    return unpivoted_df.dropna(subset="span_no")


def _build_histograms(
    cells: DataFrame, group: str, bucket: Column, count: int
) -> list[_Histogram]:
    """Build a histogram for each of ``count`` groups, indexed from 0 by the ``group`` column."""
    bucket_stats = (
        cells.groupBy(group, bucket.alias("bucket"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
        .drop("bucket")
        .toArrow()
        .sort_by("low")
    )
    group_ids, lows, highs, sizes = (
        column.to_numpy() for column in bucket_stats.columns
    )
    histograms = []
    for group_id in range(count):
        group_mask = group_ids == group_id
        valid_mask = group_mask & ~np.isnan(lows)
        missing_count = int(sizes[group_mask & ~valid_mask].sum())
        histograms.append(
            _Histogram(
                lows[valid_mask], highs[valid_mask], sizes[valid_mask], missing_count
            )
        )
    return histograms
