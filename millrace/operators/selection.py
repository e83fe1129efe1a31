"""Feature selection that drops constant features and those highly correlated with earlier ones.

In these correlation matrices, the row and column of a constant feature are all NaN.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame

from millrace.functions.numeric import to_double_array

CORRELATION_LIMIT = 0.9

VERDICT_SCHEMA = (
    "feature_name string, verdict string, partner string, correlation double"
)
PAIR_SCHEMA = "feature_a string, feature_b string, correlation double, drops_b boolean"


class SelectionResult(NamedTuple):
    """A feature's outcome: ``kept``, ``constant``, or ``correlated`` with an earlier feature."""

    feature_name: str
    verdict: str
    partner: str | None = None
    correlation: float | None = None


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], spans: Mapping[str, float]
) -> np.ndarray:
    """Compute Pearson correlations for many non-null columns, given their spans (max - min).

    Spark ML treats any variance below a fixed threshold as zero, so the columns are first rescaled
    to the same span. A column whose span is 0 or missing is treated as constant.
    """
    matrix = np.full((len(columns), len(columns)), np.nan)
    varying_cols = [name for name in columns if spans.get(name)]
    if varying_cols:
        vectors_df = df.select(
            array_to_vector(to_double_array(varying_cols)).alias("raw")
        )
        factors = [1 / spans[name] for name in varying_cols]
        scaler = ElementwiseProduct(
            scalingVec=factors, inputCol="raw", outputCol="scaled"
        )
        correlations = Correlation.corr(scaler.transform(vectors_df), "scaled").first()[
            0
        ]
        indices = [columns.index(name) for name in varying_cols]
        matrix[np.ix_(indices, indices)] = correlations.toArray().clip(-1, 1)
    return matrix


def select_features(
    names: Sequence[str], matrix: np.ndarray, threshold: float = CORRELATION_LIMIT
) -> list[SelectionResult]:
    """Return one result per feature. Even a dropped feature can make a later one redundant."""
    redundant = _redundant_pair_mask(matrix, threshold)
    results = []
    for i, name in enumerate(names):
        if redundant[:, i].any():
            partner_idx = redundant[:, i].argmax()
            results.append(
                SelectionResult(
                    name,
                    "correlated",
                    names[partner_idx],
                    float(matrix[partner_idx, i]),
                )
            )
        else:
            results.append(
                SelectionResult(name, "constant" if np.isnan(matrix[i, i]) else "kept")
            )
    return results


def correlation_pairs(
    names: Sequence[str], matrix: np.ndarray, threshold: float = CORRELATION_LIMIT
) -> list[tuple]:
    """Flatten the matrix into ``PAIR_SCHEMA`` rows, with None for undefined correlations."""
    redundant = _redundant_pair_mask(matrix, threshold)
    return [
        (
            names[a],
            names[b],
            None if np.isnan(value) else float(value),
            bool(redundant[a, b]),
        )
        for (a, b), value in np.ndenumerate(matrix)
    ]


def _redundant_pair_mask(matrix: np.ndarray, threshold: float) -> np.ndarray:
    return np.triu(np.abs(matrix) > threshold, k=1)
