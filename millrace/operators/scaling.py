"""Min-max scaling and standardization as plain column arithmetic, which Catalyst can compile."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from millrace.functions.numeric import replace_array_element
from millrace.operators.fitted import FittedArtifact
from millrace.operators.joins import left_join_lookup
from millrace.operators.moments import CategoryMoments, Moments
from millrace.operators.numbering import add_row_numbers


@dataclass(frozen=True)
class Scaler(FittedArtifact):
    """Maps each column to ``(x - origin) / unit``, or to ``constant`` where the unit is 0."""

    columns: list[str]
    origins: list[float]
    units: list[float]
    constant: float

    @classmethod
    def min_max(cls, moments: Moments) -> "Scaler":
        """Build a scaler to the range [0, 1]. Constant features become 0.5."""
        spans = np.where(moments.varies, moments.high - moments.low, 0.0)
        return cls(moments.columns, moments.low.tolist(), spans.tolist(), 0.5)

    @classmethod
    def standard(cls, moments: Moments) -> "Scaler":
        """Build a scaler to mean 0 and sample standard deviation 1. Constant features become 0."""
        return cls(
            moments.columns, moments.mean.tolist(), moments.deviation.tolist(), 0.0
        )

    def numeric_columns(self) -> dict[str, Column]:
        """Return the scaled column expressions, keyed by column name."""
        return {
            name: (
                (col(name).cast("double") - origin) / unit
                if unit
                else lit(self.constant)
            )
            for name, origin, unit in zip(self.columns, self.origins, self.units)
        }


def with_min_max_vector(
    df: DataFrame, moments: CategoryMoments, name: str
) -> DataFrame:
    """Add an array column of the numeric features and one-hot categories, scaled to [0, 1]."""
    hot = when(moments.varies, 1.0).otherwise(0.5)
    return _with_scaled_vector(
        df, moments, name, Scaler.min_max(moments.numeric), hot, lit(0.0)
    )


def with_standard_vector(
    df: DataFrame, moments: CategoryMoments, name: str
) -> DataFrame:
    """Add a standardized array column of the numeric features and one-hot categories."""
    stddev = sqrt(moments.scatter / max(moments.numeric.row_count - 1, 1))
    hot, cold = (
        zeroifnull(try_divide(value - moments.share, stddev)) for value in (1, 0)
    )
    return _with_scaled_vector(
        df, moments, name, Scaler.standard(moments.numeric), hot, cold
    )


def _with_scaled_vector(
    df: DataFrame,
    moments: CategoryMoments,
    name: str,
    scaler: Scaler,
    hot: Column,
    cold: Column,
) -> DataFrame:
    """Add the scaled vector. ``hot`` and ``cold`` are the scaled one-hot values for 1 and 0.

    All rows share the array of ``cold`` values, which is smaller than a single output row.
    """
    categories_df = moments.categories.select(
        moments.column, hot.alias("_on"), cold.alias("_off")
    )
    indexed_df, _ = add_row_numbers(categories_df, "_index", moments.column)
    sorted_entries = sort_array(collect_list(struct("_index", "_off")))
    cold_values = indexed_df.agg(sorted_entries["_off"]).scalar()
    indicators = replace_array_element(
        cold_values, col("_index").cast("int"), col("_on")
    )
    vector = concat(array(*scaler.numeric_columns().values()), indicators)
    joined_df = left_join_lookup(df, indexed_df.drop("_off"), moments.column)
    return joined_df.select(*df.columns, vector.alias(name))
