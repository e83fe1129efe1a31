"""Single-scan summary statistics for scaling, correlation and PCA.

The features are numeric columns, optionally followed by the one-hot indicators of a categorical
column. The indicators are never materialized: they are constant within a category, so per-category
counts and means determine all their moments. The per-category statistics stay in a DataFrame.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    posexplode,
    zip_with,
)

from millrace.functions.numeric import to_double_array, double_array
from millrace.workspace import materialize


@dataclass(frozen=True)
class Moments:
    """Statistics of numeric columns. ``scatter`` holds the sums of mean-centered cross products."""

    columns: list[str]
    row_count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Whether each column is non-constant. Unlike a variance check, this is exact."""
        return self.low < self.high

    @property
    def deviation(self) -> np.ndarray:
        """The sample standard deviation of each column, or 0 for a constant column."""
        return np.sqrt(np.diag(self.scatter) / max(self.row_count - 1, 1)) * self.varies

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant columns."""
        scale = np.where(self.varies, np.sqrt(np.diag(self.scatter)), np.nan)
        matrix = np.clip(
            (self.scatter + self.scatter.T) / 2 / np.outer(scale, scale), -1.0, 1.0
        )
        np.fill_diagonal(matrix, scale / scale)
        return matrix


@dataclass(frozen=True)
class CategoryMoments:
    """Moments of numeric columns, plus per-category statistics for ``column``.

    Each category has a row ``count`` and ``offsets``: its means minus the global means.
    """

    numeric: Moments
    column: str
    categories: DataFrame

    @property
    def share(self) -> Column:
        """A category's relative frequency, which is the mean of its indicator."""
        return col("count") / self.numeric.row_count

    @property
    def varies(self) -> Column:
        """Whether a category's indicator is non-constant."""
        return col("count") < self.numeric.row_count

    @property
    def scatter(self) -> Column:
        """The sum of squared deviations of a category's indicator from its mean."""
        return self.share * (self.numeric.row_count - col("count"))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of numeric columns, which must be finite in every row."""
    return _as_moments(columns, _aggregate_moments(df, columns))


def compute_category_moments(
    df: DataFrame, columns: Sequence[str], category_col: str
) -> CategoryMoments:
    """Compute moments of numeric columns and of indicators for non-null ``category_col`` values."""
    stats_expr = "sort_array(collect_list(struct(column_no, count, mean, low, high, scatter))) AS cells"
    grouped_df = (
        _aggregate_moments(df, columns, category_col)
        .groupBy(category_col)
        .agg(expr(stats_expr))
    )
    stats_df = materialize(grouped_df, "category-moments")

    indices = range(len(columns))
    mean_exprs = (
        f"sum(cells[{i}].mean * cells[0].count) / sum(cells[0].count)" for i in indices
    )
    global_means = double_array(stats_df.selectExpr(*mean_exprs).first())
    stats_df = stats_df.withColumn(
        "offsets", zip_with("cells.mean", global_means, lambda a, b: a - b)
    )
    scatter_exprs = (
        f"sum(scatter[{i}] + count * offsets[column_no] * offsets[{i}])"
        for i in indices
    )
    total_exprs = (
        "sum(count)",
        "sum(count * mean) / sum(count)",
        "min(low)",
        "max(high)",
    )
    by_column = stats_df.select("offsets", inline("cells")).groupBy("column_no")
    pooled_df = by_column.agg(*map(expr, total_exprs), array(*map(expr, scatter_exprs)))
    categories_df = stats_df.select(
        category_col, expr("cells[0].count AS count"), "offsets"
    )
    return CategoryMoments(
        _as_moments(columns, pooled_df),
        category_col,
        categories_df.dropna(subset=category_col),
    )


def _aggregate_moments(
    df: DataFrame, columns: Sequence[str], *group_keys: str
) -> DataFrame:
    """Aggregate each column's statistics and its scatter matrix row, which keeps the plan small."""
    unpivoted_df = df.select(*group_keys, to_double_array(columns).alias("row")).select(
        "*", posexplode("row").alias("column_no", "value")
    )
    scatter_exprs = (
        f"count(*) * covar_pop(value, row[{i}])" for i in range(len(columns))
    )
    return unpivoted_df.groupBy(*group_keys, "column_no").agg(
        count("*").alias("count"),
        avg("value").alias("mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        expr(f"array({', '.join(scatter_exprs)})").alias("scatter"),
    )


def _as_moments(columns: Sequence[str], summary_df: DataFrame) -> Moments:
    default_rows = [(0, 0, 0.0, 0.0, 0.0, [0.0] * len(columns))] * len(columns)
    _, counts, *statistics = map(
        np.array, zip(*(sorted(summary_df.collect()) or default_rows))
    )
    return Moments(list(columns), int(counts[0]), *statistics)
