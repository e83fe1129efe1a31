"""PCA of standardized numeric features and one-hot indicators, for any number of categories.

The indicator block of the correlation matrix is a diagonal matrix minus an outer product. Each
category therefore contributes only a diagonal entry, determined by its count, and a short coupling
vector: its correlations with the numeric features and its factor in the outer product. Among
categories with equal counts, an axis is a linear combination of those couplings, so a few sums per
count represent them all. N rows have at most sqrt(2N) distinct counts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from millrace.operators.fitted import FittedArtifact
from millrace.operators.joins import left_join_lookup, balanced_join
from millrace.operators.layout import create_local_dataframe
from millrace.operators.moments import CategoryMoments
from millrace.operators.scaling import Scaler
from millrace.workspace import materialize

# Treat loadings within this tolerance as tied, so rounding error cannot decide an axis's sign.
_TIE_TOLERANCE = 1e-9
_ZERO_TOLERANCE = 1e-13
_KRYLOV_BLOCKS, _MOST_RESTARTS = 12, 500


@dataclass(frozen=True)
class PrincipalAxes(FittedArtifact):
    """Unit-length principal axes by descending variance, with their explained variance ratios.

    ``axes`` holds the loadings of the numeric features, and ``origins`` holds the indicators'
    contribution to each score when all are 0. The ``categories`` DataFrame holds each category's
    ``loadings`` and ``steps``: the change in each score when its indicator is 1.
    """

    scaler: Scaler
    axes: list[list[float]]
    origins: list[float]
    explained_variance: list[float]
    category_column: str
    categories: DataFrame

    @classmethod
    def fit(cls, moments: CategoryMoments, n_components: int) -> "PrincipalAxes":
        """Fit the top axes. Each one's largest-magnitude loading (first on ties) is positive."""
        numeric = moments.numeric
        n_numeric = len(moments.numeric.columns)
        if n_components > n_numeric:
            raise ValueError(
                f"{n_components} components need at least as many numeric features"
            )
        couplings_df = _coupled(moments, leading=2 * n_components + n_numeric + 2)
        problem = _ReducedProblem(np.nan_to_num(numeric.correlation()), couplings_df)
        variances, vectors = _leading_eigenvectors(
            problem.multiply, problem.size, n_components
        )

        loadings_df = materialize(
            problem.category_loadings(vectors), "category-loadings"
        )
        inv_stddev = zeroifnull(
            sqrt(try_divide(lit(numeric.row_count - 1), moments.scatter))
        )
        loading_cols = [col("loadings")[i] for i in range(n_components)]
        shift = -moments.share * inv_stddev
        stats_df = loadings_df.agg(
            *(array(F.min(x), F.max(x), F.sum(x * shift)) for x in loading_cols)
        )
        signs, origins = [], []
        for axis, loading_col, (low, high, origin) in zip(
            vectors[:n_numeric].T, loading_cols, stats_df.first()
        ):
            axis_loadings_df = loadings_df.select(
                moments.column, loading_col.alias("loading")
            )
            signs.append(
                _dominant_loading_sign(axis, low or 0.0, high or 0.0, axis_loadings_df)
            )
            origins.append(signs[-1] * (origin or 0.0))
        signed_loadings = [
            loading_col * sign for loading_col, sign in zip(loading_cols, signs)
        ]
        steps = [loading * inv_stddev for loading in signed_loadings]
        return cls(
            Scaler.standard(numeric),
            (vectors[:n_numeric] * signs).T.tolist(),
            origins,
            (variances.clip(min=0) / max(problem.trace, 1)).tolist(),
            moments.column,
            loadings_df.select(
                moments.column,
                array(*signed_loadings).alias("loadings"),
                array(*steps).alias("steps"),
            ),
        )

    def project(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add a score column per component. Null or unseen categories have all-zero indicators."""
        features = list(self.scaler.numeric_columns().values())
        scores = []
        for i, (name, axis, origin) in enumerate(
            zip(output_cols, self.axes, self.origins)
        ):
            terms = (feature * loading for feature, loading in zip(features, axis))
            scores.append(sum(terms, zeroifnull(col("_steps")[i]) + origin).alias(name))
        steps_df = self.categories.select(
            self.category_column, col("steps").alias("_steps")
        )
        return left_join_lookup(df, steps_df, self.category_column).select(
            *df.columns, *scores
        )


def _coupled(moments: CategoryMoments, leading: int) -> DataFrame:
    """Return each category's ``diagonal`` entry, ``couplings`` and ``pool`` (its grouping key).

    Contrasts between equally frequent categories are also eigenvectors, but can be top components
    only for the most frequent categories. The top ``leading`` categories therefore each get their
    own pool, which keeps the result exact.
    """
    numeric, count = moments.numeric, col("count")
    norms = np.sqrt(np.diag(numeric.scatter)) * numeric.varies
    factors = [
        col("offsets")[i] / norm if norm else lit(0.0)
        for i, norm in enumerate(norms.tolist())
    ]
    factors.append(lit(max(numeric.row_count, 1) ** -0.5))
    weight = zeroifnull(try_divide(count, sqrt(moments.scatter)))
    categories_df = moments.categories.select(
        moments.column,
        count,
        zeroifnull(try_divide(count, moments.scatter)).alias("diagonal"),
        array(*(weight * factor for factor in factors)).alias("couplings"),
    )
    top_categories = [
        row[0]
        for row in categories_df.orderBy(count.desc(), moments.column).head(leading)
    ]
    rank = array_position(
        lit(top_categories).cast("array<string>"), col(moments.column)
    )
    return categories_df.withColumn("pool", when(rank > 0, -rank).otherwise(count))


class _ReducedProblem:
    """The correlation matrix in a reduced basis: the numeric features and a few vectors per pool."""

    def __init__(self, numeric: np.ndarray, couplings_df: DataFrame):
        self._numeric = numeric
        self._coupled = couplings_df
        dim = len(numeric) + 1
        gram_exprs = (
            f"sum(couplings[{i}] * couplings[{j}])"
            for i in range(dim)
            for j in range(dim)
        )
        pools_df = couplings_df.groupBy("pool").agg(
            F.count("*"), F.max("diagonal"), expr(f"array({', '.join(gram_exprs)})")
        )
        *scalar_cols, gram_col = pools_df.toArrow().sort_by("pool").columns
        self._pools, pool_sizes, diagonal = (
            column.to_numpy() for column in scalar_cols
        )
        gram_matrices = (
            gram_col.combine_chunks().flatten().to_numpy().reshape(-1, dim, dim)
        )

        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrices)
        self._pool_nos, nonzero_indices = np.nonzero(
            eigenvalues > _ZERO_TOLERANCE * eigenvalues[:, -1:]
        )
        singular_values = np.sqrt(eigenvalues[self._pool_nos, nonzero_indices])[:, None]
        self._couplings = (
            eigenvectors[self._pool_nos, :, nonzero_indices] * singular_values
        )
        self._readout = (
            eigenvectors[self._pool_nos, :, nonzero_indices] / singular_values
        )
        self._diagonal = diagonal[self._pool_nos, None]
        self.size = len(numeric) + len(nonzero_indices)
        self.trace = numeric.trace() + pool_sizes @ (diagonal > 0)

    def multiply(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the matrix by column vectors without forming it explicitly."""
        upper, lower = np.split(vectors, [len(self._numeric)])
        cross_corr = self._couplings[:, :-1]
        outer_factor = self._couplings[:, -1:]
        indicator_product = self._diagonal * lower - outer_factor @ (
            outer_factor.T @ lower
        )
        numeric_product = self._numeric @ upper
        return np.vstack(
            [
                numeric_product + cross_corr.T @ lower,
                cross_corr @ upper + indicator_product,
            ]
        )

    def category_loadings(self, vectors: np.ndarray) -> DataFrame:
        """Map vectors in the reduced basis back to per-category ``loadings``."""
        dim = self._readout.shape[1]
        n_components = vectors.shape[1]
        coefficients = np.zeros((len(self._pools), n_components, dim))
        lower = vectors[len(self._numeric) :]
        np.add.at(
            coefficients, self._pool_nos, lower[:, :, None] * self._readout[:, None, :]
        )
        rows = zip(self._pools.tolist(), coefficients.tolist())
        schema = "pool bigint, mix array<array<double>>"
        pools_df = create_local_dataframe(self._coupled.sparkSession, rows, schema)

        def build_loading(axis: int) -> Column:
            return expr(
                " + ".join(f"mix[{axis}][{i}] * couplings[{i}]" for i in range(dim))
            )

        joined_df = balanced_join(self._coupled, pools_df, "pool")
        loadings_df = joined_df.withColumn(
            "loadings", array(*map(build_loading, range(n_components)))
        )
        return loadings_df.drop("pool", "mix", "diagonal", "couplings")


def _leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``k`` eigenpairs of a symmetric operator using restarted block Krylov."""
    block_size = min(size, 2 * k + 2)
    vectors = np.linalg.qr(np.random.default_rng(0).normal(size=(size, block_size))).Q
    for _ in range(_MOST_RESTARTS):
        basis = vectors
        for _ in range(_KRYLOV_BLOCKS):
            basis = np.linalg.qr(np.hstack([basis, multiply(basis[:, -block_size:])])).Q
        eigenvalues, rotation = np.linalg.eigh(basis.T @ multiply(basis))
        eigenvalues = eigenvalues[::-1][:k]
        vectors = basis @ rotation[:, ::-1][:, :block_size]
        residuals = multiply(vectors[:, :k]) - vectors[:, :k] * eigenvalues
        if np.abs(residuals).max() < _ZERO_TOLERANCE:
            break
    return eigenvalues, vectors[:, :k]


def _dominant_loading_sign(
    numeric: np.ndarray, low: float, high: float, loadings_df: DataFrame
) -> float:
    """Return the sign of an axis's largest-magnitude loading, taking the first on ties.

    ``low`` and ``high`` are the minimum and maximum category loadings. ``loadings_df`` is read
    only if those two tie for the largest magnitude.
    """
    threshold = max(np.abs(numeric).max(), -low, high) - _TIE_TOLERANCE
    candidates = numeric[np.abs(numeric) >= threshold].tolist()
    if not candidates and min(-low, high) >= threshold:
        tied_df = loadings_df.where(F.abs("loading") >= threshold)
        candidates = [tied_df.orderBy(loadings_df.columns[0]).first().loading]
    return float(np.sign(candidates[0] if candidates else low + high))
