"""Test moments, scalers, PCA and feature selection against NumPy and Spark ML on dense vectors."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.feature import PCA, MinMaxScaler, StandardScaler
from pyspark.ml.linalg import Vectors

from millrace.operators import selection
from millrace.operators.categories import index_by_frequency, index_by_value
from millrace.operators.layout import create_local_dataframe
from millrace.operators.moments import compute_category_moments, compute_moments
from millrace.operators.pca import PrincipalAxes
from millrace.operators.scaling import with_min_max_vector, with_standard_vector

COLUMNS = ["far", "echo", "flat", "noise"]
COMPONENT_COLUMNS = ["first", "second", "third"]
SCHEMA = "id int, far double, echo double, flat double, noise double, kind string"

# In code point order, which differs from UTF-16 order for the last two.
CATEGORIES = ["B", "a", "a ", "ｚ", "🙂"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(4)
    records = []
    for row_id in range(300):
        category_index, (signal, noise) = min(rng.integers(0, 6, 2)), rng.normal(size=2)
        category = [*CATEGORIES, None][category_index]
        records.append(
            (
                row_id,
                1e6 + signal,
                0.1 * noise - signal,
                0.1,
                noise + category_index,
                category,
            )
        )
    return records


@pytest.fixture(scope="module")
def matrix(rows) -> np.ndarray:
    return np.array(
        [[*row[1:5], *(row[5] == category for category in CATEGORIES)] for row in rows]
    )


@pytest.fixture(scope="module")
def frame(spark, rows):
    return create_local_dataframe(spark, rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def moments(frame):
    return compute_category_moments(frame, COLUMNS, "kind")


def transform_with_spark_ml(spark, matrix, *estimators) -> np.ndarray:
    df = spark.createDataFrame([(Vectors.dense(row),) for row in matrix], ["input"])
    for estimator in estimators:
        model = estimator.setInputCol("input").setOutputCol("output").fit(df)
        df = model.transform(df).selectExpr("output AS input")
    return np.array([row.input.toArray() for row in df.collect()])


def collect_sorted_by_id(frame, *columns) -> np.ndarray:
    return np.array(
        [row[1:] for row in sorted(frame.select("id", *columns).collect())]
    ).squeeze()


def test_moments_include_implicit_one_hot_features(frame, moments, matrix):
    numeric = moments.numeric
    non_constant = moments.numeric.varies
    assert np.isnan(numeric.correlation()[~non_constant]).all()
    correlation = numeric.correlation()[np.ix_(non_constant, non_constant)]
    assert_allclose(
        correlation, np.corrcoef(matrix[:, :4][:, non_constant].T), atol=1e-9
    )
    stddev = np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0, ddof=1), np.inf)
    actual = collect_sorted_by_id(
        with_standard_vector(frame, moments, "vector"), "vector"
    )
    assert_allclose(actual, (matrix - matrix.mean(axis=0)) / stddev, atol=1e-8)


def test_min_max_vectors_match_spark_ml(spark, frame, moments, matrix):
    actual = collect_sorted_by_id(
        with_min_max_vector(frame, moments, "vector"), "vector"
    )
    assert_allclose(
        actual, transform_with_spark_ml(spark, matrix, MinMaxScaler()), atol=1e-9
    )


def build_component_matrix(pca: PrincipalAxes) -> np.ndarray:
    category_loadings = [row.loadings for row in sorted(pca.categories.collect())]
    return np.hstack([pca.axes, np.transpose(category_loadings)])


def test_principal_components_match_spark_ml_up_to_sign(spark, frame, moments, matrix):
    pca = PrincipalAxes.fit(moments, 3)
    actual = collect_sorted_by_id(
        pca.project(frame, COMPONENT_COLUMNS), *COMPONENT_COLUMNS
    )
    expected = transform_with_spark_ml(
        spark, matrix, StandardScaler(withMean=True), PCA(k=3)
    )
    assert_allclose(actual, expected * np.sign(actual[0] * expected[0]), atol=1e-7)
    assert all(max(axis, key=abs) > 0 for axis in build_component_matrix(pca))
    assert_allclose(
        pca.explained_variance, actual.var(axis=0, ddof=1) / (3 + len(CATEGORIES))
    )


@pytest.mark.parametrize("numbers_vary", [True, False])
def test_pooling_equal_frequency_categories_preserves_principal_axes(
    spark, numbers_vary
):
    """With constant numeric features, the top axes are category contrasts with tied eigenvalues."""
    rng = np.random.default_rng(5)
    categories = np.repeat(np.arange(300), rng.integers(1, 6, 300))
    features = (
        rng.normal(size=(len(categories), 4)) + np.sin(categories)[:, None]
    ) * numbers_vary
    rows = [
        (i, *features[i].tolist(), f"{category:03}")
        for i, category in enumerate(categories)
    ]
    moments = compute_category_moments(
        create_local_dataframe(spark, rows, SCHEMA), COLUMNS, "kind"
    )
    pca = PrincipalAxes.fit(moments, 3)

    with np.errstate(invalid="ignore"):
        correlation = np.nan_to_num(
            np.corrcoef(np.hstack([features, np.eye(300)[categories]]).T)
        )
    variances = np.linalg.eigvalsh(correlation)[:-4:-1]
    axes = build_component_matrix(pca)
    assert_allclose(pca.explained_variance, variances / correlation.trace())
    assert_allclose(axes @ correlation, axes * variances[:, None], atol=1e-9)
    assert_allclose(axes @ axes.T, np.eye(3), atol=1e-9)


def test_indexes_scales_and_projects_high_cardinality_column(spark):
    category_expr = "if(id % 3 = 0, 'usual', string(id)) AS kind"
    numeric_exprs = (
        "sin(id) + id % 3 AS far",
        "sin(id) AS echo",
        "1d AS flat",
        "cos(id * id) AS noise",
    )
    df = spark.range(45_000).selectExpr("id", *numeric_exprs, category_expr)
    categories = sorted(row.kind for row in df.select("kind").distinct().collect())
    index_df, cardinality = index_by_value(df, "kind", "index")
    assert (cardinality, sorted(index_df.collect())) == (
        30_001,
        list(zip(categories, range(30_001))),
    )
    assert (
        index_by_frequency(df, "kind", "index")[0].where("index = 0").first().kind
        == "usual"
    )

    moments = compute_category_moments(df, COLUMNS, "kind")
    vector = (
        with_min_max_vector(df.where("id = 44999"), moments, "vector").first().vector
    )
    assert vector[4:] == [float(category == "44999") for category in categories]

    pca = PrincipalAxes.fit(moments, 3)
    projected = collect_sorted_by_id(
        pca.project(df, COMPONENT_COLUMNS), *COMPONENT_COLUMNS
    )
    axes = build_component_matrix(pca)
    assert_allclose(axes @ axes.T, np.eye(3), atol=1e-9)
    assert_allclose(projected.mean(axis=0), 0, atol=1e-9)
    assert_allclose(
        np.cov(projected.T), np.diag(pca.explained_variance) * 30_004, atol=1e-8
    )


def test_pca_save_and_load_round_trips_exactly(spark, moments, tmp_path):
    pca = PrincipalAxes.fit(moments, 2)
    pca.save(spark, f"{tmp_path}/axes.json")
    loaded = PrincipalAxes.load(spark, f"{tmp_path}/axes.json")
    assert replace(loaded, categories=None) == replace(pca, categories=None)
    assert sorted(loaded.categories.collect()) == sorted(pca.categories.collect())


def test_scalers_treat_single_row_features_as_constant(spark, rows):
    single_row_df = create_local_dataframe(spark, [(*rows[0][:5], "a")], SCHEMA)
    moments = compute_category_moments(single_row_df, COLUMNS, "kind")
    assert (
        with_min_max_vector(single_row_df, moments, "vector").first().vector
        == [0.5] * 5
    )
    assert (
        with_standard_vector(single_row_df, moments, "vector").first().vector
        == [0.0] * 5
    )


def test_correlation_matrix_matches_moments_correlation(frame, matrix):
    ranges = dict(zip(COLUMNS, np.ptp(matrix, axis=0)))
    expected = compute_moments(frame, COLUMNS).correlation()
    assert_allclose(
        selection.compute_correlation_matrix(frame, COLUMNS, ranges),
        expected,
        atol=1e-9,
    )


def test_drops_features_correlated_with_already_dropped_feature():
    correlation = np.full((4, 4), np.nan)
    correlation[:3, :3] = [[1, -0.95, 0.9], [-0.95, 1, -0.92], [0.9, -0.92, 1]]
    assert selection.select_features("abcd", correlation) == [
        ("a", "kept", None, None),
        ("b", "correlated", "a", -0.95),
        ("c", "correlated", "b", -0.92),
        ("d", "constant", None, None),
    ]
