"""Tests for volume regressor training and tuning, using small models on easy-to-fit data."""

import statistics
import uuid
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql.functions import col, lit

from millrace.operators.boosting import BoostingSettings, feature_vector
from millrace.plans.traffic import regressor, search, serving, training_sets
from millrace.plans.traffic.regressor import Cells, VolumeEncoding, VolumeModel
from millrace.sinks.registry import ModelRegistry
from millrace.sources import files
from tests import samples
from tests.support import assert_rows, rmse, table

SETTINGS = BoostingSettings(max_depth=3, learning_rate=0.1, trees=4)


@pytest.fixture(scope="module")
def raw(spark):
    return table(spark, "traffic_readings", samples.readings(samples.reading_fields()))


@pytest.fixture(scope="module")
def set_paths(raw, tmp_path_factory) -> tuple[str, str]:
    base_dir = tmp_path_factory.mktemp("sets")
    training_sets.write_sets(
        raw, f"{base_dir}/train", f"{base_dir}/validation", f"{base_dir}/quarantine"
    )
    return f"{base_dir}/train", f"{base_dir}/validation"


@pytest.fixture(scope="module")
def sets(spark, set_paths):
    return [spark.read.parquet(path) for path in set_paths]


def prediction_rmse(predictions) -> float:
    return rmse(predictions.select("traffic_volume", "predicted_volume").collect())


def mean_baseline_rmse(train_df, validation_df) -> float:
    train_mean = statistics.mean(row.traffic_volume for row in train_df.collect())
    return rmse((row.traffic_volume, train_mean) for row in validation_df.collect())


def test_saved_model_predicts_holdout_readings(spark, raw, sets, tmp_path):
    predictions = regressor.train_and_validate(raw, str(tmp_path), SETTINGS)
    assert prediction_rmse(predictions) < 0.4 * mean_baseline_rmse(*sets)
    loaded = VolumeModel.load(spark, str(tmp_path))
    assert_rows(loaded.predict(sets[1]).select(predictions.columns), predictions)

    def predict(road_type, speed):
        df = sets[1].withColumns(
            {
                "road_type": lit(road_type).cast("string"),
                "speed": lit(speed).cast("float"),
            }
        )
        return loaded.predict(df).select(predictions.columns)

    assert_rows(
        predict("never seen", None), predict(None, loaded.encoding.median_speed)
    )


def test_boosting_on_weighted_cells_matches_row_level_boosting(sets):
    constant_columns = {"speed": lit(30.0), "month": lit(1), "day_of_week": lit(1)}
    df = sets[0].withColumns(constant_columns)
    encoding = VolumeEncoding.fit(df)
    cells = Cells.of(df, encoding)
    assert cells.frame.where("weight > 0").count() < cells.row_count / 4
    predictions = VolumeModel.train(cells, SETTINGS).predict(df)

    vector = feature_vector(["hour", "rush_hour", "road_digit_0"], {"road_digit_0": 32})
    train_df = encoding.apply(df).select("reading_id", vector, "traffic_volume")
    row_level_model = GBTRegressor(
        labelCol="traffic_volume", **SETTINGS.estimator_params()
    ).fit(train_df)
    assert_rows(
        predictions.select("reading_id", "predicted_volume"),
        row_level_model.transform(train_df).select("reading_id", "prediction"),
    )


def make_readings_df(spark, num_rows: int, road_type_expr: str, volume_expr: str):
    constant_exprs = (
        f"1 AS {name}" for name in ("month", "day_of_week", "hour", "rush_hour")
    )
    varying_exprs = (
        f"{road_type_expr} AS road_type",
        f"int({volume_expr}) AS traffic_volume",
    )
    return spark.range(num_rows).selectExpr(
        "float(30) AS speed", *constant_exprs, *varying_exprs
    )


def test_subsampling_retains_all_high_weight_cells(spark):
    df = make_readings_df(spark, 4000, "string(id % 8)", "100 * (id % 8)")
    settings = BoostingSettings(max_depth=7, subsample=0.5, trees=1)
    model = VolumeModel.train(Cells.of(df, VolumeEncoding.fit(df)), settings)
    assert prediction_rmse(model.predict(df)) == pytest.approx(0)


def count_spark_jobs(spark, func) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize("subsample", [0.7, 1.0])
def test_spark_jobs_per_tree_stay_below_max_depth(spark, sets, subsample):
    cells = Cells.of(sets[0], VolumeEncoding.fit(sets[0]))
    settings = BoostingSettings(max_depth=5, subsample=subsample, trees=40)
    assert (
        40
        <= count_spark_jobs(spark, lambda: VolumeModel.train(cells, settings))
        < 3 * 40
    )


def test_high_cardinality_road_types_are_encoded_uniquely(spark, tmp_path):
    df = make_readings_df(
        spark, 24_000, "if(id % 2 = 0, 'highway', string(id))", "900 - id % 2 * 800"
    )
    encoding = VolumeEncoding.fit(df)
    assert encoding.apply(df).select(encoding.road_digits).distinct().count() == 12_001
    VolumeModel.train(Cells.of(df, encoding), SETTINGS).save(spark, str(tmp_path))
    assert prediction_rmse(VolumeModel.load(spark, str(tmp_path)).predict(df)) < 1e-6


def test_road_type_is_categorical_with_only_three_readings(spark):
    df = make_readings_df(spark, 3, "string(id)", "if(id = 1, 500, 100)")
    stump_settings = BoostingSettings(max_depth=1, trees=1)
    model = VolumeModel.train(Cells.of(df, VolumeEncoding.fit(df)), stump_settings)
    assert prediction_rmse(model.predict(df)) == pytest.approx(0)


def test_boosting_curve_matches_rmse_of_model_with_fewer_trees(sets):
    curve = regressor.boosting_curve(*sets, SETTINGS).collect()
    assert [row.round_no for row in curve] == [1, 2, 3, 4]
    best = min(curve, key=lambda row: row.validation_rmse)
    assert [row for row in curve if row.is_best] == [best]

    encoding = VolumeEncoding.fit(sets[0])
    two_tree_model = VolumeModel.train(
        Cells.of(sets[0], encoding), replace(SETTINGS, trees=2)
    )
    rmse_values = [prediction_rmse(two_tree_model.predict(df)) for df in sets]
    assert curve[1][1:5] == pytest.approx([*(df.count() for df in sets), *rmse_values])


def test_registered_model_reproduces_best_trial_rmse(spark, set_paths, sets, tmp_path):
    paths = *set_paths, f"{tmp_path}/best", f"{tmp_path}/registry"
    trials = search.tune_and_register(
        spark, *paths, trial_count=3, fixed=SETTINGS
    ).collect()
    assert len({row[1:6] for row in trials}) == 3
    best = min(trials, key=lambda row: row.validation_rmse)
    assert [row for row in trials if row.is_best] == [best]
    assert best.baseline_rmse == pytest.approx(mean_baseline_rmse(*sets))

    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    assert registry.metrics(search.MODEL_NAME) == best.asDict()
    assert files.read_json(spark, f"{tmp_path}/best/metrics.json") == best.asDict()
    registered_model = VolumeModel.load(spark, registry.model_path(search.MODEL_NAME))
    assert prediction_rmse(registered_model.predict(sets[1])) == pytest.approx(
        best.validation_rmse
    )

    serving_args = search.MODEL_NAME, set_paths[1], f"{tmp_path}/answers"
    predictions = serving.score_requests(spark, f"{tmp_path}/registry", *serving_args)
    assert predictions.select("registered_rmse").distinct().collect() == [
        (best.validation_rmse,)
    ]
    assert prediction_rmse(predictions) == pytest.approx(best.validation_rmse)
    registry.register(search.MODEL_NAME, f"{tmp_path}/best", {"validation_rmse": 1.0})
    new_predictions = serving.score_requests(
        spark, f"{tmp_path}/registry", *serving_args
    )
    assert new_predictions.first().registered_rmse == 1


def test_search_encodes_readings_once_and_limits_spark_jobs(spark, set_paths, tmp_path):
    paths = (*set_paths, f"{tmp_path}/best", f"{tmp_path}/registry")
    settings = BoostingSettings()

    def run_two_trials():
        search.tune_and_register(spark, *paths, trial_count=2, fixed=settings)

    with mock.patch.object(
        VolumeEncoding, "apply", autospec=True, side_effect=VolumeEncoding.apply
    ) as mock_apply:
        jobs_per_tree = count_spark_jobs(spark, run_two_trials) / (2 * settings.trees)
    assert 1 <= jobs_per_tree < 2
    # One call each for the training cells, validation cells and unaggregated training readings.
    assert mock_apply.call_count == 3


def test_search_uses_small_broadcast_blocks_and_avoids_loading_models(
    spark, set_paths, tmp_path
):
    paths = (*set_paths, f"{tmp_path}/best", f"{tmp_path}/registry")
    block_sizes = []

    def get_block_size() -> str | None:
        return spark.sparkContext.getConf().get("spark.broadcast.blockSize")

    def train_spy(cells, settings, original=VolumeModel.train):
        block_sizes.append(get_block_size())
        return original(cells, settings)

    with (
        mock.patch.object(VolumeModel, "train", train_spy),
        mock.patch.object(
            GBTRegressionModel, "load", wraps=GBTRegressionModel.load
        ) as mock_load,
    ):
        search.tune_and_register(spark, *paths, trial_count=3, fixed=SETTINGS)
    mock_load.assert_not_called()
    assert (block_sizes, get_block_size()) == (["256k"] * 3, None)


def test_models_with_and_without_subsampling_can_overwrite_each_other(
    spark, sets, tmp_path
):
    cells = Cells.of(sets[0], VolumeEncoding.fit(sets[0]))
    for subsample in 1.0, 0.5, 1.0:
        model = VolumeModel.train(cells, replace(SETTINGS, subsample=subsample))
        model.save(spark, str(tmp_path))
        loaded = VolumeModel.load(spark, str(tmp_path))
        assert cells.rmse_by_trees(loaded.trees) == pytest.approx(
            cells.rmse_by_trees(model.fitted)
        )
        assert loaded.trees.getSubsamplingRate() == subsample


def test_speed_band_equals_number_of_bin_edges_below_speed(spark):
    df = make_readings_df(spark, 70, "'highway'", "id")
    encoding = replace(
        VolumeEncoding.fit(df), speed_edges=[float(edge) for edge in range(31)]
    )
    encoded_rows = encoding.apply(
        df.withColumn("speed", col("traffic_volume") / 2 - 2)
    ).collect()
    expected = [
        sum(edge < row.speed for edge in encoding.speed_edges) for row in encoded_rows
    ]
    assert [row.speed_band for row in encoded_rows] == expected and set(
        expected
    ) == set(range(32))
