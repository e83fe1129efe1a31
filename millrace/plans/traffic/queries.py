"""Entry points that run the traffic jobs on a data directory and write to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.operators.layout import repartition_small_scan
from millrace.operators.scaling import with_min_max_vector, with_standard_vector
from millrace.plans.traffic import (
    cleaning,
    features,
    readings,
    regressor,
    routing,
    saved_models,
    search,
    serving,
    training_sets,
    vectors,
)
from millrace.plans.traffic.cleaning import CleanReadings
from millrace.sources.tables import read_table
from millrace.workspace import create_scratch_folder


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the counter CSV lines into a typed table; return each line's status and values."""
    folder = create_scratch_folder(spark, "traffic-ingest")
    lines = repartition_small_scan(read_table(spark, data_dir, "traffic_csv_lines"))
    return readings.ingest_lines(lines, f"{folder}/readings", f"{folder}/quarantine")


def file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each counter file to a feature job by field count; return per-file line counts."""
    folder = create_scratch_folder(spark, "traffic-routing")
    lines = read_table(spark, data_dir, "traffic_csv_lines")
    return routing.route_files(lines, f"{folder}/features", f"{folder}/quarantine")


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw readings to their column types. Malformed values become null."""
    return readings.cast_readings(_read_raw_readings(spark, data_dir))


def cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, valid and malformed raw values per field."""
    return readings.cast_report(_read_raw_readings(spark, data_dir))


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings with their occurrence counts."""
    return readings.distinct(typed_readings(spark, data_dir))


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 1st, 50th and 99th percentiles of volume and speed."""
    return cleaning.percentile_report(_read_raw_readings(spark, data_dir))


def quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 1st, 50th and 99th percentiles of volume and speed in a single pass."""
    return cleaning.estimated_percentile_report(_read_raw_readings(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate the readings, impute nulls with medians and trim volume outliers."""
    return CleanReadings.of(_read_raw_readings(spark, data_dir)).rows


def clean_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the readings with approximate medians and bounds, and add those values as columns."""
    cleaned = CleanReadings.of(_read_raw_readings(spark, data_dir), cleaning.RANK_ERROR)
    return cleaned.rows.withColumns(cleaned.cleaning.columns())


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted medians and bounds, and report the row counts at each cleaning step."""
    cleaned = CleanReadings.of(_read_raw_readings(spark, data_dir))
    cleaned.cleaning.save(
        spark, f"{create_scratch_folder(spark, 'traffic-cleaning')}/cleaning.json"
    )
    return cleaned.report()


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month, day of week, hour and rush-hour flag of each reading."""
    df = features.with_calendar(typed_readings(spark, data_dir))
    return df.select("reading_id", "reading_time", *features.CALENDAR_FEATURES)


def log_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log volume, log speed and speed/rush-hour interaction of each reading."""
    df = features.with_derived(typed_readings(spark, data_dir))
    return df.select("reading_id", *features.LOG_INTERACTION_FEATURES)


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume z-score of each cleaned reading."""
    df = features.with_volume_zscore(clean_readings(spark, data_dir))
    return df.select("reading_id", "traffic_volume", "zscore_traffic")


def road_type_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road type index and one-hot vector of each reading."""
    raw_df = read_table(spark, data_dir, "traffic_readings")
    return features.with_road_type_one_hot(
        readings.cast_readings(raw_df.select("reading_id", "road_type"))
    )


def weekday_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's day of week and its one-hot vector."""
    df = features.with_weekday_one_hot(typed_readings(spark, data_dir))
    return df.select("reading_id", "day_of_week", "day_of_week_encoded")


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min and max of the cleaned readings' numeric columns."""
    return features.describe(clean_readings(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned readings without constant columns; return a per-column report."""
    folder = create_scratch_folder(spark, "traffic-varying")
    return features.drop_constant_columns(
        clean_readings(spark, data_dir), f"{folder}/readings"
    )


def min_max_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return min-max scaled vectors of log volume, speed, rush hour and one-hot road type."""
    cleaned_df = clean_readings(spark, data_dir)
    features_df = vectors.road_feature_rows(cleaned_df)
    output_col = "features_scaled"
    scaled_df = with_min_max_vector(
        features_df, vectors.road_moments(cleaned_df), output_col
    )
    return scaled_df.select("reading_id", output_col, "traffic_volume")


def standardized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized vectors of log volume, speed, rush hour and one-hot road type."""
    cleaned_df = clean_readings(spark, data_dir)
    features_df = vectors.road_feature_rows(cleaned_df)
    output_col = "features_standardized"
    scaled_df = with_standard_vector(
        features_df, vectors.road_moments(cleaned_df), output_col
    )
    return scaled_df.select("reading_id", output_col, "traffic_volume")


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the three principal components."""
    return vectors.PcaFeatures.fit(
        CleanReadings.of(_read_raw_readings(spark, data_dir))
    ).loadings(spark)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the five scaled features, flagging redundant features."""
    return vectors.correlation_matrix(_read_raw_readings(spark, data_dir))


def train_and_validation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the regressor's train and validation sets, and return both."""
    folder = create_scratch_folder(spark, "traffic-sets")
    paths = (f"{folder}/{name}" for name in ("train", "validation", "quarantine"))
    return training_sets.write_sets(_read_raw_readings(spark, data_dir), *paths)


def volume_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the volume regressor; return its predictions for the validation set."""
    folder = create_scratch_folder(spark, "traffic-regressor")
    return regressor.train_and_validate(
        _read_raw_readings(spark, data_dir), f"{folder}/model"
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regressor's train and validation error after each boosting iteration."""
    splits = training_sets.split_sets(
        CleanReadings.of(_read_raw_readings(spark, data_dir))
    )
    return regressor.boosting_curve(*splits)


def tune_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and validation sets, tune hyperparameters and register the best model."""
    return _tune(spark, data_dir, create_scratch_folder(spark, "traffic-tuning"))


def tune_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and register a model, then use it to score the validation set and new CSV lines."""
    folder = create_scratch_folder(spark, "traffic-deployment")
    _tune(spark, data_dir, folder)
    columns = *training_sets.FEATURES, training_sets.TARGET
    validation = spark.read.parquet(f"{folder}/validation").select(
        "split", "reading_id", *columns
    )
    lines = serving.lines_to_requests(
        repartition_small_scan(read_table(spark, data_dir, "traffic_csv_lines"))
    )
    requests = validation.union(lines.select(lit("new"), "line_id", *columns))
    requests.toDF("source", "row_id", *columns).write.parquet(f"{folder}/requests")
    paths = f"{folder}/requests", f"{folder}/answers"
    return serving.score_requests(
        spark, f"{folder}/registry", search.MODEL_NAME, *paths
    )


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of each externally trained volume model, flagging the best one."""
    model_trees = read_table(spark, data_dir, "model_trees")
    return saved_models.compare_models(clean_readings(spark, data_dir), model_trees)


def _tune(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    split_paths = f"{folder}/train", f"{folder}/validation"
    training_sets.write_sets(
        _read_raw_readings(spark, data_dir), *split_paths, f"{folder}/quarantine"
    )
    return search.tune_and_register(
        spark, *split_paths, f"{folder}/best-model", f"{folder}/registry"
    )


def _read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "traffic_readings"))
