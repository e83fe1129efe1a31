"""Clean traffic counter readings, derive features and predict traffic volume."""

from typing import Annotated

from pyspark.sql import SparkSession

from millrace.cli.options import (
    Checkpoint,
    FilesPerBatch,
    Interval,
    Model,
    ModelTrees,
    Output,
    Quarantine,
    Registry,
    Reports,
    ServedModel,
    ServingRegistry,
    StreamOutput,
    resolve_model_path,
)
from millrace.plans.traffic import (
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
from millrace.plans.traffic.cleaning import Cleaning, CleanReadings
from millrace.plans.traffic.readings import MEASURED_FIELDS, read_counter_files
from millrace.sinks.folders import write_parquet
from millrace.sources.csv_files import read_lines
from millrace.sources.tables import read_parquet, read_stream
from millrace.streaming import traffic as streams
from millrace.streaming.runner import StreamRunner
from millrace.workspace import materialize

CounterFiles = Annotated[
    str, "headerless CSV files of time, volume, speed and road type"
]
BadLines = Annotated[
    str, "Parquet folder for lines with broken quotes or another field count"
]
CounterLines = Annotated[str, "folder in which Parquet files of counter lines arrive"]
TrainSet = Annotated[str, "Parquet folder of the train set"]
ValidationSet = Annotated[str, "Parquet folder of the validation set"]


def ingest(
    spark: SparkSession, *, source: CounterFiles, output: Output, quarantine: Quarantine
) -> None:
    """Load counter files with three or four fields into a typed table."""
    readings.ingest_lines(read_lines(spark, source), output, quarantine)


def clean(
    spark: SparkSession,
    *,
    source: CounterFiles,
    bad_lines: BadLines,
    output: Output,
    rank_error: Annotated[
        float, "share of rank by which medians and bounds may be off"
    ] = 0.0,
    fitted: Annotated[
        str | None, "cleaning.json of an earlier report, to apply as it is"
    ] = None,
) -> None:
    """Cast, deduplicate and median-impute readings, drop volume outliers and write the result."""
    raw_readings = read_counter_files(spark, source, bad_lines)
    if fitted:
        deduplicated = readings.distinct(readings.cast_readings(raw_readings))
        cleaned = CleanReadings(deduplicated, Cleaning.load(spark, fitted))
    else:
        cleaned = CleanReadings.of(raw_readings, rank_error)
    write_parquet(cleaned.rows, output)


def drop_constants(
    spark: SparkSession, *, source: CounterFiles, bad_lines: BadLines, output: Output
) -> None:
    """Write cleaned readings and their calendar features, dropping constant columns."""
    cleaned = CleanReadings.of(read_counter_files(spark, source, bad_lines))
    features.drop_constant_columns(cleaned.rows, output)


def report(
    spark: SparkSession, *, source: CounterFiles, bad_lines: BadLines, output: Reports
) -> None:
    """Report cast failures, fitted cleaning parameters, cleaning changes and summary statistics."""
    raw_readings = read_counter_files(spark, source, bad_lines)
    cleaned = CleanReadings.of(raw_readings)
    cleaned.cleaning.save(spark, f"{output}/cleaning.json")
    write_parquet(readings.cast_report(raw_readings), f"{output}/conversion")
    write_parquet(cleaned.report(), f"{output}/cleaning")
    write_parquet(features.describe(cleaned.rows), f"{output}/summary")


def pca_features(
    spark: SparkSession,
    *,
    source: CounterFiles,
    bad_lines: BadLines,
    output: Output,
    quarantine: Quarantine,
) -> None:
    """Write three principal components and the volume for each cleaned reading."""
    vectors.write_pca_features(
        read_counter_files(spark, source, bad_lines), output, quarantine
    )


def scaled_features(
    spark: SparkSession,
    *,
    source: Annotated[str, "headerless CSV files of time, volume and speed"],
    bad_lines: BadLines,
    output: Output,
    quarantine: Quarantine,
) -> None:
    """Write min-max scaled log, hour and interaction features, dropping redundant ones."""
    raw_readings = read_counter_files(spark, source, bad_lines, MEASURED_FIELDS)
    vectors.write_scaled_features(raw_readings, output, quarantine)


def route(
    spark: SparkSession,
    *,
    source: Annotated[str, "headerless CSV files, each of three or of four fields"],
    output: Annotated[str, "folder for the tables pca, scaled and files"],
    quarantine: Annotated[str, "folder for the lines and readings that are set aside"],
) -> None:
    """Route each counter file to a feature job by field count, and report its line counts."""
    lines = materialize(read_lines(spark, source), "counter-lines")
    write_parquet(routing.route_files(lines, output, quarantine), f"{output}/files")


def split(
    spark: SparkSession,
    *,
    source: CounterFiles,
    bad_lines: BadLines,
    train: TrainSet,
    validation: ValidationSet,
    quarantine: Quarantine,
    numbered: Annotated[
        bool, "lines end in an id, which fixes their set for good"
    ] = False,
) -> None:
    """Write the training and validation sets for the volume regressor."""
    raw_readings = read_counter_files(spark, source, bad_lines, numbered=numbered)
    training_sets.write_sets(raw_readings, train, validation, quarantine)


def train(
    spark: SparkSession,
    *,
    source: CounterFiles,
    bad_lines: BadLines,
    model: Model,
    output: Output,
) -> None:
    """Train and save the regressor without tuning, and write its validation predictions."""
    raw_readings = read_counter_files(spark, source, bad_lines)
    write_parquet(regressor.train_and_validate(raw_readings, model), output)


def boosting_curve(
    spark: SparkSession, *, train: TrainSet, validation: ValidationSet, output: Output
) -> None:
    """Write the training and validation error after each boosting iteration."""
    datasets = spark.read.parquet(train), spark.read.parquet(validation)
    write_parquet(regressor.boosting_curve(*datasets), output)


def tune(
    spark: SparkSession,
    *,
    train: TrainSet,
    validation: ValidationSet,
    model: Model,
    registry: Registry,
    trials: Annotated[
        int, "number of trials (default: %(default)s)"
    ] = search.TRIAL_COUNT,
) -> None:
    """Tune the regressor's hyperparameters, then save and register the best model."""
    search.tune_and_register(spark, train, validation, model, registry, trials)


def predict(
    spark: SparkSession,
    *,
    source: Annotated[
        str, "Parquet folder of requests, with the features of the train set"
    ],
    registry: Registry,
    output: Annotated[str, "JSON folder to overwrite"],
    model: Annotated[
        str, "name in the registry (default: %(default)s)"
    ] = search.MODEL_NAME,
) -> None:
    """Score prediction requests with the latest registered model."""
    serving.score_requests(spark, registry, model, source, output)


def compare_imported(
    spark: SparkSession,
    *,
    source: CounterFiles,
    bad_lines: BadLines,
    trees: ModelTrees,
    output: Output,
) -> None:
    """Write the prediction error of each imported model and flag the best one."""
    cleaned_readings = CleanReadings.of(
        read_counter_files(spark, source, bad_lines)
    ).rows
    write_parquet(
        saved_models.compare_models(
            cleaned_readings, read_parquet(spark, trees, "model_trees")
        ),
        output,
    )


def stream_distinct(
    spark: SparkSession,
    *,
    source: Annotated[str, "folder in which Parquet files of raw readings arrive"],
    output: StreamOutput,
    checkpoint: Checkpoint,
    interval: Interval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Cast and deduplicate a stream of readings."""
    raw_readings = read_stream(spark, source, "traffic_readings", files_per_batch)
    streams.stream_deduplicated_readings(
        raw_readings, output, StreamRunner(checkpoint, interval)
    ).awaitTermination()


def stream_features(
    spark: SparkSession,
    *,
    source: CounterLines,
    history: Annotated[str, "output of pca-features, whose fitted values are applied"],
    output: StreamOutput,
    checkpoint: Checkpoint,
    interval: Interval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Compute and append principal components for a stream of counter lines."""
    lines = read_stream(spark, source, "traffic_csv_lines", files_per_batch)
    runner = StreamRunner(checkpoint, interval)
    streams.stream_features(
        lines, vectors.fitted_params_path(history), output, runner
    ).awaitTermination()


def stream_predictions(
    spark: SparkSession,
    *,
    source: CounterLines,
    model: ServedModel,
    output: StreamOutput,
    checkpoint: Checkpoint,
    registry: ServingRegistry = None,
    interval: Interval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Predict traffic volume for a stream of counter lines."""
    lines = read_stream(spark, source, "traffic_csv_lines", files_per_batch)
    model_path = resolve_model_path(spark, model, registry)
    runner = StreamRunner(checkpoint, interval)
    streams.stream_predictions(lines, model_path, output, runner).awaitTermination()


JOBS = (
    ingest,
    clean,
    drop_constants,
    report,
    pca_features,
    scaled_features,
    route,
    split,
    train,
    boosting_curve,
    tune,
    predict,
    compare_imported,
    stream_distinct,
    stream_features,
    stream_predictions,
)
