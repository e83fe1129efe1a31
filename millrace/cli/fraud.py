"""Preprocess card transactions, train the fraud classifier and score new transactions."""

from datetime import datetime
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
from millrace.plans.fraud import (
    classifier,
    preparation,
    saved_models,
    serving,
    statistics,
)
from millrace.plans.fraud.classifier import ACCURACY_THRESHOLD, FraudModel
from millrace.plans.fraud.drift import request_drift
from millrace.plans.fraud.ingest import infer_schemas, ingest_lines
from millrace.sinks.folders import write_parquet
from millrace.sinks.registry import ModelRegistry
from millrace.sources.csv_files import read_lines
from millrace.sources.tables import read_parquet, read_stream
from millrace.streaming import fraud as streams
from millrace.streaming.runner import StreamRunner
from millrace.workspace import materialize

Export = Annotated[
    str, "CSV files that share a header with Amount, V1 to V28 and Class"
]
MixedExports = Annotated[str, "CSV files, each with a header of its own"]
Transactions = Annotated[str, "Parquet folder of card transactions"]
Requests = Annotated[str, "Parquet folder of scoring requests"]
TrainFile = Annotated[str, "CSV folder of the train set"]
TestFile = Annotated[str, "CSV folder of the test set"]
ModelName = Annotated[str, "name of the model in the registry (default: %(default)s)"]
Threshold = Annotated[
    float, "least accuracy that gets a model registered (default: %(default)s)"
]


def ingest(
    spark: SparkSession, *, source: MixedExports, output: Output, quarantine: Quarantine
) -> None:
    """Load CSV exports with different headers into one typed table."""
    ingest_lines(
        materialize(read_lines(spark, source), "card-lines"), output, quarantine
    )


def infer_schema(spark: SparkSession, *, source: MixedExports, output: Output) -> None:
    """Infer the schema of each export from all of its values."""
    write_parquet(
        infer_schemas(materialize(read_lines(spark, source), "card-lines")), output
    )


def report(spark: SparkSession, *, source: Transactions, output: Reports) -> None:
    """Write the median, distinct count, mean, standard deviation and range of each feature."""
    transactions = read_parquet(spark, source, "card_transactions")
    write_parquet(statistics.medians(transactions), f"{output}/medians")
    write_parquet(statistics.feature_profile(transactions), f"{output}/profile")


def screen(
    spark: SparkSession,
    *,
    source: Transactions,
    output: Output,
    verdicts: Annotated[
        str, "Parquet folder for the reason why each feature stays or goes"
    ],
) -> None:
    """Write imputed transactions with constant and redundant features dropped."""
    transactions = read_parquet(spark, source, "card_transactions")
    write_parquet(statistics.screen_features(transactions, output), verdicts)


def prepare(spark: SparkSession, *, source: Export, output: TrainFile) -> None:
    """Convert a raw export to a training file with an integer label and a scaled amount."""
    preparation.prepare(spark, source, output)


def split(
    spark: SparkSession, *, source: Export, train: TrainFile, test: TestFile
) -> None:
    """Impute and scale a raw export, and randomly split it into train and test files."""
    preparation.prepare_split(spark, source, train, test)


def split_by_id(
    spark: SparkSession, *, source: Transactions, train: TrainFile, test: TestFile
) -> None:
    """Split by transaction ID, then impute and scale using training set statistics only."""
    preparation.prepare_fit_on_train(
        read_parquet(spark, source, "card_transactions"), train, test
    )


def assemble(
    spark: SparkSession, *, source: Transactions, output: Output, quarantine: Quarantine
) -> None:
    """Write complete, labelled transactions as Spark ML feature vectors."""
    transactions = read_parquet(spark, source, "card_transactions")
    preparation.assemble_vectors(transactions, output, quarantine)


def train(spark: SparkSession, *, source: TrainFile, model: Model) -> None:
    """Train the classifier on a training file and save it."""
    classifier.train_from_file(spark, source, model)


def holdout(
    spark: SparkSession, *, source: Transactions, model: Model, output: Output
) -> None:
    """Train without data leakage and write predictions for the holdout set."""
    classifier.predict_held_out(
        read_parquet(spark, source, "card_transactions"), model, output
    )


def train_and_register(
    spark: SparkSession,
    *,
    source: Export,
    work: Annotated[str, "folder for the two sets and the trained model"],
    registry: Registry,
    threshold: Threshold = ACCURACY_THRESHOLD,
) -> None:
    """Preprocess, split, train and evaluate; register the model if accuracy meets the threshold."""
    classifier.train_evaluate_register(spark, source, work, registry, threshold)


def score(
    spark: SparkSession,
    *,
    source: Requests,
    model: ServedModel,
    output: Output,
    registry: ServingRegistry = None,
) -> None:
    """Predict the fraud probability of each request."""
    fraud_model = FraudModel.load(spark, resolve_model_path(spark, model, registry))
    write_parquet(
        fraud_model.score_requests(read_parquet(spark, source, "score_requests")),
        output,
    )


def prepare_requests(
    spark: SparkSession, *, source: Requests, train: TrainFile, output: Output
) -> None:
    """Impute and scale requests using a training set's preprocessing statistics."""
    requests = read_parquet(spark, source, "score_requests")
    fitted_params = preparation.read_preparation(spark, train)
    write_parquet(preparation.prepare_requests(requests, fitted_params), output)


def drift(
    spark: SparkSession, *, source: Requests, history: Transactions, output: Output
) -> None:
    """Report per-feature drift between scoring requests and historical transactions."""
    transactions = read_parquet(spark, history, "card_transactions")
    requests = read_parquet(spark, source, "score_requests")
    write_parquet(request_drift(transactions, requests), output)


def score_imported(
    spark: SparkSession, *, source: Transactions, trees: ModelTrees, output: Output
) -> None:
    """Score all transactions with each imported model."""
    transactions = read_parquet(spark, source, "card_transactions")
    model_trees = read_parquet(spark, trees, "model_trees")
    write_parquet(saved_models.score_transactions(transactions, model_trees), output)


def compare_cut_offs(
    spark: SparkSession, *, source: Transactions, trees: ModelTrees, output: Output
) -> None:
    """Write the precision and recall of imported models at each decision threshold."""
    transactions = read_parquet(spark, source, "card_transactions")
    model_trees = read_parquet(spark, trees, "model_trees")
    write_parquet(saved_models.compare_thresholds(transactions, model_trees), output)


def gate_imported(
    spark: SparkSession,
    *,
    source: Transactions,
    trees: ModelTrees,
    registry: Registry,
    output: Output,
    threshold: Threshold = ACCURACY_THRESHOLD,
) -> None:
    """Evaluate imported models and register those that meet the accuracy threshold."""
    transactions = read_parquet(spark, source, "card_transactions")
    model_trees = read_parquet(spark, trees, "model_trees")
    write_parquet(
        saved_models.register_passing_models(
            transactions, model_trees, registry, threshold
        ),
        output,
    )


def offer_imported(
    spark: SparkSession,
    *,
    source: Transactions,
    trees: ModelTrees,
    registry: Registry,
    first: Annotated[datetime, "UTC time from which the first model would serve"],
    months_apart: Annotated[
        int, "months from offer to offer"
    ] = serving.MONTHS_BETWEEN_SUBMISSIONS,
    model: ModelName = serving.MODEL_NAME,
    threshold: Threshold = ACCURACY_THRESHOLD,
) -> None:
    """Submit imported models in order, promoting each one that meets the accuracy threshold."""
    transactions = read_parquet(spark, source, "card_transactions")
    model_trees = read_parquet(spark, trees, "model_trees")
    model_registry = ModelRegistry(spark, registry)
    schedule = serving.schedule(first, months_apart)
    serving.submit_candidate_models(
        transactions, model_trees, model_registry, model, schedule, threshold
    )


def serve_imported(
    spark: SparkSession,
    *,
    source: Requests,
    registry: Registry,
    output: Output,
    model: ModelName = serving.MODEL_NAME,
) -> None:
    """Score each request with the imported model version that was active at request time."""
    requests = read_parquet(spark, source, "score_requests")
    write_parquet(
        serving.serve_requests(requests, ModelRegistry(spark, registry), model), output
    )


def stream_scores(
    spark: SparkSession,
    *,
    source: Requests,
    model: ServedModel,
    output: StreamOutput,
    checkpoint: Checkpoint,
    registry: ServingRegistry = None,
    interval: Interval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Score a stream of requests."""
    requests = read_stream(spark, source, "score_requests", files_per_batch)
    model_path = resolve_model_path(spark, model, registry)
    runner = StreamRunner(checkpoint, interval)
    streams.stream_scores(requests, model_path, output, runner).awaitTermination()


def stream_imported_scores(
    spark: SparkSession,
    *,
    source: Requests,
    trees: ModelTrees,
    output: StreamOutput,
    checkpoint: Checkpoint,
    model_id: Annotated[
        int | None, "the model to serve (default: that of least id)"
    ] = None,
    interval: Interval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Score a stream of requests with an imported model."""
    requests = read_stream(spark, source, "score_requests", files_per_batch)
    model_trees = read_parquet(spark, trees, "model_trees")
    runner = StreamRunner(checkpoint, interval)
    query = streams.stream_saved_model_scores(
        requests, model_trees, output, runner, model_id
    )
    query.awaitTermination()


JOBS = (
    ingest,
    infer_schema,
    report,
    screen,
    prepare,
    split,
    split_by_id,
    assemble,
    train,
    holdout,
    train_and_register,
    score,
    prepare_requests,
    drift,
    score_imported,
    compare_cut_offs,
    gate_imported,
    offer_imported,
    serve_imported,
    stream_scores,
    stream_imported_scores,
)
