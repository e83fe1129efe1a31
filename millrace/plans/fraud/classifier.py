"""Fraud classifier training, scoring, evaluation and accuracy-gated model registration."""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from millrace.functions.splits import TRAIN
from millrace.operators import quantiles
from millrace.operators.boosting import (
    BoostingSettings,
    feature_vector,
    repartition_for_training,
)
from millrace.operators.fitted import FittedArtifact
from millrace.operators.gaps import fill_missing
from millrace.plans.fraud.preparation import (
    PREPARED_FEATURES,
    TEST,
    Preparation,
    prepare_split,
    read_preparation,
    read_training_file,
    split_and_fit,
)
from millrace.plans.fraud.transactions import filter_labelled, parse_requests
from millrace.sinks.folders import write_parquet
from millrace.sinks.registry import ModelRegistry
from millrace.workspace import materialize

MODEL_NAME = "fraud-classifier"
ACCURACY_THRESHOLD = 0.8

# Fraud is rare, so deeper trees quickly overfit on leaves with only a few positive examples.
DEFAULT_SETTINGS = BoostingSettings(max_depth=2, learning_rate=0.3, min_child_weight=5)

SCORE_COLUMNS = ("fraud_probability", "prediction")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelInputs(FittedArtifact):
    """Fitted preprocessing parameters: amount scaling and per-feature imputation values."""

    preparation: Preparation
    gap_values: dict[str, float]
    train_rows: int


@dataclass(frozen=True)
class FraudModel:
    """A gradient-boosted tree model and its preprocessing parameters."""

    inputs: ModelInputs
    trees: GBTClassificationModel

    @classmethod
    def train(
        cls,
        prepared: DataFrame,
        preparation: Preparation,
        settings: BoostingSettings = DEFAULT_SETTINGS,
    ) -> "FraudModel":
        """Train on the labelled rows. The amount must already be scaled.

        Missing values are imputed with the median from ``preparation``, falling back to an
        approximate median of the training rows.
        """
        labelled = filter_labelled(prepared)
        fill_values = {
            name: preparation.medians.get(name) for name in PREPARED_FEATURES
        }
        features_without_median = [
            name for name, value in fill_values.items() if value is None
        ]
        approx_medians = quantiles.percentiles(
            labelled, features_without_median, [50], rank_error=0.01
        )
        fill_values |= {
            name: stats.values[0] or 0.0 for name, stats in approx_medians.items()
        }
        row_count = approx_medians["normalized_amount"].row_count
        imputed = fill_missing(labelled, PREPARED_FEATURES, fill_values)
        train_df = imputed.select(feature_vector(PREPARED_FEATURES), "label")
        classifier = GBTClassifier(
            lossType="logistic",
            minInstancesPerNode=settings.min_child_weight,
            **settings.estimator_params(),
        )
        gbt_model = classifier.fit(repartition_for_training(train_df, row_count))
        return cls(ModelInputs(preparation, fill_values, row_count), gbt_model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its preprocessing parameters under ``path``."""
        self.trees.write().overwrite().save(f"{path}/trees")
        self.inputs.save(spark, f"{path}/inputs.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load a model written by ``save``."""
        inputs = ModelInputs.load(spark, f"{path}/inputs.json")
        return cls(inputs, GBTClassificationModel.load(f"{path}/trees"))

    def score(self, prepared: DataFrame) -> DataFrame:
        """Replace the prepared features with ``fraud_probability`` and a 0/1 ``prediction``."""
        passthrough_cols = [
            name for name in prepared.columns if name not in PREPARED_FEATURES
        ]
        imputed = fill_missing(prepared, PREPARED_FEATURES, self.inputs.gap_values)
        scored = self.trees.transform(
            imputed.select(*passthrough_cols, feature_vector(PREPARED_FEATURES))
        )
        probability = vector_to_array(col("probability"))[1].alias("fraud_probability")
        is_fraud = col("fraud_probability") > 0.5
        return scored.select(*passthrough_cols, probability).withColumn(
            "prediction", is_fraud.cast("int")
        )

    def score_raw(self, df: DataFrame) -> DataFrame:
        """Score typed rows after applying the amount scaling used in training."""
        return self.score(self.inputs.preparation.scale_amount(df))

    def score_requests(self, requests: DataFrame) -> DataFrame:
        """Score raw batch or streaming requests, rejecting feature lists of the wrong length."""
        return build_responses(self.score_raw(parse_requests(requests)))


def build_responses(scored: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build one response per request: ``scored`` with scores, or ``rejected`` with null scores."""
    is_valid = col("is_valid")
    return scored.select(
        "request_id",
        *passthrough_cols,
        when(is_valid, "scored").otherwise("rejected").alias("status"),
        *(when(is_valid, col(name)).alias(name) for name in SCORE_COLUMNS),
    )


def train_from_file(
    spark: SparkSession,
    training_path: str,
    model_path: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> FraudModel:
    """Train on a prepared file and save the model with that file's preprocessing parameters."""
    prepared = materialize(read_training_file(spark, training_path), "training-rows")
    model = FraudModel.train(prepared, read_preparation(spark, training_path), settings)
    model.save(spark, model_path)
    return model


def predict_held_out(
    transactions: DataFrame,
    model_path: str,
    scores_path: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a model without test set leakage, then write its test set predictions."""
    split_df, preparation = split_and_fit(transactions)
    prepared = filter_labelled(preparation.scale_amount(split_df))
    model = FraudModel.train(
        prepared.where(col("split") == TRAIN), preparation, settings
    )
    model.save(transactions.sparkSession, model_path)
    test_df = prepared.where(col("split") == TEST).drop("split")
    return write_parquet(model.score(test_df), scores_path)


@dataclass(frozen=True)
class EvaluationReport:
    """Test set metrics and the registration decision for a newly trained model."""

    labelled_rows: int
    train_rows: int
    test_rows: int
    test_frauds: int
    correct_rows: int
    accuracy: float | None
    threshold: float
    registered: bool

    SCHEMA = (
        "labelled_rows bigint, train_rows bigint, test_rows bigint, test_frauds bigint, "
        "correct_rows bigint, accuracy double, threshold double, registered boolean"
    )


def evaluate(
    spark: SparkSession, model_path: str, test_path: str, threshold: float
) -> EvaluationReport:
    """Compute a saved model's accuracy on a test file. An empty test set fails validation."""
    model = FraudModel.load(spark, model_path)
    scores = model.score(filter_labelled(read_training_file(spark, test_path)))
    label = col("label")
    test_rows, test_frauds, correct_rows = scores.agg(
        count("*"), count_if(label == 1), count_if(label == col("prediction"))
    ).first()
    accuracy = correct_rows / test_rows if test_rows else None
    return EvaluationReport(
        labelled_rows=model.inputs.train_rows + test_rows,
        train_rows=model.inputs.train_rows,
        test_rows=test_rows,
        test_frauds=test_frauds,
        correct_rows=correct_rows,
        accuracy=accuracy,
        threshold=threshold,
        registered=accuracy is not None and accuracy >= threshold,
    )


def train_evaluate_register(
    spark: SparkSession,
    input_path: str,
    work_path: str,
    registry_path: str,
    threshold: float = ACCURACY_THRESHOLD,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> EvaluationReport:
    """Prepare and split a raw export, train and evaluate a model, and register it if it passes.

    The train set, test set and model remain in ``work_path`` even if the model is not registered.
    """
    train_path, test_path, model_path = (
        f"{work_path}/{name}" for name in (TRAIN, TEST, "model")
    )
    prepare_split(spark, input_path, train_path, test_path)
    train_from_file(spark, train_path, model_path, settings)
    report = evaluate(spark, model_path, test_path, threshold)
    _log.log(logging.INFO if report.registered else logging.WARNING, "%s", report)
    if report.registered:
        ModelRegistry(spark, registry_path).register(
            MODEL_NAME, model_path, asdict(report)
        )
    return report
