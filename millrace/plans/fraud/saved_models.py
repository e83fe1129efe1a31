"""Externally trained fraud models, which take raw features and handle missing values natively."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
)

from millrace.functions import metrics
from millrace.functions.numeric import to_double_array
from millrace.operators.ensembles import SavedModels
from millrace.plans.fraud.classifier import (
    ACCURACY_THRESHOLD,
    SCORE_COLUMNS,
    build_responses,
)
from millrace.plans.fraud.transactions import (
    FEATURES,
    filter_labelled,
    cast_transactions,
    parse_requests,
)
from millrace.workspace import materialize

TASK = "fraud"

# Candidate probability thresholds, in percent, above which a transaction is flagged.
DECISION_THRESHOLDS = range(5, 100, 5)


def score_transactions(transactions: DataFrame, model_trees: DataFrame) -> DataFrame:
    """Return each model's margin, probability and prediction for every transaction."""
    df = transactions.select("txn_id", to_double_array(FEATURES).alias("features"))
    scores = _with_scores(SavedModels.for_task(model_trees, TASK).score(df, FEATURES))
    return scores.select("model_id", "txn_id", "margin", *SCORE_COLUMNS)


def score_requests(
    requests: DataFrame, model_trees: DataFrame, model_id: int | None = None
) -> DataFrame:
    """Score batch or streaming requests with one model, defaulting to the lowest model id.

    If no fraud model exists, every request is rejected.
    """
    models = SavedModels.for_task(model_trees, TASK)
    if model_id is None:
        model_id = min(models.model_ids, default=None)
    elif model_id not in models.model_ids:
        raise LookupError(f"there is no fraud model {model_id}")
    return answer(requests.withColumn("model_id", lit(model_id)), models).drop(
        "model_id"
    )


def answer(requests: DataFrame, models: SavedModels) -> DataFrame:
    """Score each request with the model given by its ``model_id``; reject it if that is null."""
    model_id = col("model_id")
    parsed = parse_requests(requests, "model_id").withColumns(
        {
            "features": to_double_array(FEATURES),
            "is_valid": col("is_valid") & model_id.isNotNull(),
        }
    )
    scored = _with_scores(
        parsed.withColumn("margin", models.margin(model_id, FEATURES))
    )
    return build_responses(scored, "model_id")


def evaluate_models(
    transactions: DataFrame, models: SavedModels, threshold: float
) -> DataFrame:
    """Compute each model's confusion matrix, accuracy and pass/fail result on labelled rows."""
    label = col("label")
    prediction = col("prediction")
    summary = models.summarize(
        _labelled_scores(transactions, models),
        *metrics.confusion_counts(label, prediction),
        metrics.accuracy(label, prediction).alias("accuracy"),
    )
    return summary.withColumn(
        "passed", coalesce(col("accuracy") >= threshold, lit(False))
    )


def register_passing_models(
    transactions: DataFrame,
    model_trees: DataFrame,
    registry_path: str,
    threshold: float = ACCURACY_THRESHOLD,
) -> DataFrame:
    """Evaluate every model on the labelled transactions, and copy those that pass to a registry.

    Previously registered models are retained.
    """
    models = SavedModels.for_task(model_trees, TASK)
    report = materialize(evaluate_models(transactions, models, threshold), "fraud-gate")

    passing = models.trees.join(report.where("passed"), "model_id", "left_semi")
    writer = passing.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "model_id"
    )
    writer.parquet(registry_path, mode="overwrite")
    return report


def compare_thresholds(transactions: DataFrame, model_trees: DataFrame) -> DataFrame:
    """Compute each model's flagged count, precision and recall at every decision threshold.

    The classes are so imbalanced that a model which flags nothing passes the accuracy gate. This
    report shows the trade-off between detected fraud and false positives. Scores are pre-aggregated
    into bins between adjacent thresholds, so the cumulative sums cover only a few rows per model.
    """
    models = SavedModels.for_task(model_trees, TASK)
    step = DECISION_THRESHOLDS.step
    bin_lower_bound = (ceil(col("fraud_probability") * (100 // step)) - 1) * step
    scores = _labelled_scores(transactions, models).select(
        "model_id", bin_lower_bound.cast("int").alias("cut_off_percent"), "label"
    )
    all_bins = explode(lit(list(DECISION_THRESHOLDS))).alias("cut_off_percent")
    bin_counts = (
        scores.unionByName(
            models.trees.select("model_id", all_bins), allowMissingColumns=True
        )
        .groupBy("model_id", "cut_off_percent")
        .agg(count("label").alias("rows"), count_if(col("label") == 1).alias("frauds"))
    )
    model_window = Window.partitionBy("model_id")
    cumulative_window = model_window.orderBy(desc("cut_off_percent"))
    flagged = F.sum("rows").over(cumulative_window)
    true_positives = F.sum("frauds").over(cumulative_window)
    return bin_counts.select(
        "model_id",
        "cut_off_percent",
        flagged.alias("flagged_rows"),
        true_positives.alias("caught_frauds"),
        try_divide(true_positives, flagged).alias("precision"),
        try_divide(true_positives, F.sum("frauds").over(model_window)).alias("recall"),
    ).where(col("cut_off_percent") >= DECISION_THRESHOLDS.start)


def _labelled_scores(transactions: DataFrame, models: SavedModels) -> DataFrame:
    df = filter_labelled(cast_transactions(transactions)).select(
        "label", to_double_array(FEATURES).alias("features")
    )
    return _with_scores(models.score(df, FEATURES))


def _with_scores(margins: DataFrame) -> DataFrame:
    margin = col("margin")
    return margins.withColumns(
        {
            "fraud_probability": metrics.logistic(margin),
            "prediction": (margin > 0).cast("int"),
        }
    )
