"""Column expressions for model outputs and aggregate evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    sqrt,
    try_divide,
    var_pop,
)


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Return the four confusion matrix counts for 0/1 labels and predictions."""
    cells = {
        "true_positives": (1, 1),
        "false_positives": (0, 1),
        "true_negatives": (0, 0),
        "false_negatives": (1, 0),
    }
    return [
        count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in cells.items()
    ]


def accuracy(label: Column, prediction: Column) -> Column:
    """Return the fraction of rows whose prediction matches the label, or null for empty input."""
    return try_divide(count_if(label == prediction), count(label))


def target_summary(target_col: str) -> list[Column]:
    """Return sufficient statistics for squared error: mean ``label``, ``weight``, ``variance``."""
    return [
        avg(target_col).alias("label"),
        count(target_col).alias("weight"),
        var_pop(target_col).alias("variance"),
    ]


def pooled_rmse(prediction: Column) -> Column:
    """Compute row-level RMSE from ``target_summary`` aggregates, or null for empty input.

    The result is exact when all rows in a group have the same prediction.
    """
    error = prediction - col("label")
    sum_squared_errors = F.sum(col("weight") * (error * error + col("variance")))
    return sqrt(try_divide(sum_squared_errors, F.sum("weight")))
