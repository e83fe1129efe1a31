"""Preprocess card transactions for training: impute, scale the amount, split and write."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, xxhash64

from millrace.functions.numeric import (
    to_double_array,
    count_missing,
    finite_or_null,
    finite_or_default,
    min_max_scale,
)
from millrace.functions.splits import (
    TRAIN,
    id_bucket,
    random_split,
    split_by_bucket,
    split_by_id,
)
from millrace.operators import quantiles
from millrace.operators.fitted import FittedArtifact
from millrace.operators.gaps import fill_missing
from millrace.operators.numbering import number_duplicates, materialize_with_row_ids
from millrace.plans.fraud.transactions import (
    ANONYMOUS_FEATURES,
    EXPORT_FEATURES,
    EXPORT_ID,
    EXPORT_LABEL,
    FEATURES,
    read_export,
    cast_transactions,
    parse_requests,
)
from millrace.sinks.folders import write_csv, write_parquet
from millrace.sources import files
from millrace.sources.csv_files import read_header_names, read_csv_with_header
from millrace.workspace import materialize

TEST = "test"
PREPARED_FEATURES = ["normalized_amount", *ANONYMOUS_FEATURES]

_FILE_FEATURES = ["NormalizedAmount", *EXPORT_FEATURES[1:]]
# The leading underscore makes readers skip this file when loading the directory.
_PREPARATION_FILE = "_preparation.json"


@dataclass(frozen=True)
class Preparation(FittedArtifact):
    """Fitted preprocessing parameters: imputation medians, where defined, and the amount range."""

    medians: dict[str, float]
    amount_low: float | None
    amount_high: float | None

    @classmethod
    def fit(cls, df: DataFrame) -> "Preparation":
        """Compute exact medians and the amount range from typed rows, using shared scans."""
        stats = quantiles.medians(df, FEATURES)
        medians = {
            name: column.median for name, column in stats.items() if column.value_count
        }
        return cls(medians, stats["amount"].low, stats["amount"].high)

    @classmethod
    def fit_scaling(cls, df: DataFrame) -> "Preparation":
        """Compute only the amount range from typed rows. Missing values will not be imputed."""
        amount = finite_or_null(col("amount"))
        return cls({}, *df.agg(F.min(amount), F.max(amount)).first())

    def scale_amount(self, df: DataFrame) -> DataFrame:
        """Replace ``amount`` with the imputed, min-max scaled ``normalized_amount``."""
        imputed = finite_or_default("amount", self.medians.get("amount"))
        scaled = df.withColumn(
            "amount", min_max_scale(imputed, self.amount_low, self.amount_high)
        )
        return scaled.withColumnRenamed("amount", "normalized_amount")

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale the amount and impute missing values in typed rows (null if there is no median)."""
        return fill_missing(self.scale_amount(df), ANONYMOUS_FEATURES, self.medians)


def prepare(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Convert a raw card export to a training file, and return its rows with their ids."""
    return scale_and_write(
        materialize(read_export(spark, input_path), "card-rows"), output_path
    )


def scale_and_write(transactions: DataFrame, output_path: str) -> DataFrame:
    """Write a training file with the amount scaled and no imputation, and return its rows."""
    df = cast_transactions(transactions)
    preparation = Preparation.fit_scaling(df)
    prepared = preparation.apply(df)
    write_training_file(prepared, preparation, output_path)
    return prepared


def prepare_split(
    spark: SparkSession, input_path: str, train_path: str, test_path: str
) -> DataFrame:
    """Impute and scale a full raw card export, then write a random train/test split.

    The CSV is parsed once. Each row's split is derived from its values and its index among its
    duplicates, so the result does not depend on the export's file layout or partitioning.
    """
    # Hashing skips nulls, so rows with the same value in different columns would otherwise collide.
    features = ", ".join(f"nvl({name}, double('nan'))" for name in FEATURES)
    id_cols = ["txn_id"] if EXPORT_ID in read_header_names(spark, input_path) else []
    row_hash = xxhash64(*id_cols, expr(f"array({features})"), "label").alias("digest")
    df = materialize_with_row_ids(
        cast_transactions(read_export(spark, input_path)).select("*", row_hash),
        "card-rows",
    )
    split_keys = ["digest", "copy_no"]
    split_df = number_duplicates(df, "digest").withColumn(
        "split", random_split(split_keys, TEST)
    )
    return _write_sets(
        split_df.drop(*split_keys), Preparation.fit(df), train_path, test_path
    )


def prepare_fit_on_train(
    transactions: DataFrame, train_path: str, test_path: str
) -> DataFrame:
    """Split by id and write train and test files, fitting preprocessing on the train set only."""
    return _write_sets(*split_and_fit(transactions), train_path, test_path)


def split_and_fit(transactions: DataFrame) -> tuple[DataFrame, Preparation]:
    """Return typed rows with a deterministic ``split``, and preprocessing fitted on train only."""
    split = split_by_id(col("txn_id"), TEST).alias("split")
    df = cast_transactions(transactions).select("txn_id", split, *FEATURES, "label")
    return df, Preparation.fit(df.where(col("split") == TRAIN))


def split_assignments(transactions: DataFrame) -> DataFrame:
    """Return the row count, bucket and deterministic split assignment of each transaction id."""
    id_counts = transactions.groupBy("txn_id").agg(count("*").alias("copies"))
    bucketed = id_counts.withColumn("bucket", id_bucket(col("txn_id")))
    return bucketed.withColumn("split", split_by_bucket(col("bucket"), TEST))


def prepare_requests(requests: DataFrame, preparation: Preparation) -> DataFrame:
    """Apply fitted preprocessing to scoring requests, rejecting wrong-length feature arrays."""
    is_valid = col("is_valid")
    return preparation.apply(parse_requests(requests)).select(
        "request_id",
        when(is_valid, "ok").otherwise("rejected").alias("status"),
        when(is_valid, col("missing_count")).alias("missing_count"),
        when(is_valid, to_double_array(PREPARED_FEATURES)).alias("prepared"),
    )


def assemble_vectors(
    transactions: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write complete, labelled transactions as vectors and quarantine the others unchanged."""
    status = (
        when(col("missing_count") > 0, "missing_feature")
        .when(col("label").isin(0, 1), "ok")
        .otherwise("bad_label")
    )
    is_ok = col("status") == "ok"
    features = to_double_array(FEATURES)
    df = cast_transactions(transactions).withColumn(
        "missing_count", count_missing(features)
    )
    validated = df.withColumn("status", status)
    vector = array_to_vector(features).alias("features")
    write_parquet(validated.where(is_ok).select("txn_id", vector, "label"), output_path)
    write_parquet(validated.where(~is_ok), quarantine_path)
    return validated.select(
        "txn_id",
        "status",
        "missing_count",
        when(is_ok, features).alias("features"),
        "label",
    )


def write_training_file(
    prepared: DataFrame, preparation: Preparation, path: str
) -> None:
    """Overwrite a CSV directory with prepared rows and a sidecar of preprocessing parameters."""
    df = prepared.select(*PREPARED_FEATURES, "label")
    write_csv(df.toDF(*_FILE_FEATURES, EXPORT_LABEL), path)
    preparation.save(prepared.sparkSession, f"{path}/{_PREPARATION_FILE}")


def read_training_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the prepared features and ``label`` from a training file."""
    schema = ", ".join(
        [*(f"{name} double" for name in _FILE_FEATURES), f"{EXPORT_LABEL} int"]
    )
    return read_csv_with_header(spark, path, schema).toDF(*PREPARED_FEATURES, "label")


def read_preparation(spark: SparkSession, path: str) -> Preparation:
    """Load a training file's preprocessing parameters, defaulting to identity scaling if absent."""
    if files.exists(spark, f"{path}/{_PREPARATION_FILE}"):
        return Preparation.load(spark, f"{path}/{_PREPARATION_FILE}")
    return Preparation({}, 0.0, 1.0)


def _write_sets(
    df: DataFrame, fitted: Preparation, train_path: str, test_path: str
) -> DataFrame:
    prepared = fitted.apply(df)
    for split, path in ((TRAIN, train_path), (TEST, test_path)):
        write_training_file(prepared.where(col("split") == split), fitted, path)
    return prepared
