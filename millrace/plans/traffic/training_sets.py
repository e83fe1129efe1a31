"""Training and validation sets for the volume regressor. No feature is derived from the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from millrace.functions.splits import TRAIN, split_by_id
from millrace.plans.traffic.cleaning import Cleaning, CleanReadings
from millrace.plans.traffic.features import with_calendar
from millrace.sinks.folders import write_parquet
from millrace.sources import files

VALIDATION = "validation"
FEATURES = ("speed", "road_type", "month", "day_of_week", "hour", "rush_hour")
TARGET = "traffic_volume"

# Spark ignores underscore-prefixed files when reading a directory.
_CLEANING_FILE = "_cleaning.json"


def split_sets(clean: CleanReadings) -> tuple[DataFrame, DataFrame]:
    """Split readings by ID into training and validation sets, dropping null times and speeds."""
    split_col = split_by_id(col("reading_id"), VALIDATION)
    valid_df = with_calendar(clean.rows.dropna(subset=["reading_time", "speed"]))

    def select_split(name: str) -> DataFrame:
        split_df = valid_df.where(split_col == name)
        return split_df.select(
            "reading_id", lit(name).alias("split"), *FEATURES, TARGET
        )

    return select_split(TRAIN), select_split(VALIDATION)


def write_sets(
    raw: DataFrame, train_path: str, validation_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite both splits, quarantine invalid readings, and return the union of the splits."""
    clean = CleanReadings.of(raw)
    reason = when(isnull("reading_time"), "bad_time").when(isnull("speed"), "no_speed")
    write_parquet(
        clean.rows.withColumn("reason", reason).dropna(subset="reason"), quarantine_path
    )

    train_df, validation_df = split_sets(clean)
    combined_df = write_parquet(train_df, train_path).union(
        write_parquet(validation_df, validation_path)
    )
    clean.cleaning.save(raw.sparkSession, f"{train_path}/{_CLEANING_FILE}")
    return combined_df


def read_median_speed(spark: SparkSession, train_path: str) -> float | None:
    """Return the median speed used for imputation, or None for an externally built training set."""
    path = f"{train_path}/{_CLEANING_FILE}"
    return (
        Cleaning.load(spark, path).median_speed if files.exists(spark, path) else None
    )
