"""Feature sets stored for training: principal components and selected, scaled features.

Both are built from inputs that include log volume, so using them to predict volume would cause
target leakage. The regressor has its own features.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from millrace.operators import selection
from millrace.operators.fitted import FittedArtifact
from millrace.operators.layout import create_local_dataframe
from millrace.operators.moments import (
    CategoryMoments,
    compute_category_moments,
    compute_moments,
)
from millrace.operators.numbering import add_row_numbers
from millrace.operators.pca import PrincipalAxes
from millrace.operators.scaling import Scaler
from millrace.plans.traffic.cleaning import Cleaning, CleanReadings
from millrace.plans.traffic.features import with_derived
from millrace.sinks.folders import write_parquet

COMPONENTS = ("pc1", "pc2", "pc3")
ROAD_FEATURES = ("log_traffic_volume", "speed", "rush_hour")
SCALED_FEATURES = (
    "log_traffic_volume",
    "log_speed",
    "hour",
    "rush_hour",
    "speed_rush_hour_interaction",
)


def road_feature_rows(clean_df: DataFrame) -> DataFrame:
    """Filter to readings with a defined log volume and speed, and add derived features."""
    return with_derived(clean_df.where(_has_road_features()))


def road_moments(clean_df: DataFrame) -> CategoryMoments:
    """Compute the moments of log volume, speed, rush hour and one-hot encoded road type."""
    return compute_category_moments(
        road_feature_rows(clean_df), ROAD_FEATURES, "road_type"
    )


def _has_road_features() -> Column:
    return isnotnull("speed") & (col("traffic_volume") >= 0)


@dataclass(frozen=True)
class PcaFeatures(FittedArtifact):
    """Fitted cleaning and PCA parameters that map typed readings to principal components."""

    cleaning: Cleaning
    principal: PrincipalAxes

    @classmethod
    def fit(cls, clean: CleanReadings) -> "PcaFeatures":
        """Fit road types, means, standard deviations and principal axes in a single scan."""
        return cls(
            clean.cleaning, PrincipalAxes.fit(road_moments(clean.rows), len(COMPONENTS))
        )

    def apply(self, readings: DataFrame, key_col: str) -> DataFrame:
        """Clean and project typed readings, returning ``key_col``, components and volume."""
        df = self.principal.project(
            road_feature_rows(self.cleaning.apply(readings)), COMPONENTS
        )
        return df.select(key_col, *COMPONENTS, "traffic_volume")

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return one loading per component and feature (both 1-based); empty if none vary."""
        indicator_start = len(ROAD_FEATURES) + 1
        ratios = self.principal.explained_variance
        numeric_rows = zip(
            range(1, indicator_start), ROAD_FEATURES, zip(*self.principal.axes)
        )
        road_types, _ = add_row_numbers(
            self.principal.categories, "number", "road_type"
        )
        indicators = road_types.select(
            col("number") + indicator_start,
            concat(lit("road_type="), "road_type"),
            "loadings",
        )
        schema = "feature_no bigint, feature_name string, loadings array<double>"
        df = (
            create_local_dataframe(spark, numeric_rows, schema)
            .union(indicators)
            .where(lit(any(ratios)))
        )
        return df.select("*", posexplode("loadings").alias("at", "loading")).select(
            (col("at") + 1).alias("component"),
            col("feature_no").cast("int"),
            "feature_name",
            "loading",
            lit(ratios)[col("at")].alias("explained_variance"),
        )


def fitted_params_path(output_path: str) -> str:
    """Return the fitted parameters' path. Spark ignores this file when reading the directory."""
    return f"{output_path}/_fitted.json"


def write_pca_features(
    raw: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write the ``pca_features`` vector and volume for each valid reading.

    Returns the same rows with their IDs and one column per component.
    """
    clean = CleanReadings.of(raw)
    invalid_df = clean.rows.where(~_has_road_features())
    write_parquet(
        invalid_df.withColumn("reason", lit("undefined_features")), quarantine_path
    )

    pca = PcaFeatures.fit(clean)
    projected_df = pca.apply(clean.distinct, "reading_id")
    vector = array_to_vector(array(*COMPONENTS)).alias("pca_features")
    write_parquet(projected_df.select(vector, "traffic_volume"), output_path)
    pca.save(raw.sparkSession, fitted_params_path(output_path))
    return projected_df


def write_scaled_features(
    raw: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write the ``features_scaled`` vector and volume, excluding redundant features.

    Returns the same rows with their IDs and one column per feature (null for dropped features).
    """
    valid_df, invalid_df = _scaled_feature_rows(raw)
    write_parquet(invalid_df, quarantine_path)

    moments = compute_moments(valid_df, SCALED_FEATURES)
    selection_results = selection.select_features(
        SCALED_FEATURES, moments.correlation()
    )
    selected_cols = [
        result.feature_name for result in selection_results if result.partner is None
    ]
    columns = [
        (value if name in selected_cols else lit(None).cast("double")).alias(name)
        for name, value in Scaler.min_max(moments).numeric_columns().items()
    ]
    scaled_df = valid_df.select("reading_id", *columns, "traffic_volume")
    vector = array_to_vector(array(*selected_cols)).alias("features_scaled")
    write_parquet(scaled_df.select(vector, "traffic_volume"), output_path)
    return scaled_df


def correlation_matrix(raw: DataFrame) -> DataFrame:
    """Return the correlations used for feature selection, one row per ordered feature pair."""
    valid_df, _ = _scaled_feature_rows(raw)
    matrix = compute_moments(valid_df, SCALED_FEATURES).correlation()
    pairs = selection.correlation_pairs(SCALED_FEATURES, matrix)
    return create_local_dataframe(raw.sparkSession, pairs, selection.PAIR_SCHEMA)


def _scaled_feature_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean readings, ignoring road type, and split them into valid and invalid rows.

    Valid rows have all five features. Invalid rows have a rejection ``reason``.
    """
    in_log_domain = (col("traffic_volume") > -1) & (col("speed") > -1)
    reason = (
        when(isnull("reading_time"), "bad_time")
        .when(in_log_domain, None)
        .otherwise("undefined_features")
    )
    df = CleanReadings.of(raw.drop("road_type")).rows.withColumn("reason", reason)
    return with_derived(df.where(isnull("reason"))), df.where(isnotnull("reason"))
