"""Feature engineering and summary statistics for typed readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log1p, when

from millrace.functions.numeric import one_hot
from millrace.functions.times import calendar_columns
from millrace.operators import profile
from millrace.operators.categories import index_by_value
from millrace.operators.joins import left_join_lookup
from millrace.operators.layout import create_local_dataframe
from millrace.operators.moments import compute_moments
from millrace.operators.scaling import Scaler
from millrace.plans.traffic.readings import FIELDS
from millrace.sinks.folders import write_parquet

CALENDAR_FEATURES = ("year", "month", "day_of_week", "hour", "rush_hour")
LOG_INTERACTION_FEATURES = (
    "log_traffic_volume",
    "log_speed",
    "speed_rush_hour_interaction",
)

_WEEKDAY_SLOTS = 7


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add calendar features derived from the UTC ``reading_time``."""
    return readings.withColumns(calendar_columns(col("reading_time")))


def with_derived(readings: DataFrame) -> DataFrame:
    """Add calendar features, log1p of volume and speed, and the speed/rush-hour interaction."""
    speed = col("speed").cast("double")
    interaction = when(col("rush_hour") == 1, speed).when(speed.isNotNull(), 0.0)
    feature_exprs = (log1p("traffic_volume"), log1p(speed), interaction)
    return with_calendar(readings).withColumns(
        dict(zip(LOG_INTERACTION_FEATURES, feature_exprs))
    )


def with_volume_zscore(readings: DataFrame) -> DataFrame:
    """Add the volume z-score using the sample standard deviation; null if volume is constant."""
    moments = compute_moments(readings, ["traffic_volume"])
    zscore = Scaler.standard(moments).numeric_columns()["traffic_volume"]
    return readings.withColumn(
        "zscore_traffic", when(lit(bool(moments.varies[0])), zscore)
    )


def with_road_type_one_hot(readings: DataFrame) -> DataFrame:
    """Index and one-hot encode ``road_type`` using the categories present in the data."""
    road_types, num_categories = index_by_value(readings, "road_type", "road_index")
    index = col("road_index").cast("int")
    encoded = one_hot(index, num_categories).alias("road_type_encoded")
    return left_join_lookup(readings, road_types, "road_type").select(
        *readings.columns, index, encoded
    )


def with_weekday_one_hot(readings: DataFrame) -> DataFrame:
    """One-hot encode the day of week. Saturday (day 7) is the all-zeros reference category."""
    day = col("day_of_week")
    encoded = when(day.isNotNull(), one_hot(day, _WEEKDAY_SLOTS))
    return with_calendar(readings).withColumn("day_of_week_encoded", encoded)


def describe(readings: DataFrame) -> DataFrame:
    """Return the count, mean, stddev, min and max of the numeric columns."""
    columns = ["traffic_volume", "speed", *CALENDAR_FEATURES, "log_traffic_volume"]
    return profile.describe(with_derived(readings), columns)


def drop_constant_columns(readings: DataFrame, output_path: str) -> DataFrame:
    """Write readings and calendar features without constant columns; return a per-column report."""
    df = with_calendar(readings)
    counts_df = profile.count_distinct_values(df, [*FIELDS, *CALENDAR_FEATURES])
    report_df = counts_df.withColumn("dropped", col("distinct_count") <= 1)
    report_rows = report_df.collect()
    write_parquet(
        df.drop(*(row.column_name for row in report_rows if row.dropped)), output_path
    )
    return create_local_dataframe(
        readings.sparkSession, report_rows, report_df.schema.toDDL()
    )
