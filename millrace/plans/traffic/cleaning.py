"""Clean counter readings: deduplicate, impute nulls with medians and trim volume outliers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from millrace.operators import profile, quantiles
from millrace.operators.fitted import FittedArtifact
from millrace.operators.layout import create_local_dataframe
from millrace.plans.traffic import readings
from millrace.workspace import materialize

LOW_PERCENTILE = 1
MEDIAN = 50
HIGH_PERCENTILE = 99

# With a 1% rank error, the approximate 1st percentile could be the minimum and trim nothing,
# so use a tolerance ten times tighter.
RANK_ERROR = 0.001

_REPORTED_COLUMNS = ("traffic_volume", "speed")
_REPORTED_PERCENTS = (LOW_PERCENTILE, MEDIAN, HIGH_PERCENTILE)


@dataclass(frozen=True)
class Cleaning(FittedArtifact):
    """Fitted imputation medians and volume outlier bounds. None for a column with no values."""

    median_volume: int | None
    median_speed: float | None
    low_volume: int | None
    high_volume: int | None

    @classmethod
    def fit(cls, deduped_df: DataFrame, rank_error: float = 0.0) -> "Cleaning":
        """Compute the medians and outlier bounds of deduplicated readings in shared scans."""
        rank_fns = {
            "traffic_volume": _volume_ranks,
            "speed": lambda count, _: [quantiles.percentile_rank(MEDIAN, count)],
        }
        stats = quantiles.values_at_ranks(deduped_df, rank_fns, rank_error)
        median, low, high = (
            None if volume is None else int(volume)
            for volume in stats["traffic_volume"].values
        )
        return cls(median, stats["speed"].values[0], low, high)

    def columns(self) -> dict[str, Column]:
        """Return the fitted values as literal columns, cast to their source column types."""
        return {
            "median_volume": lit(self.median_volume).cast("int"),
            "median_speed": lit(self.median_speed).cast("float"),
            "low_volume": lit(self.low_volume).cast("int"),
            "high_volume": lit(self.high_volume).cast("int"),
        }

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute null volumes and speeds with their medians."""
        medians = {"traffic_volume": self.median_volume, "speed": self.median_speed}
        return df.fillna(
            {name: value for name, value in medians.items() if value is not None}
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute nulls and drop volume outliers in typed readings, batch or streaming."""
        in_bounds = col("traffic_volume").between(self.low_volume, self.high_volume)
        return self.fill(df).where(in_bounds)


def _volume_ranks(count: int, missing: int) -> list[int]:
    """Return the ranks of the median and the outlier bounds among the non-null volumes.

    The bounds are percentiles of the volumes after imputation. Imputation inserts ``missing``
    values at the median, so these ranks can be computed without imputing first.
    """
    median_rank = quantiles.percentile_rank(MEDIAN, count)
    imputed_ranks = [
        quantiles.percentile_rank(percent, count + missing)
        for percent in (LOW_PERCENTILE, HIGH_PERCENTILE)
    ]
    return [
        median_rank,
        *(min(rank, max(median_rank, rank - missing)) for rank in imputed_ranks),
    ]


@dataclass(frozen=True)
class CleanReadings:
    """Materialized, deduplicated readings and the cleaning parameters fitted on them."""

    distinct: DataFrame
    cleaning: Cleaning

    @classmethod
    def of(cls, raw_df: DataFrame, rank_error: float = 0.0) -> "CleanReadings":
        """Cast, deduplicate and fit on raw readings. Deduplication is the only full-row shuffle."""
        deduped_df = materialize(
            readings.distinct(readings.cast_readings(raw_df)), "distinct-readings"
        )
        return cls(deduped_df, Cleaning.fit(deduped_df, rank_error))

    @property
    def rows(self) -> DataFrame:
        """The readings after imputation and outlier removal."""
        return self.cleaning.apply(self.distinct).drop("copies")

    def report(self) -> DataFrame:
        """Return a one-row summary of the row counts at each step and the fitted values."""
        volume = coalesce("traffic_volume", "median_volume")
        speed = coalesce("speed", "median_speed")
        low = col("low_volume")
        high = col("high_volume")
        input_rows = coalesce(F.sum("copies"), lit(0))
        fitted_columns = self.cleaning.columns()
        return self.distinct.withColumns(fitted_columns).agg(
            input_rows.alias("input_rows"),
            (input_rows - F.count("*")).alias("duplicate_rows"),
            (F.count(volume) - F.count("traffic_volume")).alias("filled_volumes"),
            (F.count(speed) - F.count("speed")).alias("filled_speeds"),
            *(value.alias(name) for name, value in fitted_columns.items()),
            count_if(volume < low).alias("trimmed_low"),
            count_if(volume > high).alias("trimmed_high"),
            count_if(volume.between(low, high)).alias("kept_rows"),
        )


def percentile_report(raw_df: DataFrame) -> DataFrame:
    """Return the exact 1st, 50th and 99th percentiles of volume and speed after deduplication."""
    deduped_df = readings.distinct(readings.cast_readings(raw_df))
    values_df = materialize(deduped_df.select(*_REPORTED_COLUMNS), "distinct-values")
    stats = quantiles.percentiles(values_df, _REPORTED_COLUMNS, _REPORTED_PERCENTS)
    rows = [
        (name, percent, column_stats.value_count, value)
        for name, column_stats in stats.items()
        for percent, value in zip(_REPORTED_PERCENTS, column_stats.values)
    ]
    schema = (
        "column_name string, percentile int, value_count bigint, quantile_value double"
    )
    return create_local_dataframe(raw_df.sparkSession, rows, schema)


def estimated_percentile_report(
    raw_df: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Approximate ``percentile_report`` within ``rank_error`` in one pass without materializing."""
    deduped_df = readings.distinct(readings.cast_readings(raw_df))
    return profile.estimate_percentiles(
        deduped_df, _REPORTED_COLUMNS, _REPORTED_PERCENTS, rank_error
    )
