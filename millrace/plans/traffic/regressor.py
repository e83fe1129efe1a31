"""Gradient-boosted tree regressor for traffic volume.

Speed is bucketed into a few dozen bins and the other features are discrete, so readings can be
grouped into cells with identical feature vectors. Under squared error, training on each cell's
mean volume weighted by its row count gives the same splits and leaves as training on its rows, so
one aggregation replaces hundreds of boosting passes over the full data. Stochastic boosting must
sample individual readings, so in that case each cell retains the volumes of its readings.
"""

import math
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, zeroifnull

from millrace.functions.metrics import target_summary
from millrace.operators import quantiles
from millrace.operators.boosting import (
    BoostingSettings,
    feature_vector,
    repartition_for_training,
)
from millrace.operators.categories import index_by_frequency
from millrace.operators.fitted import FittedArtifact
from millrace.operators.joins import left_join_lookup
from millrace.operators.layout import create_local_dataframe
from millrace.operators.stochastic_boosting import BoostedTrees, PackedRows
from millrace.plans.traffic.cleaning import CleanReadings
from millrace.plans.traffic.training_sets import TARGET, split_sets
from millrace.workspace import cached

# Each tree level runs as a Spark job, so default to shallow trees with a high learning rate.
DEFAULT_SETTINGS = BoostingSettings(max_depth=2, learning_rate=0.4)

# Maximum tree depth for training on cell means with Spark ML, provided there is no subsampling.
_SHALLOW_DEPTH = 3

_SPEED_BINS = 32
_DIGIT_BITS = 5
_DIGIT_VALUES = 2**_DIGIT_BITS
_ORDERED_FEATURES = ("speed_band", "month", "day_of_week", "hour", "rush_hour")


@dataclass(frozen=True)
class VolumeEncoding(FittedArtifact):
    """Fitted feature encoding: speed quantile bins, road type indices and the imputed speed.

    Road types in the training set are indexed from 1 by frequency, with 0 reserved for null or
    unseen values. Each base-32 digit of the index is a categorical feature, so training cost
    grows logarithmically with the number of road types.
    """

    speed_edges: list[float]
    road_types: DataFrame
    road_type_count: int
    median_speed: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, median_speed: float | None = None
    ) -> "VolumeEncoding":
        """Fit the encoding on the training set, imputing with its median speed by default."""
        percents = [100 * i / _SPEED_BINS for i in range(1, _SPEED_BINS)]
        speeds = quantiles.percentiles(train_df, ["speed"], percents, rank_error=0.001)[
            "speed"
        ]
        if not speeds.value_count:
            raise ValueError("there are no rows to train on")
        if median_speed is None:
            median_speed = speeds.values[percents.index(50)]
        road_types, count = index_by_frequency(train_df, "road_type", "road_rank")
        return cls(sorted(set(speeds.values)), road_types, count, median_speed)

    @property
    def road_digits(self) -> list[str]:
        """Column names for the digits of the road type index, least significant first."""
        num_digits = math.ceil(max(self.road_type_count.bit_length(), 1) / _DIGIT_BITS)
        return [f"road_digit_{i}" for i in range(num_digits)]

    @property
    def columns(self) -> list[str]:
        """Names of the encoded feature columns."""
        return [*_ORDERED_FEATURES, *self.road_digits]

    @property
    def levels(self) -> dict[str, int]:
        """Cardinality of each categorical feature column."""
        return dict.fromkeys(self.road_digits, _DIGIT_VALUES)

    def vector(self) -> Column:
        """Assemble the encoded columns into a ``features`` vector."""
        return feature_vector(self.columns, self.levels)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``speed_band`` and the road type digit columns."""
        speed_sql = f"coalesce(double(speed), double('{self.median_speed!r}'))"
        bin_sql = _bin_index_sql(speed_sql, self.speed_edges)
        road_index = zeroifnull(col("road_rank") + 1)
        digits = {
            name: shiftright(road_index, i * _DIGIT_BITS) % _DIGIT_VALUES
            for i, name in enumerate(self.road_digits)
        }
        indexed_df = left_join_lookup(df, self.road_types, "road_type")
        return indexed_df.withColumns({"speed_band": expr(bin_sql), **digits}).drop(
            "road_rank"
        )


@dataclass(frozen=True)
class Cells:
    """Readings grouped by ``features``, with mean volume (``label``) and row count (``weight``).

    ``variance_within`` is the mean squared deviation of the volumes from their cell means. Adding
    it to a model's weighted MSE on the cells gives the exact MSE on the individual readings.
    """

    rows: DataFrame
    encoding: VolumeEncoding
    frame: DataFrame
    row_count: int
    mean_volume: float
    variance_within: float
    _packing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, df: DataFrame, encoding: VolumeEncoding) -> "Cells":
        """Aggregate readings into cells. Requires the six feature columns and the volume."""
        grouped_df = (
            encoding.apply(df).groupBy(encoding.columns).agg(*target_summary(TARGET))
        )
        with cached(grouped_df):
            cell_count, row_count, mean_volume, variance = grouped_df.selectExpr(
                "count(*)",
                "sum(weight)",
                "sum(weight * label) / sum(weight)",
                "sum(weight * variance) / sum(weight)",
            ).first()
            if not cell_count:
                raise ValueError(
                    "a set without readings can neither train nor validate a model"
                )
            padded_df = _pad_training_examples(grouped_df, encoding, cell_count)
        return cls(df, encoding, padded_df, row_count, mean_volume, variance)

    @property
    def single_readings(self) -> PackedRows:
        """Cells with per-reading volumes, shared by models that train concurrently."""
        with self._packing:
            return self._packed

    @cached_property
    def _packed(self) -> PackedRows:
        encoded_df = self.encoding.apply(self.rows)
        return PackedRows.of(
            encoded_df, self.encoding.columns, TARGET, self.encoding.levels
        )

    def rmse_by_trees(self, trees: GBTRegressionModel | BoostedTrees) -> list[float]:
        """Compute the RMSE on the readings after each boosting iteration, in a single pass."""
        if isinstance(trees, BoostedTrees):
            mse_values = trees.squared_errors(self.frame)
        else:
            mse_values = trees.evaluateEachIteration(self.frame, "squared")
        return [math.sqrt(mse + self.variance_within) for mse in mse_values]

    def rmse_of_constant(self, volume: float) -> float:
        """Compute the RMSE on the readings for a baseline that always predicts ``volume``."""
        sse = F.sum(col("weight") * (col("label") - volume) ** 2)
        return math.sqrt(
            self.frame.agg(sse).first()[0] / self.row_count + self.variance_within
        )


@dataclass(frozen=True)
class VolumeModel:
    """A boosted tree model and its feature encoding."""

    encoding: VolumeEncoding
    fitted: GBTRegressionModel | BoostedTrees

    @cached_property
    def trees(self) -> GBTRegressionModel:
        """The trees as a Spark ML model, built lazily when needed for prediction."""
        if isinstance(self.fitted, BoostedTrees):
            return self.fitted.as_model(self.encoding.road_types.sparkSession)
        return self.fitted

    @classmethod
    def train(
        cls, cells: Cells, settings: BoostingSettings = DEFAULT_SETTINGS
    ) -> "VolumeModel":
        """Train the model. Leaf sizes and the subsample rate refer to readings, not cells."""
        col_params = {"weightCol": "weight", "predictionCol": "predicted_volume"}
        if (
            min(settings.subsample, settings.colsample) < 1
            or settings.max_depth > _SHALLOW_DEPTH
        ):
            return cls(
                cells.encoding, cells.single_readings.grow(settings, **col_params)
            )
        min_weight_fraction = (settings.min_child_weight - 0.5) / cells.row_count
        regressor = GBTRegressor(
            lossType="squared",
            minWeightFractionPerNode=min(min_weight_fraction, math.nextafter(0.5, 0)),
            maxBins=max(_SPEED_BINS, _DIGIT_VALUES),
            **col_params,
            **settings.estimator_params(),
        )
        return cls(cells.encoding, regressor.fit(cells.frame))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees and feature encoding to the directory ``path``."""
        if isinstance(self.fitted, BoostedTrees):
            self.fitted.save(spark, f"{path}/trees")
        else:
            self.fitted.write().overwrite().save(f"{path}/trees")
        self.encoding.save(spark, f"{path}/encoding.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VolumeModel":
        """Load a model written by ``save``."""
        encoding = VolumeEncoding.load(spark, f"{path}/encoding.json")
        return cls(encoding, GBTRegressionModel.load(f"{path}/trees"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_volume`` to a batch or stream. Speed and road type may be null."""
        encoded_df = self.encoding.apply(df).select(*df.columns, self.encoding.vector())
        return self.trees.transform(encoded_df).drop("features")


def train_and_validate(
    raw: DataFrame, model_path: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean and split raw readings, train and save a model, and return validation predictions."""
    clean = CleanReadings.of(raw)
    train_df, validation_df = split_sets(clean)
    encoding = VolumeEncoding.fit(train_df, clean.cleaning.median_speed)
    model = VolumeModel.train(Cells.of(train_df, encoding), settings)
    model.save(raw.sparkSession, model_path)
    return model.predict(validation_df).select("reading_id", TARGET, "predicted_volume")


def boosting_curve(
    train_df: DataFrame,
    validation_df: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return training and validation RMSE per iteration, flagging the best early stopping point."""
    encoding = VolumeEncoding.fit(train_df)
    splits = Cells.of(train_df, encoding), Cells.of(validation_df, encoding)
    trees = VolumeModel.train(splits[0], settings).trees
    train_errors, validation_errors = (cells.rmse_by_trees(trees) for cells in splits)
    best_index = validation_errors.index(min(validation_errors))
    rows = [
        (i + 1, *(cells.row_count for cells in splits), *errors, i == best_index)
        for i, errors in enumerate(zip(train_errors, validation_errors))
    ]
    schema = (
        "round_no int, train_rows bigint, validation_rows bigint, train_rmse double, "
        "validation_rmse double, is_best boolean"
    )
    return create_local_dataframe(train_df.sparkSession, rows, schema)


def _bin_index_sql(value_sql: str, edges: list[float], offset: int = 0) -> str:
    """Build a SQL binary search that counts the bin edges below a value. Edges must be sorted."""
    if not edges:
        return str(offset)
    middle = len(edges) // 2
    upper_sql = _bin_index_sql(value_sql, edges[middle + 1 :], offset + middle + 1)
    lower_sql = _bin_index_sql(value_sql, edges[:middle], offset)
    return f"if({value_sql} > double('{edges[middle]!r}'), {upper_sql}, {lower_sql})"


def _pad_training_examples(
    df: DataFrame, encoding: VolumeEncoding, count: int
) -> DataFrame:
    """Pad with zero-weight rows, as Spark ML needs at least as many examples as category values."""
    columns = [*encoding.columns, "label", "weight"]
    zeros_df = df.sparkSession.range(0, _DIGIT_VALUES, 1, 1).select(
        [lit(0)] * len(columns)
    )
    padded_df = df.select(columns).union(zeros_df)
    return repartition_for_training(
        padded_df.select(encoding.vector(), "label", "weight"), count
    )
