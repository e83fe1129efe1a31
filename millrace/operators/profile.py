"""Column profiling. Every requested column appears in the output, even if the input is empty."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.functions.numeric import NON_FINITE_VALUES
from millrace.operators.layout import unpivot_numeric

# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6 percent.
_SKETCH_BITS = 15


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min and max of each column's finite values in one scan."""
    count = F.count("value")
    min_value = F.min("value")
    max_value = F.max("value")
    stddev = when((min_value == max_value) & (count > 1), 0.0).otherwise(
        stddev_samp("value")
    )
    return aggregate_by_column(
        unpivot_numeric(df, columns),
        columns,
        count.alias("value_count"),
        avg("value").alias("mean"),
        stddev.alias("stddev"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate percentiles with sketches, returning one row per column and percentile.

    Unlike ``quantiles``, this needs only one scan, so an expensive input need not be materialized.
    """
    probabilities = [percent / 100 for percent in percents]
    estimates = percentile_approx(
        "value", probabilities, math.ceil(1 / rank_error)
    ).alias("estimates")
    count = F.count("value").alias("value_count")
    summary_df = aggregate_by_column(
        unpivot_numeric(df, columns), columns, count, estimates
    )
    exploded_df = summary_df.select(
        "*", posexplode(lit(list(percents))).alias("at", "percentile")
    )
    value = get("estimates", "at").alias("quantile_value")
    return exploded_df.select("column_name", "percentile", "value_count", value)


def count_distinct_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count of distinct finite values in each of many numeric columns."""
    distinct_df = unpivot_numeric(df, columns).distinct()
    return aggregate_by_column(
        distinct_df, columns, F.count("value").alias("distinct_count")
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact distinct and null counts for a few columns of any type.

    Each column is scanned and aggregated separately, so ``df`` should come from a columnar table.
    """
    count_dfs = (
        df.groupBy(col(name).alias("value"))
        .count()
        .agg(
            lit(name).alias("column_name"),
            F.count("value").alias("distinct_count"),
            zeroifnull(F.sum(when(isnull("value"), col("count")))).alias("null_count"),
        )
        for name in columns
    )
    return reduce(DataFrame.union, count_dfs)


def estimate_distinct_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the count of distinct finite values per column, shuffling only HLL sketches.

    ``value_count`` and ``is_constant`` are exact. Bigint columns are not cast to double, because
    the precision loss would merge adjacent IDs.
    """
    dtypes = dict(df.dtypes)
    structs_sql = ", ".join(
        (
            f"struct({i} AS column_no, `{name}` AS whole, double(NULL) AS value)"
            if dtypes[name] == "bigint"
            else f"struct({i} AS column_no, bigint(NULL) AS whole, double(`{name}`) AS value)"
        )
        for i, name in enumerate(columns)
    )
    unpivoted_df = df.selectExpr(f"inline(array({structs_sql}))").replace(
        NON_FINITE_VALUES, None, ["value"]
    )
    sketch_key = coalesce("whole", when(isnotnull("value"), xxhash64("value")))
    is_non_constant = (F.min("whole") < F.max("whole")) | (
        F.min("value") < F.max("value")
    )
    return aggregate_by_column(
        unpivoted_df,
        columns,
        (F.count("whole") + F.count("value")).alias("value_count"),
        hll_sketch_estimate(hll_sketch_agg(sketch_key, _SKETCH_BITS)).alias(
            "distinct_estimate"
        ),
        coalesce(~is_non_constant, lit(True)).alias("is_constant"),
    )


def aggregate_by_column(
    unpivoted_df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate unpivoted rows by column, padding each with a null row to retain empty columns."""
    spark = unpivoted_df.sparkSession
    null_rows_df = spark.range(0, len(columns), 1, 1).selectExpr("int(id) AS column_no")
    padded_df = unpivoted_df.unionByName(null_rows_df, allowMissingColumns=True)
    summary_df = padded_df.groupBy("column_no").agg(*aggregates)
    column_name = lit(list(columns))[col("column_no")]
    return summary_df.select(column_name.alias("column_name"), *summary_df.columns[1:])
