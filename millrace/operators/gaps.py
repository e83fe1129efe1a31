"""Missing value imputation for numeric columns. Null, NaN and infinities all count as missing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millrace.functions.numeric import finite_or_default


def fill_missing(
    df: DataFrame, columns: Sequence[str], fill_values: Mapping[str, float]
) -> DataFrame:
    """Replace missing values with the column's entry in ``fill_values``, or null if it has none."""
    return df.withColumns(
        {name: finite_or_default(name, fill_values.get(name)) for name in columns}
    )
