"""Category indexing for string columns. The index is a DataFrame, so cardinality is unbounded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from millrace.operators.numbering import add_row_numbers


def index_by_value(
    df: DataFrame, column: str, index_column: str
) -> tuple[DataFrame, int]:
    """Return the distinct non-null values, indexed from 0 in code point order, and their count."""
    return add_row_numbers(df.select(column).dropna().distinct(), index_column, column)


def index_by_frequency(
    df: DataFrame, column: str, index_column: str
) -> tuple[DataFrame, int]:
    """Like ``index_by_value``, but ordered by descending frequency."""
    counts = df.dropna(subset=column).groupBy(column).count()
    index, cardinality = add_row_numbers(counts, index_column, desc("count"), column)
    return index.drop("count"), cardinality
