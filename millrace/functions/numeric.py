"""Column expressions for numeric values and arrays."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, array_size, concat, expr, lit, when

NON_FINITE_VALUES = [float("nan"), float("inf"), float("-inf")]


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null.

    The condition references the value twice so that subexpression elimination evaluates it once.
    """
    return when(value - value == 0, value)


def finite_or_default(col_name: str, default: float | None) -> Column:
    """Replace null, NaN and infinite values in the named column with ``default``.

    The JVM does not JIT-compile generated methods larger than 8,000 bytes. This expression keeps
    a stage with thirty columns under that limit, unlike ``replace`` and ``fillna``.
    """
    return expr(
        f"if(abs(`{col_name}`) < double('inf'), `{col_name}`, {_sql_double(default)})"
    )


def count_missing(values: Column) -> Column:
    """Count the null, NaN and infinite elements of an array."""
    return array_size(F.filter(values, lambda x: finite_or_null(x).isNull()))


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the named numeric columns into an array of doubles."""
    elements_sql = ", ".join(f"double(`{name}`)" for name in columns)
    return expr(f"array({elements_sql})")


def double_array(values: Iterable[float | None]) -> Column:
    """Build a literal array of doubles in a single call, regardless of its length."""
    return expr(f"CAST(array({', '.join(map(_sql_double, values))}) AS array<double>)")


def _sql_double(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale values so that ``low`` maps to 0 and ``high`` to 1, without clipping.

    Return 0.5 if the bounds are equal, and null if the value or either bound is missing.
    """
    if low is None or high is None:
        return lit(None).cast("double")
    if low == high:
        return when(value.isNotNull(), 0.5)
    if high - low == float("inf"):
        return (value / 2 - low / 2) / (high / 2 - low / 2)
    return (value - low) / (high - low)


def replace_array_element(array: Column, index: Column, value: Column) -> Column:
    """Replace the element of ``array`` at the zero-based ``index`` with ``value``.

    The array is unchanged if the index is null or past the end.
    """
    size = array_size(array)
    prefix = F.slice(array, 1, index)
    suffix = F.slice(array, index + 2, size)
    return when(index < size, concat(prefix, F.array(value), suffix)).otherwise(array)


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode ``index`` into ``size`` elements; all zeros if it is null or past the end."""
    return replace_array_element(array_repeat(lit(0.0), size), index, lit(1.0))
