"""Strict string casts. Malformed values become null instead of failing the job.

Spark's built-in casts are too permissive ("1d", "NaN", "2024") and depend on ANSI mode, so every
cast validates the format first. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, substring, trim, when

from millrace.functions.numeric import finite_or_null

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
TIME_PATTERN = rf"{_HOUR_MINUTE_PATTERN}:[0-5][0-9]"

_LOCAL_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_OFFSET_LENGTH = len("+HH:mm")


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regex ``pattern``, ignoring surrounding spaces."""
    return text.rlike(rf"\A *+{pattern} *+\z")


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Cast optionally signed ASCII digits to ``data_type``, or null if invalid or out of range."""
    return when(matches_pattern(text, INTEGER_PATTERN), text).try_cast(data_type)


def to_finite(text: Column, data_type: str = "double") -> Column:
    """Cast a decimal string to the nearest ``float`` or ``double``, or null on overflow."""
    return finite_or_null(_to_decimal(text, data_type))


def is_finite_number(text: Column) -> Column:
    """Return whether ``to_finite`` would produce a non-null double."""
    return coalesce(F.abs(_to_decimal(text, "double")) < float("inf"), lit(False))


def _to_decimal(text: Column, data_type: str) -> Column:
    return when(matches_pattern(text, DECIMAL_PATTERN), text).try_cast(data_type)


def to_utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, optionally with T, Z or an offset, as a UTC ``timestamp_ntz``.

    Strings without a time zone are treated as UTC, regardless of the session time zone.
    """
    pattern = rf"{DATE_PATTERN}[ T]{TIME_PATTERN}(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?"
    trimmed = trim(text)
    local_ts = substring(trimmed, 1, _LOCAL_TIME_LENGTH).try_cast("timestamp_ntz")
    offset = substring(trimmed, _LOCAL_TIME_LENGTH + 1, _OFFSET_LENGTH)
    adjusted_ts = local_ts - offset.try_cast("interval hour to minute")
    utc_ts = when(
        octet_length(trimmed) == _LOCAL_TIME_LENGTH + _OFFSET_LENGTH, adjusted_ts
    )
    return when(matches_pattern(text, pattern), utc_ts.otherwise(local_ts))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-ddTHH:mm:ssZ`` (no surrounding spaces) as a UTC ``timestamp_ntz``."""
    valid_text = when(text.rlike(rf"\A{DATE_PATTERN}T{TIME_PATTERN}Z\z"), text)
    return substring(valid_text, 1, _LOCAL_TIME_LENGTH).try_cast("timestamp_ntz")


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")
