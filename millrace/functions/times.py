"""Calendar features and formatting for ``timestamp_ntz``, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofweek, month, struct, to_csv, when, year

# Inclusive (start, end) hours of the morning and evening rush.
RUSH_HOURS = ((7, 10), (16, 19))


def rush_hour(
    timestamp: Column, hour_ranges: Sequence[tuple[int, int]] = RUSH_HOURS
) -> Column:
    """Return 1 if the hour is in one of ``hour_ranges``, else 0 (including for null timestamps)."""
    hours = [hour for start, end in hour_ranges for hour in range(start, end + 1)]
    return when(F.hour(timestamp).isin(hours), 1).otherwise(0)


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return year, month, weekday (Sunday=1, Saturday=7), hour and rush-hour columns by name."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "day_of_week": dayofweek(timestamp),
        "hour": F.hour(timestamp),
        "rush_hour": rush_hour(timestamp),
    }


def format_timestamp_ntz(timestamp: Column, pattern: str) -> Column:
    """Format a ``timestamp_ntz`` column using the en-US locale.

    ``date_format`` would first convert to the session time zone, shifting timestamps that fall
    in a daylight-saving gap. The CSV formatter does no such conversion.
    """
    options = {"timestampNTZFormat": pattern, "locale": "en-US", "sep": "\t"}
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), options))
