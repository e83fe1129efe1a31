"""DuckDB SQL reference implementations of the traffic queries."""

from millrace.plans.duckdb_sql import (
    CLOCK,
    DATE,
    csv_fields,
    to_finite_number,
    id_bucket,
    to_integer,
    tree_margins,
)
from millrace.plans.traffic.features import CALENDAR_FEATURES
from millrace.plans.traffic.readings import FIELDS, MEASURED_FIELDS
from millrace.plans.traffic.vectors import SCALED_FEATURES

_TIME = "trim(reading_time, ' ')"
_CONVERSIONS = {
    "reading_time": f"""if(
        regexp_full_match({_TIME}, '{DATE}[ T]{CLOCK}(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?'),
        TRY_CAST({_TIME}[1:19] AS TIMESTAMP) - to_minutes(if({_TIME}[20] = '-', -1, 1) * coalesce(
            60 * TRY_CAST({_TIME}[21:22] AS INTEGER) + TRY_CAST({_TIME}[24:25] AS INTEGER), 0)),
        NULL)""",
    "traffic_volume": to_integer("traffic_volume"),
    "speed": to_finite_number("speed", "FLOAT"),
    "road_type": "nullif(road_type, '')",
}
_TYPED_FIELDS = ", ".join(
    f"{conversion} AS {name}" for name, conversion in _CONVERSIONS.items()
)
TYPED_READINGS = f"SELECT reading_id, {_TYPED_FIELDS} FROM traffic_readings"

_DERIVED = """
    year(reading_time)::INTEGER AS year, month(reading_time)::INTEGER AS month,
    (dayofweek(reading_time) + 1)::INTEGER AS day_of_week, hour(reading_time)::INTEGER AS hour,
    if(hour BETWEEN 7 AND 10 OR hour BETWEEN 16 AND 19, 1, 0) AS rush_hour,
    ln(1 + if(traffic_volume > -1, traffic_volume::DOUBLE, NULL)) AS log_traffic_volume,
    ln(1 + if(speed > -1, speed::DOUBLE, NULL)) AS log_speed,
    speed::DOUBLE * rush_hour AS speed_rush_hour_interaction"""


def _percentile(table: str, column: str, percent: int) -> str:
    return f"""(
        SELECT min({column}) FROM (
            SELECT {column} FROM {table} WHERE {column} IS NOT NULL
            QUALIFY 100 * count(*) OVER (ORDER BY {column}) >= {percent} * count(*) OVER ()))"""


def _cleaning_ctes(fields: tuple[str, ...], typed_sql: str = TYPED_READINGS) -> str:
    """Build the cleaning CTEs, ending in ``clean`` and ``enriched`` (with derived features)."""
    return f"""
typed AS MATERIALIZED ({typed_sql}),
once AS MATERIALIZED (
    SELECT min(reading_id) AS reading_id, {", ".join(fields)}, count(*) AS copies
    FROM typed GROUP BY ALL),
filled AS MATERIALIZED (
    SELECT * EXCLUDE (copies) REPLACE (
        coalesce(traffic_volume, {_percentile("once", "traffic_volume", 50)}) AS traffic_volume,
        coalesce(speed, {_percentile("once", "speed", 50)}) AS speed)
    FROM once),
clean AS MATERIALIZED (
    SELECT * FROM filled WHERE traffic_volume
    BETWEEN {_percentile("filled", "traffic_volume", 1)}
    AND {_percentile("filled", "traffic_volume", 99)}),
enriched AS (SELECT *, {_DERIVED} FROM clean)"""


def _union_per_column(columns: tuple[str, ...], template: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {template.replace('$column', name)}"
        for name in columns
    )


_WITH = f"WITH RECURSIVE {_cleaning_ctes(FIELDS)}"

DISTINCT_READINGS = f"{_WITH} SELECT * FROM once"
CLEAN_READINGS = f"{_WITH} SELECT * FROM clean"

PARSED_LINES = f"""
WITH split AS (
    SELECT line_id, file_id, {csv_fields("line_text")} AS fields,
        if(len(fields) IN (3, 4), fields, NULL) AS kept
    FROM traffic_csv_lines WHERE trim(line_text, ' ') <> '')
SELECT line_id, file_id,
    if(fields IS NULL, 'bad_quotes', if(kept IS NULL, 'bad_field_count', 'ok')) AS status,
    len(fields)::INTEGER AS field_count, {_TYPED_FIELDS}
FROM (SELECT *, kept[1] AS reading_time, kept[2] AS traffic_volume, kept[3] AS speed,
          kept[4] AS road_type
      FROM split)
"""

CAST_REPORT = f"{_WITH} " + _union_per_column(
    MEASURED_FIELDS,
    """count(*) FILTER (coalesce(trim(raw.$column, ' '), '') = '') AS absent_count,
    count(typed.$column) AS readable_count,
    count(*) - absent_count - readable_count AS malformed_count,
    count(DISTINCT raw.$column) FILTER (typed.$column IS NULL AND trim(raw.$column, ' ') <> '')
        AS distinct_malformed
    FROM traffic_readings raw JOIN typed USING (reading_id)""",
)

PERCENTILES = f"{_WITH} " + " UNION ALL ".join(
    _union_per_column(
        ("traffic_volume", "speed"),
        f"""{percent} AS percentile, count($column) AS value_count,
        {_percentile("once", "$column", percent)}::DOUBLE AS quantile_value FROM once""",
    )
    for percent in (1, 50, 99)
)

CLEANING_REPORT = f"""{_WITH},
bounds AS (
    SELECT {_percentile("filled", "traffic_volume", 1)} AS low,
        {_percentile("filled", "traffic_volume", 99)} AS high)
SELECT (SELECT count(*) FROM typed) AS input_rows,
    (SELECT count(*) FROM typed) - (SELECT count(*) FROM once) AS duplicate_rows,
    (SELECT count(traffic_volume) FROM filled) - (SELECT count(traffic_volume) FROM once)
        AS filled_volumes,
    (SELECT count(speed) FROM filled) - (SELECT count(speed) FROM once) AS filled_speeds,
    {_percentile("once", "traffic_volume", 50)} AS median_volume,
    {_percentile("once", "speed", 50)} AS median_speed,
    low AS low_volume, high AS high_volume,
    (SELECT count(*) FROM filled WHERE traffic_volume < low) AS trimmed_low,
    (SELECT count(*) FROM filled WHERE traffic_volume > high) AS trimmed_high,
    (SELECT count(*) FROM clean) AS kept_rows
FROM bounds
"""

_DERIVED_FROM_TYPED = f"(SELECT *, {_DERIVED} FROM ({TYPED_READINGS}))"

CALENDAR = f"""
SELECT reading_id, reading_time, {", ".join(CALENDAR_FEATURES)} FROM {_DERIVED_FROM_TYPED}
"""

LOGS_AND_INTERACTION = f"""
SELECT reading_id, log_traffic_volume, log_speed, speed_rush_hour_interaction
FROM {_DERIVED_FROM_TYPED}
"""

WEEKDAY_ONE_HOT = f"""
SELECT reading_id, day_of_week,
    if(day_of_week IS NULL, NULL, [(slot = day_of_week)::DOUBLE FOR slot IN range(7)])
        AS day_of_week_encoded
FROM {_DERIVED_FROM_TYPED}
"""

ROAD_TYPE_ONE_HOT = f"""{_WITH},
kinds AS (SELECT DISTINCT road_type FROM typed WHERE road_type IS NOT NULL)
SELECT reading_id, road_type, (list_position(known, road_type) - 1)::INTEGER AS road_index,
    [(kind IS NOT DISTINCT FROM road_type)::DOUBLE FOR kind IN known] AS road_type_encoded
FROM (SELECT *, ARRAY(SELECT road_type FROM kinds ORDER BY road_type) AS known FROM typed)
"""

VOLUME_ZSCORE = f"""{_WITH}
SELECT reading_id, traffic_volume,
    (traffic_volume - avg(traffic_volume) OVER ()) / nullif(stddev_samp(traffic_volume) OVER (), 0)
        AS zscore_traffic
FROM clean
"""

COLUMN_SUMMARY = f"{_WITH} " + _union_per_column(
    ("traffic_volume", "speed", *CALENDAR_FEATURES, "log_traffic_volume"),
    """count($column) AS value_count, avg($column::DOUBLE) AS mean,
    stddev_samp($column::DOUBLE) AS stddev, min($column)::DOUBLE AS min_value,
    max($column)::DOUBLE AS max_value FROM enriched""",
)

CONSTANT_COLUMNS = f"{_WITH} " + _union_per_column(
    (*FIELDS, *CALENDAR_FEATURES),
    """count(DISTINCT $column) AS distinct_count, count(*) - count($column) AS null_count,
    distinct_count <= 1 AS dropped FROM enriched""",
)


def _road_vectors(name: str, scaling_expr: str, fallback: float) -> str:
    return f"""{_WITH},
usable AS (SELECT * FROM enriched WHERE speed IS NOT NULL AND traffic_volume >= 0),
kinds AS (SELECT DISTINCT road_type FROM usable WHERE road_type IS NOT NULL),
vectors AS (
    SELECT reading_id, traffic_volume, [log_traffic_volume, speed::DOUBLE, rush_hour::DOUBLE]
        || [(kind IS NOT DISTINCT FROM road_type)::DOUBLE FOR kind IN known] AS vector
    FROM (SELECT *, ARRAY(SELECT road_type FROM kinds ORDER BY road_type) AS known FROM usable)),
entries AS (
    SELECT reading_id, traffic_volume, place,
        if(min(x) OVER feature = max(x) OVER feature, {fallback}, {scaling_expr}) AS entry
    FROM (SELECT *, generate_subscripts(vector, 1) AS place, unnest(vector) AS x FROM vectors)
    WINDOW feature AS (PARTITION BY place))
SELECT reading_id, list(entry ORDER BY place) AS {name}, traffic_volume FROM entries GROUP BY ALL
"""


MIN_MAX_VECTORS = _road_vectors(
    "features_scaled",
    "(x - min(x) OVER feature) / (max(x) OVER feature - min(x) OVER feature)",
    0.5,
)
STANDARDIZED_VECTORS = _road_vectors(
    "features_standardized",
    "(x - avg(x) OVER feature) / stddev_samp(x) OVER feature",
    0.0,
)

WITH_CORRELATIONS = f"""
WITH {_cleaning_ctes(MEASURED_FIELDS)},
usable AS MATERIALIZED (
    SELECT * FROM enriched WHERE reading_time IS NOT NULL AND traffic_volume > -1 AND speed > -1),
stacked AS (
    SELECT reading_id, unnest({list(SCALED_FEATURES)}) AS name, unnest(range(5)) AS place,
        unnest([{", ".join(SCALED_FEATURES)}]) AS x
    FROM usable),
pairs AS MATERIALIZED (
    SELECT a.name AS feature_a, b.name AS feature_b,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation,
        coalesce(a.place < b.place AND abs(correlation) > 0.9, false) AS drops_b
    FROM stacked a JOIN stacked b USING (reading_id) GROUP BY a.name, b.name, a.place, b.place)"""

CORRELATION_MATRIX = f"{WITH_CORRELATIONS} SELECT * FROM pairs"

TRAINING_SETS = f"""{_WITH}
SELECT reading_id, if({id_bucket("reading_id")} < 80, 'train', 'validation') AS split, speed,
    road_type, month, day_of_week, hour, rush_hour, traffic_volume
FROM enriched WHERE reading_time IS NOT NULL AND speed IS NOT NULL
"""

SAVED_MODEL_ERRORS = f"""{_WITH},
inputs AS (
    SELECT reading_id AS row_no, [speed::DOUBLE, hour, day_of_week, rush_hour] AS features
    FROM enriched),
{tree_margins("traffic", "inputs", ["speed", "hour", "day_of_week", "rush_hour"])},
errors AS (
    SELECT model_id, count(*) AS scored_rows, sqrt(avg((margin - traffic_volume) ** 2)) AS rmse
    FROM margins JOIN clean ON row_no = reading_id GROUP BY model_id)
SELECT *, row_number() OVER (ORDER BY rmse, model_id) = 1 AS is_best FROM errors
"""


def _feature_lines(fields: tuple[str, ...], predicate: str) -> str:
    """Build SQL for the line IDs a feature job keeps from ``placed`` files with its field count."""
    typed_sql = f"""SELECT line_id AS reading_id, {", ".join(FIELDS)} FROM placed
        WHERE is_accepted AND width = {len(fields)}"""
    return f"WITH {_cleaning_ctes(fields, typed_sql)} SELECT reading_id FROM clean WHERE {predicate}"


_PCA_LINES = _feature_lines(FIELDS, "speed IS NOT NULL AND traffic_volume >= 0")
_SCALED_LINES = _feature_lines(
    MEASURED_FIELDS, "reading_time IS NOT NULL AND speed > -1 AND traffic_volume > -1"
)

FILE_ROUTES = f"""
WITH placed AS MATERIALIZED (
    SELECT *, first_value(field_count) OVER (PARTITION BY file_id ORDER BY line_id) AS width,
        coalesce(width IN (3, 4) AND field_count = width, false) AS is_accepted
    FROM ({PARSED_LINES}))
SELECT file_id, width,
    CASE width WHEN 4 THEN 'pca' WHEN 3 THEN 'scaled' ELSE 'refused' END AS route,
    count(*) FILTER (is_accepted) AS accepted_lines,
    count(*) FILTER (NOT is_accepted) AS quarantined_lines,
    count(reading_id) AS feature_rows
FROM (SELECT DISTINCT file_id FROM traffic_csv_lines) LEFT JOIN placed USING (file_id)
LEFT JOIN (({_PCA_LINES}) UNION ALL ({_SCALED_LINES})) ON reading_id = line_id
GROUP BY file_id, width
"""
