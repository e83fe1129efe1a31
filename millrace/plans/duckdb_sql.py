"""DuckDB SQL fragments shared by the pipelines.

Each pipeline's ``duckdb_sql`` module provides simple, independent reference implementations of
its queries. The tests compare their results with those of the Spark code.
"""

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CLOCK = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def to_integer(expr: str, data_type: str = "INTEGER") -> str:
    """Build SQL that casts a string to an integer, or null if it is invalid."""
    trimmed = f"trim({expr}, ' ')"
    return f"if(regexp_full_match({trimmed}, '[+-]?[0-9]+'), TRY_CAST({trimmed} AS {data_type}), NULL)"


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"if(isfinite({expr}), {expr}, NULL)"


def to_finite_number(expr: str, data_type: str = "DOUBLE") -> str:
    """Build SQL that casts a string to a finite number, or null if it is invalid."""
    trimmed = f"trim({expr}, ' ')"
    number = finite_or_null(f"TRY_CAST({trimmed} AS {data_type})")
    return f"if(regexp_full_match({trimmed}, '{DECIMAL}'), {number}, NULL)"


def id_bucket(row_id: str) -> str:
    """Build SQL that hashes an ID into a bucket from 0 to 99."""
    return f"(('0x' || left(md5({row_id}::VARCHAR), 8))::BIGINT % 100)::INTEGER"


def csv_fields(line: str) -> str:
    """Build SQL that splits a CSV line into unquoted fields, or null if quoting is malformed."""
    return f"""if(
        regexp_full_match({line}, '{_CSV_FIELD}(,{_CSV_FIELD})*'),
        [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all({line} || ',', '{_CSV_FIELD},', 1)],
        NULL)"""


def tree_margins(task: str, input_table: str, feature_names: list[str]) -> str:
    """Build tree traversal CTEs ending in ``margins(model_id, row_no, margin)``.

    ``input_table`` has ``row_no`` and a ``features`` list aligned with ``feature_names``.
    """
    return f"""
nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true)
    FROM model_trees),
cells AS (SELECT row_no, unnest({feature_names}) AS feature, unnest(features) AS value FROM {input_table}),
walk AS (
    SELECT model_id, tree_id, row_no, 0::BIGINT AS place
    FROM (SELECT model_id, tree_id, unnest((SELECT list(row_no) FROM {input_table})) AS row_no
          FROM model_trees WHERE task = '{task}')
    UNION ALL
    SELECT model_id, tree_id, row_no, 2 * place + if(
        if(isfinite(value) AND isfinite(threshold), value < threshold, missing_left), 1, 2)
    FROM walk JOIN nodes USING (tree_id, place) LEFT JOIN cells USING (row_no, feature)
    WHERE feature IS NOT NULL),
margins AS (
    SELECT model_id, row_no, coalesce(fsum(leaf_value) FILTER (feature IS NULL), 0) AS margin
    FROM walk LEFT JOIN nodes USING (tree_id, place) GROUP BY ALL)"""
