"""Type-aware access to the fields of schemaless JSON.

Fields are VARIANT values. Unlike ``from_json`` and ``get_json_object``, VARIANT distinguishes the
string "1" from the number 1, and JSON null from a missing field. Only missing fields are SQL null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, map_entries, schema_of_variant, when


def string_value(field: Column) -> Column:
    """Return the decoded string, or null if the field is missing or not a string."""
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def is_non_object(field: Column) -> Column:
    """Return whether the field is present but not an object. JSON null counts as present."""
    return field.isNotNull() & field.try_cast("struct<>").isNull()


def first_member(json_text: Column, field_name: str) -> Column:
    """Return the first ``key`` and ``value`` of the JSON object stored under ``field_name``.

    VARIANT sorts keys, so this re-parses the raw JSON. Strings are decoded, JSON null becomes SQL
    null, and other values become compact JSON. The result is null if there are no entries.
    """
    field_map = from_json(json_text, f"`{field_name}` map<string, string>")[field_name]
    return get(map_entries(field_map), 0)
