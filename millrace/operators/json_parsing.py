"""Strict JSON parsing in the JVM, with a Python fallback for text that exceeds the JVM's limits.

Spark's parser rejects very long keys, strings and numbers and very deep nesting, all of which
are valid JSON. Python's parser has no such limits.
"""

import json
import json.scanner
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    octet_length,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.operators.layout import evaluate_once
from millrace.workspace import ship_package

# Text shorter than this many bytes cannot exceed any of Spark's parser limits.
_MIN_RECURSION_LIMIT = 1000
_FRAMES_PER_LEVEL = 3


@dataclass(frozen=True)
class _RawJson:
    """JSON text preserved verbatim, such as a number that may not fit in a double."""

    text: str


def with_json_object(
    df: DataFrame, name: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Add the struct column ``name``, which is null unless the text is exactly one JSON object.

    ``fields_ddl`` declares the struct's fields. Field names are case-sensitive, and a field that
    is missing or cannot be cast to its type is null.

    Spark's parser ignores trailing content after the first value, so the text is parsed as
    ``[text, sentinel]``. The sentinel is a hash of the text, which the text cannot itself contain.
    Finding it at index 1 confirms that the parser consumed the whole text as a single value.
    """
    sentinel = xxhash64(text)
    wrapped_text = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    parsed_df = evaluate_once(df, sealed=try_parse_json(wrapped_text))

    is_fully_parsed = try_variant_get("sealed", "$[1]", "bigint") == sentinel
    value = when(
        is_fully_parsed, try_variant_get("sealed", "$[0]", f"struct<{fields_ddl}>")
    )
    return evaluate_once(parsed_df, **{name: value}).drop("sealed")


def may_exceed_limits(text: Column) -> Column:
    """Check whether the text is long enough that ``with_json_object`` might reject valid JSON."""
    return octet_length(text) >= _MIN_RECURSION_LIMIT


def with_fallback_parse(
    df: DataFrame, name: str, text: Column, parse: Callable[[str], Any], data_type: str
) -> DataFrame:
    """Add column ``name`` by applying ``parse`` in a UDF. Set ``text`` to null to skip a row."""
    ship_package(df.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    @arrow_udf(data_type)
    def parse_batch(texts: pa.Array) -> pa.Array:
        parsed = pa.array(
            [parse(raw) for raw in texts.drop_null().to_pylist()], arrow_type
        )
        is_not_null = texts.is_valid().to_numpy(zero_copy_only=False)
        return parsed.take(pa.array(is_not_null.cumsum() - 1, mask=~is_not_null))

    return evaluate_once(df, **{name: parse_batch(text)})


def parse_object(text: str | None) -> dict | None:
    """Parse a JSON object like ``with_json_object``, without its limits. Return None if invalid."""
    decoder = json.JSONDecoder(
        parse_int=_RawJson,
        parse_float=_RawJson,
        parse_constant=_raise_invalid_json,
        object_pairs_hook=_build_strict_object,
    )
    # Unlike the C scanner, the pure-Python scanner can nest as deeply as the recursion limit allows.
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    try:
        with _extended_recursion_limit(_FRAMES_PER_LEVEL * len(text or "")):
            value = decoder.decode(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_string_at_path(value: Any, *path: str) -> str | None:
    """Return the string at a key path, or None. Unpaired surrogates become ``?``, as in the JVM."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def to_compact_json(value: Any) -> str:
    """Serialize a parsed value to JSON without whitespace, preserving key order."""
    tokens, stack = [], [value]
    while stack:
        match stack.pop():
            case _RawJson(text):
                tokens.append(text)
            case dict(members):
                entries = [
                    (key, _RawJson(":"), member) for key, member in members.items()
                ]
                stack += reversed(_wrap_entries("{", entries, "}"))
            case list(items):
                stack += reversed(_wrap_entries("[", zip(items), "]"))
            case scalar:
                tokens.append(json.dumps(scalar, ensure_ascii=False))
    return "".join(tokens)


def _wrap_entries(opening: str, entries: Iterable[tuple], closing: str) -> list:
    tokens = [token for entry in entries for token in (_RawJson(","), *entry)]
    return [_RawJson(opening), *tokens[1:], _RawJson(closing)]


def _build_strict_object(pairs: list[tuple[str, Any]]) -> dict:
    members = dict(pairs)
    return (
        members
        if len(members) == len(pairs)
        else _raise_invalid_json("a repeated name")
    )


def _raise_invalid_json(found: str) -> NoReturn:
    raise ValueError(f"{found} is not strict JSON")


@contextmanager
def _extended_recursion_limit(more_frames: int) -> Iterator[None]:
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(min(original_limit + more_frames, 2**31 - 1))
    try:
        yield
    finally:
        sys.setrecursionlimit(original_limit)
