"""Tests for CSV line splitting against a character-by-character reference parser."""

import itertools

from pyspark.sql.functions import col, transform

from millrace.functions.csv_text import split_fields, unescape
from tests.support import evaluate


def reference_parse_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare" if state == "start" else state
    return None if state == "quoted" else fields


def parse_with_spark(spark, lines: list[str]) -> list:
    return evaluate(spark, transform(split_fields(col("x")), unescape), lines)


def test_short_lines_match_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a ,"', repeat=length)
    ]
    assert parse_with_spark(spark, lines) == [
        reference_parse_line(line) for line in lines
    ]


def test_long_fields_and_lines_are_not_truncated(spark):
    lines = ['"' + 'x,""' * 100_000 + '",end', '"a",' * 50_000, '"' + "x" * 400_000]
    assert parse_with_spark(spark, lines) == [
        reference_parse_line(line) for line in lines
    ]
