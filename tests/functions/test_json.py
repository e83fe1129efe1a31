"""Tests for strict JSON parsing and typed member access. The malformed documents are synthetic."""

import json
import random

from pyspark.sql.functions import col

from millrace.functions.json_text import first_member, is_non_object, string_value
from millrace.operators.json_parsing import with_json_object
from millrace.operators.layout import create_local_dataframe
from tests.support import evaluate


def parse(spark, texts):
    df = create_local_dataframe(spark, zip(texts), "text string").repartition(2)
    return with_json_object(df, "document", col("text"), "a: variant")


def test_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' {"a": [1, 2]}\r\n']
    non_objects = ["null", "0", '"{}"', "[{}]", None]
    malformed = [
        "",
        " ",
        "{}x",
        "{} {}",
        "{},1",
        "{}]",
        "1,2]",
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
    ]
    non_standard = [
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
        "{} // note",
        "\ufeff{}",
    ]
    documents = parse(spark, valid + non_objects + malformed + non_standard).where(
        "document IS NOT NULL"
    )
    assert sorted(row.text for row in documents.select("text").collect()) == sorted(
        valid
    )


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_validation_matches_python_parser_on_fuzzed_documents(spark):
    rng, texts = random.Random(6), set()
    for _ in range(20_000):
        text = '{"a": "x\\u00e9\\n", "list": [-1.5e3, 0, true, null, {}], "an_object": {"k": 10}}'
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *"{}[]\",:\\'0-+.eE/ \t\n\x00\x0c\xa0"])
            text = text[:pos] + replacement + text[pos + rng.randint(0, 1) :]
        texts.add(text)
    documents = parse(spark, texts).where("document IS NOT NULL").select("text")
    assert {row.text for row in documents.collect()} == set(
        filter(is_json_object, texts)
    )


def test_preserves_member_types(spark):
    expected = {
        '{"a": "\\u00e9\\n"}': (True, True, "é\n"),
        '{"a": ""}': (True, True, ""),
        '{"a": "{}"}': (True, True, "{}"),
        '{"a": 1}': (True, True, None),
        '{"a": null}': (True, True, None),
        '{"a": []}': (True, True, None),
        '{"a": {}}': (True, False, None),
        '{"A": "x"}': (False, False, None),
        '[{"a": "x"}]': (False, False, None),
    }
    member = col("document.a")
    expressions = member.isNotNull(), is_non_object(member), string_value(member)
    rows = parse(spark, expected).select("text", *expressions).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_first_member_uses_source_order(spark):
    expected = {
        '{"p": {"z": "last \\"one\\"", "a": 1}}': ("z", 'last "one"'),
        '{"p": {"z": {"y": [1, true], "b": null}}}': ("z", '{"y":[1,true],"b":null}'),
        '{"q": {"p": {"x": 1}}, "p": {"": 12345678901234567890}}': (
            "",
            "12345678901234567890",
        ),
        '{"p": {"a.b": null}}': ("a.b", None),
        '{"p": {}}': None,
        "{}": None,
    }
    assert evaluate(spark, first_member(col("x"), "p"), list(expected)) == list(
        expected.values()
    )
