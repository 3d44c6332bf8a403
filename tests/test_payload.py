"""Test the parsing rules for payload values. The malformed JSON is synthetic test data."""

from __future__ import annotations

import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, isnotnull

from spendmart.functions.payload import PayloadReader, json_type, parse_payload
from spendmart.sources.literals import literal_table

few_large_examples = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)

PAYLOAD = PayloadReader("parsed", source="text")


def evaluate(spark, expression, payloads) -> list:
    df = literal_table(spark, [(text,) for text in payloads], "text string")
    parsed = df.withColumn("parsed", expr(parse_payload("text")))
    return [value for (value,) in parsed.select(expression).collect()]


def read_tokens(spark, reader, tokens, then=lambda value: value) -> dict:
    payloads = [f'{{"key": {token}}}' for token in tokens]
    return dict(zip(tokens, evaluate(spark, then(expr(reader("key"))), payloads)))


def test_only_valid_json_is_parsed(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": {"b": "}"}}', "null", "7", '"text"', "[1, 2]"]
    # Synthetic inputs, deliberately malformed.
    malformed = [
        *[
            "",
            " ",
            "{",
            '{"a": 1,}',
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 007}',
            '{"a": 1, "a": 1}',
        ],
        *[
            '{"a": 1} x',
            '{"a": 1}}',
            "{}{}",
            "{}, {}",
            "1 2",
            "1, 2",
            "null]",
            "1 }",
            None,
        ],
    ]
    is_parsed = evaluate(spark, isnotnull("parsed"), valid + malformed)
    assert is_parsed == [True] * len(valid) + [False] * len(malformed)


def test_money_parsing(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999989": "1.00",
        "-0.004": "0.00",
        '"3.5"': "3.50",
        "12": "12.00",
        "1.25e2": "125.00",
        "99999999.994": "99999999.99",
        '"1e0002"': "100.00",
        "1.004999999999999999e0": "1.00",
        "1.00" + "4" + "9" * 45: "1.00",
        f"0.{'0' * 200}1e202": "10.00",
        **dict.fromkeys(['"0e99"', "0e99", '"1e-1000"', '"1e-999999999"'], "0.00"),
    }
    invalid = [
        *[
            "99999999.995",
            "100000000",
            "1e400",
            '"1e999999999"',
            '"12,50"',
            '"$3.10"',
            '" 3"',
        ],
        *[
            '"3\\n"',
            '"\\"3\\""',
            '"٣"',
            '"NaN"',
            '""',
            "true",
            "null",
            "[1]",
            '{"value": 1}',
        ],
    ]
    expected = {token: Decimal(cost) for token, cost in valid.items()}
    expected |= dict.fromkeys(invalid)
    assert read_tokens(spark, PAYLOAD.money, list(expected)) == expected


def test_integer_parsing(spark):
    valid = {
        "7": 7,
        '"007"': 7,
        "-5": -5,
        "7.0": 7,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        str(2**63),
        f'"{2**63}"',
        "7.6",
        '"-5"',
        '"7.0"',
        '"7 "',
        '"x"',
        '""',
        "true",
    ]
    valid |= {
        "9.007199254740993e15": 9007199254740993,
        "0e99": 0,
        "-1200e-2": -12,
        "-0.0": 0,
    }
    invalid += [
        "7.0000000000000000001",
        f"7.{'0' * 60}1",
        "1e-400",
        "0.5",
        "1e19",
        '"1e3"',
    ]
    expected = valid | dict.fromkeys(invalid)
    assert read_tokens(spark, PAYLOAD.integer, list(expected)) == expected


def test_date_parsing(spark):
    suffixes = ["", " 23:59", " 00:00:00", "T23:30:00-08:00", "T00:00:00.123Z"]
    suffixes += ["T101500", "T10:15:00z", " 10:15:00 GMT", " 10:15 PM"]
    valid = {f'"2024-02-29{suffix}"': date(2024, 2, 29) for suffix in suffixes}
    invalid = [
        *[
            '"2025-02-29"',
            '"2024-2-9"',
            '"2024"',
            '"29/02/2024"',
            '" 2024-02-29"',
            '"0000-01-01"',
        ],
        *[
            '"2024-02-29T"',
            '"2024-02-29 noon"',
            '"2024-02-29\\n"',
            "20240229",
            "1709164800",
        ],
        *['"2024-02-29 25:00"', '"2024-02-29T10:61"'],
    ]
    expected = valid | dict.fromkeys(invalid)
    assert read_tokens(spark, PAYLOAD.date, list(expected)) == expected


def test_non_string_values_are_read_as_json_text(spark):
    expected = {
        "7": "7",
        '"007"': "007",
        "true": "true",
        "[1, 2]": "[1,2]",
        "null": None,
    }
    assert read_tokens(spark, PAYLOAD.text, list(expected)) == expected


def test_numbers_read_as_text_keep_full_precision(spark):
    long_id = "1" * 39
    nested = f'{{"a":["7 \\"8\\" \\\\",{long_id}3,1e400],"b 2":true}}'
    tokens = [f"{long_id}1", f"{long_id}2", "1.004999999999999999e0", nested]
    assert read_tokens(spark, PAYLOAD.text, tokens) == dict(zip(tokens, tokens))


def test_json_type_detection(spark):
    expected = {
        **dict.fromkeys(["1", "1.5", "1e3", str(2**70)], "number"),
        **{
            '"1"': "string",
            "false": "boolean",
            "null": "null",
            "{}": "object",
            "[]": "array",
        },
    }
    types = read_tokens(spark, PAYLOAD.value, list(expected), then=json_type)
    assert types == expected


@pytest.mark.parametrize("key", ["cost", "metrics.cost", "day's cost"])
def test_only_exact_top_level_key_matches(spark, key):
    documents = [
        {key: 1},
        {key.upper(): 2},
        {"metrics": {"cost": 3, key: 3}},
        [{key: 4}],
    ]
    texts = evaluate(spark, expr(PAYLOAD.text(key)), map(json.dumps, documents))
    assert texts == ["1", None, None, None]


@few_large_examples
@given(names=st.lists(st.text(), min_size=30), escaped=st.booleans())
def test_arbitrary_text_round_trips(spark, names, escaped):
    expected = {json.dumps(name, ensure_ascii=escaped): name for name in names}
    assert read_tokens(spark, PAYLOAD.text, list(expected)) == expected


@few_large_examples
@given(st.lists(st.decimals(-(10**9), 10**9, places=3), min_size=30))
def test_money_rounding_matches_python_decimal(spark, amounts):
    rounded = {
        str(amount): amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    }
    expected = {
        token: cost if abs(cost) < 10**8 else None for token, cost in rounded.items()
    }
    assert read_tokens(spark, PAYLOAD.money, list(expected)) == expected
