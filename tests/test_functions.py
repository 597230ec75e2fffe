"""Tests that check column expressions against Python string operations and known examples."""

import csv
import re
import sys
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sales_margin.functions import codes, text
from tests.helpers import make_timestamp


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression and maps each input to its result."""

    def evaluate_expression(expr_fn, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        result = df.select("value", expr_fn(F.col("value"))).toArrow()
        return dict(zip(*(column.to_pylist() for column in result.columns)))

    return evaluate_expression


def test_whitespace_characters_match_python_isspace():
    whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == whitespace


def test_fold_matches_python_strip_and_lower(evaluate):
    base_strings = [
        "",
        "AB1",
        "A B",
        "ÄÖ",
        "İI",
        "ΟΔΟΣ",
        "\u212a",
        "\u200bX\u200b",
        "\x7f",
        "\U0001f697",
    ]
    paddings = ["", *text.WHITE_SPACE, "\t \u3000"]
    values = {
        value
        for base in base_strings
        for padding in paddings
        for value in (padding + base, base + padding)
    }
    assert evaluate(text.fold, values) == {
        value: value.strip().lower() for value in values
    }
    assert evaluate(text.is_padded, values) == {
        value: value != value.strip() for value in values
    }


def test_model_code_returns_first_match_or_original_text(evaluate):
    cases = {
        "K412-X": "K412",
        "K4125 Tour": "K412",
        "New KR207 replaces N268": "KR207",
        "MY2024 K412": "MY202",
        "ABC AB12 xQ1234": "Q123",
        "k412": "k412",
        "Ｋ４１２": "Ｋ４１２",
        " Coachbuilt ": " Coachbuilt ",
        "A" * 1_000_000 + " N268": "N268",
        "": "",
        None: None,
    }
    assert evaluate(codes.model_code, cases) == cases


def test_model_code_extraction_and_removal_match_python_regex(evaluate):
    pattern = re.compile(codes.MODEL_CODE_PATTERN)
    values = ["".join(chars) for chars in product("A1 ", repeat=9)]
    expected_codes = {value: [*pattern.findall(value), None][0] for value in values}
    expected_remainders = {value: pattern.sub("", value) for value in values}
    assert evaluate(codes.stated_model_code, values) == expected_codes
    assert evaluate(codes.without_model_codes, values) == expected_remainders


def test_vin_classification(evaluate):
    cases = {
        None: "missing",
        "unknown": "unknown",
        "": "empty",
        "tbd": "wrong_length",
        "1vaaaa0a0aa00000o": "bad_character",
        "1vaaaa0a0aa00000\U0001f697": "bad_character",
        "0" * 17: "filler",
        "1vaaaa0a0aa000001": "well_formed",
    }
    assert evaluate(codes.vin_class, cases) == cases
