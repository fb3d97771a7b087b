"""Tests for parsing timestamps and numbers and normalizing names. All edge cases are synthetic."""

from datetime import datetime

import pytest

from hearthline.columns import normalize_split_name
from hearthline.functions import parsing
from hearthline.functions.sql import literal, quote_identifier
from hearthline.operators.distribution import create_small_df


def read(spark, parser, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", parser("text")).collect())


def test_parse_timestamp_accepts_only_valid_values_in_supported_formats(spark):
    expected = {
        "2025-03-09 02:30:15": datetime(2025, 3, 9, 2, 30, 15),
        "  2025.3.9 2:30 ": datetime(2025, 3, 9, 2, 30),
        "2024.02-29": datetime(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2025-13-01", "0000-00-00 00:00:00", "2025.4", "", None]
        ),
        **dict.fromkeys(
            ["2025-1-1 24:00", "2025-1-1 1:60", "2025-1-1 1:00:60", "2025-1-1 1:5"]
        ),
        **dict.fromkeys(
            ["2025-1-1T01:00", "2025-1-1 1:00:00.5", "2025-1-1\n", "\t2025-1-1"]
        ),
        **dict.fromkeys(["25-1-1", "2025-1-1  1:00", "2025/1/1", "２０２５-1-1"]),
    }
    assert read(spark, parsing.parse_timestamp, expected) == expected


def test_parse_double_accepts_only_finite_decimals(spark):
    expected = {"1.5": 1.5, " -2e3 ": -2000.0, "+.5": 0.5, "7.": 7.0, "1E-2": 0.01}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x1", "1 2", ".", "-", "", None]
    )
    assert read(spark, parsing.parse_double, expected) == expected


def test_parse_bigint_is_exact_over_full_range(spark):
    expected = {
        "12": 12,
        " +12.0 ": 12,
        "1.2e1": 12,
        "1200e-2": 12,
        "-3.00": -3,
        "0.0e5": 0,
    }
    expected |= {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "007": 7,
    }
    expected |= {"1e18": 10**18, "5." + "0" * 60: 5, "0e999999999": 0}
    expected |= dict.fromkeys(
        ["12.5", "0.4", "9223372036854775808", "1e19", "ERR", "", None]
    )
    expected |= dict.fromkeys(
        ["1.0000000000000000000001", "1e-999999999", "1e999999999"]
    )
    assert read(spark, parsing.parse_bigint, expected) == expected


def test_clean_name_is_consistent_between_spark_and_python(spark):
    expected = {
        "dryer temp. (1)": "dryer_temp_1",
        "A/b  c ": "A_b__c_",
        "교대 (조)": "교대_조",
    }
    assert read(spark, parsing.clean_name_expr, expected) == expected
    assert {name: parsing.clean_name(name) for name in expected} == expected


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    text = "it's a `back\\slash`.\n낙차"
    aliased_expr = f"{literal(text)} AS {quote_identifier(text)}"
    row = spark.range(1).selectExpr(aliased_expr, literal(0.1 + 0.2)).first()
    assert (row[text], row[1]) == (text, 0.1 + 0.2)


def test_split_names_ignore_case_but_not_spaces():
    assert [normalize_split_name(name) for name in ("Training", "VAL")] == [
        "train",
        "validation",
    ]
    with pytest.raises(ValueError, match="unknown split"):
        normalize_split_name("val ")
