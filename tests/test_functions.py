from __future__ import annotations

import random
import sys
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from marginmill.functions.numbers import (
    difference,
    parse_decimal,
    compute_unit_price,
    price_times_sum,
)
from marginmill.functions.text import trim_whitespace
from marginmill.periods import Period
from marginmill.schemas import (
    AMOUNT_TYPE,
    MARGIN_TYPE,
    PRICE_TYPE,
    QUANTITY_TYPE,
    QUANTITY_SUM_TYPE,
)


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.fixture(autouse=True)
def wide_decimals():
    with localcontext(prec=80):
        yield


def test_trim_whitespace_follows_unicode_definition(spark):
    # Python also treats the four separator control characters as whitespace, but Unicode does not.
    whitespace = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace() and not 0x1C <= codepoint <= 0x1F
    ]
    non_whitespace = [
        "\x1c",
        "\N{ZERO WIDTH SPACE}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC COMMA}",
        "\x00",
    ]
    padded = [f"{char}{char}a{char}b{char}" for char in whitespace + non_whitespace]
    expected = [f"a{char}b" for char in whitespace] + padded[len(whitespace) :]
    assert evaluate(spark, trim_whitespace("text"), "text string", padded) == expected


def test_parse_decimal_accepts_only_in_range_numeric_literals(spark):
    valid_cases = {
        "12": "12",
        "\xa0-1.5\t": "-1.5",
        "+.5": "0.5",
        "7.": "7",
        "9.8E+01": "98",
        "1e-7": "0",
        "1e-10000": "0",
        "-1e-999999999": "0",
        "0.0e10000": "0",
        f"0E+{'9' * 400}": "0",
        f"0.{'0' * 9_999}25e10000": "2.5",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "99999999999999.9999994": "99999999999999.999999",
    }
    invalid_inputs = [
        None,
        "",
        "-",
        ".",
        "1,200",
        "$5",
        "NaN",
        "Infinity",
        "#DIV/0!",
        "1 2",
        "1e",
        "0x10",
        "1d",
        "1\n2",
    ]
    invalid_inputs += [
        "\N{FULLWIDTH DIGIT ONE}",
        "1e14",
        "99999999999999.9999995",
        "1e10000",
        "1e999999999",
    ]
    parsed = evaluate(
        spark,
        parse_decimal("cell", PRICE_TYPE),
        "cell string",
        [*valid_cases, *invalid_inputs],
    )
    assert parsed == [
        *map(Decimal, valid_cases.values()),
        *[None] * len(invalid_inputs),
    ]


def test_unit_price_is_rounded_only_once(spark):
    just_below_midpoint = (Decimal("5000"), Decimal("10000000000.001"))
    valid_pairs = [
        just_below_midpoint,
        (Decimal("0.0001"), Decimal(200)),
        (Decimal(2), Decimal(3)),
    ]
    invalid_pairs = [
        (Decimal(-4), Decimal(-2)),
        (Decimal(0), Decimal(2)),
        (Decimal(4), None),
        (Decimal("1e19"), Decimal(1)),
    ]
    prices = evaluate(
        spark,
        compute_unit_price("amount", "qty"),
        f"amount {AMOUNT_TYPE}, qty {QUANTITY_TYPE}",
        valid_pairs + invalid_pairs,
    )
    expected = [
        (amount / qty).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        for amount, qty in valid_pairs
    ]
    assert prices == expected + [None] * len(invalid_pairs)


def test_products_and_differences_preserve_nine_decimal_places(spark):
    pairs = [
        (Decimal("0.000001"), Decimal("-0.999")),
        (Decimal("1234.567891"), Decimal("9999999999999999999999.999")),
    ]
    products = evaluate(
        spark,
        price_times_sum("price", "qty"),
        f"price {PRICE_TYPE}, qty {QUANTITY_SUM_TYPE}",
        pairs,
    )
    assert products == [price * qty for price, qty in pairs]
    [diff] = evaluate(
        spark,
        difference("a", "b"),
        f"a {MARGIN_TYPE}, b {MARGIN_TYPE}",
        [(Decimal("1e27"), Decimal("1e-9"))],
    )
    assert diff == Decimal("1e27") - Decimal("1e-9")


def test_period_includes_entire_last_day(spark):
    timestamps = [
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
        None,
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "text string")
    in_period_df = df.withColumn("at", F.to_timestamp_ntz("text")).filter(
        Period.month(2024, 2).contains("at")
    )
    assert [row.text for row in in_period_df.collect()] == timestamps[1:3]


def test_month_ranges_can_span_years_or_be_open_ended():
    assert Period.months("2025-11", "2026-02") == Period(
        date(2025, 11, 1), date(2026, 2, 28)
    )
    assert Period.months(last="2025-12") == Period(None, date(2025, 12, 31))
