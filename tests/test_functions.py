"""Unit tests for column expressions. All personal data is synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from coverlake.functions import measures, text
from tests.rows import apply, make_df


def reference_csv_split(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state != "quoted" and char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def test_rounded_quotient_avoids_double_rounding(spark):
    amounts = [
        Decimal(x)
        for x in ("0.01", "0.05", "7.00", "200.00", "200.01", "999999999999.99")
    ]
    pairs = [(a, b) for a, b in product(amounts, repeat=2) if a <= b]
    pairs.append((Decimal("49999999.99"), Decimal("999999999800.01")))
    quotient = measures.rounded_quotient(F.col("a"), F.col("b"), 6, 4)
    df = make_df(
        spark, "a decimal(14,2), b decimal(14,2)", [*pairs, (Decimal(0), Decimal(0))]
    )
    expected = [(a / b).quantize(Decimal("0.0001"), ROUND_HALF_UP) for a, b in pairs]
    assert [row[0] for row in df.select(quotient).collect()] == [*expected, None]


def test_severity_bucket_lower_bounds_are_inclusive(spark):
    amounts = ["4999.99", "5000", "20000", "50000", None]
    actual = apply(
        spark,
        lambda amount: measures.classify_severity(amount.cast("decimal(14,2)")),
        amounts,
    )
    assert actual == ["LOW", "MEDIUM", "HIGH", "CRITICAL", "CRITICAL"]
