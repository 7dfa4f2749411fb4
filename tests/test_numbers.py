import pytest
from pyspark.sql import functions as F

from regiostat.functions.numbers import parse_locale_number, round_half_even, with_locale_numbers

NBSP = "\u00a0"
CASES = [
    ("Rp 1.234.567", 1234567.0), (f"Rp{NBSP}1.234,50", 1234.5), ("1.234", 1234.0),
    ("-1.500", -1500.0), ("0.125", 125.0), ("12.5", 12.5), ("1.2345", 1.2345),
    ("1,234", 1.234), ("1,234.56", 1.23456), ("Rp. 1.000", 1000.0), ("Rp. 500", 500.0),
    ("1p2", 12.0), ("1e3", 1000.0), (None, 0.0), ("", 0.0), ("-", 0.0),
    ("1,234,567", 0.0), ("1.234.56", 0.0), ("45,5%", 0.0), ("RP 100", 0.0), ("Rp1.000,-", 0.0),
    ("(1.000)", 0.0), ("n/a", 0.0), ("±12", 0.0), ("nan", 0.0), ("inf", 0.0), ("1e999", 0.0),
    ("1_000", 0.0), ("1d", 0.0), (" 42 ", 42.0), ("\t7 ", 7.0), (".5", 0.5), ("5.", 5.0),
]


def test_parse_locale_number_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.v for r in df.select(parse_locale_number("t").alias("v")).collect()]
    assert got == [v for _, v in CASES]


def test_staged_parse_equals_single_expression(spark):
    df = spark.createDataFrame([(t, t) for t, _ in CASES], "a string, b string")
    out = with_locale_numbers(df, {"x": F.col("a"), "y": F.col("b")}).collect()
    assert [r.x for r in out] == [v for _, v in CASES]
    assert [r.y for r in out] == [v for _, v in CASES]


@pytest.mark.parametrize("value,places,expected", [(2.5, 0, 2.0), (3.5, 0, 4.0), (0.125, 2, 0.12),
                                                   (63.985, 2, 63.98), (1.0, 4, 1.0)])
def test_round_half_even(spark, value, places, expected):
    row = spark.range(1).select(round_half_even(F.lit(value), places).alias("r")).first()
    assert row.r == pytest.approx(expected)
