"""Lenient and strict casts of raw text, and the calendar year of date text."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.casts import lenient_cast, lenient_decimal, strict_cast
from ordertide.functions.dates import date_text_year
from ordertide.operators.conform import conform, project_rename

# text, lenient INT, lenient DECIMAL(10,2)
CASES = [
    (" 12 ", 12, Decimal("12.00")),
    ("12.7", 12, Decimal("12.70")),
    ("-12.7", -12, Decimal("-12.70")),
    (".5", 0, Decimal("0.50")),
    ("-.5", 0, Decimal("-0.50")),
    ("1.005", 1, Decimal("1.01")),
    ("1e3", None, Decimal("1000.00")),
    ("1.2E+7", None, Decimal("12000000.00")),
    ("99999999.995", 99999999, None),
    ("2147483648", None, None),
    ("0310", 310, Decimal("310.00")),
    ("310.0", 310, Decimal("310.00")),
    ("+7", 7, Decimal("7.00")),
    ("12.", 12, Decimal("12.00")),
    (".", None, None),
    ("1,000", None, None),
    ("$5", None, None),
    ("abc", None, None),
    ("#VALUE!", None, None),
    ("-", None, None),
    ("", None, None),
    (None, None, None),
]


def test_lenient_casts(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select(
        "t", lenient_cast(F.col("t"), T.IntegerType()).alias("i"), lenient_cast(F.col("t"), T.DecimalType(10, 2)).alias("d")
    ).collect()
    assert [(r.t, r.i, r.d) for r in got] == CASES


def test_bigint_range_and_totals_precision(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), ("1.2E+7",)], "t string")
    got = df.select(lenient_cast(F.col("t"), T.LongType()).alias("l"), lenient_cast(F.col("t"), T.DecimalType(15, 2)).alias("d"))
    assert [tuple(r) for r in got.collect()] == [
        (9223372036854775807, None),
        (None, None),
        (None, Decimal("12000000.00")),
    ]


def test_strict_cast_fails_on_fraction_and_passes_clean_text(spark):
    clean = spark.createDataFrame([(" 12 ",), ("",), (None,)], "t string")
    assert [r[0] for r in clean.select(strict_cast(F.col("t"), T.IntegerType(), "units")).collect()] == [12, None, None]
    dirty = spark.createDataFrame([("2.9",)], "t string")
    with pytest.raises(Exception, match="unreadable units"):
        dirty.select(strict_cast(F.col("t"), T.IntegerType(), "units")).collect()


def test_conform_matches_headers_in_any_case_and_keeps_text(spark):
    # Made-up raw line: header case differs, text carries spaces and a decomposed accent.
    raw = spark.createDataFrame(
        [("7", " Café ", "Tea", "Online", "H", "not a date", "Asia", "", "2.9", "1.005", "1", "2.01", "2", "0.01", "note")],
        "UUID string, country string, ItemType string, SalesChannel string, OrderPriority string, OrderDate string, "
        "Region string, ShipDate string, UnitsSold string, UnitPrice string, UnitCost string, TotalRevenue string, "
        "TotalCost string, TotalProfit string, Comment string",
    )
    row = conform(raw).first()
    assert row.uuid == 7 and row.country == " Café " and row.ship_date is None
    assert row.units_sold == 2 and row.unit_price == Decimal("1.01") and row.order_date == "not a date"
    assert project_rename(raw).columns[:2] == ["uuid", "country"]


def test_missing_column_is_an_analysis_error(spark):
    raw = spark.createDataFrame([("1",)], "uuid string")
    with pytest.raises(Exception):
        conform(raw).collect()


@pytest.mark.parametrize(
    "text,year",
    [
        ("1/5/2020", 2020), ("01/05/2020", 2020), ("12/31/2016", 2016), ("2/29/2020", 2020), ("2/29/2021", None),
        ("2/29/1900", None), ("2/29/2000", 2000), ("13/1/2020", None), ("25/12/2020", None), ("4/31/2020", None),
        ("2020-02-29", 2020), ("2020-13-01", None), ("2020-1-05", None), (" 1/5/2020", None), ("1/5/20", None),
        ("1/2/2020\n", None), ("2020-02-29\n", None), ("not a date", None), ("", None), (None, None),
    ],
)
def test_date_text_year(spark, text, year):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(date_text_year(F.col("t"))).first()[0] == year


@pytest.mark.parametrize(
    "text,value",
    [
        ("1e-2147483647", "0.00"), ("0e999999999", "0.00"), ("-0.0E+99999999999", "0.00"), ("9e2147483648", None), ("1e0000000001", "10.00"),
        ("5e-99999999999999", "0.00"), ("1e9999", None), ("123e-2", "1.23"),
    ],
)
def test_extreme_exponents_never_fail(spark, text, value):
    found = spark.createDataFrame([(text,)], "t string").select(lenient_decimal(F.col("t"), T.DecimalType(10, 2))).first()[0]
    assert found == (None if value is None else Decimal(value))
