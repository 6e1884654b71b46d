"""Column rules on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keelson.functions import cleanse as C
from keelson.operators.conform import ColumnSpec, conform, strict_violations


def one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_trims_spaces_only(spark):
    assert one(spark, [" a b ", "\ta\t", "  ", "", None, "x "], C.clean) == ["a b", "\ta\t", None, None, None, "x "]


def test_bounded_and_fixed_char(spark):
    assert one(spark, ["P" * 60, " abc "], lambda c: C.bounded(c, 50)) == ["P" * 50, "abc"]
    assert one(spark, ["EURO", "GB", " usd", "US$", "  ", None], lambda c: C.fixed_char(c, 3)) == \
        ["EUR", "GB ", "usd", "US$", None, None]


def test_strict_dates(spark):
    ok = ["2019-04-10 13:14:15", "2019-04-10T23:30:00-07:00", "4/10/2019", "04/10/2019", "20190410", "2019-04-10"]
    assert one(spark, ok, lambda c: C.strict_date(c).value) == [dt.date(2019, 4, 10)] * len(ok)
    bad = ["2019-02-30", "2019-04-10 junk", "TBD", "2024-11-31", "13/1/2019"]
    assert one(spark, bad, lambda c: C.strict_date(c).bad) == [True] * len(bad)
    assert one(spark, [None, "  "], lambda c: C.strict_date(c).bad) == [False, False]


def test_yes_no_flags(spark):
    vals = ["Yes", " true ", "No", "FALSE", "Y", "1", "N/A", "", None, "Yes "]
    assert one(spark, vals, C.yes_no_flag) == [1, 1, 0, 0, None, None, None, None, None, None]


def test_strict_integers(spark):
    assert one(spark, [" 7 ", "-3", "+5"], lambda c: C.strict_integer(c, "smallint").value) == [7, -3, 5]
    assert one(spark, ["1.5", "Yes", "40000"], lambda c: C.strict_integer(c, "smallint").bad) == [True, True, True]
    assert one(spark, ["40000"], lambda c: C.strict_integer(c, "int").value) == [40000]


def test_strict_decimals_round_half_away_from_zero(spark):
    got = one(spark, ["1.23455", "-1.23445", "5000", "85000.5"], lambda c: C.strict_decimal(c).value)
    assert got == [Decimal("1.2346"), Decimal("-1.2345"), Decimal("5000.0000"), Decimal("85000.5000")]
    bad = ["1,000", "$5", "1e3", "85,000.00", "1234567890123456"]
    assert one(spark, bad, lambda c: C.strict_decimal(c).bad) == [True] * len(bad)


def test_lenient_money(spark):
    vals = ["$1,234.50", "-$12.5", "€7", "N/A", "100.00 USD", "1e3", "922337203685478", "", None, "£-3"]
    assert one(spark, vals, C.lenient_money) == [
        Decimal("1234.5000"), Decimal("-12.5000"), Decimal("7.0000"), None, None, None, None, None, None,
        Decimal("-3.0000"),
    ]


def test_employee_ids(spark):
    vals = ["Some Name (123456)", "123456", "No Id", "Bare Name", "", None, "Name (007)"]
    assert one(spark, vals, C.employee_id) == ["123456", "123456", None, None, None, None, "007"]


def test_conform_fails_on_bad_strict_value(spark):
    df = spark.createDataFrame([("2019-04-10",), ("2019-02-30",)], "d string")
    typed = conform(df, [ColumnSpec("D", "d", "date")])
    with pytest.raises(PySparkException, match="2019-02-30"):
        typed.collect()


def test_strict_violations_lists_each_bad_value(spark):
    df = spark.createDataFrame([("1", "2019-02-30", "x"), ("2", "2019-04-10", "7")], "id string, d string, n string")
    specs = [ColumnSpec("D", "d", "date"), ColumnSpec("N", "n", "strict_int", "int", "int")]
    got = sorted(tuple(r) for r in strict_violations(df, specs, ["id"]).collect())
    assert got == [("1", "d", "2019-02-30", "date"), ("1", "n", "x", "int")]


def test_dataframe_level_rules(spark):
    from keelson.operators.conform import (bounded_string, fixed_char_columns, fold_keys, non_blank_filter,
                                           null_defaults, trim_blank_null)

    df = spark.createDataFrame([(" ab ", "EURO", None), ("  ", "GB", "x"), (None, None, "y ")], "a string, c string, n string")
    assert [r.a for r in trim_blank_null(df, ["a"]).collect()] == ["ab", None, None]
    assert [r.a for r in bounded_string(df, {"a": 1}).collect()] == ["a", None, None]
    assert [r.c for r in fixed_char_columns(df, ["c"], 3).collect()] == ["EUR", "GB ", None]
    assert [r.n for r in null_defaults(df, {"n": "text"}).collect()] == ["", "x", "y "]
    assert [r.n_KEY for r in fold_keys(df, ["n"]).collect()] == [None, "X", "Y"]
    assert non_blank_filter(df, "a").count() == 1


def test_a_line_end_after_a_value_is_not_part_of_it(spark):
    assert one(spark, ["7\n"], lambda c: C.strict_integer(c, "int").bad) == [True]
    assert one(spark, ["2019-04-10\n"], lambda c: C.strict_date(c).bad) == [True]
    assert one(spark, ["1.5\n"], lambda c: C.strict_decimal(c).bad) == [True]
    assert one(spark, ["$1.5\n"], C.lenient_money) == [None]
    assert one(spark, ["7\n", "Name (7)\n"], C.employee_id) == [None, None]
