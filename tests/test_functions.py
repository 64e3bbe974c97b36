"""Column functions: stripping, placeholder words, lenient parsing, rounding, time arithmetic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.functions.calendar import lag_days, utc_date, utc_hour_start
from salesmart.functions.money import exact_sum, round_half_even
from salesmart.functions.parse import lenient_date, lenient_double
from salesmart.functions.text import normalize_text, strip_text


def values(spark, expr, inputs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"v {dtype}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_strip_and_placeholders(spark):
    raw = ["  Acme \t", " Key Account　", "\x1cX\x1f", "a  b", "NULL", " n/a ", "", "Null", None]
    assert values(spark, strip_text, raw) == ["Acme", "Key Account", "X", "a  b", "NULL", "n/a", "", "Null", None]
    assert values(spark, normalize_text, raw) == ["Acme", "Key Account", "X", "a  b", None, None, None, "Null", None]
    assert values(spark, lambda c: strip_text(F.col(c)), raw) == values(spark, strip_text, raw)


def test_lenient_numbers(spark):
    raw = ["1e2", ".05", "+4", " 7 ", "5.", "inf", "1,5", "1d", "0%", "3 pcs", "nan", "EUR 12.00", "-1.00", None]
    expected = [100.0, 0.05, 4.0, 7.0, 5.0, None, None, None, None, None, None, None, -1.0, None]
    assert values(spark, lenient_double, raw) == expected


def test_lenient_dates(spark):
    raw = ["2023-01-05", "2023-1-5", "2023-02-30", "2024-02-29", "24.01.2023", "00000000", "0000-01-01", "2024-13-01", "soon", None]
    expected = [
        dt.date(2023, 1, 5),
        dt.date(2023, 1, 5),
        None,
        dt.date(2024, 2, 29),
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert values(spark, lenient_date, raw) == expected


def test_cost_rounding_halves_to_even_on_the_double(spark):
    prices = [35.25, 36.75, 100.0, 0.0]
    rounded = values(spark, lambda c: round_half_even(F.col(c) * F.lit(0.58), 2), prices, "double")
    assert rounded == [20.44, 21.32, 58.0, 0.0]


def test_exact_sum_is_order_independent(spark):
    data = [(0.1,), (0.2,), (0.3,), (1e15,), (-1e15,), (None,)]
    forward = spark.createDataFrame(data, "x double").agg(exact_sum("x")).first()[0]
    backward = spark.createDataFrame(list(reversed(data)), "x double").repartition(3).agg(exact_sum("x")).first()[0]
    assert forward == backward == pytest.approx(0.6, abs=1e-12)
    assert spark.createDataFrame([], "x double").agg(exact_sum("x")).first()[0] == 0.0


def test_time_arithmetic_is_utc(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, dt.date(2024, 2, 25))], "ts timestamp, d date")
    row = df.select(utc_date("ts"), utc_hour_start("ts").cast("string"), lag_days("d", "ts")).first()
    assert row[0] == dt.date(2024, 3, 1)
    assert row[2] == 5


def test_exact_sum_of_very_large_values_does_not_depend_on_partitions(spark):
    data = [(1e22,), (0.25,), (3e21,), (0.5,), (-1e22,)] * 3
    totals = {spark.createDataFrame(data, "x double").repartition(n).agg(exact_sum("x")).first()[0] for n in (1, 2, 7)}
    assert totals == {9e21}
