"""Lenient casts and text expressions on small rows built here."""

import pytest
from pyspark.sql import functions as F

from chargeline.functions.cells import lenient_double, lenient_int

INT_CASES = [
    ("12", 12), (" 12 ", 12), ("\t12\n", 12), ("+5", 5), ("02134", 2134), ("12.7", 12), ("-12.7", -12),
    ("12.", 12), (".5", 0), ("-.5", 0), (".", 0), ("2147483647.9", 2147483647), ("1e2", None),
    ("1_000", None), ("0x10", None), ("", None), ("n/a", None), ("NaN", None), ("Infinity", None),
    ("1.5d", None), ("98101-1234", None), ("2147483648", None), (None, None), ("2021.0", 2021), ("-1", -1),
]

DOUBLE_CASES = [
    ("0", 0.0), (" 31900.00 ", 31900.0), ("1e5", 100000.0), ("-1", -1.0), (".5", 0.5), ("", None),
    ("n/a", None), ("1.5d", None), ("Infinity", float("inf")), ("-Infinity", float("-inf")), (".", None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame(INT_CASES, "t STRING, expected INT")
    got = df.select("t", "expected", lenient_int("t").alias("v")).collect()
    assert [(r.t, r.v) for r in got] == [(r.t, r.expected) for r in got]


def test_lenient_double(spark):
    df = spark.createDataFrame(DOUBLE_CASES, "t STRING, expected DOUBLE")
    got = df.select("t", "expected", lenient_double("t").alias("v")).collect()
    assert [(r.t, r.v) for r in got] == [(r.t, r.expected) for r in got]
    nan = spark.createDataFrame([("NaN",)], "t STRING").select(lenient_double("t").alias("v")).first().v
    assert nan != nan


def test_strict_cast_fails_on_unreadable_cell(spark):
    from chargeline.functions.cells import typed_cell
    ok = spark.createDataFrame([("12",), (None,)], "t STRING").select(typed_cell("t", "int", strict=True).alias("v"))
    assert [r.v for r in ok.collect()] == [12, None]
    bad = spark.createDataFrame([("n/a",)], "t STRING").select(typed_cell("t", "int", strict=True).alias("v"))
    with pytest.raises(Exception):
        bad.collect()


def test_columns_normalize(spark):
    from chargeline.operators.reshape import columns_normalize
    df = spark.createDataFrame([(1, 2)], "MAKE INT, AVG_RANGE INT")
    assert columns_normalize(df, {"AVG_RANGE": "Mean"}).columns == ["make", "mean"]
