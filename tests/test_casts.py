"""Lenient integer parsing of delivered text."""

import pytest
from pyspark.sql import functions as F

from tarmac.functions.casts import lenient_int

CASES = [
    ("NA", None), ("", None), ("1e3", None), ("3000000000", None), ("-", None), ("1.2.3", None),
    ("12.7", 12), ("-12.7", -12), ("007", 7), (" 5 ", 5), ("+5", 5), ("5.", 5),
    (".5", 0), ("-.5", 0), (".", 0), ("-0.5", 0), ("\t5", None), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("12\n", None), ("12\r", None), ("1.5\n", None), ("2147483648", None), (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_lenient_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(lenient_int("v").alias("x")).first()["x"] == expected


def test_lenient_int_is_jvm_side(spark):
    df = spark.createDataFrame([("1",)], "v string").select(lenient_int(F.col("v")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
