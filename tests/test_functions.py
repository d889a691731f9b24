"""Hand-computed cases for the shared expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import shift_months, shift_years
from orderlens.functions.numeric import div_round, half_up, mean_round


@pytest.mark.parametrize(
    "num,den,scale,factor,want",
    [
        ("1", "8", 2, 1, "0.13"),  # 0.125 rounds away from zero
        ("-1", "8", 2, 1, "-0.13"),
        ("1", "-8", 2, 1, "-0.13"),
        ("0.12499996", "1", 2, 1, "0.12"),  # no double rounding through 6 places
        ("1", "3", 4, 100, "33.3333"),
        ("2", "3", 2, 100, "66.67"),
        ("0", "5", 2, 1, "0.00"),
        ("5", "0", 2, 1, None),
    ],
)
def test_div_round(spark, num, den, scale, factor, want):
    df = spark.createDataFrame([(Decimal(num), Decimal(den))], "n decimal(20,8), d decimal(20,8)")
    got = df.select(div_round(F.col("n"), F.col("d"), scale, factor=factor).alias("r")).first()["r"]
    assert got == (None if want is None else Decimal(want))


def test_mean_and_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.0050"),), (Decimal("2.0000"),), (None,)], "x decimal(19,4)")
    row = df.agg(mean_round("x", 4).alias("m"), half_up(F.sum("x"), 2).alias("s")).first()
    assert row["m"] == Decimal("1.5025") and row["s"] == Decimal("3.01")


def test_calendar_shifts_clamp_to_month_end(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 29, 10, 30),), (dt.datetime(2020, 5, 31, 0, 0),)], "t timestamp_ntz")
    rows = df.select(shift_years(F.col("t"), -1).alias("y"), shift_months(F.col("t"), -3).alias("m")).collect()
    assert rows[0]["y"] == dt.datetime(2019, 2, 28, 10, 30)
    assert rows[1]["m"] == dt.datetime(2020, 2, 29, 0, 0)
