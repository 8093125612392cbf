"""Strict date parsing and raw CSV text length on made-up edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labelscope.functions.dates import days_between, parse_post_date
from labelscope.functions.text import code_point_length, raw_csv_length

CASES = [
    ("01/02/2020 12:00:00", dt.datetime(2020, 1, 2, 12, 0, 0)),
    ("2020-01-01", dt.datetime(2020, 1, 1)),
    ("02/30/2011 10:00:00", None),
    ("2011-13-02", None),
    (" 2011-02-03", None),
    ("2011-02-03 UTC", None),
    ("n/a", None),
    ("2020-01-01\n", None),
    ("01/02/2020 12:00:00\n", None),
    ("1/2/2020 12:00:00", None),
    ("01/02/2020 24:00:00", None),
    (None, None),
]


def test_strict_dates(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
    got = [r.t for r in df.select(parse_post_date("s").alias("t")).collect()]
    assert got == [e for _, e in CASES]


def test_signed_fractional_days(spark):
    df = spark.createDataFrame([("01/05/2020 06:00:00", "01/05/2020 12:00:00")], "a string, b string")
    r = df.select(days_between(parse_post_date("a"), parse_post_date("b")).alias("d")).first()
    assert r.d == pytest.approx(-0.25)


@pytest.mark.parametrize(
    "text,raw,decoded",
    [
        ("plain", 5, 5),
        ("p,q", 5, 3),
        ('x "y"\nz', 10, 7),
        ("a\r\nb", 4, 4),
        ("\U0001f600", 2, 1),
        ("", 0, 0),
    ],
)
def test_raw_and_decoded_length(spark, text, raw, decoded):
    df = spark.createDataFrame([(text,)], "s string")
    r = df.select(raw_csv_length("s").alias("raw"), code_point_length("s").alias("dec")).first()
    assert (r.raw, r.dec) == (raw, decoded)
    assert df.select(F.length("s")).first()[0] == decoded
