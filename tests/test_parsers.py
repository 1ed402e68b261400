"""Strict and lenient parsers on odd text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadlake.functions import leading_date, lenient_decimal, lenient_timestamp, strict_decimal, strict_timestamp, utc_date

UTC = dt.timezone.utc


def _one(spark, fn, text):
    return spark.createDataFrame([(text,)], "s string").select(fn(F.col("s")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-01-05T06:03:06Z", dt.datetime(2025, 1, 5, 6, 3, 6)),
        ("2025-02-30T06:03:06Z", None),
        ("2025-01-05 06:03:06", None),
        (" 2025-01-05T06:03:06Z", None),
        ("2025-01-05T06:03:06.123Z", None),
        ("2025-01-05T24:00:00Z", None),
    ],
)
def test_strict_timestamp(spark, text, expected):
    assert _one(spark, strict_timestamp, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-01-05T06:03:06Z", dt.datetime(2025, 1, 5, 6, 3, 6)),
        (" 2025-01-05 06:03:06 ", dt.datetime(2025, 1, 5, 6, 3, 6)),
        ("2025-01-05T06:03:06.469Z", dt.datetime(2025, 1, 5, 6, 3, 6, 469000)),
        ("2025-01-06T01:30:22+07:00", dt.datetime(2025, 1, 5, 18, 30, 22)),
        ("2025-01-05T06:03", dt.datetime(2025, 1, 5, 6, 3)),
        ("2025-01-05", dt.datetime(2025, 1, 5)),
        ("08/03/2025 04:42", None),
        ("not-a-time", None),
        ("2025-02-29T00:00:00Z", None),
        ("\t2025-01-05T06:03:06Z", None),
        ("2025-01-05+07:00", dt.datetime(2025, 1, 4, 17, 0)),
        ("2025-01-05Z", dt.datetime(2025, 1, 5)),
        ("2025-01-05T06:03Z", dt.datetime(2025, 1, 5, 6, 3)),
        ("2025-01-05 06:03-02:30", dt.datetime(2025, 1, 5, 8, 33)),
        ("2025-01-05T06:03:06.1+07:00", dt.datetime(2025, 1, 4, 23, 3, 6, 100000)),
        ("2025-01-05T06:03:06.1234567Z", dt.datetime(2025, 1, 5, 6, 3, 6, 123456)),
        ("2025-01-05T06:03:06+19:00", None),
        ("2025-01-05T6:03:06Z", None),
    ],
)
def test_lenient_timestamp(spark, text, expected):
    assert _one(spark, lenient_timestamp, text) == expected


@pytest.mark.parametrize(
    "text, strict, lenient",
    [
        ("12.50", 12.5, 12.5),
        ("1e3", 1000.0, 1000.0),
        ("-20.00", -20.0, -20.0),
        ("+5", None, 5.0),
        (" 7 ", None, 7.0),
        ("1,250.00", None, None),
        ("85 USD", None, None),
        ("n/a", None, None),
        ("--", None, None),
        ("NaN", None, None),
        ("Infinity", None, None),
    ],
)
def test_decimals(spark, text, strict, lenient):
    assert _one(spark, strict_decimal, text) == strict
    assert _one(spark, lenient_decimal, text) == lenient


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-01-05", dt.date(2025, 1, 5)),
        ("2025-01-05T23:10:00+07:00", dt.date(2025, 1, 5)),
        ("2025-01-05 08:00", dt.date(2025, 1, 5)),
        ("2025/01/05", None),
        ("2025-01-05x", None),
        ("2025-13-01", None),
    ],
)
def test_leading_date(spark, text, expected):
    assert _one(spark, leading_date, text) == expected


def test_utc_date_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        df = spark.createDataFrame([("2025-01-05T23:30:00Z",)], "s string")
        got = df.select(utc_date(strict_timestamp(F.col("s"))).alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.date(2025, 1, 5)
