"""Strict typing of raw text, date labels and the price-change formula."""

from __future__ import annotations

import datetime as dt
import math

from quotelake.functions import batch_label, parse_day, parse_price, parse_whole_number, partition_labels


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_price_accepts_numbers_exponents_and_infinity(spark):
    got = _one_column(spark, [" 12.3400", "1.2e2", "Infinity", "-0.5", ".5", "3.0\n"], parse_price)
    assert got[:4] == [12.34, 120.0, math.inf, -0.5]
    assert got[4:] == [0.5, 3.0]


def test_price_rejects_nan_commas_suffixes_and_blanks(spark):
    bad = ["NaN", "1,204.5000", "12.5d", "7f", "0x1p3", "", "n/a", "None", None, "1.0 x"]
    assert _one_column(spark, bad, parse_price) == [None] * len(bad)


def test_volume_is_a_whole_number_within_64_bits(spark):
    got = _one_column(spark, [" 900", "-0", "+5", "-1", "12.5", "1e3", "2,500", "7f", "NaN", "99999999999999999999", ""],
                      parse_whole_number)
    assert got == [900, 0, 5, -1, None, None, None, None, None, None, None]


def test_day_must_be_exactly_a_real_yyyy_mm_dd(spark):
    got = _one_column(spark, ["2024-03-05", "2024-02-30", "2024-13-01", "2024-3-5", " 2024-03-05", "20240305",
                              "2024-03-05T00:00:00Z", "05/03/2024", None], parse_day)
    assert got == [dt.date(2024, 3, 5)] + [None] * 8


def test_labels_pad_month_and_day(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),)], "d date")
    labels = partition_labels("d")
    row = df.select(labels["year"], labels["month"], labels["day"], batch_label("d")).first()
    assert tuple(row) == ("2024", "03", "05", "20240305")
