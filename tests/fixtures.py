"""Small hand-built inputs shared by the unit and state tests. All values are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from quotelake.schemas import BRONZE_RECORD_SCHEMA

# Two Bronze files with every kind of defect: an exact repeat, a zero price, null symbol and date,
# unparseable and NaN prices, a negative volume, a correction, and an invalid correction.
# Columns: file, symbol, date, close, volume.
TWO_FILES = [
    ("a", "AAA", "2024-01-02", "10.0000", "100"),
    ("a", "AAA", "2024-01-02", "10.0000", "100"),
    ("a", "AAA", "2024-01-03", "11.0000", "0"),
    ("a", "BBB", "2024-01-02", "20.0000", "200"),
    ("a", "BBB", "2024-01-03", "0.0000", "50"),
    ("a", None, "2024-01-03", "5.0000", "50"),
    ("a", "CCC", None, "5.0000", "50"),
    ("a", "CCC", "2024-01-02", "n/a", "50"),
    ("a", "CCC", "2024-01-03", "NaN", "50"),
    ("a", "CCC", "2024-01-04", "5.0000", "-1"),
    ("b", "AAA", "2024-01-03", "12.0000", "300"),
    ("b", "AAA", "2024-01-04", "14.0000", "200"),
    ("b", "BBB", "2024-01-02", "-1.0000", "10"),
    ("b", "BBB", "2024-01-04", "15.0000", "400"),
    ("b", "DDD", "2024-01-04", "7.0000", "0"),
]


def file_name(short: str) -> str:
    return f"01-bronze/quotes_2024010{'5' if short == 'a' else '6'}_{short}.json"


def two_file_records(spark, only=None):
    rows = [
        (file_name(f), "1.0", "2.0", "0.5", close, vol, sym, day)
        for f, sym, day, close, vol in TWO_FILES
        if only is None or f in only
    ]
    return spark.createDataFrame(rows, BRONZE_RECORD_SCHEMA)


def two_file_listing(spark, only=None):
    files = [f for f in ("a", "b") if only is None or f in only]
    rows = [(file_name(f), datetime(2024, 1, 5 + i, 22), 100) for i, f in enumerate(files)]
    return spark.createDataFrame(rows, "source_file string, landed_at timestamp, size_bytes bigint")
