"""Marts kept up to date by month equal marts built from the whole of Gold."""

from __future__ import annotations

import datetime as dt
import os

from quotelake.plans.gold_build import build_gold, refresh_gold_days
from quotelake.plans.marts_build import MARTS, build_marts, refresh_marts
from quotelake.plans.silver_load import load_files
from quotelake.sources.bronze import BronzeFolder
from quotelake.sources.lake import Lake
from tests.test_state import write_bronze


def _marts(lake):
    return {name: [tuple(r) for r in lake.read_mart(name).collect()] for name in MARTS}


def test_refresh_equals_a_full_build_and_reads_only_touched_months(spark, tmp_path):
    lake, bronze = Lake(spark, str(tmp_path)), BronzeFolder(spark, str(tmp_path))
    write_bronze(str(tmp_path), "a.json", [("A", "2024-01-02", "4.0", "1"), ("A", "2024-02-01", "8.0", "2"), ("B", "2024-03-01", "5.0", "3")])
    load_files(spark, bronze, lake, dt.datetime(2024, 4, 1))
    build_marts(lake, build_gold(lake))
    january = {f for f in os.listdir(f"{tmp_path}/metadata/mart_parts/month=2024-01")}

    # A corrected quote, an earlier first day, and a new symbol.
    write_bronze(str(tmp_path), "b.json", [("A", "2024-02-01", "6.0", "5"), ("B", "2023-12-29", "2.0", "1"), ("C", "2024-02-05", "1.0", "0")])
    report = load_files(spark, bronze, lake, dt.datetime(2024, 4, 2))
    refresh_gold_days(lake, report.touched_dates)
    touched = refresh_marts(lake, report.incoming)
    assert sorted(tuple(r) for r in touched.collect()) == [
        ("A", 5.0, 6.0, 4.0, 6.0, 50.0), ("B", 3.5, 4.0, 2.0, 5.0, 150.0), ("C", 1.0, 0.0, 1.0, 1.0, 0.0)
    ]
    refreshed = _marts(lake)
    assert {f for f in os.listdir(f"{tmp_path}/metadata/mart_parts/month=2024-01")} == january
    build_marts(lake, build_gold(lake))
    assert refreshed == _marts(lake)


def test_marts_of_many_files_keep_their_order(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    rows = spark.range(5000).selectExpr("id", "hash(id) as h").repartition(16)
    lake.write_mart("ordered", rows.orderBy("h", "id"))
    lake.write_mart("spread", rows.repartitionByRange(7, "h").sortWithinPartitions("h", "id"))
    assert len([f for f in os.listdir(lake.mart_path("spread")) if f.endswith(".parquet")]) == 7
    for name in ("ordered", "spread"):
        got = [(r.h, r.id) for r in lake.read_mart(name).collect()]
        assert got == sorted(got) and len(got) == 5000
