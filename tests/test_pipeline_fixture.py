"""The dirty two-file fixture through quality counts, Silver, Gold and the marts."""

from __future__ import annotations

import datetime as dt

import pytest

from quotelake.operators.gold import gold_rows
from quotelake.operators.quality import dedup_exact, file_quality_counts, quarantine_quotes, valid_quotes
from quotelake.operators.silver import choose_incoming
from quotelake.plans.gold_build import build_gold
from quotelake.plans.marts_build import build_marts
from quotelake.plans.silver_load import backfill_silver
from quotelake.session import work_folder
from quotelake.sources.bronze import BronzeTable
from quotelake.sources.lake import Lake
from tests.fixtures import file_name, two_file_listing, two_file_records

RUN_TS = dt.datetime(2024, 2, 1)


@pytest.fixture(scope="module")
def loaded(spark):
    lake = Lake(spark, work_folder(spark, "fixture"))
    bronze = BronzeTable(two_file_records(spark), two_file_listing(spark))
    backfill_silver(spark, bronze, lake, RUN_TS)
    build_gold(lake)
    metrics = build_marts(lake)
    return lake, metrics


def test_quality_counts_per_file(spark):
    got = {r[0]: tuple(r[1:]) for r in file_quality_counts(two_file_records(spark), two_file_listing(spark)).collect()}
    assert got == {file_name("a"): (10, 3, 7), file_name("b"): (5, 4, 1)}


def test_valid_and_quarantined_split_without_loss(spark):
    raw = two_file_records(spark)
    assert valid_quotes(raw).count() + quarantine_quotes(raw).count() == raw.count()
    assert dedup_exact(raw).count() == 7


def test_silver_keeps_the_newest_valid_value(loaded):
    lake, _ = loaded
    silver = {(r.symbol, r.date.isoformat()): (r.price, r.volume) for r in lake.read_silver().collect()}
    assert len(silver) == 6
    assert silver[("AAA", "2024-01-03")] == (12.0, 300)
    assert silver[("BBB", "2024-01-02")] == (20.0, 200)
    assert all(r.processed_at == RUN_TS for r in lake.read_silver().collect())


def test_gold_has_one_partition_per_day(loaded):
    lake, _ = loaded
    days = {(r.year, r.month, r.day) for r in lake.read_gold().select("year", "month", "day").distinct().collect()}
    assert days == {(2024, 1, 2), (2024, 1, 3), (2024, 1, 4)}


def test_rollup_is_a_real_aggregation(spark):
    rows = [("S", dt.date(2024, 1, 2), 1.0, 10, dt.datetime(2024, 1, 3)), ("S", dt.date(2024, 1, 2), 3.0, 30, dt.datetime(2024, 1, 4))]
    silver = spark.createDataFrame(rows, "symbol string, date date, price double, volume bigint, processed_at timestamp")
    r = gold_rows(silver).first()
    assert (r.avg_price, r.max_price, r.min_price, r.avg_volume) == (2.0, 3.0, 1.0, 20.0)
    assert r.last_pipeline_run == dt.datetime(2024, 1, 4)


def test_choose_incoming_prefers_greatest_file_then_price_then_volume(spark):
    rows = [("f1", "S", dt.date(2024, 1, 2), 9.0, 1), ("f2", "S", dt.date(2024, 1, 2), 1.0, 1), ("f2", "S", dt.date(2024, 1, 2), 1.0, 5)]
    df = spark.createDataFrame(rows, "source_file string, symbol string, date date, price double, volume bigint")
    r = choose_incoming(df).first()
    assert (r.source_file, r.price, r.volume) == ("f2", 1.0, 5)


def test_ohlcv_rounds_half_to_even_only_when_asked(spark):
    from quotelake.operators.silver import silver_ohlcv
    from quotelake.schemas import BRONZE_RECORD_SCHEMA

    rows = [("f", "252.6250", "253.8850", "251.1150", "252.1250", "100", "S", "2026-03-06")]
    raw = spark.createDataFrame(rows, BRONZE_RECORD_SCHEMA)
    plain = silver_ohlcv(raw).first()
    rounded = silver_ohlcv(raw, round_prices=2).first()
    assert (plain.open, plain.close) == (252.625, 252.125)
    assert (rounded.open, rounded.high, rounded.low, rounded.close) == (252.62, 253.88, 251.12, 252.12)
