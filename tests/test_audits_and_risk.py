"""Silver audits and risk figures against values worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from quotelake.operators.audits import reconcile_silver, removable_files, snapshot_history, stale_records
from quotelake.operators.risk import price_spikes, risk_metrics
from quotelake.schemas import BRONZE_RECORD_SCHEMA

DATA_FILES = "data_file string, run_id string, record_count long, size_bytes long, written_at timestamp, committed_at timestamp, replaced_at timestamp"
LEDGER = "source_file string, run_id string, recorded_at timestamp"
SILVER = "symbol string, date date, price double, volume long, processed_at timestamp"


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def data_files(spark):
    return spark.createDataFrame([
        ("a", "r1", 10, 1, at(1), at(1, 1), at(2, 1)),
        ("b", "r1", 5, 1, at(1), at(1, 1), None),
        ("c", "r2", 12, 1, at(2), at(2, 1), at(3, 1)),
        ("crashed", "r3", 99, 1, at(2, 5), None, None),
        ("d", "r3", 9, 1, at(3), at(3, 1), None),
        ("running", "r4", 99, 1, at(4), None, None),
    ], DATA_FILES)


def test_history_counts_the_files_in_use_at_each_commit(data_files):
    assert rows(snapshot_history(data_files)) == [
        ("r1", at(1, 1), 15, 15), ("r2", at(2, 1), 17, 2), ("r3", at(3, 1), 14, -3)
    ]


@pytest.mark.parametrize("keep,expired", [(1, ["a", "c"]), (2, ["a"]), (10, [])])
def test_only_files_without_a_kept_snapshot_are_removable(data_files, keep, expired):
    assert rows(removable_files(data_files, keep)) == sorted([(f, 1, "expired") for f in expired] + [("crashed", 1, "crashed")])


def test_nothing_is_removable_without_a_snapshot(data_files):
    assert rows(removable_files(data_files.where("committed_at is null"))) == []


def bronze(spark, *records):
    return spark.createDataFrame(
        [(f, None, None, None, price, volume, symbol, day) for f, symbol, day, price, volume in records], BRONZE_RECORD_SCHEMA
    )


def test_stale_records_come_from_files_rewritten_after_their_last_consumption(spark):
    listing = spark.createDataFrame([("new", at(5)), ("old", at(1)), ("again", at(5))], "source_file string, landed_at timestamp")
    ledger = spark.createDataFrame([("new", "r", at(2)), ("old", "r", at(2)), ("again", "r", at(2)), ("again", "s", at(6))], LEDGER)
    raw = bronze(
        spark, ("new", "A", "2024-01-01", "2", "5"), ("new", "A", "2024-01-01", "1", "9"), ("new", "B", "2024-01-01", "3", "3"),
        ("new", "C", "2024-01-01", "4", "4"), ("old", "D", "2024-01-01", "4", "4"), ("again", "D", "2024-01-01", "4", "4"),
    )
    silver = spark.createDataFrame([("A", date(2024, 1, 1), 1.0, 9, at(2)), ("B", date(2024, 1, 1), 3.0, 3, at(2))], SILVER)
    assert rows(stale_records(listing, ledger, raw, silver)) == [
        ("new", "A", date(2024, 1, 1), 2.0, 5, 1.0, 9, at(2)), ("new", "C", date(2024, 1, 1), 4.0, 4, None, None, None)
    ]


def test_reconciliation_lets_the_last_run_win_over_the_greater_file(spark):
    day = date(2024, 1, 1)
    ledger = spark.createDataFrame([("z", "r1", at(2)), ("a", "r2", at(3))], LEDGER)
    raw = bronze(
        spark, ("z", "A", "2024-01-01", "1", "1"), ("a", "A", "2024-01-01", "2", "2"), ("z", "B", "2024-01-01", "1", "1"),
        ("a", "B", "2024-01-01", "n/a", "2"), ("z", "C", "2024-01-01", "1", "1"), ("pending", "D", "2024-01-01", "1", "1"),
    )
    silver = spark.createDataFrame([("A", day, 1.0, 1, at(4)), ("B", day, 1.0, 1, at(4)), ("D", day, 1.0, 1, at(4))], SILVER)
    assert rows(reconcile_silver(ledger, raw, silver)) == [
        ("A", day, "different", 2.0, 2, "a", 1.0, 1),
        ("C", day, "missing", 1.0, 1, "z", None, None),
        ("D", day, "unexplained", None, None, None, 1.0, 1),
    ]


def prices(spark, **series):
    return spark.createDataFrame(
        [(s, date(2024, 1, d + 1), float(p), 1, at(1)) for s, values in series.items() for d, p in enumerate(values)], SILVER
    )


def test_spikes_are_judged_by_the_median_of_their_neighbours(spark):
    found = price_spikes(prices(spark, A=[11, 11, 30, 12, 13], B=[500], C=[1, 3]), reach=2)
    assert rows(found) == [
        ("A", date(2024, 1, 3), 30.0, 11.5), ("C", date(2024, 1, 1), 1.0, 3.0), ("C", date(2024, 1, 2), 3.0, 1.0)
    ]


def test_risk_figures(spark):
    found = {r["symbol"]: r for r in risk_metrics(prices(spark, A=[100, 110, 99], B=[100, 100, 100], C=[5, math.inf])).collect()}
    a, b, c = found["A"], found["B"], found["C"]
    # Returns of A are +10% and -10%, of the market half of that.
    assert (a["returns"], round(a["volatility"], 9), round(a["max_drawdown"], 9), round(a["beta"], 9)) == (2, 0.141421356, -0.1, 2.0)
    assert (b["returns"], b["volatility"], b["max_drawdown"], b["beta"]) == (2, 0.0, 0.0, 0.0)
    assert tuple(c)[1:] == (0, None, 0.0, None)
