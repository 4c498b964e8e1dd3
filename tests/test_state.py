"""Load state across runs: reruns, run order, crashes, empty and malformed files, Gold day survival."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from quotelake.operators.files import EmptyListingError
from quotelake.plans.gold_build import build_gold, read_gold_range
from quotelake.plans.silver_load import MalformedDatesError, backfill_silver, load_files
from quotelake.schemas import API_FIELDS, SchemaError
from quotelake.sources.bronze import BronzeFolder
from quotelake.sources.lake import Lake
from tests.fixtures import TWO_FILES


def _record(symbol, day, close, volume):
    values = dict(zip(API_FIELDS, ("1.0", "2.0", "0.5", close, volume)))
    return {**values, "symbol": symbol, "date": day}


def write_bronze(root, name, rows=None, text=None):
    """Writes one raw JSON Bronze file (JSON Lines) under ``root/01-bronze``."""
    path = os.path.join(root, "01-bronze", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        if text is not None:
            f.write(text)
        else:
            f.write("\n".join(json.dumps(_record(*r)) for r in rows))
    return path


def fixture_rows(short):
    return [(s, d, c, v) for f, s, d, c, v in TWO_FILES if f == short]


def new_lake(spark):
    root = tempfile.mkdtemp(prefix="quotelake-state-")
    return root, Lake(spark, root), BronzeFolder(spark, root)


def silver_values(lake):
    return {(r.symbol, r.date.isoformat()): (r.price, r.volume) for r in lake.read_silver().collect()}


def ledger_names(lake):
    return sorted(r.source_file for r in lake.read_ledger().collect())


def test_no_bronze_files_fails(spark):
    _, lake, bronze = new_lake(spark)
    with pytest.raises(EmptyListingError):
        load_files(spark, bronze, lake, dt.datetime(2024, 2, 1))
    assert lake.current_silver() == (0, None)
    assert lake.read_table("run_audit").first()["error"].startswith("EmptyListingError")


def test_first_run_then_rerun_changes_nothing(spark):
    root, lake, bronze = new_lake(spark)
    write_bronze(root, "quotes_20240105_a.json", fixture_rows("a"))
    load_files(spark, bronze, lake, dt.datetime(2024, 2, 1))
    version, first = lake.current_silver()
    assert version == 1 and ledger_names(lake) == ["01-bronze/quotes_20240105_a.json"]
    again = load_files(spark, bronze, lake, dt.datetime(2024, 2, 2))
    assert again.counts["files_new"] == 0
    assert lake.current_silver() == (1, first)
    assert ledger_names(lake) == ["01-bronze/quotes_20240105_a.json"]


def test_files_together_equal_files_one_at_a_time(spark):
    root1, lake1, bronze1 = new_lake(spark)
    write_bronze(root1, "quotes_20240105_a.json", fixture_rows("a"))
    write_bronze(root1, "quotes_20240106_b.json", fixture_rows("b"))
    load_files(spark, bronze1, lake1, dt.datetime(2024, 2, 1))

    root2, lake2, bronze2 = new_lake(spark)
    write_bronze(root2, "quotes_20240105_a.json", fixture_rows("a"))
    load_files(spark, bronze2, lake2, dt.datetime(2024, 2, 1))
    write_bronze(root2, "quotes_20240106_b.json", fixture_rows("b"))
    load_files(spark, bronze2, lake2, dt.datetime(2024, 2, 2))
    assert silver_values(lake1) == silver_values(lake2)
    assert len(silver_values(lake1)) == 6


def test_a_later_run_wins_even_for_an_older_file(spark):
    root, lake, bronze = new_lake(spark)
    write_bronze(root, "quotes_20240106_b.json", fixture_rows("b"))
    load_files(spark, bronze, lake, dt.datetime(2024, 2, 1))
    write_bronze(root, "quotes_20240105_a.json", fixture_rows("a"))
    load_files(spark, bronze, lake, dt.datetime(2024, 2, 2))
    assert silver_values(lake)[("AAA", "2024-01-03")] == (11.0, 0)


class CrashBeforeCommit(Lake):
    """A lake whose first commit fails, as if the job died after writing its data."""

    crashed = False

    def commit(self, *args, **kwargs):
        if not self.crashed:
            self.crashed = True
            raise RuntimeError("lost the driver")
        return super().commit(*args, **kwargs)


def test_a_crashed_load_changes_neither_silver_nor_ledger_and_is_made_up_for(spark):
    root = tempfile.mkdtemp(prefix="quotelake-state-")
    write_bronze(root, "quotes_20240105_a.json", fixture_rows("a"))
    write_bronze(root, "quotes_20240106_b.json", fixture_rows("b"))
    lake = CrashBeforeCommit(spark, root)
    with pytest.raises(RuntimeError):
        load_files(spark, BronzeFolder(spark, root), lake, dt.datetime(2024, 2, 1))
    for reader in (lake, Lake(spark, root)):
        assert silver_values(reader) == {} and ledger_names(reader) == []
    load_files(spark, BronzeFolder(spark, root), lake, dt.datetime(2024, 2, 2))
    assert len(silver_values(lake)) == 6
    assert silver_values(lake) == silver_values(Lake(spark, root))
    assert len(ledger_names(lake)) == 2


def test_a_backfill_replaces_silver_and_ledger(spark):
    root, lake, bronze = new_lake(spark)
    gone = write_bronze(root, "quotes_20240105_a.json", [("GONE", "2024-01-02", "1.0", "1")])
    load_files(spark, bronze, lake, dt.datetime(2024, 2, 1))
    os.rename(gone, os.path.join(root, "taken-out.json"))
    write_bronze(root, "quotes_20240106_b.json", [("KEPT", "2024-01-02", "2.0", "1")])
    backfill_silver(spark, bronze, lake, dt.datetime(2024, 2, 2))
    assert silver_values(lake) == {("KEPT", "2024-01-02"): (2.0, 1)}
    assert ledger_names(lake) == ["01-bronze/quotes_20240106_b.json"]


def test_one_malformed_date_stops_a_strict_load(spark):
    root, lake, bronze = new_lake(spark)
    write_bronze(root, "quotes_20240105_a.json", [("A", "2024-01-02", "1.0", "1"), ("A", "", "1.0", "1"), ("A", None, "1.0", "1")])
    load_files(spark, bronze, lake, dt.datetime(2024, 2, 1), strict_dates=True)
    before = silver_values(lake), ledger_names(lake), lake.current_silver()
    write_bronze(root, "quotes_20240106_b.json", [("A", "2024-01-03", "5.0", "1"), ("A", "2024-02-30", "5.0", "1"), ("", " 2024-01-03", "x", "")])
    write_bronze(root, "quotes_20240107_c.json", [("A", "2024-01-04", "5.0", "1")])
    with pytest.raises(MalformedDatesError) as stopped:
        load_files(spark, bronze, lake, dt.datetime(2024, 2, 2), strict_dates=True)
    assert [tuple(r) for r in stopped.value.report.collect()] == [("01-bronze/quotes_20240106_b.json", 2)]
    assert (silver_values(lake), ledger_names(lake), lake.current_silver()) == before
    load_files(spark, bronze, lake, dt.datetime(2024, 2, 3))
    assert len(silver_values(lake)) == 3


def test_names_with_blanks_and_signs_are_counted_and_read(spark):
    root, lake, bronze = new_lake(spark)
    names = ["a b.json", "c+d%20[1].json", "é{x}.json"]
    for i, name in enumerate(names):
        write_bronze(root, name, [(f"S{i}", "2024-01-02", "1.0", "1")])
    load_files(spark, bronze, lake, dt.datetime(2024, 2, 1))
    assert ledger_names(lake) == sorted(f"01-bronze/{n}" for n in names)
    assert [r.valid_records for r in lake.read_table("file_quality").collect()] == [1, 1, 1]
    assert len(silver_values(lake)) == 3


def test_many_loads_merge_their_ledger_folders(spark, monkeypatch):
    monkeypatch.setattr("quotelake.sources.lake.MAX_LEDGER_FOLDERS", 2)
    _, lake, _ = new_lake(spark)
    for i in range(5):
        files = spark.createDataFrame([(f"f{i}",)], "source_file string")
        lake.commit(f"run{i}", ledger=lake.stage_ledger(files, f"run{i}", dt.datetime(2024, 2, 1)))
    assert sorted((r.source_file, r.run_id) for r in Lake(spark, lake.root).read_ledger().collect()) == [(f"f{i}", f"run{i}") for i in range(5)]


def test_gold_of_an_empty_silver_is_empty(spark):
    _, lake, _ = new_lake(spark)
    assert build_gold(lake).count() == 0


def test_replay_of_files_without_valid_records(spark):
    from quotelake.plans.silver_load import replay_landings

    root, lake, bronze = new_lake(spark)
    write_bronze(root, "quotes_20240105_a.json", [("A", "2024-01-02", "bad", "1")])
    assert len(replay_landings(spark, bronze, lake)) == 1
    assert silver_values(lake) == silver_values(Lake(spark, root)) == {} and len(ledger_names(lake)) == 1


def test_empty_file_is_ledgered(spark):
    root, lake, bronze = new_lake(spark)
    write_bronze(root, "quotes_20240105_a.json", fixture_rows("a"))
    write_bronze(root, "quotes_20240107_empty.json", text="[]")
    report = load_files(spark, bronze, lake, dt.datetime(2024, 2, 1))
    assert "01-bronze/quotes_20240107_empty.json" in ledger_names(lake)
    quality = {r.source_file: r.total_records for r in lake.read_table("file_quality").collect()}
    assert quality["01-bronze/quotes_20240107_empty.json"] == 0
    assert report.counts["rows_extracted"] == 10


def test_truncated_file_fails_and_changes_nothing(spark):
    root, lake, bronze = new_lake(spark)
    write_bronze(root, "quotes_20240105_a.json", fixture_rows("a"))
    load_files(spark, bronze, lake, dt.datetime(2024, 2, 1))
    before = lake.current_silver()
    # Made-up corrupt file for the test: a JSON record cut off in the middle.
    write_bronze(root, "quotes_20240106_bad.json", text='{"4. close": "1.0", "symbol": "ZZ')
    with pytest.raises(Exception):
        load_files(spark, bronze, lake, dt.datetime(2024, 2, 2))
    assert lake.current_silver() == before
    assert ledger_names(lake) == ["01-bronze/quotes_20240105_a.json"]


def test_gold_write_keeps_other_days(spark):
    root, lake, _ = new_lake(spark)
    rows = [("S", dt.date(2024, 1, d), 1.0 * d, 10, dt.datetime(2024, 2, 1)) for d in (2, 3, 4)]
    schema = "symbol string, date date, price double, volume bigint, processed_at timestamp"
    build_gold(lake, spark.createDataFrame(rows, schema))
    build_gold(lake, spark.createDataFrame([("S", dt.date(2024, 1, 3), 9.0, 10, dt.datetime(2024, 2, 2))], schema))
    gold = {r.date.day: r.avg_price for r in lake.read_gold().collect()}
    assert gold == {2: 2.0, 3: 9.0, 4: 4.0}
    assert [r.day for r in read_gold_range(lake, "2024-01-03", "2024-01-03").collect()] == [3]


def test_gold_range_prunes_day_partitions(spark):
    root, lake, _ = new_lake(spark)
    rows = [("S", dt.date(2024, 1, d), 1.0, 10, dt.datetime(2024, 2, 1)) for d in (2, 3, 4)]
    build_gold(lake, spark.createDataFrame(rows, "symbol string, date date, price double, volume bigint, processed_at timestamp"))
    plan = read_gold_range(lake, "2024-01-03", "2024-01-04")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "make_date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_silver_column_names_are_normalised_and_checked(spark):
    root, lake, _ = new_lake(spark)
    ok = spark.createDataFrame([("S", dt.date(2024, 1, 2), 1.0, 10, dt.datetime(2024, 2, 1))],
                               "SYMBOL string, date date, ` Price ` double, volume bigint, processed_at timestamp")
    assert build_gold(lake, ok).count() == 1
    missing = ok.drop("volume")
    with pytest.raises(SchemaError, match="volume"):
        build_gold(lake, missing)


def test_no_python_udfs_in_the_load_plan(spark):
    root, lake, bronze = new_lake(spark)
    write_bronze(root, "quotes_20240105_a.json", fixture_rows("a"))
    from quotelake.operators.quality import typed_quotes, with_validity
    from quotelake.operators.silver import upsert_silver

    typed = with_validity(typed_quotes(bronze.records())).where("valid")
    plan = upsert_silver(lake.read_silver(), typed.drop("valid"), dt.datetime(2024, 2, 1))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_replay_writes_each_days_snapshot_in_order(spark):
    from quotelake.plans.silver_load import replay_landings
    from quotelake.sources.bronze import BronzeTable
    from tests.fixtures import file_name, two_file_records

    # File b lands on the 6th and file a, holding older batch data, on the 8th: a's run comes later and wins.
    listing = spark.createDataFrame(
        [(file_name("b"), dt.datetime(2024, 1, 6, 22), 1), (file_name("a"), dt.datetime(2024, 1, 8, 22), 1)],
        "source_file string, landed_at timestamp, size_bytes bigint",
    )
    root = tempfile.mkdtemp(prefix="quotelake-state-")
    lake = Lake(spark, root)
    reports = replay_landings(spark, BronzeTable(two_file_records(spark), listing), lake)
    assert [r.run_id for r in reports] == ["run-20240106", "run-20240108"]
    log = {r.version: r.path for r in lake.silver_log().collect()}
    first = {(r.symbol, r.date.isoformat()): (r.price, r.processed_at) for r in spark.read.parquet(log[1]).collect()}
    assert first == {
        ("AAA", "2024-01-03"): (12.0, dt.datetime(2024, 1, 7)),
        ("AAA", "2024-01-04"): (14.0, dt.datetime(2024, 1, 7)),
        ("BBB", "2024-01-04"): (15.0, dt.datetime(2024, 1, 7)),
        ("DDD", "2024-01-04"): (7.0, dt.datetime(2024, 1, 7)),
    }
    final = silver_values(lake)
    assert final[("AAA", "2024-01-03")] == (11.0, 0)
    assert final[("AAA", "2024-01-04")] == (14.0, 200)
    assert len(final) == 6
    ledger = {r.source_file: r.run_id for r in lake.read_ledger().collect()}
    assert ledger == {file_name("b"): "run-20240106", file_name("a"): "run-20240108"}


def test_new_files_filter_reaches_the_scan(spark):
    from quotelake.sources.bronze import BronzeTable
    from tests.fixtures import file_name, two_file_listing, two_file_records

    root = tempfile.mkdtemp(prefix="quotelake-state-")
    two_file_records(spark).write.parquet(os.path.join(root, "records"))
    bronze = BronzeTable(spark.read.parquet(os.path.join(root, "records")), two_file_listing(spark))
    files = spark.createDataFrame([(file_name("a"),), (file_name("b"),)], "source_file string")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = bronze.records(files)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert f"GreaterThanOrEqual(source_file,{file_name('a')})" in pushed and f"LessThanOrEqual(source_file,{file_name('b')})" in pushed
    assert bronze.records(files).count() == 15


def test_a_load_rewrites_only_the_months_it_touches(spark):
    root, lake, bronze = new_lake(spark)
    write_bronze(root, "quotes_20240205_a.json", [("AAA", "2024-01-30", "10.0", "1"), ("AAA", "2024-02-01", "11.0", "1"),
                                                   ("BBB", "2024-03-04", "12.0", "1")])
    load_files(spark, bronze, lake, dt.datetime(2024, 3, 10))
    first = dict(lake._current_entry()["months"])
    assert sorted(first) == ["2024-01", "2024-02", "2024-03"]
    write_bronze(root, "quotes_20240306_b.json", [("AAA", "2024-02-01", "13.0", "2"), ("CCC", "2024-02-02", "1.5", "0")])
    load_files(spark, bronze, lake, dt.datetime(2024, 3, 11))
    second = dict(lake._current_entry()["months"])
    assert second["2024-01"] == first["2024-01"] and second["2024-03"] == first["2024-03"]
    assert second["2024-02"] != first["2024-02"]
    assert silver_values(lake) == {
        ("AAA", "2024-01-30"): (10.0, 1),
        ("AAA", "2024-02-01"): (13.0, 2),
        ("BBB", "2024-03-04"): (12.0, 1),
        ("CCC", "2024-02-02"): (1.5, 0),
    }


def test_pretty_printed_arrays_need_multi_line(spark):
    root = tempfile.mkdtemp(prefix="quotelake-state-")
    records = [_record(*r) for r in fixture_rows("b")]
    write_bronze(root, "quotes_20240106_b.json", text=json.dumps(records, indent=4))
    assert BronzeFolder(spark, root, multi_line=True).records().count() == 5


def test_union_batches_aligns_by_name(spark):
    from quotelake.operators.silver import union_batches

    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y",)], "s string")
    got = {(r.n, r.s) for r in union_batches(a, b).collect()}
    assert got == {(1, "x"), (None, "y")}


def test_replayed_rows_are_repeated_over_runs_after_their_last_shuffle(spark):
    from quotelake.plans.silver_load import rows_after_runs

    versions = spark.createDataFrame(
        [("A", 1, "m", 0, "old"), ("A", 1, "m", 0, "old"), ("A", 1, "m", 3, "new"), ("B", 1, "m", 2, "b"), ("C", 1, "n", 0, "c")],
        "symbol string, date int, month string, run int, winner string",
    )
    touched = spark.createDataFrame([("m", 1), ("m", 2), ("m", 3), ("m", 4)], "month string, run int")
    rows = rows_after_runs(versions, touched, 3)
    got = sorted((r.run, r.symbol, r.winner) for r in rows.collect())
    assert got == [(1, "A", "old"), (2, "A", "old"), (2, "B", "b"), (3, "A", "new"), (3, "B", "b"), (4, "A", "new"), (4, "B", "b")]
    above = rows._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
    assert not any(step in above for step in ("Repartition", "Window", "Join"))
