"""Streaming jobs: results must not depend on micro-batch splits or restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from quotelake.operators.quality import file_quality_counts
from quotelake.operators.responses import classify_responses, landing_rows
from quotelake.plans.landing import land_bronze, landed_records
from quotelake.plans.silver_load import load_files
from quotelake.schemas import RESPONSE_SCHEMA
from quotelake.sources.bronze import BronzeFolder, BronzeTable
from quotelake.sources.lake import Lake
from quotelake.streaming import jobs
from tests.conftest import assert_same_rows
from tests.fixtures import two_file_listing, two_file_records

RUN_TS = dt.datetime(2024, 2, 1)


def _split_records(spark, folder):
    """Writes the fixture as four Parquet files, one file's records split across two of them."""
    records = two_file_records(spark).coalesce(1)
    parts = [records.limit(4), records.subtract(records.limit(4)).where("source_file LIKE '%_a.json'"),
             records.where("source_file LIKE '%_b.json'").limit(2),
             records.where("source_file LIKE '%_b.json'").subtract(records.where("source_file LIKE '%_b.json'").limit(2))]
    for i, part in enumerate(parts):
        part.write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(len(parts))]


def test_silver_stream_equals_batch_load_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="quotelake-stream-")
    source = os.path.join(root, "incoming")
    os.makedirs(source)
    staged = _split_records(spark, tempfile.mkdtemp(prefix="quotelake-staged-"))
    lake = Lake(spark, os.path.join(root, "lake"))
    checkpoint = os.path.join(root, "checkpoint")
    # First start sees two files, one at a time; the restart sees the rest.
    for i, batch_files in enumerate((staged[:2], staged[2:])):
        for p in batch_files:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))
        stream = jobs.read_record_stream(spark, source, max_files_per_trigger=1)
        jobs.start_silver_stream(stream, lake, RUN_TS, "run-stream", checkpoint).awaitTermination()

    batch_lake = Lake(spark, tempfile.mkdtemp(prefix="quotelake-batch-"))
    load_files(spark, BronzeTable(two_file_records(spark), two_file_listing(spark)), batch_lake, RUN_TS)
    cols = ["symbol", "date", "price", "volume", "processed_at"]
    assert_same_rows(lake.read_silver().select(*cols).collect(), batch_lake.read_silver().select(*cols).collect())
    assert lake.read_ledger().count() == 2


def test_file_quality_stream_treats_files_whole(spark):
    root = tempfile.mkdtemp(prefix="quotelake-stream-")
    source = os.path.join(root, "incoming")
    os.makedirs(source)
    for p in _split_records(spark, tempfile.mkdtemp(prefix="quotelake-staged-")):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))
    sink, checkpoint = os.path.join(root, "sink"), os.path.join(root, "checkpoint")
    stream = jobs.read_record_stream(spark, source, max_files_per_trigger=1)
    jobs.start_file_quality_stream(stream, sink, checkpoint).awaitTermination()
    # A restart with nothing new must not count anything twice.
    jobs.start_file_quality_stream(jobs.read_record_stream(spark, source), sink, checkpoint).awaitTermination()
    got = jobs.file_quality_from_stream(spark, sink).collect()
    assert_same_rows(got, file_quality_counts(two_file_records(spark)).collect())


# Made-up API response bodies for the tests, one of each shape.
BODIES = [
    '{"Time Series (Daily)": {"2026-01-02": {"4. close": "1"}}}',
    '{"Time Series (Daily)": {}}',
    '{"Note": "x"}',
    "<html>",
    None,
    '{"Time Series (Daily)": {"2026-01-02": {"4. close": "1"}, "2026-01-02": {"4. close": "2"}}}',
]


def _responses(spark):
    rows = [(i, "S", dt.datetime(2026, 1, 2 + (i % 2), 22), 200, b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_classify_and_flatten_response_shapes(spark):
    got = {r.response_id: (r.status, r.records) for r in classify_responses(_responses(spark)).collect()}
    assert got == {0: ("ok", 1), 1: ("ok", 0), 2: ("no_series", 0), 3: ("error", 0), 4: ("error", 0), 5: ("ok", 1)}
    rows = landing_rows(_responses(spark)).collect()
    assert sorted((r.batch_date, r.close_text) for r in rows) == [("20260102", "1"), ("20260103", "2")]


def test_landing_stream_lands_each_response_once(spark):
    root = tempfile.mkdtemp(prefix="quotelake-stream-")
    source = os.path.join(root, "responses")
    _responses(spark).write.parquet(source)
    lake = Lake(spark, os.path.join(root, "lake"))
    checkpoint = os.path.join(root, "checkpoint")
    for _ in range(2):
        jobs.start_landing_stream(jobs.read_response_stream(spark, source), lake, checkpoint).awaitTermination()
    expected = landing_rows(_responses(spark))
    assert_same_rows(landed_records(lake).select(*expected.columns).collect(), expected.collect())
    names = sorted(r.source_file for r in BronzeFolder(spark, lake.root).listing().collect())
    assert [n[:26] for n in names] == ["01-bronze/quotes_20260102_", "01-bronze/quotes_20260103_"]


def test_landing_again_replaces_the_days_batch_under_its_name(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="quotelake-landing-"))
    names = ["01-bronze/quotes_20260102.json", "01-bronze/quotes_20260103.json"]
    for run in ("first", "second", "landing", "landing"):
        report = land_bronze(lake, _responses(spark), run_id=run)
        assert sorted(r.source_file for r in report.batches.collect()) == names
    bronze = BronzeFolder(spark, lake.root)
    assert sorted(r.source_file for r in bronze.listing().collect()) == names
    assert sorted((r.source_file, r.batch_date) for r in landed_records(lake).collect()) == [(n, n[17:25]) for n in names]
    statuses = lake.read_table("response_status").groupBy("run_id").count().collect()
    assert sorted((r.run_id, r["count"]) for r in statuses) == [("first", 6), ("landing", 12), ("second", 6)]

    # A load knows the batch by its name, so landing the day again does not load it again.
    load_files(spark, bronze, lake, RUN_TS)
    assert sorted(r.source_file for r in lake.read_ledger().collect()) == names
    land_bronze(lake, _responses(spark))
    assert load_files(spark, bronze, lake, RUN_TS).counts["files_new"] == 0
