"""Restarted streams, days without usable responses, and odd response bodies. All inputs are made up."""

import datetime as dt
import json

from quotelake.operators.responses import classify_responses, flatten_payloads
from quotelake.plans.landing import land_bronze
from quotelake.schemas import BRONZE_RECORD_SCHEMA, RESPONSE_SCHEMA
from quotelake.sources.lake import Lake
from quotelake.streaming import jobs

FIRST, SECOND = dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 11)


def responses(spark, bodies):
    return spark.createDataFrame([(i, "S", dt.datetime(2026, 1, 2, 22), 200, b) for i, b in enumerate(bodies)], RESPONSE_SCHEMA)


def test_a_restarted_stream_is_a_new_run_except_for_files_read_in_part(spark, tmp_path):
    lake, source, checkpoint = Lake(spark, f"{tmp_path}/lake"), f"{tmp_path}/records", f"{tmp_path}/checkpoint"

    def land(name, symbol, close):
        row = (name, close, close, close, close, "5", symbol, "2026-01-05")
        spark.createDataFrame([row], BRONZE_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def start(run_ts, run_id):
        jobs.start_silver_stream(jobs.read_record_stream(spark, source), lake, run_ts, run_id, checkpoint).awaitTermination()

    # One file arrives in two parts with a restart between them. A late correction in a file of a smaller name wins.
    land("01-bronze/b.json", "AAA", "20.0")
    land("01-bronze/b.json", "CCC", "1.0")
    start(FIRST, "run-one")
    land("01-bronze/b.json", "BBB", "7.0")
    land("01-bronze/b.json", "CCC", "0.5")
    land("01-bronze/a.json", "AAA", "10.0")
    start(SECOND, "run-two")
    assert sorted((r.symbol, r.price, r.processed_at) for r in lake.read_silver().collect()) == [
        ("AAA", 10.0, SECOND), ("BBB", 7.0, FIRST), ("CCC", 1.0, FIRST)
    ]
    assert sorted((r.source_file, r.run_id) for r in lake.read_ledger().collect()) == [("01-bronze/a.json", "run-two"), ("01-bronze/b.json", "run-one")]


def test_day_without_usable_responses_lands_nothing(spark, tmp_path):
    report = land_bronze(Lake(spark, str(tmp_path)), responses(spark, [None, '{"Note": "limit"}', "<html>"]))
    assert report.batches.count() == 0 and report.status.count() == 3


def test_one_bad_entry_costs_no_other_and_trailing_text_is_an_error(spark):
    good = {"4. close": "1.5"}
    series = lambda entries: json.dumps({"Time Series (Daily)": entries})
    bodies = [series({"d1": good, "d2": "bad"}), series({"d1": good}) + " trailing", series({"d1": good}), "{'Note': 'x'}"]
    got = {r.response_id: (r.status, r.records) for r in classify_responses(responses(spark, bodies)).collect()}
    assert got == {0: ("ok", 2), 1: ("error", 0), 2: ("ok", 1), 3: ("error", 0)}
    rows = sorted((r.response_id, r.date, r.close_text) for r in flatten_payloads(responses(spark, bodies)).collect())
    assert rows == [(0, "d1", "1.5"), (0, "d2", None), (2, "d1", "1.5")]
