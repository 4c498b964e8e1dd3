"""Each table query against its reference SQL in DuckDB, on the exported test tables."""

from __future__ import annotations

import duckdb
import pytest

from quotelake.plans import reference_sql as ref
from quotelake.plans import table_queries as q
from quotelake.sources.tables import LAKE_TABLES
from tests.conftest import assert_same_rows

# (query, reference SQL, whether row order is part of the result)
CASES = [
    (q.pending_files, ref.PENDING_FILES, False),
    (q.typed_records, ref.TYPED_RECORDS, False),
    (q.valid_records, ref.VALID_RECORDS, False),
    (q.quarantined_records, ref.QUARANTINED_RECORDS, False),
    (q.distinct_valid_records, ref.DISTINCT_VALID_RECORDS, False),
    (q.quality_per_file, ref.QUALITY_PER_FILE, False),
    (q.repeated_records, ref.REPEATED_RECORDS, False),
    (q.quality_trend, ref.QUALITY_TREND, False),
    (q.load_summary, ref.LOAD_SUMMARY, False),
    (q.ohlcv_silver, ref.OHLCV_SILVER, False),
    (q.bronze_rollup, ref.BRONZE_ROLLUP, False),
    (q.gold_range, ref.GOLD_RANGE, False),
    (q.gold_days, ref.GOLD_DAYS, False),
    (q.silver_columns, ref.SILVER_COLUMNS, True),
    (q.avg_price_ranking, ref.AVG_PRICE_RANKING, True),
    (q.total_volume_ranking, ref.TOTAL_VOLUME_RANKING, True),
    (q.price_change, ref.PRICE_CHANGE, True),
    (q.price_change_between, ref.PRICE_CHANGE_BETWEEN, True),
    (q.market_change, ref.MARKET_CHANGE, False),
    (q.best_and_worst, ref.BEST_AND_WORST, False),
    (q.incremental_load, ref.INCREMENTAL_LOAD, False),
    (q.streamed_silver, ref.INCREMENTAL_LOAD, False),
    (q.streamed_file_quality, ref.STREAMED_FILE_QUALITY, False),
    (q.streamed_landing, ref.LANDED_BATCHES, False),
    (q.streamed_extraction_status, ref.STREAMED_EXTRACTION_STATUS, False),
    (q.backfill, ref.BACKFILL, False),
    (q.merge_all_bronze, ref.MERGE_ALL_BRONZE, False),
    (q.replayed_schedule, ref.REPLAYED_SCHEDULE, False),
    (q.gold_recompute, ref.GOLD_RECOMPUTE, False),
    (q.gold_refresh, ref.GOLD_REFRESH, False),
    (q.marts_build_job, ref.MARTS_BUILD, False),
    (q.refresh_everything, ref.REFRESH_EVERYTHING, False),
    (q.response_labels, ref.RESPONSE_LABELS, False),
    (q.response_records, ref.RESPONSE_RECORDS, False),
    (q.landed_batches, ref.LANDED_BATCHES, False),
    (q.all_stages, ref.ALL_STAGES, False),
    (q.extraction_report, ref.EXTRACTION_REPORT, False),
    (q.ledger_reconciliation, ref.LEDGER_RECONCILIATION, False),
    (q.late_landings, ref.LATE_LANDINGS, False),
    (q.revisions, ref.REVISIONS, False),
    (q.coverage_by_symbol, ref.COVERAGE_BY_SYMBOL, False),
    (q.lagging_watchlist, ref.LAGGING_WATCHLIST, False),
    (q.silver_growth, ref.SILVER_GROWTH, False),
    (q.removable_silver_files, ref.REMOVABLE_SILVER_FILES, False),
    (q.outdated_loads, ref.OUTDATED_LOADS, False),
    (q.silver_reconciliation, ref.SILVER_RECONCILIATION, False),
    (q.outlying_prices, ref.OUTLYING_PRICES, False),
    (q.backfill_by_share, ref.BACKFILL_BY_SHARE, False),
    (q.refreshed_marts, ref.REFRESHED_MARTS, False),
    (q.known_values, ref.KNOWN_VALUES, False),
    (q.strict_load_report, ref.STRICT_LOAD_REPORT, False),
    (q.risk_by_symbol, ref.RISK_BY_SYMBOL, False),
]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LAKE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, dataset, query, sql, ordered):
    folder = f"{data_root}/{dataset}"
    actual = query(spark, folder).collect()
    expected = duck_rows(folder, sql)
    if query is q.market_change:
        actual = [(round(r[0], 9), r[1]) for r in actual]
        expected = [(round(r[0], 9), r[1]) for r in expected]
    assert_same_rows(actual, expected, ordered=ordered)
