"""Every report and job of the library, run over the lake's tables exported into one folder.

Each function takes a Spark session and the folder holding the tables (``bronze_quotes``,
``bronze_files``, ``processed_files``, ``silver_quotes``, ``silver_files``, ``api_responses``,
``watchlist``, one Parquet dataset each) and returns a DataFrame. Reports only read. Jobs write into a new lake under
the session's shared checkpoint folder, taking the exported Silver and ledger as its starting
state, and return what they wrote, read back from storage.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import audits, coverage, files, gold, history, marts, quality, responses, risk, silver, symbols, trends
from quotelake.plans import gold_build, landing, marts_build, pipeline, silver_load
from quotelake.schemas import GOLD_COLUMNS, SILVER_COLUMNS, SchemaError, normalized_names
from quotelake.session import configure, work_folder
from quotelake.sources.bronze import BronzeTable
from quotelake.sources.frames import empty_frame, literal_frame
from quotelake.sources.lake import Lake
from quotelake.sources.tables import LakeTables
from quotelake.streaming import jobs


def _tables(spark: SparkSession, folder: str) -> LakeTables:
    configure(spark)
    return LakeTables(spark, folder)


def _bronze(t: LakeTables) -> BronzeTable:
    return BronzeTable(t.bronze_quotes, t.bronze_files)


def _lake(spark: SparkSession, t: LakeTables, label: str, seeded: bool = True) -> Lake:
    root = work_folder(spark, label)
    if seeded:
        return Lake(spark, root, base_silver=t.silver_quotes, base_ledger=t.processed_files)
    return Lake(spark, root)


def _run_ts(t: LakeTables, *extra) -> datetime:
    return silver_load.default_run_ts(
        (t.bronze_files, "landed_at"),
        (t.processed_files, "recorded_at"),
        (t.silver_quotes, "processed_at"),
        *extra,
    )


def _silver_out(df: DataFrame) -> DataFrame:
    return df.select(*SILVER_COLUMNS)


# ------------------------------------------------------------------ Bronze files and records


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed Bronze files that no load has consumed yet; fails on an empty listing."""
    t = _tables(spark, folder)
    listing = files.require_files(t.bronze_files)
    return files.new_files(listing.select("source_file", "landed_at"), t.processed_files)


def typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw Bronze record typed into symbol, date, price and volume."""
    return quality.typed_quotes(_bronze(_tables(spark, folder)).records())


def valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed Bronze records that pass the quality rules, repeats kept."""
    return quality.valid_quotes(_bronze(_tables(spark, folder)).records())


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Bronze records failing the quality rules, written to the lake's quarantine and read back."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "quarantine", seeded=False)
    out = lake.path("quarantine")
    quality.quarantine_quotes(_bronze(t).records()).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def distinct_valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid typed records within each Bronze file."""
    return quality.dedup_exact(_bronze(_tables(spark, folder)).records())


def quality_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Total, distinct valid and invalid records of every listed Bronze file."""
    t = _tables(spark, folder)
    bronze = _bronze(t)
    return quality.file_quality_counts(bronze.records(), bronze.listing())


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per Bronze batch day: files, records, valid records and the invalid share."""
    return quality.quality_by_batch_day(quality_per_file(spark, folder))


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze files holding exactly repeated raw records, with the number of extra copies."""
    return quality.duplicate_rows(_bronze(_tables(spark, folder)).records())


def ohlcv_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The open-high-low-close-volume Silver shape built from Bronze."""
    return silver.silver_ohlcv(_bronze(_tables(spark, folder)).records())


def bronze_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and day over all files' valid Bronze records: price and volume statistics."""
    return gold.bronze_daily_rollup(_bronze(_tables(spark, folder)).records())


def revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol-days whose valid Bronze values changed across records."""
    return silver.revised_quotes(quality.valid_quotes(_bronze(_tables(spark, folder)).records()))


def known_values(spark: SparkSession, folder: str) -> DataFrame:
    """The history of every quote over Bronze files and API responses: which value was known from when until when."""
    t = _tables(spark, folder)
    return history.quote_versions(_bronze(t).records(), t.bronze_files, t.api_responses)


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze listing against the ledger: pending, consumed, rewritten and missing files."""
    t = _tables(spark, folder)
    return files.ledger_audit(t.bronze_files, t.processed_files)


def late_landings(spark: SparkSession, folder: str, threshold: int = 1) -> DataFrame:
    """Bronze files that landed more than ``threshold`` days after their batch day."""
    return files.late_files(_tables(spark, folder).bronze_files, threshold)


# ------------------------------------------------------------------ Silver loads


def incremental_load(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Loads the unconsumed Bronze files into Silver; returns the new Silver snapshot."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "incremental")
    silver_load.load_files(spark, _bronze(t), lake, run_ts or _run_ts(t))
    return _silver_out(lake.read_silver())


def load_summary(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """The audit row of one incremental load, read back from the run audit table."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "run-summary")
    report = silver_load.load_files(spark, _bronze(t), lake, run_ts or _run_ts(t))
    audit = lake.read_table("run_audit").where(F.col("run_id") == report.run_id)
    return audit.select(*silver_load.SUMMARY_COUNTS)


def backfill(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Rebuilds Silver from all of Bronze as a first run; returns the new Silver."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "backfill", seeded=False)
    silver_load.backfill_silver(spark, _bronze(t), lake, run_ts or _run_ts(t))
    return _silver_out(lake.read_silver())


def backfill_by_share(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Rebuilds Silver from all of Bronze with each ticker in its watchlist spelling; returns the new Silver."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "unified-symbols", seeded=False)
    bronze = BronzeTable(symbols.unify_symbols(t.bronze_quotes, t.watchlist), t.bronze_files)
    silver_load.backfill_silver(spark, bronze, lake, run_ts or _run_ts(t))
    return _silver_out(lake.read_silver())


def merge_all_bronze(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Merges every Bronze record, whatever the ledger says, into the existing Silver."""
    t = _tables(spark, folder)
    lake = Lake(spark, work_folder(spark, "upsert"), base_silver=t.silver_quotes)
    bronze = BronzeTable(t.bronze_quotes)
    ts = run_ts or silver_load.default_run_ts((t.silver_quotes, "processed_at"))
    silver_load.load_files(spark, bronze, lake, ts, use_ledger=False)
    return _silver_out(lake.read_silver())


def strict_load_report(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Loads the unconsumed Bronze files unless a date is malformed; returns the files that stopped the load."""
    t = _tables(spark, folder)
    try:
        silver_load.load_files(spark, _bronze(t), _lake(spark, t, "strict-load"), run_ts or _run_ts(t), strict_dates=True)
    except silver_load.MalformedDatesError as stopped:
        return stopped.report
    return empty_frame(spark, "source_file string, malformed_dates bigint")


def replayed_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Replays one load per landing day of the unconsumed files; returns Silver after the last."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "replay")
    silver_load.replay_landings(spark, _bronze(t), lake)
    return _silver_out(lake.read_silver())


# ------------------------------------------------------------------ Gold


def gold_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputes Gold from the exported Silver, writes it by day and returns it read back."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "gold", seeded=False)
    return gold_build.build_gold(lake, t.silver_quotes).select(*GOLD_COLUMNS)


def gold_refresh(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Incremental load, then rebuild of only the Gold days it touched; returns those days."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "gold-refresh")
    gold_build.build_gold(lake, t.silver_quotes)
    report = silver_load.load_files(spark, _bronze(t), lake, run_ts or _run_ts(t))
    if report.touched_dates is None:
        return lake.read_gold().limit(0).select(*GOLD_COLUMNS)
    return gold_build.refresh_gold_days(lake, report.touched_dates).select(*GOLD_COLUMNS)


def gold_range(spark: SparkSession, folder: str, start: date | str = "2024-03-01", end: date | str = "2024-03-31") -> DataFrame:
    """Gold rows of a date range, read from only the day partitions inside it."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "gold-range", seeded=False)
    gold_build.build_gold(lake, t.silver_quotes)
    return gold_build.read_gold_range(lake, start, end).select(*GOLD_COLUMNS)


def gold_days(spark: SparkSession, folder: str) -> DataFrame:
    """Gold day partitions with their padded labels and row counts."""
    return gold.gold_partition_counts(gold.gold_rows(_tables(spark, folder).silver_quotes))


def silver_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised Silver column names in table order, flagged when required; fails on a missing
    required column or on names that collide after normalising."""
    t = _tables(spark, folder)
    names = normalized_names(t.silver_quotes.columns)
    missing = [c for c in SILVER_COLUMNS if c not in names]
    if missing:
        raise SchemaError(f"Missing required columns: {missing}")
    if len(set(names)) != len(names):
        raise SchemaError(f"Column names collide after normalising: {names}")
    rows = [(n, n in SILVER_COLUMNS) for n in names]
    return literal_frame(spark, rows, "column string, required boolean")


# ------------------------------------------------------------------ marts


def _gold_of_export(t: LakeTables) -> DataFrame:
    return gold.gold_rows(t.silver_quotes)


def _one_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    t = _tables(spark, folder)
    lake = _lake(spark, t, f"mart-{name}", seeded=False)
    return marts_build.write_one_mart(lake, name, _gold_of_export(t))


def avg_price_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols by average daily price, written as the avg_price mart and read back."""
    return _one_mart(spark, folder, "avg_price")


def total_volume_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols by total daily average volume, written as the total_volume mart and read back."""
    return _one_mart(spark, folder, "total_volume")


def price_change(spark: SparkSession, folder: str) -> DataFrame:
    """First price, last price and percent change per symbol, written as a mart and read back."""
    return _one_mart(spark, folder, "price_variation")


def price_change_between(
    spark: SparkSession, folder: str, start: date | str = "2024-07-01", end: date | str = "2024-09-30"
) -> DataFrame:
    """Percent price change per symbol over a date range; the range filter reaches the Silver scan."""
    g = _gold_of_export(_tables(spark, folder))
    in_range = g.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return marts.price_variation(in_range)


def market_change(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of every symbol's percent change."""
    return marts.market_average(marts.price_variation(_gold_of_export(_tables(spark, folder))))


def best_and_worst(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k best and k worst symbols by percent change."""
    return marts.top_bottom_performers(marts.price_variation(_gold_of_export(_tables(spark, folder))), k)


def marts_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Builds Gold from the exported Silver, then the three marts from every Gold day."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "marts", seeded=False)
    gold_build.build_gold(lake, t.silver_quotes)
    return marts_build.build_marts(lake)


def refreshed_marts(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Incremental load, then a refresh of Gold and the marts by what it changed; returns the loaded symbols' measures."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "marts-refresh")
    marts_build.build_marts(lake, gold_build.build_gold(lake))
    report = silver_load.load_files(spark, _bronze(t), lake, run_ts or _run_ts(t))
    if report.incoming is None:
        return marts.metrics_of_parts(lake.read_month_parts()).limit(0)
    gold_build.refresh_gold_days(lake, report.touched_dates)
    return marts_build.refresh_marts(lake, report.incoming)


def refresh_everything(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Backfills Silver from all of Bronze, recomputes Gold and builds the marts."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "full-refresh", seeded=False)
    silver_load.backfill_silver(spark, _bronze(t), lake, run_ts or _run_ts(t))
    gold_build.build_gold(lake)
    return marts_build.build_marts(lake)


# ------------------------------------------------------------------ responses and extraction


def response_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Status and daily record count of every stored API response."""
    return responses.classify_responses(_tables(spark, folder).api_responses)


def response_records(spark: SparkSession, folder: str) -> DataFrame:
    """One raw record per date entry of each usable API response."""
    return responses.flatten_payloads(_tables(spark, folder).api_responses).drop("requested_at")


def extraction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per active watchlist symbol and batch day: what the extraction got."""
    t = _tables(spark, folder)
    r = t.api_responses
    classified = r.select("symbol", "requested_at", responses.response_status("body").alias("status"))
    return responses.extraction_status(t.watchlist, classified)


def landed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the stored responses as one Bronze batch per day; returns the landed records."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "landing", seeded=False)
    report = landing.land_bronze(lake, t.api_responses)
    return landing.landed_records(lake, report.batches).select(
        "batch_date", "symbol", "date", "open_text", "high_text", "low_text", "close_text", "volume_text"
    )


def all_stages(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Lands the stored responses, loads them with the unconsumed Bronze files, recomputes Gold."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "all-stages")
    ts = run_ts or _run_ts(t, (t.api_responses, "requested_at"))
    report = pipeline.run_pipeline(spark, t.api_responses, lake, ts, history=_bronze(t))
    return report.gold.select(*GOLD_COLUMNS)


# ------------------------------------------------------------------ coverage


def coverage_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per Silver symbol: date span, days present and weekdays missing."""
    return coverage.symbol_coverage(_tables(spark, folder).silver_quotes)


def lagging_watchlist(spark: SparkSession, folder: str, lag_days: int = 7) -> DataFrame:
    """Active watchlist symbols never loaded or lagging the market's latest day."""
    t = _tables(spark, folder)
    return coverage.watchlist_gaps(t.watchlist, t.silver_quotes, lag_days)


# ------------------------------------------------------------------ audits and risk


def silver_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Every committed Silver snapshot with its run, commit time and row count."""
    return audits.snapshot_history(_tables(spark, folder).silver_files)


def removable_silver_files(spark: SparkSession, folder: str, keep: int = 10) -> DataFrame:
    """Silver data files that can be deleted without harm to the ``keep`` newest snapshots."""
    return audits.removable_files(_tables(spark, folder).silver_files, keep)


def outdated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Records of files rewritten after consumption whose values differ from Silver."""
    t = _tables(spark, folder)
    return audits.stale_records(t.bronze_files, t.processed_files, t.bronze_quotes, t.silver_quotes)


def silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol-days whose Silver row is not what the recorded load runs should have produced."""
    t = _tables(spark, folder)
    return audits.reconcile_silver(t.processed_files, t.bronze_quotes, t.silver_quotes)


def outlying_prices(spark: SparkSession, folder: str, reach: int = 5, factor: float = 2) -> DataFrame:
    """Prices of a Silver rebuilt from all of Bronze that are far off the symbol's neighbouring days."""
    return risk.price_spikes(backfill(spark, folder), reach, factor)


def risk_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility, deepest fall and sensitivity to the market of every symbol."""
    return risk.risk_metrics(_tables(spark, folder).silver_quotes)


def trends_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Moving averages, the range of 52 weeks and relative strength of every symbol and day."""
    return trends.trend_indicators(_tables(spark, folder).silver_quotes)


# ------------------------------------------------------------------ streams


def streamed_silver(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """The incremental load with Bronze records read as a stream that drains and stops."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "stream-silver")
    ts = run_ts or _run_ts(t)
    records = jobs.read_record_stream(spark, t.stream_path("bronze_quotes"))
    query = jobs.start_silver_stream(records, lake, ts, silver_load.run_id_for(ts), lake.path("checkpoints", "silver"))
    query.awaitTermination()
    return _silver_out(lake.read_silver())


def streamed_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file record quality counts computed while Bronze records arrive as a stream."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "stream-quality", seeded=False)
    sink = lake.table_path("file_quality_stream")
    query = jobs.start_file_quality_stream(
        jobs.read_record_stream(spark, t.stream_path("bronze_quotes")), sink, lake.path("checkpoints", "quality")
    )
    query.awaitTermination()
    return jobs.file_quality_from_stream(spark, sink)


def streamed_landing(spark: SparkSession, folder: str) -> DataFrame:
    """API responses landed into Bronze as they arrive as a stream; returns the landed records."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "stream-landing", seeded=False)
    query = jobs.start_landing_stream(
        jobs.read_response_stream(spark, t.stream_path("api_responses")), lake, lake.path("checkpoints", "landing")
    )
    query.awaitTermination()
    return landing.landed_records(lake).select(
        "batch_date", "symbol", "date", "open_text", "high_text", "low_text", "close_text", "volume_text"
    )


def streamed_extraction_status(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of API responses per batch day and status, from a response stream."""
    t = _tables(spark, folder)
    lake = _lake(spark, t, "stream-status", seeded=False)
    sink = lake.table_path("status_stream")
    query = jobs.start_extraction_status_stream(
        jobs.read_response_stream(spark, t.stream_path("api_responses")), sink, lake.path("checkpoints", "status")
    )
    query.awaitTermination()
    return jobs.extraction_status_from_stream(spark, sink)
