"""Loading Bronze into Silver: incrementally from the ledger, as a full backfill, or replayed day by day.

One load is: find the Bronze files not yet in the ledger, type and validate their records, merge
the valid ones into Silver (newest load wins per symbol and date), write the months this changes, and
commit them together with the consumed files. A load that fails before its commit changes neither, and
its files are loaded by the next one.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import month_label, utc_date
from quotelake.operators.files import EmptyListingError, new_files, require_files
from quotelake.operators.quality import counts_per_file, grouped_quotes, malformed_dates_per_file, valid_quotes
from quotelake.operators.silver import upsert_silver
from quotelake.schemas import LEDGER_SCHEMA, SILVER_SNAPSHOT_SCHEMA
from quotelake.sources.frames import empty_frame, literal_frame
from quotelake.sources.lake import Lake, Silver

SUMMARY_SCHEMA = (
    "run_id string, started_at timestamp, duration_s double, error string, files_known bigint, "
    "files_found bigint, files_new bigint, rows_extracted bigint, rows_valid bigint, "
    "rows_existing bigint, rows_final bigint"
)

SUMMARY_COUNTS = (
    "files_known",
    "files_found",
    "files_new",
    "rows_extracted",
    "rows_valid",
    "rows_existing",
    "rows_final",
)


@dataclass
class LoadReport:
    """What one load did: its counts, the Silver version it wrote, and the files it consumed."""

    run_id: str
    run_ts: datetime
    counts: dict = field(default_factory=dict)
    silver_version: int | None = None
    new_files: DataFrame | None = None
    touched_dates: DataFrame | None = None
    incoming: DataFrame | None = None


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_id_for(run_ts: datetime) -> str:
    return f"run-{run_ts:%Y%m%d}-{uuid.uuid4().hex[:6]}"


def _summary_row(report: LoadReport, started: float, started_at: datetime, error: str | None) -> dict:
    row = {"run_id": report.run_id, "started_at": started_at, "duration_s": time.time() - started, "error": error}
    row.update({k: report.counts.get(k) for k in SUMMARY_COUNTS})
    return row


def write_summaries(lake: Lake, rows: list) -> None:
    """Appends run-summary rows to the ``run_audit`` table."""
    if rows:
        lake.append_table("run_audit", literal_frame(lake.spark, rows, SUMMARY_SCHEMA).coalesce(1))


class MalformedDatesError(ValueError):
    """Raised by a load under the strict date rule; ``report`` holds the files at fault."""

    def __init__(self, report: DataFrame):
        super().__init__("Records with a malformed date; nothing was loaded")
        self.report = report


def load_files(
    spark: SparkSession,
    bronze,
    lake: Lake,
    run_ts: datetime,
    run_id: str | None = None,
    files: DataFrame | None = None,
    use_ledger: bool = True,
    anew: bool = False,
    strict_dates: bool = False,
) -> LoadReport:
    """Loads Bronze files into Silver and returns the run's report.

    ``files`` restricts the load to a given set of listed files; otherwise every listed file absent
    from the ledger is loaded. ``use_ledger=False`` loads every listed file. ``anew`` also starts from
    an empty Silver and an empty ledger. With no new files, Silver and the ledger stay unchanged. An empty
    listing or a malformed Bronze file fails the run. With ``strict_dates``, so does a single date that is a
    text but names no day: :class:`MalformedDatesError` then reports the files that hold one. A failed run
    leaves Silver and the ledger as they were. The run's audit row is appended in every case, and the
    per-file record counts of the consumed files go to the ``file_quality`` table.

    Records are read and typed once; their groups are written to the lake, and everything else is
    derived from there.
    """
    run_id = run_id or run_id_for(run_ts)
    report = LoadReport(run_id=run_id, run_ts=run_ts)
    started, started_at = time.time(), _now()
    try:
        listing = bronze.listing()
        ledger = lake.read_ledger()
        report.counts["files_found"] = listing.count()
        if report.counts["files_found"] == 0:
            raise EmptyListingError("No files found in Bronze")
        report.counts["files_known"] = 0 if anew else ledger.select("source_file").distinct().count()
        if files is not None:
            listing = listing.join(files.select("source_file").distinct(), "source_file", "left_semi")
        todo = new_files(listing, ledger) if use_ledger and not anew else listing
        consumed = lake.stage_ledger(todo.select("source_file").distinct(), run_id, run_ts)
        todo = report.new_files = spark.read.schema(LEDGER_SCHEMA).parquet(consumed).select("source_file")
        report.counts["files_new"] = todo.count()
        report.counts["rows_existing"] = 0 if anew else lake.read_silver().count()
        if report.counts["files_new"] == 0:
            rows = report.counts["rows_existing"]
            report.counts.update(rows_extracted=0, rows_valid=0, rows_final=rows)
            write_summaries(lake, [_summary_row(report, started, started_at, None)])
            return report

        # When every listed file is loaded, the source reads its whole listing, without a name list.
        every_file = files is None and (anew or not use_ledger)
        records = bronze.listed_records() if every_file else bronze.records(todo)
        groups = lake.table_path(f"load_groups/{run_id}-{uuid.uuid4().hex[:6]}")
        grouped_quotes(records).write.mode("errorifexists").parquet(groups)
        grouped = spark.read.parquet(groups)
        if strict_dates:
            at_fault = malformed_dates_per_file(grouped)
            if not at_fault.isEmpty():
                raise MalformedDatesError(at_fault)
        incoming = grouped.where("valid").select("source_file", "symbol", "date", "price", "volume")
        silver = merged_silver(lake, incoming, run_ts, anew)

        # Record totals ride along with the quality-table write as observed metrics.
        seen = Observation()
        quality_rows = counts_per_file(grouped, todo).withColumn("run_id", F.lit(run_id))
        quality_rows = quality_rows.observe(seen, F.sum("total_records").alias("t"), F.sum("valid_records").alias("v"))
        lake.append_table("file_quality", quality_rows)
        report.counts["rows_extracted"] = int(seen.get["t"] or 0)
        report.counts["rows_valid"] = int(seen.get["v"] or 0)

        report.touched_dates = incoming.select("date").distinct()
        report.incoming = incoming
        report.silver_version = lake.commit(run_id, silver, consumed, anew)
        report.counts["rows_final"] = lake.read_silver().count()
        write_summaries(lake, [_summary_row(report, started, started_at, None)])
        return report
    except Exception as exc:
        write_summaries(lake, [_summary_row(report, started, started_at, f"{type(exc).__name__}: {exc}")])
        raise


def merged_silver(lake: Lake, incoming: DataFrame, run_ts, anew: bool = False) -> Silver:
    """Merges valid incoming rows into Silver and writes the result, without committing it.

    Once the current snapshot is stored by month, only the months holding incoming rows are read,
    merged and written; the other months carry over untouched. The month list (one value per
    calendar month) is the only thing collected. ``anew`` merges into an empty Silver.
    """
    if anew:
        return lake.stage_silver(upsert_silver(empty_frame(lake.spark, SILVER_SNAPSHOT_SCHEMA), incoming, run_ts))
    if lake.current_months() is None:
        return lake.stage_silver(upsert_silver(lake.read_silver(), incoming, run_ts))
    months = [r[0] for r in incoming.select(month_label("date").alias("m")).distinct().collect()]
    return lake.stage_silver(upsert_silver(lake.read_silver(months), incoming, run_ts), replace_months=months)


def default_run_ts(*frames_and_columns) -> datetime:
    """Midnight UTC after the latest of the given timestamp columns: a run time later than all of them.

    Each argument is a ``(DataFrame, column)`` pair; their maxima are taken in one small job.
    """
    maxima = [df.select(F.max(col).cast("timestamp").alias("m")) for df, col in frames_and_columns]
    if not maxima:
        return datetime(1970, 1, 2)
    both = maxima[0]
    for m in maxima[1:]:
        both = both.unionByName(m)
    latest = both.agg(F.max("m").alias("m")).first()["m"]
    if latest is None:
        return datetime(1970, 1, 2)
    if latest.tzinfo is not None:
        latest = latest.astimezone(timezone.utc).replace(tzinfo=None)
    return datetime(latest.year, latest.month, latest.day) + timedelta(days=1)


def backfill_silver(spark: SparkSession, bronze, lake: Lake, run_ts: datetime, run_id: str | None = None) -> LoadReport:
    """Rebuilds Silver and the ledger from the whole Bronze history, as a first run: what they held
    before no longer counts. Every listed file ends up in the ledger, including files with no records."""
    return load_files(spark, bronze, lake, run_ts, run_id=run_id, anew=True)


def rows_after_runs(versions: DataFrame, touched: DataFrame, tasks: int) -> DataFrame:
    """The rows of every month after each run that rewrites it.

    ``versions`` has a key's ``winner`` for each ``run`` that changed it, 0 for what was there before;
    ``touched`` the runs that rewrite each ``month``. Versions are dealt by month to ``tasks`` tasks, and
    only then repeated over the runs until the key's next version.
    """
    following = F.lead("run").over(Window.partitionBy("symbol", "date").orderBy("run"))
    spans = versions.withColumn("until", following).repartitionByRange(tasks, "month", "symbol", "date")
    rewritten = touched.groupBy("month").agg(F.collect_list("run").alias("runs"))
    held = F.filter("runs", lambda r: (r > 0) & (r >= F.col("run")) & (F.col("until").isNull() | (r < F.col("until"))))
    return spans.join(F.broadcast(rewritten), "month").select("month", "symbol", "date", "winner", F.explode(held).alias("run"))


def replay_landings(spark: SparkSession, bronze, lake: Lake) -> list[LoadReport]:
    """Reproduces the daily load schedule: one load per UTC landing day of the unconsumed files,
    in day order, each stamped with the next day's midnight UTC, so later landings win.

    All runs are computed together. The valid records of the pending files are typed once and
    reduced to one winner per (symbol, date, run), which holds until the key's next winner. As each load
    rewrites just the months it touches, a winner is written for each run in that span that touches its month.
    Winners are dealt by month before they are repeated over runs, so the repeated rows are never
    shuffled and each folder gets few files. The months of all runs are
    written in one partitioned write and committed in run order with each run's files. A crash before
    that leaves the files pending. Only the landing days and the touched months reach the driver.
    """
    started, started_at = time.time(), _now()
    listing = require_files(bronze.listing())
    pending = new_files(listing, lake.read_ledger()).select("source_file", utc_date("landed_at").alias("landing_day")).distinct()
    work = lake.table_path(f"replays/{uuid.uuid4().hex[:12]}")
    pending.write.mode("errorifexists").parquet(f"{work}/files")
    pending = spark.read.parquet(f"{work}/files")
    days = [r["landing_day"] for r in pending.select("landing_day").distinct().orderBy("landing_day").collect()]
    if not days:
        return []
    runs = literal_frame(spark, [(d, i + 1) for i, d in enumerate(days)], "landing_day date, run int")
    run_ts = F.timestamp_seconds((F.unix_date("landing_day") + 1).cast("bigint") * 86_400)
    files = pending.join(runs, "landing_day").select(
        "source_file", "run", F.date_format("landing_day", "'run-'yyyyMMdd").alias("run_id"), run_ts.alias("recorded_at")
    )
    files.write.mode("errorifexists").partitionBy("run").parquet(f"{work}/ledger")

    keys = ["symbol", "date", "month", "run"]
    loaded = valid_quotes(bronze.records(pending.select("source_file"))).join(files, "source_file").withColumn("month", month_label("date"))
    winners = loaded.repartition(*keys).groupBy(*keys).agg(F.max(F.struct("source_file", "price", "volume", F.col("recorded_at").alias("processed_at"))).alias("winner"))
    winners.write.mode("errorifexists").parquet(f"{work}/winners")
    winners = spark.read.parquet(f"{work}/winners")

    if lake.current_months() is None:
        # Silver is not stored by month yet; the loads build on a copy that is.
        months = lake.stage_silver(lake.read_silver()).months
    else:
        months = lake.current_months()
    touched = winners.select("month", "run").distinct()
    old_months = {r["month"] for r in touched.select("month").distinct().collect()} & set(months)
    old = empty_frame(spark, SILVER_SNAPSHOT_SCHEMA)
    if old_months:
        old = spark.read.schema(SILVER_SNAPSHOT_SCHEMA).parquet(*[months[m] for m in sorted(old_months)])
    values = F.struct("source_file", "price", "volume", "processed_at").alias("winner")
    versions = winners.unionByName(old.select("symbol", "date", month_label("date").alias("month"), F.lit(0).alias("run"), values))
    filled = rows_after_runs(versions, touched, lake.write_tasks())
    root = lake.path("02-silver", f"replay-{uuid.uuid4().hex[:12]}")
    filled.select("run", "month", "symbol", "date", "winner.*").write.mode("errorifexists").partitionBy("run", "month").parquet(root)

    loads, reports = [], []
    written: dict[int, dict] = {}
    for r in touched.collect():
        written.setdefault(r["run"], {})[r["month"]] = f"{root}/run={r['run']}/month={r['month']}"
    for i, day in enumerate(days):
        months = {**months, **written.get(i + 1, {})}
        run_id = f"run-{day:%Y%m%d}"
        loads.append((run_id, Silver(f"{root}/run={i + 1}", months), f"{work}/ledger/run={i + 1}"))
        reports.append(LoadReport(run_id=run_id, run_ts=datetime(day.year, day.month, day.day) + timedelta(days=1)))
    lake.commit_all(loads)
    write_summaries(lake, [_summary_row(r, started, started_at, None) for r in reports])
    return reports
