"""The lake on storage: Silver snapshots, the consumed-file ledger, Gold days, marts and audit tables.

Layout under ``root``::

    01-bronze/                     raw JSON batches (see :mod:`quotelake.sources.bronze`)
    02-silver/snapshot=<id>/month=YYYY-MM/
    03-gold/year=YYYY/month=MM/day=DD/
    04-analytics/<mart>/           one Parquet dataset per mart
    metadata/silver_log/           one row per commit
    metadata/ledger/<id>/          consumed Bronze files, one folder per load
    metadata/<audit table>/        run summaries, per-file quality, response status

Silver and the ledger are never rewritten in place. A load writes its months and its consumed files
into new folders and then appends one row to ``silver_log``, which names every folder that now makes up
Silver and the ledger. Readers take the newest row, so they see both changes or neither, and a load that
fails before its row changes nothing. One writer at a time is assumed.

A lake may start from tables kept elsewhere (``base_silver``, ``base_ledger``): they stand for the
state before the lake's first own write, and are read but never modified.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.dates import month_label, partition_labels
from quotelake.schemas import GOLD_SCHEMA, LEDGER_SCHEMA, SILVER_SNAPSHOT_SCHEMA
from quotelake.sources.bronze import _is_missing_path
from quotelake.sources.frames import empty_frame, literal_frame

# Rows per Gold or mart file; keeps files a few hundred MB at most.
MAX_RECORDS_PER_FILE = 5_000_000

# Ledger folders that one commit names at most; beyond it they are merged into one.
MAX_LEDGER_FOLDERS = 200

LOG_SCHEMA = (
    "version int, path string, run_id string, committed_at timestamp, months map<string, string>, "
    "ledger array<string>, from_base boolean"
)

MONTH_PARTS_SCHEMA = (
    "symbol string, price_sum double, priced_days bigint, volume_sum double, "
    "first struct<date: date, avg_price: double>, last struct<date: date, avg_price: double>, month string"
)


@dataclass
class Silver:
    """Silver data written but not yet committed: its folder, and the folder of each month."""

    path: str
    months: dict


class Lake:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_silver: DataFrame | None = None,
        base_ledger: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_silver = base_silver
        self.base_ledger = base_ledger
        self._committed: dict | None = None

    # ---------------------------------------------------------------- paths
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def bronze_path(self) -> str:
        return self.path("01-bronze")

    @property
    def gold_path(self) -> str:
        return self.path("03-gold")

    def mart_path(self, name: str) -> str:
        return self.path("04-analytics", name)

    def table_path(self, name: str) -> str:
        return self.path("metadata", name)

    # ---------------------------------------------------------------- helpers
    def write_tasks(self) -> int:
        """Tasks for a partitioned write: the session's shuffle partitions, which are sized for the data.
        An explicit count is not coalesced away, so a write of many folders never falls to one task."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _read_or_none(self, path: str, schema=None) -> DataFrame | None:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            df = reader.parquet(path)
            if schema is None:
                df.schema  # resolves the path now, so a missing folder is seen here
            return df
        except Exception as exc:
            if _is_missing_path(exc):
                return None
            raise

    # ---------------------------------------------------------------- Silver
    def silver_log(self) -> DataFrame | None:
        return self._read_or_none(self.table_path("silver_log"), LOG_SCHEMA)

    def _current_entry(self) -> dict | None:
        if self._committed is None:
            log = self.silver_log()
            row = None if log is None else log.orderBy(F.desc("version")).first()
            self._committed = None if row is None else row.asDict()
        return self._committed

    def current_silver(self) -> tuple[int, str | None]:
        """(version, folder) of the newest committed snapshot; (0, None) before the first one."""
        entry = self._current_entry()
        return (0, None) if entry is None else (entry["version"], entry["path"])

    def read_silver(self, months: list[str] | None = None) -> DataFrame:
        """Current Silver with its lineage column ``source_file`` (NULL where unknown).

        ``months`` (``YYYY-MM`` labels) restricts the read to those months; once the lake has a snapshot
        of its own, only their folders are read.
        """
        entry = self._current_entry()
        if entry is not None and entry["months"] is not None:
            wanted = [p for m, p in sorted(entry["months"].items()) if months is None or m in months]
            if not wanted:
                return empty_frame(self.spark, SILVER_SNAPSHOT_SCHEMA)
            return self.spark.read.schema(SILVER_SNAPSHOT_SCHEMA).parquet(*wanted)
        if self.base_silver is None:
            return empty_frame(self.spark, SILVER_SNAPSHOT_SCHEMA)
        base = self.base_silver
        if "source_file" not in base.columns:
            base = base.withColumn("source_file", F.lit(None).cast("string"))
        df = base.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER_SNAPSHOT_SCHEMA.fields])
        return df if months is None else df.where(month_label("date").isin(list(months)))

    def current_months(self) -> dict | None:
        """Month label -> folder of the current snapshot, or None while Silver is still the base table."""
        entry = self._current_entry()
        return {} if entry is None and self.base_silver is None else entry and entry["months"]

    def stage_silver(self, df: DataFrame, replace_months: list[str] | None = None) -> Silver:
        """Writes Silver data that a later :meth:`commit` makes current.

        It is stored by month (``month=YYYY-MM``), range-partitioned on (date, symbol) so each task
        writes a few contiguous days. With ``replace_months``, ``df`` holds the complete new rows of just
        those months, and every other month keeps its current folder: a load then writes only the months
        it touched.
        """
        kept = {}
        if replace_months is not None:
            if self.current_months() is None:
                raise ValueError("Replacing single months needs a current snapshot stored by month")
            kept = {m: p for m, p in self.current_months().items() if m not in set(replace_months)}
        root = self.path("02-silver", f"snapshot={uuid.uuid4().hex[:12]}")
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER_SNAPSHOT_SCHEMA.fields])
        (
            out.withColumn("month", month_label("date"))
            .repartitionByRange(self.write_tasks(), "date", "symbol")
            .write.mode("errorifexists")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy("month")
            .parquet(root)
        )
        return Silver(root, {**kept, **self.month_folders(root)})

    def write_silver(self, df: DataFrame, run_id: str, replace_months: list[str] | None = None) -> int:
        """Writes Silver data and commits it as the new snapshot; returns its version."""
        return self.commit(run_id, silver=self.stage_silver(df, replace_months))

    def month_folders(self, root: str) -> dict[str, str]:
        """Month label -> folder of data just written by month under ``root``, from its file list (no job)."""
        schema = T.StructType(SILVER_SNAPSHOT_SCHEMA.fields + [T.StructField("month", T.StringType())])
        folders = {f.rsplit("/", 1)[0] for f in self.spark.read.schema(schema).parquet(root).inputFiles()}
        return {f.rsplit("month=", 1)[-1]: f for f in folders}

    # ---------------------------------------------------------------- commits and ledger
    def commit(self, run_id: str, silver: Silver | None = None, ledger: str | None = None, anew: bool = False) -> int:
        """Makes written Silver data and a written ledger folder current, both at once; returns the version.

        What is not given stays as it is. With ``anew``, the ledger starts over with the given folder
        and the base tables no longer count.
        """
        return self.commit_all([(run_id, silver, ledger)], anew)

    def commit_all(self, loads: list[tuple[str, Silver | None, str | None]], anew: bool = False) -> int:
        """Commits several loads, given as (run id, Silver, ledger folder), in one write; returns the last version."""
        now = self._current_entry() or {"version": 0, "path": None, "months": None, "ledger": [], "from_base": True}
        committed = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = []
        for run_id, silver, ledger in loads:
            folders = [] if anew else list(now["ledger"])
            if len(folders) >= MAX_LEDGER_FOLDERS:
                folders = [self._write_ledger(self.spark.read.schema(LEDGER_SCHEMA).parquet(*folders))]
            now = {
                "version": now["version"] + 1,
                "path": silver.path if silver else now["path"],
                "run_id": run_id,
                "committed_at": committed,
                "months": silver.months if silver else now["months"],
                "ledger": folders + [ledger] * (ledger is not None),
                "from_base": now["from_base"] and not anew,
            }
            rows.append(now)
        literal_frame(self.spark, rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.table_path("silver_log"))
        self._committed = now
        return now["version"]

    def read_ledger(self) -> DataFrame:
        """Every consumed-file record: the base ledger, then the lake's own."""
        entry = self._current_entry() or {"ledger": [], "from_base": True}
        out = empty_frame(self.spark, LEDGER_SCHEMA)
        if entry["ledger"]:
            out = self.spark.read.schema(LEDGER_SCHEMA).parquet(*entry["ledger"])
        if self.base_ledger is not None and entry["from_base"]:
            out = out.unionByName(self.base_ledger.select("source_file", "run_id", F.col("recorded_at").cast("timestamp")))
        return out

    def _write_ledger(self, rows: DataFrame) -> str:
        folder = self.table_path(f"ledger/{uuid.uuid4().hex[:12]}")
        rows.write.mode("errorifexists").parquet(folder)
        return folder

    def stage_ledger(self, files: DataFrame, run_id: str, recorded_at) -> str:
        """Writes files as consumed by ``run_id`` into a ledger folder that a later :meth:`commit` makes current."""
        return self._write_ledger(files.select(
            "source_file",
            F.lit(run_id).alias("run_id"),
            F.lit(recorded_at).cast("timestamp").alias("recorded_at"),
        ))

    # ---------------------------------------------------------------- Gold
    def write_gold(self, gold: DataFrame) -> None:
        """Writes Gold rows into day partitions ``year=YYYY/month=MM/day=DD``.

        Only the days present in ``gold`` are replaced (dynamic partition overwrite); every other
        day survives. Rows are range-partitioned on (date, symbol), so each task writes a few
        contiguous days and even a very large day is split across tasks.
        """
        labels = partition_labels("date")
        out = gold.drop("year", "month", "day").withColumns(labels)
        (
            out.repartitionByRange(self.write_tasks(), "date", "symbol")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy("year", "month", "day")
            .parquet(self.gold_path)
        )

    def read_gold(self) -> DataFrame:
        """Every Gold day as one table; the date parts come back as INT from the paths."""
        df = self._read_or_none(self.gold_path, GOLD_SCHEMA)
        if df is None:
            raise FileNotFoundError(f"No Gold data under {self.gold_path}")
        return df

    # ---------------------------------------------------------------- marts and audit tables
    def write_month_parts(self, parts: DataFrame, months: list[str] | None = None) -> None:
        """Stores the marts' partial results by month; with ``months``, those of other months stay."""
        (
            parts.repartition("month").write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if months is None else "dynamic")
            .partitionBy("month").parquet(self.table_path("mart_parts"))
        )

    def read_month_parts(self) -> DataFrame:
        return self.spark.read.schema(MONTH_PARTS_SCHEMA).parquet(self.table_path("mart_parts"))

    def write_mart(self, name: str, mart: DataFrame) -> None:
        """Replaces one mart; its row order is that of the files' names and of the rows inside them.

        A sorted ``mart`` is written by as many tasks as its sort has ranges.
        """
        mart.write.mode("overwrite").parquet(self.mart_path(name))

    def read_mart(self, name: str) -> DataFrame:
        """One mart in the row order in which it was written."""
        mart = self.spark.read.parquet(self.mart_path(name))
        return mart.orderBy("_metadata.file_name", "_metadata.row_index")

    def append_table(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.table_path(name))

    def read_table(self, name: str) -> DataFrame | None:
        return self._read_or_none(self.table_path(name))
