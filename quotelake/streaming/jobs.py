"""Streaming versions of the Silver load, per-file quality counts, landing and extraction status."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.dates import utc_date
from quotelake.operators.quality import QUOTE_KEY, grouped_quotes, typed_quotes, with_validity
from quotelake.operators.responses import landing_rows, response_status
from quotelake.schemas import BRONZE_RECORD_SCHEMA, RESPONSE_SCHEMA
from quotelake.plans.silver_load import merged_silver
from quotelake.sources.bronze import land_batches, text_records
from quotelake.sources.frames import literal_frame
from quotelake.sources.lake import Lake
from quotelake.streaming.counts import final_group_counts, start_group_counts

# Files older than this are still picked up: a late Bronze file must never be skipped for its age.
NEVER_TOO_OLD = "36500d"


def read_record_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None):
    """Bronze records as a file stream with the declared all-text schema (Parquet record tables)."""
    reader = spark.readStream.schema(BRONZE_RECORD_SCHEMA).option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return text_records(reader.format(fmt).load(path))


def read_response_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored API responses as a file stream of Parquet files."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA).option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_silver_stream(records: DataFrame, lake: Lake, run_ts: datetime, run_id: str, checkpoint: str) -> StreamingQuery:
    """Loads a stream of Bronze records into Silver, committing Silver and ledger after each micro-batch.

    Every start is a load run of its own, with its own time. A file belongs to the run that read its
    first records: if a restart falls between two parts of a file, the later ones are stamped with that
    earlier run too, and the whole file competes as one. Files that other loads consumed are skipped.
    The final Silver is therefore the same however the files are split into micro-batches, and
    repeating a batch changes nothing. The query drains what is available and stops; its checkpoint
    remembers what it has read across restarts.
    """
    started = literal_frame(lake.spark, [(checkpoint, run_id, run_ts)], "checkpoint string, run_id string, run_ts timestamp")
    lake.append_table("stream_runs", started)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        groups = lake.table_path(f"load_groups/{run_id}-{batch_id}-{uuid.uuid4().hex[:6]}")
        grouped_quotes(batch).write.parquet(groups)
        grouped = lake.spark.read.parquet(groups)
        own_runs = lake.read_table("stream_runs").where(F.col("checkpoint") == checkpoint).select("run_id", "run_ts").distinct()
        consumed = lake.read_ledger().join(own_runs, "run_id", "left").groupBy("source_file").agg(
            F.min("run_ts").alias("run_ts"), F.bool_or(F.col("run_ts").isNull()).alias("elsewhere")
        )
        fresh = grouped.join(consumed, "source_file", "left").where(~F.coalesce("elsewhere", F.lit(False)))
        first_seen = F.coalesce("run_ts", F.lit(run_ts).cast("timestamp"))
        silver = merged_silver(lake, fresh.where("valid"), first_seen)
        new_files = fresh.where(F.col("run_ts").isNull()).select("source_file").distinct()
        lake.commit(f"{run_id}-batch{batch_id}", silver, lake.stage_ledger(new_files, run_id, run_ts))

    return (
        records.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load_batch)
        .trigger(availableNow=True)
        .start()
    )


def start_file_quality_stream(records: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Streams per-file record counts: one group per file and distinct valid quote, plus one per
    file for all of its invalid records."""
    typed = with_validity(typed_quotes(records))
    keyed = typed.select("source_file", "valid", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in QUOTE_KEY])
    return start_group_counts(keyed, ["source_file", "valid", *QUOTE_KEY], sink, checkpoint)


def file_quality_from_stream(spark: SparkSession, sink: str) -> DataFrame:
    """Final per-file counts from :func:`start_file_quality_stream`'s output, treating each file whole."""
    groups = final_group_counts(spark, sink, ["source_file", "valid", *QUOTE_KEY])
    per_file = groups.groupBy("source_file").agg(
        F.sum("_count").alias("total_records"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_records"),
    )
    return per_file.select(
        "source_file",
        F.col("total_records").cast("bigint"),
        F.col("valid_records").cast("bigint"),
        (F.col("total_records") - F.col("valid_records")).cast("bigint").alias("invalid_records"),
    )


def start_landing_stream(responses: DataFrame, lake: Lake, checkpoint: str) -> StreamingQuery:
    """Lands a stream of API responses as raw Bronze batches, named by batch day.

    Each micro-batch adds its records under a name of its own, ``01-bronze/quotes_<day>_<stream>_<number>.json``,
    so a load picks up what arrived since the last one. A repeated micro-batch has the same number and
    replaces what it had landed, so no response is landed twice.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:8]

    def land(batch: DataFrame, batch_id: int) -> None:
        land_batches(lake.spark, lake.root, batch, suffix=f"_{stream}_{batch_id:08d}")

    return (
        landing_rows(responses).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(land)
        .trigger(availableNow=True)
        .start()
    )


def start_extraction_status_stream(responses: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Streams response counts per (batch day, status, symbol); late responses update their day."""
    keyed = responses.select(
        utc_date("requested_at").alias("batch_date"),
        response_status("body").alias("status"),
        "symbol",
    )
    return start_group_counts(keyed, ["batch_date", "status", "symbol"], sink, checkpoint)


def extraction_status_from_stream(spark: SparkSession, sink: str) -> DataFrame:
    """Final responses and distinct symbols per (batch day, status)."""
    groups = final_group_counts(spark, sink, ["batch_date", "status", "symbol"])
    return groups.groupBy("batch_date", "status").agg(
        F.sum("_count").cast("bigint").alias("responses"),
        F.count(F.lit(1)).cast("bigint").alias("symbols"),
    )
