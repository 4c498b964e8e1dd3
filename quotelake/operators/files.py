"""Bronze file bookkeeping: which files are new, how the listing and the ledger reconcile, and
which files landed late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import utc_date


class EmptyListingError(RuntimeError):
    """Raised when the Bronze listing holds no files."""


def require_files(listing: DataFrame) -> DataFrame:
    """Fails when the Bronze listing is empty (one tiny Spark job)."""
    if listing.isEmpty():
        raise EmptyListingError("No files found in Bronze")
    return listing


def new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose exact name is not in the ledger; content, size and landing time are ignored."""
    consumed = ledger.select("source_file")
    return listing.join(consumed, "source_file", "left_anti")


def ledger_audit(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per name in the listing or the ledger: pending, consumed, rewritten or missing."""
    recorded = ledger.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("times_recorded"),
        F.min("recorded_at").alias("first_recorded_at"),
    )
    listed = listing.select("source_file", "landed_at", F.lit(True).alias("_listed"))
    both = listed.join(recorded, "source_file", "full_outer")
    status = (
        F.when(F.col("_listed").isNull(), "missing")
        .when(F.col("times_recorded").isNull(), "pending")
        .when(F.col("landed_at") > F.col("first_recorded_at"), "rewritten")
        .otherwise("consumed")
    )
    return both.select(
        "source_file",
        status.alias("status"),
        F.coalesce("times_recorded", F.lit(0)).cast("bigint").alias("times_recorded"),
        "first_recorded_at",
        "landed_at",
    )


def batch_day(source_file="source_file"):
    """The batch day named by the eight digits after the last ``quotes_`` in a file name, or NULL."""
    name = F.col(source_file) if isinstance(source_file, str) else source_file
    tail = F.substring_index(name, "quotes_", -1)
    digits = F.regexp_extract(tail, r"\A([0-9]{8})", 1)
    return F.when(F.instr(name, "quotes_") > 0, F.when(digits != "", F.try_to_date(digits, "yyyyMMdd")))


def late_files(listing: DataFrame, threshold: int = 1) -> DataFrame:
    """Files whose landing date (UTC) is more than ``threshold`` days after their batch day."""
    with_days = listing.select(
        "source_file",
        batch_day().alias("batch_date"),
        "landed_at",
    ).withColumn("days_late", F.datediff(utc_date("landed_at"), F.col("batch_date")).cast("int"))
    return with_days.where(F.col("batch_date").isNotNull() & (F.col("days_late") > threshold))
