"""Audits of Silver: how it grew, which of its data files are no longer needed, and where it departs
from the Bronze files it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.quality import valid_quotes
from quotelake.operators.silver import SILVER_KEY, latest_per_key


def snapshot_history(data_files: DataFrame) -> DataFrame:
    """Per committed load: the rows Silver then held, and how many more than at the commit before.

    ``data_files`` logs every Silver data file with the times it was committed and replaced. Each file
    adds its rows at the first and takes them away at the second, so a running sum gives every size
    without comparing files with snapshots. The sum runs over one row per commit time.
    """
    used = data_files.where(
        F.col("committed_at").isNotNull()
        & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("committed_at")))
    )
    added = used.select(F.col("committed_at").alias("at"), F.col("record_count").alias("change"))
    removed = used.where("replaced_at is not null").select("replaced_at", -F.col("record_count"))
    commits = data_files.where("committed_at is not null").select("run_id", "committed_at").distinct()
    by_time = Window.orderBy("at")
    sizes = (
        added.union(removed).union(commits.select("committed_at", F.lit(0).cast("bigint")))
        .groupBy("at").agg(F.sum("change").alias("change"))
        .select("at", F.sum("change").over(by_time).alias("row_count"))
        .join(commits.select(F.col("committed_at").alias("at")).distinct(), "at", "left_semi")
        .withColumn("added_rows", F.col("row_count") - F.lag("row_count", 1, 0).over(by_time))
    )
    return commits.join(sizes, F.col("committed_at") == F.col("at")).select(
        "run_id", "committed_at", "row_count", "added_rows"
    )


def removable_files(data_files: DataFrame, keep: int = 10) -> DataFrame:
    """Silver data files that none of the ``keep`` newest snapshots uses, and leftovers of crashed loads.

    Uncommitted files written since the latest commit may belong to a running load and are not listed.
    """
    newest = data_files.where("committed_at is not null").select("committed_at").distinct()
    kept = newest.orderBy(F.desc("committed_at")).limit(keep).agg(F.collect_list("committed_at")).scalar()
    used = F.exists(
        "kept",
        lambda at: (at >= F.col("committed_at")) & (F.col("replaced_at").isNull() | (at < F.col("replaced_at"))),
    )
    reason = F.when(F.col("committed_at").isNotNull(), F.when(~used, "expired")).when(
        F.col("written_at") < F.array_max("kept"), "crashed"
    )
    return (
        data_files.withColumn("kept", kept)
        .select("data_file", "size_bytes", reason.alias("reason"))
        .where("reason is not null")
    )


def stale_records(listing: DataFrame, ledger: DataFrame, raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Records of files rewritten after they were consumed that Silver lacks or holds with other values."""
    consumed = ledger.groupBy("source_file").agg(F.max("recorded_at").alias("consumed_at"))
    rewritten = listing.join(consumed, "source_file").where("landed_at > consumed_at").select("source_file")
    reloaded = latest_per_key(
        valid_quotes(raw.join(rewritten, "source_file", "left_semi")), ["price", "volume"], ("source_file", *SILVER_KEY)
    ).withColumnsRenamed({"price": "file_price", "volume": "file_volume"})
    current = silver.select(
        *SILVER_KEY,
        F.col("price").alias("silver_price"),
        F.col("volume").alias("silver_volume"),
        F.col("processed_at").alias("silver_processed_at"),
    )
    same = (F.col("file_price") == F.col("silver_price")) & (F.col("file_volume") == F.col("silver_volume"))
    return (
        reloaded.join(current, list(SILVER_KEY), "left")
        .where(~F.coalesce(same, F.lit(False)))
        .select("source_file", *SILVER_KEY, "file_price", "file_volume", "silver_price", "silver_volume", "silver_processed_at")
    )


def reconcile_silver(ledger: DataFrame, raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Symbol-days whose Silver row is not what the recorded load runs should have produced.

    Runs follow each other by their earliest record in the ledger. The last run that saw a valid row of
    a key decides it, so each file only needs the last of its runs, and one grouped maximum over
    (run, file, price, volume) stands for replaying every run.
    """
    runs = ledger.groupBy("run_id").agg(F.min("recorded_at").alias("started_at"))
    last_run = (
        ledger.join(runs, "run_id").groupBy("source_file").agg(F.max(F.struct("started_at", "run_id")).alias("run"))
    )
    loaded = valid_quotes(raw).join(last_run, "source_file")
    expected = latest_per_key(loaded, ["run", "source_file", "price", "volume"]).select(
        *SILVER_KEY, F.col("price").alias("expected_price"), F.col("volume").alias("expected_volume"), "source_file"
    )
    current = silver.select(*SILVER_KEY, F.col("price").alias("silver_price"), F.col("volume").alias("silver_volume"))
    problem = (
        F.when(F.col("silver_price").isNull(), "missing")
        .when(F.col("expected_price").isNull(), "unexplained")
        .when(
            (F.col("expected_price") != F.col("silver_price")) | (F.col("expected_volume") != F.col("silver_volume")),
            "different",
        )
    )
    return (
        expected.join(current, list(SILVER_KEY), "full_outer")
        .select(
            *SILVER_KEY, problem.alias("problem"), "expected_price", "expected_volume", "source_file",
            "silver_price", "silver_volume",
        )
        .where("problem is not null")
    )
