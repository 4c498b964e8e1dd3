"""Exact grouped counts of a stream, kept on storage instead of in a state store.

Each micro-batch counts its own rows per group and writes them to a folder of its own, which a repeated
micro-batch writes again, so nothing is counted twice. A group's count is the sum over all folders. No state
grows with the stream's history, and counts of distinct values per coarser key follow from the same groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_group_counts(stream: DataFrame, keys, sink: str, checkpoint: str) -> StreamingQuery:
    """Drains the stream and writes the rows of each micro-batch counted per ``keys`` under ``sink``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_count"))
        counts.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:09d}")

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch).trigger(availableNow=True).start()


def final_group_counts(spark: SparkSession, sink: str, keys) -> DataFrame:
    """The count of every group over all that :func:`start_group_counts` has written."""
    written = spark.read.option("recursiveFileLookup", "true").parquet(sink)
    return written.groupBy(*keys).agg(F.sum("_count").alias("_count"))
