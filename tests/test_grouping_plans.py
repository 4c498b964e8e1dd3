"""Rows are grouped after their shuffle, so that reading a large split holds none of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelake.operators.quality import grouped_quotes
from quotelake.operators.silver import choose_incoming


def before_and_after_shuffle(group, spark, columns):
    """The plan of ``group`` below its only shuffle, and the plan above it."""
    rows = spark.range(4, numPartitions=2).select(*[F.col("id").cast("string").cast(kind).alias(c) for c, kind in columns.items()])
    above, below = group(rows)._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    return below, above


def test_records_are_grouped_after_the_shuffle(spark):
    columns = dict.fromkeys(["source_file", "symbol", "date", "close_text", "volume_text"], "string")
    before, after = before_and_after_shuffle(grouped_quotes, spark, columns)
    assert "Aggregate" in after and "Aggregate" not in before


def test_winners_are_chosen_after_the_shuffle(spark):
    columns = {"source_file": "string", "symbol": "string", "date": "date", "price": "double", "volume": "bigint"}
    before, after = before_and_after_shuffle(choose_incoming, spark, columns)
    assert "Aggregate" in after and "Aggregate" not in before and "Sort" not in before
