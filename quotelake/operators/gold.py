"""Gold: one aggregated row per (symbol, date), plus the day-level views of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.dates import date_parts, partition_labels
from quotelake.functions.parsing import parse_day
from quotelake.operators.quality import TYPED_COLUMNS, valid_quotes
from quotelake.schemas import GOLD_COLUMNS, SILVER_COLUMNS, normalize_columns, require_columns


def prepare_silver(silver: DataFrame) -> DataFrame:
    """Normalises column names, checks the five Silver columns and types a text date."""
    df = require_columns(normalize_columns(silver), SILVER_COLUMNS)
    if isinstance(df.schema["date"].dataType, T.StringType):
        df = df.withColumn("date", parse_day("date"))
    elif not isinstance(df.schema["date"].dataType, T.DateType):
        df = df.withColumn("date", F.to_date("date"))
    return df


def gold_rows(silver: DataFrame) -> DataFrame:
    """Gold over Silver: per (symbol, date) the mean, highest and lowest price, mean volume and the
    latest processing time, with integer date parts. Rows with a NULL symbol or date are dropped."""
    df = prepare_silver(silver)
    agg = (
        df.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(
            F.avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
            F.min("price").alias("min_price"),
            F.avg("volume").alias("avg_volume"),
            F.max("processed_at").alias("last_pipeline_run"),
        )
    )
    return agg.select(*GOLD_COLUMNS[:7], *[v.alias(k) for k, v in date_parts("date").items()])


def bronze_daily_rollup(raw: DataFrame) -> DataFrame:
    """Per (symbol, date) over the valid Bronze records of all files, after removing exact repeats
    within each file: mean, highest and lowest price, mean volume and the number of records.

    The repeat removal groups by all five typed columns and the rollup then groups by the key; both
    steps aggregate partially before their shuffle, so one hot symbol does not load one task.
    """
    distinct = valid_quotes(raw).select(*TYPED_COLUMNS).distinct()
    return distinct.groupBy("symbol", "date").agg(
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.avg("volume").alias("avg_volume"),
        F.count(F.lit(1)).alias("records"),
    )


def gold_partition_counts(gold: DataFrame) -> DataFrame:
    """One row per Gold day: its zero-padded year, month and day labels and its number of rows."""
    per_day = gold.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    labels = partition_labels("date")
    return per_day.select(labels["year"].alias("year"), labels["month"].alias("month"), labels["day"].alias("day"), "rows")


def in_date_range(start, end, year="year", month="month", day="day"):
    """A filter on the partition columns that keeps days from ``start`` to ``end`` inclusive.

    Because it names only partition columns, Spark prunes the day directories outside the range.
    """
    day_col = F.make_date(F.col(year), F.col(month), F.col(day))
    return day_col.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
