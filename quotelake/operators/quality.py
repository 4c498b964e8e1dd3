"""Typing, validation and exact-repeat handling of raw Bronze records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.parsing import is_malformed_day, is_valid_quote, parse_day, parse_price, parse_whole_number
from quotelake.operators.files import batch_day
from quotelake.schemas import RAW_TEXT_COLUMNS

TYPED_COLUMNS = ("source_file", "symbol", "date", "price", "volume")
QUOTE_KEY = ("symbol", "date", "price", "volume")


def typed_quotes(raw: DataFrame, *others: str) -> DataFrame:
    """One typed row per raw record: close becomes price, volume a whole number, date a DATE.

    Open, high and low are dropped, ``others`` are kept; unparseable text becomes NULL.
    """
    return raw.select(
        "source_file",
        "symbol",
        parse_day("date").alias("date"),
        parse_price("close_text").alias("price"),
        parse_whole_number("volume_text").alias("volume"),
        *others,
    )


def with_validity(typed: DataFrame) -> DataFrame:
    """Adds the boolean ``valid`` column of the quality rule."""
    return typed.withColumn("valid", is_valid_quote())


def valid_quotes(raw: DataFrame, *others: str) -> DataFrame:
    """Typed records that pass the quality rule, with ``others`` kept; so are exact repeats."""
    return typed_quotes(raw, *others).where(is_valid_quote())


def quarantine_quotes(raw: DataFrame) -> DataFrame:
    """Raw records, unchanged, that fail the quality rule; repeats are kept."""
    valid = is_valid_quote(
        F.col("symbol"),
        parse_day("date"),
        parse_price("close_text"),
        parse_whole_number("volume_text"),
    )
    return raw.where(~valid).select("source_file", *RAW_TEXT_COLUMNS)


def dedup_exact(raw: DataFrame) -> DataFrame:
    """Distinct valid typed records per file. Rows differing only in open, high or low collapse."""
    return valid_quotes(raw).select(*TYPED_COLUMNS).distinct()


def grouped_quotes(raw: DataFrame) -> DataFrame:
    """Raw records typed and reduced to one row per file and distinct valid quote, with their count ``n``.

    The invalid records of a file are one group without values. ``malformed_dates`` counts the records
    whose date is a text that names no day. All that a load needs follows from these rows, so
    records are read and typed once. They are shuffled before they are grouped: nearly all are distinct, so
    grouping them where they are read would hold a whole split of a well compressed table in memory.
    No file's valid records need to meet in one task.
    """
    typed = with_validity(typed_quotes(raw.withColumn("malformed", is_malformed_day("date")), "malformed"))
    values = [F.when(F.col("valid"), F.col(c)).alias(c) for c in QUOTE_KEY]
    keys = ["source_file", "valid", *QUOTE_KEY]
    return typed.select("source_file", "valid", *values, "malformed").repartition(*keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("malformed").alias("malformed_dates")
    )


def counts_per_file(grouped: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Total, distinct valid and remaining records per file, from :func:`grouped_quotes`.

    With ``files``, every listed file gets a row, zeros for files without records.
    """
    counts = grouped.groupBy("source_file").agg(
        F.sum("n").alias("total_records"),
        F.count_if("valid").alias("valid_records"),
    )
    if files is not None:
        counts = files.select("source_file").distinct().join(counts, "source_file", "left")
    total = F.coalesce("total_records", F.lit(0)).cast("bigint")
    valid = F.coalesce("valid_records", F.lit(0)).cast("bigint")
    return counts.select(
        "source_file",
        total.alias("total_records"),
        valid.alias("valid_records"),
        (total - valid).alias("invalid_records"),
    )


def malformed_dates_per_file(grouped: DataFrame) -> DataFrame:
    """Files holding records with a malformed date, and how many, from :func:`grouped_quotes`."""
    counts = grouped.groupBy("source_file").agg(F.sum("malformed_dates").alias("malformed_dates"))
    return counts.where(F.col("malformed_dates") > 0)


def file_quality_counts(raw: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Per file: raw records, distinct valid records, and the rest as invalid.

    Exact repeats therefore count as invalid, while records that later lose to another file count
    as valid.
    """
    return counts_per_file(grouped_quotes(raw), listing)


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Files holding exactly repeated raw records, with the number of extra copies.

    All eight raw columns are compared, NULL equal to NULL.
    """
    cols = ["source_file", *RAW_TEXT_COLUMNS]
    per_row = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("source_file")
        .agg(
            (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("duplicate_rows") > 0)
        .select("source_file", "duplicate_rows", "distinct_rows")
    )


def quality_by_batch_day(per_file: DataFrame) -> DataFrame:
    """Per batch day (from each file's name): files, records, distinct valid records and the share
    of records that are invalid. ``per_file`` is :func:`file_quality_counts` output; files whose
    name carries no batch day are grouped under a NULL day."""
    per_day = per_file.groupBy(batch_day("source_file").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("total_records").alias("records"),
        F.sum("valid_records").alias("valid_records"),
    )
    invalid_share = F.try_divide(F.col("records") - F.col("valid_records"), F.col("records"))
    return per_day.select(
        "batch_date",
        F.col("files").cast("bigint"),
        F.col("records").cast("bigint"),
        F.col("valid_records").cast("bigint"),
        invalid_share.alias("invalid_share"),
    )
