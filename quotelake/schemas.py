"""Declared schemas of every layer, and the column checks the Gold build relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Field names of one daily entry in a quote-API response, in the order the API returns them.
API_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")

# Raw Bronze text columns: the five API fields under plain names, then symbol and date.
RAW_TEXT_COLUMNS = ("open_text", "high_text", "low_text", "close_text", "volume_text", "symbol", "date")

# A Bronze record as read from a table export or a JSON batch, tagged with the file that held it.
BRONZE_RECORD_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
)

# A raw JSON Bronze record as the extraction writes it: API names plus symbol and date, all text.
BRONZE_JSON_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in API_FIELDS]
    + [T.StructField("symbol", T.StringType(), True), T.StructField("date", T.StringType(), True)]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("size_bytes", T.LongType(), True),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("recorded_at", T.TimestampType(), True),
    ]
)

SILVER_COLUMNS = ("symbol", "date", "price", "volume", "processed_at")

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
        T.StructField("processed_at", T.TimestampType(), True),
    ]
)

# Silver snapshots also keep the Bronze file each value came from (null for rows of unknown origin).
SILVER_SNAPSHOT_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)]
)

GOLD_COLUMNS = (
    "symbol",
    "date",
    "avg_price",
    "max_price",
    "min_price",
    "avg_volume",
    "last_pipeline_run",
    "year",
    "month",
    "day",
)

GOLD_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in GOLD_COLUMNS[2:6]]
    + [T.StructField("last_pipeline_run", T.TimestampType())]
    + [T.StructField(c, T.IntegerType()) for c in GOLD_COLUMNS[7:]]
)

OHLCV_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), False),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# The JSON key holding the daily series in a quote-API response.
SERIES_KEY = "Time Series (Daily)"


class SchemaError(ValueError):
    """Raised when a table lacks required columns or has ambiguous column names."""


def normalized_names(names) -> list[str]:
    """Lower-case and strip each column name."""
    return [n.strip().lower() for n in names]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to their lower-cased, stripped form; fail if two names collide."""
    names = normalized_names(df.columns)
    seen: dict[str, str] = {}
    clashes = []
    for original, name in zip(df.columns, names):
        if name in seen:
            clashes.append(f"{seen[name]!r} and {original!r} -> {name!r}")
        seen[name] = original
    if clashes:
        raise SchemaError("Column names collide after normalising: " + "; ".join(clashes))
    return df.toDF(*names)


def require_columns(df: DataFrame, required=SILVER_COLUMNS) -> DataFrame:
    """Fail with the list of missing columns; extra columns pass."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise SchemaError(f"Missing required columns: {missing}")
    return df
