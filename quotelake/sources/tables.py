"""The lake's tables as exported into one folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAKE_TABLES = (
    "bronze_quotes", "bronze_files", "processed_files", "silver_quotes", "silver_files", "api_responses", "watchlist"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one exported table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class LakeTables:
    """Lazy access to the exported tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in LAKE_TABLES or name == "events":
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def stream_path(self, name: str) -> str:
        """The table as a file-stream source: a glob naming exactly it, since a stream source
        must be a folder or a pattern, not a single file."""
        return f"{self.folder.rstrip('/')}/{{{name}.parquet}}"
