"""Column helpers and shared storage used by several text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.session import work_folder

#: A word for counting and shingling: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: str | Column = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hashed_remainder(key: str, modulus: int) -> Column:
    """``crc32`` of the key's decimal text, modulo ``modulus``: a stable way to split documents."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes the rows under the cluster's shared checkpoint folder and reads them back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark: SparkSession = df.sparkSession
    path = work_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def input_splits(df: DataFrame) -> int:
    """How many tasks read the input; grows with its bytes, so group counts can follow it."""
    return max(df.rdd.getNumPartitions(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


#: Rows of ids that may be broadcast; some 30 MB in memory.
BROADCAST_ROWS = 1_000_000


def keep_listed(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose id is in the one column of ``ids``.

    A list of known small size is broadcast, so texts are not shuffled to find a few of them; a
    longer one is joined by shuffle. ``ids`` is counted first and should be a stored table.
    """
    listed = ids.toDF("listed_id")
    if listed.count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)
    return docs.join(listed, F.col(key) == F.col("listed_id"), "left_semi")
