"""What was known about a quote, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.quality import valid_quotes
from quotelake.operators.responses import flatten_payloads
from quotelake.operators.silver import SILVER_KEY, latest_per_key, union_batches


def quote_versions(records: DataFrame, listing: DataFrame, responses: DataFrame) -> DataFrame:
    """Every value that a symbol's price and volume of a day had, from when until when it was the known one.

    Values come from the valid Bronze records of listed files, known since the file landed, and from API
    responses, known since the request. Of values known since the same instant only one counts: that of the
    greatest source_file, then price, then volume; responses have no file and rank last. A value equal to
    the one before it adds nothing, and one that comes back later is a new version. ``known_until`` is null
    for the current version. One window per symbol and day orders its distinct instants, at most one for
    each file and request.
    """
    landed = valid_quotes(records).join(listing.select("source_file", F.col("landed_at").alias("known_from")), "source_file")
    requested = valid_quotes(flatten_payloads(responses).withColumn("source_file", F.lit(None).cast("string")), "requested_at")
    known = union_batches(landed, requested.withColumnRenamed("requested_at", "known_from").drop("source_file"))
    values = latest_per_key(known, ["source_file", "price", "volume"], keys=(*SILVER_KEY, "known_from"))
    by_time = Window.partitionBy(*SILVER_KEY).orderBy("known_from")
    value = F.struct("price", "volume")
    changes = values.withColumn("before", F.lag(value).over(by_time)).where(~value.eqNullSafe(F.col("before")))
    return changes.select(
        *SILVER_KEY, "price", "volume", "source_file", "known_from", F.lead("known_from").over(by_time).alias("known_until")
    )
