"""Landing stored quote-API responses as raw Bronze batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.files import batch_day
from quotelake.operators.responses import classify_responses, landing_rows
from quotelake.sources.bronze import BronzeFolder, land_batches
from quotelake.sources.lake import Lake


@dataclass
class LandingReport:
    """The batches landed, as a listing, and the status of every response."""

    batches: DataFrame
    status: DataFrame


def land_bronze(lake: Lake, responses: DataFrame, run_id: str = "landing") -> LandingReport:
    """Writes one raw JSON batch per batch day, ``01-bronze/quotes_<YYYYMMDD>.json``.

    Each usable response contributes one record per date entry, values as given; unusable responses
    contribute nothing and do not stop the others. A rerun for a batch day replaces that day's
    batch under the same name, so a load that has consumed it does not load it again. Every response's
    status is appended to the ``response_status`` audit table.
    """
    status = classify_responses(responses).withColumn("run_id", F.lit(run_id))
    lake.append_table("response_status", status)
    return LandingReport(land_batches(lake.spark, lake.root, landing_rows(responses)), status)


def landed_records(lake: Lake, batches: DataFrame | None = None) -> DataFrame:
    """The raw records of landed batches, all of them by default, tagged with their batch day as text."""
    bronze = BronzeFolder(lake.spark, lake.root)
    records = bronze.records(bronze.batches() if batches is None else batches)
    return records.withColumn("batch_date", F.date_format(batch_day(), "yyyyMMdd"))
