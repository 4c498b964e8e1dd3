"""The stages in order: land stored responses as Bronze, load new Bronze into Silver, rebuild Gold."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans import gold_build, landing, silver_load
from quotelake.sources.bronze import BronzeFolder, BronzeUnion
from quotelake.sources.lake import Lake


@dataclass
class PipelineReport:
    landing: landing.LandingReport
    load: silver_load.LoadReport
    gold: DataFrame


def run_pipeline(
    spark: SparkSession,
    responses: DataFrame,
    lake: Lake,
    run_ts: datetime,
    history=None,
    run_id: str | None = None,
) -> PipelineReport:
    """Lands ``responses`` as one Bronze batch per day under the lake, loads every Bronze file the
    ledger has not seen (the lake's own batches, plus ``history``, another Bronze source, when
    given) into Silver, then recomputes Gold from all of Silver. Marts are a separate step.
    """
    run_id = run_id or silver_load.run_id_for(run_ts)
    landed = landing.land_bronze(lake, responses, run_id=run_id)
    own = BronzeFolder(spark, lake.root)
    bronze = own if history is None else BronzeUnion(history, own)
    load = silver_load.load_files(spark, bronze, lake, run_ts, run_id=run_id)
    gold = gold_build.build_gold(lake)
    return PipelineReport(landing=landed, load=load, gold=gold)
