"""Building the three per-symbol marts from Gold, and keeping them up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import month_label
from quotelake.operators.marts import (
    avg_price_mart, metrics_of_parts, month_parts, price_variation_mart, symbol_metrics, total_volume_mart
)
from quotelake.sources.lake import Lake

MARTS = {"avg_price": avg_price_mart, "total_volume": total_volume_mart, "price_variation": price_variation_mart}


def _write_marts(lake: Lake) -> DataFrame:
    metrics = metrics_of_parts(lake.read_month_parts())
    for name, mart in MARTS.items():
        lake.write_mart(name, mart(metrics))
    return metrics


def build_marts(lake: Lake, gold: DataFrame | None = None) -> DataFrame:
    """Reads every Gold day once and writes the avg_price, total_volume and price_variation marts.

    The partial results per symbol and month are stored, and the marts are made from them. Returns the
    per-symbol measures.
    """
    lake.write_month_parts(month_parts(lake.read_gold() if gold is None else gold))
    return _write_marts(lake)


def refresh_marts(lake: Lake, incoming: DataFrame) -> DataFrame:
    """Brings the marts up to date after a load whose valid rows are ``incoming``; returns its symbols' measures.

    Gold must hold the load's days already. Only the months that the load touched are read from it; the
    partial results of all other months are those of the last build or refresh. The marts are then
    the same as after a full build. The list of months is all that reaches the driver.
    """
    months = sorted(r["month"] for r in incoming.select(month_label("date").alias("month")).distinct().collect())
    in_months = F.concat_ws("-", F.format_string("%04d", "year"), F.format_string("%02d", "month")).isin(months)
    lake.write_month_parts(month_parts(lake.read_gold().where(in_months)), months)
    return _write_marts(lake).join(incoming.select("symbol").distinct(), "symbol", "left_semi")


def write_one_mart(lake: Lake, name: str, gold: DataFrame) -> DataFrame:
    """Writes a single mart from Gold and returns it read back in its stored order."""
    lake.write_mart(name, MARTS[name](symbol_metrics(gold)))
    return lake.read_mart(name)
