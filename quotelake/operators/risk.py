"""Figures over each symbol's price history: outlying prices and risk.

Silver holds one row per symbol and day, so a symbol's window is as long as the calendar, however
large the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_spikes(silver: DataFrame, reach: int = 5, factor: float = 2) -> DataFrame:
    """Silver rows whose price is more than ``factor`` times off what is typical around them.

    ``typical_price`` is the median price of the symbol's ``reach`` rows before and after, the row
    itself left out. A symbol's only row has no neighbours and is never reported.
    """
    by_day = Window.partitionBy("symbol").orderBy("date")
    around = F.concat(
        F.collect_list("price").over(by_day.rowsBetween(-reach, -1)),
        F.collect_list("price").over(by_day.rowsBetween(1, reach)),
    )
    size = F.size("around")
    middle = [F.get("around", F.floor(place).cast("int")) for place in ((size - 1) / 2, size / 2)]
    price, typical = F.col("price"), F.col("typical_price")
    return (
        silver.select("symbol", "date", "price", F.array_sort(around).alias("around"))
        .select("symbol", "date", "price", ((middle[0] + middle[1]) / 2).alias("typical_price"))
        .where((price > typical * factor) | (price < typical / factor))
    )


def risk_metrics(silver: DataFrame) -> DataFrame:
    """Per symbol: number of daily returns, their volatility, the deepest fall from a peak, and beta.

    A return compares a price with that of the symbol's previous day present. The market's return on a
    day is the mean over all symbols; beta is NULL where it does not vary. Only finite prices above 0
    count.
    """
    by_day = Window.partitionBy("symbol").orderBy("date")
    price = F.col("price")
    daily = silver.where((price > 0) & (price < float("inf"))).select(
        "symbol",
        "date",
        (price / F.lag("price").over(by_day) - 1).alias("change"),
        (price / F.max("price").over(by_day) - 1).alias("fall"),
    )
    market = daily.groupBy("date").agg(F.avg("change").alias("market"))
    paired = F.when(F.col("change").isNotNull(), F.col("market"))
    beta = F.covar_samp("change", "market") / F.nullif(F.var_samp(paired), F.lit(0.0))
    return daily.join(market, "date").groupBy("symbol").agg(
        F.count("change").alias("returns"),
        F.stddev_samp("change").alias("volatility"),
        F.min("fall").alias("max_drawdown"),
        F.when((F.count("change") > 1) & (F.min(paired) < F.max(paired)), beta).alias("beta"),
    )
