"""Trend figures that a stock chart shows beside the price.

Silver holds one row per symbol and day, so a symbol's history is as long as the calendar, however
large the table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rises or falls that relative strength averages at first, and the inverse weight of each later one.
STRENGTH_DAYS = 14
TRENDS = "symbol string, date date, price double, sma_20 double, sma_50 double, high_52w double, low_52w double, rsi_14 double"


def _smoothed(moves: pd.Series) -> pd.Series:
    """The plain mean of the first moves, into which each later one enters with a fixed weight."""
    later = moves.iloc[STRENGTH_DAYS:].copy()
    if len(later):
        later.iloc[0] = moves.iloc[1 : STRENGTH_DAYS + 1].mean()
    return later.ewm(alpha=1 / STRENGTH_DAYS, adjust=False).mean()


def _with_strength(history: pd.DataFrame) -> pd.DataFrame:
    history = history.sort_values("date", ignore_index=True)
    change = history["price"].diff()
    gain, loss = _smoothed(change.clip(lower=0)), _smoothed(-change.clip(upper=0))
    total = gain + loss
    return history.assign(rsi_14=(100 * gain / total.where(total > 0)).astype(float))


def trend_indicators(silver: DataFrame) -> DataFrame:
    """Per symbol and day: moving averages, the range of 52 weeks, and relative strength.

    ``sma_20`` and ``sma_50`` are means over so many rows, NULL before there are enough. The range
    covers 364 days up to the row's own. ``rsi_14`` is the smoothed mean rise as a percentage of mean
    rise and fall together; it is NULL on the first 14 rows and while the price has not moved. Rows
    without a finite price are left out, and missing days are skipped over.
    """
    by_day = Window.partitionBy("symbol").orderBy("date")
    year = Window.partitionBy("symbol").orderBy(F.unix_date("date")).rangeBetween(-363, 0)

    def mean_of(rows: int) -> Column:
        return F.when(F.row_number().over(by_day) >= rows, F.avg("price").over(by_day.rowsBetween(1 - rows, 0)))

    return (
        silver.where(F.abs("price") < float("inf"))
        .select(
            "symbol", "date", "price", mean_of(20).alias("sma_20"), mean_of(50).alias("sma_50"),
            F.max("price").over(year).alias("high_52w"), F.min("price").over(year).alias("low_52w"),
        )
        .groupBy("symbol").applyInPandas(_with_strength, TRENDS)
    )
