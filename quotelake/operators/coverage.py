"""Coverage of Silver: per-symbol date spans and gaps, and watchlist symbols that fell behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _weekday_index(c):
    """Monday 0 through Sunday 6."""
    return F.weekday(c)


def weekdays_between(first, last):
    """Number of Monday-to-Friday dates from ``first`` to ``last`` inclusive, in closed form."""
    span = F.datediff(last, first) + 1
    d0 = _weekday_index(first)
    rest = span % 7
    head = F.greatest(F.lit(0), F.least(d0 + rest, F.lit(5)) - F.least(d0, F.lit(5)))
    wrap = F.greatest(F.lit(0), F.least(d0 + rest, F.lit(12)) - F.greatest(d0, F.lit(7)))
    return F.when(span > 0, (span / 7).cast("bigint") * 5 + head + wrap).otherwise(0)


def symbol_coverage(silver: DataFrame) -> DataFrame:
    """Per symbol: first and last date, distinct dates, and weekdays in between with no row."""
    per_day = silver.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).select("symbol", "date").distinct()
    is_weekday = _weekday_index("date") < 5
    per_symbol = per_day.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(is_weekday, 1)).alias("_weekdays_present"),
    )
    missing = weekdays_between(F.col("first_date"), F.col("last_date")) - F.col("_weekdays_present")
    return per_symbol.select("symbol", "first_date", "last_date", "days", missing.cast("bigint").alias("missing_weekdays"))


def watchlist_gaps(watchlist: DataFrame, silver: DataFrame, lag_days: int = 7) -> DataFrame:
    """Active watchlist symbols never loaded into Silver, or whose latest day is more than
    ``lag_days`` calendar days before the latest day of the whole market."""
    last_per_symbol = silver.groupBy("symbol").agg(F.max("date").alias("last_date"))
    market_last = silver.select(F.max("date")).scalar()
    active = watchlist.where(F.col("active")).select("symbol").distinct()
    joined = active.join(last_per_symbol, "symbol", "left")
    reason = (
        F.when(F.col("last_date").isNull(), "never_loaded")
        .when(F.datediff(market_last, F.col("last_date")) > lag_days, "stale")
    )
    return joined.select("symbol", "last_date", reason.alias("reason")).where(F.col("reason").isNotNull())
