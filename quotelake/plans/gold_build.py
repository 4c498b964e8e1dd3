"""Building Gold from Silver, and reading it back by day range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.gold import gold_rows, in_date_range
from quotelake.sources.lake import Lake


def build_gold(lake: Lake, silver: DataFrame | None = None) -> DataFrame:
    """Recomputes Gold from all of Silver and writes it partitioned by day; returns Gold read back.

    Days present in Silver are replaced; other Gold days survive. A Silver table missing a
    required column fails with the list of missing columns before anything is written.
    """
    silver = lake.read_silver() if silver is None else silver
    lake.write_gold(gold_rows(silver))
    return lake.read_gold()


def refresh_gold_days(lake: Lake, touched_dates: DataFrame) -> DataFrame:
    """Rebuilds only the Gold days in ``touched_dates`` from Silver; returns those days read back.

    Only the months of these days are read from Silver, and from Gold only the days themselves: their
    number grows with the calendar, not with the quotes, so the driver may hold them.
    """
    days = sorted(r["date"] for r in touched_dates.select("date").distinct().collect())
    silver = lake.read_silver(sorted({f"{d:%Y-%m}" for d in days}))
    lake.write_gold(gold_rows(silver.where(F.col("date").isin(days))))
    if not days:
        return lake.read_gold().limit(0)
    return lake.read_gold().where(in_date_range(days[0], days[-1]) & F.col("date").isin(days))


def read_gold_range(lake: Lake, start: date | str, end: date | str) -> DataFrame:
    """Gold rows dated from ``start`` to ``end`` inclusive; only day partitions inside are read."""
    return lake.read_gold().where(in_date_range(start, end))
