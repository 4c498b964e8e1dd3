"""Silver: pick one value per (symbol, date) and merge incoming loads into the existing table.

The winner of a key is chosen with one grouped ``max`` over a struct whose fields are the
tie-break order. That is a single shuffle by symbol and date, so a symbol that holds a large share of
all rows is spread by its days. Rows are sorted by key only after the shuffle: a task that reads a
large split passes its rows on and holds none of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.parsing import is_valid_quote, parse_day, parse_price, parse_whole_number

SILVER_KEY = ("symbol", "date")


def latest_per_key(rows: DataFrame, order_by, keys=SILVER_KEY, carry=()) -> DataFrame:
    """Keeps, per key, the row greatest in ``order_by`` (a list of columns compared in order).

    ``carry`` lists further columns taken from the winning row. Ties on every ordering column are
    broken by the carried columns, so the result is deterministic.
    """
    order_by = list(order_by)
    carry = [c for c in carry if c not in order_by]
    fields = order_by + carry
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return rows.repartition(*keys).groupBy(*keys).agg(best).select(*keys, *[F.col("_best." + c).alias(c) for c in fields])


def choose_incoming(valid_rows: DataFrame) -> DataFrame:
    """One row per (symbol, date) of valid incoming rows: greatest source_file, then price, then volume."""
    return latest_per_key(valid_rows, ["source_file", "price", "volume"])


def upsert_silver(existing: DataFrame, incoming: DataFrame, run_ts) -> DataFrame:
    """Merges valid incoming rows into Silver: insert new keys, replace matching keys, keep the rest.

    ``incoming`` holds valid typed rows (source_file, symbol, date, price, volume), not yet reduced
    to one per key. ``run_ts`` is the time of the run they belong to, later than that of every earlier
    run; it may be a column of ``incoming`` when they belong to several. Each key takes the greatest
    (processed_at, source_file, price, volume), so a newer run wins over an older one, and rows of
    the same run compete on equal terms even if they arrive in parts: the result does not depend on
    how a run was split or whether a part was repeated. Nothing is deleted.

    Returns the Silver snapshot columns, with ``source_file`` naming the winning Bronze file.
    """
    run_ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts)
    new = incoming.select("symbol", "date", "price", "volume", run_ts.cast("timestamp").alias("processed_at"), "source_file")
    merged = latest_per_key(union_batches(existing, new), ["processed_at", "source_file", "price", "volume"])
    return merged.select("symbol", "date", "price", "volume", "processed_at", "source_file")


def union_batches(*batches: DataFrame) -> DataFrame:
    """UNION ALL of batches aligned by column name; a column missing from a batch becomes NULL."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def silver_ohlcv(raw: DataFrame, round_prices: int | None = None) -> DataFrame:
    """The open-high-low-close-volume shape: one row per (symbol, date) with a valid record.

    All five values come from the record with the greatest (source_file, close, volume); open, high
    and low are typed like close but do not affect validity. ``round_prices`` rounds the four
    prices half-to-even to that many decimals after the choice; by default nothing is rounded.
    """
    typed = raw.select(
        "source_file",
        "symbol",
        parse_day("date").alias("date"),
        parse_price("open_text").alias("open"),
        parse_price("high_text").alias("high"),
        parse_price("low_text").alias("low"),
        parse_price("close_text").alias("close"),
        parse_whole_number("volume_text").alias("volume"),
    ).where(is_valid_quote(price="close"))
    best = latest_per_key(typed, ["source_file", "close", "volume"], carry=["open", "high", "low"])
    prices = ["open", "high", "low", "close"]
    if round_prices is not None:
        best = best.withColumns({c: F.bround(c, round_prices) for c in prices})
    return best.select("symbol", "date", *prices, "volume")


def revised_quotes(valid_rows: DataFrame) -> DataFrame:
    """Symbol-days whose valid values differ across records: number of distinct (price, volume)
    versions, lowest and highest price seen, and the finally chosen price and volume."""
    agg = valid_rows.groupBy(*SILVER_KEY).agg(
        F.count_distinct("price", "volume").alias("versions"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max(F.struct("source_file", "price", "volume")).alias("_best"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "symbol",
        "date",
        "versions",
        "min_price",
        "max_price",
        F.col("_best.price").alias("final_price"),
        F.col("_best.volume").alias("final_volume"),
    )
