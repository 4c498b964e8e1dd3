"""One spelling for each ticker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full-width characters and small letters, and what they are compared as.
VARIANTS = "".join(map(chr, range(0xFF01, 0xFF5F))) + "abcdefghijklmnopqrstuvwxyz"
PLAIN = "".join(map(chr, range(0x21, 0x7F))).upper() + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\r\u00a0\u3000"


def symbol_key(symbol: str | Column) -> Column:
    """What equal tickers have in common: case, character width and blanks around them do not count."""
    return F.btrim(F.translate(symbol, VARIANTS, PLAIN), F.lit(BLANKS))


def unify_symbols(records: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Bronze records with each symbol spelt as in the watchlist.

    A symbol that is not in the watchlist as written takes the spelling of the one watchlist symbol with
    the same :func:`symbol_key`. Where there is none, or more than one, it stays. The watchlist is sent to
    every task, so records stay where they are read, however many of them one symbol has.
    """
    listed = watchlist.select("symbol").distinct()
    unique = listed.groupBy(symbol_key("symbol").alias("listed_key")).agg(F.min("symbol").alias("spelling"), F.count("*").alias("n"))
    unique = unique.where("n = 1").select("listed_key", "spelling")
    # A listed symbol that alone has its key is its own spelling.
    spelt = records.join(F.broadcast(unique), symbol_key(records["symbol"]) == unique["listed_key"], "left")
    return spelt.withColumn("symbol", F.coalesce("spelling", "symbol")).select(*records.columns)
