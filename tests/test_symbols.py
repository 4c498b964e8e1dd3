"""Spellings of made-up tickers."""

from __future__ import annotations

from quotelake.operators.symbols import unify_symbols


def test_only_clear_variants_take_the_watchlist_spelling(spark):
    watchlist = spark.createDataFrame([("AB.C",), ("Dup",), ("DUP",), ("low",), ("É",)], "symbol string")
    given = ["AB.C", "ab.c", " ＡＢ．ｃ　", " AB.C\r\n", "A B.C", "dup", "Dup", "LOW", "é", "É\u00a0", "new", "", None]
    wanted = ["AB.C", "AB.C", "AB.C", "AB.C", "A B.C", "dup", "Dup", "low", "é", "É", "new", "", None]
    records = spark.createDataFrame(list(enumerate(given)), "n int, symbol string")
    got = unify_symbols(records, watchlist)
    assert got.columns == records.columns
    assert [r.symbol for r in sorted(got.collect())] == wanted


def test_records_are_not_shuffled_by_symbol(spark):
    watchlist = spark.createDataFrame([("AB",)], "symbol string")
    records = spark.range(3).selectExpr("id", "CAST(id AS string) AS symbol")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = unify_symbols(records, watchlist)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
