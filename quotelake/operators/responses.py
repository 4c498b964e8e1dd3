"""Quote-API responses: classify each one and unnest its daily series into raw Bronze records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import batch_label, utc_date
from quotelake.schemas import API_FIELDS, SERIES_KEY

# Each entry is kept as JSON text first, so one that is not an object does not void the others.
_SERIES_SCHEMA = f"struct<`{SERIES_KEY}`: map<string, string>>"

# Raw text column for each API field of a daily entry.
_TEXT_NAMES = dict(zip(API_FIELDS, ("open_text", "high_text", "low_text", "close_text", "volume_text")))


def _series(body):
    """The daily series of a body: date -> JSON text of its entry, or NULL."""
    return F.from_json(body, _SERIES_SCHEMA)[SERIES_KEY]


def _later_entries(entries, i):
    return F.slice(entries, i + 2, F.size(entries) - i - 1)


def last_entries(entries):
    """Series entries (an array of key/value structs, in body order) with repeated date keys
    reduced to their last occurrence.

    JSON objects may repeat a key and the parser keeps every occurrence in order, so an entry
    survives only when no later entry has the same key. Bodies without repeats skip that test. Pass a column holding the entries, not the
    parsing expression: the lambda refers to it for every element. Bodies are small, so this stays
    a per-row expression with no shuffle.
    """
    keys = F.transform(entries, lambda e: e["key"])
    return F.when(F.size(F.array_distinct(keys)) == F.size(entries), entries).otherwise(F.filter(
        entries,
        lambda e, i: ~F.exists(_later_entries(entries, i), lambda x: x["key"] == e["key"]),
    ))


def response_status(body="body"):
    """``error`` (no body, not JSON, or not an object), ``no_series`` (an object without the
    daily-series key) or ``ok`` (anything else, even an empty series)."""
    body = F.col(body) if isinstance(body, str) else body
    keys = F.json_object_keys(body)
    # Inside brackets, text after the object makes the whole array invalid.
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string, string>>", {"allowSingleQuotes": "false"})) == 1
    return (
        F.when(body.isNull() | keys.isNull() | ~F.coalesce(alone, F.lit(False)), "error")
        .when(F.array_contains(keys, SERIES_KEY), "ok")
        .otherwise("no_series")
    )


def with_entries(responses: DataFrame) -> DataFrame:
    """Adds ``_entries``: the parsed daily series as an array of key/value structs, parsed once."""
    entries = F.transform(F.map_entries(_series("body")), lambda e: F.struct(
        e["key"].alias("key"), F.from_json(e["value"], "map<string, string>").alias("value")
    ))
    return responses.withColumn("_entries", F.when(response_status("body") == "ok", entries))


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per response with its status and number of distinct daily records (0 unless ok)."""
    parsed = with_entries(responses).withColumn("status", response_status("body"))
    records = F.when(F.col("status") == "ok", F.coalesce(F.size(last_entries(F.col("_entries"))), F.lit(0))).otherwise(0)
    return parsed.select(
        "response_id",
        "symbol",
        "status",
        records.cast("bigint").alias("records"),
    )


def flatten_payloads(responses: DataFrame) -> DataFrame:
    """One raw record per date entry of each response holding a daily series object.

    Values stay exactly as given; a missing field is NULL and extra fields are ignored. A date
    repeated inside one body counts once, with its last occurrence. Other bodies give no rows.
    """
    entry = F.explode(last_entries(F.col("_entries"))).alias("entry")
    exploded = with_entries(responses).select("response_id", "symbol", "requested_at", entry)
    return exploded.select(
        "response_id",
        "symbol",
        "requested_at",
        F.col("entry.key").alias("date"),
        *[F.col("entry.value").getItem(api).alias(name) for api, name in _TEXT_NAMES.items()],
    )


def landing_rows(responses: DataFrame) -> DataFrame:
    """Raw Bronze records to land, tagged with the YYYYMMDD batch day (UTC date of the request)."""
    flat = flatten_payloads(responses)
    return flat.select(
        batch_label(utc_date("requested_at")).alias("batch_date"),
        "symbol",
        "date",
        *_TEXT_NAMES.values(),
    )


def extraction_status(watchlist: DataFrame, classified: DataFrame) -> DataFrame:
    """Per active watchlist symbol and batch day: ok, no_series, error, or missing when no response.

    ``classified`` holds symbol, requested_at and status per response. The symbol-by-day grid is
    the output itself. Its day side is the sorted set of distinct request days, computed once as a
    scalar subquery and unnested per symbol.
    """
    per_day = classified.select("symbol", utc_date("requested_at").alias("batch_date"), "status")
    counts = per_day.groupBy("symbol", "batch_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max(F.when(F.col("status") == "ok", 1)).alias("_ok"),
        F.max(F.when(F.col("status") == "no_series", 1)).alias("_no_series"),
    )
    days = per_day.select(F.array_sort(F.collect_set("batch_date"))).scalar()
    active = watchlist.where(F.col("active")).select("symbol").distinct()
    grid = active.select("symbol", F.explode(days).alias("batch_date"))
    joined = grid.join(counts, ["symbol", "batch_date"], "left")
    status = (
        F.when(F.col("_ok") == 1, "ok")
        .when(F.col("_no_series") == 1, "no_series")
        .when(F.col("responses") > 0, "error")
        .otherwise("missing")
    )
    return joined.select(
        "symbol",
        "batch_date",
        status.alias("status"),
        F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
    )
