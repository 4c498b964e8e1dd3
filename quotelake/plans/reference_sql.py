"""Reference SQL, for DuckDB, of what the table queries return.

Each constant is one SELECT over views named like the exported tables (``bronze_quotes``,
``bronze_files``, ``processed_files``, ``silver_quotes``, ``silver_files``, ``api_responses``, ``watchlist``). They
state the results independently of the Spark plans and serve as test oracles. Timestamps are read in
UTC (``SET TimeZone = 'UTC'``). Jobs that take a run time use the default one: midnight UTC after
the latest landing, ledger and Silver time.
"""

from __future__ import annotations

from quotelake.operators.symbols import BLANKS, PLAIN, VARIANTS

# Raw records typed like the quality rules: strict number, whole number and YYYY-MM-DD parsing.
TYPED_BRONZE = r"""
typed AS (
  SELECT source_file, open_text, high_text, low_text, close_text, volume_text, symbol, date AS date_text,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d,
    TRY_CAST(NULLIF(regexp_extract(close_text,
      '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:infinity|inf))\s*$', 1), '') AS DOUBLE) AS price,
    TRY_CAST(NULLIF(regexp_extract(volume_text, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS volume
  FROM bronze_quotes
),
flagged AS (
  SELECT *, COALESCE(symbol IS NOT NULL AND d IS NOT NULL AND price > 0 AND volume >= 0, false) AS valid
  FROM typed
)"""

DEFAULT_RUN_TS = r"""
run AS (
  SELECT CAST(date_trunc('day', max(m)) + INTERVAL 1 DAY AS TIMESTAMP) AS run_ts FROM (
    SELECT CAST(max(landed_at) AS TIMESTAMP) AS m FROM bronze_files
    UNION ALL SELECT CAST(max(recorded_at) AS TIMESTAMP) FROM processed_files
    UNION ALL SELECT CAST(max(processed_at) AS TIMESTAMP) FROM silver_quotes)
)"""

PENDING_FILES = r"""
SELECT f.source_file, CAST(f.landed_at AS TIMESTAMP) AS landed_at
FROM bronze_files f
WHERE NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.source_file = f.source_file)
"""

TYPED_RECORDS = f"""
WITH {TYPED_BRONZE}
SELECT source_file, symbol, d AS date, price, volume FROM typed
"""

VALID_RECORDS = f"""
WITH {TYPED_BRONZE}
SELECT source_file, symbol, d AS date, price, volume FROM flagged WHERE valid
"""

QUARANTINED_RECORDS = f"""
WITH {TYPED_BRONZE}
SELECT source_file, open_text, high_text, low_text, close_text, volume_text, symbol, date_text AS date
FROM flagged WHERE NOT valid
"""

DISTINCT_VALID_RECORDS = f"""
WITH {TYPED_BRONZE}
SELECT DISTINCT source_file, symbol, d AS date, price, volume FROM flagged WHERE valid
"""

QUALITY_PER_FILE = f"""
WITH {TYPED_BRONZE},
tot AS (SELECT source_file, count(*) AS n FROM bronze_quotes GROUP BY source_file),
val AS (SELECT source_file, count(*) AS n FROM (
          SELECT DISTINCT source_file, symbol, d, price, volume FROM flagged WHERE valid) GROUP BY source_file)
SELECT f.source_file,
       CAST(COALESCE(tot.n, 0) AS BIGINT) AS total_records,
       CAST(COALESCE(val.n, 0) AS BIGINT) AS valid_records,
       CAST(COALESCE(tot.n, 0) - COALESCE(val.n, 0) AS BIGINT) AS invalid_records
FROM (SELECT DISTINCT source_file FROM bronze_files) f
LEFT JOIN tot USING (source_file) LEFT JOIN val USING (source_file)
"""

QUALITY_TREND = f"""
WITH q AS ({QUALITY_PER_FILE.strip()}),
d AS (
  SELECT q.*, CASE WHEN strpos(source_file, 'quotes_') > 0 THEN
      TRY_STRPTIME(regexp_extract(split_part(source_file, 'quotes_', -1), '^([0-9]{{8}})', 1), '%Y%m%d')::DATE END AS batch_date
  FROM q
)
SELECT batch_date, CAST(count(*) AS BIGINT) AS files, CAST(sum(total_records) AS BIGINT) AS records,
       CAST(sum(valid_records) AS BIGINT) AS valid_records,
       CASE WHEN sum(total_records) = 0 THEN NULL
            ELSE CAST(sum(total_records) - sum(valid_records) AS DOUBLE) / sum(total_records) END AS invalid_share
FROM d GROUP BY batch_date
"""

REPEATED_RECORDS = r"""
WITH per_row AS (
  SELECT source_file, count(*) AS copies FROM bronze_quotes
  GROUP BY source_file, open_text, high_text, low_text, close_text, volume_text, symbol, date
)
SELECT source_file, CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM per_row GROUP BY source_file HAVING sum(copies) > count(*)
"""

OHLCV_SILVER = f"""
WITH {TYPED_BRONZE},
o AS (
  SELECT symbol, d AS date,
    TRY_CAST(NULLIF(regexp_extract(open_text,
      '^\\s*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:infinity|inf))\\s*$', 1), '') AS DOUBLE) AS open,
    TRY_CAST(NULLIF(regexp_extract(high_text,
      '^\\s*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:infinity|inf))\\s*$', 1), '') AS DOUBLE) AS high,
    TRY_CAST(NULLIF(regexp_extract(low_text,
      '^\\s*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:infinity|inf))\\s*$', 1), '') AS DOUBLE) AS low,
    price AS close, volume,
    source_file
  FROM flagged WHERE valid
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY source_file DESC, close DESC, volume DESC,
                               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  FROM o
)
SELECT symbol, date, open, high, low, close, volume FROM r WHERE rn = 1
"""

BRONZE_ROLLUP = f"""
WITH {TYPED_BRONZE},
dist AS (SELECT DISTINCT source_file, symbol, d, price, volume FROM flagged WHERE valid)
SELECT symbol, d AS date, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       avg(volume) AS avg_volume, CAST(count(*) AS BIGINT) AS records
FROM dist GROUP BY symbol, d
"""

REVISIONS = f"""
WITH {TYPED_BRONZE},
v AS (SELECT * FROM flagged WHERE valid),
agg AS (
  SELECT symbol, d, CAST(count(DISTINCT (price, volume)) AS BIGINT) AS versions,
         min(price) AS min_price, max(price) AS max_price,
         arg_max(price, (source_file, price, volume)) AS final_price,
         arg_max(volume, (source_file, price, volume)) AS final_volume
  FROM v GROUP BY symbol, d
)
SELECT symbol, d AS date, versions, min_price, max_price, final_price, final_volume FROM agg WHERE versions >= 2
"""

LEDGER_RECONCILIATION = r"""
WITH rec AS (
  SELECT source_file, count(*) AS times_recorded, CAST(min(recorded_at) AS TIMESTAMP) AS first_recorded_at
  FROM processed_files GROUP BY source_file
),
lst AS (SELECT source_file, CAST(landed_at AS TIMESTAMP) AS landed_at FROM bronze_files)
SELECT COALESCE(lst.source_file, rec.source_file) AS source_file,
  CASE WHEN lst.source_file IS NULL THEN 'missing'
       WHEN rec.source_file IS NULL THEN 'pending'
       WHEN lst.landed_at > rec.first_recorded_at THEN 'rewritten'
       ELSE 'consumed' END AS status,
  CAST(COALESCE(rec.times_recorded, 0) AS BIGINT) AS times_recorded,
  rec.first_recorded_at, lst.landed_at
FROM lst FULL OUTER JOIN rec ON lst.source_file = rec.source_file
"""

LATE_LANDINGS = r"""
WITH b AS (
  SELECT source_file, CAST(landed_at AS TIMESTAMP) AS landed_at,
    CASE WHEN strpos(source_file, 'quotes_') > 0 THEN
      TRY_STRPTIME(regexp_extract(split_part(source_file, 'quotes_', -1), '^([0-9]{8})', 1), '%Y%m%d')::DATE END AS batch_date
  FROM bronze_files
)
SELECT source_file, batch_date, landed_at, CAST(CAST(landed_at AS DATE) - batch_date AS INTEGER) AS days_late
FROM b WHERE batch_date IS NOT NULL AND CAST(landed_at AS DATE) - batch_date > 1
"""

# Silver after one load of the unconsumed files into the exported Silver, as CTEs ending in new_silver.
INCREMENTAL_SILVER_CTES = f"""
{TYPED_BRONZE}, {DEFAULT_RUN_TS},
new_files AS (
  SELECT DISTINCT source_file FROM bronze_files f
  WHERE NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.source_file = f.source_file)
),
best AS (
  SELECT symbol, d AS date, price, volume,
    ROW_NUMBER() OVER (PARTITION BY symbol, d ORDER BY source_file DESC, price DESC, volume DESC) AS rn
  FROM flagged WHERE valid AND source_file IN (SELECT source_file FROM new_files)
),
new_silver AS (
  SELECT symbol, date, price, volume, (SELECT run_ts FROM run) AS processed_at FROM best WHERE rn = 1
  UNION ALL
  SELECT s.symbol, s.date, s.price, s.volume, CAST(s.processed_at AS TIMESTAMP)
  FROM (SELECT DISTINCT * FROM silver_quotes) s
  WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.rn = 1 AND b.symbol = s.symbol AND b.date = s.date)
)"""

INCREMENTAL_LOAD = f"WITH {INCREMENTAL_SILVER_CTES} SELECT * FROM new_silver"

LOAD_SUMMARY = f"""
WITH {TYPED_BRONZE},
new_files AS (
  SELECT DISTINCT source_file FROM bronze_files f
  WHERE NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.source_file = f.source_file)
),
incoming AS (SELECT * FROM flagged WHERE source_file IN (SELECT source_file FROM new_files)),
best AS (SELECT DISTINCT symbol, d FROM incoming WHERE valid),
existing AS (SELECT DISTINCT symbol, date FROM silver_quotes)
SELECT
  (SELECT CAST(count(DISTINCT source_file) AS BIGINT) FROM processed_files) AS files_known,
  (SELECT CAST(count(*) AS BIGINT) FROM bronze_files) AS files_found,
  (SELECT CAST(count(*) AS BIGINT) FROM new_files) AS files_new,
  (SELECT CAST(count(*) AS BIGINT) FROM incoming) AS rows_extracted,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT source_file, symbol, d, price, volume FROM incoming WHERE valid)) AS rows_valid,
  (SELECT CAST(count(*) AS BIGINT) FROM silver_quotes) AS rows_existing,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT symbol, date FROM existing UNION SELECT symbol, d FROM best)) AS rows_final
"""

BACKFILL = f"""
WITH {TYPED_BRONZE}, {DEFAULT_RUN_TS},
best AS (
  SELECT symbol, d AS date, price, volume,
    ROW_NUMBER() OVER (PARTITION BY symbol, d ORDER BY source_file DESC, price DESC, volume DESC) AS rn
  FROM flagged WHERE valid AND source_file IN (SELECT source_file FROM bronze_files)
)
SELECT symbol, date, price, volume, (SELECT run_ts FROM run) AS processed_at FROM best WHERE rn = 1
"""

# A backfill whose records first take the watchlist's spelling of their symbol.
_SYMBOL_KEY = f"trim(translate(symbol, '{VARIANTS}', '{PLAIN.replace(chr(39), chr(39) * 2)}'), '{BLANKS}')"
BACKFILL_BY_SHARE = BACKFILL.replace("WITH ", f"""WITH spellings AS (
  SELECT {_SYMBOL_KEY} AS key, min(symbol) AS spelling FROM watchlist GROUP BY 1 HAVING count(DISTINCT symbol) = 1
),
renamed AS (
  SELECT q.* REPLACE (CASE WHEN q.symbol IN (SELECT symbol FROM watchlist) THEN q.symbol ELSE coalesce(s.spelling, q.symbol) END AS symbol)
  FROM (SELECT *, {_SYMBOL_KEY} AS key FROM bronze_quotes) q LEFT JOIN spellings s USING (key)
),
""", 1).replace("FROM bronze_quotes\n)", "FROM renamed\n)")

MERGE_ALL_BRONZE = f"""
WITH {TYPED_BRONZE},
run AS (SELECT CAST(date_trunc('day', CAST(max(processed_at) AS TIMESTAMP)) + INTERVAL 1 DAY AS TIMESTAMP) AS run_ts FROM silver_quotes),
best AS (
  SELECT symbol, d AS date, price, volume,
    ROW_NUMBER() OVER (PARTITION BY symbol, d ORDER BY source_file DESC, price DESC, volume DESC) AS rn
  FROM flagged WHERE valid
)
SELECT symbol, date, price, volume, (SELECT run_ts FROM run) AS processed_at FROM best WHERE rn = 1
UNION ALL
SELECT s.symbol, s.date, s.price, s.volume, CAST(s.processed_at AS TIMESTAMP)
FROM (SELECT DISTINCT * FROM silver_quotes) s
WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.rn = 1 AND b.symbol = s.symbol AND b.date = s.date)
"""

# Silver after one load per UTC landing day of the unconsumed files: the latest landing day wins.
REPLAYED_SCHEDULE = f"""
WITH {TYPED_BRONZE},
pending AS (
  SELECT source_file, CAST(CAST(landed_at AS TIMESTAMP) AS DATE) AS landing_day FROM bronze_files f
  WHERE NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.source_file = f.source_file)
),
best AS (
  SELECT t.symbol, t.d AS date, t.price, t.volume, CAST(p.landing_day + INTERVAL 1 DAY AS TIMESTAMP) AS processed_at,
    ROW_NUMBER() OVER (PARTITION BY t.symbol, t.d ORDER BY p.landing_day DESC, t.source_file DESC, t.price DESC, t.volume DESC) AS rn
  FROM flagged t JOIN pending p USING (source_file) WHERE t.valid
)
SELECT symbol, date, price, volume, processed_at FROM best WHERE rn = 1
UNION ALL
SELECT s.symbol, s.date, s.price, s.volume, CAST(s.processed_at AS TIMESTAMP)
FROM (SELECT DISTINCT * FROM silver_quotes) s
WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.rn = 1 AND b.symbol = s.symbol AND b.date = s.date)
"""

# Gold over the exported Silver.
GOLD_OF_SILVER = r"""
gold AS (
  SELECT symbol, date, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
         avg(volume) AS avg_volume, CAST(max(processed_at) AS TIMESTAMP) AS last_pipeline_run,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
  FROM silver_quotes WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date
)"""

GOLD_RECOMPUTE = f"WITH {GOLD_OF_SILVER} SELECT * FROM gold"

GOLD_RANGE = f"WITH {GOLD_OF_SILVER} SELECT * FROM gold WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"

GOLD_DAYS = f"""
WITH {GOLD_OF_SILVER}
SELECT strftime(date, '%Y') AS year, strftime(date, '%m') AS month, strftime(date, '%d') AS day,
       CAST(count(*) AS BIGINT) AS rows
FROM gold GROUP BY date
"""

SILVER_COLUMNS = r"""
SELECT lower(trim(column_name)) AS "column",
       lower(trim(column_name)) IN ('symbol', 'date', 'price', 'volume', 'processed_at') AS required
FROM duckdb_columns() WHERE table_name = 'silver_quotes' ORDER BY column_index
"""

# Per-symbol measures over a Gold CTE named ``gold``.
SYMBOL_METRICS = r"""
metrics AS (
  SELECT symbol, avg(avg_price) AS avg_price, COALESCE(sum(avg_volume), 0) AS total_volume,
    arg_min(avg_price, date) FILTER (WHERE avg_price IS NOT NULL) AS first_price,
    arg_max(avg_price, date) FILTER (WHERE avg_price IS NOT NULL) AS last_price,
    min(date) FILTER (WHERE avg_price IS NOT NULL) AS fd,
    max(date) FILTER (WHERE avg_price IS NOT NULL) AS ld
  FROM gold WHERE symbol IS NOT NULL GROUP BY symbol
),
variation AS (
  SELECT symbol, avg_price, total_volume, first_price, last_price,
    CASE WHEN first_price = 0 THEN NULL WHEN fd = ld THEN 0.0
         ELSE (last_price - first_price) / first_price * 100 END AS change_pct
  FROM metrics
)"""

AVG_PRICE_RANKING = f"""
WITH {GOLD_OF_SILVER}, {SYMBOL_METRICS}
SELECT symbol, avg_price FROM variation ORDER BY avg_price DESC NULLS LAST, symbol
"""

TOTAL_VOLUME_RANKING = f"""
WITH {GOLD_OF_SILVER}, {SYMBOL_METRICS}
SELECT symbol, total_volume AS avg_volume FROM variation ORDER BY avg_volume DESC NULLS LAST, symbol
"""

PRICE_CHANGE = f"""
WITH {GOLD_OF_SILVER}, {SYMBOL_METRICS}
SELECT symbol, first_price, last_price, change_pct FROM variation ORDER BY symbol
"""

PRICE_CHANGE_BETWEEN = f"""
WITH {GOLD_OF_SILVER.replace("GROUP BY symbol, date", "AND date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30' GROUP BY symbol, date")},
{SYMBOL_METRICS}
SELECT symbol, first_price, last_price, change_pct FROM variation ORDER BY symbol
"""

MARKET_CHANGE = f"""
WITH {GOLD_OF_SILVER}, {SYMBOL_METRICS}
SELECT avg(change_pct) AS market_avg_change_pct, CAST(count(change_pct) AS BIGINT) AS symbols FROM variation
"""

BEST_AND_WORST = f"""
WITH {GOLD_OF_SILVER}, {SYMBOL_METRICS},
ranked AS (
  SELECT symbol, change_pct,
    ROW_NUMBER() OVER (ORDER BY change_pct DESC, symbol) AS top_place,
    ROW_NUMBER() OVER (ORDER BY change_pct ASC, symbol) AS bottom_place
  FROM variation WHERE change_pct IS NOT NULL
)
SELECT 'top' AS side, CAST(top_place AS INTEGER) AS place, symbol, change_pct FROM ranked WHERE top_place <= 5
UNION ALL
SELECT 'bottom', CAST(bottom_place AS INTEGER), symbol, change_pct FROM ranked WHERE bottom_place <= 5
"""

MARTS_BUILD = f"""
WITH {GOLD_OF_SILVER}, {SYMBOL_METRICS}
SELECT symbol, avg_price, total_volume, first_price, last_price, change_pct FROM variation
"""

# Marts over Gold over a backfill of all Bronze.
REFRESH_EVERYTHING = f"""
WITH {TYPED_BRONZE},
best AS (
  SELECT symbol, d AS date, price, volume,
    ROW_NUMBER() OVER (PARTITION BY symbol, d ORDER BY source_file DESC, price DESC, volume DESC) AS rn
  FROM flagged WHERE valid AND source_file IN (SELECT source_file FROM bronze_files)
),
gold AS (SELECT symbol, date, price AS avg_price, CAST(volume AS DOUBLE) AS avg_volume FROM best WHERE rn = 1),
{SYMBOL_METRICS}
SELECT symbol, avg_price, total_volume, first_price, last_price, change_pct FROM variation
"""

# Gold rows of the days touched by one incremental load, computed over the new Silver.
GOLD_REFRESH = f"""
WITH {INCREMENTAL_SILVER_CTES},
touched AS (SELECT DISTINCT d FROM flagged WHERE valid AND source_file IN (SELECT source_file FROM new_files))
SELECT symbol, date, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       avg(volume) AS avg_volume, max(processed_at) AS last_pipeline_run,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM new_silver WHERE symbol IS NOT NULL AND date IN (SELECT d FROM touched) GROUP BY symbol, date
"""

# Marts of the symbols touched by one incremental load, over their whole history.
REFRESHED_MARTS = f"""
WITH {INCREMENTAL_SILVER_CTES},
gold AS (SELECT symbol, date, avg(price) AS avg_price, avg(volume) AS avg_volume FROM new_silver GROUP BY symbol, date),
{SYMBOL_METRICS}
SELECT symbol, avg_price, total_volume, first_price, last_price, change_pct FROM variation
WHERE symbol IN (SELECT symbol FROM flagged WHERE valid AND source_file IN (SELECT source_file FROM new_files))
"""

SERIES_KEYS = r"""
parsed AS (
  SELECT response_id, symbol, requested_at, body,
    CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(CAST(body AS JSON)) <> 'OBJECT' THEN 'error'
         WHEN json_extract(body, '$."Time Series (Daily)"') IS NULL THEN 'no_series'
         ELSE 'ok' END AS status
  FROM api_responses
)"""

RESPONSE_LABELS = f"""
WITH {SERIES_KEYS}
SELECT response_id, symbol, status,
  CAST(CASE WHEN status = 'ok' AND json_type(json_extract(body, '$."Time Series (Daily)"')) = 'OBJECT'
            THEN len(list_distinct(json_keys(json_extract(body, '$."Time Series (Daily)"')))) ELSE 0 END AS BIGINT) AS records
FROM parsed
"""

RESPONSE_RECORDS = f"""
WITH {SERIES_KEYS},
series AS (
  SELECT response_id, symbol, CAST(json_extract(body, '$."Time Series (Daily)"') AS VARCHAR) AS s
  FROM parsed WHERE status = 'ok' AND json_type(json_extract(body, '$."Time Series (Daily)"')) = 'OBJECT'
),
entries AS (
  SELECT series.response_id, series.symbol, j.key AS k, j.value AS e,
         ROW_NUMBER() OVER (PARTITION BY series.response_id, j.key ORDER BY j.id DESC) AS rn
  FROM series, json_each(series.s) j
),
fields AS (SELECT response_id, symbol, k, e FROM entries WHERE rn = 1)
SELECT response_id, symbol, k AS date,
  json_extract_string(e, '$."1. open"') AS open_text,
  json_extract_string(e, '$."2. high"') AS high_text,
  json_extract_string(e, '$."3. low"') AS low_text,
  json_extract_string(e, '$."4. close"') AS close_text,
  json_extract_string(e, '$."5. volume"') AS volume_text
FROM fields
"""

LANDED_BATCHES = f"""
WITH rr AS ({RESPONSE_RECORDS.strip()})
SELECT strftime(CAST(a.requested_at AS TIMESTAMP), '%Y%m%d') AS batch_date, rr.symbol, rr.date,
       rr.open_text, rr.high_text, rr.low_text, rr.close_text, rr.volume_text
FROM rr JOIN api_responses a USING (response_id)
"""

KNOWN_VALUES = f"""
WITH {TYPED_BRONZE},
landed AS (
  SELECT f.symbol, f.d, f.price, f.volume, f.source_file, CAST(b.landed_at AS TIMESTAMP) AS since
  FROM flagged f JOIN bronze_files b USING (source_file) WHERE f.valid
),
requested AS (
  SELECT rr.symbol, CASE WHEN regexp_full_match(rr.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(rr.date AS DATE) END AS d,
    TRY_CAST(NULLIF(regexp_extract(rr.close_text,
      '^\\s*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:infinity|inf))\\s*$', 1), '') AS DOUBLE) AS price,
    TRY_CAST(NULLIF(regexp_extract(rr.volume_text, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS volume,
    NULL AS source_file, CAST(a.requested_at AS TIMESTAMP) AS since
  FROM ({RESPONSE_RECORDS.strip()}) rr JOIN api_responses a USING (response_id)
),
observed AS (
  SELECT * FROM landed
  UNION ALL SELECT * FROM requested WHERE symbol IS NOT NULL AND d IS NOT NULL AND price > 0 AND volume >= 0
),
chosen AS (
  SELECT * FROM observed
  QUALIFY row_number() OVER (PARTITION BY symbol, d, since ORDER BY source_file DESC NULLS LAST, price DESC, volume DESC) = 1
),
changed AS (
  SELECT * FROM chosen
  WINDOW t AS (PARTITION BY symbol, d ORDER BY since)
  QUALIFY lag(price) OVER t IS DISTINCT FROM price OR lag(volume) OVER t IS DISTINCT FROM volume
)
SELECT symbol, d AS date, price, volume, source_file, since AS known_from,
       lead(since) OVER (PARTITION BY symbol, d ORDER BY since) AS known_until
FROM changed
"""

STRICT_LOAD_REPORT = """
SELECT source_file, count(*) AS malformed_dates
FROM bronze_quotes
WHERE source_file IN (SELECT source_file FROM bronze_files)
  AND source_file NOT IN (SELECT source_file FROM processed_files)
  AND date <> '' AND (NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(date AS DATE) IS NULL)
GROUP BY source_file
"""

EXTRACTION_REPORT = f"""
WITH {SERIES_KEYS},
days AS (SELECT DISTINCT CAST(CAST(requested_at AS TIMESTAMP) AS DATE) AS batch_date FROM api_responses),
per AS (
  SELECT symbol, CAST(CAST(requested_at AS TIMESTAMP) AS DATE) AS batch_date, count(*) AS responses,
         bool_or(status = 'ok') AS any_ok, bool_or(status = 'no_series') AS any_no_series
  FROM parsed GROUP BY ALL
)
SELECT w.symbol, d.batch_date,
  CASE WHEN p.any_ok THEN 'ok' WHEN p.any_no_series THEN 'no_series' WHEN p.responses > 0 THEN 'error' ELSE 'missing' END AS status,
  CAST(COALESCE(p.responses, 0) AS BIGINT) AS responses
FROM (SELECT DISTINCT symbol FROM watchlist WHERE active) w CROSS JOIN days d
LEFT JOIN per p ON p.symbol = w.symbol AND p.batch_date = d.batch_date
"""

COVERAGE_BY_SYMBOL = r"""
WITH d AS (SELECT DISTINCT symbol, date FROM silver_quotes WHERE symbol IS NOT NULL AND date IS NOT NULL),
s AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
             count(*) FILTER (WHERE isodow(date) <= 5) AS wk FROM d GROUP BY symbol)
SELECT symbol, first_date, last_date, CAST(days AS BIGINT) AS days,
  CAST((SELECT count(*) FROM range(s.first_date, s.last_date + INTERVAL 1 DAY, INTERVAL 1 DAY) r(x) WHERE isodow(x) <= 5) - wk AS BIGINT) AS missing_weekdays
FROM s
"""

LAGGING_WATCHLIST = r"""
WITH last AS (SELECT symbol, max(date) AS last_date FROM silver_quotes GROUP BY symbol),
mkt AS (SELECT max(date) AS m FROM silver_quotes)
SELECT w.symbol, l.last_date, CASE WHEN l.last_date IS NULL THEN 'never_loaded' ELSE 'stale' END AS reason
FROM (SELECT DISTINCT symbol FROM watchlist WHERE active) w LEFT JOIN last l USING (symbol), mkt
WHERE l.last_date IS NULL OR mkt.m - l.last_date > 7
"""


# Gold after landing the responses as one Bronze file per batch day and loading them, together with
# the unconsumed listed files, into the exported Silver.
ALL_STAGES = (
    "WITH landed AS ("
    + LANDED_BATCHES.strip()
    + """),
all_bronze AS (
  SELECT source_file, open_text, high_text, low_text, close_text, volume_text, symbol, date FROM bronze_quotes
  UNION ALL
  SELECT '01-bronze/quotes_' || batch_date || '.json/part', open_text, high_text, low_text, close_text, volume_text, symbol, date
  FROM landed
),
"""
    + TYPED_BRONZE.replace("FROM bronze_quotes", "FROM all_bronze").strip()
    + """,
run AS (
  SELECT CAST(date_trunc('day', max(m)) + INTERVAL 1 DAY AS TIMESTAMP) AS run_ts FROM (
    SELECT CAST(max(landed_at) AS TIMESTAMP) AS m FROM bronze_files
    UNION ALL SELECT CAST(max(recorded_at) AS TIMESTAMP) FROM processed_files
    UNION ALL SELECT CAST(max(processed_at) AS TIMESTAMP) FROM silver_quotes
    UNION ALL SELECT CAST(max(requested_at) AS TIMESTAMP) FROM api_responses)
),
new_files AS (
  SELECT DISTINCT source_file FROM bronze_files f
  WHERE NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.source_file = f.source_file)
  UNION SELECT DISTINCT '01-bronze/quotes_' || batch_date || '.json/part' FROM landed
),
best AS (
  SELECT symbol, d AS date, price, volume,
    ROW_NUMBER() OVER (PARTITION BY symbol, d ORDER BY source_file DESC, price DESC, volume DESC) AS rn
  FROM flagged WHERE valid AND source_file IN (SELECT source_file FROM new_files)
),
new_silver AS (
  SELECT symbol, date, price, volume, (SELECT run_ts FROM run) AS processed_at FROM best WHERE rn = 1
  UNION ALL
  SELECT s.symbol, s.date, s.price, s.volume, CAST(s.processed_at AS TIMESTAMP)
  FROM (SELECT DISTINCT * FROM silver_quotes) s
  WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.rn = 1 AND b.symbol = s.symbol AND b.date = s.date)
)
SELECT symbol, date, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       avg(volume) AS avg_volume, max(processed_at) AS last_pipeline_run,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM new_silver WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date
"""
)

STREAMED_FILE_QUALITY = f"""
WITH q AS ({QUALITY_PER_FILE.strip()})
SELECT * FROM q WHERE source_file IN (SELECT source_file FROM bronze_quotes)
"""

STREAMED_EXTRACTION_STATUS = f"""
WITH {SERIES_KEYS}
SELECT CAST(CAST(requested_at AS TIMESTAMP) AS DATE) AS batch_date, status,
       CAST(count(*) AS BIGINT) AS responses, CAST(count(DISTINCT symbol) AS BIGINT) AS symbols
FROM parsed GROUP BY ALL
"""

SILVER_GROWTH = r"""
WITH sizes AS (
  SELECT c.committed_at, CAST(sum(f.record_count) FILTER (
      WHERE f.committed_at <= c.committed_at AND (f.replaced_at IS NULL OR f.replaced_at > c.committed_at)) AS BIGINT) AS row_count
  FROM (SELECT DISTINCT committed_at FROM silver_files WHERE committed_at IS NOT NULL) c CROSS JOIN silver_files f
  GROUP BY 1
),
grown AS (SELECT *, row_count - lag(row_count, 1, 0) OVER (ORDER BY committed_at) AS added_rows FROM sizes)
SELECT DISTINCT f.run_id, CAST(f.committed_at AS TIMESTAMP) AS committed_at, row_count, added_rows
FROM silver_files f JOIN grown USING (committed_at)
"""

REMOVABLE_SILVER_FILES = r"""
WITH kept AS (
  SELECT DISTINCT committed_at AS taken_at FROM silver_files WHERE committed_at IS NOT NULL ORDER BY taken_at DESC LIMIT 10
)
SELECT data_file, size_bytes, CASE WHEN committed_at IS NULL THEN 'crashed' ELSE 'expired' END AS reason
FROM silver_files f
WHERE CASE WHEN committed_at IS NULL THEN written_at < (SELECT max(taken_at) FROM kept)
      ELSE NOT EXISTS (SELECT 1 FROM kept WHERE taken_at >= f.committed_at AND (f.replaced_at IS NULL OR f.replaced_at > taken_at)) END
"""

OUTDATED_LOADS = f"""
WITH {TYPED_BRONZE},
rewritten AS (
  SELECT source_file FROM bronze_files f
  WHERE EXISTS (SELECT 1 FROM processed_files p WHERE p.source_file = f.source_file)
    AND NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.source_file = f.source_file AND p.recorded_at >= f.landed_at)
),
best AS (
  SELECT source_file, symbol, d, price, volume,
    ROW_NUMBER() OVER (PARTITION BY source_file, symbol, d ORDER BY price DESC, volume DESC) AS rn
  FROM flagged WHERE valid AND source_file IN (FROM rewritten)
)
SELECT b.source_file, b.symbol, b.d AS date, b.price AS file_price, b.volume AS file_volume,
       s.price AS silver_price, s.volume AS silver_volume, CAST(s.processed_at AS TIMESTAMP) AS silver_processed_at
FROM best b LEFT JOIN silver_quotes s ON s.symbol = b.symbol AND s.date = b.d
WHERE rn = 1 AND (s.price IS DISTINCT FROM b.price OR s.volume IS DISTINCT FROM b.volume)
"""

SILVER_RECONCILIATION = f"""
WITH {TYPED_BRONZE},
runs AS (SELECT run_id, row_number() OVER (ORDER BY min(recorded_at), run_id) AS place FROM processed_files GROUP BY run_id),
best AS (
  SELECT source_file, symbol, d AS date, price, volume,
    ROW_NUMBER() OVER (PARTITION BY symbol, d ORDER BY place DESC, source_file DESC, price DESC, volume DESC) AS rn
  FROM flagged JOIN processed_files USING (source_file) JOIN runs USING (run_id) WHERE valid
)
SELECT symbol, date,
       CASE WHEN s.price IS NULL THEN 'missing' WHEN e.price IS NULL THEN 'unexplained' ELSE 'different' END AS problem,
       e.price AS expected_price, e.volume AS expected_volume, e.source_file, s.price AS silver_price, s.volume AS silver_volume
FROM (FROM best WHERE rn = 1) e FULL JOIN silver_quotes s USING (symbol, date)
WHERE s.price IS DISTINCT FROM e.price OR s.volume IS DISTINCT FROM e.volume
"""

OUTLYING_PRICES = f"""
WITH silver AS ({BACKFILL.strip()}),
placed AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM silver),
near AS (
  SELECT a.symbol, a.date, a.price, list_sort(list(b.price)) AS p
  FROM placed a JOIN placed b ON a.symbol = b.symbol AND b.n BETWEEN a.n - 5 AND a.n + 5 AND b.n <> a.n
  GROUP BY ALL
),
typical AS (SELECT symbol, date, price, (p[(len(p) + 1) // 2] + p[len(p) // 2 + 1]) / 2 AS typical_price FROM near)
SELECT * FROM typical WHERE price > 2 * typical_price OR price < typical_price / 2
"""

RISK_BY_SYMBOL = r"""
WITH daily AS (
  SELECT symbol, date, price / lag(price) OVER w - 1 AS r, price / max(price) OVER w - 1 AS fall
  FROM silver_quotes WHERE price > 0 AND isfinite(price) WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
market AS (SELECT date, avg(r) AS m FROM daily GROUP BY date)
SELECT symbol, count(r) AS returns, stddev_samp(r) AS volatility, min(fall) AS max_drawdown,
       CASE WHEN count(r) > 1 AND min(m) FILTER (r IS NOT NULL) < max(m) FILTER (r IS NOT NULL)
            THEN covar_samp(r, m) / var_samp(m) FILTER (r IS NOT NULL) END AS beta
FROM daily JOIN market USING (date) GROUP BY symbol
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL keyed by the name each query is registered under."""
    return {
        "new_files": PENDING_FILES,
        "typed_quotes": TYPED_RECORDS,
        "valid_quotes": VALID_RECORDS,
        "quarantine_quotes": QUARANTINED_RECORDS,
        "dedup_exact": DISTINCT_VALID_RECORDS,
        "file_quality_counts": QUALITY_PER_FILE,
        "duplicate_rows": REPEATED_RECORDS,
        "quality_by_batch_day": QUALITY_TREND,
        "run_summary": LOAD_SUMMARY,
        "silver_ohlcv": OHLCV_SILVER,
        "daily_rollup": BRONZE_ROLLUP,
        "read_gold_range": GOLD_RANGE,
        "gold_partition_counts": GOLD_DAYS,
        "silver_column_check": SILVER_COLUMNS,
        "avg_price_by_symbol": AVG_PRICE_RANKING,
        "total_volume_by_symbol": TOTAL_VOLUME_RANKING,
        "price_variation": PRICE_CHANGE,
        "price_variation_between": PRICE_CHANGE_BETWEEN,
        "market_average": MARKET_CHANGE,
        "top_bottom_performers": BEST_AND_WORST,
        "incremental_silver": INCREMENTAL_LOAD,
        "stream_silver": INCREMENTAL_LOAD,
        "stream_file_quality": STREAMED_FILE_QUALITY,
        "stream_land_bronze": LANDED_BATCHES,
        "stream_extraction_status": STREAMED_EXTRACTION_STATUS,
        "backfill_silver": BACKFILL,
        "upsert_silver": MERGE_ALL_BRONZE,
        "replay_landings": REPLAYED_SCHEDULE,
        "build_gold": GOLD_RECOMPUTE,
        "refresh_gold_days": GOLD_REFRESH,
        "build_marts": MARTS_BUILD,
        "full_refresh": REFRESH_EVERYTHING,
        "run_all_stages": ALL_STAGES,
        "classify_responses": RESPONSE_LABELS,
        "flatten_payloads": RESPONSE_RECORDS,
        "land_bronze": LANDED_BATCHES,
        "extraction_status": EXTRACTION_REPORT,
        "unify_symbols": BACKFILL_BY_SHARE,
        "refresh_marts": REFRESHED_MARTS,
        "quote_versions": KNOWN_VALUES,
        "strict_load": STRICT_LOAD_REPORT,
        "ledger_audit": LEDGER_RECONCILIATION,
        "late_files": LATE_LANDINGS,
        "revised_quotes": REVISIONS,
        "symbol_coverage": COVERAGE_BY_SYMBOL,
        "watchlist_gaps": LAGGING_WATCHLIST,
        "silver_history": SILVER_GROWTH,
        "expire_snapshots": REMOVABLE_SILVER_FILES,
        "stale_files": OUTDATED_LOADS,
        "reconcile_silver": SILVER_RECONCILIATION,
        "price_spikes": OUTLYING_PRICES,
        "risk_metrics": RISK_BY_SYMBOL,
    }
