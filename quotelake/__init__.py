"""quotelake: a PySpark pipeline that turns raw daily stock quotes into analysis-ready tables.

Layers follow the usual lake layout:

* Bronze: raw quote records exactly as landed, one JSON batch per extraction day.
* Silver: one typed, validated row per (symbol, date); the newest load wins.
* Gold: one aggregated row per (symbol, date), partitioned by day.
* Marts: small per-symbol tables for dashboards.

Transforms live in :mod:`quotelake.operators` and are pure ``DataFrame -> DataFrame``
functions; jobs that read and write storage live in :mod:`quotelake.plans` and
:mod:`quotelake.streaming`.
"""

__version__ = "0.1.0"
