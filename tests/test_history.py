"""Quote history against a plain walk through the observations."""

from __future__ import annotations

import datetime as dt
import json
import random

from quotelake.operators.history import quote_versions
from quotelake.schemas import BRONZE_RECORD_SCHEMA, LISTING_SCHEMA, RESPONSE_SCHEMA


def test_equals_a_plain_walk_by_time(spark):
    pick = random.Random(3)
    start, day = dt.datetime(2024, 1, 5), "2024-01-02"
    files = [(f"01-bronze/{i:02}.json", start + dt.timedelta(hours=pick.randrange(12)), 1) for i in range(30)]
    records, responses, seen = [], [], []
    for name, landed_at, _ in files:
        for _ in range(3):
            symbol, price, volume = pick.choice("AB"), pick.choice([1.0, 2.0]), pick.choice([5, 6])
            records.append((name, None, None, None, str(price), str(volume), symbol, day))
            seen.append((symbol, landed_at, name, price, volume))
    records += [("01-bronze/unlisted.json", None, None, None, "9", "9", "A", day), (files[0][0], None, None, None, "0", "9", "A", day)]
    for i in range(20):
        symbol, at, price, volume = pick.choice("ABC"), start + dt.timedelta(hours=pick.randrange(12)), pick.choice([1.0, 2.0]), 5
        # Made-up response bodies for the test.
        body = json.dumps({"Time Series (Daily)": {day: {"4. close": str(price), "5. volume": str(volume)}}})
        responses.append((i, symbol, at, 200, body))
        seen.append((symbol, at, "", price, volume))

    expected = []
    for symbol in "ABC":
        latest = {}
        for row in sorted(r[1:] for r in seen if r[0] == symbol):
            latest[row[0]] = row
        versions = []
        for at, name, price, volume in (latest[t] for t in sorted(latest)):
            if not versions or versions[-1][1:3] != (price, volume):
                versions.append((symbol, price, volume, name, at))
        expected += [(*v, later) for v, later in zip(versions, [v[-1] for v in versions[1:]] + [None])]

    rows = quote_versions(
        spark.createDataFrame(records, BRONZE_RECORD_SCHEMA), spark.createDataFrame(files, LISTING_SCHEMA), spark.createDataFrame(responses, RESPONSE_SCHEMA)
    ).collect()
    assert sorted((r.symbol, r.price, r.volume, r.source_file or "", r.known_from, r.known_until) for r in rows) == sorted(expected)
    assert all(r.date == dt.date(2024, 1, 2) for r in rows)
