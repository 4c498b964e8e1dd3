"""Trend figures against a plain day-by-day calculation. All prices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

from quotelake.operators.trends import trend_indicators
from tests.conftest import assert_same_rows

SCHEMA = "symbol string, date date, price double"


def by_hand(symbol, days):
    days = sorted((d, p) for d, p in days if p is not None and math.isfinite(p))
    prices, found, up, down = [p for _, p in days], [], 0.0, 0.0
    for i, (day, price) in enumerate(days):
        mean = lambda n: sum(prices[i + 1 - n : i + 1]) / n if i + 1 >= n else None
        year = [p for d, p in days if 0 <= (day - d).days <= 363]
        move = price - prices[i - 1] if i else 0.0
        rise, fall = max(move, 0.0), max(-move, 0.0)
        if i <= 14:
            up, down = up + rise / 14, down + fall / 14
        else:
            up, down = (13 * up + rise) / 14, (13 * down + fall) / 14
        strength = 100 * up / (up + down) if i >= 14 and up + down else None
        found.append((symbol, day, price, mean(20), mean(50), max(year), min(year), strength))
    return found


def test_figures_match_a_day_by_day_calculation(spark):
    choose, start = random.Random(4), dt.date(2020, 1, 1)
    histories = {
        "LONG": [(start + dt.timedelta(i), choose.uniform(5, 50)) for i in range(700) if choose.random() < 0.7],
        "FLAT": [(start + dt.timedelta(i), 3.0) for i in range(30)],
        "long": [(start + dt.timedelta(i), float(i)) for i in range(15)],
        "SHORT": [(start, 1.0), (start + dt.timedelta(400), 2.0)],
        "ODD": [(start + dt.timedelta(i), p) for i, p in enumerate([None, math.nan, math.inf, -math.inf, 4.0])],
    }
    rows = [(s, d, p) for s, days in histories.items() for d, p in days]
    choose.shuffle(rows)
    found = trend_indicators(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(found.collect(), [r for s, days in histories.items() for r in by_hand(s, days)])


def test_empty_silver_has_no_trends(spark):
    assert trend_indicators(spark.createDataFrame([], SCHEMA)).count() == 0
