"""Properties checked against brute-force Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.functions import parse_day, parse_price, parse_whole_number
from quotelake.operators.silver import upsert_silver

_NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?:infinity|inf)", re.I)
_WS = " \t\n\x0b\f\r"


def brute_price(s):
    if s is None:
        return None
    core = s.strip(_WS)
    if not _NUMBER.fullmatch(core) or core.strip(_WS) != core:
        return None
    return float(core)


def brute_volume(s):
    if s is None:
        return None
    core = s.strip(_WS)
    if not re.fullmatch(r"[+-]?[0-9]+", core):
        return None
    v = int(core)
    return v if -(2**63) <= v < 2**63 else None


def brute_day(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


pieces = st.sampled_from(["1", "0", "12", ".", "5", "e", "E", "-", "+", " ", "\t", "inf", "Infinity", "NaN", ",", "d", "x",
                          "2024", "-02-", "-13-", "30", "01", "99999999999999999999"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=20, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_parsers_match_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(parse_price("s"), parse_whole_number("s"), parse_day("s")).collect()
    for v, (price, volume, day) in zip(values, rows):
        want = brute_price(v)
        assert (price is None and want is None) or (price == want) or (math.isinf(price) and price == want), v
        assert volume == brute_volume(v), v
        if brute_day(v) is not None or day is not None:
            assert day == brute_day(v), v


def brute_upsert(existing, incoming, run_ts):
    out = {}
    for sym, day, price, vol, ts in existing:
        out[(sym, day)] = (price, vol, ts)
    best = {}
    for f, sym, day, price, vol in incoming:
        k = (sym, day)
        if k not in best or (f, price, vol) > best[k]:
            best[k] = (f, price, vol)
    for k, (f, price, vol) in best.items():
        out[k] = (price, vol, run_ts)
    return out


@settings(max_examples=15, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_upsert_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    days = [dt.date(2024, 1, d) for d in range(1, 5)]
    syms = ["A", "B", "a", ""]
    old_ts = dt.datetime(2024, 1, 10)
    existing = {}
    for _ in range(rnd.randint(0, 8)):
        existing[(rnd.choice(syms), rnd.choice(days))] = (float(rnd.randint(1, 9)), rnd.randint(0, 5), old_ts)
    existing_rows = [(k[0], k[1], *v) for k, v in existing.items()]
    # Repeated existing rows are exact copies.
    existing_rows += existing_rows[: rnd.randint(0, len(existing_rows))]
    incoming = [(rnd.choice(["f1", "f2", "f3"]), rnd.choice(syms), rnd.choice(days), float(rnd.randint(1, 4)), rnd.randint(0, 3))
                for _ in range(rnd.randint(0, 12))]
    run_ts = dt.datetime(2024, 2, 1)
    ex = spark.createDataFrame(existing_rows, "symbol string, date date, price double, volume bigint, processed_at timestamp")
    inc = spark.createDataFrame(incoming, "source_file string, symbol string, date date, price double, volume bigint")
    got = {(r.symbol, r.date): (r.price, r.volume, r.processed_at) for r in upsert_silver(ex, inc, run_ts).collect()}
    assert got == brute_upsert(existing_rows, incoming, run_ts)
