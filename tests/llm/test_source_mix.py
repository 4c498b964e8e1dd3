from collections import Counter

import pytest

from quotelake.llm.source_mix import mix_sources, serving_plan, servings
from tests.llm.samples import ODD, documents


def fair_targets(sizes, weights, total, most):
    """Shares by weight, capping one source at a time until none is above its limit."""
    capped, open_ = {}, dict(weights)
    while open_:
        left, w = total - sum(capped.values()), sum(open_.values())
        over = [s for s in open_ if left * open_[s] / w > most * sizes[s] + 1e-9]
        if not over:
            return capped | {s: left * open_[s] / w for s in open_}
        for s in over:
            capped[s] = float(most * sizes[s])
            del open_[s]
    return capped


def test_targets_and_servings(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", "c", "d", None][min(i % 9, 4)]) for i in range(2000)]
    plan = serving_plan(documents(spark, rows)).collect()
    sizes = {s: sum(r["size"] for r in plan if r.source == s) for s in {r.source for r in plan}}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = fair_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for s in order:
        own = [r for r in plan if r.source == s]
        assert own[0].target == pytest.approx(targets[s]) and own[0].source_size == sizes[s]
        assert abs(sum(r.times * r["size"] for r in own) - targets[s]) <= 7
    assert all(0 <= r.times <= 2 for r in plan) and len(plan) == 2000


def test_mix_is_ordered_repeatable_and_keeps_columns(spark):
    docs = documents(spark, [(i, f"t{i} x", "ab"[i % 2]) for i in range(60)])
    first, again = mix_sources(docs).collect(), mix_sources(docs.repartition(5)).collect()
    assert first == again and mix_sources(docs).columns == docs.columns
    # Sources a and b weigh 5 and 2, so a gets 17 of the first 24 places.
    assert sum(r.source == "a" for r in first[:24]) == 17


def test_servings_are_the_first_by_finish_time(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 5 % 3]) for i in range(400)]
    found = servings(documents(spark, rows), budget=0.9).collect()
    first, last = min(r.finish_time for r in found if not r.served), max(r.finish_time for r in found if r.served)
    assert last <= first and len(found) == 800
    assert abs(sum(r["size"] for r in found if r.served) - 0.9 * sum(len(t.split()) for _, t, _ in rows)) <= 7


def test_no_text_is_served_more_often_than_allowed(spark):
    # Different texts under one id, a repeated row, and one text under two ids.
    rows = [(1, "one a"), (1, "two b"), (2, "c d"), (2, "c d"), (None, "e f"), (3, "g h"), (4, "g h")]
    mixed = mix_sources(documents(spark, rows), budget=9.0).collect()
    assert Counter((r.doc_id, r.text) for r in mixed) == {k: 2 * n for k, n in Counter(rows).items()}


def test_odd_rows_and_empty_tables(spark):
    plan = {(r.doc_id, r["size"]): r.times for r in serving_plan(documents(spark, ODD)).collect()}
    assert plan[1, 0] == plan[2, 0] == plan[5, 0] == 0 and (8, 4) in plan
    assert serving_plan(documents(spark, [])).count() == 0
    assert serving_plan(documents(spark, [(1, ""), (2, None)])).collect()[0].times == 0
