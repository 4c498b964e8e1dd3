"""Spelling variants against a plain comparison of all pairs."""

from __future__ import annotations

import random

from quotelake.llm import spelling
from quotelake.llm.spelling import spelling_forms


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts, ratio):
    near = {w: [o for o in counts if _one_edit(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o)) for w in counts if near[w]}
    form = {w: o for w, o in best.items() if counts[o] >= ratio * counts[w]}
    rows = []
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None))
    return sorted(rows)


def _made_up_words(seed):
    """Random words with variants of variants, in several scripts."""
    pick = random.Random(seed)
    words = {"".join(pick.choices("abcd", k=pick.randint(1, 12))) for _ in range(60)} | {"é" * 9, "ab" * 40, "ü", "日本語の単語です", "😀" * 7}
    for _ in range(3):
        for w in list(words):
            i = pick.randrange(len(w))
            words |= {w[:i] + w[i + 1 :] or "a", w[:i] + pick.choice("abcdé") + w[i + 1 :], w[:i] + pick.choice("ab😀") + w[i:]}
    return {w: 10 ** pick.randint(0, 5) + pick.randint(0, 1) for w in sorted(words)[:1500]}


def test_equals_all_pairs(spark):
    counts = _made_up_words(1)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert sorted(tuple(r) for r in spelling_forms(words).collect()) == _expected(counts, 10)


def test_large_groups_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_POINTS", 60)
    counts = dict(list(_made_up_words(2).items())[::5])
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(tuple(r) for r in spelling_forms(words, ratio=2).collect()) == _expected(counts, 2)


def test_empty_table(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
