import random
import time

import numpy as np
import pytest

from quotelake.llm import ngram_join
from quotelake.llm.components import components
from quotelake.llm.ngram_join import drop_similar_documents, similar_documents
from tests.llm.samples import ODD, documents


def brute_force(rows, percent=80):
    """Compares all pairs of shingle sets."""
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").encode().lower().split()
        width = min(5, len(words))
        sets[doc] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()
    root = {d: d for d in sets}
    links = dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                lo, hi = sorted((root[a], root[b]))
                root = {d: lo if r == hi else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


def near_copies(seed, families, size):
    """Made-up texts: families of copies with a few words replaced, around one shared passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    passage, rows = [word() for _ in range(20)], []
    for _ in range(families):
        base = [word() for _ in range(rng.randint(30, 90))] + passage
        for _ in range(rng.randint(1, size)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


@pytest.mark.parametrize("block", [1000, 7])
def test_links_match_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    rows = near_copies(4, 12, 14) + ODD
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7), (200, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [(1, "a b c d e f g"), (2, "A b c d e f g"), (3, "x y"), (4, None), (5, None)])
    kept = drop_similar_documents(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5] and kept.columns == docs.columns
    assert similar_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("few", "columns"), [(64, 2048), (2, 5)])
def test_common_shingles_of_all_pairs(monkeypatch, few, columns):
    monkeypatch.setattr(ngram_join, "FEW_HOLDERS", few)
    monkeypatch.setattr(ngram_join, "PRODUCT_COLUMNS", columns)
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 90, rng.integers(1, 60))).astype(np.int64) for _ in range(80)]
    common = ngram_join.common_shingles(sets)
    assert all(common[i, j] == len(np.intersect1d(sets[i], sets[j])) for j in range(80) for i in range(j))


def test_comparing_a_large_group_of_near_copies_is_quick():
    # Made-up near copies: one shingle set, with up to 11 stretches of each replaced.
    rng, sets = np.random.default_rng(1), []
    for _ in range(2000):
        copy = np.arange(400)
        for at in rng.integers(0, 395, rng.integers(0, 12)):
            copy[at : at + 5] = rng.integers(10**7, 10**9, 5)
        sets.append(np.unique(copy)[::-1])
    began = time.perf_counter()
    least, links = ngram_join.link_family(np.arange(2000), sets, np.zeros(2000, int), 80)
    assert time.perf_counter() - began < 4
    assert links.sum() > 10**6 and least.min() == 0
