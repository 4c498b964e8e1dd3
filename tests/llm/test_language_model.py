import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import language_model
from quotelake.llm.language_model import score_texts
from tests.llm.samples import ODD, documents


def automaton(texts, order=4, strength=30.0):
    """Counts of single tokens, and the weight of a token in a state, from plain dictionaries."""
    one, arcs = Counter(), {}
    for words in texts:
        one.update(words)
        history = (None, *words)
        for i in range(1, len(history)):
            for length in range(1, min(order - 1, i) + 1):
                arcs.setdefault(history[i - length : i], Counter())[history[i]] += 1
    unknown = (sum(c == 1 for c in one.values()) + 1) / (one.total() + 2)

    def weight(state, word):
        if not state:
            return (1 - unknown) * one[word] / one.total() if one[word] else unknown
        if state not in arcs:
            return weight(state[1:], word)
        return (arcs[state][word] + strength * weight(state[1:], word)) / (arcs[state].total() + strength)

    return one, weight


def direct(rows, order=4):
    """Walks every text token by token; even ids are for training."""
    texts = {d: [*(t or "").encode().lower().split(), None] for d, t, *_ in rows}
    one, weight = automaton([ws for d, ws in texts.items() if d % 2 == 0], order)
    n, v, scores = one.total(), len(one), {}
    for d, words in texts.items():
        state, score = (None,), 0.0
        for word in words:
            score += math.log10(weight(state, word))
            state = (*state, word)[-(order - 1) :]
        scores[d] = len(words), sum(one[w] > 0 for w in words), n, sum(math.log10((one[w] + 1) / (n + v + 1)) for w in words), score
    return scores


@pytest.mark.parametrize(("chunk", "order"), [(4 << 20, 3), (40, 3), (200, 2), (200, 5)])
def test_scores_match_a_walk_through_dictionaries(spark, monkeypatch, chunk, order):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", chunk)
    rows = [(i, t) for i, (_, t, *_) in enumerate(ODD)] + [(i, f"one two three {i % 5} the End the") for i in range(20, 60)]
    got = {r.doc_id: tuple(r)[1:] for r in score_texts(documents(spark, rows), F.col("doc_id") % 2 == 0, order=order).collect()}
    want = direct(rows, order)
    assert got.keys() == want.keys()
    for doc in want:
        assert got[doc] == pytest.approx(want[doc])


def test_weights_of_all_next_tokens_add_up():
    one, weight = automaton([["a", "b", "a", "b", "c", None], ["b", None]])
    for state in [(None,), ("a",), ("a", "b"), ("c", "a"), ("zz", "zz")]:
        assert sum(weight(state, w) for w in [*one, "unknown"]) == pytest.approx(1)


def test_counts_beyond_32_bits_add_up():
    keys = np.array([3, 5, 3], np.uint64)
    distinct, total, _ = language_model._totals(keys, np.array([3 << 40, 1, 3 << 40], np.uint64))
    assert distinct.tolist() == [3, 5] and total.tolist() == [6 << 40, 1]
    assert language_model._unpacked(language_model._packed(total)).tolist() == total.tolist()


def test_distances_between_keys_take_little_more_than_their_random_bits():
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 49, 8000, np.uint64))
    distances = np.diff(keys, prepend=np.uint64(0))
    packed = language_model._packed(distances, language_model.RANDOM_BYTES)
    assert language_model._unpacked(packed, language_model.RANDOM_BYTES).tolist() == distances.tolist()
    entropy = np.log2(np.e * (1 << 49) / 8000) / 8  # of exponentially distributed distances, in bytes
    assert len(packed) < 1.02 * entropy * 8000


def test_repeated_documents_stand_out(spark):
    # Made-up texts of the same words in different order; two of them occur twice.
    order = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in order.permutation(60)) for _ in range(40)]
    rows = list(enumerate([*texts, texts[7], texts[8]]))
    scores = {r.doc_id: r.score for r in score_texts(documents(spark, rows), F.lit(True)).collect()}
    assert set(sorted(scores, key=scores.get)[-4:]) == {7, 8, 40, 41}


def test_empty_table_and_no_training_rows(spark):
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
    (only,) = score_texts(documents(spark, [(1, "a")]), F.lit(None).cast("boolean")).collect()
    assert (only.n_tokens, only.n_known, only.train_tokens) == (2, 0, 0) and only.score < 0
