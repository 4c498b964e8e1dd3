import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm.packing import WordIds, fullest, pack_documents, plan_bins
from quotelake.llm.queries import vocabulary_file
from tests.llm.samples import ODD, documents

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_fullest_matches_trying_every_multiset():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(1, 60)
        sums = [sum(k * n for k, n in zip(counts, c)) for c in itertools.product(*(range(n + 1) for n in counts.values()))]
        chosen = fullest(counts, room)
        assert all(n <= counts[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)


def test_bins_are_full_and_use_each_piece_once():
    rng = random.Random(5)
    lengths = [rng.randint(1, 64) for _ in range(3000)]
    bins, left = plan_bins(lengths, 64)
    assert all(sum(lengths[i] for i in b) == 64 for b in bins)
    assert sorted([*itertools.chain(*bins), *left]) == list(range(3000))
    assert len(left) < 150  # long pieces without short partners


@needs_vocabulary
def test_sequences_give_back_every_document(spark):
    from tokenizers import Tokenizer

    texts = ODD + [(20, "Don't o'shea's a|b x<|endoftext|> İ! é̀ ́z", "a"), (21, "12 3.4, (x) -- y_z", "a")]
    plain = Tokenizer.from_file(vocabulary_file())
    rows = pack_documents(documents(spark, texts).repartition(3), vocabulary_file(), window=64).collect()
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
        assert r.length * 4 == len(r.ids)
    assert all(n == 64 or n & (n - 1) == 0 for n in at.values())
    for doc, text, *_ in texts:
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == doc)
        got = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist()
        if doc != 9:  # stands twice
            assert got == want and {r.doc_tokens for r in rows if r.doc_id == doc} == {len(want)}
        else:
            assert len(got) == 2 * len(want)


@needs_vocabulary
def test_a_word_is_tokenized_once_for_all_texts(monkeypatch):
    words = WordIds(vocabulary_file())
    learnt, learn = [], words.learn
    monkeypatch.setattr(words, "learn", lambda new: (learnt.extend(new), learn(new)))
    texts = ["Some words, some WORDS.", "words! (some) x=<y don't", "", "İ, a≮ b,̀ é1st don't."]
    for _ in range(2):
        ids = words.encode(pa.array(texts))
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [words.tokenizer.encode(t).ids for t in texts]
    assert len(learnt) == len(set(learnt)) and "words" in learnt and "words," not in learnt


@needs_vocabulary
def test_empty_table(spark):
    assert pack_documents(documents(spark, []), vocabulary_file()).count() == 0
