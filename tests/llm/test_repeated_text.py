import random

from quotelake.llm.repeated_text import remove_repeats
from tests.llm.samples import ODD, documents


def direct(texts, length):
    """Marks every string of the length that was seen at another place."""
    places = {}
    for doc, text in texts.items():
        for i in range(len(text) - length + 1):
            places.setdefault(text[i : i + length], []).append((doc, i))
    gone = {doc: bytearray(len(text)) for doc, text in texts.items()}
    for found in places.values():
        if len(found) > 1:
            for doc, i in found:
                gone[doc][i : i + length] = b"\1" * length
    return {doc: bytes(b for b, g in zip(text, gone[doc]) if not g) for doc, text in texts.items()}


def test_removed_bytes_match_direct_search(spark):
    rng = random.Random(8)
    # Made-up text of few letters with shared passages at random places.
    make = lambda n: "".join(rng.choices("ab é", k=n))
    shared = [make(n) for n in (60, 63, 64, 65, 150, 400)]
    rows = [(i, make(rng.randint(0, 90)) + rng.choice(shared) + make(rng.randint(0, 90)) + rng.choice(shared)[7:]) for i in range(60)]
    rows += [(100 + i, t) for i, (_, t, *_) in enumerate(ODD)] + [(200, "x" * 500), (201, "y" * 64), (202, "y" * 65)]
    want = direct({d: (t or "").encode() for d, t in rows}, 64)
    got = {r.doc_id: r for r in remove_repeats(documents(spark, rows), length=64).collect()}
    assert {d: bytes(r.kept) for d, r in got.items()} == want
    assert all(r.n_bytes - sum(b - a for a, b in zip(r.spans[::2], r.spans[1::2])) == len(r.kept) for r in got.values())


def test_a_phrase_in_more_contexts_than_are_sorted_together(spark):
    rng = random.Random(9)
    # Made-up text: one phrase between few different beginnings and ends, so that some windows repeat.
    make = lambda n: "".join(rng.choices("abcd", k=n))
    phrase, heads, tails = make(50), [make(20) for _ in range(30)], [make(20) for _ in range(30)]
    rows = [(i, make(30) + rng.choice(heads)[rng.randint(0, 15) :] + phrase + rng.choice(tails)[: rng.randint(3, 20)] + make(30)) for i in range(80)]
    rows += [(100 + i, rows[i][1]) for i in range(5)] + [(200 + i, make(100)) for i in range(5)]
    want = direct({d: t.encode() for d, t in rows}, 64)
    for together in (3, 10_000):
        got = remove_repeats(documents(spark, rows), length=64, together=together).collect()
        assert {r.doc_id: bytes(r.kept) for r in got} == want


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
