import hashlib
import random

from quotelake.llm.merkle import PIECE, edited_paragraphs, fingerprint, fingerprints, likeness, paragraphs, splice_test
from tests.llm.samples import ODD, documents

SENTENCES = [f"Sentence number {i} says {i * i}. " for i in range(200)]


def test_differing_branches_locate_an_edit():
    edited = list(SENTENCES)
    edited[57] = "Something else. "
    one, other = (fingerprint("".join(x).encode()) for x in (SENTENCES, edited))
    assert edited_paragraphs(one, other) == [57] and edited_paragraphs(one, one) == []
    assert 0.98 < likeness(one, other) < 1 and likeness(one, fingerprint(b"Another text.")) == 0


def test_edits_in_unspaced_text_stay_local():
    choose = random.Random(1)
    for stops in ("", "。"):
        # Made-up text of random Chinese characters.
        text = "".join(chr(choose.randrange(0x4E00, 0x9FA0)) + (stops if i % 40 == 39 else "") for i in range(6000))
        one, other = fingerprint(text.encode()), fingerprint((text[:20] + "新" + text[20:]).encode())
        assert 1 <= len(edited_paragraphs(one, other)) <= 3 and likeness(one, other) > 0.9


def test_paragraphs_join_to_the_text():
    for text in [b"", b"\n", b"a. b", b"x" * 5000, b"ab" * 3000 + b". " + b"word " * 900, "語。".encode() * 300, bytes(range(256)) * 9]:
        assert b"".join(paragraphs(text)) == text and all(len(p) <= 8 * PIECE for p in paragraphs(text))


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(i, t) for i, (_, t, *_) in enumerate(ODD)]
    trees = {r.doc_id: r.fingerprint for r in fingerprints(documents(spark, rows)).collect()}
    for i, a in rows:
        for j, b in rows:
            assert (trees[i] == trees[j]) == ((a or "") == (b or ""))


def test_edits_follow_descending_ids(spark):
    rows = [(i * i, "".join(SENTENCES[i : i + i % 9]) or None) for i in range(1, 60)]
    texts = [(d, t or "") for d, t in sorted(rows, reverse=True)]
    want = {}
    for (doc, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        third = len(text) // 3
        want[doc] = (len(text), hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest())
    got = splice_test(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want and len(got) == len(want)
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in got)


def test_odd_rows_and_small_tables(spark):
    assert splice_test(documents(spark, ODD)).count() == len(ODD)
    assert splice_test(documents(spark, [])).count() == 0
    (only,) = splice_test(documents(spark, [(5, "abcdef")])).collect()
    assert only.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and only.near_next == 1
