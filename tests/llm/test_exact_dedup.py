import hashlib

from pyspark.sql import functions as F

from quotelake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.samples import ODD, documents


def expected(rows, pick):
    texts = [t or "" for _, t, *_ in rows]
    out = []
    for (doc, *_), text in zip(rows, texts):
        ids = [r[0] for r, t in zip(rows, texts) if t == text]
        out.append((doc, pick(ids), len(ids), doc == pick(ids), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out)


def test_groups_match_direct_comparison(spark):
    docs = documents(spark, ODD)
    assert sorted(map(tuple, exact_duplicates(docs, keep="largest").collect())) == expected(ODD, max)
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == expected(ODD, min)


def test_colliding_hashes_do_not_merge_texts(spark):
    one_hash = lambda text: F.length(text) * 0
    got = exact_duplicates(documents(spark, ODD), keep="largest", digest=one_hash)
    assert sorted(map(tuple, got.collect())) == expected(ODD, max)


def test_dropping_keeps_columns_and_one_copy(spark):
    docs = documents(spark, [(1, "a"), (2, "a"), (3, None), (4, "")])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_rows_that_occur_twice_stay_once(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (0, "b"), (2, "b"), (2, "c"), (None, "c"), (None, "d"), (None, "d")]
    docs = documents(spark, rows)
    found = lambda keep: sorted((r.text, r.doc_id) for r in drop_exact_duplicates(docs, keep=keep).collect())
    assert found("smallest") == [("a", 1), ("b", 0), ("c", 2), ("d", None)]
    assert found("largest") == [("a", 2), ("b", 2), ("c", 2), ("d", None)]


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
