"""The manifest against a plain recursive version, and proofs of changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quotelake.llm.manifest import build_manifest, fold_path, record_hash

SCHEMA = "doc_id long, lang string, text string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _climb(nodes):
    """The root above some hashes, and for each of them its siblings on the way, as plain lists."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            paths[i] += run[: place % 8] + run[place % 8 + 1 :]
            at[i] = place // 8
        nodes = [_digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], _leaf(row)))
    trees = {g: _climb([leaf for _, leaf in sorted(groups[g])]) for g in groups}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    root, tops = _climb([trees[g][0] for g in order])
    return sorted(
        (doc, leaf, trees[g][0], root, _digest(*path, *top))
        for g, top in zip(order, tops) for (doc, leaf), path in zip(sorted(groups[g]), trees[g][1])
    )


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_equals_a_plain_tree(spark, levels):
    rows = [(i, ["en", None, "é", "", "z"][min(i % 9, 4)], "A" * (i % 5) if i % 7 else None) for i in range(700)]
    rows += [(5, "en", "x"), (5, "en", "x"), (9999, "alone", "é\n")]
    got = build_manifest(
        spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id", "lang", "text"], group="lang", key="doc_id", levels=levels
    )
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    found = got.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256), (fold_path("leaf") == F.col("root")).alias("ok")).collect()
    assert all(r.ok for r in found)
    assert sorted(tuple(r)[:5] for r in found) == _expected(rows)


def test_a_changed_row_fails_its_proof(spark):
    docs = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(30)], SCHEMA)
    changed = docs.withColumn("tampered", record_hash("doc_id", "lang", F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text"))))
    proofs = build_manifest(changed, ["doc_id", "lang", "text"], group="lang", key="doc_id", carry=("tampered",))
    assert [r.doc_id for r in proofs.filter(fold_path("tampered") != F.col("root")).collect()] == [7]


def test_empty_table_and_clashing_names(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert build_manifest(empty, ["doc_id", "text"], group="lang", key="doc_id").count() == 0
    named = spark.createDataFrame([(1, "en", "a", 5, "x"), (2, None, "b", 6, "y")], SCHEMA + ", place int, tree string")
    rows = build_manifest(named, ["doc_id", "text"], group="lang", key="doc_id", carry=("place", "tree")).collect()
    assert sorted((r.doc_id, r.place, r.tree) for r in rows) == [(1, 5, "x"), (2, 6, "y")]
