"""Similarity join of documents on word shingles, exact for a Jaccard threshold.

Two sets can only reach the threshold if most of either set's shingles occur elsewhere too. A first
pass over all shingles counts, per document, those that do, and sets the other documents aside; a
second one does the same after copies have been reduced to one. The rest are joined by prefix filtering: shingles are ordered from rare to frequent, and two similar
documents must share one of their first few. Documents that share such a shingle, directly or
through others, form a family; the common shingles of all its pairs are counted together, by whole-array
arithmetic inside the task that holds the family. Pairs never leave it: a task returns one row per
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import input_splits, keep_listed, stored, whole_text
from quotelake.llm.components import components
from quotelake.llm.shingles import BASE, shingle_set, spread

#: Larger families are compared block by block, each pair of blocks in its own group.
BLOCK_DOCUMENTS = 1000
#: Documents whose shingles travel together in the counting pass.
CHUNK_DOCUMENTS = 4096  # at most 65536
CHUNK_SHINGLES = 2_000_000
#: Shingles that at most so many documents of a group share are counted pair by pair.
FEW_HOLDERS = 64
#: Shingles that a matrix product takes together.
PRODUCT_COLUMNS = 2048


def _binary(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def set_hash(shingles: np.ndarray) -> bytes:
    """128-bit hash of a set of shingles."""
    return _binary(np.array([spread(shingles).sum(), spread(shingles ^ BASE).sum()], np.uint64))


def shingle_repeats(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``repeated``: how many of them occur in another document, and ``class``.

    Documents of one class have the same shingles. Shingle hashes travel as packed arrays, one per chunk
    of documents and hash range, with 32 bits below the range's own; a rare collision can only raise
    ``repeated``. Ranges grow in number with the input, but a chunk sends an array only where it has
    shingles, and names only the documents they belong to. ``docs`` must give the same rows in the same
    order if a task is run again, as a table read from storage does.
    """
    ranges = input_splits(docs)

    def pack(chunk: int, ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets], np.uint32)
        hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
        where = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(where.astype(np.uint16) if ranges < 65536 else where, kind="stable")
        owner, where = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)[order], where[order]
        low, cuts = hashes[order].astype(np.uint32), np.flatnonzero(np.r_[True, where[1:] != where[:-1], True]) if len(where) else np.zeros(1, int)
        # What is known of the documents themselves travels once, along any range.
        known = _binary(np.array(ids, np.int64)), _binary(sizes), b"".join(map(set_hash, sets))
        rows = [(chunk, chunk % ranges, b"", b"", b"", *known)]
        for start, end in zip(cuts, cuts[1:]):
            owners, counts = np.unique(owner[start:end], return_counts=True)
            rows.append((chunk, int(where[start]), _binary(low[start:end]), _binary(owners), _binary(counts.astype(np.uint32)), None, None, None))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.binary()] * 6))],
            ["chunk", "range", "low", "owners", "counts", "ids", "sizes", "classes"],
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, ids, sets, waiting = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                sets.append(shingle_set(text.as_py(), width))
                waiting += len(sets[-1])
                if len(ids) >= CHUNK_DOCUMENTS or waiting >= CHUNK_SHINGLES:
                    yield pack(chunk, ids, sets)
                    chunk, ids, sets, waiting = chunk + 1, [], [], 0
        if ids:
            yield pack(chunk, ids, sets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One task has one whole range."""
        batches = list(batches)
        lows = [np.frombuffer(x.as_py(), np.uint32) for batch in batches for x in batch["low"]]
        every = np.concatenate([np.zeros(0, np.uint32), *lows])
        order = np.argsort(every, kind="stable")
        same = every[order][1:] == every[order][:-1]
        repeated = np.zeros(len(every), bool)
        repeated[order] = np.r_[False, same] | np.r_[same, False] if len(every) else False
        at = 0
        for batch in batches:
            found = []
            for counts in batch["counts"]:
                counts = np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)
                starts = at + np.cumsum(counts) - counts
                found.append(_binary(np.add.reduceat(repeated, starts, dtype=np.uint32)) if len(counts) else b"")
                at += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["chunk"], batch["owners"], pa.array(found, pa.binary()), *(batch[c] for c in ("ids", "sizes", "classes"))],
                ["chunk", "owners", "repeated", "ids", "sizes", "classes"],
            )

    def add(table: pa.Table) -> pa.Table:
        ids, sizes, classes = (next(x.as_py() for x in table[c] if x.is_valid) for c in ("ids", "sizes", "classes"))
        total = np.zeros(len(ids) // 8, np.int64)
        for owners, repeated in zip(table["owners"], table["repeated"]):
            total[np.frombuffer(owners.as_py(), np.uint16)] += np.frombuffer(repeated.as_py(), np.uint32)
        return pa.table({
            "doc_id": np.frombuffer(ids, np.int64), "n_shingles": np.frombuffer(sizes, np.uint32).astype(np.int64), "repeated": total,
            "class": pa.array([classes[i : i + 16] for i in range(0, len(classes), 16)], pa.binary()),
        })

    packed = docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInArrow(
        cut, "chunk long, range int, low binary, owners binary, counts binary, ids binary, sizes binary, classes binary"
    )
    counted = packed.repartitionById(ranges, "range").mapInArrow(
        count, "chunk long, owners binary, repeated binary, ids binary, sizes binary, classes binary"
    )
    return counted.groupBy("chunk").applyInArrow(add, "doc_id long, n_shingles long, repeated long, class binary")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles documents i < j have in common, at place (i, j).

    Pairs are counted one by one for the shingles of few documents, and by a matrix product for the
    others, so a large group of near copies costs little more than reading it.
    """
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    starts = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
    holders = np.diff(np.r_[starts, len(flat)])
    shingle, holders = np.repeat(np.arange(len(starts)), holders), np.repeat(holders, holders)
    common = np.zeros((len(sets), len(sets)), np.int32)
    few = (holders > 1) & (holders <= FEW_HOLDERS)
    few_shingle, few_owner = shingle[few], owner[few]
    at = np.arange(len(few_owner))
    for step in range(1, FEW_HOLDERS):
        at = at[at < len(few_owner) - step]
        at = at[few_shingle[at] == few_shingle[at + step]]
        if not len(at):
            break
        np.add.at(common.reshape(-1), few_owner[at] * len(sets) + few_owner[at + step], 1)
    column, many = np.unique(shingle[holders > FEW_HOLDERS], return_inverse=True)[1], owner[holders > FEW_HOLDERS]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, PRODUCT_COLUMNS):
        lo, hi = np.searchsorted(column, [first, first + PRODUCT_COLUMNS])
        held = np.zeros((len(sets), PRODUCT_COLUMNS), np.float32)
        held[many[lo:hi], column[lo:hi] - first] = 1
        common += (held @ held.T).astype(np.int32)
    return common


def link_family(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest linked id within the group and number of links of each document.

    With two values in ``side``, only pairs across it are compared.
    """
    order = np.argsort(ids, kind="stable")
    side, sizes = side[order], np.array([len(sets[i]) for i in order])
    need = -(-percent * np.add.outer(sizes, sizes) // (100 + percent))
    linked = np.triu(common_shingles([sets[i] for i in order]) >= need, 1)
    if len(np.unique(side)) > 1:
        linked &= side[:, None] != side
    low, high = np.nonzero(linked)
    links = np.bincount(low, minlength=len(ids)) + np.bincount(high, minlength=len(ids))
    before, group = None, np.arange(len(ids))
    while before is None or (before != group).any():
        before, group = group, group.copy()
        np.minimum.at(group, high, before[low])
        np.minimum.at(group, low, before[high])
        group = group[group]
    back = np.argsort(order)
    return ids[order][group][back], links[back]


def similar_documents(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the documents it is linked to, directly or through others.

    Columns: ``doc_id``, ``n_shingles`` (distinct shingles of ``width`` words, A to Z lower-cased),
    ``component_id`` (smallest id reachable by links, its own included), ``class_id`` (smallest id
    with the same shingles) and ``n_links`` (other shingle sets it is linked to).

    Two documents link when their sets' intersection is at least ``percent`` percent of their union.
    A text of fewer words is one shingle; a null or blank text has none and links with nothing.
    Equal sets are joined as one, so copies cost one comparison. Ids must not be null; rows that
    repeat an id are linked through it and return one row each.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    could_link = (F.col("n_shingles") > 0) & (F.col("repeated") * 100 >= F.col("n_shingles") * percent)
    counts = stored(shingle_repeats(docs, width), "shingle-counts")
    likely = counts.filter(could_link)
    classes = likely.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    members = stored(likely.select("doc_id", "class").distinct().join(classes, "class").select("doc_id", "class_id"), "classes")
    # Without its copies, a document often has few shingles in common with others, and needs no comparison.
    apart = stored(shingle_repeats(keep_listed(docs, members.select("class_id").distinct()), width), "class-counts")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                made = [shingle_set(t.as_py(), width) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([x.view(np.int64) for x in made], pa.list_(pa.int64())), pa.array(map(set_hash, made), pa.binary())],
                    ["doc_id", "shingles", "class"],
                )

    chosen = keep_listed(docs.select("doc_id", whole_text().cast("binary").alias("text")), apart.filter(could_link).select("doc_id").distinct())
    one_each = stored(chosen.mapInArrow(sets, "doc_id long, shingles array<long>, class binary").dropDuplicates(["class"]), "shingle-sets")

    shingles = one_each.select("doc_id", F.explode("shingles").alias("shingle"))
    frequency = shingles.groupBy("shingle").agg(F.count("*").alias("documents"))
    ordered = stored(
        shingles.join(frequency, "shingle").groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("documents", "shingle"))).alias("ranked")),
        "ranked-shingles",
    )
    size = F.size("ranked")
    prefix = F.slice("ranked", F.lit(1), (size - F.ceil(size * F.lit(percent) / 100) + 1).cast("int"))
    repeated = F.transform(F.filter(prefix, lambda s: s["documents"] > 1), lambda s: s["shingle"])
    shared = ordered.select("doc_id", F.explode(repeated).alias("shingle"))
    first = shared.groupBy("shingle").agg(F.min("doc_id").alias("first"))
    family = stored(components(shared.join(first, "shingle").select("doc_id", "first")), "families")

    blocks = family.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    placed = family.join(blocks, "root").select(
        F.col("node").alias("doc_id"), "root", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")
    )
    grouped = placed.join(ordered, "doc_id").select(
        "doc_id", "root", "block", F.col("ranked.shingle").alias("shingles"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
    ).select("doc_id", "root", "block", "shingles", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        found = [x.values.to_numpy() for x in table["shingles"]]
        least, links = link_family(ids, found, table["block"].to_numpy(), percent)
        return pa.table({"doc_id": ids, "least": least, "links": links})

    linked = stored(grouped.groupBy("root", "left", "right").applyInArrow(compare, "doc_id long, least long, links long"), "links")
    reached = components(linked.select("doc_id", "least")).select(F.col("node").alias("class_id"), F.col("root").alias("reached"))
    links = linked.groupBy(F.col("doc_id").alias("class_id")).agg(F.sum("links").alias("n_links"))
    return (
        counts.join(members.distinct(), "doc_id", "left").join(reached, "class_id", "left").join(links, "class_id", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("reached", "class_id", "doc_id").alias("component_id"),
            F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def drop_similar_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents with the smallest id of their component, with their columns unchanged."""
    kept = similar_documents(docs, **options).filter("doc_id = component_id").select(F.col("doc_id").alias("kept_doc_id"))
    return docs.join(kept, docs["doc_id"] == kept["kept_doc_id"], "left_semi")
