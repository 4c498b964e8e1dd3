"""Removes every byte covered by a long string that also occurs elsewhere, by sorting suffixes.

Sorting a suffix for every byte would move the corpus many times over, so suffixes are sampled where
the text itself says so: each window of ``length`` bytes names the 32-byte string with the smallest
hash in it. Equal windows name equal strings, so only windows whose named string occurs twice can
repeat. Their surroundings are range-partitioned by the named string, whose borders Spark samples,
and each bucket sorts its windows eight bytes at a time, dropping those that are already unique.
Equal named strings share a bucket, so no comparison crosses a border. Of a string with more
surroundings than fit in memory, the windows are hashed and counted by Spark instead.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import input_splits, stored, whole_text
from quotelake.llm.shingles import BASE, spread

#: Bytes of the strings that windows are found by.
NAMED = 32
#: Texts are read in pieces of this many windows; positions take the low 20 bits of a sort key.
PIECE = 1 << 19
POSITION = np.uint64((1 << 20) - 1)
#: Surroundings that are sorted together.
BATCH = 2000
#: Surroundings that a task remembers, so as to pass on the bytes of copies only once.
REMEMBERED = 500_000


def named_strings(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows that name the same string: its hash, place, and first and last window."""
    found = []
    for at in range(0, len(text) - length + 1, PIECE):
        part = text[at : at + PIECE + length - 1]
        words = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,))
        # Each word is spread once and serves the four strings that it is a part of.
        words, size = spread(words), len(part) - NAMED + 1
        hashes = words[:size].copy()
        for k in range(8, NAMED, 8):
            hashes *= BASE
            hashes += words[k : size + k]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * BASE
        keys = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
        # Smallest key of every `width` neighbours, from running minima of blocks in both directions.
        width = length - NAMED + 1
        blocks = np.append(keys, np.full(-len(keys) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        windows = len(part) - length + 1
        place = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & POSITION).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.append(first[1:], windows) - 1
        found.append((hashes[place[first]], place[first] + at, first + at, last + at))
    if not found:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_windows(groups: np.ndarray, before: np.ndarray, parts: list[bytes], length: int) -> list[np.ndarray]:
    """Per part, which of its windows also stand in another part of its group.

    Windows are sorted by the bytes they start with, eight at a time. Windows equal so far stand
    together; they are sorted again only where their next bytes differ, and those without an equal
    drop out.
    """
    flat = b"".join(parts)
    words = np.ndarray((len(flat) - 7,), ">u8", flat, strides=(1,))
    windows = np.array([len(p) - length + 1 for p in parts])
    part = np.repeat(np.arange(len(parts)), windows)
    inside = np.arange(len(part)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = np.repeat(np.cumsum([0, *map(len, parts[:-1])]), windows) + inside
    # Equal windows have their named string at the same place.
    alike = groups[part] * (2 * length) + before[part] - inside
    alive = np.argsort(alike, kind="stable")
    for k in [*range(0, length - 7, 8), length - 8]:
        word, group = words[start[alive] + k].astype(np.uint64), alike[alive]
        first = np.concatenate([[True], group[1:] != group[:-1]])
        heads = np.flatnonzero(first)
        differs = ~first & np.concatenate([[False], word[1:] != word[:-1]])
        mixed = np.flatnonzero(np.repeat(np.logical_or.reduceat(differs, heads), np.diff(heads, append=len(alive))))
        order = mixed[np.lexsort((word[mixed], group[mixed]))]
        alive[mixed], word[mixed] = alive[order], word[order]
        new = first | np.concatenate([[False], word[1:] != word[:-1]])
        number = np.cumsum(new) - 1
        keep = np.bincount(number)[number] > 1
        alike[alive] = number
        alive = alive[keep]
        if not len(alive):
            break
    marked = np.zeros(len(part), bool)
    marked[alive] = True
    return np.split(marked, np.cumsum(windows)[:-1])


def _runs(marked: np.ndarray) -> np.ndarray:
    """First and last positions of runs of true values, one after the other."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    edges[1::2] -= 1
    return edges


def remove_repeats(docs: DataFrame, *, length: int = 200, together: int = 10_000) -> DataFrame:
    """One row per document with its text less all repeated strings of ``length`` bytes.

    Columns: ``doc_id``, ``n_bytes``, ``spans`` (removed ``start`` and ``end`` byte offsets in the
    original, as a flat array) and ``kept`` (the remaining bytes).

    A byte is removed if any string of ``length`` bytes over it also starts at another place of the
    input, in the same document or another; all copies go. Strings never cross documents. Null texts
    are empty, and shorter texts stay whole. Copies of the same surroundings are counted before they
    are sorted, so they reach a bucket once. At most ``together`` different surroundings of one named string
    are sorted in memory; if there are more, their windows are grouped by 128-bit hashes. Rows need distinct ids; rows without one are left out.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = [zlib.compress(x.as_py(), 1) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(small, pa.binary())], ["doc_id", "packed"])

    # Whole texts are shuffled twice, which takes most of the disk, so they travel compressed.
    packed = texts.mapInArrow(pack, "doc_id long, packed binary")

    def names(text: bytes) -> np.ndarray:
        """Distinct named strings of a text, those that it names more than once listed twice."""
        found, counts = np.unique(named_strings(text, length)[0].view(np.int64), return_counts=True)
        return np.concatenate([found, found[counts > 1]])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [names(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "named"])

    named = texts.filter(F.length("text") >= length).mapInArrow(name, "doc_id long, named array<long>").select("doc_id", F.explode("named").alias("named"))
    named = stored(named, "named-strings")
    twice = named.groupBy("named").count().filter("count > 1").select("named")
    listed = named.join(twice, "named").groupBy("doc_id").agg(F.collect_list("named").alias("named"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for doc, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text = zlib.decompress(text.as_py())
                hashes, place, first, last = named_strings(text, length)
                rows = np.flatnonzero(np.isin(hashes.view(np.int64), wanted.values.to_numpy()))
                before = place[rows] - first[rows]
                parts = [text[a : b + length] for a, b in zip(first[rows], last[rows])]
                keys = [hashlib.md5(b"%d:" % n + part).digest() for n, part in zip(before, parts)]
                for i, key in enumerate(keys):
                    if key in seen:
                        parts[i] = None
                    seen.add(key)
                if len(seen) > REMEMBERED:
                    seen.clear()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), doc)), pa.array(first[rows]), pa.array(keys, pa.binary()), pa.array(before), pa.array(parts, pa.binary())],
                    ["doc_id", "first", "key", "before", "part"],
                )

    parts = stored(
        packed.join(listed, "doc_id").mapInArrow(surroundings, "doc_id long, first long, key binary, before long, part binary"),
        "surroundings",
    )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(some: list[tuple], runs: list, windows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[3] for r in some], pa.binary()), pa.array(runs, pa.list_(pa.int64())), pa.array(windows, pa.list_(pa.binary()))],
                ["key", "runs", "windows"],
            )

        def resolve(some: list[tuple]) -> pa.RecordBatch:
            _, groups = np.unique([r[0] for r in some], return_inverse=True) if some else (None, np.zeros(0, int))
            marked = repeated_windows(groups, np.array([r[1] for r in some]), [r[2] for r in some], length) if some else []
            return answer(some, [_runs(np.ones_like(m) if r[4] > 1 else m) for m, r in zip(marked, some)], [None] * len(some))

        def hashed(some: list[tuple]) -> pa.RecordBatch:
            windows = [[hashlib.md5(r[2][i : i + length]).digest() for i in range(len(r[2]) - length + 1)] for r in some]
            return answer(some, [[0, len(w) - 1] if r[4] > 1 else None for w, r in zip(windows, some)], windows)

        # `start` is where the surroundings of the latest string begin; `common` is a string with too many.
        rows, start, common = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if common is not None and (row[0] != common or len(rows) >= BATCH):
                    yield hashed(rows)
                    rows, start, common = [], 0, common if row[0] == common else None
                if rows and row[0] != rows[-1][0]:
                    if len(rows) >= BATCH:
                        yield resolve(rows)
                        rows = []
                    start = len(rows)
                rows.append(row)
                if common is None and len(rows) - start > together:
                    yield resolve(rows[:start])
                    yield hashed(rows[start:])
                    rows, start, common = [], 0, row[0]
        yield resolve(rows) if common is None else hashed(rows)

    distinct = (
        parts.groupBy("key").agg(F.count("*").alias("copies"), F.max("before").alias("before"), F.max("part").alias("part"))
        .select(F.substring("part", F.col("before").cast("int") + 1, F.lit(NAMED)).alias("named"), "before", "part", "key", "copies")
    )
    found = stored(
        distinct.repartitionByRange(input_splits(docs), "named").sortWithinPartitions("named")
        .mapInArrow(sort, "key binary, runs array<long>, windows array<binary>").filter("size(runs) > 0 or windows is not null"),
        "repeated-windows",
    )
    # Equal windows never stand in one surrounding, so a hash that occurs twice is in two of them.
    windows = found.select("key", "runs", F.posexplode("windows").alias("at", "window"))
    again = windows.groupBy("window").count().filter("count > 1").select("window")
    counted = windows.filter("runs is null").join(again, "window").groupBy("key").agg(
        F.flatten(F.collect_list(F.array(F.col("at").cast("long"), F.col("at").cast("long")))).alias("runs")
    )
    runs = found.filter("runs is not null").select("key", "runs").unionByName(counted)
    removed = (
        parts.select("doc_id", "first", "key").join(runs, "key")
        .select("doc_id", F.transform("runs", lambda r: r + F.col("first")).alias("runs"))
        .groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                text = zlib.decompress(text.as_py())
                cover = np.zeros(len(text) + 1, np.int64)
                sizes.append(len(text))
                if runs.is_valid:
                    ends = runs.values.to_numpy()
                    np.add.at(cover, ends[::2], 1)
                    np.add.at(cover, ends[1::2] + length, -1)
                gone = np.cumsum(cover[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
                spans.append(edges)
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.binary()),
            ], ["doc_id", "n_bytes", "spans", "kept"])

    return packed.join(removed, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, spans array<long>, kept binary")
