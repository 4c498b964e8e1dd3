"""Scores texts with a weighted backoff automaton that Spark counts over the whole corpus.

The states are the runs of up to ``order - 1`` words seen in training. A state has an arc for every
token that followed it and a failure arc to the state without its first word; the empty state has an
arc for every known word and one for all unknown ones. A text is traversed once from left to right:
each token takes its arc, or falls along failure arcs until a state has one, and the logarithms of
the weights add up. As a state is no longer than ``order - 1`` words, the text itself tells the state
before each token, so the steps of many texts are taken together as arrays.

No task holds the whole automaton. Texts are scored in chunks of bounded size. A chunk asks for the
corpus counts of exactly the runs of words it contains, each range of the hash space answers from all
chunks' counts, and the answers are the slice of the automaton that the chunk's texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import input_splits, stored, whole_text
from quotelake.llm.shingles import BASE, spread, word_hashes

#: Bytes of text that are scored together; a longer text is a chunk of its own. A larger chunk asks for fewer runs
#: twice and has its keys closer together, so less is shuffled; its arrays take dozens of times its size in memory.
CHUNK_BYTES = 6 << 20
ONE = np.uint64(1)
END = ONE
#: Ranges of keys for each split of the input; a task holds one range at a time.
RANGES = 4
#: Keys have 56 bits, so that a table of 10^13 runs of words answers one unseen run in 7,000 wrongly.
KEY_BITS = 56
KEY = np.uint64((1 << KEY_BITS) - 1)
#: Low bytes of the distances between keys that are random, so that compressing them gains nothing.
RANDOM_BYTES = 4

SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _packed(values: np.ndarray, plain: int = 0) -> bytes:
    """64-bit values, compressed byte place by byte place, as the high bytes of small values are all 0.

    The lowest ``plain`` places are left as they are: random bytes would spoil the code of the others.
    """
    places = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    cut = plain * len(values)
    return len(values).to_bytes(8, "little") + places[:cut] + pa.compress(places[cut:], "zstd", asbytes=True)


def _unpacked(data: bytes, plain: int = 0) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    cut = 8 + plain * size
    places = data[8:cut] + pa.decompress(data[cut:], (8 - plain) * size, "zstd", asbytes=True)
    return np.frombuffer(places, np.uint8).reshape(8, size).T.copy().view("<u8").ravel()


def _runs(texts: list[bytes], order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Sizes of the texts in tokens, per length the places where a run of that length ends, and the keys of all these.

    A text starts in the state of an ended one. Keys of single tokens are odd, all others even.
    """
    words = [np.append(spread(word_hashes(t)), END) for t in texts]
    sizes = np.array([len(w) for w in words])
    tokens = (np.concatenate(words) | ONE) & KEY
    starts = np.cumsum(sizes) - sizes
    offset = np.arange(len(tokens)) - np.repeat(starts, sizes)
    places, found, keys = [np.arange(len(tokens))], [tokens], tokens
    for length in range(2, order + 1):
        before = np.roll(keys, 1)
        before[starts] = END
        keys = spread(before * BASE + tokens) & KEY & ~ONE
        at = np.flatnonzero(offset >= length - 2)
        places.append(at)
        found.append(keys[at])
    return sizes, places, np.concatenate(found)


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of their counts, and each key's place among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    total = np.zeros(len(distinct), np.uint64)
    np.add.at(total, place, counts)
    return distinct, total, place


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the number of its chunk before each row; the text is the first column."""
    done, task = 0, TaskContext.get().partitionId() << 33
    for batch in batches:
        ends = done + np.cumsum(pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False).astype(np.int64) + 8)
        chunk = task + np.concatenate([[done], ends[:-1]]) // CHUNK_BYTES
        done = int(ends[-1]) if len(ends) else done
        yield pa.RecordBatch.from_arrays([pa.array(chunk[: len(ends)], pa.int64()), *batch.columns], ["chunk", *batch.schema.names])


def score_texts(docs: DataFrame, learn: Column, *, order: int = 4, strength: float = 30.0) -> DataFrame:
    """One row per document with its log10 probability under a model of the documents where ``learn`` holds.

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (words independent, one added to every count, one more word for
    all unknown ones) and ``score``. A state seen ``c`` times has a failure arc of weight
    ``strength / (c + strength)``. Its arc for a token that followed it ``k`` times weighs
    ``k / (c + strength)`` plus what the failure arc would have led to, so the weights of all next
    tokens add up to one. What training saw once tells how likely unknown words are.

    Words stand between ASCII white space, A to Z lower-cased. Null and blank texts are their end
    alone. A null ``learn`` is false. ``docs`` must give the same rows in the same order when read
    twice, as a stored table does.
    """
    ranges = RANGES * input_splits(docs)
    texts = docs.select(whole_text().cast("binary").alias("text"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"))

    def ask(chunk: int, texts: list[bytes], learnt: list[bool]) -> pa.RecordBatch:
        sizes, places, keys = _runs(texts, order)
        known = np.repeat(np.array(learnt, np.uint64), sizes)
        # The lowest bit tells whether the run is learnt, so one plain sort brings equal runs together.
        keys = keys << ONE | np.concatenate([known[at] for at in places])
        keys.sort()
        first = np.flatnonzero(np.diff(keys >> ONE, prepend=~KEY))
        distinct, counts = keys[first] >> ONE, np.add.reduceat(keys & ONE, first)
        where = (distinct >> np.uint64(KEY_BITS - 32)) * np.uint64(ranges) >> np.uint64(32)
        found, first = np.unique(where, return_index=True)
        parts = [slice(a, b) for a, b in zip(first, [*first[1:], len(where)])]
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk] * len(found), pa.int64()), pa.array(found.astype(np.int32)),
             pa.array([_packed(np.diff(distinct[p], prepend=np.uint64(0)), RANDOM_BYTES) for p in parts]), pa.array([_packed(counts[p]) for p in parts])],
            ["chunk", "range", "keys", "counts"],
        )

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, learnt = None, [], []
        for batch in _chunked(batches):
            for chunk, text, known in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                if chunk != now and held:
                    yield ask(now, held, learnt)
                    held, learnt = [], []
                now = chunk
                held.append(text.as_py())
                learnt.append(known)
        if held:
            yield ask(now, held, learnt)

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(x.as_py(), RANDOM_BYTES)) for x in table["keys"]]  # sent as distances
        distinct, total, place = _totals(np.concatenate(keys), np.concatenate([_unpacked(x.as_py()) for x in table["counts"]]))
        ends = np.cumsum([len(k) for k in keys])
        words = total[(distinct & ONE).astype(bool)]
        sums = [int(words.sum()), int((words > 0).sum()), int((words == 1).sum())]
        tokens, types, singles = ([s] + [0] * (len(keys) - 1) for s in sums)
        return pa.table({
            "chunk": table["chunk"], "range": table["range"],
            "counts": pa.array([_packed(total[place[e - len(k) : e]]) for k, e in zip(keys, ends)], pa.binary()),
            "tokens": tokens, "words": types, "singles": singles,
        })

    answers = stored(
        texts.select("text", "learn").mapInArrow(asked, "chunk long, range int, keys binary, counts binary")
        .groupBy("range").applyInArrow(answer, "chunk long, range int, counts binary, tokens long, words long, singles long"),
        "model-slices",
    )
    sums = answers.agg(F.sum("tokens"), F.sum("words"), F.sum("singles")).first()
    seen, words, singles = (int(x or 0) for x in sums)
    unknown = (singles + 1) / (seen + 2)

    def traverse(texts: pa.Table, model: pa.Table) -> pa.Table:
        sizes, places, keys = _runs([t.as_py() for t in texts["text"]], order)
        starts = np.cumsum(sizes) - sizes
        # The chunk asked for its keys in order, range by range, so the answers line up with them.
        _, place = np.unique(keys, return_inverse=True)
        slices = model["counts"].to_pylist()
        counts = np.concatenate([_unpacked(slices[i]) for i in np.argsort(model["range"].to_numpy())]).astype(float)
        count, *longer = np.split(counts[place], np.cumsum([len(at) for at in places[:-1]]))
        weight = np.where(count > 0, (1 - unknown) * count / max(seen, 1), unknown)  # arcs of the empty state
        state = np.roll(count, 1)
        state[starts] = count[starts + sizes - 1]  # texts begin where others end
        for at, own in zip(places[1:], longer):
            followed = np.zeros(len(count))
            followed[at] = own
            # A state that training never saw has a count of 0: its failure arc weighs 1.
            failure = strength / (state + strength)
            weight = followed / (state + strength) + failure * weight
            state = np.roll(followed, 1)
            state[starts] = 0
        add = lambda x: np.add.reduceat(x, starts)
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": sizes, "n_known": add((count > 0).astype(np.int64)),
            "train_tokens": np.full(len(sizes), seen), "base_score": add(np.log10((count + 1) / (seen + words + 1))),
            "score": add(np.log10(weight)),
        })

    return (
        texts.select("text", "doc_id").mapInArrow(_chunked, "chunk long, text binary, doc_id long").groupBy("chunk")
        .cogroup(answers.select("chunk", "range", "counts").groupBy("chunk"))
        .applyInArrow(traverse, SCORES)
    )
