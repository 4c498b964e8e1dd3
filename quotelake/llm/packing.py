"""Packing tokenized documents into fixed windows by minimum bin slack.

Documents are cut into full windows and one remainder each. The remainders of a block are packed
bin by bin: the longest one opens a bin, and a subset-sum search over the counts of all other
lengths finds the multiset that fills the rest of the window as closely as possible. The search
keeps the reachable fill levels as the bits of one integer, so adding a length is a shift and an
``or``; walking back through the saved bitsets gives how many pieces of each length to take.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import whole_text

#: Remainders are packed once this many tokens of them wait; bounds a task's memory.
BLOCK_TOKENS = 2_000_000
#: Bytes of text whose words are looked up together; a longer text is looked up alone.
LOOKUP_BYTES = 4 << 20
#: Words tokenized in one call.
CALL_WORDS = 100
#: Words remembered with their ids before the memory is cleared.
REMEMBERED_WORDS = 1_000_000

PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


#: A letter and a sign after it, which the vocabulary's split pattern never joins. The letters are those that
#: lower-casing and normalisation keep as single ones; the signs are not those of contractions and special tokens.
LETTER_SIGN = r"([A-Za-zÀ-ÖØ-öø-įĲ-ɏ])([!-&(-@\[-`{}~])"


class WordIds(dict):
    """Token ids of text between blanks, as little-endian 32-bit bytes.

    The vocabulary's tokens never span white space, so a text's ids are those of its words in turn.
    Signs are parted from the letters before them, so that a word is tokenized once however it is
    punctuated.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def learn(self, words: list[str]) -> None:
        """Tokenizes new words together and cuts the ids at their borders."""
        for at in range(0, len(words), CALL_WORDS):
            some = words[at : at + CALL_WORDS]
            starts = np.cumsum([0, *(len(w) + 1 for w in some)])
            made = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            where = np.array([start for start, _ in made.offsets], np.int64)
            cuts = (np.searchsorted(where, starts) * 4).tolist()
            ids = np.array(made.ids, "<u4").tobytes()
            self.update(zip(some, map(ids.__getitem__, map(slice, cuts, cuts[1:]))))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a word is looked up once for all texts."""
        parted = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), LETTER_SIGN, r"\1 \2")
        split = pc.split_pattern(parted, " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in words if w not in self]
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = words
        self.learn(new)
        ids = [self[w] for w in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        # Where the ids of each word of the texts stand among those of the distinct words.
        code = coded.indices.to_numpy()
        size = sizes[code]
        ends = np.concatenate([[0], np.cumsum(size)])
        place = np.repeat(starts[code] - ends[:-1], size) + np.arange(ends[-1])
        made = np.frombuffer(b"".join(ids), "<u4")[place].tobytes()
        borders = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        cuts = (ends[borders] * 4).tolist()
        return [made[a:b] for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One vocabulary for all tasks that a Python worker runs."""
    return WordIds(path)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` from below."""
    everything = (1 << (room + 1)) - 1
    reachable, steps = 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        # Powers of two of a count reach every number of copies in few shifts.
        left, part = min(counts[length], room // length), 1
        while left:
            take = min(part, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << length * take) & everything
            left, part = left - take, part * 2
        if reachable >> room:
            break
    level, chosen = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> level & 1:
            level -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_bins(lengths: list[int], window: int) -> tuple[list[list[int]], list[int]]:
    """Bins as lists of positions in ``lengths``, and the positions left when no full bin remains.

    Lengths are 1 to ``window``. Every returned bin is filled to the last token; what cannot fill a
    bin is left for the caller, who can add more pieces or cut them.
    """
    waiting: dict[int, list[int]] = {}
    for position, length in enumerate(lengths):
        waiting.setdefault(length, []).append(position)
    counts = {length: len(where) for length, where in waiting.items()}
    bins, left = [], []

    def take(length: int, n: int) -> list[int]:
        counts[length] -= n
        if not counts[length]:
            del counts[length]
        return [waiting[length].pop() for _ in range(n)]

    while counts:
        longest = max(counts)
        opened = take(longest, 1)
        chosen = fullest(counts, window - longest)
        if longest + sum(k * n for k, n in chosen.items()) < window:
            left += opened
            continue
        again = min((counts[k] // n for k, n in chosen.items()), default=counts.get(longest, 0))
        bins.append(opened + [x for k, n in chosen.items() for x in take(k, n)])
        # The same filling serves as many bins as the counts allow.
        for _ in range(min(again - 1 if chosen else again, counts.get(longest, 0))):
            if any(counts.get(k, 0) < n + (k == longest) for k, n in chosen.items()):
                break
            bins.append(take(longest, 1) + [x for k, n in chosen.items() for x in take(k, n)])
    return bins, left


class Packer:
    """Cuts and places the documents of one task; sequence ids start at ``first_sequence``."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.pieces: list[tuple] = []  # remainders: doc_id, start, doc_tokens, ids
        self.waiting = 0
        self.rows: list[tuple] = []
        self.bytes = 0

    def place(self, members: list[tuple]) -> None:
        offset = 0
        for doc, start, total, ids in members:
            self.rows.append((doc, start, len(ids) // 4, total, self.sequence, offset, ids))
            offset += len(ids) // 4
            self.bytes += len(ids) + 64
        self.sequence += 1

    def add(self, doc: int | None, ids: bytes) -> None:
        total, size = len(ids) // 4, self.window * 4
        full = len(ids) - len(ids) % size
        for at in range(0, full, size):
            self.place([(doc, at // 4, total, ids[at : at + size])])
        if full < len(ids):
            self.pieces.append((doc, full // 4, total, ids[full:]))
            self.waiting += total - full // 4

    def pack(self, last: bool) -> None:
        bins, left = plan_bins([len(p[3]) // 4 for p in self.pieces], self.window)
        for members in bins:
            self.place([self.pieces[i] for i in members])
        self.pieces = [self.pieces[i] for i in left]
        # Leftovers that would fill a window together are cut at its end.
        tokens = sum(len(p[3]) for p in self.pieces) // 4
        while tokens >= self.window:
            self.cut(self.window)
            tokens -= self.window
        while last and tokens:  # the end goes into ever smaller powers of two, which need no padding
            part = 1 << (tokens.bit_length() - 1)
            self.cut(part)
            tokens -= part
        self.waiting = tokens

    def cut(self, room: int) -> None:
        """Places one sequence of exactly ``room`` tokens from the remainders, cutting the last."""
        members, room = [], room * 4
        while room:
            doc, start, total, ids = self.pieces.pop()
            members.append((doc, start, total, ids[:room]))
            if len(ids) > room:
                self.pieces.append((doc, start + room // 4, total, ids[room:]))
            room -= min(room, len(ids))
        self.place(members)

    def batch(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[] for _ in PIECE_SCHEMA]
        made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA)], schema=PIECE_SCHEMA)
        self.rows, self.bytes = [], 0
        return made


def lookups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cuts a batch with the texts as second column where ``LOOKUP_BYTES`` of them are reached."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + LOOKUP_BYTES, "right")))
        yield batch.slice(at, end - at)
        at = end


def pack_documents(docs: DataFrame, tokenizer_file: str, *, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs all documents into sequences of at most ``window`` tokens; one row per placed piece.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (token ids as
    little-endian unsigned 32-bit integers: ``numpy.frombuffer(ids, "<u4")``).

    ``tokenizer_file`` is a ``tokenizers`` vocabulary whose tokens do not span white space. Every
    document ends with ``end_id``, so an empty or null text is one token long, and repeated rows are
    packed each. Every token lies in exactly one piece. Each task packs its own documents, so
    nothing is shuffled and a task that runs again gives the same sequences. All sequences are full
    except a task's last few, whose lengths are powers of two.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        packer = Packer(window, TaskContext.get().partitionId() << 36)
        for batch in itertools.chain.from_iterable(map(lookups, batches)):
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                packer.add(doc, ids + end)
                if packer.waiting >= BLOCK_TOKENS:
                    packer.pack(last=False)
                if packer.bytes >= 8 << 20:
                    yield packer.batch()
        packer.pack(last=True)
        yield packer.batch()

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
