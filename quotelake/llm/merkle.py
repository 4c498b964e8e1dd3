"""Document fingerprints as Merkle trees over paragraphs and sections.

A text is cut into paragraphs (lines and sentences; very long ones are cut where the hash of a few
bytes says so), and these are gathered into sections that end where a paragraph's own hash says so:
an edit moves no border outside its surroundings. A leaf is the hash of a paragraph, a
section is the hash of its leaves, and the root is the hash of the sections: equal texts have equal
roots, and where roots differ, equal sections are skipped and only differing ones are opened to find
the edited paragraphs.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import input_splits, whole_text
from quotelake.llm.shingles import spread

#: Hex digits that a fingerprint shows of a leaf and of a section; its root shows all 32.
LEAF, NODE = 8, 16
#: A line, or a sentence of it; full-width stops need no blank after them.
SENTENCE = re.compile(rb"(?s).+?(?:[.!?] +|\n+|\xe3\x80\x82|\xef\xbc\x81|\xef\xbc\x9f|\Z)")
#: Longer sentences are cut into pieces of about this many bytes.
PIECE = 256
#: A section ends after a paragraph whose hash is divisible by this.
SECTION = 8


SPLICED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _pieces(sentence: bytes) -> Iterator[bytes]:
    """Cuts a long sentence after every 8 bytes whose hash is divisible by ``PIECE``.

    Monotonous text may have no such place for long; it is cut evenly there.
    """
    data = np.frombuffer(sentence, np.uint8).astype(np.uint64)
    windows = sum(data[i : len(data) - 7 + i] << np.uint64(8 * i) for i in range(8))
    start = 0
    for end in [*(np.flatnonzero(spread(windows) % np.uint64(PIECE) == 0) + 8).tolist(), len(sentence)]:
        step = PIECE if end - start > 8 * PIECE else end - start
        for at in range(start, end, step or 1):
            yield sentence[at : min(at + step, end)]
        start = end


def paragraphs(text: bytes) -> Iterator[bytes]:
    """The text in order, cut into its paragraphs."""
    for sentence in SENTENCE.findall(text):
        if len(sentence) > 2 * PIECE:
            yield from _pieces(sentence)
        else:
            yield sentence


def fingerprint(text: bytes) -> str:
    """``root:section=leaves;section=leaves``: the tree as text, from the root to the leaves."""
    sections, names, leaves = [], [], []

    def close() -> None:
        sections.append(_digest(b"".join(leaves)))
        names.append(f"{sections[-1].hex()[:NODE]}={''.join(x.hex()[:LEAF] for x in leaves)}")
        leaves.clear()

    for part in paragraphs(text):
        leaves.append(_digest(part))
        if leaves[-1][-1] % SECTION == 0:
            close()
    if leaves:
        close()
    return f"{_digest(b''.join(sections)).hex()}:{';'.join(names)}"


def _open(tree: str) -> tuple[str, list[tuple[str, list[str]]]]:
    root, _, rest = tree.partition(":")
    nodes = (s.partition("=") for s in rest.split(";") if s)
    return root, [(name, [x[i : i + LEAF] for i in range(0, len(x), LEAF)]) for name, _, x in nodes]


def likeness(one: str, other: str) -> float:
    """Share of paragraphs that two trees have in common: 1 for equal roots, else below 1."""
    (root, left), (root_2, right) = _open(one), _open(other)
    if root == root_2:
        return 1.0
    total = sum(len(x) for _, x in left) + sum(len(x) for _, x in right)
    known = Counter(name for name, _ in left) & Counter(name for name, _ in right)
    same, rest = 0, []
    for side in (left, right):
        equal, differing = Counter(known), Counter()
        for name, leaves in side:
            if equal[name]:
                equal[name] -= 1
                same += len(leaves)
            else:
                differing.update(leaves)
        rest.append(differing)
    same += 2 * (rest[0] & rest[1]).total()
    return min(same / total, 1 - 1e-9) if total else 0.0


def edited_paragraphs(one: str, other: str) -> list[int]:
    """Positions of the paragraphs of ``one`` that ``other`` lacks, found down the differing branches."""
    (root, left), (root_2, right) = _open(one), _open(other)
    if root == root_2:
        return []
    sections = {name for name, _ in right}
    leaves = {leaf for _, x in right for leaf in x}
    found, at = [], 0
    for name, own in left:
        if name not in sections:
            found += [at + i for i, leaf in enumerate(own) if leaf not in leaves]
        at += len(own)
    return found


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document; a null text has that of the empty text."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [fingerprint(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text")).mapInArrow(
        make, "doc_id long, fingerprint string"
    )


def splice(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the start of the following text."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def splice_test(docs: DataFrame) -> DataFrame:
    """Fingerprints every text and the same text after an edit, and compares them.

    The edit of :func:`splice` takes from the next document in descending id order (after the last
    comes the first). Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next`` (likeness to the edited and to the next
    text). A single document follows itself. Null texts are empty, and rows without an id are left
    out; rows that repeat an id follow each other.

    Documents are dealt into ranges of ids. The first document of each range is also sent to the
    range before it, so each task has every neighbour it needs and each text moves once.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    ranges = input_splits(docs)
    borders = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges))) or [0.0]
    ranged = Bucketizer(splits=[-math.inf, *borders, math.inf], inputCol="id", outputCol="range").transform(
        docs.withColumn("id", F.col("doc_id").cast("double"))
    )
    firsts = ranged.groupBy("range").agg(F.max("doc_id")).orderBy(F.desc("range")).collect()  # one row per range
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    sent = docs.sparkSession.createDataFrame(before, "first long, before double")
    own = ranged.select("doc_id", "text", "range", F.lit(False).alias("guest"))
    guests = (
        ranged.join(F.broadcast(sent), F.col("doc_id") == F.col("first")).dropDuplicates(["doc_id"])
        .select("doc_id", "text", F.col("before").alias("range"), F.lit(True).alias("guest"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc, text, place, guest in zip(*(c.to_pylist() for c in batch.columns)):
                now = doc, text, fingerprint(text.encode()), place
                if last and last[3] == place:
                    edited = splice(last[1], text).encode()
                    tree = fingerprint(edited)
                    rows.append((
                        last[0], len(last[1]), hashlib.sha256(edited).hexdigest(), last[2], tree,
                        likeness(last[2], tree), likeness(last[2], now[2]),
                    ))
                last = None if guest else now
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 7, SPLICED)], schema=SPLICED)

    return (
        own.union(guests).repartition(ranges, "range").sortWithinPartitions("range", "guest", F.desc("doc_id"), "text")
        .select("doc_id", "text", "range", "guest")
        .mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    )
