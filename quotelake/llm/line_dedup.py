"""Removes lines and sentences that already stand earlier in the corpus, keeping the offsets of what was removed."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import input_splits, stored, whole_text

#: Where a sentence ends inside a line: at a stop before white space, or at a full-width stop.
STOP = re.compile(r"""[.!?…]+["'”’»)\]]*\s+|[。！？]+[”’」』）】]*\s*""")


def sentences(line: str) -> list[str]:
    """The sentences of one line, each with the white space after it; together they are the line."""
    return STOP.sub("\\g<0>\n", line).split("\n")


def digest(sentence: str) -> bytes | None:
    """128-bit hash of the lower-case words; None if there are none."""
    words = " ".join(sentence.lower().split())
    return hashlib.md5(words.encode("utf-8", "surrogateescape")).digest() if words else None


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per document with its text less the lines and sentences that occur earlier.

    Columns: ``doc_id``, ``kept_text``, ``n_lines``, ``n_removed`` (sentences) and ``removed``, an
    array of structs ``start``, ``end`` (characters of the original text) and ``first_id`` (the
    document that keeps the sentence). A line of which nothing stays goes with its line feed.

    Sentences never cross lines; a line without a stop is one sentence. They are compared in lower
    case with white space runs as one blank, however short they are; only blank lines always stay.
    The first occurrence is the one in the smallest id, then the smallest offset. Digests are grouped
    with map-side minima, so a line that a third of all documents share is one row per task. Null
    texts are empty. Rows that share an id are read in the order of their texts, as if they were one
    document, so a row that occurs twice is kept once.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", whole_text().cast("binary").alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                lines = text.as_py().decode("utf-8", "surrogateescape").split("\n")
                distinct = {digest(s) for line in lines for s in sentences(line)} - {None}
                sizes.append(len(distinct))
                found.extend(distinct)
            halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["doc_id", "high", "low"])

    units = stored(texts.mapInArrow(split, f"doc_id {id_type}, high long, low long"), "sentence-digests")
    first = units.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    later = units.join(first, ["high", "low"]).filter(~F.col("doc_id").eqNullSafe(F.col("first_id")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What stands earlier comes before the text itself; repeats inside a document are found on the way.
        current, seen = object(), {}
        for batch in batches:
            rows = []
            for doc, text, high, low, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                if doc != current:
                    current, seen = doc, {}
                if text is None:
                    seen[np.array([high, low]).tobytes()] = first_id
                    continue
                text = text.decode("utf-8", "surrogateescape")
                lines, kept, removed, at = text.split("\n"), [], [], 0
                for line in lines:
                    left, gone = [], []
                    for sentence in sentences(line):
                        key = digest(sentence)
                        if key in seen:
                            gone.append({"start": at, "end": at + len(sentence), "first_id": seen[key]})
                        elif sentence:
                            left.append(sentence)
                            if key:
                                seen[key] = doc
                        at += len(sentence)
                    at += 1
                    if gone and not left:
                        gone[-1]["end"] = min(at, len(text))
                    else:
                        kept.append("".join(left))
                    removed += gone
                rows.append((doc, "\n".join(kept).encode("utf-8", "surrogateescape"), len(lines), len(removed), removed))
            ids = batch.schema.field(0).type
            span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_id", ids)])
            types = [ids, pa.binary(), pa.int32(), pa.int32(), pa.list_(span)]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "kept_text", "n_lines", "n_removed", "removed"]
            )

    return (
        texts.unionByName(later, allowMissingColumns=True)
        .repartition(input_splits(docs), "doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(cut, f"doc_id {id_type}, kept_text binary, n_lines int, n_removed int, removed array<struct<start:int,end:int,first_id:{id_type}>>")
        .withColumn("kept_text", F.col("kept_text").cast("string"))
    )
