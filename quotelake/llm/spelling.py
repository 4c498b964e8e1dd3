"""Groups spelling variants: frequent words and the rarer ones that differ from them by one character.

Two words are one edit apart exactly when their common prefix and suffix together reach the longer
length minus one. One of the two then covers half of the longer word, so words meet in groups that
share their first or their last half. Inside the groups, words stand as rows of padded code-point
matrices, and tiles of rows are compared with each other at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import lower_ascii, stored, whole_text

#: A word: a run of Latin letters, accented ones included.
LETTERS = r"[a-z\u00C0-\u00FF]+"

#: Code points of one block; a group with more is split, and its blocks are compared pair by pair.
BLOCK_POINTS = 1 << 17
#: Rows of a tile.
TILE = 48


def _common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every row of ``a`` with every row of ``b``, which must differ."""
    return (a[:, None, :] != b[None, :, :]).argmax(2)


def near_words(words: np.ndarray, groups: np.ndarray, sides: np.ndarray, longer: np.ndarray, at_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of one group that are one edit apart, the longer word having ``longer`` characters.

    Rows are sorted by group. ``at_end`` tells groups by common end from those by common start; a pair
    whose first half agrees counts only in the latter. Where a group has two sides, only pairs across them count.
    """
    size = np.char.str_len(words)
    ahead = words.view(np.uint32).reshape(len(words), -1)
    back = np.zeros_like(ahead)
    column = size[:, None] - 1 - np.arange(ahead.shape[1])
    np.copyto(back, np.take_along_axis(ahead, np.maximum(column, 0), 1), where=column >= 0)
    two_sided = np.repeat(np.maximum.reduceat(sides, starts := np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])), np.diff(np.r_[starts, len(groups)])) > 0
    step = max(1, min(TILE, (1 << 22) // ahead.shape[1] ** 2))
    left, right = [], []
    for i in range(0, len(words), step):
        rows = slice(i, i + step)
        last = np.searchsorted(groups, groups[min(i + step, len(words)) - 1], "right")
        for j in range(i, last, step):
            others = slice(j, j + step)
            meets = (groups[rows, None] == groups[None, others]) & (np.maximum(size[rows, None], size[None, others]) == longer[rows, None])
            meets &= ~two_sided[rows, None] | (sides[rows, None] != sides[None, others])
            if i == j:
                meets = np.triu(meets, 1)
            if not meets.any():
                continue
            start = _common_start(ahead[rows], ahead[others])
            half = start >= longer[rows, None] // 2
            near = meets & (half != at_end[rows, None]) & (start + _common_start(back[rows], back[others]) >= longer[rows, None] - 1)
            a, b = np.nonzero(near)
            left.append(a + i)
            right.append(b + j)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _group_numbers(table: pa.Table) -> np.ndarray:
    """Numbers the groups of rows sorted by ``longer`` and ``meet``."""
    longer, meet = table["longer"].to_numpy(), table["meet"].to_numpy()
    return np.cumsum(np.r_[True, (longer[1:] != longer[:-1]) | (meet[1:] != meet[:-1])])


def _best_neighbours(table: pa.Table) -> pa.RecordBatch:
    """For each word with near ones in these whole groups: how many, and the most frequent of them."""
    texts = table["word"].to_pylist()
    words, counts = np.array(texts, "U"), table["n"].to_numpy()
    a, b = near_words(words, _group_numbers(table), *[table[c].to_numpy() for c in ("side", "longer", "at_end")])
    word, other = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((words[other], -counts[other], word))
    word, other = word[order], other[order]
    found, first, near = np.unique(word, return_index=True, return_counts=True)
    best = other[first]
    return pa.RecordBatch.from_arrays(
        [pa.array([texts[i] for i in found], pa.string()), pa.array(near), pa.array(counts[best]), pa.array([texts[i] for i in best], pa.string())],
        ["word", "n_near", "near_n", "near"],
    )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collects sorted rows up to some size and hands them on at the border of a group."""
    waiting, points = [], 0
    for batch in batches:
        waiting.append(batch)
        points += int(np.sum(batch["longer"].to_numpy()))
        if points < BLOCK_POINTS:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        group = _group_numbers(table)
        border = int(np.searchsorted(group, group[-1]))
        if border:
            yield _best_neighbours(table.slice(0, border))
            table = table.slice(border)
        waiting, points = table.to_batches(), int(np.sum(table["longer"].to_numpy()))
    if waiting:
        yield _best_neighbours(pa.Table.from_batches(waiting))


def words_of(docs: DataFrame, *, min_length: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every word of at least ``min_length`` letters in the whole texts, A to Z lower-cased."""
    runs = F.regexp_extract_all(lower_ascii(whole_text()), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(F.filter(runs, lambda w: F.length(w) >= min_length)).alias("word"))


def count_words(words: DataFrame, *, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct ``word`` and its occurrences ``n``, for words that are long and frequent enough to judge."""
    return words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def nearest_spellings(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (words one edit away), ``near_n`` and ``near`` (the most frequent of them) where there are any.

    ``words`` has distinct ``word`` and their counts ``n``.
    """
    size = F.length("word")
    half = F.floor(F.col("longer") / 2).cast("int")
    end = F.when(F.col("at_end"), F.right("word", half)).otherwise(F.left("word", half))
    keyed = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer")).select(
        "word", "n", "longer", F.explode(F.array(F.lit(False), F.lit(True))).alias("at_end")
    ).withColumn("key", F.xxhash64("longer", "at_end", end))
    blocks = F.ceil(F.count("*") * F.max("longer") / BLOCK_POINTS)
    large = keyed.groupBy("key").agg(blocks.alias("blocks")).filter("blocks > 1")
    split = keyed.join(large, "key", "left").withColumns({
        "blocks": F.coalesce("blocks", F.lit(1)), "block": F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))),
    }).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    least, most = F.least("block", "other"), F.greatest("block", "other")
    # A block meets itself once and every other block once; the side tells the two blocks of a pair apart.
    rows = split.select(
        "word", "n", "longer", "at_end", F.when(F.col("blocks") == 1, F.col("key")).otherwise(F.xxhash64("key", least, most)).alias("meet"),
        F.when(least == most, 0).otherwise(F.when(F.col("block") == least, 1).otherwise(2)).alias("side"),
    )
    found = rows.repartition("meet").sortWithinPartitions("longer", "meet").mapInArrow(
        _whole_groups, "word string, n_near long, near_n long, near string"
    )
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    ).select("word", "n_near", (-F.col("best.rank")).alias("near_n"), F.col("best.near").alias("near"))


def spelling_forms(words: DataFrame, *, ratio: int = 10) -> DataFrame:
    """Every word with the more frequent spelling it is a variant of, if any.

    ``words`` has distinct ``word`` and their counts ``n``. Columns: ``word``, ``form``, ``root``, ``n``,
    ``n_near``, ``form_n``. The form is the most frequent word that differs by one inserted, deleted or
    replaced character, ties going to the smaller one, if it occurs at least ``ratio`` times as often;
    it is null otherwise. The root is reached by following forms to the last, so it is the word itself where
    there is none. Words are compared as they are, whatever their script or length. An empty table gives no rows.
    """
    near = stored(
        words.join(nearest_spellings(words), "word", "left").withColumn("fits", F.col("near_n") >= ratio * F.col("n"))
        .select(
            "word", F.when(F.col("fits"), F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("fits"), F.col("near_n")).alias("form_n"),
        ),
        "spellings",
    )
    # Counts grow along forms, so they make no circles. Each pass doubles the steps behind a root.
    roots = near.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left"), "spelling-roots")
        moved = roots.filter("further is not null").limit(1).count()
        roots = roots.select("word", F.coalesce("further", "root").alias("root"))
        if not moved:
            break
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
