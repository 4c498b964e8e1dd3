"""Exact deduplication: group by a 128-bit content hash, then compare bytes inside each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import whole_text


def content_hash(text: Column) -> Column:
    """128-bit hash of the UTF-8 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(docs: DataFrame, *, keep: str = "smallest", digest=content_hash) -> DataFrame:
    """One row per document with the group of identical texts it belongs to.

    Columns: ``doc_id``, ``keep_id`` (the id that stays, the ``smallest`` or ``largest`` of its
    group), ``group_size``, ``kept``, ``text_sha256`` (lowercase hex of the UTF-8 bytes).

    Texts are equal when their bytes are. Documents are grouped by (hash, text): the hash spreads
    the groups and the text comparison inside a group separates colliding hashes, whatever
    ``digest`` is. Copies collapse on the map side, so a text shared by a third of all rows reaches
    its reducer as one row per task. Null texts are equal to empty ones. Documents without an id
    are grouped too, but never stay in place of one that has an id. An empty table gives no rows.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = whole_text()
    groups = (
        docs.select("doc_id", digest(text).alias("digest"), text.alias("body"))
        .groupBy("digest", "body")
        .agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = docs.select("doc_id", digest(text).alias("digest"), F.sha2(text, 256).alias("text_sha256"))
    return members.join(groups, ["digest", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, *, keep: str = "smallest") -> DataFrame:
    """One row for every different text, that of the id that stays, with its columns unchanged.

    Rows that share both id and text are copies too, so one of them stays.
    """
    text, has_id = whole_text(), F.col("doc_id").isNotNull()
    pick, rank = {"smallest": (F.min_by, ~has_id), "largest": (F.max_by, has_id)}[keep]
    order = F.struct(rank.alias("rank"), "doc_id")
    others = [c for c in docs.columns if c != "text"]
    kept = docs.groupBy(content_hash(text).alias("digest"), text.alias("body")).agg(
        pick(F.struct(*[F.col(f"`{c}`") for c in others]), order).alias("others"), pick(F.col("text").isNull(), order).alias("missing")
    )
    return kept.select(*[
        F.when(~F.col("missing"), F.col("body")).alias(c) if c == "text" else F.col("others")[c].alias(c) for c in docs.columns
    ])
