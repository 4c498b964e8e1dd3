"""Merkle manifest of a table: one hash that stands for every row, and a short proof for each row.

Rows are the leaves of one tree per group, in key order; every run of eight nodes is hashed into its
parent until one node is left, and the groups' roots are combined likewise. A row's path lists the
siblings on the way up, so anyone who holds a row, its path and the root can check that the row is
unchanged without reading the rest of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.common import stored

FANOUT = 8
#: Levels that one pass over the nodes builds; a window then holds FANOUT ** LEVELS of them.
LEVELS = 4


def record_hash(*fields: str | Column) -> Column:
    """Lowercase hex SHA-256 of the fields, each written as its UTF-8 length, a colon and its text.

    A null field is written as ``-``, so it differs from an empty one and no two records run together.
    """
    text = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text
    ]), 256)


def fold_path(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Adds ``place``, the position within the tree from 0, and ``height``, the tree's levels above the leaves.

    Rows are sorted into ranges over all tasks and written; a place is the number of rows in earlier
    ranges plus the position inside the range, so a tree that holds most rows is still spread out.
    """
    ranged = stored(rows.repartitionByRange(tree, *order).withColumn("range", F.spark_partition_id()), "manifest-rows")
    counts = ranged.groupBy(tree, "range").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy(tree).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("rows").over(Window.partitionBy(tree))
    height = sum((total > FANOUT**level).cast("int") for level in range(21))
    starts = counts.select(tree, "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"), height.alias("height"))
    inside = Window.partitionBy(tree, "range").orderBy(*order)
    return (
        ranged.withColumn("place", F.row_number().over(inside) - 1).join(starts, [tree, "range"])
        .withColumn("place", F.col("start") + F.col("place")).drop("start", "range")
    )


def _folded(nodes: DataFrame, levels: int) -> DataFrame:
    """Builds up to ``levels`` levels above the nodes; adds ``block``, ``path`` and ``top``.

    A node of level L stands in the row of its first leaf, so its siblings are FANOUT ** L rows apart:
    lag and lead columns at fixed offsets fetch them, masked by the node's slot in its run. First
    children hash the run into the parent. The other rows of a node take its siblings over from
    its first row. ``top`` is the hash above the whole block, in the block's first row.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("place") / F.lit(FANOUT**levels)))
    rows = Window.partitionBy("tree", "block").orderBy("place")
    so_far = rows.rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumn("top", F.col("hash"))
    none = F.lit("")
    for level in range(levels):
        apart = FANOUT**level
        slot = F.floor(F.col("place") / apart) % FANOUT
        is_node, is_first, grows = F.col("place") % apart == 0, F.col("place") % (apart * FANOUT) == 0, F.col("height") > level
        before = [F.when(slot >= k, F.lag("top", k * apart).over(rows)).otherwise(none) for k in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot < FANOUT - k, F.coalesce(F.lead("top", k * apart).over(rows), none)).otherwise(none) for k in range(1, FANOUT)]
        nodes = nodes.withColumns({"before": F.concat(*before), "after": F.concat(*after)})
        run = F.when(is_node, F.struct("before", "after"))
        nodes = nodes.withColumns({
            f"run{level}": F.last(run, ignorenulls=True).over(so_far),
            "top": F.when(is_first, F.when(grows, F.sha2(F.concat("top", "after"), 256)).otherwise(F.col("top"))),
        })
    path = F.slice(F.array(*[f"run{level}" for level in range(levels)]), F.lit(1), F.least("height", F.lit(levels)))
    return nodes.withColumn("path", path).drop("before", "after", *[f"run{level}" for level in range(levels)])


def _with_paths(nodes: DataFrame, highest: int, levels: int) -> DataFrame:
    """Adds each node's ``path`` to the root of its tree, and that ``root``, in passes of some levels."""
    if highest <= 0:
        return nodes.withColumns({"path": F.expr("cast(array() as array<struct<before: string, after: string>>)"), "root": F.col("hash")})
    folded = _folded(nodes, levels)
    blocks = folded.filter(F.col("place") % FANOUT**levels == 0).select(
        "tree", F.col("block").alias("place"), F.greatest(F.col("height") - levels, F.lit(0)).alias("height"), F.col("top").alias("hash")
    )
    above = _with_paths(blocks, highest - levels, levels).select("tree", F.col("place").alias("block"), F.col("path").alias("rest"), "root")
    return (
        folded.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "rest")).drop("rest", "block", "top")
    )


def build_manifest(
    table: DataFrame, columns: list[str], *, group: str, key: str, carry: tuple[str, ...] = (), levels: int = LEVELS
) -> DataFrame:
    """One row per row of ``table``: ``key``, ``leaf``, ``subroot``, ``root``, ``path`` and the ``carry`` columns.

    A leaf is the hash of ``columns`` (see :func:`record_hash`). Each value of ``group`` has a tree of
    its own over its leaves by ascending ``key``, nulls first; the groups' roots, nulls first and then
    in byte order, form the last tree. ``path`` lists, from the leaf up, the siblings ``before`` and
    ``after`` the node in its run; :func:`fold_path` leads back to the root. Rows with equal keys are
    ordered by their hash, so repeated rows are leaves like all others. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = _placed(
        table.select(tree.alias("tree"), F.col(key).alias("key"), record_hash(*columns).alias("hash"), F.struct(*carry, F.lit(0).alias("_")).alias("carried")),
        "tree", ["key", "hash"],
    )
    highest = leaves.agg(F.max("height")).first()[0] or 0
    rows = _with_paths(leaves, highest, levels)

    # The groups' roots are the leaves of the last tree.
    subroots = rows.filter("place = 0").select(F.lit("").alias("all"), F.col("tree").alias("group"), F.col("root").alias("hash"))
    last = _placed(subroots, "all", ["group"]).withColumnRenamed("all", "tree")
    highest = last.agg(F.max("height")).first()[0] or 0
    last = stored(
        _with_paths(last, highest, levels).select(F.col("group").alias("tree"), F.col("path").alias("rest"), F.col("root").alias("all_root")), "manifest-groups"
    )
    return rows.join(last, "tree").select(
        F.col("key").alias(key), F.col("hash").alias("leaf"), F.col("root").alias("subroot"), F.col("all_root").alias("root"),
        F.concat("path", "rest").alias("path"), *[F.col("carried")[c].alias(c) for c in carry],
    )
