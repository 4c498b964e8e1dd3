"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, and starts over when it is through, at most
``max_repeats`` times in all. A serving's virtual finish time is the number of words its source has
served up to its end, divided by the source's weight. All servings of all sources are sorted by finish
time, and the mix is what comes before the total budget is used up. At any moment, every source that
still has servings has then given words in proportion to its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.common import WORD, stored, whole_text


def running_total(rows: DataFrame, group: str, order: list[str], amount: str) -> DataFrame:
    """Adds ``total``: the sum of ``amount`` over the group's rows up to this one, in the given order.

    Rows are sorted into ranges over all tasks and written; a total is that of the earlier ranges plus the
    one inside the range, so a group that holds most rows is still spread out.
    """
    ranged = stored(rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()), "mix-ranges")
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(group, "range").agg(F.sum(amount).alias("part")).select(
        group, "range", F.coalesce(F.sum("part").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy(group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumn("inside", F.sum(amount).over(inside)).join(before, [group, "range"]).withColumn(
        "total", F.col("before") + F.col("inside")
    ).drop("range", "inside", "before")


def source_targets(sized: DataFrame, weights: tuple[float, ...], budget: float, max_repeats: int) -> DataFrame:
    """Per source, known by its ``queue``: words, weight, the words the mix takes from it, and all that it takes.

    ``weights`` are dealt to the sources in code point order, null last, and repeat. The budget is a
    multiple of all words. A source's share stops at ``max_repeats`` times its words; what it cannot
    use goes to the others by weight.
    """
    everything = Window.orderBy("queue")
    by_level = Window.orderBy("full_at", "queue")
    to_end = by_level.rowsBetween(1, Window.unboundedFollowing)
    all_rows = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    options = F.array(*[F.lit(float(w)) for w in weights])
    queues = (
        sized.groupBy("queue")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("weight", F.element_at(options, (F.row_number().over(everything) - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    # A source is full if serving everyone up to its own full_at stays within the budget.
    served = F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, 0))
    waiting = F.coalesce(F.sum("weight").over(to_end), F.lit(0.0))
    total = F.sum("source_size").over(all_rows) * F.lit(float(budget))
    levels = queues.withColumn("budget", total).withColumn("full", served + waiting * F.col("full_at") <= F.col("budget"))
    used = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(all_rows)
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(all_rows)
    share = F.try_divide(F.col("weight") * (F.col("budget") - used), sharing)
    return levels.select(
        "queue", "source_size", "weight", F.when(F.col("full"), F.col("most")).otherwise(share).alias("target"), "budget"
    )


def servings(
    docs: DataFrame,
    *,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    budget: float = 1.5,
    max_repeats: int = 2,
    size: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """One row for each time that a document could be served, with its ``finish_time`` and whether it is ``served``.

    The last serving belongs to the mix when at least half of it lies within the budget. Documents are
    shuffled by a seeded hash of their id: the same input gives the same mix. A document is known by its id and
    ``text_hash``; repeated rows of it are served together, as ``copies``.
    """
    if size is None:
        size = F.regexp_count(whole_text(), F.lit(WORD))
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))  # in code point order, null last
    sized = stored(
        docs.select("doc_id", "source", queue.alias("queue"), size.cast("long").alias("size"), text_hash().alias("text_hash"))
        .groupBy("doc_id", "source", "queue", "size", "text_hash").agg(F.count("*").alias("copies"))
        .withColumns({"words": F.col("size") * F.col("copies"), "ticket": F.xxhash64(F.lit(seed), "doc_id")}),
        "sized-documents",
    )
    targets = source_targets(sized, weights, budget, max_repeats)
    queued = running_total(sized, "queue", ["ticket", "doc_id", "text_hash", "size"], "words").withColumnRenamed("total", "end")
    each = queued.join(targets, "queue").withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    timed = each.withColumns({"finish_time": (F.col("end") + F.col("round") * F.col("source_size")) / F.col("weight"), "mix": F.lit("")})
    ordered = running_total(timed, "mix", ["finish_time", "queue", "round", "ticket", "doc_id", "text_hash"], "words")
    within = F.col("total") - F.col("words") / 2 <= F.col("budget")
    return ordered.withColumn("served", (F.col("size") > 0) & within)


def serving_plan(docs: DataFrame, **options) -> DataFrame:
    """One row per document with how often the mix serves it; options as in :func:`servings`.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (the words that fair shares
    take from its source), ``weight``, ``finish_time`` (of its first serving) and ``times`` (0 to
    ``max_repeats``). Null sources form one source. Empty texts have size 0 and are never served.
    """
    plan = servings(docs, **options).groupBy(
        "doc_id", "source", "size", "text_hash", "copies", "source_size", "target", "weight"
    ).agg(F.min("finish_time").alias("finish_time"), F.count_if("served").cast("int").alias("times"))
    return plan.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copy", "copies", "text_hash")


def text_hash() -> Column:
    return F.xxhash64(whole_text())


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: documents in the order served, repeated ones repeated, columns unchanged.

    Rows without an id are served like others.
    """
    chosen = servings(docs, **options).filter("served").select(
        F.col("doc_id").alias("served_id"), F.col("source").alias("served_source"), F.col("text_hash").alias("served_hash"), "finish_time", "queue"
    )
    same = (
        docs["doc_id"].eqNullSafe(chosen["served_id"]) & (text_hash() == chosen["served_hash"]) & docs["source"].eqNullSafe(chosen["served_source"])
    )
    return docs.join(chosen, same).orderBy(chosen["finish_time"], chosen["queue"], chosen["served_id"], chosen["served_hash"]).select(
        *[docs[f"`{c}`"] for c in docs.columns]
    )
