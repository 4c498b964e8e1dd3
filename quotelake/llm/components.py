"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import stored


def _state(links: DataFrame) -> tuple:
    """A count and checksum that tell two tables of links apart."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges``.

    ``edges`` has two columns of ids. Every link points from a larger node to a smaller one. A pass
    leaves each node one link, to its smallest neighbour, hooks its other neighbours to that one too,
    and lets all of them skip to where that neighbour itself points; passes end when nothing changes.
    Links never grow in number, each skip halves the way to the root, and every pass is written out,
    so the driver sees counts and nothing else.
    """
    a, b = edges.columns
    links = stored(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "edges",
    )
    before, now = None, _state(links)
    while now != before:
        least = links.groupBy("u").agg(F.min("v").alias("least"))
        hooked = links.join(least, "u").select(
            F.when(F.col("v") == F.col("least"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("least").alias("via")
        )
        skipped = hooked.join(least.toDF("via", "beyond"), "via", "left")
        links = stored(skipped.select("u", F.coalesce("beyond", "via").alias("v")).distinct(), "edges")
        before, now = now, _state(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select(F.col("v"), F.col("v")).distinct()
    )
