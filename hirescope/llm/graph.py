"""Connected components of a large graph by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node next to it.  The edges shrink to one star per component, whose
centre is the component's smallest node, after a few rounds even for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import checkpointed


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges ``(node > root)``."""
    both = edges.select("node", F.col("root").alias("other")).union(
        edges.select(F.col("root").alias("node"), F.col("node").alias("other")))
    roots = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    large = (both.where("other > node").join(checkpointed(roots), "node")
             .select(F.col("other").alias("node"), "root").distinct())
    large = checkpointed(large)
    least = large.groupBy("node").agg(F.min("root").alias("least"))
    small = large.join(checkpointed(least), "node")
    return checkpointed(
        small.select(F.col("root").alias("node"), F.col("least").alias("root"))
        .union(small.select("node", F.col("least").alias("root")))
        .where("node > root").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``edges`` has two long columns, in any direction, with repeats allowed; null
    ends and self-links are ignored.  Returns ``(node, component)`` for every
    node of an edge, where the component is its smallest node.
    """
    a, b = edges.columns
    edges = checkpointed(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct())
    size = F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("node", "root")), F.lit(0))
    before = edges.agg(*size).first()
    while before[0]:
        edges = _round(edges)
        after = edges.agg(*size).first()
        if after == before:
            break
        before = after
    return edges.select("node", F.col("root").alias("component")).union(
        edges.select(F.col("root"), F.col("root")).distinct())
