"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.rows import dealt
from rivulet.session import cut_lineage


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = dealt(both.groupBy("a").agg(F.min("b").alias("least")))
    met = both.where("b > a").join(least.hint("merge"), "a")
    return met.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them (``a > b`` on entry)."""
    least = dealt(links.groupBy("a").agg(F.min("b").alias("least")))
    met = links.join(least.hint("merge"), "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return met.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a link: columns ``node``, ``component``.

    ``links`` has integer columns ``a`` and ``b``; order, repeats and self-links don't matter.
    Links are redrawn to ever smaller nodes until each component is a star around its smallest
    node. Each pass is an aggregate and a join on the links, so no component has to fit in a
    task, and the number of passes grows with the logarithm of the longest chain.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut_lineage(links), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
        links = cut_lineage(_smaller_to_smallest(_larger_to_smallest(links)))
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.union(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
