"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.frames import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until the links stop changing: every node points its larger neighbours to
    its smallest neighbour, then its smaller ones. The links end as stars around the smallest nodes,
    after about as many rounds as the logarithm of the component size. Neighbours are only ever
    aggregated, never gathered.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stage(links.filter("a <> b").select(high.alias("node"), low.alias("component")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("component", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("component"), "node").alias("least"))
        large = both.join(smallest, "node").filter("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        large = large.filter("node <> component").distinct()
        smallest = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(smallest, "node").select(
            F.explode(F.array(F.struct(F.col("component").alias("node"), F.col("least").alias("component")), F.struct("node", F.col("least").alias("component")))).alias("e")
        )
        edges = stage(small.select("e.*").filter("node <> component").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, component))")).first()
        if now == before:
            return edges.union(edges.select("component", "component")).distinct()
        before = now
