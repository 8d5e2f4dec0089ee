"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """For links (u, v), each u with the smallest of itself and its v."""
    return links.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (u, v): the smallest node
    that can be reached.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours and itself. Chains halve, and what remains is a
    star around each component's smallest node. Each round is written to the
    shared checkpoint folder, so lineage stays short.
    """
    now = materialize(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                      .distinct())
    before = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_to_smallest(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Nodes that are the smallest of their neighbourhood keep their links.
        large = large.filter("u <> v").distinct()
        least = _to_smallest(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(least.select("u", F.col("m").alias("v"))).filter("u <> v").distinct()
        now = materialize(small)
        state = now.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
