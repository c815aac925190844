"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import checkpointed


def _star(arcs: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of every node to the least of them.

    ``larger``: only neighbours above the node, seen from all its links; else
    the node and its neighbours below it.
    """
    if larger:
        arcs = arcs.unionByName(arcs.select(F.col("a").alias("b"), F.col("b").alias("a")))
    least = arcs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = arcs.join(least, "a")
    if larger:
        tied = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return tied.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it reaches, for every node of ``links`` (a, b).

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond") until every node hangs on its
    component's least node. Links are only ever aggregated and joined by node,
    and each round is written to the shared folder. Nodes without a link to
    another node, NULL ones included, are left out: they are their own component.
    """
    arcs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    arcs, before = checkpointed(arcs, "components"), None
    while True:
        # The links are a set, so its size and a sum of hashes tell whether a round changed it.
        now = arcs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return arcs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                arcs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        arcs = checkpointed(_star(_star(arcs, larger=True), larger=False), "components")
