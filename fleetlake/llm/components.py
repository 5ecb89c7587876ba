"""Connected components of large, sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored


def _lowest(edges: DataFrame, node: str, value) -> DataFrame:
    return edges.groupBy(node).agg(value.alias("low"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label each linked node with the smallest node reachable from it.

    Returns ``node`` and ``component``; nodes without a link to another node are absent.
    Each round joins every node's neighbours to the smallest of them, first the larger
    ones and then the smaller ones, until only stars remain; that takes few rounds even
    for long chains.  Minima are combined before each shuffle, so a node with very many
    links costs no more than others.  Each round is written to shared storage.
    """
    a, b = F.col(left), F.col(right)
    edges = stored(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("component", "node"))
        low = _lowest(both, "node", F.least(F.min("component"), F.col("node")))
        larger = (
            both.where("component > node")
            .join(low, "node")
            .select(F.col("component").alias("node"), F.col("low").alias("component"))
            .distinct()
        )
        low = _lowest(larger, "node", F.min("component"))
        smaller = larger.join(low, "node").where("component > low").select("component", "low")
        edges = stored(low.union(smaller).distinct().toDF("node", "component"), "links")
