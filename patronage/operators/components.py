"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.stored import stored


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The component of every node in ``edges``, named by its smallest node.

    ``edges`` holds the two ends of each edge in its first two columns; direction,
    repeated edges and loops don't matter, edges with a null end are left out.
    Returns node and component.

    Edges are rewired towards the smallest neighbour until every component is a
    star around its smallest node, which takes a number of steps logarithmic in
    the size of the graph.  A node with very many edges is reduced on every map
    task first.  Each step's edges are written under ``folder``.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    links, before, step = stored(links, folder, "edges-0"), None, 0
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to")), F.sum(F.hash("node", "to").cast("long"))).first()
        if state == before or not state[0]:
            return links.select("node", F.col("to").alias("component")).union(
                links.select(F.col("to"), F.col("to")).distinct())
        before, step = state, step + 1
        # every larger neighbour of a node is linked to the smallest one around it
        around = links.union(links.select(F.col("to"), F.col("node")))
        least = around.groupBy("node").agg(F.min("to").alias("_least")).select("node", F.least("node", "_least").alias("_least"))
        large = around.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("_least").alias("to")).distinct()
        # then every smaller neighbour
        least = large.groupBy("node").agg(F.min("to").alias("_least"))
        small = large.join(least, "node").where("to != _least").select(F.col("to").alias("node"), F.col("_least").alias("to"))
        links = stored(small.union(least).distinct(), folder, f"edges-{step}")
