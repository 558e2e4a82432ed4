"""Connected components of a graph of 64-bit nodes, by alternating stars.

Each turn links every node to the smallest node it knows of.  Only edges move.
A node with very many edges keeps them spread out: the table of smallest nodes
is settled before it meets them, so it is broadcast, or Spark splits the edges
of that node over several tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.tables import settled, sized


def tied(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Within one task: union of all pairs ``a``, ``b`` of places; every root is the smallest place of its tree."""
    while len(a):
        np.minimum.at(parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b]))
        while not np.array_equal(up := parent[parent], parent):
            parent = up
        apart = parent[a] != parent[b]
        a, b = a[apart], b[apart]
    return parent


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link a node's larger (or else its not larger) neighbours to its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    near = (both if larger else both.where("b < a"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    least = settled(least)
    linked = near.join(sized(least), "a").where("b > a" if larger else "true").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``)."""
    edges, before = settled(edges.where("a <> b").select("a", "b").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before, edges = state, settled(_star(_star(edges, larger=True), larger=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
