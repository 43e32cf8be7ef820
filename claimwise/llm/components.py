"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``size`` nodes over the links left[i] - right[i]."""
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(up := root[root], root):
            root = up
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    return root


def local_stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links of one task reduced to one per node: (node, smallest node of its local component)."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = local_roots(len(nodes), index[: len(left)], index[len(left) :])
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)`` that is not itself the smallest of its component.

    Large-star and small-star steps alternate until the links stop changing.
    Each step links nodes to the smallest neighbour, so the table never grows
    beyond one row per link, and the number of steps grows with the logarithm
    of the longest chain. An empty link table gives an empty result.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = stored(edges.where("node <> root").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.select(F.col("node").alias("u"), F.col("root").alias("v"))
        both = both.union(both.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        ends = F.explode(F.array("u", "v")).alias("node")
        small = large.join(low, "u").select(ends, F.col("m").alias("root"))
        edges = stored(small.where("node <> root").distinct(), "links")
