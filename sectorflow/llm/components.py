"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.llm.common import stored


def roots_within(n: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest connected position for each of ``n`` positions; ``pairs`` comes in blocks."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            low = np.minimum(root[a], root[b])
            if (root[a] == low).all() and (root[b] == low).all():
                break
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _all_stars(edges: DataFrame) -> bool:
    """True when every node has one edge and no node that is pointed at points further."""
    ends = edges.selectExpr("a as node", "1 as out", "0 as into").unionByName(
        edges.selectExpr("b as node", "0 as out", "1 as into"))
    return (ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
            .where("out > 1 or (out = 1 and into = 1)").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b) that reaches a smaller one.

    component is the smallest node reached.  Each round links the larger neighbours of every node
    to the smallest one, then the smaller neighbours, until each node points at its component.
    Rounds are written tables, so a lost executor costs one round at most, and a node with many
    edges is split between tasks.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    while not _all_stars(edges):
        both = edges.unionByName(edges.selectExpr("b as a", "a as b"))
        lows = stored(both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) as low"), "lows")
        large = stored(both.where("b > a").join(lows, "a").selectExpr("b as a", "low as b").distinct(), "edges")
        lows = stored(large.groupBy("a").agg(F.min("b").alias("low")), "lows")
        edges = stored(large.join(lows, "a").where("b <> low").selectExpr("b as a", "low as b")
                       .unionByName(lows.selectExpr("a", "low as b")).distinct(), "edges")
    return edges.selectExpr("a as node", "b as component")
